"""Queries that run the corpus operators with standard settings on a directory of tables.

Jobs that pass text to Python workers first call `set_default_arrow_batch_limit` on their session.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from gavelmart.llm.corpus import load_documents, load_labels
from gavelmart.llm.expressions import null_to_empty
from gavelmart.llm.jaccard_join import JaccardConfig, find_similar_groups
from gavelmart.llm.license_scan import scan_licenses
from gavelmart.llm.line_dedup import dedup_lines
from gavelmart.llm.mixing import MixtureConfig, plan_mix
from gavelmart.llm.personal_data import PII_KINDS
from gavelmart.llm.quality_classifier import score_quality, train_classifier
from gavelmart.llm.quality_rules import evaluate_documents
from gavelmart.llm.sanitising import find_private_spans
from gavelmart.llm.sharding import assign_shards
from gavelmart.llm.substring_dedup import dedup_passages
from gavelmart.llm.tokenization import WordTokenizer, round_trip_documents
from gavelmart.session import set_default_arrow_batch_limit
from gavelmart.sources.scratch import materialize

TRAINING_MIXTURE = MixtureConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)
TOKENIZER_FILE = "word_bpe_49k.json"

_FOLDS = 5
_QUALITY_THRESHOLD = 0.3


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the document and host checks."""
    set_default_arrow_batch_limit(spark)
    return evaluate_documents(load_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate", "host_rejected"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the training mixture samples from each document."""
    return plan_mix(load_documents(spark, data_dir), TRAINING_MIXTURE).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position in 16 shuffled shards of equal row count."""
    text_bytes = null_to_empty(col("text")).cast("binary")
    manifest = load_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    order = [col(name) for name in manifest.columns]
    return assign_shards(materialize(manifest), shards=16, order=order).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    set_default_arrow_batch_limit(spark)
    return dedup_lines(load_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_lines",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained with a 20% holdout."""
    set_default_arrow_batch_limit(spark)
    docs = load_documents(spark, data_dir)
    labels = load_labels(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS).eqNullSafe(
        0
    )
    return score_quality(docs, train_classifier(docs, labels.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= _QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 90% Jaccard similarity of 3-word shingles."""
    set_default_arrow_batch_limit(spark)
    return find_similar_groups(
        load_documents(spark, data_dir), JaccardConfig(width=3, min_percent=90)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate lines and long passages removed, and their spans."""
    set_default_arrow_batch_limit(spark)

    def sum_span_lengths(spans_column: str) -> Column:
        return aggregate(
            spans_column,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    return dedup_passages(load_documents(spark, data_dir)).select(
        "doc_id",
        "text",
        sum_span_lengths("removed_spans").alias("n_removed_chars"),
        "removed_spans",
        size("removed_passages").cast("long").alias("n_passages"),
        sum_span_lengths("removed_passages").alias("n_passage_chars"),
        "removed_passages",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    set_default_arrow_batch_limit(spark)
    tokenizer = WordTokenizer.load(TOKENIZER_FILE)
    return round_trip_documents(load_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, found by exact phrase or similarity to a known notice."""
    phrase_labels = sort_array(array_distinct("places.label"))
    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(phrase_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        size("blocks").cast("long").alias("n_block_matches"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could disclose it."""
    set_default_arrow_batch_limit(spark)
    spans = col("private_spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_private_spans(load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        size(spans).cast("long").alias("n_spans"),
        size(filter_by_kind("term")).cast("long").alias("n_terms"),
    )
