"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the full output of the previous one. All but the last return the `documents`
schema, so extra columns are dropped, and empty input produces empty output.
Stages that process text in Python first call `set_default_arrow_batch_limit` on the session.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from gavelmart.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN, load_documents
from gavelmart.llm.jaccard_join import drop_near_duplicates
from gavelmart.llm.line_dedup import dedup_lines
from gavelmart.llm.mixing import mix_sources
from gavelmart.llm.quality_rules import filter_by_quality
from gavelmart.llm.queries import TOKENIZER_FILE, TRAINING_MIXTURE
from gavelmart.llm.tokenization import WordTokenizer, round_trip_documents
from gavelmart.session import set_default_arrow_batch_limit
from gavelmart.sources.scratch import materialize_with_cleanup


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and those from low-quality sources."""
    set_default_arrow_batch_limit(spark)
    return filter_by_quality(docs.select(DOCUMENTS_SCHEMA.names))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, and drop documents left with no words as a result.

    Documents that had no words to begin with are kept. Duplicate rows count as one document, so
    every copy retains the same lines.
    """
    set_default_arrow_batch_limit(spark)
    deduped = dedup_lines(docs.select(DOCUMENTS_SCHEMA.names))
    should_keep = (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    return deduped.where(should_keep).select(DOCUMENTS_SCHEMA.names)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, per cluster sharing 80% of its 5-word shingles.

    A document with no words forms its own cluster.
    """
    set_default_arrow_batch_limit(spark)
    return drop_near_duplicates(docs.select(DOCUMENTS_SCHEMA.names))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the training mixture's source weights, emitting each row zero, one or two times.

    The null source has its own weight. Documents with no words are never sampled.
    """
    return mix_sources(docs.select(DOCUMENTS_SCHEMA.names), TRAINING_MIXTURE).select(
        DOCUMENTS_SCHEMA.names
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids` (empty for null text) and a checksum of the decoded text."""
    set_default_arrow_batch_limit(spark)
    tokenizer = WordTokenizer.load(TOKENIZER_FILE)
    return round_trip_documents(docs.select(DOCUMENTS_SCHEMA.names), tokenizer).select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = load_documents(spark, sf_dir)
    for _name, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
