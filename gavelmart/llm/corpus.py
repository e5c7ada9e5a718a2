"""Corpus table loaders, the document key, and helpers for joining results back to documents."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long")
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOC_KEY_COLUMNS = ("doc_rank", "doc_hash")

_MAX_RANK = 2**63 - 1


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which has a 0 or 1 `quality` label for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `conversations` table, which has a `role` and `text` per `conv_id` and `turn`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def document_key(*extra_cols: Column) -> list[Column]:
    """Build the non-null `DOC_KEY_COLUMNS`, which identify a document and define its sort order.

    Rows with the same `doc_id` are distinct documents if their text or `extra_cols` differ.
    """
    doc_id = col("doc_id").cast("long")
    content_cols = [col("text"), *extra_cols]
    null_flags = [column.isNull() for column in (doc_id, *content_cols)]
    return [
        coalesce(doc_id, lit(_MAX_RANK)).alias("doc_rank"),
        xxhash64(*null_flags, *content_cols).alias("doc_hash"),
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def apply_document_results(
    docs: DataFrame,
    results: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Left-join `results` to `docs` as a struct, then transform or filter with `apply_fn`.

    `results` must have at most one row per `document_key(*extra_cols)`. The struct is null for
    unmatched documents. Texts are shuffled at most once, and not at all if Spark broadcasts
    `results`.
    """
    result_col = temp_column_name()
    join_keys = [temp_column_name() for _ in DOC_KEY_COLUMNS]
    packed = results.select(*DOC_KEY_COLUMNS, struct("*")).toDF(*join_keys, result_col)
    joined = docs.withColumns(dict(zip(join_keys, document_key(*extra_cols)))).join(
        packed, join_keys, "left"
    )
    return apply_fn(joined, col(result_col)).drop(*join_keys, result_col)


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
