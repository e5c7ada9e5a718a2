"""Deduplication by key, and matching an incoming batch's keys against stored tables.

Deduplication uses an aggregate rather than a window, so map-side partial aggregation reduces a hot
key to one candidate per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    log2,
    min_by,
    percentile_approx,
    sha2,
    signum,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType

from gavelmart.operators.skew import lookup
from gavelmart.schemas import TIME
from gavelmart.sources.files import get_input_size_bytes

_SIZE_RATIO_THRESHOLD = 4
# Below this size, a full scan is faster than computing the data-skipping filter.
_WORTH_SKIPPING_BYTES = 2**20
# Number of ranges used to summarize a batch's keys. Outliers add at most 128 more.
_KEY_RANGES = 32


def first_per_key(df: DataFrame, key_cols: Sequence[str], rank: Column) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the row with the lowest `rank`."""
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        min_by(struct(*value_cols), rank).alias("_row")
    )
    return deduplicated.select(*key_cols, "_row.*").select(df.columns)


def mark_first(df: DataFrame, key_cols: Sequence[str], rank: Column) -> DataFrame:
    """Flag duplicates by adding `variants`, the number of rows sharing the key, and `kept`.

    The row with the lowest `rank` is kept; ranks must be unique within a key. A row with a null
    rank or a null in its key is never treated as a duplicate. Only duplicated keys are joined back,
    so mostly clean data can avoid a shuffle of the full rows.
    """
    duplicate_keys = (
        df.groupBy(*key_cols)
        .agg(count(rank).alias("_variants"), F.min(rank).alias("_first"))
        .where(col("_variants") > 1)
    )
    has_duplicates = rank.isNotNull() & col("_first").isNotNull()
    return lookup(df, duplicate_keys, key_cols, "left").select(
        *df.columns,
        when(has_duplicates, col("_variants")).otherwise(1).alias("variants"),
        (~has_duplicates | (rank == col("_first"))).alias("kept"),
    )


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, *key_cols: str
) -> DataFrame:
    """Return a superset of the rows in `table` whose key appears in `batch`.

    Spark can't broadcast the preserved side of an outer join, so even a tiny batch would trigger a
    shuffle of the whole table. The table is therefore pre-filtered when it is much larger.
    """
    if get_input_size_bytes(table) <= _SIZE_RATIO_THRESHOLD * get_input_size_bytes(
        batch
    ):
        return table
    pruned = filter_by_key_ranges(table, batch, *key_cols)
    return lookup(pruned, batch.select(*key_cols).distinct(), key_cols, "left_semi")


def filter_by_key_ranges(
    table: DataFrame, batch: DataFrame, *key_cols: str
) -> DataFrame:
    """Return a superset of the rows in `table` whose key appears in `batch`, using range filters.

    The batch's keys are split into a few ranges, whose bounds are pushed down to the scan as
    literals. Parquet then skips files and pages outside those ranges, which is most of a table
    sorted by the key. Integer keys are also bucketed by distance from the median, so that an
    outlier, such as a late bid's key, doesn't widen a range to cover everything in between.
    """
    if get_input_size_bytes(table) < _WORTH_SKIPPING_BYTES:
        return table
    dtypes = dict(batch.dtypes)
    bound_specs = [(name, ">=", F.min) for name in key_cols] + [
        (name, "<=", F.max) for name in key_cols
    ]
    batch_keys = batch.select(*key_cols).dropna().distinct()
    ranges = (
        batch_keys.repartitionByRange(_KEY_RANGES, *key_cols)
        .withColumn(
            "_range",
            struct(
                spark_partition_id(), _median_distance_bucket(batch_keys, key_cols[0])
            ),
        )
        .groupBy("_range")
        .agg(*(F.hex(agg_fn(name).cast("string")) for name, _, agg_fn in bound_specs))
        .collect()
    )

    def build_range_predicate(columns: Sequence[str]) -> str:
        predicates = (
            " AND ".join(
                f"{name} {op} cast(string(X'{value}') AS {dtypes[name]})"
                for (name, op, _), value in zip(bound_specs, bounds)
                if name in columns
            )
            for _, *bounds in ranges
        )
        return " OR ".join(predicates) or "false"

    # Spark only propagates a filter to the other side of a join if it references a single column.
    return table.where(build_range_predicate(key_cols[:1])).where(
        build_range_predicate(key_cols)
    )


def find_new_rows(df: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """Return rows with no null-safe exact match in `stored`. `id_col` must be non-null.

    Rows are compared by hash to avoid shuffling the stored table's long text columns.
    """
    row_struct = struct(
        *(_to_lossless_column(df, name).alias(name) for name in df.columns)
    )
    row_hash = unhex(sha2(to_json(row_struct), 256)).alias("_digest")
    stored_hashes = filter_by_batch_keys(stored, df, id_col).select(row_hash)
    return (
        df.select("*", row_hash)
        .join(stored_hashes, "_digest", "left_anti")
        .select(df.columns)
    )


def _median_distance_bucket(df: DataFrame, col_name: str) -> Column:
    """Return the signed bit length of an integer's distance from the median; 0 for other types."""
    if not isinstance(df.schema[col_name].dataType, IntegralType):
        return lit(0)
    distance = (
        col(col_name).cast("double") - df.agg(percentile_approx(col_name, 0.5)).scalar()
    )
    return signum(distance) * ceil(log2(F.abs(distance) + 1))


def _to_lossless_column(df: DataFrame, col_name: str) -> Column:
    """Cast a timestamp column to string, since `to_json` would truncate it to milliseconds."""
    return (
        col(col_name).cast("string")
        if df.schema[col_name].dataType == TIME
        else col(col_name)
    )
