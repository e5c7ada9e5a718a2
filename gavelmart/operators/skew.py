"""Data skew handling: splittable joins and range segmentation of hot keys.

Key sizes and range boundaries are estimated from a sample, as in any range partitioning. They only
affect how work is distributed across tasks: every row is processed, and results do not depend on
the estimates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from gavelmart.functions.nulls import null_as_false
from gavelmart.functions.times import to_utc_timestamp
from gavelmart.schemas import TIME
from gavelmart.sources.files import get_input_size_bytes
from gavelmart.sources.scratch import materialize

HOT_KEY_SETTING = "spark.gavelmart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000
TASK_ROWS_SETTING = "spark.gavelmart.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Upper bound on the number of hot keys, range boundaries in a plan and summary rows per key.
MAX_SEGMENTS = 2**17

_PROBES_PER_SEGMENT = 100
# Approximate size of a narrow row in Parquet.
_BYTES_PER_ROW = 10


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a column and their estimated total row count."""

    column: str
    values: tuple
    rows: int

    @property
    def mask(self) -> Column:
        """A predicate that is true for rows with a hot key."""
        key = col(self.column)
        is_hot = null_as_false(
            key.isin([value for value in self.values if value is not None])
        )
        return is_hot | key.isNull() if None in self.values else is_hot


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. An aggregation on the same
    key, before or after the join, would silently disable that. Adding the key's hash to the join
    keys gives the join its own partitioning. A table Spark measures as small is still broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(rows.dtypes)

    def with_key_hash(df: DataFrame) -> DataFrame:
        # Cast first, because equal numbers of different types hash differently.
        return df.withColumn(
            "_route", F.hash(*(col(key).try_cast(dtypes[key]) for key in keys))
        )

    return (
        with_key_hash(rows)
        .join(with_key_hash(table), ["_route", *keys], how)
        .drop("_route")
    )


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Partition about `row_count` rows by `keys`, in tasks of about `spark.gavelmart.taskRows`.

    Spark has a fixed number of partitions and merges them by their compressed size, which says
    little about a task that sorts its rows many times over. Here more rows make more tasks instead.
    """
    spark = rows.sparkSession
    num_tasks = _task_count(spark, row_count)
    if num_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism), *keys
    )


def partitioned_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    order: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left `lookup` using `repartition_by_size`, splitting hot keys by `order`."""
    # Identify hot keys by hash, because timezone-naive timestamps don't round-trip through Python.
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType))
    rows = rows.withColumn("_route", key_hash)
    table = table.withColumn("_route", key_hash)
    keys, row_count = [key], rows.count()
    if hot_keys := find_hot_keys(rows, "_route"):
        rows = with_segments(rows, order, rows, hot_keys)
        table = replicate_hot_keys(table, hot_keys)
        keys.append("_segment")
    repartitioned = repartition_by_size(rows.drop("_route"), keys, row_count)
    return repartitioned.join(table.drop("_route"), keys, how).drop("_segment")


def should_check_skew(rows: DataFrame) -> bool:
    """Return whether the input files of `rows` are large enough to justify hot key detection."""
    return (
        get_input_size_bytes(rows)
        >= _get_hot_key_threshold(rows.sparkSession) * _BYTES_PER_ROW
    )


def find_hot_keys(rows: DataFrame, column: str) -> HotKeys | None:
    """Return the values of `column` (including null) that need splitting, or None if none do.

    A value is hot if its row count exceeds both `spark.gavelmart.hotKeyRows` and one segment's
    share of all rows, so fewer than `MAX_SEGMENTS` values are ever collected to the driver.
    """
    if not should_check_skew(rows):
        return None
    spark = rows.sparkSession
    threshold = _get_hot_key_threshold(spark)
    fraction = min(1.0, _PROBES_PER_SEGMENT / threshold)
    key_sizes = (
        rows.select(column)
        .sample(fraction, seed=0)
        .groupBy(column)
        .agg((count("*") / fraction).alias("size"))
    )
    segment_rows = least(
        F.sum("size") / _max_segment_count(spark), lit(_get_rows_per_task(spark))
    )
    target_size = key_sizes.agg(
        greatest(segment_rows, F.sum("size") / MAX_SEGMENTS)
    ).scalar()
    hot_sizes = key_sizes.where(
        col("size") > greatest(lit(threshold), target_size)
    ).collect()
    if not hot_sizes:
        return None
    values, counts = zip(*hot_sizes)
    return HotKeys(column, values, math.ceil(sum(counts)))


def with_segments(
    rows: DataFrame,
    order: Sequence[str],
    sized_by: DataFrame,
    hot_keys: HotKeys | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add a `_segment` ID that splits the rows into small ranges and is non-decreasing in `order`.

    If `hot_keys` is given, only their rows are split and all others go to segment 0. A numeric or
    timestamp first order column, which should have few duplicates, is bucketed without a shuffle
    using boundaries sampled from `sized_by`. Any other order is range-partitioned once. Pass the
    `row_count` of `sized_by`, if known, to avoid counting it.
    """
    if hot_keys is None:
        row_count = sized_by.count() if row_count is None else row_count
        should_split = lit(True)
    else:
        row_count = hot_keys.rows
        should_split = hot_keys.mask
        order = [name for name in order if name != hot_keys.column]
    num_segments = _segment_count(rows.sparkSession, row_count)
    first_col = col(order[0])
    dtype = rows.schema[order[0]].dataType
    if dtype == TIME or isinstance(dtype, NumericType):
        sort_key = when(
            should_split, to_utc_timestamp(first_col) if dtype == TIME else first_col
        )
        boundaries = compute_range_boundaries(
            sized_by, sort_key, num_segments, row_count
        )
        return with_range_id(rows, "_segment", sort_key, boundaries)
    partitioned = rows.where(should_split).repartitionByRange(
        num_segments, *map(asc_nulls_last, order)
    )
    segmented = materialize(partitioned.withColumn("_segment", spark_partition_id()))
    return segmented.union(rows.where(~should_split).withColumn("_segment", lit(0)))


def replicate_hot_keys(table: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replicate each hot key's rows once per segment, for a join on the key and `_segment`."""
    all_segments = sequence(
        lit(0), lit(_segment_count(table.sparkSession, hot_keys.rows) - 1)
    )
    row_segments = when(hot_keys.mask, all_segments).otherwise(lit([0]))
    return table.withColumn("_segment", explode(row_segments))


def compute_range_boundaries(
    rows: DataFrame, sort_key: Column, num_ranges: int, row_count: int
) -> list[float]:
    """Return ascending values of the numeric `sort_key` that split the rows roughly evenly."""
    if num_ranges < 2:
        return []
    fraction = min(1.0, _PROBES_PER_SEGMENT * num_ranges / max(row_count, 1))
    quantiles = expr(
        f"array({', '.join(f'{i / num_ranges}D' for i in range(1, num_ranges))})"
    )
    sample = rows.select(sort_key.cast("double").alias("position")).sample(
        fraction, seed=0
    )
    boundaries = sample.agg(
        percentile_approx("position", quantiles, 10 * num_ranges)
    ).first()[0]
    return sorted(
        {boundary for boundary in boundaries or [] if math.isfinite(boundary)}
    )


def with_range_id(
    rows: DataFrame, name: str, sort_key: Column, boundaries: list[float]
) -> DataFrame:
    """Add column `name`: the number of ascending `boundaries` <= `sort_key`, or 0 if it is null."""
    if not boundaries:
        return rows.withColumn(name, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_position",
        outputCol="_range",
        handleInvalid="keep",
    )
    input_df = rows.withColumn(
        "_position", coalesce(sort_key.cast("double"), lit(-math.inf))
    )
    return bucketizer.transform(input_df).select(
        *rows.columns, col("_range").cast("int").alias(name)
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _task_count(spark: SparkSession, rows: int) -> int:
    return min(math.ceil(rows / _get_rows_per_task(spark)), MAX_SEGMENTS)


def _max_segment_count(spark: SparkSession) -> int:
    """Allow several segments per shuffle task; more don't help as long as each fits in a task."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        8 * max(num_partitions, spark.sparkContext.defaultParallelism), MAX_SEGMENTS
    )


def _segment_count(spark: SparkSession, rows: int) -> int:
    """Choose a segment count. Hash partitioning only balances with several segments per core."""
    target = max(
        math.ceil(rows / _get_hot_key_threshold(spark)),
        4 * spark.sparkContext.defaultParallelism,
    )
    return max(min(target, _max_segment_count(spark)), _task_count(spark, rows))
