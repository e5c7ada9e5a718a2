"""Aggregation over a join on one equality and two inequalities, without materializing the pairs.

Right rows are indexed in order of their join key and first comparison column. For any left row, the
right rows that satisfy the equality and the first inequality then form a contiguous index range.
Indices are grouped into power-of-two bins, as in a segment tree, so any range decomposes into a few
whole bins. Within each bin, the second inequality is evaluated as a running aggregate.

A key with n rows therefore produces O(n log n) narrow rows, whereas a plain join would compare
O(n^2) pairs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    log2,
    sequence,
    shiftleft,
    stack,
    struct,
    unix_micros,
    when,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.times import to_utc_timestamp
from gavelmart.operators import running
from gavelmart.operators.running import RunningAggregate
from gavelmart.operators.skew import lookup
from gavelmart.schemas import DATE, ID, TIME
from gavelmart.sources.scratch import materialize

# Number of low-order bits in a bin ID that store its level (log2 of the bin size).
_LEVEL_BITS = 6


@dataclass(frozen=True)
class Inequality:
    """The join condition `right op left` on two timestamp, date or non-NaN numeric columns."""

    right: str
    op: str
    left: str

    def __post_init__(self) -> None:
        if self.op not in ("<", "<=", ">", ">="):
            raise ValueError(f"need <, <=, > or >=, not {self.op}")

    def place(self, df: DataFrame, is_right: bool, id_col: str) -> Column:
        """Build a sort key that puts a right row before a left row if and only if they match."""
        name = self.right if is_right else self.left
        value = col(name)
        data_type = df.schema[name].dataType
        if data_type in (TIME, DATE):
            value = unix_micros(to_utc_timestamp(value.cast(TIME)))
        if self.op.startswith(">"):
            value = -(value.cast("decimal(20,0)") if data_type == ID else value)
        tiebreaker = lit(is_right != self.op.endswith("=")).alias("is_later")
        return struct(value.alias("value"), tiebreaker, col(id_col).alias("id"))


def aggregate_matches(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    conditions: tuple[Inequality, Inequality],
    aggregates: Mapping[str, RunningAggregate],
    id_col: str,
    other_than_itself: bool = False,
) -> DataFrame:
    """Add to each left row the `aggregates` of right rows matching on `join_key` and `conditions`.

    Each aggregate is a `running.total`, `least` or `greatest` over a right-side value. Rows with a
    null join key or comparison value never match. `id_col` must be non-null and unique on each
    side. In a self-join, `other_than_itself` prevents a row from matching itself.
    """

    def build_events(df: DataFrame, is_right: bool, *values: Column) -> DataFrame:
        compare_cols = (cond.right if is_right else cond.left for cond in conditions)
        first_sort_key, second_sort_key = (
            cond.place(df, is_right, id_col) for cond in conditions
        )
        return df.where(all_present(join_key, *compare_cols)).select(
            struct(col(join_key).alias("key"), first_sort_key.alias("first")).alias(
                "in_order"
            ),
            second_sort_key.alias("in_bin"),
            lit(is_right).alias("is_right"),
            *values,
        )

    values = [agg.value.alias(f"value_{name}") for name, agg in aggregates.items()]
    event_dfs = build_events(right, True, *values), build_events(left, False)
    indexed = _with_index_ranges(
        DataFrame.unionByName(*event_dfs, allowMissingColumns=True)
    )
    binned_dfs = _assign_right_bins(indexed), _assign_left_bins(
        indexed, other_than_itself
    )
    binned = DataFrame.unionByName(*binned_dfs, allowMissingColumns=True)

    partial_aggs, final_aggs = {}, []
    for name, agg in aggregates.items():
        partial_aggs[f"part_{name}"] = replace(agg, value=col(f"value_{name}"))
        final_aggs.append(agg.over_frame(col(f"part_{name}")).alias(name))
    partials = running.with_earlier(binned, "bin", ["in_bin"], partial_aggs).where(
        ~col("is_right")
    )
    merged = partials.groupBy(col("in_bin.id").alias(id_col)).agg(*final_aggs)
    with_defaults = {
        name: agg.combine(lit(None), col(name)) for name, agg in aggregates.items()
    }
    return (
        left.join(merged, id_col, "left")
        .withColumns(with_defaults)
        .select(*left.columns, *aggregates)
    )


def _with_index_ranges(events: DataFrame) -> DataFrame:
    """Add `number`, the count of preceding right rows, and the key's range [`start`, `stop`)."""
    right_indicator = col("is_right").cast("long")
    ordered = running.with_earlier(
        events, None, ["in_order"], {"number": running.total(right_indicator)}
    )
    indexed = materialize(
        ordered.withColumn("key", col("in_order.key")).drop("in_order")
    )
    key_ranges = indexed.groupBy("key").agg(
        F.min("number").alias("start"),
        F.max(col("number") + right_indicator).alias("stop"),
    )
    return materialize(lookup(indexed, key_ranges, "key").drop("key"))


def _assign_right_bins(indexed: DataFrame) -> DataFrame:
    """Assign each right row to one `bin` per level, skipping bins that cross a key boundary."""
    index = col("number")
    bin_start = index - index % col("size")
    return (
        _with_levels(indexed.where("is_right"))
        .where((bin_start >= col("start")) & (bin_start + col("size") <= col("stop")))
        .withColumn("bin", _bin_id(expr("number DIV size")))
        .drop("number", "start", "stop", "level", "size")
    )


def _assign_left_bins(indexed: DataFrame, other_than_itself: bool) -> DataFrame:
    """Decompose each left row's index range into the largest bins, at most two per level."""
    ranges = indexed.where(~col("is_right")).withColumn("stop", col("number"))
    if other_than_itself:
        self_indices = indexed.where("is_right").select(
            "start", "in_bin.id", col("number").alias("own")
        )
        split_ranges = stack(
            lit(2), "start", least("own", "stop"), col("own") + 1, "stop"
        )
        joined = ranges.withColumn("id", col("in_bin.id")).join(
            self_indices, ["start", "id"], "left"
        )
        ranges = joined.select(
            "in_bin", "is_right", split_ranges.alias("start", "stop")
        )
    first_bin = expr("(start + size - 1) DIV size")
    last_bin = expr("stop DIV size - 1")
    # Skip a bin if its sibling is also in the range, since their parent bin covers both.
    unpaired_bins = array(
        when(first_bin % 2 == 1, first_bin), when(last_bin % 2 == 0, last_bin)
    )
    return (
        _with_levels(ranges.where(col("start") < col("stop")))
        .where(first_bin <= last_bin)
        .withColumn("taken", explode(unpaired_bins))
        .where(all_present("taken"))
        .select(_bin_id(col("taken")).alias("bin"), "in_bin", "is_right")
    )


def _with_levels(df: DataFrame) -> DataFrame:
    """Explode each row by every bin `level` and `size` that could fit in [`start`, `stop`)."""
    max_level = log2(col("stop") - col("start") + 0.5).cast("int")
    exploded = df.withColumn("level", explode(sequence(lit(0), max_level)))
    return exploded.withColumn("size", expr("shiftleft(1L, level)"))


def _bin_id(index: Column) -> Column:
    return shiftleft(index, _LEVEL_BITS) + col("level")
