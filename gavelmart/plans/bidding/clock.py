"""The global site clock, driven by tick events that share the `seq` counter with bid attempts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    unix_micros,
    when,
)

from gavelmart.functions.nulls import null_as_false
from gavelmart.functions.times import to_utc_timestamp, time_literal
from gavelmart.operators import running
from gavelmart.operators.skew import partitioned_lookup
from gavelmart.sources.tables import select_single_row

# Snapshot time of the stored tables, and the initial clock time of a new database.
CLOCK_START = datetime(2001, 12, 20, 0, 0, 1)


def create_clock_table(spark: SparkSession, time: datetime = CLOCK_START) -> DataFrame:
    """Create a single-row clock table set to the given time."""
    return select_single_row(spark, time_literal(time).alias("clock_time"))


def advance_clock(ticks: DataFrame, start: datetime = CLOCK_START) -> DataFrame:
    """For each tick, return whether it advanced the clock and the resulting clock time."""
    tick_time = col("tick_time")
    with_running_max = running.with_earlier(
        ticks, None, ["seq"], {"latest": running.greatest(tick_time)}
    )
    clock_before = greatest("latest", time_literal(start))
    return with_running_max.select(
        "seq",
        tick_time,
        null_as_false(tick_time > clock_before).alias("accepted"),
        greatest(clock_before, tick_time).alias("clock_after"),
    )


def final_clock(
    ticks: DataFrame, start: datetime = CLOCK_START, forward_only: bool = True
) -> DataFrame:
    """Return the single-row clock table after applying all ticks."""
    tick_time = col("tick_time")
    if forward_only:
        clock_time = greatest(F.max(tick_time), time_literal(start))
    else:
        clock_time = coalesce(max_by(tick_time, "seq"), time_literal(start))
    return ticks.where(tick_time.isNotNull()).agg(clock_time.alias("clock_time"))


def union_with_ticks(events: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union events and ticks into one feed, with an `is_tick` flag to distinguish them."""
    return events.withColumn("is_tick", lit(False)).unionByName(
        ticks.select("seq", "tick_time", lit(True).alias("is_tick")),
        allowMissingColumns=True,
    )


def with_clock_time(
    events: DataFrame,
    ticks: DataFrame,
    start: datetime = CLOCK_START,
    forward_only: bool = True,
) -> DataFrame:
    """Add the `clock_time` at which each event arrived, based on the ticks with a smaller `seq`.

    This is an as-of join: events and ticks are merged into one sequence and range-partitioned by
    `seq`. If `forward_only` is false, a tick may also move the clock backward.
    """
    merged = union_with_ticks(events, ticks)
    aggregate_fn = running.greatest if forward_only else running.latest
    combine_fn = greatest if forward_only else coalesce
    timestamped = running.with_earlier(
        merged, None, ["seq", "is_tick"], {"set_to": aggregate_fn(col("tick_time"))}
    )
    return timestamped.where(~col("is_tick")).select(
        *events.columns, combine_fn("set_to", time_literal(start)).alias("clock_time")
    )


def with_clock_match_flag(
    attempts: DataFrame,
    ticks: DataFrame,
    start: datetime = CLOCK_START,
    forward_only: bool = True,
) -> DataFrame:
    """Add `is_punctual`, which is true if an attempt's `bid_time` equals `clock_time` on arrival.

    With a forward-only clock, each time is valid for a single `seq` interval: from its first tick
    until the first tick with a later time. Only the ticks need sorting, and attempts are joined to
    the intervals on `bid_time`.
    """
    if not forward_only:
        timestamped = with_clock_time(attempts, ticks, start, forward_only)
        return timestamped.withColumn(
            "is_punctual", null_as_false(expr("bid_time = clock_time"))
        )
    start_time = time_literal(start)
    bid_time = col("bid_time")
    initial_tick = select_single_row(
        ticks.sparkSession, start_time.alias("bid_time"), lit(None).alias("seq")
    )
    clock_updates = initial_tick.union(
        ticks.where(col("tick_time") > start_time).select("tick_time", "seq")
    )
    clock_updates = clock_updates.withColumns(
        {"clock": lit(0), "age": -unix_micros(to_utc_timestamp(bid_time))}
    )
    aggregates = {
        "until": running.least(col("seq")),
        "next_age": running.greatest(col("age")),
    }
    intervals = (
        running.with_earlier(clock_updates, "clock", ["age", "seq"], aggregates)
        .where(~equal_null("age", "next_age"))
        .select(bid_time, "age", col("seq").alias("since"), "until")
    )
    is_mismatch = null_as_false(expr("seq <= since OR seq > until")) | isnull("age")
    joined = partitioned_lookup(attempts, intervals, "bid_time", ["seq"], "left")
    return joined.select(*attempts.columns, (~is_mismatch).alias("is_punctual"))


def find_clock_mismatches(
    attempts: DataFrame, ticks: DataFrame, start: datetime = CLOCK_START
) -> DataFrame:
    """Return the attempts whose `bid_time` is `behind` or `ahead` of the clock."""
    bid_time = col("bid_time")
    clock_time = col("clock_time")
    timestamped_attempts = attempts.select("seq", "bid_time").where(
        bid_time.isNotNull()
    )
    return (
        with_clock_time(timestamped_attempts, ticks, start)
        .where(bid_time != clock_time)
        .withColumn(
            "direction", when(bid_time < clock_time, "behind").otherwise("ahead")
        )
    )
