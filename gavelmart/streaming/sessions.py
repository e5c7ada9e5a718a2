"""Sessionize each user's bid attempts, merging sessions when a late bid bridges two of them.

Spark's `session_window` doesn't support update mode and sends all of a user's rows to one task.
Here a single shuffle by user both assigns sessions and counts their distinct items. To handle skew,
a hot user's attempts are pre-aggregated into time slots as long as the session gap, since one slot
can't contain two sessions. That leaves at most one row per slot, however often the user bids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    make_dt_interval,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.nulls import all_present, null_as_false
from gavelmart.functions.times import time_bucket_index
from gavelmart.operators.keys import filter_by_batch_keys
from gavelmart.operators.skew import find_hot_keys, lookup, repartition_by_size
from gavelmart.schemas import COUNT, ID, TEXT, TIME, build_struct
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import start_stream

SESSIONS = build_struct(
    user_id=TEXT, session_start=TIME, session_end=TIME, attempts=COUNT, item_count=COUNT
)

# The key is unique because no two sessions of a user can end in the same slot.
_SESSIONS_TABLE = KeyedTable("sessions", ["user_id", "end_slot"])
_BID_EVENTS = build_struct(user_id=TEXT, bid_time=TIME, item_id=ID)


def bidder_sessions(
    attempts: DataFrame,
    output_dir: str,
    gap_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `sessions` table, splitting on inactivity longer than `gap_minutes`.

    Each attempt is appended to `visits`, in files sorted by user. Each micro-batch recomputes the
    sessions of its users from that table and leaves other users' sessions unchanged.
    """

    def process_batch(batch: DataFrame, tables: Warehouse, change: Change) -> None:
        if _SESSIONS_TABLE.name in tables and "visits" not in tables:
            raise RuntimeError(
                "these sessions have no visits; replay the input into a new folder"
            )
        valid_attempts = batch.where(all_present("user_id", "bid_time")).select(
            _BID_EVENTS.names
        )
        change.append("visits", valid_attempts, by=["user_id", "bid_time"])
        new_visits = change.written("visits")
        stored_visits = filter_by_batch_keys(
            tables.read("visits", new_visits.schema), new_visits, "user_id"
        )
        visits = new_visits.withColumn("is_new", lit(True)).unionByName(
            stored_visits.withColumn("is_new", lit(False))
        )
        end_slot = time_bucket_index(col("session_end"), gap_minutes)
        updated_sessions = _sessionize(visits, gap_minutes).withColumn(
            "end_slot", end_slot
        )

        def replace_user_sessions(stored_sessions: DataFrame) -> DataFrame:
            batch_users = new_visits.select("user_id").distinct()
            return lookup(
                stored_sessions, batch_users, "user_id", "left_anti"
            ).unionByName(updated_sessions)

        if _SESSIONS_TABLE.name in tables:
            _SESSIONS_TABLE.revise(change, new_visits, replace_user_sessions)
        else:
            _SESSIONS_TABLE.upsert(change, updated_sessions)

    return start_stream(attempts, output_dir, process_batch, every)


def _sessionize(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """Compute all sessions for users with at least one visit flagged `is_new`."""
    hot_keys = find_hot_keys(visits, "user_id")
    row_count = visits.count()
    if hot_keys is None:
        return _sessionize_by_user(visits, gap_minutes, row_count)
    non_hot_sessions = _sessionize_by_user(
        visits.where(~hot_keys.mask), gap_minutes, row_count
    )
    return non_hot_sessions.unionByName(
        _sessionize_by_slot(visits.where(hot_keys.mask), gap_minutes)
    )


def _sessionize_by_user(
    visits: DataFrame, gap_minutes: int, row_count: int
) -> DataFrame:
    partitioned_visits = repartition_by_size(visits, ["user_id"], row_count)
    return (
        _assign_session_numbers(partitioned_visits, "bid_time", "bid_time", gap_minutes)
        .groupBy("user_id", "session")
        .agg(*_session_aggregates("bid_time", "bid_time", count("*")), _item_count())
        .drop("session")
    )


def _sessionize_by_slot(visits: DataFrame, gap_minutes: int) -> DataFrame:
    def slot_index(time_col: str) -> Column:
        return time_bucket_index(col(time_col), gap_minutes)

    visits = visits.withColumn("slot", slot_index("bid_time"))
    slots = visits.groupBy("user_id", "slot").agg(
        *_session_aggregates("bid_time", "bid_time", count("*")),
        F.max("is_new").alias("is_new")
    )
    sessions_by_slot = materialize(
        _assign_session_numbers(slots, "session_start", "session_end", gap_minutes)
        .groupBy("user_id", "session")
        .agg(*_session_aggregates("session_start", "session_end", F.sum("attempts")))
        .withColumn(
            "slot",
            explode(sequence(slot_index("session_start"), slot_index("session_end"))),
        )
    )
    sessionized_visits = lookup(visits, sessions_by_slot, ["user_id", "slot"])
    return sessionized_visits.groupBy(*SESSIONS.names[:-1]).agg(_item_count())


def _assign_session_numbers(
    intervals: DataFrame, start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    """Add a `session` number to each interval, keeping only users with an `is_new` row."""
    ordered_window = Window.partitionBy("user_id").orderBy(start_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    session_expiry = lag(end_col).over(ordered_window) + make_dt_interval(
        mins=lit(gap_minutes)
    )
    starts_session = null_as_false(col(start_col) > session_expiry).cast("int")
    return (
        intervals.withColumns(
            {"opens": starts_session, "is_active": F.max("is_new").over(full_window)}
        )
        .where("is_active")
        .withColumn("session", F.sum("opens").over(ordered_window))
    )


def _session_aggregates(start_col: str, end_col: str, attempts: Column) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
        attempts.alias("attempts"),
    ]


def _item_count() -> Column:
    return count_distinct("item_id").alias("item_count")
