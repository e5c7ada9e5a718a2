"""Streaming metrics on the lag between bid times and the auction clock."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.times import hour_start, seconds_between
from gavelmart.plans.bidding.clock import CLOCK_START, with_clock_time, union_with_ticks
from gavelmart.schemas import COUNT, TIME, build_struct
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import start_stream

HOURLY_LAG = build_struct(
    clock_hour=TIME, on_time=COUNT, behind=COUNT, ahead=COUNT, max_lag_seconds=COUNT
)

_LAST_ATTEMPT_PROPERTY = "last_attempt_seq"
_FEED_OFFSET_PROPERTIES = ("last_tick_seq", _LAST_ATTEMPT_PROPERTY)


def clock_lag(
    attempts: DataFrame,
    ticks: DataFrame,
    output_dir: str,
    start: datetime = CLOCK_START,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `hourly_lag`: counts of bids on time, behind or ahead of the clock, per clock hour.

    Each stream must arrive in `seq` order, but either may run ahead of the other. Events past the
    watermark (the `seq` both have reached) are buffered in `waiting`. Buffered attempts are counted
    provisionally and recomputed once more ticks arrive. Ticks up to the watermark are compacted
    into one row of that table. While one feed is stalled, a batch only adds its own events and
    their counts.
    """
    events_df = union_with_ticks(attempts.select("seq", "bid_time"), ticks)
    is_tick, seq = col("is_tick"), col("seq")

    def process_batch(
        batch_df: DataFrame, warehouse: Warehouse, change: Change
    ) -> None:
        max_seqs = batch_df.agg(
            F.max(when(is_tick, seq)), F.max(when(~is_tick, seq))
        ).first()
        new_offsets = {
            key: str(offset)
            for key, offset in zip(_FEED_OFFSET_PROPERTIES, max_seqs)
            if offset is not None
        }
        change.properties.update(new_offsets)
        watermark = _get_seq_watermark(change.properties)
        combined_df = batch_df.unionByName(
            warehouse.read("waiting", if_missing=batch_df.schema)
        )
        is_stalled = watermark == _get_seq_watermark(warehouse.properties)
        is_finalized = lit(False) if is_stalled else seq <= watermark
        if is_stalled:
            change.append("waiting", batch_df)
            if _LAST_ATTEMPT_PROPERTY not in new_offsets:
                return
        else:
            finalized_ticks = combined_df.where(is_finalized & is_tick).groupBy(
                "is_tick"
            )
            compacted_tick_df = finalized_ticks.agg(
                *(F.max(name).alias(name) for name in ("seq", "tick_time"))
            )
            buffer_df = combined_df.where(~is_finalized).unionByName(
                compacted_tick_df, allowMissingColumns=True
            )
            change.replace("waiting", buffer_df)

        bid_times_df = (
            (batch_df if is_stalled else combined_df).select("seq", "bid_time").dropna()
        )
        lag_df = _aggregate_lag_by_hour(
            with_clock_time(bid_times_df, combined_df.where(is_tick), start),
            is_finalized,
        )
        stored_df = warehouse.read("hour_parts", lag_df.schema).where(
            col("settled") | is_stalled
        )
        change.replace(
            "hour_parts",
            _merge_lag_aggregates(lag_df.union(stored_df), "clock_hour", "settled"),
        )
        change.replace(
            "hourly_lag", _merge_lag_aggregates(change.read("hour_parts"), "clock_hour")
        )

    return start_stream(events_df, output_dir, process_batch, every)


def _get_seq_watermark(properties: dict[str, str]) -> int | None:
    """Return the highest `seq` that both feeds have reached, or None until both have started."""
    offsets = [properties.get(key) for key in _FEED_OFFSET_PROPERTIES]
    return None if None in offsets else min(map(int, offsets))


def _aggregate_lag_by_hour(bids_df: DataFrame, is_finalized: Column) -> DataFrame:
    bid_time = col("bid_time")
    clock_time = col("clock_time")
    return bids_df.select(
        hour_start(clock_time).alias("clock_hour"),
        is_finalized.alias("settled"),
        (bid_time == clock_time).cast("bigint").alias("on_time"),
        (bid_time < clock_time).cast("bigint").alias("behind"),
        (bid_time > clock_time).cast("bigint").alias("ahead"),
        greatest(seconds_between(bid_time, clock_time), lit(0)).alias(
            "max_lag_seconds"
        ),
    )


def _merge_lag_aggregates(partials_df: DataFrame, *key_columns: str) -> DataFrame:
    return partials_df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in ("on_time", "behind", "ahead")),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )
