"""Streaming bid metrics per auction, tolerant of out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.nulls import all_present, null_as_false
from gavelmart.functions.times import time_bucket_index, time_bucket_start
from gavelmart.operators.keys import filter_by_batch_keys
from gavelmart.operators.skew import partitioned_lookup
from gavelmart.plans.bidding import guards
from gavelmart.schemas import BID_ATTEMPTS, COUNT, ID, MONEY, TEXT, TIME, build_struct
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import plus, start_stream, merge_with_stored_totals

LEADING_BIDS = build_struct(
    item_id=ID, offers=COUNT, top_amount=MONEY, leader_id=TEXT, leader_seq=ID
)
HOURLY_ACTIVITY = build_struct(
    item_id=ID, hour_start=TIME, attempts=COUNT, bidders=COUNT, top_amount=MONEY
)

_HOUR_KEY = ["item_id", "hour_no"]
_HOURLY_BIDDERS = build_struct(item_id=ID, hour_no=COUNT, user_id=TEXT)


def leading_bids(
    attempts: DataFrame, auctions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `leading_bids`: each auction's offer count, highest offer and who made it first.

    An offer is an attempt with no null fields, placed within the auction period by someone other
    than the seller. The join runs inside the micro-batch, since Spark doesn't split skewed joins
    in a stateful stream.
    """
    is_excluded = null_as_false(
        guards.before_start() | guards.after_end() | guards.self_bid()
    )
    rank_key = struct(
        (-col("top_amount")).alias("minus_amount"), "leader_seq", "leader_id"
    )
    column_renames = {
        "amount": "top_amount",
        "seq": "leader_seq",
        "user_id": "leader_id",
    }
    leaders_table = KeyedTable("leading_bids", ["item_id"])

    def process_batch(
        batch_df: DataFrame, warehouse: Warehouse, change: Change
    ) -> None:
        complete_df = batch_df.where(all_present(*BID_ATTEMPTS.names))
        batch_totals_df = (
            partitioned_lookup(
                complete_df,
                filter_by_batch_keys(auctions, batch_df, "item_id"),
                "item_id",
                ["seq"],
            )
            .where(~is_excluded)
            .withColumnsRenamed(column_renames)
            .groupBy("item_id")
            .agg(count("*").alias("offers"), F.min(rank_key).alias("best"))
        )
        stored_df = leaders_table.near(warehouse, batch_df, LEADING_BIDS).withColumn(
            "best", rank_key
        )
        merge_fns = {"offers": plus, "best": least}
        leaders_df = merge_with_stored_totals(
            batch_totals_df, stored_df, ["item_id"], merge_fns
        ).select(
            "item_id",
            "offers",
            (-col("best.minus_amount")).alias("top_amount"),
            "best.*",
        )
        leaders_table.upsert(change, leaders_df.select(LEADING_BIDS.names))

    return start_stream(attempts, output_dir, process_batch, every)


def bid_activity(
    attempts: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_activity`: attempts, distinct bidders and top amount per auction and hour.

    `hour_bidders` tracks the bidders already counted, so that the distinct count stays exact.
    """
    bidders_table = KeyedTable("hour_bidders", _HOURLY_BIDDERS.names)
    activity_table = KeyedTable("hourly_activity", _HOUR_KEY)

    def process_batch(
        batch_df: DataFrame, warehouse: Warehouse, change: Change
    ) -> None:
        valid_df = batch_df.where(all_present("item_id", "bid_time"))
        valid_df = valid_df.withColumn(
            "hour_no", time_bucket_index(col("bid_time"), 60)
        )
        seen_bidders_df = bidders_table.near(warehouse, valid_df, _HOURLY_BIDDERS)
        user_totals_df = materialize(
            valid_df.groupBy(_HOURLY_BIDDERS.names)
            .agg(count("*").alias("attempts"), F.max("amount").alias("top_amount"))
            .join(
                seen_bidders_df.withColumn("counted", lit(True)),
                _HOURLY_BIDDERS.names,
                "left",
            )
        )
        is_new_bidder = all_present("user_id") & isnull("counted")
        bidders_table.upsert(
            change, user_totals_df.where(is_new_bidder).select(_HOURLY_BIDDERS.names)
        )
        batch_totals_df = user_totals_df.groupBy(*_HOUR_KEY).agg(
            F.sum("attempts").alias("attempts"),
            count_if(is_new_bidder).alias("bidders"),
            F.max("top_amount").alias("top_amount"),
        )
        merge_fns = {"attempts": plus, "bidders": plus, "top_amount": greatest}
        stored_df = activity_table.near(
            warehouse, user_totals_df, batch_totals_df.schema
        )
        hourly_df = merge_with_stored_totals(
            batch_totals_df, stored_df, _HOUR_KEY, merge_fns
        )
        hourly_df = hourly_df.withColumn(
            "hour_start", time_bucket_start(col("hour_no"), 60)
        )
        activity_table.upsert(
            change, hourly_df.select(*HOURLY_ACTIVITY.names, "hour_no")
        )

    return start_stream(attempts, output_dir, process_batch, every)
