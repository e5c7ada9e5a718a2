"""Audits of bulk-loaded bids, which bypassed validation against the bidding rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    struct,
    when,
    zeroifnull,
)

from gavelmart.functions.nulls import all_present
from gavelmart.operators import running
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding import guards
from gavelmart.schemas import AUCTION_BIDS


def audit_loaded_bids(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Flag the rules each stored bid violates. Bids with the same timestamp aren't compared."""
    amount = col("amount")
    bid_time = col("bid_time")
    terms = auctions.select(
        "item_id", "started", "ends", "seller_id", "first_bid", "buy_price"
    )
    bids_with_terms = lookup(_filter_complete_bids(bids).distinct(), terms, "item_id")
    # Bids with the same timestamp sort by ascending amount. So if any strictly earlier bid reached
    # this bid's amount, the earliest of the highest preceding bids is also strictly earlier.
    with_history = running.with_earlier(
        bids_with_terms.withColumn("place", struct(bid_time, amount, "user_id")),
        "item_id",
        ["place"],
        {
            "best": running.least(struct((-amount).alias("minus_amount"), bid_time)),
            "bought_at": running.least(when(amount == col("buy_price"), bid_time)),
        },
        sized_by=bids,
    )
    checks = {
        "before_start": guards.before_start(),
        "after_end": guards.after_end(),
        "self_bid": guards.self_bid(),
        "below_opening": amount < col("first_bid"),
        "not_rising": (-col("best.minus_amount") >= amount)
        & (col("best.bid_time") < bid_time),
        "after_purchase": col("bought_at") < bid_time,
    }
    return guards.flag_violations(with_history, AUCTION_BIDS.names, checks)


def reconcile_auction_counters(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Return auctions whose bid count or price doesn't match their distinct, complete bids."""
    bid_stats = (
        _filter_complete_bids(bids)
        .distinct()
        .groupBy("item_id")
        .agg(
            count("*").alias("bids"),
            F.max(struct("bid_time", "amount")).alias("latest"),
        )
    )
    comparison = auctions.join(bid_stats, "item_id", "left").select(
        "item_id",
        "number_of_bids",
        zeroifnull("bids").alias("counted_bids"),
        "currently",
        coalesce("latest.amount", "first_bid").alias("expected_price"),
    )
    count_matches = equal_null("number_of_bids", "counted_bids")
    return comparison.where(
        ~(count_matches & equal_null("currently", "expected_price"))
    )


def _filter_complete_bids(bids: DataFrame) -> DataFrame:
    return bids.select(AUCTION_BIDS.names).where(all_present(*AUCTION_BIDS.names))
