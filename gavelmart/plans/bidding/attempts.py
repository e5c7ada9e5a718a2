"""Queries over raw bid attempts, before they are accepted or rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from gavelmart.functions.nulls import all_present
from gavelmart.operators import running
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding import guards
from gavelmart.schemas import MONEY_TOTAL


def screen_attempts(attempts: DataFrame, auctions: DataFrame) -> DataFrame:
    """Flag every rule an attempt violates against its stored auction, ignoring other attempts."""
    checks = {
        "before_start": guards.before_start(),
        "after_end": guards.after_end(),
        "self_bid": guards.self_bid(),
        "closed": guards.closed(),
        "too_low": guards.too_low(),
    }
    return guards.flag_violations(
        lookup(attempts, auctions, "item_id"), ["seq", "item_id"], checks
    )


def attempts_with_auction_details(
    attempts: DataFrame, auctions: DataFrame, users: DataFrame
) -> DataFrame:
    """Enrich attempts with the seller, auction dates, and bidder and seller ratings, if known."""
    ratings = users.select("user_id", "rating")
    enriched_auctions = lookup(
        auctions, ratings.toDF("seller_id", "seller_rating"), "seller_id", "left"
    )
    enriched_attempts = lookup(
        attempts, ratings.toDF("user_id", "bidder_rating"), "user_id", "left"
    )
    return lookup(enriched_attempts, enriched_auctions, "item_id", "left").select(
        "seq",
        "item_id",
        "seller_id",
        "started",
        "ends",
        "bidder_rating",
        "seller_rating",
    )


def new_bidder_attempts(attempts: DataFrame, bids: DataFrame) -> DataFrame:
    """Return attempts whose user is definitely not among the auction's stored bidders.

    This is a correlated NOT IN with SQL null semantics: a null ID on either side could match any
    user. It uses two equi-joins to avoid comparing each attempt with every bidder on its auction.
    """
    bidders = bids.select("item_id", "user_id").distinct()
    null_bidder_flags = bids.groupBy("item_id").agg(
        F.max(isnull("user_id")).alias("has_unknown")
    )
    has_no_bids = col("has_unknown").isNull()
    unmatched = lookup(attempts, bidders, ["item_id", "user_id"], "left_anti")
    return (
        lookup(unmatched, null_bidder_flags, "item_id", "left")
        .where(has_no_bids | (~col("has_unknown") & all_present("user_id")))
        .select("seq", "item_id", "user_id")
    )


def bid_history(attempts: DataFrame) -> DataFrame:
    """Compare each attempt with its auction's previous and highest prior amount, in `seq` order."""
    amount = col("amount")
    offers = attempts.select("seq", "item_id", amount).where(
        all_present("item_id", "amount")
    )
    aggregates = {
        "earlier": running.total(lit(1)),
        "previous": running.latest(amount),
        "best_before": running.greatest(amount),
    }
    return running.with_earlier(offers, "item_id", ["seq"], aggregates).select(
        "seq",
        "item_id",
        (col("earlier") + 1).alias("offer_no"),
        amount,
        (amount - col("previous")).cast(MONEY_TOTAL).alias("amount_change"),
        "best_before",
        coalesce(amount > col("best_before"), lit(True)).alias("takes_lead"),
    )
