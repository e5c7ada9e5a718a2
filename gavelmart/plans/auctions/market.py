"""Reports on auctions, sellers and categories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping,
    lit,
    struct,
    when,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.times import time_literal
from gavelmart.operators.keys import first_per_key
from gavelmart.operators.ranking import compute_weighted_medians, top_n_per_group
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding import guards
from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.schemas import AUCTION_BIDS, MONEY_TOTAL
from gavelmart.sources.scratch import materialize


def distinct_item_categories(categories: DataFrame) -> DataFrame:
    """Return the distinct, non-null (item, category) pairs."""
    return categories.where(all_present("item_id", "category")).distinct()


def auction_winners(
    auctions: DataFrame, bids: DataFrame, now: datetime = CLOCK_START
) -> DataFrame:
    """Return the outcome of each ended or bought auction: `won`, `bought` or `unsold`.

    The highest complete bid wins. Ties are broken by earliest bid time, then lowest user ID.
    """
    sort_key = struct(-col("amount"), "bid_time", "user_id")
    top_bids = first_per_key(
        bids.where(all_present(*AUCTION_BIDS.names)), ["item_id"], sort_key
    )
    closed_auctions = auctions.where(
        (col("ends") < time_literal(now)) | guards.closed()
    )
    outcome = (
        when(col("amount").isNull(), "unsold")
        .when(col("amount") == col("buy_price"), "bought")
        .otherwise("won")
    )
    return closed_auctions.join(top_bids, "item_id", "left").select(
        "item_id",
        outcome.alias("outcome"),
        col("user_id").alias("winner_id"),
        col("amount").alias("price"),
    )


def seller_scorecard(
    auctions: DataFrame, bids: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each seller's auction counts, top bid total, and distinct and repeat bidder counts."""
    listings = auctions.select("item_id", "seller_id").where(all_present("seller_id"))
    top_bids = bids.groupBy("item_id").agg(
        F.max("amount").alias("top"), count("*").alias("bids")
    )
    auction_stats = (
        listings.join(top_bids, "item_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("auction_count"),
            count("bids").alias("with_bids"),
            F.sum("top").cast(MONEY_TOTAL).alias("top_bid_total"),
        )
    )
    bidders = bids.select("item_id", "user_id").where(all_present("user_id")).distinct()
    bidder_stats = (
        lookup(bidders, listings, "item_id")
        .groupBy("seller_id", "user_id")
        .count()
        .groupBy("seller_id")
        .agg(
            count("*").alias("bidders"),
            count_if(col("count") > 1).alias("repeat_bidders"),
        )
    )
    ratings = users.select(col("user_id").alias("seller_id"), "rating")
    return (
        auction_stats.join(bidder_stats, "seller_id", "left")
        .join(ratings, "seller_id", "left")
        .fillna(0, ["bidders", "repeat_bidders"])
        .select(
            "seller_id", "rating", *auction_stats.columns[1:], *bidder_stats.columns[1:]
        )
    )


def category_market_summary(
    categories: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Return auction and seller counts, share with bids, and median and top price per category."""
    bid_flags = bids.select("item_id").distinct().withColumn("has_bids", lit(True))
    listings = lookup(
        distinct_item_categories(categories),
        auctions.join(bid_flags, "item_id", "left"),
        "item_id",
    )
    # Grouping sets count each category's auctions by price and by seller in a single pass.
    by_price = ["category", "currently"]
    by_seller = ["category", "seller_id"]
    counts = materialize(
        listings.groupingSets(
            [by_price, by_seller], "category", "currently", "seller_id"
        ).agg(
            (grouping("currently") == 0).alias("by_price"),
            count("*").alias("auctions"),
            count("has_bids").alias("with_bids"),
        )
    )
    auction_count = F.sum(when(col("by_price"), col("auctions")))
    totals = counts.groupBy("category").agg(
        auction_count.alias("auction_count"),
        count("seller_id").alias("sellers"),
        (F.sum(when(col("by_price"), col("with_bids"))) / auction_count).alias(
            "bid_share"
        ),
        F.max("currently").alias("top_price"),
    )
    medians = compute_weighted_medians(counts, "category", "currently", "auctions")
    return totals.join(medians, "category", "left").select(
        *totals.columns[:-1], col("median").alias("median_price"), "top_price"
    )


def top_auctions_per_category(
    categories: DataFrame, auctions: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` highest-priced auctions per category, breaking ties by lowest ID."""
    prices = lookup(
        distinct_item_categories(categories),
        auctions.select("item_id", "currently"),
        "item_id",
    )
    order = [desc_nulls_last("currently"), asc("item_id")]
    ranked = top_n_per_group(prices, "category", order, n)
    return ranked.select("category", "place", "item_id", "currently")
