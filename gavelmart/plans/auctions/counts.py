"""The seven headline metrics of the marketplace.

Auctions and bids are deduplicated on the join key first, so a seller with many auctions or an
auction with many bids contributes only one row to a join.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc_nulls_last

from gavelmart.functions.nulls import all_present
from gavelmart.operators.skew import lookup
from gavelmart.sources.tables import select_single_row


def user_count(users: DataFrame) -> DataFrame:
    """The number of registered users."""
    return users.agg(count("*").alias("users"))


def users_in_location(users: DataFrame, location: str = "New York") -> DataFrame:
    """Count users whose location exactly matches `location`."""
    return user_count(users.where(col("user_location") == location))


def items_with_n_categories(
    categories: DataFrame, num_categories: int = 4
) -> DataFrame:
    """Count items with exactly `num_categories` distinct categories."""
    return (
        categories.where(all_present("item_id", "category"))
        .groupBy("item_id")
        .agg(count_distinct("category").alias("categories"))
        .where(col("categories") == num_categories)
        .agg(count("*").alias("item_count"))
    )


def highest_priced_item(auctions: DataFrame) -> DataFrame:
    """Return the auction with the highest current price, breaking ties by lowest ID."""
    prices = auctions.select("item_id", "currently")
    return prices.orderBy(desc_nulls_last("currently"), "item_id").limit(1)


def high_rated_sellers(
    users: DataFrame, auctions: DataFrame, threshold: int = 1000
) -> DataFrame:
    """Count registered sellers with a rating above `threshold`."""
    sellers = users.where(col("rating") > threshold).join(
        _distinct_sellers(auctions), "user_id", "left_semi"
    )
    return sellers.agg(count("*").alias("sellers"))


def sellers_who_bid(
    users: DataFrame, auctions: DataFrame, bids: DataFrame
) -> DataFrame:
    """Count registered users who are both sellers and bidders, on any items."""
    sellers = users.join(_distinct_sellers(auctions), "user_id", "left_semi")
    return user_count(
        sellers.join(bids.select("user_id").distinct(), "user_id", "left_semi")
    )


def categories_with_high_bid(
    categories: DataFrame, bids: DataFrame, threshold: Decimal = Decimal(100)
) -> DataFrame:
    """Count categories with at least one bid above `threshold`."""
    high_bid_items = bids.where(col("amount") > threshold).select("item_id").distinct()
    item_categories = lookup(categories, high_bid_items, "item_id", "left_semi")
    return item_categories.agg(count_distinct("category").alias("categories"))


def headline_report(
    auctions: DataFrame, categories: DataFrame, bids: DataFrame, users: DataFrame
) -> DataFrame:
    """Return all seven metrics in a single row."""
    metrics = {
        "users": user_count(users),
        "users_in_location": users_in_location(users),
        "four_category_items": items_with_n_categories(categories),
        "top_item_id": highest_priced_item(auctions).select("item_id"),
        "high_rated_sellers": high_rated_sellers(users, auctions),
        "sellers_who_bid": sellers_who_bid(users, auctions, bids),
        "high_bid_categories": categories_with_high_bid(categories, bids),
    }
    columns = (metric.scalar().alias(name) for name, metric in metrics.items())
    return select_single_row(users.sparkSession, *columns)


def _distinct_sellers(auctions: DataFrame) -> DataFrame:
    return auctions.select(col("seller_id").alias("user_id")).distinct()
