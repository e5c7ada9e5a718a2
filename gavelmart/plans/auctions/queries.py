"""Entry points that run the auction reports and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from gavelmart.plans.auctions import (
    baskets,
    counts,
    estimates,
    history,
    integrity,
    market,
    network,
)
from gavelmart.plans.auctions.rivalry import overlapping_auctions
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_entities, load_table, load_tables
from gavelmart.sources.warehouse import Warehouse


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of registered users."""
    return counts.user_count(load_table(spark, data_dir, "auction_users"))


def users_in_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in New York."""
    return counts.users_in_location(load_table(spark, data_dir, "auction_users"))


def items_with_n_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that belong to exactly four categories."""
    return counts.items_with_n_categories(
        load_table(spark, data_dir, "auction_categories")
    )


def highest_priced_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auction with the highest current price."""
    return counts.highest_priced_item(load_table(spark, data_dir, "auctions"))


def high_rated_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellers rated above 1000."""
    return counts.high_rated_sellers(
        *load_tables(spark, data_dir, "auction_users", "auctions")
    )


def sellers_who_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who both sell and bid."""
    tables = load_tables(spark, data_dir, "auction_users", "auctions", "auction_bids")
    return counts.sellers_who_bid(*tables)


def categories_with_high_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories with a bid above 100."""
    tables = load_tables(spark, data_dir, "auction_categories", "auction_bids")
    return counts.categories_with_high_bid(*tables)


def marketplace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven headline metrics for the stored tables in a single row."""
    return counts.headline_report(*load_entities(spark, data_dir).values())


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are duplicated or contain nulls in the four auction tables."""
    return integrity.audit_primary_keys(load_entities(spark, data_dir))


def audit_unique_bid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find auctions that have multiple stored bids with the same timestamp."""
    return integrity.audit_unique_bid_times(load_table(spark, data_dir, "auction_bids"))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the orphan rows that violate the auction tables' four foreign keys."""
    violations = integrity.audit_foreign_keys(load_entities(spark, data_dir))
    return Warehouse(spark, create_scratch_folder(spark, "audit")).publish(
        "orphans", violations
    )


def audit_auction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find auctions whose end time is at or before their start time."""
    return integrity.audit_auction_dates(load_table(spark, data_dir, "auctions"))


def audit_loaded_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bids that the bidding rules would have rejected."""
    return history.audit_loaded_bids(
        *load_tables(spark, data_dir, "auction_bids", "auctions")
    )


def reconcile_auction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find auctions whose bid count or price doesn't match their stored bids."""
    tables = load_tables(spark, data_dir, "auctions", "auction_bids")
    return history.reconcile_auction_counters(*tables)


def auction_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and final price of each closed auction."""
    return market.auction_winners(
        *load_tables(spark, data_dir, "auctions", "auction_bids")
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's auctions, top-bid total, distinct bidders and repeat bidders."""
    tables = load_tables(spark, data_dir, "auctions", "auction_bids", "auction_users")
    return market.seller_scorecard(*tables)


def category_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize auctions, sellers, share of auctions with bids, and prices per category."""
    tables = load_tables(
        spark, data_dir, "auction_categories", "auctions", "auction_bids"
    )
    return market.category_market_summary(*tables)


def top_auctions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced auctions in each category."""
    tables = load_tables(spark, data_dir, "auction_categories", "auctions")
    return market.top_auctions_per_category(*tables)


def overlapping_seller_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's count of same-seller overlaps and their lowest opening price."""
    return overlapping_auctions(load_table(spark, data_dir, "auctions"))


def mutual_bidding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who bid on each other's auctions."""
    return network.mutual_bidding_pairs(
        *load_tables(spark, data_dir, "auction_bids", "auctions")
    )


def trading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the bidder-seller graph, which reveal isolated user groups."""
    return network.trading_communities(
        *load_tables(spark, data_dir, "auction_bids", "auctions")
    )


def seller_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by the bids they receive, weighted by each bidder's own influence."""
    return network.seller_influence(
        *load_tables(spark, data_dir, "auction_bids", "auctions")
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories, with a minimum support of 0.1% of items."""
    return baskets.frequent_category_sets(
        load_table(spark, data_dir, "auction_categories")
    )


def approx_bidders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bidders in each category."""
    tables = load_tables(spark, data_dir, "bid_attempts", "auction_categories")
    return estimates.approx_bidders_per_category(*tables)


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of bid attempt amounts in each category."""
    tables = load_tables(spark, data_dir, "bid_attempts", "auction_categories")
    return estimates.approx_bid_quantiles(*tables)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the auctions and users that account for roughly 0.1% or more of all bid attempts."""
    return estimates.approx_heavy_hitters(load_table(spark, data_dir, "bid_attempts"))


def approx_range_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amounts that split bid attempts into sixteen ranges of about equal size."""
    return estimates.approx_range_boundaries(
        load_table(spark, data_dir, "bid_attempts")
    )
