"""Graph analysis of the bidder-seller network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from gavelmart.operators.graph import connected_components, page_rank
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize


def get_bidder_seller_pairs(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return the `item_id`, `user_id` and `seller_id` of every bid on another user's auction."""
    sellers = auctions.select("item_id", "seller_id")
    bids_with_seller = lookup(bids.select("item_id", "user_id"), sellers, "item_id")
    return bids_with_seller.where(col("user_id") != col("seller_id"))


def mutual_bidding_pairs(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Return user pairs who bid on each other's auctions, with auction counts in each direction."""
    is_a_on_b = col("user_id") < col("seller_id")
    return (
        get_bidder_seller_pairs(bids, auctions)
        .distinct()
        .groupBy(
            least("user_id", "seller_id").alias("user_a"),
            greatest("user_id", "seller_id").alias("user_b"),
        )
        .agg(count_if(is_a_on_b).alias("a_on_b"), count_if(~is_a_on_b).alias("b_on_a"))
        .where((col("a_on_b") > 0) & (col("b_on_a") > 0))
    )


def trading_communities(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Assign users to connected components of the bid graph, each labeled by its lowest user ID."""
    labels = materialize(connected_components(_build_edges(bids, auctions)))
    communities = labels.groupBy("component").agg(
        F.min("node").alias("community_id"), count("*").alias("members")
    )
    return lookup(labels, communities, "component").select(
        col("node").alias("user_id"), "community_id", "members"
    )


def seller_influence(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Compute each user's PageRank and bidder count over the bidder-to-seller edges."""
    return page_rank(_build_edges(bids, auctions)).toDF("user_id", "score", "bidders")


def _build_edges(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    pairs = (
        get_bidder_seller_pairs(bids, auctions)
        .select("user_id", "seller_id")
        .distinct()
    )
    return materialize(pairs.toDF("source", "target"))
