"""Unsupervised scoring of how closely a user's bidding resembles shill bidding for one seller.

A shill concentrates on one seller, bids repeatedly, avoids winning and has little feedback
(see Trevathan and Read, "Detecting Shill Bidding in Online English Auctions", 2009). There are
no labels, so the model is the mean and standard deviation of each feature across all bidders. A
high score warrants a review but is not proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.numbers import clamp
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse

# Loyalty has the most weight because it separates shills from active bidders who often lose.
FEATURE_WEIGHTS = {
    "loyalty": 0.5,
    "loss_rate": 0.25,
    "persistence": 0.15,
    "newness": 0.1,
}

# Clamp z-scores to this magnitude so that no single feature dominates the score.
_MAX_DEVIATIONS = 4.0
# The weighted z-score that maps to a score of 0.5.
_SCORE_MIDPOINT = 1.5


def build_bidder_features(
    attempts: DataFrame, bids: DataFrame, auctions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute each bidder's features for the seller with whom their `loyalty` is highest."""
    columns = ["item_id", "user_id", "amount"]
    bid_stats = (
        attempts.select(columns)
        .union(bids.select(columns))
        .where(all_present(*columns))
        .groupBy("item_id", "user_id")
        .agg(count("*").alias("bids"), F.max("amount").alias("own_top"))
    )
    with_seller = lookup(bid_stats, auctions.select("item_id", "seller_id"), "item_id")
    participation = materialize(with_seller.where(col("user_id") != col("seller_id")))
    highest_bids = participation.groupBy("item_id").agg(F.max("own_top").alias("top"))
    bidder_seller_stats = (
        lookup(participation, highest_bids, "item_id")
        .groupBy("user_id", "seller_id")
        .agg(
            count("*").alias("seller_auctions"),
            count_if(col("own_top") < col("top")).alias("lost"),
            log(avg("bids")).alias("persistence"),
        )
    )
    market_share = (col("count") / participation.agg(count("*")).scalar()).alias(
        "market_share"
    )
    seller_shares = (
        participation.groupBy("seller_id").count().select("seller_id", market_share)
    )
    bidder_totals = participation.groupBy("user_id").agg(count("*").alias("auctions"))
    features = struct(
        log1p(_log_likelihood_ratio(col("seller_auctions"), col("auctions"))).alias(
            "loyalty"
        ),
        "seller_id",
        "auctions",
        "seller_auctions",
        ((col("lost") + 1) / (col("seller_auctions") + 2)).alias("loss_rate"),
        "persistence",
    )
    newness = -log1p(greatest("rating", lit(0)))
    return (
        lookup(
            lookup(bidder_seller_stats, bidder_totals, "user_id"),
            seller_shares,
            "seller_id",
        )
        .groupBy("user_id")
        .agg(F.max(features).alias("traits"))
        .join(users, "user_id", "left")
        .select("user_id", "traits.*", newness.alias("newness"))
    )


def usual_behaviour(features: DataFrame) -> DataFrame:
    """Fit the baseline model: one row with the mean and standard deviation of every feature."""
    return features.agg(
        *(avg(name).alias(f"mean_{name}") for name in FEATURE_WEIGHTS),
        *(stddev_pop(name).alias(f"spread_{name}") for name in FEATURE_WEIGHTS),
    )


def score_features(features: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add a `score` from 0 to 1 that increases with the features' z-scores against `baseline`."""
    stats = baseline.select(struct(*baseline.columns)).scalar()

    def clamped_z_score(name: str) -> Column:
        z_score = try_divide(col(name) - stats[f"mean_{name}"], stats[f"spread_{name}"])
        return clamp(zeroifnull(z_score), -_MAX_DEVIATIONS, _MAX_DEVIATIONS)

    weighted_z_score = sum(
        weight * clamped_z_score(name) for name, weight in FEATURE_WEIGHTS.items()
    )
    score = 1 / (1 + exp(2 * (_SCORE_MIDPOINT - weighted_z_score)))
    return features.select(
        "user_id",
        "seller_id",
        score.alias("score"),
        "auctions",
        "seller_auctions",
        *FEATURE_WEIGHTS,
    )


def publish_shill_scores(
    attempts: DataFrame,
    bids: DataFrame,
    auctions: DataFrame,
    users: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Publish `usual_behaviour` and the per-bidder `shill_scores`, and return the scores."""
    features = materialize(build_bidder_features(attempts, bids, auctions, users))
    warehouse = Warehouse(attempts.sparkSession, output_dir)
    with warehouse.change() as txn:
        txn.replace("usual_behaviour", usual_behaviour(features))
        txn.replace(
            "shill_scores", score_features(features, txn.read("usual_behaviour"))
        )
    return warehouse.read("shill_scores")


def _log_likelihood_ratio(successes: Column, trials: Column) -> Column:
    """Return the log-likelihood ratio of a bidder's repeat rate against the seller's market share.

    The first auction with a seller is excluded: every bidder has one, so it carries no evidence.
    """
    repeats, opportunities = successes - 1, trials - 1
    repeat_rate = try_divide(repeats, opportunities)
    base_rate = col("market_share")
    success_term = repeats * log(repeat_rate / base_rate)
    failure_term = when(
        repeat_rate < 1,
        (opportunities - repeats) * log(try_divide(1 - repeat_rate, 1 - base_rate)),
    )
    return when(
        repeat_rate > base_rate, success_term + zeroifnull(failure_term)
    ).otherwise(0.0)
