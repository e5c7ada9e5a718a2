"""Supervised shill detection, trained on moderator reviews from a completed season.

Each bidder's features describe their activity with one seller, and a logistic regression is fitted
on all labeled users. Moderators review suspicious users first, so the labels have selection bias:
a score is the probability that reviewing such a user finds a shill. Use it to prioritize reviews.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    max_by,
    struct,
    when,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.numbers import clamp, safe_ratio
from gavelmart.functions.times import seconds_between
from gavelmart.operators.skew import lookup
from gavelmart.schemas import AUCTION_BIDS
from gavelmart.sources.scratch import materialize, materialize_measured
from gavelmart.sources.tables import select_single_row
from gavelmart.sources.warehouse import Warehouse

FEATURE_COLUMNS = (
    "familiarity",
    "focus",
    "loss_rate",
    "bid_share",
    "lateness",
    "reach",
)

# Labels are noisy and a small sample may be perfectly separable. The penalty keeps weights finite.
_RIDGE_PENALTY = 0.005


@dataclass(frozen=True)
class ShillModel:
    """A linear model of the log odds of being a shill: an `intercept` and per-feature `weights`."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURE_COLUMNS)

    @classmethod
    def fit(cls, labeled: DataFrame) -> "ShillModel":
        """Fit on `FEATURE_COLUMNS` and `is_shill`. Scores are constant if a class is missing."""
        label = col("is_shill")
        examples, (num_positive, num_negative) = materialize_measured(
            labeled.select(*FEATURE_COLUMNS, label),
            array(count_if(label), count_if(~label)),
        )
        if not num_positive or not num_negative:
            return cls(math.log((num_positive + 1) / (num_negative + 1)))
        vectors = examples.select(
            array_to_vector(array(*FEATURE_COLUMNS)), label.cast("double")
        )
        model = LogisticRegression(regParam=_RIDGE_PENALTY).fit(
            vectors.toDF("features", "label")
        )
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    @property
    def score(self) -> Column:
        """The column expression that scores a row from 0 to 1."""
        log_odds = sum(
            weight * col(name) for name, weight in zip(FEATURE_COLUMNS, self.weights)
        )
        return 1 / (1 + exp(-self.intercept - log_odds))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a single row with the `intercept` and a weight column named after each feature."""
        coefficients = zip(
            ("intercept", *FEATURE_COLUMNS), (self.intercept, *self.weights)
        )
        return select_single_row(
            spark, *(lit(value).alias(name) for name, value in coefficients)
        )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each user's latest non-null `is_shill` label. Undated reviews sort as oldest."""
    latest_label = max_by("is_shill", struct("reviewed_on", "review_id", "is_shill"))
    labeled = reviews.where(all_present("user_id", "is_shill"))
    return labeled.groupBy("user_id").agg(latest_label.alias("is_shill"))


def build_top_seller_features(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Compute each bidder's `FEATURE_COLUMNS` for their top seller.

    Sellers are ranked by both the number and the share of their auctions that the user bid on.
    `familiarity` is the log of that number, and `focus` is its share of all the user's auctions.
    The rest are means over those auctions: the user's loss rate, their share of the bids, how late
    their last bid came, and the ratio of their highest bid to the winning amount.
    """
    participation = _build_auction_participation(bids, auctions)
    auction_totals = participation.groupBy("item_id").agg(
        F.max("best").alias("top"), F.sum("bids").alias("all")
    )
    loss_count = count_if(col("best") < col("top"))
    bidder_seller_stats = materialize(
        lookup(participation, auction_totals, "item_id")
        .groupBy("user_id", "seller_id")
        .agg(
            count("*").alias("seller_auctions"),
            ((loss_count + 1) / (count("*") + 2)).alias("loss_rate"),
            avg(col("bids") / col("all")).alias("bid_share"),
            avg("lateness").alias("lateness"),
            avg(_safe_ratio(col("best"), col("top"))).alias("reach"),
        )
    )
    bidder_totals = bidder_seller_stats.groupBy("user_id").agg(
        F.sum("seller_auctions").alias("auctions")
    )
    seller_totals = auctions.groupBy("seller_id").agg(count("*").alias("listed"))
    seller_auctions = col("seller_auctions")
    features = struct(
        (seller_auctions * seller_auctions / (col("listed") + 2)).alias("closeness"),
        *("seller_id", "auctions", "seller_auctions", *FEATURE_COLUMNS),
    )
    return (
        lookup(
            lookup(bidder_seller_stats, bidder_totals, "user_id"),
            seller_totals,
            "seller_id",
        )
        .withColumns(
            {
                "familiarity": log(seller_auctions),
                "focus": seller_auctions / col("auctions"),
            }
        )
        .groupBy("user_id")
        .agg(F.max(features).alias("closest"))
        .select("user_id", "closest.*")
        .drop("closeness")
    )


def publish_review_scores(
    bids: DataFrame, auctions: DataFrame, reviews: DataFrame, output_dir: str
) -> DataFrame:
    """Publish `shill_model` and the per-bidder `review_scores`, and return the scores.

    `is_shill` is the moderator label, and is null for unlabeled users.
    """
    features = build_top_seller_features(bids, auctions)
    labels = get_latest_labels(reviews)
    bidders = materialize(features.join(labels, "user_id", "left"))
    model = ShillModel.fit(bidders.where(all_present("is_shill")))
    warehouse = Warehouse(bids.sparkSession, output_dir)
    with warehouse.change() as txn:
        txn.replace("shill_model", model.as_table(bids.sparkSession))
        txn.replace("review_scores", bidders.withColumn("score", model.score))
    return warehouse.read("review_scores")


def _build_auction_participation(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """Aggregate deduplicated bids per user and known auction, excluding sellers' own bids."""
    bid_stats = (
        bids.select(AUCTION_BIDS.names)
        .where(all_present("item_id", "user_id", "amount"))
        .distinct()
        .groupBy("item_id", "user_id")
        .agg(count("*"), F.max("amount"), F.max("bid_time"))
        .toDF("item_id", "user_id", "bids", "best", "last")
    )
    elapsed, duration = (
        seconds_between(col("started"), col(end)) for end in ("last", "ends")
    )
    return materialize(
        lookup(
            bid_stats,
            auctions.select("item_id", "seller_id", "started", "ends"),
            "item_id",
        )
        .where(col("user_id") != col("seller_id"))
        .withColumn("lateness", _safe_ratio(elapsed, duration))
        .drop("last", "started", "ends")
    )


def _safe_ratio(part: Column, total: Column) -> Column:
    """Return `part / total` clamped to [0, 1], or 0.5 if either is null or `total` <= 0."""
    return clamp(coalesce(when(total > 0, safe_ratio(part, total)), lit(0.5)), 0.0, 1.0)
