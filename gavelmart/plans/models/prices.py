"""Predict an auction's final price from the features available at listing time.

Each item name word, category and seller is a target-encoded term. Its effect is the mean deviation
of its auctions' log prices from the global mean, smoothed toward zero for rare terms. The effects
are stored in a table and applied by a join, so the vocabulary can be any size. A small ridge
regression combines their sums with the opening price and the duration. Training uses out-of-fold
effects to avoid target leakage, since at inference the effects exclude the auction being scored.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from gavelmart.functions.numbers import clamp
from gavelmart.functions.text import distinct_words
from gavelmart.functions.times import time_literal, seconds_between
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.market import distinct_item_categories
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse

_NUMERIC_FEATURES = ["log_opening", "has_opening", "log_days"]
_TERM_FAMILIES = ["word", "category", "seller"]
# A term's opening-price effect shows how much of its final-price effect is already accounted for.
_EFFECT_COLUMNS = ["on_price", "on_opening"]
_NUM_FOLDS = 10
# Smoothing strength: the prior counts as this many auctions with zero effect.
_PRIOR_WEIGHT = 3.0
# The logarithms of one cent and of the largest value a price column can hold.
_LOG_PRICE_BOUNDS = (-4.7, 36.9)


@dataclass(frozen=True)
class Listings:
    """Auctions with their numeric features, plus one row per auction, `family` and `term`."""

    auctions: DataFrame
    terms: DataFrame

    def where(self, condition: Column) -> "Listings":
        """Filter the auctions by `condition`, keeping only their terms."""
        filtered = self.auctions.where(condition)
        return Listings(filtered, lookup(self.terms, filtered, "item_id", "left_semi"))


@dataclass(frozen=True)
class PriceModel:
    """The `effects` of every term seen in training, and the regression fitted on their sums."""

    effects: DataFrame
    regression: PipelineModel


def build_listing_features(auctions: DataFrame, categories: DataFrame) -> Listings:
    """Build the model's input features. Auctions with missing values are kept."""
    term_dfs = (
        auctions.select(
            "item_id", lit("word"), explode(distinct_words(col("item_name")))
        ),
        distinct_item_categories(categories).select(
            "item_id", lit("category"), "category"
        ),
        auctions.select("item_id", lit("seller"), "seller_id").dropna(),
    )
    log_opening = when(col("first_bid") > 0, log("first_bid"))
    duration_days = seconds_between(col("started"), col("ends")) / 86400
    numeric_features = {
        "log_opening": zeroifnull(log_opening),
        "has_opening": log_opening.isNotNull(),
        "log_days": log1p(greatest(duration_days, lit(0.0))),
    }
    return Listings(
        auctions.withColumns(numeric_features),
        reduce(DataFrame.union, term_dfs).toDF("item_id", "family", "term"),
    )


def fit_price_model(training: Listings) -> PriceModel:
    """Fit a model to the listings' `currently` column, which must be positive."""
    fold = pmod(xxhash64("item_id"), lit(_NUM_FOLDS))
    auctions = training.auctions.withColumns(
        {"log_price": log("currently"), "fold": fold}
    )
    targets = col("log_price"), when(col("has_opening"), col("log_opening"))
    count, *means = auctions.agg(F.count("*"), *map(avg, targets)).first()
    deviations = (
        zeroifnull(target - lit(mean)).alias(name)
        for name, target, mean in zip(_EFFECT_COLUMNS, targets, means)
    )
    term_rows = lookup(
        training.terms, auctions.select("item_id", "fold", *deviations), "item_id"
    )
    term_rows = materialize(term_rows)
    fold_totals = materialize(
        term_rows.groupBy("family", "term", "fold").agg(
            F.count("*").alias("auctions"),
            *(F.sum(name).alias(name) for name in _EFFECT_COLUMNS),
        )
    )

    def out_of_fold_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("family", "term")) - col(name)

    def smoothed_effects(sum_fn: Callable[[str], Column]) -> list[Column]:
        weight = sum_fn("auctions") + _PRIOR_WEIGHT
        return [(sum_fn(name) / weight).alias(name) for name in _EFFECT_COLUMNS]

    join_keys = ["family", "term", "fold"]
    oof_effects = lookup(
        term_rows.drop(*_EFFECT_COLUMNS),
        fold_totals.select(*join_keys, *smoothed_effects(out_of_fold_sum)),
        join_keys,
    )
    stages = [
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *_term_feature_exprs()], outputCol="features"
        ),
        LinearRegression(
            labelCol="log_price",
            solver="normal",
            regParam=_PRIOR_WEIGHT / count,
            standardization=False,
        ),
    ]
    return PriceModel(
        fold_totals.groupBy("family", "term").agg(*smoothed_effects(F.sum)),
        Pipeline(stages=stages).fit(
            materialize(_with_term_features(auctions, oof_effects))
        ),
    )


def predict_prices(model: PriceModel, listings: Listings) -> DataFrame:
    """Return the auctions with a positive, finite `predicted_price`. Unseen terms are ignored."""
    term_effects = lookup(listings.terms, model.effects, ["family", "term"])
    predictions = model.regression.transform(
        _with_term_features(listings.auctions, term_effects)
    )
    price = exp(clamp(col("prediction"), *_LOG_PRICE_BOUNDS))
    return predictions.select(
        *listings.auctions.columns, price.alias("predicted_price")
    )


def load_price_model(spark: SparkSession, output_dir: str) -> PriceModel:
    """Load the latest model saved by `publish_price_model`."""
    warehouse = Warehouse(spark, output_dir)
    regression = PipelineModel.load(
        f"{warehouse.folder.uri}/{warehouse.properties['model']}"
    )
    return PriceModel(warehouse.read("term_effects"), regression)


def publish_price_model(
    auctions: DataFrame,
    categories: DataFrame,
    output_dir: str,
    split_time: datetime,
    now: datetime,
) -> DataFrame:
    """Train on sold auctions that ended before `split_time`, and test on the rest until `now`.

    Saves the model, publishes `predictions` and `errors`, and returns `predictions`.
    If the training set is empty, no model is saved and the predictions are null.
    """
    has_price = (col("number_of_bids") > 0) & (col("currently") > 0)
    sold = auctions.drop("description").where(
        has_price & (col("ends") < time_literal(now))
    )
    listings = build_listing_features(sold, categories)
    is_training = col("ends") < time_literal(split_time)
    training = listings.where(is_training)
    holdout = listings.where(~is_training)
    model = None if training.auctions.isEmpty() else fit_price_model(training)
    predictions = (
        holdout.auctions.withColumn("predicted_price", lit(None).cast("double"))
        if model is None
        else predict_prices(model, holdout)
    ).select("item_id", col("currently").alias("actual_price"), "predicted_price")

    warehouse = Warehouse(auctions.sparkSession, output_dir)
    with warehouse.change() as txn:
        txn.replace("predictions", predictions)
        if model is not None:
            txn.replace("term_effects", model.effects)
            txn.properties["model"] = f"model/{uuid.uuid4().hex}"
            model.regression.save(f"{warehouse.folder.uri}/{txn.properties['model']}")
        txn.replace(
            "errors", _compute_errors(txn.read("predictions"), training.auctions)
        )
    return warehouse.read("predictions")


def _term_feature_exprs() -> dict[str, Column]:
    return {
        f"{family}_{effect}": F.sum(when(col("family") == family, col(effect)))
        for family in _TERM_FAMILIES
        for effect in _EFFECT_COLUMNS
    }


def _with_term_features(auctions: DataFrame, term_effects: DataFrame) -> DataFrame:
    exprs = _term_feature_exprs()
    features = term_effects.groupBy("item_id").agg(
        *(exprs[name].alias(name) for name in exprs)
    )
    return auctions.join(features, "item_id", "left").fillna(0.0, list(exprs))


def _compute_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean absolute error in log price for the model and for a median baseline."""
    median = training.agg(percentile_approx("currently", 0.5)).scalar()
    log_actual = log("actual_price")
    return predictions.agg(
        F.count("*").alias("auctions"),
        avg(F.abs(log("predicted_price") - log_actual)).alias("model_error"),
        avg(F.abs(log(median) - log_actual)).alias("baseline_error"),
    )
