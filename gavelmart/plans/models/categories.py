"""Predict an auction's main category from its name.

The model is a decision list (Yarowsky, ACL 1994): each word maps to the category it co-occurs with
most often, and a name is classified by its highest-confidence word. The model is an ordinary
table, trained and applied with joins, so neither the vocabulary nor the long tail of categories
has to fit in memory.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, col, count, explode, struct, when

from gavelmart.functions.text import distinct_words
from gavelmart.functions.times import time_literal
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.market import distinct_item_categories
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse

# Appended to every name's tokens; its rule is the fallback for names with no known word.
_FALLBACK_TOKEN = ""
# Pseudo-count added to each word's total, so rare words get lower confidence than common ones.
_CONFIDENCE_SMOOTHING = 2


def get_main_categories(categories: DataFrame) -> DataFrame:
    """Return each item's `main_category`: whichever of its categories contains the most items."""
    item_categories = distinct_item_categories(categories)
    return (
        lookup(item_categories, item_categories.groupBy("category").count(), "category")
        .groupBy("item_id")
        .agg(_argmax_category("count").alias("main_category"))
    )


def fit_word_rules(training: DataFrame) -> DataFrame:
    """Return the most likely `category` and its `confidence` for each `word` in the item names."""
    cooccurrences = (
        training.select(_explode_name_tokens(), col("main_category").alias("category"))
        .groupBy("word", "category")
        .count()
    )
    confidence = F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    return cooccurrences.groupBy("word").agg(
        _argmax_category("count").alias("category"),
        when(col("word") == _FALLBACK_TOKEN, 0.0)
        .otherwise(confidence)
        .alias("confidence"),
    )


def suggest_categories(rules: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add a `suggested_category` predicted from `item_name`; null only if there are no rules."""
    suggestions = (
        lookup(auctions.select("item_id", _explode_name_tokens()), rules, "word")
        .groupBy("item_id")
        .agg(_argmax_category("confidence").alias("suggested_category"))
    )
    return auctions.join(suggestions, "item_id", "left")


def publish_category_model(
    auctions: DataFrame, categories: DataFrame, output_dir: str, split_time: datetime
) -> DataFrame:
    """Train on the auctions that started before `split_time` and evaluate on the later ones.

    Publishes the `word_rules`, `suggestions` and `accuracy` tables, and returns `suggestions`.
    """
    is_training = (col("started") < time_literal(split_time)).alias("is_training")
    item_names = auctions.select("item_id", "item_name", is_training)
    labeled = materialize(item_names.join(get_main_categories(categories), "item_id"))
    warehouse = Warehouse(auctions.sparkSession, output_dir)
    with warehouse.change() as change:
        change.replace("word_rules", fit_word_rules(labeled.where("is_training")))
        rules = change.read("word_rules")
        suggestions = suggest_categories(rules, labeled.where(~col("is_training")))
        change.replace("suggestions", suggestions.drop("item_name", "is_training"))
        change.replace("accuracy", _compute_accuracy(change.read("suggestions"), rules))
    return warehouse.read("suggestions")


def _explode_name_tokens() -> Column:
    return explode(
        array_append(distinct_words(col("item_name")), _FALLBACK_TOKEN)
    ).alias("word")


def _argmax_category(score_col: str) -> Column:
    return F.min(struct(-col(score_col), "category"))["category"]


def _compute_accuracy(suggestions: DataFrame, rules: DataFrame) -> DataFrame:
    majority_category = (
        rules.where(col("word") == _FALLBACK_TOKEN).select("category").scalar()
    )

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("main_category")).cast("double"))

    return suggestions.agg(
        count("*").alias("auctions"),
        accuracy(col("suggested_category")).alias("model_accuracy"),
        accuracy(majority_category).alias("baseline_accuracy"),
    )
