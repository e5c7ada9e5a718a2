"""Frequent itemset mining over auction categories."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size, sort_array

from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.market import distinct_item_categories
from gavelmart.sources.scratch import materialize_measured


def frequent_category_sets(
    categories: DataFrame, support_divisor: int = 1000, min_items: int = 3
) -> DataFrame:
    """Return all frequent sets of two or more categories.

    A set is frequent if it occurs in at least `min_items` items and at least 1 / `support_divisor`
    of all items. Rare categories can't be part of a frequent set and are filtered out first, which
    bounds each basket by the number of frequent categories, however many the item has.
    """
    item_categories = distinct_item_categories(categories)
    item_count = item_categories.select("item_id").distinct().count()
    min_count = max(min_items, math.ceil(item_count / support_divisor))
    frequent = (
        item_categories.groupBy("category").count().where(col("count") >= min_count)
    )
    baskets, basket_count = materialize_measured(
        lookup(item_categories, frequent, "category", "left_semi")
        .groupBy("item_id")
        .agg(collect_list("category").alias("items"))
        .where(size("items") > 1)
        .select("items"),
        count("*"),
    )
    # FPGrowth rounds minSupport * basket_count up, so subtract 0.5 to get exactly `min_count`.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.where((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("item_count"),
    )
