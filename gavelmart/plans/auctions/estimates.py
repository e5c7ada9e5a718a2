"""Approximate statistics for incoming bids, using mergeable sketches of bounded size."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    posexplode,
    shiftright,
    spark_partition_id,
    transform,
    xxhash64,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.numbers import to_cents, from_cents
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.market import distinct_item_categories
from gavelmart.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
_HLL_BITS = 14
# The rank error of KLL sketches of these sizes rarely exceeds 0.1% and 0.04%, respectively.
_KLL_SIZE = 2400
_FINE_KLL_SIZE = 8000


def approx_bidders_per_category(
    attempts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Estimate the number of distinct users who attempted a bid in each category.

    Bids are pre-aggregated to one sketch per auction, and only sketches are joined to categories.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    per_item = (
        attempts.where(all_present("item_id", "user_id"))
        .groupBy("item_id")
        .agg(hll_sketch_agg(xxhash64("user_id"), _HLL_BITS).alias("users"))
    )
    return (
        lookup(distinct_item_categories(categories), per_item, "item_id")
        .groupBy("category")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("bidders"))
    )


def approx_bid_quantiles(
    attempts: DataFrame,
    categories: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Return the count and approximate quantiles of the offered amounts in each category."""
    per_item = (
        attempts.where(all_present("item_id", "amount"))
        .groupBy("item_id")
        .agg(
            count("*").alias("offers"),
            kll_sketch_agg_bigint(to_cents(col("amount")), _KLL_SIZE).alias("amounts"),
        )
    )
    per_category = (
        lookup(distinct_item_categories(categories), per_item, "item_id")
        .groupBy("category")
        .agg(
            F.sum("offers").alias("offers"),
            kll_merge_agg_bigint("amounts", _KLL_SIZE).alias("amounts"),
        )
    )
    quantile_cols = (
        from_cents(kll_sketch_get_quantile_bigint("amounts", lit(quantile))).alias(name)
        for name, quantile in quantiles.items()
    )
    return per_category.select("category", "offers", *quantile_cols)


def approx_heavy_hitters(attempts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return auctions and users with roughly `min_share` or more of attempts, and estimated counts.

    Each input partition emits only its top-k keys, and those counts are summed. The combined
    truncation and sketch error is under a quarter of `min_share`, so every key that reaches
    `min_share` is returned and none below half of it is.
    """
    keys = attempts.select(
        col("item_id").cast("string").alias("item"), col("user_id").alias("user")
    )
    totals = keys.agg(
        map_from_arrays(lit(keys.columns), array(*map(count, keys.columns)))
    )
    top_k = expr(
        f"approx_top_k(key_text, {math.ceil(8 / min_share)}, {math.ceil(24 / min_share)})"
    )
    return (
        keys.unpivot([], keys.columns, "kind", "key_text")
        .where(all_present("key_text"))
        .groupBy("kind", spark_partition_id())
        .agg(top_k.alias("frequent"))
        .select("kind", inline("frequent").alias("key_text", "seen"))
        .groupBy("kind", "key_text")
        .agg(F.sum("seen").alias("attempts"))
        .where(col("attempts") >= 0.75 * min_share * totals.scalar()[col("kind")])
    )


def approx_range_boundaries(attempts: DataFrame, num_ranges: int = 16) -> DataFrame:
    """Return amounts that split attempts into near-equal ranges, with exact cumulative counts."""
    amounts = attempts.select("amount").where(all_present("amount"))
    quantiles = lit([i / num_ranges for i in range(1, num_ranges)])
    # Merge in two stages so that no single task receives a sketch from every input partition.
    merged = (
        amounts.groupBy(shiftright(spark_partition_id(), 10))
        .agg(
            kll_sketch_agg_bigint(to_cents(col("amount")), _FINE_KLL_SIZE).alias(
                "sketch"
            )
        )
        .agg(kll_merge_agg_bigint("sketch", _FINE_KLL_SIZE).alias("sketch"))
        .where(kll_sketch_get_n_bigint("sketch") > 0)
    )
    boundary_cents = kll_sketch_get_quantile_bigint("sketch", quantiles)
    # The sketch is non-deterministic, so materialize the boundaries before counting against them.
    boundaries = materialize(
        merged.select(transform(boundary_cents, from_cents).alias("cuts"))
    )
    count_aggs = [
        count_if(col("amount") <= col("cuts")[i]) for i in range(num_ranges - 1)
    ]
    counts = (
        amounts.withColumn("cuts", boundaries.scalar()).agg(array(count_aggs)).scalar()
    )
    return boundaries.select(posexplode("cuts").alias("at", "amount")).select(
        (col("at") + 1).alias("boundary_no"),
        "amount",
        get(counts, "at").alias("rows_up_to"),
    )
