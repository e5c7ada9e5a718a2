"""Tests that the skew-safe operators match the standard operations they replace."""

import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    last,
    lit,
    median,
    zeroifnull,
)

from gavelmart import schemas
from gavelmart.operators import constraints, moments, ranking, running, skew
from gavelmart.plans.ingest.loading import flag_key_conflicts
from tests.support import assert_same_rows, collect_rows, table


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 0 and long runs of null values."""
    return spark.range(3000).select(
        expr("if(id % 3 = 0, 0, id % 200)").alias("key"),
        expr("id * id - 5000").alias("seq"),
        expr("if(id % 700 < 400, NULL, hash(id) % 50)").alias("value"),
    )


def test_find_hot_keys_returns_only_high_frequency_keys(skewed, splitting):
    assert skew.find_hot_keys(skewed, "seq") is None
    hot_keys = skew.find_hot_keys(skewed, "key")
    assert (
        hot_keys.values == (0,) and hot_keys.rows == skewed.where(hot_keys.mask).count()
    )
    null_hot_keys = skew.find_hot_keys(skewed, "value")
    assert null_hot_keys.values == (None,)
    assert skewed.where(~null_hot_keys.mask).count() == 3000 - null_hot_keys.rows


def test_range_partitions_are_balanced_for_non_uniform_values(skewed):
    boundaries = skew.compute_range_boundaries(skewed, col("seq"), 10, 3000)
    range_sizes = (
        skew.with_range_id(skewed, "part", col("seq"), boundaries)
        .groupBy("part")
        .count()
    )
    assert (
        range_sizes.count() == 10
        and max(size for _, size in collect_rows(range_sizes)) < 400
    )


@pytest.mark.parametrize(
    "order", [["seq"], ["key", "seq"], ["key", "text", "seq"]], ids=str
)
def test_hot_key_is_split_into_small_contiguous_segments(skewed, splitting, order):
    df = skewed.withColumn("text", col("value").cast("string"))
    segmented = skew.with_segments(df, order, df, skew.find_hot_keys(df, "key"))
    sorted_rows = collect_rows(
        segmented.orderBy(*map(asc_nulls_last, order)), "key", "_segment"
    )
    hot_segments = [segment for key, segment in sorted_rows if key == 0]
    assert (
        hot_segments == sorted(hot_segments)
        and max(Counter(hot_segments).values()) < 100
    )
    assert {segment for key, segment in sorted_rows if key != 0} == {0} and len(
        sorted_rows
    ) == 3000


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates_match_window_functions(skewed, splitting, key):
    value = col("value")
    aggregates = {
        "a": running.greatest(value),
        "b": running.total(value),
        "c": running.latest(value),
    }
    window = Window.partitionBy(key or lit(0)).orderBy("seq").rowsBetween(-3000, -1)
    expected = skewed.select(
        "*",
        F.max(value).over(window),
        zeroifnull(F.sum(value).over(window)),
        last(value, ignorenulls=True).over(window),
    )
    assert_same_rows(running.with_earlier(skewed, key, ["seq"], aggregates), expected)


def test_weighted_medians_match_builtin_median(skewed, splitting):
    result = ranking.compute_weighted_medians(
        skewed.groupBy("key", "value").count(), "key", "value", "count"
    )
    assert_same_rows(result, skewed.dropna().groupBy("key").agg(median("value")))


def test_resolves_chained_key_conflicts_across_segments(spark, splitting, monkeypatch):
    """Each bid shares one key with the previous bid, so every outcome depends on the first bid."""
    monkeypatch.setattr(skew, "MAX_SEGMENTS", 8)
    start = datetime(2001, 12, 1)
    chained_bids = [
        (1, "u", n // 2, start + timedelta(seconds=(n + 1) // 2)) for n in range(201)
    ]
    bids = table(spark, schemas.AUCTION_BIDS, chained_bids)
    flagged = flag_key_conflicts(
        bids.withColumn("reason", lit(None).cast("string")), "bid", bids.columns
    )
    assert flagged.count() == len(chained_bids)
    assert_same_rows(flagged.where("reason IS NULL").drop("reason"), chained_bids[::2])


def test_detects_orphans_when_parent_keys_contain_null(spark):
    children = table(
        spark, schemas.AUCTION_CATEGORIES, [(1, "a"), (2, "b"), (None, "c")]
    )
    parents = table(spark, schemas.build_struct(id=schemas.ID), [(1,), (None,)])
    assert collect_rows(constraints.orphans(children, "item_id", parents)) == [(2, "b")]


def test_moments_are_numerically_stable_with_large_mean_and_small_variance(spark):
    left = [(n % 5, 1e9 + n % 7) for n in range(60)]
    right = [(n % 4, -1e9 + n % 4 + n % 3) for n in range(30)]

    def build_df(value_column, rows):
        schema = schemas.build_struct(key=schemas.ID, **{value_column: schemas.DOUBLE})
        return table(spark, schema, rows)

    joined = build_df("x", left).join(
        moments.summarize_moments(build_df("y", right), ["key"], ["y"]), "key"
    )
    result = moments.compute_joined_moments(
        joined.withColumn("all", lit(0)), "all", ["x"], ["y"]
    ).first()
    xs, ys = zip(
        *(
            (x, y)
            for left_key, x in left
            for right_key, y in right
            if left_key == right_key
        )
    )
    assert result.pairs == len(xs)
    assert result.cov_x_x == pytest.approx(statistics.pvariance(xs), rel=1e-6)
    covariance = statistics.covariance(xs, ys) * (1 - 1 / len(xs))
    assert result.cov_x_y == pytest.approx(covariance, abs=1e-6)
