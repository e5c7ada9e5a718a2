"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand, randn, sqrt

from gavelmart import schemas
from gavelmart.plans.auctions import queries
from tests.support import database, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write tables with enough distinct users and amounts to exceed every sketch's capacity."""
    path = tmp_path_factory.mktemp("crowded")

    def rand_log_uniform(seed, upper_bound):
        return floor(F.pow(lit(upper_bound), rand(seed)))

    spark.range(400_000, numPartitions=4).select(
        col("id").alias("seq"),
        rand_log_uniform(1, 500).alias("item_id"),
        rand_log_uniform(2, 10**12).cast("string").alias("user_id"),
        lit(None).cast(schemas.TIME).alias("bid_time"),
        (randn(3) * 1000).cast(schemas.MONEY).alias("amount"),
    ).write.parquet(str(path / "bid_attempts.parquet"))
    spark.range(500).select(
        col("id").alias("item_id"),
        floor(sqrt("id") / 4).cast("string").alias("category"),
    ).write.parquet(str(path / "auction_categories.parquet"))
    return str(path)


@pytest.fixture(params=["larger_dir", "rough_dir", "crowded_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def aggregate_by_category(data_dir, aggregate, column):
    statement = f"""
        SELECT category, {aggregate}
        FROM bid_attempts JOIN (SELECT DISTINCT * FROM auction_categories) USING (item_id)
        WHERE category IS NOT NULL AND {column} IS NOT NULL
        GROUP BY category
    """
    return dict(database(data_dir).sql(statement).fetchall())


def assert_quantile_within_error(sorted_values, value, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_distinct_bidder_counts(spark, tables):
    exact = aggregate_by_category(tables, "count(DISTINCT user_id)", "user_id")
    estimated = dict(collect_rows(queries.approx_bidders_per_category(spark, tables)))
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[name] - n) <= max(2, 0.05 * n) for name, n in exact.items()
    )


def test_quantiles(spark, tables):
    exact = aggregate_by_category(tables, "list(amount ORDER BY amount)", "amount")
    estimated = collect_rows(queries.approx_bid_quantiles(spark, tables))
    assert sorted(row[0] for row in estimated) == sorted(exact)
    for category, offer_count, *amounts in estimated:
        assert offer_count == len(exact[category]) and amounts == sorted(amounts)
        for amount, quantile in zip(amounts, (0.5, 0.9, 0.99)):
            assert_quantile_within_error(exact[category], amount, quantile, 0.005)


def test_heavy_hitters(spark, tables):
    attempts = read_table_rows(tables, "bid_attempts")
    estimated = collect_rows(queries.approx_heavy_hitters(spark, tables))
    assert len({row[:2] for row in estimated}) == len(estimated)
    for kind, column_index in ("item", 1), ("user", 2):
        exact = Counter(
            str(row[column_index]) for row in attempts if row[column_index] is not None
        )
        error_bound = exact.total() / 2000
        heavy_hitters = {
            key: count for row_kind, key, count in estimated if row_kind == kind
        }
        assert {
            key for key, count in exact.items() if count >= 2 * error_bound
        } <= heavy_hitters.keys()
        for key, count in heavy_hitters.items():
            assert exact[key] >= error_bound and abs(count - exact[key]) <= error_bound


def test_range_boundaries(spark, tables):
    amounts = sorted(
        row[4] for row in read_table_rows(tables, "bid_attempts") if row[4] is not None
    )
    boundaries = sorted(collect_rows(queries.approx_range_boundaries(spark, tables)))
    assert [row[0] for row in boundaries] == list(range(1, 16))
    assert [row[1] for row in boundaries] == sorted(row[1] for row in boundaries)
    for boundary_no, amount, cumulative_count in boundaries:
        assert_quantile_within_error(amounts, amount, boundary_no / 16, 0.002)
        assert cumulative_count == bisect_right(amounts, amount)
