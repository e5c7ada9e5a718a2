"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, xxhash64

from gavelmart.catalog import discover_queries
from gavelmart.operators import bid_rounds
from gavelmart.operators.keys import filter_by_batch_keys, filter_by_key_ranges
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding.admission import (
    StoredTables,
    evaluate_attempts,
    find_first_rejections,
)
from gavelmart.session import temporary_settings
from gavelmart.sources.scratch import materialize, materialize_measured
from gavelmart.sources.tables import load_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    sum_scan_metric,
)

QUERIES = discover_queries()

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_lookup_splits_skewed_partitions_unlike_plain_join(spark):
    df = spark.range(90_000, numPartitions=16).select(
        expr("if(id % 2 = 0, 0, id % 1000)").alias("key"), xxhash64("id").alias("value")
    )
    key_counts = df.groupBy("key").count()

    def get_max_partition_size(joined):
        partition_stats = joined.groupBy(spark_partition_id()).agg(
            count("*"), F.max("value")
        )
        return max(size for _, size, _ in collect_rows(partition_stats))

    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        assert get_max_partition_size(df.join(key_counts, "key")) >= 45_000
        assert get_max_partition_size(lookup(df, key_counts, "key")) < 15_000


def test_lookup_matches_int_and_long_join_keys(spark):
    long_df = spark.range(3).withColumn("id", expr("if(id = 2, 1L << 40, id)"))
    int_df = spark.range(1, 3).select(col("id").cast("int"))
    assert (
        collect_rows(lookup(long_df, int_df, "id"))
        == collect_rows(lookup(int_df, long_df, "id"))
        == [(1,)]
    )


def test_admission_shuffles_attempts_by_auction_only_once(
    spark, sample_dir, monkeypatch
):
    attempts, ticks = load_tables(spark, sample_dir, "bid_attempts", "clock_ticks")
    plans = []

    def spy_materialize_measured(df, metric):
        df.collect()
        plans.append(
            df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
        )
        return materialize_measured(df, metric)

    monkeypatch.setattr(bid_rounds, "materialize_measured", spy_materialize_measured)
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        evaluate_attempts(attempts, ticks, StoredTables.load(spark, sample_dir))
    # One exchange for the attempts and stored bids, and one for the auctions.
    assert [plan.count("- Exchange hashpartitioning(item_id") for plan in plans] == [2]


def test_transaction_validation_uses_no_python_udfs(spark, sample_dir):
    attempts, ticks = load_tables(spark, sample_dir, "bid_attempts", "clock_ticks")
    plan = get_physical_plan(
        find_first_rejections(attempts, ticks, StoredTables.load(spark, sample_dir))
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_batch_key_filter_applies_only_when_table_is_much_larger(spark):
    stored, batch = (
        materialize(spark.range(size, numPartitions=1)) for size in (50_000, 3)
    )
    assert_same_rows(filter_by_batch_keys(stored, batch, "id"), batch)
    assert filter_by_batch_keys(batch, stored, "id") is batch


def test_outlier_batch_key_does_not_disable_data_skipping(spark):
    stored = materialize(spark.range(1_000_000, numPartitions=2))
    batch = materialize(
        spark.range(995_000, 1_000_000).union(spark.range(1)).coalesce(1)
    )
    filtered = filter_by_batch_keys(stored, batch, "id")
    assert filtered.count() == 5001
    assert sum_scan_metric(filtered, "numOutputRows") < 60_000


@pytest.mark.parametrize(
    "key", [["item_id", "bid_time"], ["user_id", "amount"]], ids=str
)
def test_key_range_filter_preserves_matching_rows_for_any_key_type(
    spark, rough_dir, skipping, key
):
    (attempts,) = load_tables(spark, rough_dir, "bid_attempts")
    batch = attempts.where("hash(seq) % 20 = 0")
    filtered = filter_by_key_ranges(attempts, batch, *key)
    assert_same_rows(
        filtered.join(batch, key, "semi"), attempts.join(batch, key, "semi")
    )


def test_hot_auction_history_is_distributed_across_partitions(
    spark, rough_dir, splitting
):
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        history = QUERIES["bid_history"](spark, rough_dir)
        rows = collect_rows(history.select("item_id", "offer_no", spark_partition_id()))
    assert len({partition_id for item_id, _, partition_id in rows if item_id == 1}) > 5


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("users_in_location", r"PushedFilters: .*EqualTo\(user_location,New York\)"),
        ("categories_with_high_bid", r"PushedFilters: .*GreaterThan\(amount,100.00\)"),
        (
            "range_scan_text_key",
            r"GreaterThan\(user_id,a\), LessThanOrEqual\(user_id,d\)",
        ),
        ("range_fetch", r"GreaterThan\(currently,25.00\), LessThan\(currently,40.00\)"),
        ("high_rated_sellers", r"ReadSchema: struct<seller_id:string>"),
        ("highest_priced_item", r"TakeOrderedAndProject"),
        ("top_auctions_per_category", r"row_number\(\), 10, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, sample_dir, name, expected
):
    assert re.search(expected, get_physical_plan(QUERIES[name](spark, sample_dir)))


@pytest.mark.parametrize("name", ["shred_items", "shred_bids", "auction_file_intake"])
def test_each_document_is_parsed_once(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    # The second from_json parses only the value-stripped structure of a document body
    # with a potentially invalid leaf value.
    assert (
        plan.count("from_json(") == 2 and plan.count("from_json(StructField(key_") == 1
    )
