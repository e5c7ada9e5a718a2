"""Tests that clustered table scans match plain filters and skip irrelevant files."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from gavelmart.plans.layout import queries, ranges
from gavelmart.plans.layout.ranges import IndexedTable
from gavelmart.session import temporary_settings
from gavelmart.sources.clustered import ClusteredTable, KeyRange
from gavelmart.sources.keyed import RANGE_BYTES_SETTING
from gavelmart.sources.tables import load_table
from tests.stopping import Stopped, stopping_before_publishing
from tests.support import (
    assert_same_rows,
    database,
    get_physical_plan,
    collect_rows,
    sum_scan_metric,
    collect_scan_metrics,
)


def numbers(spark, start, end):
    return spark.range(start, end).select(col("id").cast("int").alias("key"), "id")


def counts(table, key_ranges):
    return [
        row[1] for row in collect_rows(ranges.summarize_ranges(table, key_ranges, "id"))
    ]


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_range_counts_are_independent_of_input_order(spark, folder, order):
    table = ClusteredTable.build(
        numbers(spark, 0, 5000).orderBy(expr(order)), folder, "n", "key"
    )
    extra_ranges = [KeyRange(">=", 250, "<=", 260), KeyRange(">", 20, "<=", 35)]
    assert counts(table, [*queries.RATING_RANGES, *extra_ranges]) == [
        14,
        16,
        3,
        4,
        0,
        99,
        1000,
        11,
        15,
    ]


def test_negative_keys_file_boundaries_and_data_skipping(spark, folder):
    table = ClusteredTable.build(numbers(spark, -2000, 2000), folder, "n", "key")
    wide_range = KeyRange(">", -1000, "<", 1000)
    assert counts(table, [*queries.RATING_RANGES, wide_range]) == [
        14,
        16,
        5,
        4,
        0,
        99,
        0,
        1999,
    ]

    boundary = table.files().where("file_no = 3").first().max_key
    two_file_scan = table.scan_in_order(KeyRange(">=", boundary, "<=", boundary + 1))
    assert (
        collect_rows(two_file_scan, "key") == [(boundary,), (boundary + 1,)]
        and sum_scan_metric(two_file_scan, "numFiles") == 2
    )
    one_file_scan = table.scan(KeyRange(">", boundary, "<=", boundary + 1))
    assert (
        collect_rows(one_file_scan, "key") == [(boundary + 1,)]
        and sum_scan_metric(one_file_scan, "numFiles") == 1
    )
    empty_scan = table.scan(KeyRange(">", 5000, "<", 6000))
    assert (
        empty_scan.columns == ["key", "id"]
        and empty_scan.isEmpty()
        and not empty_scan.inputFiles()
    )


@pytest.mark.parametrize(
    "bounds",
    [("<=", 2, "<=", 5), (">=", 2, ">=", 5), (">=", 5, "<=", 2), (">", None, "<", 2)],
    ids=str,
)
def test_invalid_bounds_are_rejected(bounds):
    with pytest.raises(ValueError):
        KeyRange(*bounds)


def test_build_is_reused_only_for_same_relation_key_and_type(spark, folder):
    df = numbers(spark, 0, 10)
    with pytest.raises(LookupError):
        ClusteredTable(spark, folder)
    files = sorted(ClusteredTable.build(df, folder, "n", "key").read().inputFiles())
    assert (
        sorted(ClusteredTable.build(df, folder, "n", "key").read().inputFiles())
        == files
    )
    string_key_df = df.withColumn("key", col("key").cast("string"))
    for source, relation, key in (
        (df, "m", "key"),
        (df, "n", "id"),
        (string_key_df, "n", "key"),
    ):
        with pytest.raises(ValueError, match="holds"):
            ClusteredTable.build(source, folder, relation, key)


def test_append_is_idempotent_and_reorganize_preserves_rows(spark, folder, monkeypatch):
    old_df = numbers(spark, 0, 100)
    new_df = numbers(spark, 50, 150)
    initial_files = set(
        ClusteredTable.build(old_df, folder, "n", "key").read().inputFiles()
    )
    with stopping_before_publishing(monkeypatch), pytest.raises(Stopped):
        ClusteredTable(spark, folder).append(new_df, "monday")
    for _ in range(2):
        ClusteredTable(spark, folder).append(new_df, "monday")

    table = ClusteredTable(spark, folder)
    full_range = KeyRange(">=", 0, "<", 150)
    assert initial_files < set(table.read().inputFiles())
    assert_same_rows(table.scan(full_range), old_df.union(new_df))
    table.reorganize()
    assert_same_rows(table.scan(full_range), old_df.union(new_df))
    file_ranges = sorted(collect_rows(table.files(), "file_no", "min_key", "max_key"))
    assert all(prev[2] <= curr[1] for prev, curr in pairwise(file_ranges))


def test_file_key_ranges_overlap_only_at_boundaries(spark, data_dir):
    key_layout = sorted(collect_rows(queries.cluster_by_key(spark, data_dir)))
    expected = database(data_dir).sql("""
        SELECT item_id, count(*), min(seq), max(seq) FROM bid_attempts
        WHERE item_id IS NOT NULL GROUP BY item_id
    """)
    assert_same_rows([row[:4] for row in key_layout], expected.fetchall())
    assert key_layout[0][4] == 1 and key_layout[-1][5] > 4
    assert all(prev[5] <= curr[4] for prev, curr in pairwise(key_layout))


def test_selective_fetch_prunes_most_data_files(spark, larger_dir, folder):
    auctions = load_table(spark, larger_dir, "auctions")
    build_args = folder, "auctions", "currently", "item_id"
    with temporary_settings(spark, {RANGE_BYTES_SETTING: "10000"}):
        built = IndexedTable.build(auctions, *build_args)
    indexed = IndexedTable.build(auctions.limit(0), *build_args)
    partitions = indexed.store.paths("auctions")
    assert partitions == built.store.paths("auctions") and len(partitions) > 20

    (max_price,) = auctions.agg(F.max("currently")).first()
    highest_priced = indexed.fetch(KeyRange(">=", max_price, "<=", max_price))
    assert_same_rows(highest_priced, auctions.where(col("currently") == max_price))
    assert "dynamicpruningexpression(key_range" in get_physical_plan(highest_priced)
    data_scan_metrics, *_ = collect_scan_metrics(highest_priced)
    assert (
        1
        <= data_scan_metrics["numFiles"]
        <= highest_priced.count()
        < len(partitions) / 4
    )
    empty_df = indexed.fetch(KeyRange(">", max_price, "<", max_price + 1))
    assert empty_df.collect() == [] and sum_scan_metric(empty_df, "numFiles") == 0


def test_hot_key_with_identical_rows_is_split_across_files(spark, folder):
    df = spark.range(9000, numPartitions=24).select(
        greatest("id", lit(4500)).alias("key")
    )
    table = ClusteredTable.build(df, folder, "n", "key")
    rows_per_file = [
        count
        for _, count in collect_rows(table.read_with_files().groupBy("file_no").count())
    ]
    assert sum(rows_per_file) == 9000 and max(rows_per_file) < 2250


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (queries.append_clustered, "amount"),
        (queries.range_scan_text_key, "user_id"),
        (queries.range_scan_double_key, "temperature"),
    ],
)
def test_scans_return_rows_in_key_order(spark, rough_dir, query, key):
    keys = [row[key] for row in query(spark, rough_dir).collect()]
    assert len(set(keys)) > 5 and keys == sorted(keys)
