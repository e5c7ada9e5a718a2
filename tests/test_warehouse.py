"""Test warehouse table publishing and scratch directories on shared storage."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from gavelmart.schemas import ID, TEXT, build_struct
from gavelmart.session import run_concurrently
from gavelmart.sources import scratch
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, sum_scan_metric, table

NOTES = build_struct(id=ID, note=TEXT)


def notes(spark, *rows):
    return table(spark, NOTES, rows)


def test_failed_write_rolls_back_all_tables(spark, folder):
    warehouse = Warehouse(spark, folder).seed(first=notes(spark, (1, "old")))
    with pytest.raises(SparkRuntimeException, match="disk on fire"), warehouse.change(
        "a"
    ) as txn:
        txn.replace("first", notes(spark, (1, "new")))
        txn.replace(
            "second", spark.range(3).where(raise_error("disk on fire").isNull())
        )
    for snapshot in (warehouse, Warehouse(spark, folder)):
        assert snapshot.tables == ["first"] and not snapshot.has_applied("a")
        assert_same_rows(snapshot.read("first"), [(1, "old")])


def test_reader_keeps_snapshot_and_stale_writer_is_rejected(spark, folder):
    stale_warehouse = Warehouse(spark, folder).seed(notes=notes(spark, (1, "old")))
    Warehouse(spark, folder).publish("notes", notes(spark, (1, "new")))
    assert_same_rows(stale_warehouse.read("notes"), [(1, "old")])
    with pytest.raises(FileExistsError):
        stale_warehouse.publish("notes", notes(spark, (1, "stale")))
    assert_same_rows(Warehouse(spark, folder).read("notes"), [(1, "new")])


def test_upsert_replaces_all_rows_per_key_and_writes_plain_parquet(spark, folder):
    warehouse, keyed_table, expected = (
        Warehouse(spark, folder),
        KeyedTable("notes", ["id"]),
        [],
    )
    first_batch = [(1, "a"), (1, "b"), (2, "c"), (9, "z")]
    third_batch = [(1, "d"), (1, "e"), (3, "f")]
    for rows in first_batch, [(1, None)], third_batch, [], [(2, "g")], [(4, "h")]:
        deletes = [(9, None)] if rows is third_batch else []
        with warehouse.change() as txn:
            keyed_table.upsert(
                txn, notes(spark, *rows), removing=notes(spark, *deletes)
            )
        expected = [
            row for row in expected if row[0] not in dict(rows + deletes)
        ] + rows
        assert_same_rows(warehouse.read("notes"), expected)
    (path,) = warehouse.paths("notes")
    parquet_glob = f"{path.removeprefix('file:')}/*.parquet"
    assert_same_rows(
        duckdb.sql(f"SELECT id, note FROM '{parquet_glob}'").fetchall(), expected
    )


@pytest.mark.parametrize("key", ["id", "note"])
def test_upsert_rewrites_only_affected_range_partitions(
    spark, folder, narrow_ranges, key
):
    def create_versioned_df(start: int, stop: int, version: int):
        df = spark.range(start, stop, numPartitions=1)
        return df.selectExpr("id", "string(id) AS note", f"{version} AS version")

    def upsert(df) -> set[str]:
        with warehouse.change() as txn:
            keyed_table.upsert(txn, df)
        return set(warehouse.paths("notes"))

    warehouse = Warehouse(spark, folder).seed(notes=create_versioned_df(0, 1000, 0))
    keyed_table = KeyedTable("notes", [key])
    initial_paths = upsert(create_versioned_df(5, 6, 1))
    updated_paths = upsert(create_versioned_df(700, 701, 2))
    assert len(initial_paths) > 5 and len(initial_paths - updated_paths) == 1
    assert len(upsert(create_versioned_df(990, 2500, 3))) > len(updated_paths) + 5
    version_stats_df = (
        warehouse.read("notes").groupBy("version").agg(F.count("*"), F.min("id"))
    )
    assert_same_rows(
        version_stats_df, [(0, 988, 0), (1, 1, 5), (2, 1, 700), (3, 1510, 990)]
    )

    lookup_keys_df = (
        scratch.materialize(create_versioned_df(0, 2500, 0))
        .where("id IN (5, 700)")
        .select(key)
    )
    assert 2 <= keyed_table.near(warehouse, lookup_keys_df, NOTES).count() < 700
    assert_same_rows(
        keyed_table.fetch(warehouse, lookup_keys_df), [(5, "5", 1), (700, "700", 2)]
    )
    assert (
        1
        <= sum_scan_metric(
            keyed_table.fetch(warehouse, lookup_keys_df), "numPartitions"
        )
        <= 2
    )


def test_appending_mismatched_schema_or_reading_unknown_table_fails(spark, folder):
    warehouse = Warehouse(spark, folder).seed(notes=notes(spark))
    with pytest.raises(ValueError, match="columns"), warehouse.change() as txn:
        txn.append("notes", spark.range(1))
    with pytest.raises(LookupError, match="memos"):
        warehouse.read("memos")
    assert warehouse.read("memos", if_missing=NOTES).schema == NOTES


def test_materialize_writes_under_scratch_root(spark):
    scratch_root = Path(scratch.get_scratch_root(spark).removeprefix("file:"))
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(scratch_root) for uri in files
    )


def test_cleanup_removes_only_directories_created_in_scope(spark):
    def create_scratch_dir():
        return Path(scratch.create_scratch_folder(spark, "test").removeprefix("file:"))

    unscoped_dir = create_scratch_dir()
    with scratch.short_lived_folders():
        scoped_dirs = [
            create_scratch_dir(),
            *run_concurrently(spark, [create_scratch_dir]),
        ]
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_superseded_scratch_tables_are_deleted(spark):
    def input_files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    checkpoint = scratch.IterationCheckpoint()
    intermediate_dfs = []
    first_df, _ = checkpoint.advance(spark.range(4), F.count("*"))
    second_df, count = checkpoint.advance(first_df.where("id > 0"), F.count("*"))
    assert (
        count == 3 and input_files_exist(second_df) and not input_files_exist(first_df)
    )

    def build_result():
        intermediate_dfs.append(scratch.materialize(second_df))
        return intermediate_dfs[0].groupBy().sum()

    assert_same_rows(scratch.materialize_with_cleanup(spark, build_result), [(6,)])
    assert input_files_exist(second_df) and not input_files_exist(intermediate_dfs[0])


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "spark://localhost:7077"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_scratch_root(configured_spark) == "hdfs:///shared"
