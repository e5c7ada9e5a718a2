"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import json
import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from gavelmart import schemas
from gavelmart.plans.bidding.admission import StoredTables, read_verdicts
from gavelmart.session import temporary_settings
from gavelmart.sources.keyed import RANGE_BYTES_SETTING, KeyedTable
from gavelmart.sources.replay import FeedReplay
from gavelmart.sources.tables import load_table, load_tables
from gavelmart.sources.warehouse import Warehouse
from gavelmart.streaming import (
    activity,
    admission,
    clock,
    listings,
    queries,
    sales,
    sessions,
    sql,
    surges,
)
from gavelmart.streaming.runner import read_table_stream
from tests import by_hand
from tests.listings import GLOBE_LISTING, LAMP_LISTING, SHRED_SQL
from tests.stopping import stopping_before_publishing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sum_scan_metric,
    table,
    coerce_rows,
)

ORDERED_BATCH_EXPR = "int(seq > 0) + int(seq > 2e11)"
UNORDERED_BATCH_EXPR = "pmod(hash(*), 3)"


@pytest.fixture
def replay(spark) -> FeedReplay:
    return FeedReplay(spark)


@pytest.fixture
def stream_of(spark, replay, rough_dir):
    def create_stream(table_name: str, batch_expr: str):
        df = load_table(spark, rough_dir, table_name)
        path = replay.add_table(table_name, df.withColumn("delivery", expr(batch_expr)))
        return read_table_stream(spark, path, df.schema)

    return create_stream


@pytest.fixture
def run_with_stops(spark, replay, folder, monkeypatch):
    """Run a job once per batch, simulating failures before and after the second is published."""

    def run(start_query) -> Warehouse:
        for batch_index in replay.release():
            if batch_index == 1:
                with stopping_before_publishing(
                    monkeypatch, after=_count_initial_commits(start_query)
                ):
                    with pytest.raises(StreamingQueryException, match="Stopped"):
                        start_query(folder).awaitTermination()
                start_query(folder).awaitTermination()
                _delete_last_commit(Path(folder, "_checkpoint", "commits"))
            start_query(folder).awaitTermination()
        return Warehouse(spark, folder)

    return run


def _delete_last_commit(commits_dir: Path) -> None:
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def _count_initial_commits(start_query) -> int:
    """Return the number of warehouse commits a job makes before its first micro-batch."""
    return int(start_query.func is listings.ingest_listings)


def test_streaming_admission_matches_reference(spark, sample_dir):
    expected = by_hand.admit(sample_dir, ["clock_match"])
    assert_same_rows(queries.stream_admit_bids(spark, sample_dir), expected)


def test_incrementally_applied_bids_match_reference(spark, rough_dir):
    result_df = queries.stream_apply_bids(spark, rough_dir)
    assert_same_rows(result_df, by_hand.summarize_bidding(rough_dir))


def test_admission_recovers_from_failures(
    spark, rough_dir, stream_of, run_with_stops, narrow_ranges
):
    attempts_stream = stream_of("bid_attempts", ORDERED_BATCH_EXPR)
    stored_tables = StoredTables.load(spark, rough_dir)
    warehouse = run_with_stops(
        partial(admission.admit_bids, attempts_stream, stored_tables)
    )
    assert_same_rows(
        read_verdicts(warehouse), by_hand.admit(rough_dir, ["clock_match"])
    )
    assert len(warehouse.paths("placed_bids")) > 1


def test_deduplication_recovers_from_failures_and_evicts_expired_state(
    rough_dir, stream_of, run_with_stops, narrow_ranges
):
    warehouse = run_with_stops(
        partial(admission.unique_bids, stream_of("bid_attempts", ORDERED_BATCH_EXPR))
    )
    assert_matches_sql(warehouse.read("unique_bids"), rough_dir, sql.STREAM_UNIQUE_BIDS)
    retained_state_sql = f"""
        SELECT item_id, bid_time FROM ({sql.STREAM_UNIQUE_BIDS})
        QUALIFY bid_time >= max(bid_time) OVER (PARTITION BY item_id) - INTERVAL 10 MINUTES
    """
    assert_matches_sql(warehouse.read("recent_instants"), rough_dir, retained_state_sql)


@pytest.mark.parametrize(
    "tick_delivery", ["int(seq > 4e11)", "1 + 2 * int(seq > 1e11)", "3"]
)
def test_clock_lag_handles_early_and_late_ticks(
    rough_dir, stream_of, run_with_stops, tick_delivery
):
    streams = stream_of("bid_attempts", ORDERED_BATCH_EXPR), stream_of(
        "clock_ticks", tick_delivery
    )
    warehouse = run_with_stops(partial(clock.clock_lag, *streams))
    assert_matches_sql(warehouse.read("hourly_lag"), rough_dir, sql.STREAM_CLOCK_LAG)


def test_leading_bids_handle_out_of_order_data(
    spark, rough_dir, stream_of, run_with_stops
):
    inputs = stream_of("bid_attempts", UNORDERED_BATCH_EXPR), load_table(
        spark, rough_dir, "auctions"
    )
    warehouse = run_with_stops(partial(activity.leading_bids, *inputs))
    assert_matches_sql(
        warehouse.read("leading_bids"), rough_dir, sql.STREAM_LEADING_BIDS
    )


def test_hourly_activity_handles_out_of_order_data(
    rough_dir, stream_of, run_with_stops
):
    warehouse = run_with_stops(
        partial(activity.bid_activity, stream_of("bid_attempts", UNORDERED_BATCH_EXPR))
    )
    hourly_df = warehouse.read("hourly_activity").drop("hour_no")
    assert_matches_sql(hourly_df, rough_dir, sql.STREAM_BID_ACTIVITY)


def test_surges_handle_out_of_order_data(rough_dir, stream_of, run_with_stops):
    warehouse = run_with_stops(
        partial(surges.bid_surges, stream_of("bid_attempts", UNORDERED_BATCH_EXPR))
    )
    assert_matches_sql(warehouse.read("surges"), rough_dir, sql.STREAM_BID_SURGES)


def test_sessions_handle_out_of_order_data(
    rough_dir, stream_of, run_with_stops, narrow_ranges
):
    attempts_stream = stream_of("bid_attempts", UNORDERED_BATCH_EXPR)
    warehouse = run_with_stops(partial(sessions.bidder_sessions, attempts_stream))
    sessions_df = warehouse.read("sessions").drop("end_slot")
    assert_matches_sql(sessions_df, rough_dir, sql.STREAM_BIDDER_SESSIONS)


def test_late_bid_merges_two_sessions_in_running_stream(spark, replay, folder):
    timestamps = [f"2001-12-20 {time}" for time in ("10:00:00", "11:00:00", "10:30:00")]
    attempts_df = table(
        spark,
        schemas.BID_ATTEMPTS,
        [(seq, 7, "u", ts) for seq, ts in enumerate(timestamps)],
    )
    path = replay.add_table(
        "attempts", attempts_df.withColumn("delivery", expr("seq DIV 2"))
    )
    attempts_stream = read_table_stream(spark, path, schemas.BID_ATTEMPTS)
    query = sessions.bidder_sessions(attempts_stream, folder, every="100 milliseconds")
    snapshots = []
    try:
        for _ in replay.release():
            query.processAllAvailable()
            query.processAllAvailable()
            snapshots.append(
                collect_rows(Warehouse(spark, folder).read("sessions").drop("end_slot"))
            )
    finally:
        query.stop()
    assert len(snapshots[0]) == 2
    assert snapshots[1] == coerce_rows(
        sessions.SESSIONS, [("u", timestamps[0], timestamps[1], 3, 1)]
    )


def test_monthly_sales_handle_out_of_order_data(
    spark, rough_dir, stream_of, run_with_stops
):
    dimension_dfs = load_tables(spark, rough_dir, "stores", "holidays")
    sales_stream = stream_of("weekly_sales", UNORDERED_BATCH_EXPR)
    warehouse = run_with_stops(
        partial(sales.monthly_sales, sales_stream, *dimension_dfs)
    )
    assert_matches_sql(
        warehouse.read("monthly_sales"), rough_dir, sql.STREAM_MONTHLY_SALES
    )
    unmatched_sql = "FROM weekly_sales ANTI JOIN (FROM stores WHERE store_type NOT NULL) USING (store)"
    assert_matches_sql(
        warehouse.read("unplaced_sales").drop("reason"), rough_dir, unmatched_sql
    )


def test_listing_ingestion_produces_deduplicated_entity_tables(
    spark, rough_dir, replay, run_with_stops
):
    files_df = load_table(spark, rough_dir, "auction_files")
    input_dir = replay.add_documents(
        "documents", files_df.withColumn("delivery", expr(UNORDERED_BATCH_EXPR))
    )
    warehouse = run_with_stops(partial(listings.ingest_listings, spark, input_dir))
    for entity, expected_sql in SHRED_SQL.items():
        assert_matches_sql(
            warehouse.read(schemas.ENTITY_TABLES[entity]), rough_dir, expected_sql
        )
    unreadable_df = warehouse.read("unreadable_files")
    assert unreadable_df.where("reason = 'broken'").count() == 11
    assert collect_rows(unreadable_df.where("reason = 'empty'"), "file_name") == [
        ("part-0.json",)
    ]


def test_running_stream_quarantines_empty_files_and_reads_hidden_files(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "_early.json").write_text(json.dumps({"Items": [GLOBE_LISTING]}))
    query = listings.ingest_listings(
        spark, str(input_dir), folder, every="100 milliseconds"
    )
    try:
        (input_dir / ".late.json").write_text(json.dumps({"Items": [LAMP_LISTING]}))
        (input_dir / "nothing.json").touch()
        query.processAllAvailable()
        query.processAllAvailable()
        warehouse = Warehouse(spark, folder)
        assert collect_rows(warehouse.read("unreadable_files")) == [
            ("nothing.json", "empty")
        ]
        assert_same_rows(warehouse.read("auctions").select("item_id"), [(1,), (2,)])
    finally:
        query.stop()


def test_future_dated_bid_does_not_suppress_surges(spark, larger_dir, replay, folder):
    future_bid_df = table(
        spark, schemas.BID_ATTEMPTS, [(-1, -1, "u", "2002-12-20 00:00:00", 1)]
    )
    attempts_df = load_table(spark, larger_dir, "bid_attempts").union(future_bid_df)
    batch_expr = expr("if(seq < 0, 0, 1 + seq % 2)")
    path = replay.add_table("attempts", attempts_df.withColumn("delivery", batch_expr))
    for _ in replay.release():
        surges.bid_surges(
            read_table_stream(spark, path, schemas.BID_ATTEMPTS), folder
        ).awaitTermination()
    assert_matches_sql(
        Warehouse(spark, folder).read("surges"), larger_dir, sql.STREAM_BID_SURGES
    )


def test_stream_fails_when_tables_are_ahead_of_checkpoint(
    stream_of, replay, folder, tmp_path
):
    start_query = partial(surges.bid_surges, stream_of("bid_attempts", "0"))
    list(replay.release())
    start_query(folder).awaitTermination()
    for missing_name in "_checkpoint", "offsets", "metadata":
        copy_dir = shutil.copytree(
            folder,
            tmp_path / f"no{missing_name}",
            ignore=shutil.ignore_patterns(missing_name),
        )
        with pytest.raises(RuntimeError, match="restore the checkpoint"):
            start_query(str(copy_dir))


def test_admission_skips_duplicate_batch_and_rejects_out_of_order_batch(
    spark, rough_dir, replay, folder
):
    attempts_df = load_table(spark, rough_dir, "bid_attempts")
    batch_expr = expr("explode(if(seq > 0, array(0, 1), array(2)))")
    path = replay.add_table("attempts", attempts_df.withColumn("delivery", batch_expr))
    inputs = read_table_stream(spark, path, schemas.BID_ATTEMPTS), StoredTables.load(
        spark, rough_dir
    )
    with pytest.raises(StreamingQueryException, match="order of their seq"):
        for batch_index in replay.release():
            admission.admit_bids(*inputs, folder).awaitTermination()
    assert batch_index == 2
    processed_df = read_verdicts(Warehouse(spark, folder)).select("seq")
    assert_same_rows(processed_df, attempts_df.where("seq > 0").select("seq"))


def test_deduplication_skips_duplicate_batch_and_rejects_out_of_order_batch(
    spark, replay, folder
):
    rows = [
        (seq, 7, "u", f"2001-12-20 10:0{minute}:00")
        for seq, minute in enumerate([0, 1, 1, 2])
    ]
    batch_expr = expr("explode(if(seq > 0, array(0, 1), array(2)))")
    attempts_df = table(spark, schemas.BID_ATTEMPTS, rows).withColumn(
        "delivery", batch_expr
    )
    attempts_stream = read_table_stream(
        spark, replay.add_table("attempts", attempts_df), schemas.BID_ATTEMPTS
    )
    with pytest.raises(StreamingQueryException, match="order of their seq"):
        for batch_index in replay.release():
            admission.unique_bids(attempts_stream, folder).awaitTermination()
    assert batch_index == 2
    assert_same_rows(
        Warehouse(spark, folder).read("unique_bids").select("seq"), [(1,), (3,)]
    )


def test_small_batch_reads_and_rewrites_only_affected_partitions(
    spark, replay, folder, monkeypatch
):
    history_df = spark.range(600_000).selectExpr(
        "id AS seq",
        "id DIV 3 AS item_id",
        "'u' AS user_id",
        "timestamp_ntz '2001-01-01' + make_dt_interval(0, 0, 10 * int(id)) AS bid_time",
        "cast(id AS decimal(18, 2)) AS amount",
    )
    batch_expr = expr("explode(if(seq IN (7, 599999), array(0, 1), array(0)))")
    path = replay.add_table("attempts", history_df.withColumn("delivery", batch_expr))
    rows_read = []
    partition_snapshots = []
    original_near = KeyedTable.near

    def record_rows_read(*args):
        rows_read.append(sum_scan_metric(original_near(*args), "numOutputRows"))
        return original_near(*args)

    monkeypatch.setattr(KeyedTable, "near", record_rows_read)
    with temporary_settings(spark, {RANGE_BYTES_SETTING: "500000"}):
        for _ in replay.release():
            attempts_stream = read_table_stream(spark, path, schemas.BID_ATTEMPTS)
            surges.bid_surges(
                attempts_stream, folder, min_attempts=2
            ).awaitTermination()
            partition_snapshots.append(
                set(Warehouse(spark, folder).paths("window_counts"))
            )
    warehouse, (paths_before, paths_after) = (
        Warehouse(spark, folder),
        partition_snapshots,
    )
    assert 2 <= rows_read[1] < 60_000 and len(paths_before - paths_after) == 2
    assert (
        sum(spark.read.parquet(path).count() for path in paths_after - paths_before)
        == rows_read[1]
    )
    assert_same_rows(
        warehouse.read("surges").select("item_id", "attempts"), [(2, 2), (199_999, 2)]
    )
