"""Tests that task count, not task size, grows with the input and that shuffles stay minimal."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit, max_by

from gavelmart import schemas
from gavelmart.operators.skew import HOT_KEY_SETTING
from gavelmart.plans.bidding import admission, clock
from gavelmart.plans.bidding.oversight import rule_change_impact
from gavelmart.plans.retail.trends import running_store_sales
from gavelmart.session import temporary_settings
from gavelmart.sources.replay import FeedReplay, unpack_documents
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse
from gavelmart.streaming import admission as live
from gavelmart.streaming.activity import leading_bids
from gavelmart.streaming.runner import read_table_stream
from gavelmart.streaming.sessions import SESSIONS, bidder_sessions
from tests.costs import stages_run
from tests.support import assert_same_rows, table

ROWS = 3000
TASK_ROWS = 100
AUCTIONS = 150
USERS = 20
START = clock.CLOCK_START


@pytest.fixture
def large(spark):
    """Disable automatic broadcast joins so that Spark plans as it would for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_tasks(spark, large):
    with temporary_settings(spark, {"spark.gavelmart.taskRows": str(TASK_ROWS)}):
        yield


@pytest.fixture(scope="module")
def attempts(spark):
    rows = (
        {
            "seq": 2 * n + 1,
            "item_id": n % AUCTIONS,
            "user_id": f"u{n % (USERS + 1)}",
            "bid_time": START + timedelta(hours=n // AUCTIONS),
            "amount": n + 1,
        }
        for n in range(ROWS)
    )
    return materialize(table(spark, schemas.BID_ATTEMPTS, rows).coalesce(1))


@pytest.fixture(scope="module")
def ticks(spark):
    rows = (
        (2 * n * AUCTIONS, START + timedelta(hours=n)) for n in range(ROWS // AUCTIONS)
    )
    return table(spark, schemas.CLOCK_TICKS, rows)


@pytest.fixture(scope="module")
def stored(spark):
    auctions = (
        {"item_id": n, "currently": 0, "number_of_bids": 0} for n in range(AUCTIONS)
    )
    return admission.StoredTables(
        table(spark, schemas.AUCTIONS, auctions),
        table(spark, schemas.AUCTION_USERS, ((f"u{n}",) for n in range(USERS))),
        table(spark, schemas.AUCTION_BIDS, []),
    )


def assert_small_tasks(stages):
    """Assert that each stage buffering most of the rows runs at least ROWS / TASK_ROWS tasks."""
    task_counts = [
        stage.tasks for stage in stages if stage.memory and stage.received > 0.9 * ROWS
    ]
    assert task_counts and min(task_counts) >= ROWS / TASK_ROWS


def test_clock_and_admission_rounds_scale_task_count(
    spark, small_tasks, attempts, ticks, stored
):
    rules = admission.Rules.without(["forward_only_clock", "count_bids"])
    with stages_run(spark) as stages:
        assert (
            admission.evaluate_attempts(attempts, ticks, stored, rules).count() == ROWS
        )
    assert_small_tasks(stages)


def to_stream(df, tmp_path):
    path = str(tmp_path / "feed")
    df.coalesce(1).write.mode("append").parquet(path)
    return read_table_stream(df.sparkSession, path, df.schema)


def test_streaming_admission_scales_task_count(
    spark, small_tasks, attempts, stored, tmp_path, folder
):
    with stages_run(spark) as stages:
        live.admit_bids(
            to_stream(attempts, tmp_path), stored, folder
        ).awaitTermination()
    assert_small_tasks(stages)


def test_replay_batches_are_staged_without_sorting(spark, attempts):
    with stages_run(spark) as stages:
        FeedReplay(spark).add_table(
            "feed", attempts.selectExpr("*", "seq % 3 AS delivery")
        )
    assert [(stage.written, stage.memory) for stage in stages] == [(ROWS, 0)]


def test_skewed_input_writes_non_hot_auctions_once(
    spark, small_tasks, attempts, stored
):
    skewed = attempts.withColumn("item_id", expr("if(item_id < 30, 0, item_id)"))
    rules = admission.Rules.without(["clock_match", "min_amount", "no_self_bid"])
    with temporary_settings(spark, {HOT_KEY_SETTING: "100"}), stages_run(
        spark
    ) as stages:
        assert admission.evaluate_attempts(skewed, None, stored, rules).count() == ROWS
    assert_small_tasks(stages)
    assert sum(stage.written >= ROWS for stage in stages) == 1


def test_rule_change_impact_scales_task_count(
    spark, small_tasks, attempts, ticks, stored
):
    proposed_rules = admission.Rules.without(["buy_price_closes"])
    with stages_run(spark) as stages:
        assert (
            rule_change_impact(attempts, ticks, stored, proposed_rules).collect() == []
        )
    assert_small_tasks(stages)


def run_session_stream(attempts, tmp_path, folder):
    """Sessionize two batches, check the resulting sessions and return the stage metrics.

    Late attempts in the second batch merge the first batch's sessions for every user except u3.
    """
    is_late = "hour(bid_time) % 2 = 1 AND user_id != 'u3'"
    with stages_run(attempts.sparkSession) as stages:
        for batch in (attempts.where(f"NOT ({is_late})"), attempts.where(is_late)):
            bidder_sessions(to_stream(batch, tmp_path), folder, 60).awaitTermination()
    expected = attempts.groupBy("user_id").agg(
        F.min("bid_time"), F.max("bid_time"), count("*"), count_distinct("item_id")
    )
    sessions = Warehouse(attempts.sparkSession, folder).read("sessions")
    assert_same_rows(sessions.select(SESSIONS.names), expected)
    return stages


def test_sessionization_shuffles_user_attempts_once_per_batch(
    large, attempts, tmp_path, folder
):
    assert (
        sum(stage.shuffled for stage in run_session_stream(attempts, tmp_path, folder))
        < 2 * ROWS
    )


def test_late_attempts_merge_sessions_of_hot_users(spark, attempts, tmp_path, folder):
    user_id = expr(
        "CASE WHEN item_id < 40 THEN 'u0' WHEN item_id < 80 THEN 'u3' ELSE user_id END"
    )
    skewed = attempts.withColumns(
        {"user_id": user_id, "item_id": expr("nullif(item_id, 7)")}
    )
    with temporary_settings(spark, {HOT_KEY_SETTING: "100"}):
        run_session_stream(skewed, tmp_path, folder)


def test_running_store_sales_scales_task_count(spark, small_tasks):
    rows = (
        (n % 100, 1, START.date() + timedelta(weeks=n // 100), n) for n in range(ROWS)
    )
    with stages_run(spark) as stages:
        assert (
            len(running_store_sales(table(spark, schemas.WEEKLY_SALES, rows)).collect())
            == ROWS
        )
    assert_small_tasks(stages)


def test_unpack_documents_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    num_files = 24
    map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def check_batch_size(batch):
            assert batch.nbytes < 2**23
            return batch

        return map_in_arrow(
            df.coalesce(1), lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    files = spark.range(num_files).selectExpr(
        "string(id) AS file_name", "repeat('x', 1 << 19) AS body"
    )
    unpack_documents(files, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [2**19] * num_files


def test_apply_feed_shuffles_stored_auctions_twice(
    spark, large, attempts, ticks, stored, tmp_path, folder
):
    """One shuffle joins the auctions to their new prices; the other partitions them for writing."""
    num_auctions = 2 * ROWS
    auctions = stored.auctions.limit(1).withColumn(
        "item_id", explode(expr(f"sequence(0L, {num_auctions - 1})"))
    )
    admission.StoredTables(auctions, stored.users, stored.bids).copy_to(folder)
    feed = to_stream(clock.union_with_ticks(attempts, ticks), tmp_path)
    with stages_run(spark) as stages:
        live.apply_feed(feed, folder).awaitTermination()
    admission_index = next(
        i for i, stage in enumerate(stages) if stage.received >= num_auctions + ROWS
    )
    assert (
        sum(
            stage.shuffled >= num_auctions - AUCTIONS
            for stage in stages[admission_index:]
        )
        == 2
    )


@pytest.mark.parametrize(("broadcast_limit", "shuffles"), [(1, 2), (0, 3)])
def test_attempts_are_shuffled_by_user_only_if_unknown_users_exceed_broadcast_limit(
    spark, large, attempts, ticks, stored, monkeypatch, broadcast_limit, shuffles
):
    monkeypatch.setattr(
        admission, "_MAX_BROADCAST_STRANGERS", broadcast_limit, raising=False
    )
    with stages_run(spark) as stages:
        evaluated = admission.evaluate_attempts(attempts, ticks, stored)
    assert sum(stage.shuffled >= ROWS for stage in stages) == shuffles
    expected = attempts.where(col("user_id") == f"u{USERS}").select(
        "seq", lit("unknown_user")
    )
    assert_same_rows(evaluated.select("seq", "reason").dropna(), expected)


def test_attempts_after_definite_rejection_are_pruned(
    spark, large, attempts, ticks, stored
):
    user_id = expr("if(hour(bid_time) = 1, 'nobody', 'u1')")
    with stages_run(spark) as stages:
        rejections = admission.find_first_rejections(
            attempts.withColumn("user_id", user_id), ticks, stored
        )
        expected = (
            (n, 2 * (AUCTIONS + n) + 1, "unknown_user") for n in range(AUCTIONS)
        )
        assert_same_rows(rejections, expected)
    assert sum(stage.shuffled >= ROWS for stage in stages) == 2


@pytest.mark.parametrize("item", ["item_id", "if(item_id < 50, 0, item_id)"])
def test_leading_bids_scales_task_count(
    spark, small_tasks, attempts, stored, tmp_path, folder, item
):
    offers = attempts.withColumn("item_id", expr(item))
    with temporary_settings(spark, {HOT_KEY_SETTING: "100"}), stages_run(
        spark
    ) as stages:
        leading_bids(
            to_stream(offers, tmp_path), stored.auctions, folder
        ).awaitTermination()
    assert_small_tasks(stages)
    expected = offers.groupBy("item_id").agg(
        count("*"),
        F.max("amount"),
        max_by("user_id", "amount"),
        max_by("seq", "amount"),
    )
    assert_same_rows(Warehouse(spark, folder).read("leading_bids"), expected)
