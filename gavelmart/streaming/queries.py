"""Queries that run the streaming jobs against a folder of static tables.

The tables are replayed in several batches. The stream is started for each batch and stops once it
has caught up, so every batch after the first resumes from the checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, unix_date
from pyspark.sql.streaming import StreamingQuery

from gavelmart.operators.skew import compute_range_boundaries, with_range_id
from gavelmart.plans.bidding.admission import StoredTables, read_verdicts
from gavelmart.plans.bidding.clock import union_with_ticks
from gavelmart.plans.bidding.jobs import bidding_summary
from gavelmart.session import FILE_LISTING_SETTINGS, temporary_settings
from gavelmart.sources.replay import FeedReplay
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_table, load_tables
from gavelmart.sources.warehouse import Warehouse
from gavelmart.streaming import (
    activity,
    admission,
    clock,
    listings,
    sales,
    sessions,
    surges,
)
from gavelmart.streaming.runner import read_table_stream

NUM_REPLAY_BATCHES = 3

StreamingJob = Callable[..., StreamingQuery]


def stream_admit_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each bid attempt, evaluated per micro-batch without a clock."""
    job = partial(admission.admit_bids, stored=StoredTables.load(spark, data_dir))
    return read_verdicts(_replay_bid_attempts(spark, data_dir, job))


def stream_apply_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bids and ticks into a copy of the database and summarize each auction."""
    feed_df = union_with_ticks(
        *load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    )
    database = StoredTables.load(spark, data_dir).copy_to(
        create_scratch_folder(spark, "database")
    )
    updated_database = _replay_tables(
        admission.apply_feed, col("seq"), feed_df, output_dir=database.folder.uri
    )
    return bidding_summary(updated_database)


def stream_unique_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming bids deduplicated by auction and bid time, with late bids dropped."""
    warehouse = _replay_bid_attempts(spark, data_dir, admission.unique_bids)
    return warehouse.read("unique_bids", admission.UNIQUE_BIDS)


def stream_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of bids that were on time, behind or ahead of the clock."""
    feeds = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    return _replay_tables(clock.clock_lag, col("seq"), *feeds).read(
        "hourly_lag", clock.HOURLY_LAG
    )


def stream_leading_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's highest offer and its bidder."""
    job = partial(
        activity.leading_bids, auctions=load_table(spark, data_dir, "auctions")
    )
    return _replay_bid_attempts(spark, data_dir, job).read(
        "leading_bids", activity.LEADING_BIDS
    )


def stream_bid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bid activity per auction, with late bids counted in their event-time hour."""
    warehouse = _replay_bid_attempts(spark, data_dir, activity.bid_activity)
    return warehouse.read("hourly_activity", activity.HOURLY_ACTIVITY).drop("hour_no")


def stream_bidder_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's bidding sessions, split on inactivity gaps of more than 30 minutes."""
    warehouse = _replay_bid_attempts(spark, data_dir, sessions.bidder_sessions)
    return warehouse.read("sessions", sessions.SESSIONS).drop("end_slot")


def stream_bid_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which an auction received five or more bids."""
    return _replay_bid_attempts(spark, data_dir, surges.bid_surges).read(
        "surges", surges.SURGES
    )


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by store type and department, built incrementally from weekly sales."""
    weekly_sales_df, stores_df, holidays_df = load_tables(
        spark, data_dir, "weekly_sales", "stores", "holidays"
    )
    job = partial(sales.monthly_sales, stores=stores_df, holidays=holidays_df)
    warehouse = _replay_tables(job, unix_date("weekdate"), weekly_sales_df)
    return warehouse.read("monthly_sales", sales.MONTHLY_SALES)


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all documents into the four auction tables and summarize each item."""
    files_df = load_table(spark, data_dir, "auction_files")
    replay = FeedReplay(spark)
    input_dir = replay.add_documents(
        "documents",
        files_df.withColumn("delivery", pmod(F.hash("file_name"), NUM_REPLAY_BATCHES)),
    )
    with temporary_settings(spark, FILE_LISTING_SETTINGS):
        warehouse = _run_replay(
            spark, replay, partial(listings.ingest_listings, spark, input_dir)
        )
    return listings.summarize_ingested_items(warehouse)


def _replay_bid_attempts(
    spark: SparkSession, data_dir: str, job: StreamingJob
) -> Warehouse:
    return _replay_tables(job, col("seq"), load_table(spark, data_dir, "bid_attempts"))


def _replay_tables(
    job: StreamingJob,
    order_column: Column,
    *dfs: DataFrame,
    output_dir: str | None = None,
) -> Warehouse:
    """Run a job on one stream per DataFrame, all batched by the same ranges of `order_column`."""
    spark = dfs[0].sparkSession
    boundaries = compute_range_boundaries(
        dfs[0], order_column, NUM_REPLAY_BATCHES, dfs[0].count()
    )
    replay, streams = FeedReplay(spark), []
    for index, df in enumerate(dfs):
        batched_df = with_range_id(df, "delivery", order_column, boundaries)
        streams.append(
            read_table_stream(
                spark, replay.add_table(f"feed{index}", batched_df), df.schema
            )
        )
    return _run_replay(spark, replay, partial(job, *streams), output_dir)


def _run_replay(
    spark: SparkSession,
    replay: FeedReplay,
    job: StreamingJob,
    output_dir: str | None = None,
) -> Warehouse:
    output_dir = output_dir or create_scratch_folder(spark, "stream")
    for _ in replay.release():
        job(output_dir=output_dir).awaitTermination()
    return Warehouse(spark, output_dir)
