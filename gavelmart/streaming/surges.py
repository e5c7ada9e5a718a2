"""Detect surges in bidding activity per auction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.nulls import all_present
from gavelmart.functions.times import time_bucket_index, time_bucket_start
from gavelmart.schemas import COUNT, ID, MONEY, TIME, build_struct
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import plus, start_stream, merge_with_stored_totals

SURGES = build_struct(
    item_id=ID, window_start=TIME, attempts=COUNT, low_amount=MONEY, top_amount=MONEY
)

_WINDOW_KEY = ["item_id", "window_no"]
_WINDOW_COUNTS_TABLE = KeyedTable("window_counts", _WINDOW_KEY)
_SURGES_TABLE = KeyedTable("surges", ["item_id", "window_start"])


def bid_surges(
    attempts: DataFrame,
    output_dir: str,
    window_minutes: int = 10,
    min_attempts: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `surges` table of tumbling windows with at least `min_attempts` per auction.

    Totals for all windows are stored in `window_counts`, so late bids are always counted. There is
    no watermark because bid times are untrusted: one bad timestamp would cause valid bids to be
    dropped.
    """
    merge_functions = {"attempts": plus, "low_amount": least, "top_amount": greatest}

    def process_batch(batch: DataFrame, tables: Warehouse, change: Change) -> None:
        valid_attempts = batch.where(all_present("item_id", "bid_time"))
        valid_attempts = valid_attempts.withColumn(
            "window_no", time_bucket_index(col("bid_time"), window_minutes)
        )
        batch_totals = valid_attempts.groupBy(*_WINDOW_KEY).agg(
            count("*").alias("attempts"),
            F.min("amount").alias("low_amount"),
            F.max("amount").alias("top_amount"),
        )
        stored_totals = _WINDOW_COUNTS_TABLE.near(
            tables, valid_attempts, batch_totals.schema
        )
        counts = _WINDOW_COUNTS_TABLE.upsert(
            change,
            merge_with_stored_totals(
                batch_totals, stored_totals, _WINDOW_KEY, merge_functions
            ),
        )
        surges = counts.where(col("attempts") >= min_attempts).withColumn(
            "window_start", time_bucket_start(col("window_no"), window_minutes)
        )
        _SURGES_TABLE.upsert(change, surges.select(SURGES.names))

    return start_stream(attempts, output_dir, process_batch, every)
