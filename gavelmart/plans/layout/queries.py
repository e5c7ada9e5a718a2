"""Queries that build clustered copies of the input tables and run range scans on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelmart.operators.ranking import with_rank
from gavelmart.plans.layout import ranges
from gavelmart.schemas import AUCTION_BIDS
from gavelmart.sources.clustered import ClusteredTable, KeyRange
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_table, load_tables

RATING_RANGES = (
    KeyRange(">", 25, "<", 40),
    KeyRange(">=", 20, "<=", 35),
    KeyRange(">", -3, "<", 3),
    KeyRange(">", 996, "<", 1001),
    KeyRange(">", 0, "<", 1),
    KeyRange(">", 300, "<", 400),
    KeyRange(">=", 3000, "<", 4000),
)
PRICE_RANGE = KeyRange(">", 25, "<", 40)
USER_RANGE = KeyRange(">", "a", "<=", "d")
TEMPERATURE_RANGE = KeyRange(">=", 20.0, "<=", 35.0)


def build_index_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by rating and summarize seven rating ranges from the clustered table."""
    table = _build_clustered_table(spark, data_dir, "auction_users", "rating")
    summary = ranges.summarize_ranges(table, RATING_RANGES, "user_id")
    return summary.withColumnRenamed("user_id", "first_user")


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incoming bids by auction and report which files contain each auction."""
    return ranges.summarize_key_placement(
        _build_clustered_table(spark, data_dir, "bid_attempts", "item_id"), "seq"
    )


def append_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored bids by amount, append incoming bids, and scan both for amounts in (25, 40)."""
    bids, attempts = load_tables(spark, data_dir, "auction_bids", "bid_attempts")

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select(lit(origin).alias("origin"), *AUCTION_BIDS.names)

    root = create_scratch_folder(spark, "clustered")
    table = ClusteredTable.build(
        with_origin(bids, "stored"), root, "auction_bids", "amount"
    )
    table.append(with_origin(attempts, "appended"), delivery="bid_attempts")
    return table.scan_in_order(PRICE_RANGE)


def range_scan_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bids with a user id in ("a", "d"], ordered by user id."""
    table = _build_clustered_table(spark, data_dir, "auction_bids", "user_id")
    return table.scan_in_order(USER_RANGE).select(
        "user_id", "item_id", "amount", "bid_time"
    )


def range_scan_double_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-weeks with a temperature in [20, 35], ranked and ordered by temperature."""
    weeks = _build_clustered_table(spark, data_dir, "store_weeks", "temperature").scan(
        TEMPERATURE_RANGE
    )
    ranked = with_rank(weeks, "temperature", "key_rank")
    return ranked.select("key_rank", *ranked.columns[:-1]).orderBy("temperature")


def range_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auctions priced in (25, 40), using a secondary index on price."""
    auctions = load_table(spark, data_dir, "auctions")
    root = create_scratch_folder(spark, "indexed")
    indexed = ranges.IndexedTable.build(
        auctions, root, "auctions", "currently", "item_id"
    )
    return indexed.fetch(PRICE_RANGE)


def _build_clustered_table(
    spark: SparkSession, data_dir: str, table_name: str, key: str
) -> ClusteredTable:
    df = load_table(spark, data_dir, table_name)
    return ClusteredTable.build(
        df, create_scratch_folder(spark, "clustered"), table_name, key
    )
