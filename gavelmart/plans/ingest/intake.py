"""Data quality checks and profiling for a batch of documents before it is loaded."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    zeroifnull,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.parsing import parse_dollars, parse_integer, parse_listing_time
from gavelmart.schemas import ID, INT


def summarize_file_intake(parsed_documents: DataFrame) -> DataFrame:
    """Return each file's status and its counts of listings, missing ids and bid count mismatches."""

    def count_listings(predicate: Callable[[Column], Column]) -> Column:
        matching = F.filter(
            "items", lambda listing: listing.isNotNull() & predicate(listing)
        )
        return _array_size_or_zero(matching).cast("bigint")

    def is_missing_id(listing: Column) -> Column:
        return parse_integer(listing["ItemID"], ID).isNull()

    def has_count_mismatch(listing: Column) -> Column:
        return ~parse_integer(listing["Number_of_Bids"], INT).eqNullSafe(
            _array_size_or_zero(listing["Bids"])
        )

    return parsed_documents.select(
        "file_name",
        "status",
        count_listings(lambda _listing: lit(True)).alias("listings"),
        count_listings(is_missing_id).alias("without_id"),
        count_listings(has_count_mismatch).alias("count_mismatches"),
    )


def build_listing_overview(listings: DataFrame) -> DataFrame:
    """Return each listing's source file, position, main raw fields and array sizes."""
    return listings.select(
        "file_name",
        "listing_no",
        col("ItemID").alias("item_text"),
        col("Name").alias("item_name"),
        col("Currently").alias("price_text"),
        col("Started").alias("started_text"),
        col("Seller.UserID").alias("seller_id"),
        _array_size_or_zero(col("Category")).alias("category_entries"),
        _array_size_or_zero(col("Bids")).alias("bid_entries"),
    )


def profile_money_formats(listings: DataFrame) -> DataFrame:
    """Return each distinct raw price string with its parsed `amount` and occurrence count."""
    value_counts = _count_raw_values(
        listings, ["Currently", "First_Bid", "Buy_Price"], "Amount"
    )
    amount = parse_dollars(col("raw_text")).alias("amount")
    return value_counts.select("raw_text", amount, "occurrences")


def profile_time_formats(listings: DataFrame) -> DataFrame:
    """Return each distinct raw timestamp string with its `parsed_time` and occurrence count."""
    value_counts = _count_raw_values(listings, ["Started", "Ends"], "Time")
    parsed_time = parse_listing_time(col("raw_text")).alias("parsed_time")
    return value_counts.select("raw_text", parsed_time, "occurrences")


def _count_raw_values(
    listings: DataFrame, fields: Sequence[str], bid_field: str
) -> DataFrame:
    raw_values = concat(F.array(*fields), coalesce(f"Bids.Bid.{bid_field}", F.array()))
    return (
        listings.select(explode(raw_values).alias("raw_text"))
        .where(all_present("raw_text"))
        .groupBy("raw_text")
        .agg(count("*").alias("occurrences"))
    )


def _array_size_or_zero(array: Column) -> Column:
    return zeroifnull(array_size(array))
