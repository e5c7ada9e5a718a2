"""Flatten nested listings into typed rows.

Listings without an integer id produce no rows. Text is left exactly as it was decoded, and rows
are deduplicated after type conversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    struct,
    when,
)

from gavelmart.functions.nulls import all_present
from gavelmart.functions.parsing import parse_dollars, parse_integer, parse_listing_time
from gavelmart.schemas import INT


def shred_items(listings: DataFrame) -> DataFrame:
    """Return one row per distinct item snapshot, with the bid count reported by the listing."""
    items = _filter_with_item_id(listings).select(
        "item_id",
        col("Name").alias("item_name"),
        parse_dollars(col("Currently")).alias("currently"),
        parse_dollars(col("First_Bid")).alias("first_bid"),
        parse_dollars(col("Buy_Price")).alias("buy_price"),
        parse_integer(col("Number_of_Bids"), INT).alias("number_of_bids"),
        parse_listing_time(col("Started")).alias("started"),
        parse_listing_time(col("Ends")).alias("ends"),
        col("Seller.UserID").alias("seller_id"),
        col("Description").alias("description"),
    )
    return items.distinct()


def shred_categories(listings: DataFrame) -> DataFrame:
    """Return the distinct (item, category) pairs across all listings."""
    exploded = _filter_with_item_id(listings).select(
        "item_id", explode("Category").alias("category")
    )
    return exploded.where(all_present("category")).distinct()


def shred_bids(listings: DataFrame) -> DataFrame:
    """Return one row per distinct bid, including bids with null fields."""
    exploded = _filter_with_item_id(listings).select(
        "item_id", explode("Bids.Bid").alias("bid")
    )
    bids = exploded.where(all_present("bid")).select(
        "item_id",
        col("bid.Bidder.UserID").alias("user_id"),
        parse_dollars(col("bid.Amount")).alias("amount"),
        parse_listing_time(col("bid.Time")).alias("bid_time"),
    )
    return bids.distinct()


def shred_users(listings: DataFrame) -> DataFrame:
    """Return one row per distinct combination of attributes for each seller or bidder.

    A seller's location and country come from the listing.
    """
    seller = struct("Seller.UserID", "Seller.Rating", "Location", "Country")
    bidders = coalesce("Bids.Bid.Bidder", array())
    raw_users = _filter_with_item_id(listings).select(
        inline(array_append(bidders, seller))
    )
    users = raw_users.where(all_present("UserID")).select(
        col("UserID").alias("user_id"),
        parse_integer(col("Rating"), INT).alias("rating"),
        col("Location").alias("user_location"),
        col("Country").alias("country"),
    )
    return users.distinct()


def shred(listings: DataFrame) -> dict[str, DataFrame]:
    """Flatten listings into four DataFrames, keyed by entity name."""
    return {
        "item": shred_items(listings),
        "category": shred_categories(listings),
        "user": shred_users(listings),
        "bid": shred_bids(listings),
    }


def get_quarantined_listings(
    listings: DataFrame, reason: Column | None = None
) -> DataFrame:
    """Return the raw listings to quarantine: those with no id or with a non-null `reason`."""
    quarantine_reason = when(isnull("item_id"), "no_id").otherwise(reason)
    return listings.withColumn("reason", quarantine_reason).where(all_present("reason"))


def split_valid_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split listings into (valid, quarantined) for loading into a database with constraints.

    A listing must have a location and a country. If it reports a bid count of zero, that count
    takes precedence and its bids are dropped.
    """
    has_location = all_present("Location", "Country")
    bids = when(~col("Number_of_Bids").eqNullSafe("0"), col("Bids"))
    valid_listings = listings.where(has_location).withColumn("Bids", bids)
    return valid_listings, get_quarantined_listings(
        listings, when(~has_location, "no_location")
    )


def _filter_with_item_id(listings: DataFrame) -> DataFrame:
    return listings.where(all_present("item_id"))
