"""Export the four auction tables as nested JSON documents in the ingest format."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    sort_array,
    struct,
)

from gavelmart.functions.formatting import format_dollars, format_listing_time
from gavelmart.functions.nulls import nulls_last_sort_key
from gavelmart.operators.skew import lookup
from gavelmart.schemas import ENTITY_TABLES, TEXT
from gavelmart.session import run_concurrently
from gavelmart.sources.documents import LISTING_SCHEMA
from gavelmart.sources.files import Folder
from gavelmart.sources.tables import load_entities, select_single_row

LISTINGS_PER_FILE = 500

_CURRENT_DIR = "current"


def export_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    listings_per_file: int = LISTINGS_PER_FILE,
) -> str:
    """Write each stored auction as one listing and return the folder of the `.json` files.

    Documents go to `current/documents`. Rows with no matching auction are written as Parquet to
    the sibling folders `orphan_auction_categories` and `orphan_auction_bids`. A rerun replaces all
    three together.
    """
    tables = load_entities(spark, data_dir)
    output = Folder(spark, output_dir)
    num_files = max(math.ceil(tables["item"].count() / listings_per_file), 1)
    writer = _as_documents(nest_listings(tables), num_files).write.option(
        "maxRecordsPerFile", 1
    )
    with output.replacing(_CURRENT_DIR) as temp_dir:
        writes = [partial(writer.json, f"{temp_dir}/documents", ignoreNullFields=False)]
        for entity in "category", "bid":
            orphans = lookup(tables[entity], tables["item"], "item_id", "left_anti")
            writes.append(
                partial(
                    orphans.write.parquet, f"{temp_dir}/orphan_{ENTITY_TABLES[entity]}"
                )
            )
        run_concurrently(spark, writes)
    return f"{output.uri}/{_CURRENT_DIR}/documents"


def nest_listings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the tables into one `LISTING_SCHEMA` row per item, the inverse of shredding.

    Categories and bids are deduplicated and sorted, bids by time, amount and user with nulls last.
    An unmatched user keeps its id and has null details. The format requires all bids of an auction
    in one array, so they must fit in a task's memory.
    """
    users = tables["user"].select(
        "user_id",
        col("rating").cast(TEXT).alias("Rating"),
        col("user_location").alias("Location"),
        col("country").alias("Country"),
    )
    user_fields = col("user_id").alias("UserID"), "Rating"
    bid_struct = struct(
        struct(*user_fields, "Location", "Country").alias("Bidder"),
        format_listing_time(col("bid_time")).alias("Time"),
        format_dollars(col("amount")).alias("Amount"),
    )
    entry = struct(bid_struct.alias("Bid")).alias("entry")
    sortable_bids = collect_list(
        struct(nulls_last_sort_key("bid_time", "amount", "user_id"), entry)
    )
    semi_join_items = partial(
        lookup, table=tables["item"], on="item_id", how="left_semi"
    )
    bids = lookup(
        semi_join_items(tables["bid"].distinct()), users, "user_id", "left"
    ).groupBy("item_id")
    categories = semi_join_items(tables["category"]).groupBy("item_id")

    items = tables["item"].withColumnRenamed("seller_id", "user_id")
    nested = (
        lookup(items, users, "user_id", "left")
        .join(
            categories.agg(sort_array(collect_set("category")).alias("filed")),
            "item_id",
            "left",
        )
        .join(
            bids.agg(sort_array(sortable_bids)["entry"].alias("placed")),
            "item_id",
            "left",
        )
    )
    fields = {
        "ItemID": col("item_id").cast(TEXT),
        "Name": col("item_name"),
        "Category": coalesce("filed", array()),
        "Currently": format_dollars(col("currently")),
        "Buy_Price": format_dollars(col("buy_price")),
        "First_Bid": format_dollars(col("first_bid")),
        "Number_of_Bids": col("number_of_bids").cast(TEXT),
        "Bids": coalesce("placed", array()),
        "Location": col("Location"),
        "Country": col("Country"),
        "Started": format_listing_time(col("started")),
        "Ends": format_listing_time(col("ends")),
        "Seller": struct(*user_fields),
        "Description": col("description"),
    }
    return nested.select([fields[name].alias(name) for name in LISTING_SCHEMA.names])


def summarize_listings(listings: DataFrame) -> DataFrame:
    """Select key raw fields of each listing, with one array per selected bid field."""
    return listings.select(
        "item_id",
        col("Currently").alias("currently_text"),
        col("Ends").alias("ends_text"),
        col("Location").alias("seller_location"),
        col("Category").alias("categories"),
        col("Bids.Bid.Bidder.UserID").alias("bidders"),
        col("Bids.Bid.Bidder.Rating").alias("bidder_ratings"),
        col("Bids.Bid.Amount").alias("bid_amounts"),
    )


def _as_documents(listings: DataFrame, num_files: int) -> DataFrame:
    """Hash-partition the listings into one `Items` array per output file."""
    spark = listings.sparkSession
    bucketed = listings.select(
        pmod(F.hash("ItemID"), lit(num_files)).alias("file_no"),
        struct("*").alias("listing"),
    )
    # Spark's first task writes a file even without rows. Pad it so that file is a valid document.
    padded = bucketed.union(select_single_row(spark, lit(0), lit(None)))
    num_partitions = min(num_files, int(spark.conf.get("spark.sql.shuffle.partitions")))
    by_file = padded.repartitionById(num_partitions, col("file_no")).groupBy("file_no")
    return by_file.agg(collect_list("listing").alias("Items")).drop("file_no")
