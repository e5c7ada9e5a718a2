"""Build and incrementally update the auction database from a folder of JSON documents.

A build publishes the four entity tables, a `refused_<table>` quarantine table for each,
`unreadable_files` and `set_aside_listings`. Rows load in ascending order of their columns, so the
result doesn't depend on how listings are distributed across files.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from gavelmart.functions.nulls import nulls_last_sort_key
from gavelmart.operators.keys import first_per_key, mark_first
from gavelmart.plans.auctions import counts, integrity
from gavelmart.plans.bidding.admission import ALL_RULES
from gavelmart.plans.bidding.clock import create_clock_table
from gavelmart.plans.ingest import shredding
from gavelmart.plans.ingest.loading import flag_key_conflicts
from gavelmart.plans.ingest.merging import upsert_rows
from gavelmart.schemas import ENTITY_TABLES, MONEY_TOTAL
from gavelmart.sources.documents import DocumentSource, read_document_batch
from gavelmart.sources.tables import select_single_row
from gavelmart.sources.warehouse import Change, Warehouse


def build_auction_tables(
    spark: SparkSession, documents: DocumentSource, output_dir: str
) -> Warehouse:
    """Rebuild the tables in `output_dir` from a folder or table of documents."""
    batch = read_document_batch(spark, documents)
    database = Warehouse(spark, output_dir)
    with database.change() as change:
        change.clear()
        change.replace("unreadable_files", batch.unreadable_files)
        change.replace(
            "set_aside_listings", shredding.get_quarantined_listings(batch.listings)
        )
        _load_entity_tables(change, batch.listings, refusals={})
    return database


def build_constrained_database(
    spark: SparkSession, documents: DocumentSource, output_dir: str
) -> Warehouse:
    """Build a database ready for bidding from the listings that pass `split_valid_listings`.

    An auction must end after it starts. See `prepare_for_bids` for the additional tables.
    """
    batch = read_document_batch(spark, documents)
    listings, quarantined = shredding.split_valid_listings(batch.listings)
    database = Warehouse(spark, output_dir)
    with database.change() as change:
        change.clear()
        change.replace("unreadable_files", batch.unreadable_files)
        change.replace("set_aside_listings", quarantined)
        _load_entity_tables(
            change,
            listings,
            {"item": when(~integrity.ends_after_start(), "check_failed")},
        )
        prepare_for_bids(spark, change)
    return database


def prepare_for_bids(spark: SparkSession, change: Change) -> None:
    """Initialize `clock` to its start time and enable all `rules` after loading the entity tables.

    Foreign key violations are recorded in `orphans`, but the rows stay loaded.
    """
    tables = {entity: change.read(table) for entity, table in ENTITY_TABLES.items()}
    change.replace("orphans", integrity.audit_foreign_keys(tables))
    change.replace("clock", create_clock_table(spark))
    change.replace("rules", ALL_RULES.as_table(spark))


def report_from_files(
    spark: SparkSession, documents: DocumentSource, output_dir: str
) -> DataFrame:
    """Build the tables, then publish and return the marketplace's `headline_report`."""
    database = build_auction_tables(spark, documents, output_dir)
    report = counts.headline_report(
        *(database.read(table) for table in ENTITY_TABLES.values())
    )
    return database.publish("headline_report", report)


def merge_listings(database: Warehouse, documents: DocumentSource) -> DataFrame:
    """Upsert a batch of documents into `auctions` and return the table with each row's `outcome`.

    Listings have no update timestamp, so a snapshot counts as newer only if it has more bids.
    """
    batch = read_document_batch(database.spark, documents)
    snapshots = shredding.shred_items(batch.listings)
    bid_count_desc = [isnull("number_of_bids"), -col("number_of_bids").cast("bigint")]
    latest_snapshots = first_per_key(
        snapshots,
        ["item_id"],
        struct(*bid_count_desc, nulls_last_sort_key(*snapshots.columns[1:])),
    )
    return upsert_rows(
        database,
        "auctions",
        "item_id",
        latest_snapshots,
        supersedes=col("number_of_bids") > col("stored.number_of_bids"),
        quarantine={
            "unreadable_files": batch.unreadable_files,
            "set_aside_listings": shredding.get_quarantined_listings(batch.listings),
        },
    )


def deduplicate_users(users: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate distinct user rows by `user_id` into `kept_users` and `rejected_users`.

    Keeps the lowest rating, breaking ties by location and country. Returns all rows with a `kept`
    flag.
    """
    flagged = mark_first(
        users, ["user_id"], nulls_last_sort_key("rating", "user_location", "country")
    )
    warehouse = Warehouse(users.sparkSession, output_dir)
    with warehouse.change() as change:
        with_reason = flagged.withColumn("reason", when(~col("kept"), "dup_key"))
        change.replace("kept_users", with_reason, quarantine="rejected_users")
    return warehouse.read("kept_users").union(
        warehouse.read("rejected_users").drop("reason")
    )


def item_summary(database: Warehouse) -> DataFrame:
    """Return each loaded item with its seller rating, category count, bid count and bid total."""
    auctions, categories, bids, users = map(database.read, ENTITY_TABLES.values())
    ratings = users.select("user_id", "rating").toDF("seller_id", "seller_rating")
    category_counts = categories.groupBy("item_id").agg(
        F.count("*").alias("categories")
    )
    bid_stats = bids.groupBy("item_id").agg(
        F.count("*").alias("bids"), F.sum("amount").cast(MONEY_TOTAL).alias("bid_total")
    )
    return (
        auctions.join(ratings, "seller_id", "left")
        .select("item_id", "seller_id", "currently", "seller_rating")
        .join(category_counts, "item_id", "left")
        .join(bid_stats, "item_id", "left")
        .fillna(0, ["categories", "bids"])
    )


def load_summary(database: Warehouse) -> DataFrame:
    """Count the input, loaded, rejected and orphaned rows per entity of a constrained build."""

    def label_rows(table: str, entity: str, status: str) -> DataFrame:
        return database.read(table).select(lit(entity), lit(status))

    entities = {**ENTITY_TABLES, "clock": "clock"}
    # Add a placeholder row per entity so that empty entities are reported too.
    placeholders = select_single_row(
        database.spark, explode(lit(list(entities))), lit("")
    )
    child = coalesce(
        *(when(col("link") == fk.name, fk.child) for fk in integrity.FOREIGN_KEYS)
    )
    orphans = database.read("orphans").withColumn("link", child).distinct()
    status_dfs = [
        placeholders.toDF("entity", "fate"),
        orphans.select("link", lit("orphans")),
    ]
    status_dfs += [
        label_rows(table, entity, "loaded") for entity, table in entities.items()
    ]
    status_dfs += [
        label_rows(f"refused_{table}", name, "refused")
        for name, table in ENTITY_TABLES.items()
    ]
    row_counts = {
        status: count_if(col("fate") == status)
        for status in ("loaded", "refused", "orphans")
    }
    return (
        reduce(DataFrame.union, status_dfs)
        .groupBy("entity")
        .agg(
            (row_counts["loaded"] + row_counts["refused"]).alias("offered"),
            *(count.alias(status) for status, count in row_counts.items()),
        )
    )


def _load_entity_tables(
    change: Change, listings: DataFrame, refusals: Mapping[str, Column]
) -> None:
    for entity, df in shredding.shred(listings).items():
        validated = df.withColumn(
            "reason", refusals.get(entity, lit(None).cast("string"))
        )
        table = ENTITY_TABLES[entity]
        flagged = flag_key_conflicts(validated, entity, df.columns)
        change.replace(table, flagged, quarantine=f"refused_{table}")
