"""Incremental ingestion of listing documents from a landing folder into the four auction tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.records import entity_schema
from gavelmart.plans.ingest import shredding
from gavelmart.plans.ingest.merging import append_new_rows
from gavelmart.schemas import ENTITY_TABLES
from gavelmart.sources import documents
from gavelmart.sources.scratch import short_lived_folders
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import list_batch_files, start_stream


def ingest_listings(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append rows from new documents to the four auction tables, skipping rows already stored.

    Distinct rows that share a key are all kept. Corrupt and empty files go to `unreadable_files`,
    and listings without an ID to `set_aside_listings`. Hidden files (names starting with a dot or
    an underscore) don't trigger a micro-batch, so they are ingested with the next one or at stream
    startup.
    """

    def process_batch(
        batch_df: DataFrame, warehouse: Warehouse, change: Change
    ) -> None:
        hidden_df = _read_new_hidden_documents(input_dir, warehouse, change)
        parsed_df = documents.parse_files(
            batch_df if hidden_df is None else batch_df.union(hidden_df)
        )
        _ingest_batch(
            documents.build_document_batch(parsed_df, list_batch_files(warehouse)),
            change,
        )

    initial_warehouse = Warehouse(spark, output_dir)
    with short_lived_folders(), initial_warehouse.change() as initial_change:
        if (
            pending_df := _read_new_hidden_documents(
                input_dir, initial_warehouse, initial_change
            )
        ) is not None:
            _ingest_batch(
                documents.build_document_batch(documents.parse_files(pending_df)),
                initial_change,
            )
    return start_stream(
        documents.read_document_stream(spark, input_dir),
        output_dir,
        process_batch,
        every,
    )


def summarize_ingested_items(warehouse: Warehouse) -> DataFrame:
    """Return each item's snapshot, category and bid counts, highest bid and latest bid time."""

    def aggregate_by_item(
        entity: str, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        entity_df = warehouse.read(
            ENTITY_TABLES[entity], if_missing=entity_schema(entity)
        )
        return entity_df.groupBy("item_id").agg(
            count("*").alias(count_alias), *extra_aggs
        )

    bid_stats_df = aggregate_by_item(
        "bid",
        "bids",
        F.max("amount").alias("top_amount"),
        F.max("bid_time").alias("last_bid_time"),
    )
    return (
        aggregate_by_item("item", "snapshots")
        .join(aggregate_by_item("category", "categories"), "item_id", "left")
        .join(bid_stats_df, "item_id", "left")
        .fillna(0, ["categories", "bids"])
    )


def _read_new_hidden_documents(
    input_dir: str, warehouse: Warehouse, change: Change
) -> DataFrame | None:
    """Record and read the hidden files not yet in `hidden_files`; return None if there are none."""
    paths_df = documents.list_hidden_paths(warehouse.spark, input_dir)
    if paths_df is None:
        return None
    new_paths_df = paths_df.join(
        warehouse.read("hidden_files", if_missing=paths_df.schema), "path", "left_anti"
    )
    if new_paths_df.isEmpty():
        return None
    change.append("hidden_files", new_paths_df)
    return documents.read_documents_by_path(new_paths_df)


def _ingest_batch(batch: documents.DocumentBatch, change: Change) -> None:
    append_new_rows(change.before, change, "unreadable_files", batch.unreadable_files)
    change.append(
        "set_aside_listings", shredding.get_quarantined_listings(batch.listings)
    )
    for entity, entity_df in shredding.shred(batch.listings).items():
        append_new_rows(change.before, change, ENTITY_TABLES[entity], entity_df)
