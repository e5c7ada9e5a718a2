"""Entry points that run the ingest jobs on a directory of tables.

File-based jobs get their input by unpacking the archive tables `auction_files` and
`staging_records` into a scratch folder.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from gavelmart.functions.records import DIALECTS
from gavelmart.plans.bidding.jobs import apply_batch, bidding_summary
from gavelmart.plans.ingest import (
    database,
    intake,
    repair,
    shredding,
    staged_build,
    staging,
)
from gavelmart.plans.ingest.export import export_documents, summarize_listings
from gavelmart.schemas import ENTITY_TABLES
from gavelmart.session import run_concurrently
from gavelmart.sources import replay
from gavelmart.sources.delimited import read_records
from gavelmart.sources.documents import (
    explode_listings,
    parse_documents,
    read_document_batch,
)
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_entities, load_table, load_tables
from gavelmart.sources.warehouse import Warehouse


def build_auction_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four entity tables from the documents and summarize each loaded item."""
    folders = _unpack_documents(spark, data_dir), create_scratch_folder(
        spark, "database"
    )
    return database.item_summary(database.build_auction_tables(spark, *folders))


def build_constrained_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the constrained database with its clock and return row counts per entity."""
    folders = _unpack_documents(spark, data_dir), create_scratch_folder(
        spark, "database"
    )
    return database.load_summary(database.build_constrained_database(spark, *folders))


def build_database_from_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the constrained database via plain load files and return the load audit."""
    folders = _unpack_documents(spark, data_dir), create_scratch_folder(
        spark, "database"
    )
    return staged_build.build_load_audit(
        staged_build.build_from_load_files(spark, *folders)
    )


def bid_on_built_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the constrained database from the documents, then apply the bids on their listings."""
    folders = _unpack_documents(spark, data_dir), create_scratch_folder(
        spark, "database"
    )
    warehouse = database.build_constrained_database(spark, *folders)
    apply_batch(
        warehouse, *load_tables(spark, data_dir, "listing_attempts", "clock_ticks")
    )
    return bidding_summary(warehouse)


def repair_auction_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the stored tables that satisfy all constraints and count rows by outcome."""
    return repair.repair_tables(
        load_entities(spark, data_dir), create_scratch_folder(spark, "database")
    )


def auction_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven headline metrics end to end from the documents."""
    folders = _unpack_documents(spark, data_dir), create_scratch_folder(
        spark, "database"
    )
    return database.report_from_files(spark, *folders)


def merge_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents' newer snapshots into a copy of the stored auctions and return it."""
    warehouse = _copy_to_warehouse(spark, data_dir, "auctions")
    return database.merge_listings(warehouse, _unpack_documents(spark, data_dir))


def export_auction_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables as nested documents, then read back and summarize each listing."""
    folder = export_documents(spark, data_dir, create_scratch_folder(spark, "export"))
    return summarize_listings(read_document_batch(spark, folder).listings)


def read_auction_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing with its file and position, and quarantine unreadable files."""
    batch = read_document_batch(spark, _unpack_documents(spark, data_dir))
    quarantine = Warehouse(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.publish("unreadable_files", batch.unreadable_files)
    overview = intake.build_listing_overview(batch.listings)
    return overview.withColumn(
        "file_name", replay.decode_archived_name(col("file_name"))
    )


def auction_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's status (skipped, malformed or parsed) and listing counts."""
    return intake.summarize_file_intake(
        parse_documents(load_table(spark, data_dir, "auction_files"))
    )


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string in the listings with its parsed amount, or null."""
    return intake.profile_money_formats(_load_listings(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct time string in the listings with its parsed timestamp, or null."""
    return intake.profile_time_formats(_load_listings(spark, data_dir))


def shred_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct typed item rows from the listings."""
    return shredding.shred_items(_load_listings(spark, data_dir))


def shred_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct (item, category) pairs from the listings."""
    return shredding.shred_categories(_load_listings(spark, data_dir))


def shred_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct typed bid rows from the listings."""
    return shredding.shred_bids(_load_listings(spark, data_dir))


def shred_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract distinct seller and bidder rows from the listings."""
    return shredding.shred_users(_load_listings(spark, data_dir))


def dedup_users_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct user rows, with one per user flagged as `kept`."""
    return database.deduplicate_users(
        shred_users(spark, data_dir), create_scratch_folder(spark, "users")
    )


def dedup_bid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the stored bids and count each row's occurrences in `copies`."""
    bids = load_table(spark, data_dir, "auction_bids")
    return bids.groupBy(bids.columns).agg(count("*").alias("copies"))


def convert_json_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the documents to load files in both dialects and return the written records."""
    input_dir = _unpack_documents(spark, data_dir)

    def convert(dialect: str) -> DataFrame:
        output_dir = create_scratch_folder(spark, "load-files")
        staging.convert_documents(spark, input_dir, output_dir, dialect)
        record_dfs = (
            read_records(spark, output_dir, entity).select(
                lit(entity).alias("entity"), "payload"
            )
            for entity in ENTITY_TABLES
        )
        return reduce(DataFrame.union, record_dfs)

    return _run_for_each_dialect(spark, convert)


def load_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the staged records of each dialect and return the status of every record."""
    input_dir = create_scratch_folder(spark, "load-files")
    terminator = replay.unpack_records(
        load_table(spark, data_dir, "staging_records"), input_dir
    )

    def load(dialect: str) -> DataFrame:
        output_dir = create_scratch_folder(spark, "database")
        return staging.load_files(
            spark, f"{input_dir}/{dialect}", output_dir, dialect, terminator
        )

    return _run_for_each_dialect(spark, load).select(
        "record_id", "dialect", "entity", "status"
    )


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored auctions to load files in both dialects and read them back."""
    auctions = load_table(spark, data_dir, "auctions")

    def round_trip(dialect: str) -> DataFrame:
        folder = create_scratch_folder(spark, "load-files")
        staging.export_table(auctions, "item", folder, dialect)
        return staging.import_table(spark, folder, "item", dialect)

    return _run_for_each_dialect(spark, round_trip)


def read_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged item records into typed rows and quarantine malformed records."""
    records = load_table(spark, data_dir, "staging_records")
    return staging.read_feed(records, "item", create_scratch_folder(spark, "items"))


def merge_staged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged user records into a copy of the stored users and return it."""
    records = load_table(spark, data_dir, "staging_records")
    return staging.merge_users(
        _copy_to_warehouse(spark, data_dir, "auction_users"), records
    )


def validate_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key violations that block appending the staged batch."""
    records = load_table(spark, data_dir, "staging_records")
    return staging.append_batch(
        _copy_to_warehouse(spark, data_dir, "auctions", "auction_users"), records
    )


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_listings(
        parse_documents(load_table(spark, data_dir, "auction_files"))
    )


def _unpack_documents(spark: SparkSession, data_dir: str) -> str:
    documents = load_table(spark, data_dir, "auction_files")
    return replay.unpack_documents(documents, create_scratch_folder(spark, "documents"))


def _copy_to_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    tables = {name: load_table(spark, data_dir, name) for name in table_names}
    return Warehouse(spark, create_scratch_folder(spark, "database")).seed(**tables)


def _run_for_each_dialect(
    spark: SparkSession, job: Callable[[str], DataFrame]
) -> DataFrame:
    def run_and_label(dialect: str) -> DataFrame:
        return job(dialect).select(lit(dialect).alias("dialect"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(run_and_label, d) for d in DIALECTS)),
    )
