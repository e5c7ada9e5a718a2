"""Build a database ready to accept bids from JSON documents, staged through delimited load files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from gavelmart.functions.records import V2, entity_schema
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.integrity import FOREIGN_KEYS, PRIMARY_KEYS
from gavelmart.plans.ingest import shredding, staging
from gavelmart.plans.ingest.database import prepare_for_bids
from gavelmart.schemas import ENTITY_TABLES
from gavelmart.sources.documents import DocumentSource, read_document_batch
from gavelmart.sources.warehouse import Warehouse

LOAD_FILES_DIR = "load_files"


def build_from_load_files(
    spark: SparkSession, documents: DocumentSource, output_dir: str
) -> Warehouse:
    """Overwrite the database in `output_dir` and the v2 load files in its `load_files` subfolder.

    The files contain the sorted, deduplicated records of the listings accepted by
    `split_valid_listings`, and the tables are loaded only from those files. The tables are
    published atomically with the rejected records, the quarantined files and listings, and the
    tables created by `prepare_for_bids`.
    """
    batch = read_document_batch(spark, documents)
    valid_listings, quarantined_listings = shredding.split_valid_listings(
        batch.listings
    )
    files_dir = f"{output_dir}/{LOAD_FILES_DIR}"
    with Warehouse(spark, files_dir).change() as change:
        staging.export_listings(change, valid_listings, V2)

    database = Warehouse(spark, output_dir)
    with database.change() as change:
        change.clear()
        change.replace("unreadable_files", batch.unreadable_files)
        change.replace("set_aside_listings", quarantined_listings)
        staging.load_records(spark, change, files_dir, V2, keep_payloads=True)
        prepare_for_bids(spark, change)
    return database


def build_load_audit(database: Warehouse) -> DataFrame:
    """Return each record's `status`, plus a `null_fields` count and `orphan` flag if it loaded."""
    return reduce(
        DataFrame.union,
        (_build_entity_audit(database, entity) for entity in ENTITY_TABLES),
    )


def _build_entity_audit(database: Warehouse, entity: str) -> DataFrame:
    records = staging.read_record_statuses(database, entity)
    is_orphan = lit(False)
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == entity):
        parents = database.read(ENTITY_TABLES[fk.parent]).select(
            *PRIMARY_KEYS[fk.parent]
        )
        parent_keys = parents.toDF(fk.column).withColumn(fk.name, lit(True))
        records = lookup(records, parent_keys, fk.column, "left")
        is_orphan |= col(fk.column).isNotNull() & isnull(fk.name)
    is_loaded = col("status") == "loaded"
    null_count = sum(isnull(name).cast("int") for name in entity_schema(entity).names)
    return records.select(
        lit(entity).alias("entity"),
        "payload",
        "status",
        when(is_loaded, null_count).alias("null_fields"),
        when(is_loaded, is_orphan).alias("orphan"),
    )
