"""Jobs that write, load, validate and merge pipe-delimited load files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, equal_null, isnull, lit, when

from gavelmart.functions.nulls import all_of, all_present, first_matching_name
from gavelmart.functions.records import (
    DIALECTS,
    V2,
    Dialect,
    get_dialect,
    entity_schema,
)
from gavelmart.operators import constraints
from gavelmart.operators.keys import first_per_key, mark_first
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.integrity import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    ends_after_start,
)
from gavelmart.plans.ingest import shredding
from gavelmart.plans.ingest.loading import flag_key_conflicts
from gavelmart.plans.ingest.merging import upsert_rows
from gavelmart.schemas import AUCTION_USERS, ENTITY_TABLES, STAGING_RECORDS
from gavelmart.session import run_concurrently
from gavelmart.sources.delimited import format_records, parse_records, read_records
from gavelmart.sources.documents import DocumentSource, read_document_batch
from gavelmart.sources.warehouse import Change, Warehouse


def convert_documents(
    spark: SparkSession, documents: DocumentSource, output_dir: str, dialect_name: str
) -> None:
    """Overwrite the load files in `output_dir` with the documents' sorted, deduplicated records."""
    dialect = get_dialect(dialect_name)
    batch = read_document_batch(spark, documents)
    with Warehouse(spark, output_dir).change() as change:
        change.replace("unreadable_files", batch.unreadable_files)
        export_listings(change, batch.listings, dialect)


def export_listings(change: Change, listings: DataFrame, dialect: Dialect) -> None:
    """Export listings as four sorted load files, one per entity, as part of `change`."""
    for entity, df in shredding.shred(listings).items():
        change.export(
            entity, format_records(df, entity, dialect).distinct().orderBy("payload")
        )


def export_table(
    df: DataFrame, entity: str, output_dir: str, dialect_name: str
) -> None:
    """Overwrite an entity's load files in `output_dir` with the typed rows of `df`.

    Timestamps lose their fractional seconds, and a value equal to the dialect's null marker is
    read back as null.
    """
    with Warehouse(df.sparkSession, output_dir).change() as change:
        change.export(entity, format_records(df, entity, get_dialect(dialect_name)))


def import_table(
    spark: SparkSession, input_dir: str, entity: str, dialect_name: str
) -> DataFrame:
    """Read an entity's well-formed records from `input_dir` as typed rows, without key checks."""
    parsed = parse_records(
        read_records(spark, input_dir, entity), entity, get_dialect(dialect_name)
    )
    return parsed.where("well_formed").select(entity_schema(entity).names)


def load_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    dialect_name: str,
    terminator: str | None = None,
) -> DataFrame:
    """Overwrite the four tables in `output_dir` with the load files in `input_dir`.

    Records are loaded in payload order. Each gets the first matching status from: malformed,
    repeat, no_key, check_failed (v2 items that don't end after they start), key_conflict and
    loaded. Rejected records go to `refused_<table>`, and `loaded_<table>` holds the rest with their
    record ids. Returns the `record_id`, `entity` and `status` of every record. See `read_records`
    for `terminator`.
    """
    dialect = get_dialect(dialect_name)
    database = Warehouse(spark, output_dir)
    with database.change() as change:
        change.clear()
        load_records(spark, change, input_dir, dialect, terminator)
    status_dfs = (
        read_record_statuses(database, entity).select(
            "record_id", lit(entity), "status"
        )
        for entity in ENTITY_TABLES
    )
    return reduce(DataFrame.union, status_dfs).toDF("record_id", "entity", "status")


def load_records(
    spark: SparkSession,
    change: Change,
    input_dir: str,
    dialect: Dialect,
    terminator: str | None = None,
    keep_payloads: bool = False,
) -> None:
    """Write the tables described in `load_files` as part of `change`.

    Loaded records retain their raw payload only if `keep_payloads` is set.
    """

    def read_and_validate(entity: str) -> DataFrame:
        records = read_records(spark, input_dir, entity, terminator)
        payload = when(col("reason").isNotNull() | keep_payloads, col("payload"))
        return _validate_records(records, entity, dialect).withColumn(
            "payload", payload
        )

    results = run_concurrently(
        spark, (partial(read_and_validate, entity) for entity in ENTITY_TABLES)
    )
    for table, records in zip(ENTITY_TABLES.values(), results):
        change.replace(f"loaded_{table}", records, quarantine=f"refused_{table}")
    for entity, table in ENTITY_TABLES.items():
        change.project(table, f"loaded_{table}", entity_schema(entity).names)


def read_record_statuses(database: Warehouse, entity: str) -> DataFrame:
    """Return an entity's typed records from the latest load, each with its `status`."""
    table = ENTITY_TABLES[entity]
    loaded = database.read(f"loaded_{table}").withColumn("reason", lit("loaded"))
    rejected = database.read(f"refused_{table}")
    return loaded.unionByName(rejected).withColumnRenamed("reason", "status")


def parse_feed(feed: DataFrame, entity: str) -> DataFrame:
    """Apply `parse_records` to an entity's records in a feed, using each record's `dialect`."""
    entity_records = feed.where(col("entity") == entity)
    parsed_dfs = (
        parse_records(entity_records.where(col("dialect") == name), entity, dialect)
        for name, dialect in DIALECTS.items()
    )
    return reduce(DataFrame.union, parsed_dfs)


def read_feed(feed: DataFrame, entity: str, output_dir: str) -> DataFrame:
    """Publish an entity's `typed_records` and `malformed_records`, and return the typed records."""
    is_malformed = ~col("well_formed")
    columns = ["record_id", *entity_schema(entity).names]
    flagged = parse_feed(feed, entity).select(
        *columns,
        when(is_malformed, col("payload")).alias("payload"),
        when(is_malformed, "malformed").alias("reason"),
    )
    warehouse = Warehouse(feed.sparkSession, output_dir)
    with warehouse.change() as change:
        change.replace("typed_records", flagged, quarantine="malformed_records")
        change.project("typed_records", "typed_records", columns)
    return warehouse.read("typed_records")


def merge_users(database: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert the latest record for each user, and return `auction_users` with `outcome`."""
    parsed = parse_feed(feed, "user")
    valid = parsed.where(all_present("user_id")).select(
        "record_id", *AUCTION_USERS.names
    )
    latest = first_per_key(valid, ["user_id"], bitwise_not("record_id")).drop(
        "record_id"
    )
    is_unchanged = all_of(
        equal_null(name, f"stored.{name}") for name in AUCTION_USERS.names
    )
    reason = when(col("well_formed"), "no_key").otherwise("malformed").alias("reason")
    rejected = parsed.where(isnull("user_id")).select(*STAGING_RECORDS.names, reason)
    return upsert_rows(
        database,
        "auction_users",
        "user_id",
        latest,
        ~is_unchanged,
        {"refused_user_records": rejected},
    )


def append_batch(database: Warehouse, feed: DataFrame) -> DataFrame:
    """Append a feed's well-formed records, but only if none of them violates a foreign key.

    A parent row may already be stored or appear anywhere in the batch. `batch_violations` is
    always published and returned. Records with a duplicate key go to `unadded_<table>`, so the
    append is idempotent for the four entity tables.
    """
    batch = {
        entity: parse_feed(feed, entity).where("well_formed")
        for entity in ENTITY_TABLES
    }
    stored = {
        entity: database.read(table, if_missing=entity_schema(entity))
        for entity, table in ENTITY_TABLES.items()
    }
    with database.change() as change:
        change.replace("batch_violations", _find_missing_parents(batch, stored))
        if change.read("batch_violations").isEmpty():
            for entity, table in ENTITY_TABLES.items():
                new_rows = _validate_new_rows(batch[entity], stored[entity], entity)
                change.append(table, new_rows, quarantine=f"unadded_{table}")
    return database.read("batch_violations")


def _validate_records(records: DataFrame, entity: str, dialect: Dialect) -> DataFrame:
    """Parse records and add a rejection `reason`, which is null for valid records."""
    parsed = parse_records(
        mark_first(records, ["payload"], col("record_id")), entity, dialect
    )
    reject_rules = {
        "malformed": ~col("well_formed"),
        "repeat": ~col("kept"),
        "no_key": isnull(dialect.fields[entity][0]),
    }
    if entity == "item" and dialect is V2:
        reject_rules["check_failed"] = ~ends_after_start()
    columns = ["record_id", *entity_schema(entity).names]
    validated = parsed.select(
        *columns, "payload", first_matching_name(reject_rules).alias("reason")
    )
    reason = col("reason")
    status = when(reason.isin("dup_key", "dup_time"), "key_conflict").otherwise(reason)
    flagged = flag_key_conflicts(validated, entity, ["payload", "record_id"])
    return flagged.select(*columns, "payload", status.alias("reason"))


def _find_missing_parents(
    batch: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]
) -> DataFrame:
    violations = []
    for fk in FOREIGN_KEYS:
        key = PRIMARY_KEYS[fk.parent]
        parent_keys = (
            stored[fk.parent].select(key).union(batch[fk.parent].select(key).distinct())
        )
        children = batch[fk.child].select("record_id", fk.column)
        violations.append(
            constraints.orphans(children, fk.column, parent_keys).select(
                "record_id",
                lit(fk.name).alias("link"),
                col(fk.column).cast("string").alias("missing_key"),
            )
        )
    return reduce(DataFrame.union, violations)


def _validate_new_rows(records: DataFrame, stored: DataFrame, entity: str) -> DataFrame:
    """Add a `reason` to rows whose key is incomplete, already stored or seen earlier in the batch."""
    unique_keys = {"dup_key": PRIMARY_KEYS[entity]}
    if entity == "bid":
        unique_keys["dup_time"] = ["item_id", "bid_time"]
    for name, key in unique_keys.items():
        existing_keys = stored.select(key).distinct().withColumn(name, lit(True))
        records = lookup(records, existing_keys, key, "left")
    reject_rules = {
        "no_key": ~all_present(*PRIMARY_KEYS[entity]),
        **{name: col(name) for name in unique_keys},
    }
    validated = records.select(
        "record_id", *stored.columns, first_matching_name(reject_rules).alias("reason")
    )
    return flag_key_conflicts(validated, entity, ["record_id"]).drop("record_id")
