"""Enforce all constraints on tables that were loaded without validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from gavelmart.functions.nulls import all_present, first_matching_name
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.integrity import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    ends_after_start,
)
from gavelmart.plans.ingest.loading import flag_key_conflicts
from gavelmart.schemas import ENTITY_TABLES
from gavelmart.sources.warehouse import Change, Warehouse

_ENTITY_LOAD_ORDER = ("user", "item", "category", "bid")


def repair_tables(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Publish copies of the four entity tables that pass every audit, and count the outcomes.

    Exact duplicates are dropped. A row is quarantined in `refused_<table>` if its primary key
    contains a null, it fails the date check, its parent is missing or was rejected, or it
    duplicates the key of a row that sorts earlier. Returns the `row_count` per `entity` and
    `outcome`.
    """
    warehouse = Warehouse(tables["item"].sparkSession, output_dir)
    with warehouse.change() as change:
        for entity in _ENTITY_LOAD_ORDER:
            table = ENTITY_TABLES[entity]
            validated = _validate_rows(tables[entity], entity, change)
            change.replace(table, validated, quarantine=f"refused_{table}")
    outcomes = (
        warehouse.read(name).select(
            lit(entity).alias("entity"), outcome.alias("outcome")
        )
        for entity, table in ENTITY_TABLES.items()
        for name, outcome in ((table, lit("kept")), (f"refused_{table}", col("reason")))
    )
    grouped = reduce(DataFrame.union, outcomes).groupBy("entity", "outcome")
    return grouped.agg(count("*").alias("row_count"))


def _validate_rows(df: DataFrame, entity: str, change: Change) -> DataFrame:
    joined = df.distinct()
    violations = {"no_key": ~all_present(*PRIMARY_KEYS[entity])}
    if entity == "item":
        violations["check_failed"] = ~ends_after_start()
    for fk in FOREIGN_KEYS:
        if fk.child == entity:
            parent_keys = change.read(ENTITY_TABLES[fk.parent]).select(
                PRIMARY_KEYS[fk.parent]
            )
            parent_lookup = parent_keys.toDF(fk.column).withColumn(fk.name, lit(True))
            joined = lookup(joined, parent_lookup, fk.column, "left")
            violations[f"unknown_{fk.parent}"] = all_present(fk.column) & isnull(
                fk.name
            )
    validated = joined.select(
        *df.columns, first_matching_name(violations).alias("reason")
    )
    return flag_key_conflicts(validated, entity, df.columns)
