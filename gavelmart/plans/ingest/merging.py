"""Upsert incoming rows into a published table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, when

from gavelmart.functions.nulls import all_present
from gavelmart.operators.keys import filter_by_batch_keys, find_new_rows
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Change, Warehouse


def upsert_rows(
    database: Warehouse,
    table: str,
    key: str,
    incoming: DataFrame,
    supersedes: Column,
    quarantine: Mapping[str, DataFrame],
) -> DataFrame:
    """Insert `incoming` rows with new keys and overwrite matched rows where `supersedes` is true.

    `incoming` must be unique on `key`. `supersedes` can reference the existing row through the
    `stored` struct. Only changed key ranges are written, atomically with the batch's appends to
    the `quarantine` tables. Returns the merged table with an `outcome` of inserted, updated or
    kept.
    """
    keyed_table = KeyedTable(table, [key])
    target = keyed_table.near(database, incoming, database.schema(table))
    stored_struct = struct(*target.columns).alias("stored")
    existing = filter_by_batch_keys(target, incoming, key).select(key, stored_struct)
    outcome = when(isnull(f"stored.{key}"), "inserted").when(supersedes, "updated")
    with database.change() as change:
        for quarantine_table, rejected in quarantine.items():
            append_new_rows(database, change, quarantine_table, rejected)
        joined = incoming.join(existing, key, "left").withColumn("outcome", outcome)
        upserts = materialize(joined.where(all_present("outcome")).drop("stored"))
        keyed_table.upsert(change, upserts.select(target.columns))
    merged = database.read(table).join(upserts.select(key, "outcome"), key, "left")
    return merged.fillna("kept", ["outcome"])


def append_new_rows(
    database: Warehouse, change: Change, table: str, df: DataFrame
) -> None:
    """Append the rows of `df` that are not already in `table`. The first column must be non-null."""
    id_column = df.columns[0]
    existing = database.read(table, if_missing=df.schema)
    change.append(table, find_new_rows(df, existing, id_column), by=[id_column])
