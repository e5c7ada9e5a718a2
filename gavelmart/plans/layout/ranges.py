"""Summaries of clustered tables, and record lookups through a secondary index."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from gavelmart.functions.nulls import all_present
from gavelmart.sources.clustered import ClusteredTable, KeyRange
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.warehouse import Warehouse


def summarize_ranges(
    table: ClusteredTable, ranges: Sequence[KeyRange], id_col: str
) -> DataFrame:
    """Return each range's `bounds`, `row_count`, min and max key, and min `id_col`.

    All ranges are computed in a single pass over the files that any of them needs.
    """
    key = col(table.key)
    summaries = []
    for key_range in ranges:
        in_range = key_range.contains(key)
        summaries.append(
            struct(
                lit(str(key_range)).alias("bounds"),
                count_if(in_range).alias("row_count"),
                F.min(when(in_range, key)).alias("min_key"),
                F.max(when(in_range, key)).alias("max_key"),
                F.min(when(in_range, col(id_col))).alias(id_col),
            )
        )
    return (
        table.scan(*ranges)
        .agg(array(summaries).alias("ranges"))
        .select(inline("ranges"))
    )


def summarize_key_placement(table: ClusteredTable, order_col: str) -> DataFrame:
    """Return each key's row count, min and max `order_col`, and first and last file.

    Assumes the table consists of a single sorted run.
    """
    return (
        table.read_with_files()
        .where(all_present(table.key))
        .groupBy(table.key)
        .agg(
            count("*").alias("row_count"),
            F.min(order_col).alias(f"first_{order_col}"),
            F.max(order_col).alias(f"last_{order_col}"),
            F.min("file_no").alias("first_file"),
            F.max("file_no").alias("last_file"),
        )
    )


@dataclass(frozen=True)
class IndexedTable:
    """Records range-partitioned by id, with a secondary index (`keys`) that maps keys to ids."""

    keys: ClusteredTable
    records: KeyedTable
    store: Warehouse

    @classmethod
    def build(
        cls, df: DataFrame, root: str, table_name: str, key: str, id_col: str
    ) -> "IndexedTable":
        """Write the index and record tables under `root`, or open them if they already exist."""
        keys = ClusteredTable.build(
            df.select(key, id_col), f"{root}/by_{key}", table_name, key
        )
        records = KeyedTable(table_name, [id_col])
        store = Warehouse(df.sparkSession, f"{root}/records")
        if table_name not in store:
            with store.change() as change:
                records.replace(change, df)
        return cls(keys, records, store)

    def fetch(self, key_range: KeyRange) -> DataFrame:
        """Return the records with a key in `key_range`, reading only the matching partitions."""
        return self.records.fetch(
            self.store, self.keys.scan(key_range).select(*self.records.key)
        )
