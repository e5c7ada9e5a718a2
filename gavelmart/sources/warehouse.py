"""Atomic multi-table commits, so that an interrupted job never publishes partial output.

Plain Parquet folders have no atomic replace. A job therefore writes to new folders and commits by
adding one small manifest that lists the folders of each table. Readers use the latest manifest,
so uncommitted writes are not visible to them. Nothing is overwritten or deleted, and a warehouse
supports only one writer at a time. A table is simply the union of the rows in its folders.

    <root>/<table>/<version>-<token>/[key_range=<end>/]part-*.parquet
    <root>/_manifests/<version>.json
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gavelmart.session import BackgroundActions
from gavelmart.sources.files import Folder
from gavelmart.sources.tables import empty_table

KEY_RANGE_COLUMN = "key_range"

_MANIFEST_DIR = "_manifests"
# Keep pages small: a point lookup in a sorted file has to read at least one full page.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class Warehouse:
    """A snapshot of the tables under a folder, as of opening or this instance's last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        latest_manifest_name = self.folder.last_name(f"{_MANIFEST_DIR}/*.json")
        self._manifest = (
            json.loads(self.folder.read_text(f"{_MANIFEST_DIR}/{latest_manifest_name}"))
            if latest_manifest_name
            else {"version": 0, "tables": {}, "applied": {}, "properties": {}}
        )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._manifest["tables"])

    @property
    def properties(self) -> dict[str, str]:
        """The key-value metadata recorded by committed changes."""
        return dict(self._manifest["properties"])

    @property
    def applied(self) -> dict[str, int]:
        """The last committed batch ID of each source."""
        return dict(self._manifest["applied"])

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch, or a later one from the same source, is already committed."""
        return self._manifest["applied"].get(source, -1) >= batch_id

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's data folders, oldest first."""
        return [f"{self.folder.uri}/{name}" for name in self._entry(table)["folders"]]

    def schema(self, table: str) -> StructType:
        """Return a table's schema from the manifest, without reading its data files."""
        return StructType.fromDDL(_build_schema_ddl(self._entry(table)))

    def key_ranges(self, table: str, key_columns: Sequence[str]) -> list[int]:
        """Return a table's partitions if it is fully range-partitioned by the key, else `[]`."""
        entry = self._manifest["tables"].get(table, {})
        ranges = [_parse_key_range(folder) for folder in entry.get("folders", [])]
        return (
            ranges
            if entry.get("by") == list(key_columns) and None not in ranges
            else []
        )

    def read(
        self,
        table: str,
        if_missing: StructType | None = None,
        key_ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruned to the partitions in `key_ranges`.

        If the table doesn't exist and `if_missing` is given, return an empty DataFrame with that
        schema.
        """
        if if_missing is not None and table not in self:
            return empty_table(self.spark, if_missing)
        folders = self._entry(table)["folders"]
        if key_ranges is not None:
            folders = [
                folder for folder in folders if _parse_key_range(folder) in key_ranges
            ]
        return _scan_folders(self, self._entry(table), folders)

    def read_partitioned(self, table: str) -> DataFrame:
        """Read a range-partitioned table with `KEY_RANGE_COLUMN` as its partition column."""
        reader = self.spark.read.schema(
            self.schema(table).add(KEY_RANGE_COLUMN, "long")
        )
        # The partitions may be spread across the folders of different versions.
        reader.options(
            basePath=f"{self.folder.uri}/{table}", ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*self.paths(table))

    def create_views(self) -> None:
        """Register every table as a Spark SQL temporary view of the same name."""
        for table in self.tables:
            self.read(table).createOrReplaceTempView(table)

    def seed(self, **tables: DataFrame) -> "Warehouse":
        """Publish a copy of each given table that doesn't exist yet."""
        missing_tables = {name: df for name, df in tables.items() if name not in self}
        if missing_tables:
            with self.change() as change:
                for name, df in missing_tables.items():
                    change.replace(name, df)
        return self

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table and return it as written."""
        with self.change() as change:
            change.replace(table, df)
        return self.read(table)

    @contextmanager
    def change(
        self, source: str | None = None, batch_id: int = 0
    ) -> Iterator["Change"]:
        """Open a transaction that commits all its writes when the block exits, or none on failure.

        `source` and `batch_id` are recorded in the same commit, for `has_applied`.
        """
        manifest = deepcopy(self._manifest)
        manifest["version"] += 1
        if source is not None:
            manifest["applied"][source] = batch_id
        with BackgroundActions(self.spark) as writes:
            yield Change(self, manifest, writes)
        manifest_path = f"{_MANIFEST_DIR}/{manifest['version']:012d}.json"
        self.folder.write_text(manifest_path, json.dumps(manifest))
        self._manifest = manifest

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(f"no table {table!r} is published in {self.folder.uri}")
        return self._manifest["tables"][table]


class Change:
    """A transaction whose writes run concurrently and commit atomically on top of `before`.

    If a write specifies a `quarantine` table, its rows must have a `reason` column. In a single
    pass, rows with a non-null reason are quarantined and the rest are written to the target table
    without that column.
    """

    def __init__(self, warehouse: Warehouse, manifest: dict, writes: BackgroundActions):
        self.properties: dict[str, str] = manifest["properties"]
        self.before = warehouse
        self._version = manifest["version"]
        self._tables = manifest["tables"]
        self._applied = manifest["applied"]
        self._writes = writes
        self._added: dict[str, list[str]] = {}

    def clear(self) -> None:
        """Remove all existing tables, applied batch IDs and properties from the new manifest."""
        self._tables.clear()
        self._applied.clear()
        self.properties.clear()

    def drop(self, *tables: str | None) -> None:
        """Remove the given tables from the manifest, ignoring any that don't exist."""
        for table in tables:
            self._tables.pop(table, None)

    def replace(self, table: str, df: DataFrame, quarantine: str | None = None) -> None:
        """Replace the contents of a table with `df`."""
        self.drop(table, quarantine)
        self.append(table, df, quarantine)

    def append(
        self,
        table: str,
        df: DataFrame,
        quarantine: str | None = None,
        by: Sequence[str] = (),
    ) -> None:
        """Append `df` to a table as new files.

        Files are sorted by the `by` columns, so that later key lookups benefit from data skipping.
        """
        if quarantine is None:
            self._declare(table, df.dtypes, by)
            self._write(table, df.sortWithinPartitions(*by) if by else df)
            return
        folder, path = self._new_folder(table)

        def write_with_quarantine() -> None:
            flagged_df = df.withColumn("refused", col("reason").isNotNull())
            writer = _build_writer(
                flagged_df.sortWithinPartitions("refused", *by), self._tables[table]
            )
            writer.partitionBy("refused").parquet(path)
            for name, partition in (
                (table, "refused=false"),
                (quarantine, "refused=true"),
            ):
                if self.before.folder.has(f"{folder}/{partition}"):
                    self._attach(name, f"{folder}/{partition}")

        self._declare(
            table, [column for column in df.dtypes if column[0] != "reason"], by
        )
        self._declare(quarantine, df.dtypes)
        self._writes.start(write_with_quarantine)

    def append_partitioned(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Append `df` partitioned by `partition_column`, which is left out of the table schema."""
        self._declare(table, df.drop(partition_column).dtypes)
        folder, path = self._new_folder(table)
        self._attach(table, folder)
        self._writes.start(lambda: df.write.partitionBy(partition_column).parquet(path))

    def replace_key_ranges(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        ranges_to_replace: Collection[int] | None,
    ) -> None:
        """Write `df` partitioned by `KEY_RANGE_COLUMN`, replacing the given ranges (all if None)."""
        if table in self._added:
            raise ValueError(f"this change has written to {table} already")
        self._declare(table, df.drop(KEY_RANGE_COLUMN).dtypes, key_columns)
        entry, (folder, path) = self._tables[table], self._new_folder(table)
        existing_folders = [] if ranges_to_replace is None else entry["folders"]
        entry["folders"] = [
            name
            for name in existing_folders
            if _parse_key_range(name) not in ranges_to_replace
        ]
        self._added[table] = []

        def write_partitions() -> None:
            sorted_df = df.sortWithinPartitions(KEY_RANGE_COLUMN, *key_columns)
            _build_writer(sorted_df, entry).partitionBy(KEY_RANGE_COLUMN).parquet(path)
            for name in self.before.folder.names(folder):
                if _parse_key_range(name) is not None:
                    self._attach(table, f"{folder}/{name}")

        self._writes.start(write_partitions)

    def export(self, table: str, lines_df: DataFrame) -> None:
        """Replace a table with text files of the single-column `lines_df`, for external tools."""
        folder, path = self._new_folder(table)
        self._tables[table] = {
            "format": "text",
            "columns": lines_df.dtypes,
            "folders": [folder],
        }
        self._writes.start(
            lambda: lines_df.write.option("maxRecordsPerFile", 250_000).text(path)
        )

    def project(self, table: str, source_table: str, columns: Sequence[str]) -> None:
        """Replace a table with a projection of the newly replaced `source_table`, sharing files."""
        self._writes.wait()
        entry = deepcopy(self._tables[source_table])
        entry["columns"] = [
            column for column in entry["columns"] if column[0] in columns
        ]
        self._tables[table] = entry

    def read(self, table: str) -> DataFrame:
        """Read the whole table, including this change's uncommitted writes."""
        self._writes.wait()
        return _scan_folders(
            self.before, self._tables[table], self._tables[table]["folders"]
        )

    def written(self, table: str) -> DataFrame:
        """Read only the rows that this change wrote to the table."""
        self._writes.wait()
        return _scan_folders(
            self.before, self._tables[table], self._added.get(table, [])
        )

    def _write(self, table: str, df: DataFrame) -> None:
        folder, path = self._new_folder(table)
        self._attach(table, folder)
        self._writes.start(
            partial(_build_writer(df, self._tables[table]).parquet, path)
        )

    def _new_folder(self, table: str) -> tuple[str, str]:
        folder = f"{table}/{self._version:06d}-{uuid.uuid4().hex[:12]}"
        return folder, f"{self.before.folder.uri}/{folder}"

    def _declare(
        self, table: str, columns: list[tuple[str, str]], by: Sequence[str] = ()
    ) -> None:
        new_entry = {"format": "parquet", "columns": columns, "folders": []}
        declared_columns = self._tables.setdefault(table, new_entry)["columns"]
        if dict(declared_columns) != dict(columns):
            raise ValueError(
                f"{table} has the columns {dict(declared_columns)}, not {dict(columns)}"
            )
        if by:
            self._tables[table]["by"] = list(by)

    def _attach(self, table: str, folder: str) -> None:
        self._tables[table]["folders"].append(folder)
        self._added.setdefault(table, []).append(folder)


def _build_schema_ddl(entry: dict) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in entry["columns"])


def _build_writer(df: DataFrame, entry: dict) -> DataFrameWriter:
    return df.write.options(**_PARQUET_PAGE_OPTIONS) if "by" in entry else df.write


def _scan_folders(warehouse: Warehouse, entry: dict, folders: list[str]) -> DataFrame:
    if not folders:
        return empty_table(
            warehouse.spark, StructType.fromDDL(_build_schema_ddl(entry))
        )
    paths = [f"{warehouse.folder.uri}/{name}" for name in folders]
    reader = warehouse.spark.read.option("recursiveFileLookup", True)
    return reader.load(paths, format=entry["format"], schema=_build_schema_ddl(entry))


def _parse_key_range(folder: str) -> int | None:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if column == KEY_RANGE_COLUMN else None
