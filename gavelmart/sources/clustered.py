"""Tables clustered by a single key for efficient range scans.

Each build or append writes one sorted run: plain Parquet files, partitioned by a `file_no` that is
assigned in key order. A small metadata table stores each file's min and max key. A scan uses it to
find the first and last file number needed from each run, and Spark prunes the other partitions.
Within a file, Parquet statistics are used to skip row groups and pages.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    regexp_extract,
    spark_partition_id,
    when,
    xxhash64,
)

from gavelmart.functions.nulls import any_of
from gavelmart.sources.tables import empty_table
from gavelmart.sources.warehouse import Change, Warehouse

MIN_FILES = 8
ROWS_PER_FILE = 4_000_000

_LOWER_BOUND_OPERATORS = {">": operator.gt, ">=": operator.ge}
_UPPER_BOUND_OPERATORS = {"<": operator.lt, "<=": operator.le}


@dataclass(frozen=True)
class KeyRange:
    """A range of keys with inclusive or exclusive bounds. Null keys never match."""

    low_op: str
    low: Any
    high_op: str
    high: Any

    def __post_init__(self) -> None:
        if (
            self.low_op not in _LOWER_BOUND_OPERATORS
            or self.high_op not in _UPPER_BOUND_OPERATORS
        ):
            raise ValueError(
                f"need > or >= and then < or <=, not {self.low_op} and {self.high_op}"
            )
        if self.low is None or self.high is None or not self.low <= self.high:
            raise ValueError(
                f"the low bound {self.low!r} must be at most the high {self.high!r}"
            )

    def __str__(self) -> str:
        left_bracket = "[" if self.low_op == ">=" else "("
        right_bracket = "]" if self.high_op == "<=" else ")"
        return f"{left_bracket}{self.low},{self.high}{right_bracket}"

    def contains(self, key: Column) -> Column:
        """Return whether `key` is within the range."""
        return self.meets(key, key)

    def meets(self, min_key: Column, max_key: Column) -> Column:
        """Return whether the interval from `min_key` to `max_key` may overlap the range."""
        satisfies_lower_bound = _LOWER_BOUND_OPERATORS[self.low_op](max_key, self.low)
        return satisfies_lower_bound & _UPPER_BOUND_OPERATORS[self.high_op](
            min_key, self.high
        )


class ClusteredTable:
    """A table stored in key order under a root directory. Keys may be duplicated or null."""

    def __init__(self, spark: SparkSession, root: str):
        """Open an existing clustered table."""
        self._store = Warehouse(spark, root)
        if "key" not in self._store.properties:
            raise LookupError(f"no clustered table was built in {root}")
        self.key = self._store.properties["key"]

    @classmethod
    def build(
        cls, df: DataFrame, root: str, relation: str, key: str
    ) -> "ClusteredTable":
        """Write `df` clustered by `key`, or open the table that already exists at `root`.

        Raises `ValueError` if the existing table has a different relation, key column or key type.
        """
        expected = {"relation": relation, "key": key, "key_type": dict(df.dtypes)[key]}
        warehouse = Warehouse(df.sparkSession, root)
        if not warehouse.tables:
            with warehouse.change() as txn:
                txn.properties.update(expected)
                _write_sorted_run(txn, df, key)
        elif warehouse.properties != expected:
            raise ValueError(f"{root} holds {warehouse.properties}, not {expected}")
        return cls(df.sparkSession, root)

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append `df` as a new sorted run. Idempotent: an already applied `delivery` is skipped."""
        source = f"append {delivery}"
        if not self._store.has_applied(source):
            with self._store.change(source) as txn:
                _write_sorted_run(txn, df, self.key)

    def reorganize(self) -> None:
        """Compact all rows into one sorted run, to undo key range overlap caused by appends."""
        with self._store.change() as txn:
            txn.drop("rows", "file_ranges")
            _write_sorted_run(txn, self.read(), self.key)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._store.read("rows")

    def read_with_files(self) -> DataFrame:
        """Return all rows, with the `run` and `file_no` of each row's source file."""
        return self.read().select("*", *_file_id_columns())

    def files(self) -> DataFrame:
        """Return the `min_key` and `max_key` for each `run` and 1-based `file_no`."""
        return self._store.read("file_ranges")

    def scan(self, *ranges: KeyRange) -> DataFrame:
        """Return the rows whose key is in any of the ranges, in no particular order."""
        spark = self._store.spark
        schema = self._store.schema("rows")
        file_no = F.col("file_no")
        key_bounds = F.col("min_key"), F.col("max_key")
        matching_files = (
            when(key_range.meets(*key_bounds), file_no) for key_range in ranges
        )
        file_bounds = array(*(array(F.min(col), F.max(col)) for col in matching_files))
        bounds_by_run = dict(self.files().groupBy("run").agg(file_bounds).collect())
        scans = []
        for path in self._store.paths("rows"):
            run_bounds = bounds_by_run.get(path.rpartition("/")[2], [])
            if filters := [
                file_no.between(*bounds) for bounds in run_bounds if None not in bounds
            ]:
                run_df = spark.read.schema(schema).parquet(path)
                scans.append(run_df.where(any_of(filters)).drop(file_no))
        df = reduce(DataFrame.union, scans) if scans else empty_table(spark, schema)
        return df.where(
            any_of(key_range.contains(F.col(self.key)) for key_range in ranges)
        )

    def scan_in_order(self, key_range: KeyRange) -> DataFrame:
        """Return the rows in `key_range`, sorted by ascending key."""
        return self.scan(key_range).orderBy(self.key)


def _file_id_columns() -> list[Column]:
    run, file_no = (
        regexp_extract("_metadata.file_path", r"/([^/]+)/file_no=(\d+)/[^/]+$", group)
        for group in (1, 2)
    )
    return [run.alias("run"), file_no.cast("int").alias("file_no")]


def _write_sorted_run(txn: Change, df: DataFrame, key: str) -> None:
    if {"run", "file_no"} & set(df.columns):
        raise ValueError("a clustered table can have no column named run or file_no")
    num_files = max(MIN_FILES, math.ceil(df.count() / ROWS_PER_FILE))
    # Salt the range partitioning to split a hot key across adjacent files, even for identical rows.
    salt = xxhash64(*df.columns, spark_partition_id())
    partitioned = df.withColumn("_spread", salt).repartitionByRange(
        num_files, key, "_spread"
    )
    numbered = partitioned.drop("_spread").withColumn(
        "file_no", spark_partition_id() + 1
    )
    txn.append_partitioned(
        "rows", numbered.sortWithinPartitions("file_no", key), "file_no"
    )
    file_ranges = (
        txn.written("rows")
        .groupBy(_file_id_columns())
        .agg(F.min(key).alias("min_key"), F.max(key).alias("max_key"))
    )
    txn.append("file_ranges", file_ranges)
