"""Helpers for building small tables and comparing results."""

import io
import math
import os
from contextlib import redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelmart import schemas
from gavelmart.session import temporary_settings

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])

_SPARK_TYPE_NAMES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}
_TYPE_CONVERTERS = {
    schemas.MONEY: lambda value: Decimal(str(value)),
    schemas.TIME: lambda value: datetime.fromisoformat(str(value)),
    schemas.DATE: lambda value: date.fromisoformat(str(value)),
    schemas.DOUBLE: float,
}


def coerce_rows(schema: StructType, rows) -> list[tuple]:
    """Coerce dict or tuple rows to the schema's Python types. Tuples may omit trailing columns."""
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return [
        tuple(_coerce_value(row.get(field.name), field.dataType) for field in schema)
        for row in records
    ]


def to_arrow_table(schema: StructType, rows) -> pa.Table:
    """Create an Arrow table from rows, converting values with `coerce_rows`."""
    records = [dict(zip(schema.names, row)) for row in coerce_rows(schema, rows)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows) -> DataFrame:
    """Create a DataFrame from rows, converting values with `coerce_rows`."""
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order that Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_scan_metrics(df: DataFrame) -> list[dict[str, int]]:
    """Run a query and return the partition, file and row counts for each file scan."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    metric_names = "numPartitions", "numFiles", "numOutputRows"
    return [
        {
            name: metrics.apply(name).value() if metrics.contains(name) else 0
            for name in metric_names
        }
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    ]


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a query and sum one metric from `collect_scan_metrics` across all file scans."""
    return sum(scan[metric] for scan in collect_scan_metrics(df))


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read all rows of an input table."""
    return database(data_dir).sql(f"SELECT * FROM {table_name}").fetchall()


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that rows match: doubles to nine significant digits, all other values exactly."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = (
        collect_rows(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(map(_values_match, got, wanted)), (
            got,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    result = database(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in result.types
    ]
    assert df.dtypes == list(zip(result.columns, expected_types)), (
        df.dtypes,
        result.columns,
        expected_types,
    )
    assert_same_rows(df, result.fetchall(), ordered)


def _coerce_value(value, data_type):
    return (
        _TYPE_CONVERTERS[data_type](value)
        if value is not None and data_type in _TYPE_CONVERTERS
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rows align even when their doubles differ slightly."""
    exact_values = [
        f"{Decimal(value):.2f}" if isinstance(value, Decimal | int) else repr(value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
