"""Publish full tables under a SQL schema, for SQL queries and tools that only read Parquet.

    <location>/<schema>/<table>/[<column>=<value>/]part-*.parquet

Tables are registered as external tables in the session's catalog. Spark's default catalog is
in-memory, so later sessions must register them again, which does not rewrite any data.
"""

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gavelmart.session import run_concurrently
from gavelmart.sources.files import Folder


def publish_schema(
    spark: SparkSession,
    location: str,
    schema: str,
    tables: Mapping[str, DataFrame],
    partitioned_by: Mapping[str, str] | None = None,
) -> None:
    """Write and register tables, partitioning each by its column in `partitioned_by`, if any.

    The schema's existing tables are replaced together, and only after every written row count
    matches its input. On a mismatch, `RuntimeError` is raised and the schema is left unchanged.
    """
    _validate_table_names(spark, schema, *tables)
    with Folder(spark, location).replacing(schema) as staging_path:
        write_tasks = (
            partial(
                _write_and_verify_count,
                df,
                f"{staging_path}/{name}",
                (partitioned_by or {}).get(name),
            )
            for name, df in tables.items()
        )
        run_concurrently(spark, write_tasks)
    register_schema(spark, location, schema)


def register_schema(spark: SparkSession, location: str, schema: str) -> list[str]:
    """Register a schema's published tables in the catalog and return their qualified names."""
    root = Folder(spark, location)
    tables = root.names(schema)
    if not tables:
        raise LookupError(f"no schema {schema!r} is published in {root.uri}")
    _validate_table_names(spark, schema, *tables)
    # Dropping a schema deletes its location, so keep that separate from the table data.
    schema_location = f"{root.uri}/_managed/{schema}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{schema_location}'")
    for table in tables:
        qualified_name = f"`{schema}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.catalog.createTable(
            qualified_name, f"{root.uri}/{schema}/{table}", "parquet"
        )
        if any(
            column.isPartition for column in spark.catalog.listColumns(qualified_name)
        ):
            spark.catalog.recoverPartitions(qualified_name)
    return [f"{schema}.{table}" for table in tables]


def _validate_table_names(spark: SparkSession, schema: str, *tables: str) -> None:
    for name in schema, *tables:
        if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"{name!r} must be a letter and then letters, digits or underscores"
            )
    for name in (f"`{schema}`.`{table}`" for table in tables):
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} is no external table, so replacing it would destroy it"
            )


def _write_and_verify_count(rows: DataFrame, path: str, partition: str | None) -> None:
    expected_count = rows.count()
    # Write empty tables unpartitioned; otherwise there would be no file to infer the schema from.
    rows.write.parquet(path, partitionBy=partition if expected_count else None)
    if (
        written_count := rows.sparkSession.read.parquet(path).count()
    ) != expected_count:
        raise RuntimeError(
            f"{path} has {written_count} rows, but its input has {expected_count}"
        )
