"""Readers for the input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gavelmart.schemas import ENTITY_TABLES, TABLE_SCHEMAS


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, which avoids schema inference from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_table_path(data_dir, name))


def load_table_with_all_columns(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Load a table with its inferred schema, including any undeclared columns."""
    return spark.read.parquet(_table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables in the order given."""
    return [load_table(spark, data_dir, name) for name in names]


def load_entities(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the items, categories, bids and users tables, keyed by entity name."""
    return {
        entity: load_table(spark, data_dir, table)
        for entity, table in ENTITY_TABLES.items()
    }


def validate_table_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise `ValueError` listing every declared column that is missing or has the wrong type."""
    errors = []
    for name in names:
        actual_types = dict(load_table_with_all_columns(spark, data_dir, name).dtypes)
        for field in TABLE_SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            actual_type = actual_types.get(field.name, "missing")
            if actual_type != expected_type:
                errors.append(
                    f"{name}.{field.name} is {actual_type}, expected {expected_type}"
                )
    if errors:
        raise ValueError("; ".join(errors))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from downstream plans."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).where(lit(False))


def select_single_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Evaluate `columns` as a single row, like a SELECT without a FROM clause."""
    return spark.range(1, numPartitions=1).select(*columns)


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
