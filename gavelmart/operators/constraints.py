"""Queries that find table constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from gavelmart.functions.nulls import all_present
from gavelmart.operators.skew import lookup


def primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with `row_count` and `has_null`."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .withColumn("has_null", ~all_present(*key_cols))
        .where((col("row_count") > 1) | col("has_null"))
    )


def unique_violations(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with `row_count` and `extra_aggs`, ignoring keys containing a null."""
    return (
        df.where(all_present(*key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"), *extra_aggs)
        .where(col("row_count") > 1)
    )


def orphans(child_df: DataFrame, foreign_key: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose non-null `foreign_key` has no match in `parent_keys`.

    `parent_keys` must be a single column of distinct values. Unlike with SQL's NOT IN, a null
    parent key does not mask violations.
    """
    non_null_df = child_df.where(col(foreign_key).isNotNull())
    return lookup(
        non_null_df, parent_keys.toDF(foreign_key), foreign_key, "left_anti"
    ).select(child_df.columns)


def check_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows where `condition` is false. As in a SQL CHECK constraint, null passes."""
    return df.where(~condition)
