"""Min/max rows, top-N, ranks and exact medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col

from gavelmart.operators import running
from gavelmart.operators.skew import lookup


def get_min_max_rows(df: DataFrame, measure: str) -> DataFrame:
    """Return all rows with the minimum or maximum `measure`, including ties."""
    min_max = df.agg(array(F.min(measure), F.max(measure))).scalar()
    return df.where(array_contains(min_max, col(measure)))


def top_n_per_group(
    df: DataFrame, key: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in the `place` column.

    Spark also applies the row number limit before the shuffle, so each task sends at most `n` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def compute_weighted_medians(
    histogram: DataFrame, key: str, value: str, weight: str
) -> DataFrame:
    """Compute the exact `median` per key from a histogram of distinct values and their `weight`.

    Spark's built-in `median` holds a group's values in memory, so this uses a cumulative count to
    find the one or two middle values. Nulls are ignored, and keys with only nulls are omitted.
    """
    non_null = histogram.where(col(value).isNotNull()).select(key, value, weight)
    sizes = non_null.groupBy(key).agg(F.sum(weight).alias("_size"))
    ranked = running.with_earlier(
        non_null, key, [value], {"below": running.total(col(weight))}
    )
    is_middle = col("_size").between(2 * col("below"), 2 * (col("below") + col(weight)))
    middle_rows = lookup(ranked, sizes, key).where(is_middle)
    return middle_rows.groupBy(key).agg(
        ((F.min(value) + F.max(value)).cast("double") / 2).alias("median")
    )


def with_rank(
    df: DataFrame, value: str, output_col: str, within: str | None = None
) -> DataFrame:
    """Add `output_col`: one plus the number of rows with a lower `value`, or null for a null value.

    Ranks are partitioned by the non-nullable column `within` if given, and are global otherwise.
    """
    keys = [within, value] if within else [value]
    non_null = df.where(col(value).isNotNull())
    aggs = {"below": running.total(col("count"))}
    ranks = running.with_earlier(
        non_null.groupBy(*keys).count(), within, [value], aggs, non_null
    )
    return lookup(
        df, ranks.select(*keys, (col("below") + 1).alias(output_col)), keys, "left"
    )
