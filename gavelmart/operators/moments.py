"""Means and covariances over a many-to-many join, computed without materializing the row pairs.

One side is pre-aggregated to a count, means and covariances per join key, and the other side is
joined to that summary, so keys duplicated on both sides cause no row explosion. Only central
moments are merged, so large means cause no catastrophic cancellation and unmatched rows do not
affect the result.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, when

from gavelmart.functions.nulls import all_present


def covariance_name(first: str, second: str) -> str:
    """Return the name of the covariance column for two measures."""
    return "cov_" + "_".join(sorted((first, second)))


def summarize_moments(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute count, means, covariances, min and max per key, skipping rows with a null measure."""
    aggs = [count("*").alias("weight")]
    for name in measures:
        aggs += [
            avg(col(name).cast("double")).alias(name),
            F.min(name).alias(f"min_{name}"),
            F.max(name).alias(f"max_{name}"),
        ]
    for pair in combinations_with_replacement(measures, 2):
        aggs.append(covar_pop(*pair).alias(covariance_name(*pair)))
    return df.where(all_present(*measures)).groupBy(*keys).agg(*aggs)


def compute_joined_moments(
    joined: DataFrame,
    group_col: str,
    row_measures: Sequence[str],
    agg_measures: Sequence[str],
) -> DataFrame:
    """Compute moments per `group_col` from rows joined to a `summarize_moments` result.

    `row_measures` come from the unaggregated side and `agg_measures` from the summary. The output
    has `pairs`, `mean_<measure>` and a population covariance for each pair of measures. A constant
    measure has covariances of exactly zero.
    """
    measures = [*row_measures, *agg_measures]
    pairs = col("pairs")
    window = Window.partitionBy(group_col)
    partials = _moments_by_weight(
        joined, group_col, row_measures, agg_measures
    ).withColumns(
        {
            f"mean_{name}": F.sum(pairs * col(name)).over(window)
            / F.sum(pairs).over(window)
            for name in measures
        }
    )
    deviation = {name: col(name) - col(f"mean_{name}") for name in measures}
    has_variance = {
        name: F.min(f"min_{name}") < F.max(f"max_{name}") for name in measures
    }
    aggs = [F.max(f"mean_{name}").alias(f"mean_{name}") for name in measures]
    for first, second in combinations_with_replacement(measures, 2):
        name = covariance_name(first, second)
        covariance = F.sum(
            pairs * (col(name) + deviation[first] * deviation[second])
        ) / F.sum(pairs)
        cov_or_zero = when(
            has_variance[first] & has_variance[second], covariance
        ).otherwise(0.0)
        aggs.append(cov_or_zero.alias(name))
    return partials.groupBy(group_col).agg(F.sum(pairs).alias("pairs"), *aggs)


def _moments_by_weight(
    joined: DataFrame,
    group_col: str,
    row_measures: Sequence[str],
    agg_measures: Sequence[str],
) -> DataFrame:
    """Compute partial moments per group and weight, since Spark's stable covariance is unweighted.

    The result is small: n rows produce at most sqrt(2n) distinct weights.
    """
    aggs = [F.sum("weight").alias("pairs")]
    for name in *row_measures, *agg_measures:
        min_col, max_col = (
            (name, name) if name in row_measures else (f"min_{name}", f"max_{name}")
        )
        aggs += [
            avg(col(name).cast("double")).alias(name),
            F.min(min_col).alias(f"min_{name}"),
            F.max(max_col).alias(f"max_{name}"),
        ]
    for pair in combinations_with_replacement([*row_measures, *agg_measures], 2):
        name = covariance_name(*pair)
        within_key_cov = avg(name) if set(pair) <= set(agg_measures) else 0.0
        aggs.append((covar_pop(*pair) + within_key_cov).alias(name))
    return (
        joined.where(all_present(*row_measures)).groupBy(group_col, "weight").agg(*aggs)
    )
