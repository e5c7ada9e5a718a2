"""Multiple linear regression of each department's sales on local conditions."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gavelmart.operators.moments import (
    covariance_name,
    compute_joined_moments,
    summarize_moments,
)
from gavelmart.operators.skew import lookup
from gavelmart.plans.retail.reports import CONDITION_COLUMNS

_TARGET_COLUMN = "weeklysales"
_FEATURE_COLUMNS = list(CONDITION_COLUMNS.values())
_RESULT_COLUMNS = ["intercept", *(f"b_{name}" for name in _FEATURE_COLUMNS), "rmse"]

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_sales_regression(
    sales: DataFrame, store_weeks: DataFrame, min_pairs: int = 100
) -> DataFrame:
    """Fit least squares for each department with at least `min_pairs` complete observations.

    Spark aggregates the sales and condition pairs into covariances, leaving a 4x4 linear system per
    department. If the system has no unique solution, the coefficients and `rmse` are null.
    """
    join_keys = ["store", "weekdate"]
    joined = lookup(
        sales, summarize_moments(store_weeks, join_keys, _FEATURE_COLUMNS), join_keys
    )
    moments = compute_joined_moments(joined, "dept", [_TARGET_COLUMN], _FEATURE_COLUMNS)
    schema = ", ".join(
        ["dept bigint", "pairs bigint", *(f"{name} double" for name in _RESULT_COLUMNS)]
    )
    return moments.where(col("pairs") >= min_pairs).mapInPandas(_solve_batches, schema)


def _solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results = pd.DataFrame(
            map(_solve_least_squares, batch.to_dict("records")),
            batch.index,
            _RESULT_COLUMNS,
            float,
        )
        yield batch[["dept", "pairs"]].join(results)


def _solve_least_squares(moments: dict[str, float]) -> list[float]:
    cov_xx = np.array(
        [
            [moments[covariance_name(a, b)] for b in _FEATURE_COLUMNS]
            for a in _FEATURE_COLUMNS
        ]
    )
    cov_xy = np.array(
        [moments[covariance_name(name, _TARGET_COLUMN)] for name in _FEATURE_COLUMNS]
    )
    if not np.isfinite(cov_xx).all() or cov_xx.diagonal().min() <= 0:
        return [np.nan] * len(_RESULT_COLUMNS)
    stddevs = np.sqrt(cov_xx.diagonal())
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return [np.nan] * len(_RESULT_COLUMNS)
    slopes = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    means = np.array([moments[f"mean_{name}"] for name in _FEATURE_COLUMNS])
    residual_variance = (
        moments[covariance_name(_TARGET_COLUMN, _TARGET_COLUMN)] - slopes @ cov_xy
    )
    return [
        moments[f"mean_{_TARGET_COLUMN}"] - slopes @ means,
        *slopes,
        np.sqrt(max(residual_variance, 0.0)),
    ]
