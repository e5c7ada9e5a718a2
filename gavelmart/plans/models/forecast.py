"""Forecast weekly sales as a store department's recent level times the department's seasonal index.

Seasonality is pooled across all stores and years, since a single series has only two or three
observations for each week of the year. Medians and clipping keep spikes and corrections from
distorting the level or the seasonal index.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    median,
    pmod,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from gavelmart.functions.nulls import null_as_false
from gavelmart.functions.numbers import clamp
from gavelmart.plans.retail.calendar import with_holiday_flag
from gavelmart.plans.retail.trends import aggregate_weekly_sales
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse

_SERIES_KEYS = ["store", "dept"]
_WEEK_KEYS = ["week_no", "isholiday"]
_ACTIVE_WINDOW_DAYS = 28
_LEVEL_WINDOW_DAYS = 364
_MAX_RELATIVE_SALES = 4.0
_MIN_SEASONAL_INDEX = 0.05


def forecast_sales(
    sales: DataFrame, holidays: DataFrame, cutoff: date, horizon_weeks: int
) -> DataFrame:
    """Return a `forecast` for each week in the horizon, fitted on sales up to `cutoff`.

    Only series with sales in the last four weeks are forecast; their mean over those weeks is the
    `baseline`.
    """
    weekly_sales = aggregate_weekly_sales(sales.where(col("weekdate") <= cutoff))
    history = _with_retail_week(
        weekly_sales.withColumn("sold", col("week_sales").cast("double")), holidays
    )
    seasonality = materialize(_compute_seasonality(history))
    age_days = datediff(lit(cutoff), "weekdate")
    # A series has at most one total per date, so the median is computed over a bounded group.
    levels = (
        _with_seasonal_index(history.where(age_days < _LEVEL_WINDOW_DAYS), seasonality)
        .groupBy(*_SERIES_KEYS)
        .agg(
            avg(when(age_days < _ACTIVE_WINDOW_DAYS, col("sold"))).alias("baseline"),
            median(col("sold") / col("season")).alias("level"),
        )
        .where(col("baseline").isNotNull())
    )
    forecast_dates = lit(
        [cutoff + timedelta(weeks=offset) for offset in range(1, horizon_weeks + 1)]
    )
    future = _with_retail_week(
        levels.withColumn("weekdate", explode(forecast_dates)), holidays
    )
    return _with_seasonal_index(future, seasonality).select(
        *_SERIES_KEYS,
        "weekdate",
        "baseline",
        (col("level") * col("season")).alias("forecast"),
    )


def compute_forecast_errors(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum the absolute errors of the forecast and the baseline over the weeks with actual sales."""
    return forecasts.join(
        aggregate_weekly_sales(sales), [*_SERIES_KEYS, "weekdate"]
    ).agg(
        count("*").alias("weeks"),
        *(
            F.sum(F.abs(col(name) - col("week_sales"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        ),
    )


def publish_forecasts(
    sales: DataFrame,
    holidays: DataFrame,
    output_dir: str,
    cutoff: date,
    horizon_weeks: int = 13,
) -> DataFrame:
    """Publish the `forecasts` and their `errors` on any holdout sales, and return the forecasts."""
    warehouse = Warehouse(sales.sparkSession, output_dir)
    with warehouse.change() as change:
        change.replace(
            "forecasts", forecast_sales(sales, holidays, cutoff, horizon_weeks)
        )
        holdout = sales.where(col("weekdate") > cutoff)
        change.replace(
            "errors", compute_forecast_errors(change.read("forecasts"), holdout)
        )
    return warehouse.read("forecasts")


def _with_retail_week(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add each date's week number in a 52-week retail year, and a holiday flag."""
    return with_holiday_flag(df, holidays).withColumns(
        {
            "week_no": pmod(floor(unix_date("weekdate") / 7), 52),
            "isholiday": null_as_false(col("isholiday")),
        }
    )


def _compute_seasonality(history: DataFrame) -> DataFrame:
    """Normalize sales by their series median and sum by week, per department and chain-wide."""
    relative_sales = clamp(try_divide("sold", "typical"), 0.0, _MAX_RELATIVE_SALES)
    return (
        history.withColumn(
            "typical", median("sold").over(Window.partitionBy(*_SERIES_KEYS))
        )
        .where(col("typical") > 0)
        .groupingSets([["dept", *_WEEK_KEYS], _WEEK_KEYS], "dept", *_WEEK_KEYS)
        .agg(F.sum(relative_sales).alias("relative"), count("*").alias("seen"))
    )


def _with_seasonal_index(df: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Add the department's seasonal index as `season`.

    The index is smoothed by counting the chain-wide index as one extra observation.
    """
    chain_index = seasonality.where(isnull("dept")).select(
        *_WEEK_KEYS, (col("relative") / col("seen")).alias("chain")
    )
    joined = df.join(seasonality, ["dept", *_WEEK_KEYS], "left").join(
        chain_index, _WEEK_KEYS, "left"
    )
    smoothed_sum = zeroifnull("relative") + coalesce("chain", lit(1.0))
    seasonal_index = smoothed_sum / (zeroifnull("seen") + 1)
    return joined.withColumn(
        "season", greatest(seasonal_index, lit(_MIN_SEASONAL_INDEX))
    )
