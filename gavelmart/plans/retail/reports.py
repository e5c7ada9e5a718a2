"""The ten standard retail reports.

Duplicate and negative sales rows are included, and null amounts are ignored. Sales are aggregated
before the join with `stores`, so a skewed store contributes only a few rows to it. Window functions
run only over aggregates whose row count is bounded by the number of departments and dates.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    get,
    lit,
    quarter,
    sqrt,
    struct,
    try_divide,
    when,
)

from gavelmart.functions.numbers import (
    clamp,
    safe_ratio,
    deterministic_sum,
    rounded_percent,
)
from gavelmart.operators.moments import (
    covariance_name,
    compute_joined_moments,
    summarize_moments,
)
from gavelmart.operators.ranking import get_min_max_rows
from gavelmart.operators.skew import lookup
from gavelmart.plans.retail.calendar import with_holiday_flag
from gavelmart.schemas import COUNT, MONEY_TOTAL

# Maps each label in the correlation report to its store_weeks column.
CONDITION_COLUMNS = {
    "Temperature": "temperature",
    "FuelPrice": "fuelprice",
    "CPI": "cpi",
    "UnemploymentRate": "unemploymentrate",
}
# Reproduces the legacy correlation report, which shows the fuel price twice.
LEGACY_CONDITION_COLUMNS = {**CONDITION_COLUMNS, "CPI": "fuelprice"}
STORE_TYPES = ("A", "B", "C")

_ALL_MONTHS_MASK = 2**12 - 1
# Smaller correlations are treated as zero, so that their sign doesn't depend on summation order.
_FLOAT_TOLERANCE = 1e-14


def holiday_sales_extremes(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the stores with the highest and lowest total holiday-week sales, including ties."""
    store_totals = (
        with_holiday_flag(sales, holidays)
        .where(col("isholiday") & col("weeklysales").isNotNull())
        .groupBy("store")
        .agg(F.sum("weeklysales").cast(MONEY_TOTAL).alias("hol_sales"))
    )
    return get_min_max_rows(store_totals, "hol_sales")


def high_unemployment_low_fuel(
    stores: DataFrame,
    store_weeks: DataFrame,
    rate_limit: float = 10,
    price_limit: float = 4,
) -> DataFrame:
    """Return stores with peak unemployment above `rate_limit` and peak fuel below `price_limit`."""
    matching_stores = (
        store_weeks.groupBy("store")
        .agg(
            F.max("unemploymentrate").alias("worst_rate"),
            F.max("fuelprice").alias("top_price"),
        )
        .where((col("worst_rate") > rate_limit) & (col("top_price") < price_limit))
    )
    return stores.join(matching_stores, "store", "left_semi").select("store")


def weeks_above_holiday_avg(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count the non-holiday weeks whose chain-wide sales exceed the holiday-week average."""
    weekly = (
        sales.where(col("weeklysales").isNotNull())
        .groupBy("weekdate")
        .agg(F.sum("weeklysales").alias("total"))
        .transform(with_holiday_flag, holidays)
    )
    holiday_stats = (
        weekly.where("isholiday")
        .agg(struct(F.sum("total").alias("total"), count("*").alias("weeks")))
        .scalar()
    )
    # Multiplying instead of dividing keeps the comparison with the mean exact.
    is_above_avg = col("total") * holiday_stats["weeks"] > holiday_stats["total"]
    return weekly.where(~col("isholiday") & is_above_avg).agg(
        count("*").alias("week_count")
    )


def monthly_share_by_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return sales by store type and month of year, with their percentage of the type's total."""
    monthly = (
        sales.groupBy("store", F.month("weekdate").alias("month_no"))
        .agg(F.sum("weeklysales").alias("sales"))
        .join(stores.where(col("store_type").isNotNull()), "store")
        .groupBy("month_no", "store_type")
        .agg(F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"))
    )
    type_total = F.sum("total_sales").over(Window.partitionBy("store_type"))
    shares = monthly.withColumn(
        "contribution", 100 * safe_ratio(col("total_sales"), type_total)
    )
    return shares.orderBy("store_type", "month_no")


def full_coverage_stores(
    sales: DataFrame,
    years: Sequence[int] = (2010, 2011, 2012),
    as_written: bool = False,
) -> DataFrame:
    """Return store-years in which every department the store ever had reported in all 12 months.

    Months are encoded as a 12-bit mask, so two plain aggregations replace distinct counts.
    `as_written` selects the legacy layout: a single column with each store-year's month count.
    """
    month_bit = F.expr("shiftleft(1, month(weekdate) - 1)")
    month_masks = sales.groupBy("store", "dept").agg(
        *(
            bit_or(when(F.year("weekdate") == year, month_bit).otherwise(0)).alias(
                f"in_{year}"
            )
            for year in years
        )
    )
    covered_years = array(
        *(when(bit_and(f"in_{year}") == _ALL_MONTHS_MASK, year) for year in years)
    )
    store_years = (
        month_masks.groupBy("store")
        .agg(covered_years.alias("years"))
        .select("store", explode("years").alias("yr"))
        .where(col("yr").isNotNull())
    )
    return (
        store_years.select(lit(12).cast(COUNT).alias("store"))
        if as_written
        else store_years
    )


def sales_correlations(
    sales: DataFrame,
    store_weeks: DataFrame,
    attributes: Mapping[str, str] = CONDITION_COLUMNS,
) -> DataFrame:
    """Compute the Pearson correlation of each attribute with sales rows, joined on store and week.

    `attributes` maps labels to columns of `store_weeks`. The correlation is null, with sign `-`,
    if there are no pairs, or if either variable is constant or its variance overflows a double.
    """
    join_keys = ["store", "weekdate"]
    sales_moments = summarize_moments(sales, join_keys, ["weeklysales"])
    readings = lookup(store_weeks, sales_moments, join_keys).unpivot(
        sales_moments.columns,
        [col(column).alias(label) for label, column in attributes.items()],
        "attribute",
        "reading",
    )
    moments = compute_joined_moments(
        readings, "attribute", ["reading"], ["weeklysales"]
    )
    stddevs = [sqrt(covariance_name(name, name)) for name in ("reading", "weeklysales")]
    denominator = stddevs[0] * stddevs[1]
    finite_denominator = when(denominator < math.inf, denominator)
    raw_corr = try_divide(covariance_name("reading", "weeklysales"), finite_denominator)
    correlation = when(F.abs(raw_corr) < _FLOAT_TOLERANCE, 0.0).when(
        F.abs(raw_corr) < math.inf, clamp(raw_corr, -1.0, 1.0)
    )
    # A global aggregate always returns a row, so attributes without any pairs are reported too.
    pivoted = moments.agg(
        *(
            F.max(when(col("attribute") == label, correlation)).alias(label)
            for label in attributes
        )
    )
    return pivoted.unpivot([], list(attributes), "attribute", "correlation").select(
        "attribute",
        when(col("correlation") >= 0, "+").otherwise("-").alias("corr_sign"),
        "correlation",
    )


def major_departments(
    sales: DataFrame, min_share: Decimal = Decimal("0.05"), min_stores: int = 3
) -> DataFrame:
    """Return departments with at least `min_share` of store sales in `min_stores` or more stores.

    `avg_share` is the department's mean share across all stores.
    """
    amount = col("sales")
    total = col("store_sales")
    shares = (
        _store_department_totals(sales)
        .withColumn(
            "store_sales",
            F.sum(amount).over(Window.partitionBy("store")).cast(MONEY_TOTAL),
        )
        .where(amount.isNotNull() & (total != 0))
    )
    # Compare decimals to stay exact at the threshold; a negative total flips the inequality.
    is_major = when(total > 0, amount >= total * min_share).otherwise(
        amount <= total * min_share
    )
    return (
        shares.groupBy("dept")
        .agg(
            avg(safe_ratio(amount, total)).alias("avg_share"),
            count_if(is_major).alias("stores"),
        )
        .where(col("stores") >= min_stores)
        .drop("stores")
    )


def top_departments_by_area(
    sales: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` departments by sales per unit of floor area, summed across stores."""
    return (
        _store_department_totals(sales)
        .join(stores, "store")
        .groupBy("dept")
        .agg(
            deterministic_sum(safe_ratio(col("sales"), col("store_size"))).alias(
                "normsales"
            )
        )
        .orderBy(desc_nulls_last("normsales"), "dept")
        .limit(top_n)
    )


def department_monthly_trend(
    sales: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return monthly sales, shares and running totals for the top departments by sales per area.

    `cumulative_sales` is the chronological running total. `cumulative_as_written` is the
    like-for-like variant: for this and every earlier year, it sums only the months up to this one.
    """
    monthly = (
        sales.groupBy(
            "dept", F.year("weekdate").alias("yr"), F.month("weekdate").alias("mo")
        )
        .agg(F.sum("weeklysales").cast(MONEY_TOTAL).alias("monthlysales"))
        .join(top_departments_by_area(sales, stores, top_n), "dept", "left_semi")
    )
    dept_window = Window.partitionBy("dept").orderBy("yr", "mo")
    running_window = dept_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = dept_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    amount = col("monthlysales")
    ytd_totals = [
        F.sum(when(col("mo") <= month, amount)).over(running_window)
        for month in range(1, 13)
    ]
    return monthly.withColumns(
        {
            "contribution": rounded_percent(
                amount, F.sum(amount).over(full_window).cast(MONEY_TOTAL)
            ),
            "cumulative_sales": F.sum(amount).over(running_window).cast(MONEY_TOTAL),
            "cumulative_as_written": get(array(ytd_totals), col("mo") - 1).cast(
                MONEY_TOTAL
            ),
        }
    ).orderBy("dept", "yr", "mo")


def quarterly_sales_by_type(
    sales: DataFrame, stores: DataFrame, store_types: Sequence[str] = STORE_TYPES
) -> DataFrame:
    """Pivot quarterly sales by store type. Yearly subtotal rows have a single space in `qtr`."""
    quarterly = (
        sales.groupBy(
            "store",
            F.year("weekdate").alias("yr"),
            quarter("weekdate").alias("quarter"),
        )
        .agg(F.sum("weeklysales").alias("sales"))
        .join(stores, "store")
    )
    aggs = {
        f"store_{store_type.lower()}_sales": F.sum(
            when(col("store_type") == store_type, col("sales"))
        )
        for store_type in store_types
    }
    return (
        quarterly.groupingSets([["yr", "quarter"], ["yr"]], "yr", "quarter")
        .agg(*(expr.cast(MONEY_TOTAL).alias(name) for name, expr in aggs.items()))
        .orderBy("yr", asc_nulls_last("quarter"))
        .select(
            "yr", coalesce(col("quarter").cast("string"), lit(" ")).alias("qtr"), *aggs
        )
    )


def _store_department_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store", "dept").agg(
        F.sum("weeklysales").cast(MONEY_TOTAL).alias("sales")
    )
