"""Time series metrics by store and department.

Window functions run after aggregating to one row per store, department and date or month, so their
partition size is bounded by the number of departments and dates, however many raw rows a store has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
)

from gavelmart.functions.numbers import safe_ratio
from gavelmart.operators.skew import find_hot_keys, repartition_by_size
from gavelmart.plans.retail.calendar import with_holiday_flag
from gavelmart.schemas import MONEY_TOTAL


def aggregate_weekly_sales(sales: DataFrame) -> DataFrame:
    """Sum non-null sales, including adjustments, into `week_sales` by store, dept and date."""
    return (
        sales.where(col("weeklysales").isNotNull())
        .groupBy("store", "dept", "weekdate")
        .agg(F.sum("weeklysales").cast(MONEY_TOTAL).alias("week_sales"))
    )


def running_store_sales(sales: DataFrame) -> DataFrame:
    """Return weekly department sales with store share, running total and 4-week moving average."""
    amount = col("week_sales")
    dept_window = Window.partitionBy("store", "dept").orderBy("day")
    window_4w = dept_window.rangeBetween(-27, 0)
    store_total = F.sum(amount).over(Window.partitionBy("store", "weekdate"))
    # One shuffle by store serves the aggregation and both windows. If a store is a hot key,
    # pre-aggregate first, at the cost of an extra shuffle.
    if find_hot_keys(sales, "store") is None:
        weekly = aggregate_weekly_sales(
            repartition_by_size(sales, ["store"], sales.count())
        )
    else:
        weekly = repartition_by_size(
            aggregate_weekly_sales(sales), ["store"], sales.count()
        )
    return weekly.withColumn("day", unix_date("weekdate")).select(
        "store",
        "dept",
        "weekdate",
        amount,
        safe_ratio(amount, store_total).alias("store_share"),
        F.sum(amount).over(dept_window).cast(MONEY_TOTAL).alias("running_sales"),
        safe_ratio(F.sum(amount).over(window_4w), count("*").over(window_4w)).alias(
            "four_week_avg"
        ),
    )


def holiday_uplift_by_department(
    sales: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare average sales in holiday and non-holiday weeks, by store type and department."""
    store_totals = (
        with_holiday_flag(aggregate_weekly_sales(sales), holidays)
        .where(col("isholiday").isNotNull())
        .groupBy("store", "dept", "isholiday")
        .agg(F.sum("week_sales").alias("sales"), count("*").alias("weeks"))
        .join(stores.where(col("store_type").isNotNull()), "store")
    )

    def avg_sales_if(cond: Column) -> Column:
        return safe_ratio(
            F.sum(when(cond, col("sales"))), F.sum(when(cond, col("weeks")))
        )

    return (
        store_totals.groupBy("store_type", "dept")
        .agg(
            avg_sales_if(col("isholiday")).alias("holiday_avg"),
            avg_sales_if(~col("isholiday")).alias("ordinary_avg"),
        )
        .withColumn("uplift", try_divide("holiday_avg", "ordinary_avg"))
    )


def same_store_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly year-over-year growth, counting only stores with sales in both months."""
    monthly = (
        sales.where(col("weeklysales").isNotNull())
        .groupBy(
            "store", "dept", year("weekdate").alias("yr"), month("weekdate").alias("mo")
        )
        .agg(F.sum("weeklysales").alias("sales"))
    )
    window = Window.partitionBy("store", "dept", "mo").orderBy("yr")
    prior_year = when(
        lag("yr").over(window) == col("yr") - 1, lag("sales").over(window)
    )
    current = col("current_sales")
    prior = col("prior_sales")
    return (
        monthly.withColumn("year_before", prior_year)
        .where(col("year_before").isNotNull())
        .groupBy("dept", "yr", "mo")
        .agg(
            count("*").alias("store_count"),
            F.sum("sales").cast(MONEY_TOTAL).alias("current_sales"),
            F.sum("year_before").cast(MONEY_TOTAL).alias("prior_sales"),
        )
        .withColumn("growth", when(prior > 0, safe_ratio(current - prior, prior)))
    )


def department_sales_gaps(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find gaps of calendar weeks in which a store's department stopped reporting, then resumed."""
    # The calendar has a fixed size, so it fits in one scalar: a cumulative week count for each day.
    weeks_by_day = transform(
        sequence("eve", array_max("weeks")),
        lambda day: size(F.filter("weeks", lambda week: week <= day)),
    )
    calendar = (
        holidays.agg(collect_list("weekdate").alias("weeks"))
        .withColumn("eve", date_sub(array_min("weeks"), 1))
        .select(struct("eve", weeks_by_day.alias("weeks_by_day")))
        .scalar()
    )

    def count_weeks_up_to(day: Column) -> Column:
        counts = calendar["weeks_by_day"]
        offset = greatest(datediff(day, calendar["eve"]), lit(0))
        return get(counts, least(offset, array_size(counts) - 1))

    dept_window = Window.partitionBy("store", "dept").orderBy("last_seen")
    gap_size = count_weeks_up_to(date_sub("next_seen", 1)) - count_weeks_up_to(
        col("last_seen")
    )
    return (
        sales.select("store", "dept", col("weekdate").alias("last_seen"))
        .distinct()
        .withColumn("next_seen", lead("last_seen").over(dept_window))
        .where(col("next_seen").isNotNull())
        .withColumn("missing_weeks", gap_size.cast("bigint"))
        .where(col("missing_weeks") > 0)
    )
