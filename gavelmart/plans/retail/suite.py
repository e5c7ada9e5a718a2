"""Job that publishes all ten retail reports."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from gavelmart.plans.retail import reports
from gavelmart.sources.scratch import materialize
from gavelmart.sources.tables import validate_table_schemas, load_tables
from gavelmart.sources.warehouse import Warehouse

INPUT_TABLES = ("weekly_sales", "stores", "holidays", "store_weeks")

# The column summed for each report's control total, which consumers can use for reconciliation.
CONTROL_TOTAL_COLUMNS = {
    "holiday_sales_extremes": "hol_sales",
    "high_unemployment_low_fuel": "store",
    "weeks_above_holiday_avg": "week_count",
    "monthly_share_by_type": "total_sales",
    "full_coverage_stores": "yr",
    "sales_correlations": "correlation",
    "major_departments": "avg_share",
    "top_departments_by_area": "normsales",
    "department_monthly_trend": "cumulative_sales",
    "quarterly_sales_by_type": "store_a_sales",
}


def publish_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Validate the input schemas, then atomically replace all ten reports in `output_dir`.

    Returns each report's row count and control total, computed from the written output.
    """
    validate_table_schemas(spark, input_dir, *INPUT_TABLES)
    sales, stores, holidays, store_weeks = load_tables(spark, input_dir, *INPUT_TABLES)
    # Six reports need only monthly granularity, so they share one pre-aggregation of the sales.
    monthly = materialize(
        sales.groupBy(
            "store", "dept", trunc("weekdate", "month").alias("weekdate")
        ).agg(F.sum("weeklysales").alias("weeklysales"))
    )
    report_dfs = {
        "holiday_sales_extremes": reports.holiday_sales_extremes(sales, holidays),
        "high_unemployment_low_fuel": reports.high_unemployment_low_fuel(
            stores, store_weeks
        ),
        "weeks_above_holiday_avg": reports.weeks_above_holiday_avg(sales, holidays),
        "monthly_share_by_type": reports.monthly_share_by_type(monthly, stores),
        "full_coverage_stores": reports.full_coverage_stores(monthly),
        "sales_correlations": reports.sales_correlations(sales, store_weeks),
        "major_departments": reports.major_departments(monthly),
        "top_departments_by_area": reports.top_departments_by_area(monthly, stores),
        "department_monthly_trend": reports.department_monthly_trend(monthly, stores),
        "quarterly_sales_by_type": reports.quarterly_sales_by_type(monthly, stores),
    }
    warehouse = Warehouse(spark, output_dir)
    with warehouse.change() as txn:
        for name, report_df in report_dfs.items():
            txn.replace(name, report_df)
    return compute_control_totals(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of every published report."""
    # Adding Decimal(0) promotes integer columns to decimal, so the sum can't overflow.
    summaries = (
        warehouse.read(name).select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            F.sum(col(column) + Decimal(0)).cast("double").alias("control_total"),
        )
        for name, column in CONTROL_TOTAL_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, summaries)
