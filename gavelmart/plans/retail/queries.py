"""Entry points that run the retail reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gavelmart.plans.retail import audit, mart, publishing, reports, suite, trends
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_table, load_tables


def retail_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten reports, and return their row counts and control totals."""
    return suite.publish_reports(
        spark, data_dir, create_scratch_folder(spark, "reports")
    )


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly department sales enriched with store, holiday and local condition data."""
    return mart.publish_sales_mart(
        spark, data_dir, create_scratch_folder(spark, "mart")
    )


def publish_retail_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables as the `retail` schema, and rank the stores in each holiday week."""
    return publishing.publish_retail_schema(
        spark, data_dir, create_scratch_folder(spark, "schemas")
    )


def holiday_sales_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores with the highest and lowest sales in holiday weeks."""
    return reports.holiday_sales_extremes(
        *load_tables(spark, data_dir, "weekly_sales", "holidays")
    )


def high_unemployment_low_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores where unemployment ever exceeded 10 and the fuel price stayed below 4."""
    stores, store_weeks = load_tables(spark, data_dir, "stores", "store_weeks")
    return reports.high_unemployment_low_fuel(stores, store_weeks)


def weeks_above_holiday_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-holiday weeks with sales above the holiday-week average."""
    sales, holidays = load_tables(spark, data_dir, "weekly_sales", "holidays")
    return reports.weeks_above_holiday_avg(sales, holidays)


def monthly_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's share of sales by store type."""
    return reports.monthly_share_by_type(
        *load_tables(spark, data_dir, "weekly_sales", "stores")
    )


def full_coverage_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-years from 2010 to 2012 in which every department reported every month."""
    return reports.full_coverage_stores(load_table(spark, data_dir, "weekly_sales"))


def full_coverage_stores_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy coverage report, where `store` holds the row's count of full months."""
    sales = load_table(spark, data_dir, "weekly_sales")
    return reports.full_coverage_stores(sales, as_written=True)


def sales_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of sales with temperature, fuel price, CPI and unemployment."""
    return reports.sales_correlations(
        *load_tables(spark, data_dir, "weekly_sales", "store_weeks")
    )


def sales_correlations_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy correlation report, which also uses fuel price for the CPI label."""
    sales, store_weeks = load_tables(spark, data_dir, "weekly_sales", "store_weeks")
    return reports.sales_correlations(
        sales, store_weeks, reports.LEGACY_CONDITION_COLUMNS
    )


def major_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments that account for at least 5% of sales in at least three stores."""
    return reports.major_departments(load_table(spark, data_dir, "weekly_sales"))


def top_departments_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten departments with the highest sales per unit of floor area."""
    return reports.top_departments_by_area(
        *load_tables(spark, data_dir, "weekly_sales", "stores")
    )


def department_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and cumulative sales for the top ten departments by sales per floor area."""
    return reports.department_monthly_trend(
        *load_tables(spark, data_dir, "weekly_sales", "stores")
    )


def quarterly_sales_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by quarter and store type, with a total for each year."""
    return reports.quarterly_sales_by_type(
        *load_tables(spark, data_dir, "weekly_sales", "stores")
    )


def running_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly store department sales with share, running total and 4-week moving average."""
    return trends.running_store_sales(load_table(spark, data_dir, "weekly_sales"))


def holiday_uplift_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's holiday-week sales uplift by store type."""
    tables = load_tables(spark, data_dir, "weekly_sales", "stores", "holidays")
    return trends.holiday_uplift_by_department(*tables)


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly year-over-year growth in comparable stores."""
    return trends.same_store_growth(load_table(spark, data_dir, "weekly_sales"))


def department_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each store department's weekly sales reporting."""
    return trends.department_sales_gaps(
        *load_tables(spark, data_dir, "weekly_sales", "holidays")
    )


def audit_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's sales rows that the reports would drop or double-count."""
    return audit.audit_retail_tables(*load_tables(spark, data_dir, *suite.INPUT_TABLES))
