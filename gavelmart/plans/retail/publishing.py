"""Publish the retail tables as a SQL schema, with a report that reads them through the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, year, zeroifnull

from gavelmart.operators.ranking import with_rank
from gavelmart.schemas import MONEY_TOTAL
from gavelmart.sources.sql_schema import publish_schema
from gavelmart.sources.tables import validate_table_schemas, load_table_with_all_columns

DEFAULT_SCHEMA = "retail"

_PUBLISHED_TABLE_NAMES = {
    "weekly_sales": "sales",
    "stores": "stores",
    "holidays": "holidays",
    "store_weeks": "temporaldata",
}


def publish_retail_schema(
    spark: SparkSession, data_dir: str, location: str, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish `sales`, `stores`, `holidays` and `temporaldata`; return `holiday_week_ranking`.

    Source rows and columns are unchanged. `sales` gains the partition column `sales_month`, such as
    201102, which is 0 when the date is null.
    """
    validate_table_schemas(spark, data_dir, *_PUBLISHED_TABLE_NAMES)
    tables = {
        target: load_table_with_all_columns(spark, data_dir, source)
        for source, target in _PUBLISHED_TABLE_NAMES.items()
    }
    sales_with_month = tables["sales"].withColumn("sales_month", _sales_month())
    tables["sales"] = sales_with_month.hint("rebalance", "sales_month")
    publish_schema(
        spark, location, schema, tables, partitioned_by={"sales": "sales_month"}
    )
    return holiday_week_ranking(spark, schema)


def holiday_week_ranking(
    spark: SparkSession, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return each store's sales, rank within its store type and temperature per holiday week.

    Ties share a rank, and null sales get a null rank. Stores that are missing from `stores` or have
    no type are ranked as one group. If a week has several temperatures, the lowest is used.
    """
    sales, stores, holidays, conditions = (
        spark.table(f"`{schema}`.{name}") for name in _PUBLISHED_TABLE_NAMES.values()
    )
    holiday_weeks = holidays.where("isholiday").select("weekdate")
    # The calendar is small enough to collect, and literal months enable catalog partition pruning.
    months = [
        month for (month,) in holiday_weeks.select(_sales_month()).distinct().collect()
    ]

    def aggregate_holiday_weeks(df: DataFrame, agg_expr: Column) -> DataFrame:
        return (
            df.join(holiday_weeks, "weekdate", "left_semi")
            .groupBy("store", "weekdate")
            .agg(agg_expr)
        )

    week_sales = F.sum("weeklysales").cast(MONEY_TOTAL).alias("week_sales")
    rank_keys = {
        "field": to_json(struct("weekdate", "store_type")),
        "lag": -col("week_sales"),
    }
    totals = (
        aggregate_holiday_weeks(
            sales.where(col("sales_month").isin(months)), week_sales
        )
        .join(stores.select("store", "store_type"), "store", "left")
        .withColumns(rank_keys)
    )
    min_temperatures = aggregate_holiday_weeks(
        conditions, F.min("temperature").alias("temperature")
    )
    return (
        with_rank(totals, "lag", "sales_rank", within="field")
        .join(min_temperatures, ["store", "weekdate"], "left")
        .withColumn("sales_rank", col("sales_rank").cast("int"))
        .select(
            "store", "weekdate", "store_type", "week_sales", "sales_rank", "temperature"
        )
    )


def _sales_month() -> Column:
    return zeroifnull(100 * year("weekdate") + F.month("weekdate"))
