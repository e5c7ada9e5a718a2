"""Data quality checks for rows that the retail reports would drop or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from gavelmart.functions.nulls import null_as_false
from gavelmart.plans.retail.calendar import with_holiday_flag


def audit_retail_tables(
    sales: DataFrame, stores: DataFrame, holidays: DataFrame, store_weeks: DataFrame
) -> DataFrame:
    """Count each store's sales rows with a duplicate key, a null amount or no dimension match."""
    weekly_counts = sales.groupBy("store", "weekdate").agg(
        count("*").alias("rows"),
        count_distinct("dept").alias("departments"),
        count_if(col("weeklysales").isNull()).alias("nulls"),
    )
    condition_keys = store_weeks.groupBy("store", "weekdate").agg(
        lit(True).alias("measured")
    )

    def count_null_rows(column: str) -> Column:
        return F.sum(when(col(column).isNull(), col("rows")).otherwise(0))

    metrics = {
        "sales_rows": F.sum("rows"),
        "extra_rows": F.sum(col("rows") - col("departments")),
        "null_amounts": F.sum("nulls"),
        "off_calendar": count_null_rows("isholiday"),
        "no_conditions": count_null_rows("measured"),
    }
    return (
        weekly_counts.join(condition_keys, ["store", "weekdate"], "left")
        .transform(with_holiday_flag, holidays)
        .groupBy("store")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(stores.select("store", lit(True).alias("listed")), "store", "left")
        .select("store", null_as_false(col("listed")).alias("listed"), *metrics)
    )
