"""A denormalized mart of weekly department sales with store, holiday and local condition data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from gavelmart.functions.nulls import nulls_last_sort_key
from gavelmart.operators.keys import first_per_key
from gavelmart.operators.skew import lookup
from gavelmart.plans.retail.calendar import with_holiday_flag
from gavelmart.plans.retail.reports import CONDITION_COLUMNS
from gavelmart.plans.retail.suite import INPUT_TABLES
from gavelmart.schemas import MONEY_TOTAL
from gavelmart.sources.tables import validate_table_schemas, load_tables
from gavelmart.sources.warehouse import Warehouse

_STORE_WEEK_KEYS = ["store", "weekdate"]


def sales_mart(
    sales: DataFrame, stores: DataFrame, holidays: DataFrame, store_weeks: DataFrame
) -> DataFrame:
    """Build one row per store, department and week in `sales`; missing attributes are null.

    Conditions are deduplicated per store and week by keeping the first row in ascending order.
    """
    conditions = first_per_key(
        store_weeks, _STORE_WEEK_KEYS, nulls_last_sort_key(*CONDITION_COLUMNS.values())
    )
    totals = sales.groupBy("store", "dept", "weekdate").agg(
        count("*").alias("sales_rows"),
        F.sum("weeklysales").cast(MONEY_TOTAL).alias("week_sales"),
    )
    enriched = lookup(
        totals.join(conditions, _STORE_WEEK_KEYS, "left"), stores, "store", "left"
    )
    return with_holiday_flag(enriched, holidays).select(
        *totals.columns,
        "store_type",
        "store_size",
        "isholiday",
        *CONDITION_COLUMNS.values(),
    )


def publish_sales_mart(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite `sales_mart` in `output_dir`, and return the published table.

    Raises `ValueError`, and leaves the previous table in place, unless the mart reconciles exactly
    with the source row count and sales total.
    """
    validate_table_schemas(spark, input_dir, *INPUT_TABLES)
    sales, *dimensions = load_tables(spark, input_dir, *INPUT_TABLES)
    warehouse = Warehouse(spark, output_dir)
    with warehouse.change() as txn:
        txn.replace("sales_mart", sales_mart(sales, *dimensions))
        expected = sales.agg(count("*"), F.sum("weeklysales")).first()
        control_totals = zeroifnull(F.sum("sales_rows")), F.sum("week_sales")
        actual = txn.read("sales_mart").agg(*control_totals).first()
        if actual != expected:
            raise ValueError(
                f"the mart adds up to {tuple(actual)}, not {tuple(expected)}"
            )
    return warehouse.read("sales_mart")
