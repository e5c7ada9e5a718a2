"""Incremental monthly aggregation of weekly sales, including late-arriving adjustments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.nulls import all_present
from gavelmart.operators.skew import lookup
from gavelmart.plans.retail.calendar import with_holiday_flag
from gavelmart.schemas import (
    COUNT,
    DATE,
    ID,
    MONEY_TOTAL,
    TEXT,
    WEEKLY_SALES,
    build_struct,
)
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import plus, start_stream, merge_with_stored_totals

MONTHLY_SALES = build_struct(
    store_type=TEXT,
    dept=ID,
    month_start=DATE,
    sales_rows=COUNT,
    total_sales=MONEY_TOTAL,
    holiday_sales=MONEY_TOTAL,
)

_MONTH_KEY = ["store_type", "dept", "month_start"]
_MONTHLY_SALES_TABLE = KeyedTable("monthly_sales", _MONTH_KEY)


def monthly_sales(
    sales: DataFrame,
    stores: DataFrame,
    holidays: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `monthly_sales` by store type and department, with a holiday-week subtotal.

    Rows whose store is unknown or has no type are quarantined in `unplaced_sales`.
    """
    amount = col("weeklysales")
    aggregations = {
        "sales_rows": count("*"),
        "total_sales": F.sum(amount).cast(MONEY_TOTAL),
        "holiday_sales": F.sum(when(col("isholiday"), amount)).cast(MONEY_TOTAL),
    }

    def process_batch(
        batch_df: DataFrame, warehouse: Warehouse, change: Change
    ) -> None:
        enriched_df = lookup(
            batch_df, stores.withColumn("listed", lit(True)), "store", "left"
        )
        reason = (
            when(col("listed"), "untyped_store")
            .otherwise("unknown_store")
            .alias("reason")
        )
        quarantined_df = enriched_df.where(isnull("store_type")).select(
            *WEEKLY_SALES.names, reason
        )
        change.append("unplaced_sales", quarantined_df)
        batch_totals_df = (
            with_holiday_flag(enriched_df.where(all_present("store_type")), holidays)
            .groupBy(
                "store_type", "dept", trunc("weekdate", "month").alias("month_start")
            )
            .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        )
        stored_df = _MONTHLY_SALES_TABLE.near(
            warehouse, enriched_df, batch_totals_df.schema
        )
        monthly_df = merge_with_stored_totals(
            batch_totals_df, stored_df, _MONTH_KEY, dict.fromkeys(aggregations, plus)
        )
        _MONTHLY_SALES_TABLE.upsert(change, monthly_df)

    return start_stream(sales, output_dir, process_batch, every)
