"""Enforce the auction tables' unique key constraints on rows loaded in a given order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from gavelmart.functions.nulls import any_of, nulls_last_sort_key
from gavelmart.operators.bid_order import validate_bids_in_order
from gavelmart.operators.bid_rules import BID_KEYS
from gavelmart.operators.keys import mark_first
from gavelmart.operators.skew import lookup
from gavelmart.plans.auctions.integrity import PRIMARY_KEYS
from gavelmart.sources.scratch import materialize


def flag_key_conflicts(
    df: DataFrame, entity: str, order_by: Sequence[str]
) -> DataFrame:
    """Set a rejection `reason` on each row whose key duplicates that of an earlier loaded row.

    Rows load in ascending `order_by` order, nulls last, and must be unique on those columns. Rows
    that already have a reason keep it and are excluded from the check. A key containing a null
    never conflicts.
    """
    if entity == "bid":
        return _flag_bid_conflicts(materialize(df), order_by)
    key = PRIMARY_KEYS[entity]
    if set(order_by) <= set(key):
        return df
    flagged = mark_first(
        df, key, when(isnull("reason"), nulls_last_sort_key(*order_by))
    )
    reason = when(col("kept"), col("reason")).otherwise("dup_key")
    return flagged.withColumn("reason", reason).select(df.columns)


def _flag_bid_conflicts(bids: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Flag bids that violate either of the two unique keys.

    A bid rejected on one key leaves its other key available to a later bid. Load order therefore
    matters, but only among the few bids that share a key with another bid.
    """
    flagged, is_valid = bids, isnull("reason")
    for key_name, columns in BID_KEYS.items():
        key = ["item_id", *columns]
        key_counts = bids.where(is_valid).groupBy(key).agg(count("*").alias(key_name))
        flagged = lookup(flagged, key_counts.where(col(key_name) > 1), key, "left")
    has_conflict = is_valid & any_of(col(key_name).isNotNull() for key_name in BID_KEYS)
    flagged = materialize(
        flagged.select(*bids.columns, has_conflict.alias("_contested"))
    )
    conflicts = flagged.where("_contested").select(bids.columns)
    resolved = validate_bids_in_order(conflicts, order_by, sized_by=conflicts)
    return (
        flagged.where("NOT _contested")
        .select(bids.columns)
        .union(resolved.select(bids.columns))
    )
