"""High watermark tracking for exactly-once processing of an ordered event feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gavelmart.operators.keys import filter_by_batch_keys
from gavelmart.sources.warehouse import Change, Warehouse

_LAST_SEQ = "last_seq"


def filter_unapplied(
    warehouse: Warehouse, events: DataFrame, *log_tables: str
) -> DataFrame:
    """Return the events whose `seq` is above the high watermark.

    Every other event must be a replay, with its `seq` already in one of `log_tables`. If it
    isn't, the event arrived out of order and `ValueError` is raised.
    """
    if _LAST_SEQ not in warehouse.properties:
        return events
    is_new = col("seq") > int(warehouse.properties[_LAST_SEQ])
    old_seqs = unmatched_seqs = events.where(~is_new).select("seq")
    if not old_seqs.isEmpty():
        for table in log_tables:
            applied = filter_by_batch_keys(
                warehouse.read(table, if_missing=old_seqs.schema), old_seqs, "seq"
            )
            unmatched_seqs = unmatched_seqs.join(applied, "seq", "left_anti")
        if not unmatched_seqs.isEmpty():
            raise ValueError("deliveries must be applied in the order of their seq")
    return events.where(is_new)


def record_high_watermark(change: Change, events: DataFrame) -> int | None:
    """Record and return the maximum `seq` of events from `filter_unapplied`, or None if empty."""
    last_seq = events.agg(F.max("seq")).first()[0]
    if last_seq is not None:
        change.properties[_LAST_SEQ] = str(last_seq)
    return last_seq
