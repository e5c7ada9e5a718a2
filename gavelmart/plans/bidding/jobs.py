"""Jobs that validate bid attempts and publish the results."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gavelmart.functions.nulls import all_present
from gavelmart.operators.skew import compute_range_boundaries, lookup
from gavelmart.plans.bidding import admission, progress
from gavelmart.plans.bidding.admission import ALL_RULES, Rules, StoredTables
from gavelmart.plans.bidding.clock import final_clock, union_with_ticks
from gavelmart.schemas import AUCTION_BIDS, CLOCK_TICKS
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.scratch import materialize, short_lived_folders
from gavelmart.sources.tables import select_single_row
from gavelmart.sources.warehouse import Change, Warehouse

_AUCTIONS = KeyedTable("auctions", ["item_id"])
_APPLIED_TICKS = "applied_ticks"


def admit_bids(
    attempts: DataFrame,
    ticks: DataFrame | None,
    stored: StoredTables,
    output_dir: str,
    rules: Rules = ALL_RULES,
) -> DataFrame:
    """Publish `accepted_bids` and `refused_attempts`, and return every attempt's verdict."""
    warehouse = Warehouse(attempts.sparkSession, output_dir)
    with warehouse.change() as change:
        evaluated = admission.evaluate_attempts(attempts, ticks, stored, rules)
        change.replace("accepted_bids", evaluated, quarantine="refused_attempts")
    return admission.read_verdicts(warehouse)


def apply_batch(
    database: Warehouse,
    attempts: DataFrame,
    ticks: DataFrame,
    rules: Rules | None = None,
    name: str | None = None,
) -> bool:
    """Validate the next batch of attempts and ticks against a database, and apply it.

    New bids, auction prices and bid counts, the clock and rejected attempts are committed
    atomically with the `seq` high watermark, so replaying all or part of a batch is idempotent.
    Returns whether the batch had any new events. Raises `ValueError` if it has out-of-order
    attempts or ticks, meaning unapplied ones at or below the watermark.

    Uses the rules stored in the database unless `rules` is given. In both cases, `deliveries`
    records the disabled rules under the batch `name`, which is also written to the verdicts.
    """
    attempts, ticks = filter_unapplied_events(database, attempts, ticks)
    if attempts.isEmpty() and ticks.isEmpty():
        return False
    with short_lived_folders(), database.change() as change:
        write_batch(database, change, attempts, ticks, rules, name)
    return True


def filter_unapplied_events(
    database: Warehouse, attempts: DataFrame, ticks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the attempts and ticks above the high watermark. The rest must already be applied."""
    new_attempts = progress.filter_unapplied(
        database, attempts, *admission.VERDICT_TABLES
    )
    return new_attempts, progress.filter_unapplied(database, ticks, _APPLIED_TICKS)


def write_batch(
    database: Warehouse,
    change: Change,
    attempts: DataFrame,
    ticks: DataFrame,
    rules: Rules | None = None,
    name: str | None = None,
) -> None:
    """Stage all writes in `change` for the attempts and ticks from `filter_unapplied_events`."""
    last_seq = progress.record_high_watermark(change, union_with_ticks(attempts, ticks))
    if last_seq is None:
        return
    stored = StoredTables.published(database)
    rules = rules or Rules.published(database)
    batch_name = lit(name or f"up to {last_seq}").alias("delivery")
    disabled_rules = lit(rules.off).cast("array<string>").alias("rules_off")
    change.append(
        "deliveries", select_single_row(database.spark, batch_name, disabled_rules)
    )
    change.append(_APPLIED_TICKS, ticks.select(CLOCK_TICKS.names))
    change.replace(
        "clock", final_clock(ticks, stored.clock_time, rules.forward_only_clock)
    )
    evaluated = admission.evaluate_attempts(attempts, ticks, stored, rules).select(
        "*", batch_name
    )
    change.append("accepted_bids", evaluated, quarantine="refused_attempts")
    accepted = change.written("accepted_bids")
    change.append("auction_bids", accepted.select(AUCTION_BIDS.names), by=["item_id"])
    updates = materialize(admission.standings(accepted))
    _AUCTIONS.revise(
        change, updates, lambda auctions: _update_auction_counters(auctions, updates)
    )


def apply_in_batches(
    database: Warehouse,
    attempts: DataFrame,
    ticks: DataFrame,
    deliveries: int,
    rules: Rules | None = None,
) -> None:
    """Apply a backlog in consecutive `seq` ranges of roughly equal size.

    Each batch is committed separately, so an interrupted run resumes after the last commit.
    """
    seq = col("seq")
    for boundary in compute_range_boundaries(
        attempts, seq, deliveries, attempts.count()
    ):
        in_batch = seq <= math.floor(boundary)
        apply_batch(database, attempts.where(in_batch), ticks.where(in_batch), rules)
        attempts = attempts.where(~in_batch)
        ticks = ticks.where(~in_batch)
    apply_batch(database, attempts, ticks, rules)


def bidding_summary(database: Warehouse) -> DataFrame:
    """Return each auction's price and bid count, plus its accepted and total bid row counts."""
    tables_by_column = {"accepted": "accepted_bids", "bid_rows": "auction_bids"}
    summary = database.read("auctions").select("item_id", "currently", "number_of_bids")
    for column, table in tables_by_column.items():
        bids = database.read(table, if_missing=AUCTION_BIDS)
        bid_counts = bids.groupBy("item_id").agg(count("*").alias(column))
        summary = summary.join(bid_counts, "item_id", "left")
    return summary.fillna(0, list(tables_by_column))


def admit_atomically(
    attempts: DataFrame,
    ticks: DataFrame | None,
    stored: StoredTables,
    output_dir: str,
    rules: Rules = ALL_RULES,
) -> DataFrame:
    """Treat each auction's attempts as one transaction, rolled back if any attempt is rejected.

    Publishes `transactions` with the first rejection of each, plus `committed_bids` and
    `auction_updates` for those that committed. Returns the transactions.
    """
    attempt_stats = (
        attempts.where(all_present("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("attempts"), max_by("amount", "seq").alias("last_amount"))
    )
    is_committed = isnull("reason")
    price = when(is_committed & rules.set_price, col("last_amount")).otherwise(
        col("currently")
    )
    added_count = when(is_committed & rules.count_bids, col("attempts")).otherwise(0)
    transactions = (
        attempt_stats.join(
            admission.find_first_rejections(attempts, ticks, stored, rules),
            "item_id",
            "left",
        )
        .join(stored.auctions, "item_id", "left")
        .select(
            *(
                "item_id",
                "attempts",
                is_committed.alias("committed"),
                "failed_seq",
                "reason",
            ),
            price.alias("currently"),
            (col("number_of_bids") + added_count).cast("int").alias("number_of_bids"),
        )
    )
    warehouse = Warehouse(attempts.sparkSession, output_dir)
    with warehouse.change() as change:
        change.replace("transactions", transactions)
        committed = change.read("transactions").where("committed")
        bids = lookup(attempts, committed, "item_id", "left_semi")
        change.replace("committed_bids", bids.select(AUCTION_BIDS.names))
        change.replace(
            "auction_updates",
            committed.select("item_id", "currently", "number_of_bids"),
        )
    return warehouse.read("transactions")


def apply_bids_to_auctions(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Apply `bids` to auctions without rule validation, and report how many were `added` to each.

    Bids with null fields are skipped. The price is set to the amount of the latest bid by `seq`,
    and the stored bid count is incremented rather than recomputed.
    """
    bid_stats = (
        bids.where(all_present(*AUCTION_BIDS.names))
        .groupBy("item_id")
        .agg(count("*").alias("added"), max_by("amount", "seq").alias("last_amount"))
    )
    added_count = zeroifnull("added")
    updated = auctions.join(bid_stats, "item_id", "left").withColumns(
        {
            "currently": coalesce("last_amount", "currently"),
            "number_of_bids": (col("number_of_bids") + added_count).cast("int"),
            "added": added_count,
        }
    )
    return updated.drop("last_amount")


def _update_auction_counters(auctions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all `auctions`, overwriting the price and bid count of those found in `updates`."""
    columns = ("currently", "number_of_bids")
    new_values = col("_standing")
    update_structs = updates.select("item_id", struct(*columns).alias("_standing"))
    return auctions.join(update_structs, "item_id", "left").withColumns(
        {
            name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
            for name in columns
        }
    )
