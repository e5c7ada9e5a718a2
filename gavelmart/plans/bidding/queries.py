"""Entry points that run the bidding jobs on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    create_map,
    lit,
    sort_array,
    transform,
)

from gavelmart.plans.bidding import attempts as incoming
from gavelmart.plans.bidding import clock, jobs, oversight, rule_changes
from gavelmart.plans.bidding.admission import Rules, StoredTables, evaluate_attempts
from gavelmart.plans.bidding.rule_changes import RuleChange
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_table, load_tables
from gavelmart.sources.warehouse import Warehouse

PLANNED_RULE_CHANGES = (
    RuleChange(date(2001, 12, 21), drop=["no_self_bid", "count_bids"]),
    RuleChange(date(2001, 12, 23), drop=["forward_only_clock"], add=["count_bids"]),
    RuleChange(date(2001, 12, 24), add=["forward_only_clock"]),
)
# Display names for the rules in the rule change report.
RULE_LABELS = {
    "no_self_bid": "self_bid",
    "count_bids": "count_update",
    "forward_only_clock": "forward_clock",
}


def admit_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each bid attempt with all rules enabled."""
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    output_dir = create_scratch_folder(spark, "admission")
    return jobs.admit_bids(
        attempts, ticks, StoredTables.load(spark, data_dir), output_dir
    )


def admit_bids_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts of a replay with the clock, minimum-amount and self-bid rules disabled."""
    attempts = load_table(spark, data_dir, "bid_attempts")
    rules = Rules.without(["clock_match", "min_amount", "no_self_bid"])
    output_dir = create_scratch_folder(spark, "admission")
    return jobs.admit_bids(
        attempts, None, StoredTables.load(spark, data_dir), output_dir, rules
    )


def admit_bids_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each auction's bid attempts as one atomic transaction."""
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    output_dir = create_scratch_folder(spark, "transactions")
    return jobs.admit_atomically(
        attempts, ticks, StoredTables.load(spark, data_dir), output_dir
    )


def apply_admitted_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bid attempts in batches to a copy of the database and summarize each auction."""
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    database = StoredTables.load(spark, data_dir).copy_to(
        create_scratch_folder(spark, "database")
    )
    jobs.apply_in_batches(database, attempts, ticks, deliveries=2)
    return jobs.bidding_summary(database)


def apply_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily batches and planned rule changes to a database copy and return the verdicts."""
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    database = StoredTables.load(spark, data_dir).copy_to(
        create_scratch_folder(spark, "database")
    )
    rule_changes.apply_daily_batches(database, attempts, ticks, PLANNED_RULE_CHANGES)
    label_map = create_map(
        *(lit(name) for pair in RULE_LABELS.items() for name in pair)
    )
    disabled_labels = transform(
        "rules_off", lambda rule: coalesce(label_map[rule], rule)
    )
    return rule_changes.verdicts_with_rules(database).select(
        "seq",
        col("delivery").cast("date"),
        array_join(sort_array(disabled_labels), ",").alias("rules_off"),
        *("verdict", "price_after", "bids_after"),
    )


def daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily breakdown of bid attempts by verdict."""
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    return oversight.daily_verdicts(
        evaluate_attempts(attempts, ticks, StoredTables.load(spark, data_dir))
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts that would change without the forward-only clock and buy-price rules."""
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    stored_tables = StoredTables.load(spark, data_dir)
    proposed_rules = Rules.without(["forward_only_clock", "buy_price_closes"])
    return oversight.rule_change_impact(attempts, ticks, stored_tables, proposed_rules)


def update_price_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the auctions with all complete attempts applied, and return prices and bid counts."""
    updated = jobs.apply_bids_to_auctions(
        *load_tables(spark, data_dir, "auctions", "bid_attempts")
    )
    published = Warehouse(spark, create_scratch_folder(spark, "auctions")).publish(
        "auctions", updated
    )
    return published.select("item_id", "currently", "number_of_bids", "added")


def advance_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final clock state and return the result of each tick."""
    ticks = load_table(spark, data_dir, "clock_ticks")
    Warehouse(spark, create_scratch_folder(spark, "clock")).publish(
        "clock", clock.final_clock(ticks)
    )
    return clock.advance_clock(ticks)


def rule_clock_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid attempts whose timestamp differs from the clock time on arrival."""
    return clock.find_clock_mismatches(
        *load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    )


def screen_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bid attempt independently and flag every check it fails."""
    return incoming.screen_attempts(
        *load_tables(spark, data_dir, "bid_attempts", "auctions")
    )


def attempts_with_auction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich bid attempts with the seller, auction period, and bidder and seller ratings."""
    tables = load_tables(spark, data_dir, "bid_attempts", "auctions", "auction_users")
    return incoming.attempts_with_auction_details(*tables)


def new_bidder_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts from users with no stored bid on the auction, using `NOT IN` null semantics."""
    tables = load_tables(spark, data_dir, "bid_attempts", "auction_bids")
    return incoming.new_bidder_attempts(*tables)


def bid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's attempts in order, with the amount change and previous highest bid."""
    return incoming.bid_history(load_table(spark, data_dir, "bid_attempts"))
