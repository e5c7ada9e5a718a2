"""Sequential validation of bid attempts, where each accepted bid affects later attempts.

Rules that depend only on stored rows are evaluated with joins. Order-dependent rules are
delegated to `validate_bids_in_order`.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from gavelmart.functions.nulls import all_present, null_as_false, first_matching_name
from gavelmart.operators import running
from gavelmart.operators.bid_order import Setting, validate_bids_in_order
from gavelmart.operators.bid_rules import BID_KEYS, PriceRules, is_closed, is_too_low
from gavelmart.operators.keys import mark_first, filter_by_batch_keys
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding import guards
from gavelmart.plans.bidding.clock import (
    CLOCK_START,
    create_clock_table,
    with_clock_match_flag,
)
from gavelmart.schemas import (
    AUCTION_BIDS,
    BID_ATTEMPTS,
    ID,
    INT,
    MONEY,
    TEXT,
    build_struct,
)
from gavelmart.sources.scratch import materialize
from gavelmart.sources.tables import load_tables, select_single_row
from gavelmart.sources.warehouse import Warehouse

VERDICT_TABLES = ("accepted_bids", "refused_attempts")

_STORED = ("auctions", "auction_users", "auction_bids")
_DECISION = build_struct(
    seq=ID, reason=TEXT, price_after=MONEY, bids_after=INT, delivery=TEXT
)
# Maximum number of unknown user IDs to broadcast; larger sets use a shuffle join.
_MAX_BROADCAST_STRANGERS = 1_000_000


@dataclass(frozen=True)
class Rules:
    """Bidding rule flags, all enabled by default. Unique and foreign key checks always apply."""

    forward_only_clock: bool = True
    clock_match: bool = True
    not_before_start: bool = True
    not_after_end: bool = True
    no_self_bid: bool = True
    buy_price_closes: bool = True
    min_amount: bool = True
    count_bids: bool = True
    set_price: bool = True

    @classmethod
    def without(cls, names: Iterable[str]) -> "Rules":
        """Enable all rules except the named ones. Raises `ValueError` for an unknown name."""
        valid_names = {rule.name for rule in fields(cls)}
        names = set(names)
        if names - valid_names:
            raise ValueError(
                f"unknown rules {sorted(names - valid_names)}; choose from {sorted(valid_names)}"
            )
        return cls(**dict.fromkeys(names, False))

    @classmethod
    def published(cls, database: Warehouse) -> "Rules":
        """Load the rules stored in a database, defaulting to all enabled if there are none."""
        if "rules" not in database:
            return cls()
        return cls.without(
            rule
            for rule, is_enabled in database.read("rules").collect()
            if not is_enabled
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the flags in their stored format: one (`rule`, `is_on`) row per rule."""
        map_args = (lit(value) for entry in asdict(self).items() for value in entry)
        return select_single_row(
            spark, explode(create_map(*map_args)).alias("rule", "is_on")
        )

    @property
    def off(self) -> list[str]:
        """The sorted names of the disabled rules."""
        return sorted(
            name for name, is_enabled in asdict(self).items() if not is_enabled
        )

    @property
    def times_rise(self) -> bool:
        """Whether the clock rules guarantee that accepted bid times are non-decreasing."""
        return self.clock_match and self.forward_only_clock

    @property
    def on_price(self) -> PriceRules:
        """The subset of rules that depend on earlier bids."""
        return PriceRules(
            **{rule.name: getattr(self, rule.name) for rule in fields(PriceRules)}
        )


ALL_RULES = Rules()


@dataclass(frozen=True)
class StoredTables:
    """A snapshot of the stored tables and clock time before the attempts are applied."""

    auctions: DataFrame
    users: DataFrame
    bids: DataFrame
    clock_time: datetime = CLOCK_START

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "StoredTables":
        """Load the state from a directory of input tables, with the clock at `CLOCK_START`."""
        return cls(*load_tables(spark, data_dir, *_STORED))

    @classmethod
    def published(cls, database: Warehouse) -> "StoredTables":
        """Load the current state of a database."""
        clock_time = (
            database.read("clock").first()[0] if "clock" in database else CLOCK_START
        )
        return cls(*map(database.read, _STORED), clock_time)

    def copy_to(self, output_dir: str) -> Warehouse:
        """Seed a database with these tables and all rules, unless `output_dir` already has one."""
        spark = self.auctions.sparkSession
        return Warehouse(spark, output_dir).seed(
            **dict(zip(_STORED, (self.auctions, self.users, self.bids))),
            clock=create_clock_table(spark, self.clock_time),
            rules=ALL_RULES.as_table(spark),
        )

    def concerning(self, attempts: DataFrame) -> "StoredTables":
        """Filter the tables to the rows relevant to `attempts`. May return a superset."""
        bids_by_time, bids_by_key = (
            filter_by_batch_keys(self.bids, attempts, "item_id", *key_columns)
            for key_columns in BID_KEYS.values()
        )
        return StoredTables(
            filter_by_batch_keys(self.auctions, attempts, "item_id"),
            filter_by_batch_keys(self.users, attempts, "user_id"),
            (
                self.bids
                if bids_by_time is self.bids
                else bids_by_time.unionByName(bids_by_key)
            ),
            self.clock_time,
        )


def evaluate_attempts(
    attempts: DataFrame,
    ticks: DataFrame | None,
    stored: StoredTables,
    rules: Rules = ALL_RULES,
) -> DataFrame:
    """Return each attempt with its rejection `reason`, or else `price_after` and `bids_after`.

    The reason is the first failed check, in this order: malformed, unknown_item, unknown_user,
    clock_mismatch, before_start, after_end, self_bid, closed, too_low, dup_time, dup_key. Rejected
    attempts don't change state, and a comparison with a stored null never causes a rejection.
    `ticks` may be None only if the `clock_match` rule is disabled.
    """
    attempts = attempts.select(BID_ATTEMPTS.names)
    stored = stored.concerning(attempts)
    auctions = stored.auctions.withColumn("listed", lit(True))
    evaluated = validate_bids_in_order(
        _check_user_and_clock(attempts, ticks, stored, rules),
        order=["seq"],
        sized_by=attempts.unionByName(stored.bids, allowMissingColumns=True),
        setting=Setting(
            auctions, stored.bids, _static_rejection_reason(rules), rules.on_price
        ),
    )
    is_accepted = col("reason").isNull()
    bid_count = col("number_of_bids") + (col("nth") if rules.count_bids else 0)
    return evaluated.select(
        *BID_ATTEMPTS.names,
        "reason",
        when(is_accepted, col("amount" if rules.set_price else "currently")).alias(
            "price_after"
        ),
        when(is_accepted, bid_count).cast("int").alias("bids_after"),
    )


def find_first_rejections(
    attempts: DataFrame,
    ticks: DataFrame | None,
    stored: StoredTables,
    rules: Rules = ALL_RULES,
) -> DataFrame:
    """Return `failed_seq` and `reason` for the first `evaluate_attempts` rejection per `item_id`.

    Every attempt before the first rejection is accepted, so each attempt can be validated as if
    all preceding ones were. That requires only the previous amount, a running count and the first
    occurrence of each key. Attempts after one that fails a static check can't be the first
    rejection, so they are pruned before those values are computed.
    """
    attempts = attempts.select(BID_ATTEMPTS.names).where(all_present("item_id"))
    stored = stored.concerning(attempts)
    aggregates = {
        "last": running.latest(col("amount")),
        "before": running.total(lit(1)),
    }
    checked = _check_user_and_clock(attempts, ticks, stored, rules)
    auctions = stored.auctions.withColumn("listed", lit(True))
    by_auction = lookup(checked, auctions, "item_id", "left").groupBy("item_id")
    cutoffs = by_auction.agg(
        F.min(when(_static_rejection_reason(rules).isNotNull(), col("seq"))).alias(
            "bound"
        )
    )
    pruned = lookup(checked, cutoffs, "item_id", "left").where(
        ~null_as_false(expr("seq > bound"))
    )
    candidates = materialize(pruned.select(checked.columns))
    with_history = running.with_earlier(candidates, "item_id", ["seq"], aggregates)

    price = coalesce("last", "currently") if rules.set_price else col("currently")
    bid_count = col("number_of_bids") + col("before") * int(rules.count_bids)
    price_checks = {
        "closed": is_closed(price, bid_count) & rules.buy_price_closes,
        "too_low": is_too_low(price, bid_count) & rules.min_amount,
    }
    joined = lookup(with_history, auctions, "item_id", "left")
    check_results = [
        joined.withColumn(
            "reason",
            coalesce(
                _static_rejection_reason(rules), first_matching_name(price_checks)
            ),
        )
    ]

    all_bids = candidates.unionByName(
        stored.bids.select(AUCTION_BIDS.names), allowMissingColumns=True
    )
    for reason, key_columns in BID_KEYS.items():
        # Stored bids have a null seq, so they sort first.
        marked = mark_first(all_bids, ["item_id", *key_columns], struct("seq"))
        check_results.append(
            marked.where(~col("kept")).withColumn("reason", lit(reason))
        )
    ranked_rejections = (
        df.select("item_id", "seq", lit(rank).alias("rank"), "reason").dropna()
        for rank, df in enumerate(check_results)
    )
    first_rejection = F.min(struct("seq", "rank", "reason"))
    return (
        reduce(DataFrame.union, ranked_rejections)
        .groupBy("item_id")
        .agg(
            first_rejection["seq"].alias("failed_seq"),
            first_rejection["reason"].alias("reason"),
        )
    )


def standings(accepted: DataFrame) -> DataFrame:
    """Return the final `currently` and `number_of_bids` of each auction with accepted bids."""
    return accepted.groupBy("item_id").agg(
        max_by("price_after", "seq").alias("currently"),
        F.max("bids_after").alias("number_of_bids"),
    )


def read_verdicts(tables: Warehouse, with_delivery: bool = False) -> DataFrame:
    """Return one row per evaluated attempt, with a `verdict` of `accepted` or the rejection reason.

    `with_delivery` adds each attempt's batch name (`delivery`), for databases loaded in batches.
    """
    accepted, rejected = (tables.read(name, _DECISION) for name in VERDICT_TABLES)
    evaluated = accepted.withColumn("reason", lit("accepted")).unionByName(rejected)
    columns = [name for name in _DECISION.names if with_delivery or name != "delivery"]
    return evaluated.select(columns).withColumnRenamed("reason", "verdict")


def _check_user_and_clock(
    attempts: DataFrame, ticks: DataFrame | None, stored: StoredTables, rules: Rules
) -> DataFrame:
    unknown_bidders = _find_unknown_bidders(attempts, stored.users)
    checks = {"unknown_user": isnull("user_id") | col("is_stranger")}
    if rules.clock_match:
        if ticks is None:
            raise ValueError("the rule clock_match needs the clock's ticks")
        attempts = with_clock_match_flag(
            attempts, ticks, stored.clock_time, rules.forward_only_clock
        )
        checks["clock_mismatch"] = ~col("is_punctual")
    joined = lookup(attempts, unknown_bidders, "user_id", "left")
    return joined.select(
        *BID_ATTEMPTS.names, first_matching_name(checks).alias("reason")
    )


def _find_unknown_bidders(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Return unregistered bidders, broadcast when small to avoid shuffling attempts by user."""
    bidders = attempts.select("user_id").distinct()
    unknown_bidders = materialize(bidders.join(users, "user_id", "left_anti"))
    flagged = unknown_bidders.withColumn("is_stranger", lit(True))
    return (
        broadcast(flagged)
        if unknown_bidders.count() <= _MAX_BROADCAST_STRANGERS
        else flagged
    )


def _static_rejection_reason(rules: Rules) -> Column:
    """Return the first order-independent rejection reason for an attempt joined to its auction."""
    input_checks = {
        "malformed": ~all_present(*AUCTION_BIDS.names),
        "unknown_item": isnull("listed"),
    }
    auction_checks = {
        "before_start": guards.before_start() & rules.not_before_start,
        "after_end": guards.after_end() & rules.not_after_end,
        "self_bid": guards.self_bid() & rules.no_self_bid,
    }
    return coalesce(
        first_matching_name(input_checks), "reason", first_matching_name(auction_checks)
    )
