"""Bid validation using a few rounds of window functions, with a sequential scan as the fallback.

An offer (incoming bid) is accepted once no earlier offer still in contention has the same time, the
same key, or an amount it fails to beat. Later offers that conflict with an accepted one are
rejected. This unblocks the offers that depended only on them, which are accepted in the next round.
The algorithm is greedy matching, applied to all offers in parallel.

Each round resolves one more link in a chain of conflicts, and almost all chains are short. Closing
an auction needs no extra round, since it simply rejects all subsequent offers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    first,
    greatest,
    isnull,
    last,
    lit,
    when,
)

from gavelmart.functions.nulls import (
    all_of,
    all_present,
    null_as_false,
    first_matching_name,
)
from gavelmart.operators.bid_rules import BID_KEYS, PriceRules, is_closed, is_too_low
from gavelmart.operators.bid_walk import walk
from gavelmart.operators.rising_rounds import WindowedContest
from gavelmart.sources.scratch import materialize_measured

_ROUNDS = 2
# Flag column per rejection reason: whether a non-rejected offer is known to pass that check.
_SAFE = {reason: f"_no_{reason}" for reason in ("too_low", *BID_KEYS)}
_WORKING = (
    "_placed",
    "_price",
    "_count",
    "_won",
    "_time_taken",
    "_price_met",
    "_count_met",
)


def union_placed_bids(offers: DataFrame, placed_bids: DataFrame) -> DataFrame:
    """Union offers with bids whose times and keys are already taken, for `validate_bid_groups`."""
    return offers.withColumn("_placed", lit(False)).unionByName(
        placed_bids.withColumn("_placed", lit(True)), allowMissingColumns=True
    )


def validate_bid_groups(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], rules: PriceRules
) -> DataFrame:
    """Return the offers, giving each `_undecided` one a `reason` or its acceptance rank `nth`.

    Each group starts from the `_price` and `_count` on its offers. If the input is already
    partitioned by `group_cols`, the rounds need no shuffle. They are computed once, and only groups
    with an unresolved offer are renumbered after the sequential scan.
    """
    is_monotonic = rules.times_rise and rules.amounts_rise
    resolver = (WindowedContest if is_monotonic else _BidConflictResolver)(
        group_cols, order, rules
    )
    output_cols = [*(name for name in rows.columns if name not in _WORKING), "nth"]
    validated = resolver.with_verdicts(
        resolver.after_rounds(rows).where(~col("_placed"))
    )
    working_cols = (when(col("_unsettled"), col(name)).alias(name) for name in _WORKING)
    validated = validated.select(*output_cols, "_unsettled", *working_cols)
    validated, has_unresolved = materialize_measured(validated, bool_or("_unsettled"))
    if not has_unresolved:
        return validated.select(output_cols)
    pending = validated.where("_unsettled")
    is_unresolved = isnull("_won")
    scanned = walk(pending.where(is_unresolved), group_cols, order, rules)
    resolved = resolver.with_verdicts(
        resolver.after_walk(pending.where(~is_unresolved).union(scanned))
    )
    return (
        validated.where(~col("_unsettled"))
        .select(output_cols)
        .union(resolved.select(output_cols))
    )


@dataclass(frozen=True)
class _BidConflictResolver:
    group: Sequence[str]
    order: Sequence[str]
    rules: PriceRules

    def after_rounds(self, rows: DataFrame) -> DataFrame:
        """Run the window rounds, adding `_won` (null if unresolved) and `_time_taken`."""
        rules, is_placed = self.rules, col("_placed")
        is_initially_too_low = null_as_false(is_too_low(col("_price"), col("_count")))
        flagged = rows.withColumns(
            {
                "_out": ~is_placed
                & (~col("_undecided") | is_initially_too_low & rules.min_amount),
                **dict.fromkeys(_SAFE.values(), is_placed),
                _SAFE["too_low"]: is_placed | (not rules.min_amount),
            }
        )
        passes_all_checks = all_of(map(col, _SAFE.values()))
        if rules.amounts_rise:
            flagged = self._compare_rising_keys(flagged)
        for _ in range(_ROUNDS):
            flagged = self._compare_key(flagged, "dup_time")
            if rules.min_amount:
                flagged = self._compare_amounts(flagged)
            if not rules.amounts_rise:
                flagged = self._compare_key(flagged, "dup_key")
        if not rules.amounts_rise:
            # Accept no more offers after this point, as their key duplicates would not be rejected.
            flagged = flagged.withColumn(_SAFE["dup_key"], passes_all_checks)
        return self._compare_key(flagged, "dup_time").select(
            *rows.columns,
            when(col("_out"), False).when(passes_all_checks, True).alias("_won"),
            null_as_false(col("_leader")).alias("_time_taken"),
        )

    def after_walk(self, offers: DataFrame) -> DataFrame:
        """Update `_time_taken` to account for the offers accepted by the sequential scan."""
        is_taken = all_present("bid_time") & F.max("_won").over(
            self._earlier_rivals("dup_time")
        )
        return offers.withColumn(
            "_time_taken", col("_time_taken") | null_as_false(is_taken)
        )

    def with_verdicts(self, rows: DataFrame) -> DataFrame:
        """Derive `reason`, `nth` and the running price and count from the accepted offers.

        `_unsettled` marks results that are provisional because the group has an unresolved offer.
        """
        rules = self.rules
        won = col("_won")
        is_candidate = col("_undecided")
        window = self._in_order()
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        whole_group = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_accepted = null_as_false(won)
        prior_count = count_if(is_accepted).over(preceding)
        last_amount = last(
            when(is_accepted & rules.set_price, col("amount")), ignorenulls=True
        )
        with_state = rows.withColumns(
            {
                "_unsettled": is_candidate & F.max(won.isNull()).over(whole_group),
                "_price_met": coalesce(last_amount.over(preceding), "_price"),
                "_count_met": col("_count") + prior_count * int(rules.count_bids),
                "nth": prior_count + 1,
            }
        )

        price_and_count = (col("_price_met"), col("_count_met"))
        checks = {}
        if rules.buy_price_closes:
            cumulative = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            with_state = with_state.withColumn(
                "_closed", F.max(is_closed(*price_and_count)).over(cumulative)
            )
            checks["closed"] = col("_closed")
        if rules.min_amount:
            checks["too_low"] = is_too_low(*price_and_count)
        reason = first_matching_name(
            {**checks, "dup_time": col("_time_taken"), "dup_key": ~won}
        )
        return with_state.withColumns(
            {
                "reason": when(is_candidate, reason).otherwise(col("reason")),
                "nth": when(is_candidate & reason.isNull(), col("nth")),
            }
        )

    def _compare_key(self, rows: DataFrame, reason: str) -> DataFrame:
        """Check one unique key: its first non-rejected offer wins if it passes all other checks."""
        passes_other_checks = all_of(
            col(_SAFE[other]) for other in _SAFE if other != reason
        )
        first_is_accepted = first(
            when(~col("_out"), passes_other_checks), ignorenulls=True
        )
        can_conflict = all_present(*BID_KEYS[reason]) & ~col("_placed")
        leader = when(
            can_conflict, first_is_accepted.over(self._earlier_rivals(reason))
        )
        is_rejected = col("_out") | null_as_false(col("_leader"))
        with_leader = rows.withColumn("_leader", leader)
        return with_leader.withColumns(
            {_SAFE[reason]: isnull("_leader"), "_out": is_rejected}
        )

    def _compare_rising_keys(self, rows: DataFrame) -> DataFrame:
        """Check the (user, amount) key in one step, since a repeated amount is already too low.

        Only conflicts with placed bids remain. An amount can be accepted twice only if the count is
        null or negative, in which case all duplicates are deferred to the sequential scan.
        """
        key_cols = BID_KEYS["dup_key"]
        is_placed = col("_placed")
        key_window = Window.partitionBy(*self.group, *key_cols)
        is_unique = count_if(~col("_out")).over(key_window) == 1
        return rows.withColumns(
            {
                _SAFE["dup_key"]: is_placed
                | is_unique
                | null_as_false(col("_count") >= 0),
                "_out": col("_out")
                | ~is_placed
                & all_present(*key_cols)
                & F.max(is_placed).over(key_window),
            }
        )

    def _compare_amounts(self, rows: DataFrame) -> DataFrame:
        """Check each amount against upper and lower bounds on the price at that offer.

        The upper bound is the highest earlier amount not yet rejected. The lower bound is the
        highest one that passes both key checks, since it was either accepted or already outbid.
        """
        rules = self.rules
        price = col("_price")
        count = col("_count").cast("bigint")
        preceding = self._in_order().rowsBetween(Window.unboundedPreceding, -1)
        is_candidate = ~col("_out") & ~col("_placed")
        passes_key_checks = is_candidate & all_of(
            col(_SAFE[reason]) for reason in BID_KEYS
        )
        max_amounts = (
            F.max(when(cond, col("amount")))
            for cond in (is_candidate, passes_key_checks)
        )
        upper_bound, lower_bound = (
            max_amount.over(preceding) for max_amount in max_amounts
        )
        with_bounds = rows.withColumns({"_ceiling": upper_bound, "_floor": lower_bound})

        def is_too_low_for(bound_col: str) -> Column:
            effective_price = greatest(price, bound_col) if rules.set_price else price
            increment = when(all_present(bound_col), int(rules.count_bids)).otherwise(0)
            return null_as_false(is_too_low(effective_price, count + increment))

        # The price can decrease while the count is negative, which invalidates both bounds.
        is_bounded = is_candidate & ~null_as_false((count < 0) & rules.count_bids)
        return with_bounds.withColumns(
            {
                _SAFE["too_low"]: col("_placed")
                | is_bounded & ~is_too_low_for("_ceiling"),
                "_out": col("_out") | is_bounded & is_too_low_for("_floor"),
            }
        )

    def _in_order(self) -> WindowSpec:
        """Return a window over each group in processing order.

        If times never decrease, offers with the same time are adjacent, so this window and the
        duplicate-time window can share one sort.
        """
        time_order = ["bid_time", desc("_placed")] if self.rules.times_rise else []
        return Window.partitionBy(*self.group).orderBy(
            *time_order, *map(asc_nulls_last, self.order)
        )

    def _earlier_rivals(self, reason: str) -> WindowSpec:
        key_window = Window.partitionBy(*self.group, *BID_KEYS[reason])
        ordered_window = key_window.orderBy(
            desc("_placed"), *map(asc_nulls_last, self.order)
        )
        return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
