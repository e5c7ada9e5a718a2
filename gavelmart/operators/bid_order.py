"""Order-dependent bid validation that scales to auctions too large for a single task.

A hot auction is split into consecutive segments, which are validated in parallel from an assumed
initial state: the price, the bid count, and the times and keys already taken by earlier bids. The
actual inherited state is then derived from the results, and segments with a wrong assumption are
reprocessed until convergence. Each pass finalizes at least one more segment, so the result is
identical to a sequential scan. A few passes are usually enough; only an unbroken chain of conflicts
spanning the whole auction requires one pass per segment.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gavelmart.functions.nulls import all_present, null_as_false
from gavelmart.operators import skew
from gavelmart.operators.bid_rounds import validate_bid_groups, union_placed_bids
from gavelmart.operators.bid_rules import PRICE_REASONS, PriceRules
from gavelmart.operators.running import preceding_rows_window
from gavelmart.schemas import AUCTION_BIDS, AUCTIONS, MONEY, TEXT, TIME
from gavelmart.sources.scratch import materialize, materialize_measured
from gavelmart.sources.tables import empty_table

_SEGMENT_KEY = ["item_id", "_segment"]
_CLAIM_KEY = [*_SEGMENT_KEY, "_claim"]
_STORED_SEGMENT = -1
_STORED_STATE_COLUMNS = ["currently", "number_of_bids", "buy_price"]
# Broadcast up to this many initial-state rows (about 20 MB); above that, use a shuffle join.
_MAX_BROADCAST_INITIAL_STATES = 400_000


@dataclass(frozen=True)
class Setting:
    """Validation context for offers (incoming bids): the stored auctions and bids, and the rules.

    `refusal` is the rejection reason, if any, for an offer joined to its auction. It is evaluated
    before the order-dependent checks.
    """

    auctions: DataFrame
    bids: DataFrame
    refusal: Column
    rules: PriceRules

    @classmethod
    def blank(cls, spark: SparkSession) -> "Setting":
        """Return a context with empty tables and no price rules, so only unique keys apply."""
        tables = (empty_table(spark, schema) for schema in (AUCTIONS, AUCTION_BIDS))
        return cls(*tables, col("reason"), PriceRules())


def validate_bids_in_order(
    offers: DataFrame,
    order: Sequence[str],
    sized_by: DataFrame,
    setting: Setting | None = None,
) -> DataFrame:
    """Set `reason` on rejected offers and number each auction's accepted offers in `nth`.

    Offers have the bid columns plus a `reason`, which is non-null if they are already rejected.
    This function assigns closed, too_low, dup_time and dup_key; a key containing a null never
    conflicts. Without a `setting`, only the unique keys are enforced and no offer may be rejected
    yet. The result also includes the auction's stored `currently`, `number_of_bids` and
    `buy_price`.

    `order` lists the columns that sort an auction's offers, nulls last. Segment boundaries are
    computed from `sized_by`, a cheap-to-scan DataFrame with those columns and `item_id` for every
    offer and stored bid.
    """
    setting = setting or Setting.blank(offers.sparkSession)
    stored_bids = setting.bids.select(AUCTION_BIDS.names)
    hot_keys = skew.find_hot_keys(sized_by, "item_id")
    row_count = sized_by.count()
    if hot_keys is None:
        df = union_placed_bids(offers, stored_bids)
        return _run_initial_pass(df, ["item_id"], order, setting, row_count).drop(
            "_undecided"
        )

    # The initial pass is final for regular auctions and provisional for hot ones.
    df = union_placed_bids(
        skew.with_segments(offers, order, sized_by, hot_keys),
        stored_bids.where(~hot_keys.mask).withColumn("_segment", lit(0)),
    )
    segment_setting = replace(
        setting, auctions=skew.replicate_hot_keys(setting.auctions, hot_keys)
    )
    validated = _run_initial_pass(df, _SEGMENT_KEY, order, segment_setting, row_count)
    is_provisional = hot_keys.mask & col("_undecided")
    provisional = materialize(validated.where(is_provisional))
    corrected = _reprocess_until_converged(
        provisional, stored_bids.where(hot_keys.mask), order, setting
    )
    return (
        validated.where(~is_provisional)
        .unionByName(corrected)
        .drop("_segment", "_undecided")
    )


def _run_initial_pass(
    df: DataFrame,
    group_cols: list[str],
    order: Sequence[str],
    setting: Setting,
    row_count: int,
) -> DataFrame:
    """Validate each group starting from its auction's stored state.

    The join and the validation share a single shuffle.
    """
    joined = skew.repartition_by_size(df, group_cols, row_count).join(
        setting.auctions, group_cols, "left"
    )
    prechecked = joined.withColumn("reason", setting.refusal)
    initialized = prechecked.select(
        *df.columns,
        *_STORED_STATE_COLUMNS,
        (isnull("reason") & all_present("item_id")).alias("_undecided"),
        col("currently").alias("_price"),
        col("number_of_bids").alias("_count"),
    )
    return validate_bid_groups(initialized, group_cols, order, setting.rules)


def _reprocess_until_converged(
    provisional: DataFrame,
    stored_bids: DataFrame,
    order: Sequence[str],
    setting: Setting,
) -> DataFrame:
    """Reprocess segments until each one's initial state matches the preceding segments' results."""
    offers = provisional.drop("nth").withColumn("reason", lit(None).cast(TEXT))
    conflicts = materialize(_find_conflicting_claims(provisional, stored_bids))
    validated, results, rules = provisional, [], setting.rules
    inherited, initial_state_count = materialize_measured(
        _compute_inherited_state(validated, conflicts, rules),
        count_if(isnull("_claim")),
    )

    def join_initial_state(df: DataFrame, *columns: str) -> DataFrame:
        initial_states = inherited.where(isnull("_claim")).select(
            *_SEGMENT_KEY, *columns
        )
        can_broadcast = initial_state_count <= _MAX_BROADCAST_INITIAL_STATES
        return df.join(
            broadcast(initial_states) if can_broadcast else initial_states, _SEGMENT_KEY
        )

    stale_ids = _collect_segment_ids(inherited)
    while stale_ids:
        initialized = join_initial_state(offers, "_price", "_count")
        reprocessed = materialize(
            _reprocess_segments(initialized, inherited, stale_ids, order, setting)
        )
        results = [
            (df, valid_ids - stale_ids)
            for df, valid_ids in results
            if valid_ids - stale_ids
        ]
        results.append((reprocessed, stale_ids))
        validated = reduce(
            DataFrame.unionByName,
            (_filter_segments(df, valid_ids) for df, valid_ids in results),
        )
        assumed, inherited = inherited, materialize(
            _compute_inherited_state(validated, conflicts, rules)
        )
        stale_ids = _collect_segment_ids(_find_state_mismatches(assumed, inherited))
    with_offsets = join_initial_state(validated, "_before")
    return with_offsets.withColumn("nth", col("nth") + col("_before")).select(
        provisional.columns
    )


def _collect_segment_ids(df: DataFrame) -> set[int]:
    return {segment_id for (segment_id,) in df.select("_segment").distinct().collect()}


def _filter_segments(df: DataFrame, segment_ids: set[int]) -> DataFrame:
    return df.where(f"_segment IN ({', '.join(map(str, sorted(segment_ids)))})")


def _reprocess_segments(
    offers: DataFrame,
    inherited: DataFrame,
    segment_ids: set[int],
    order: Sequence[str],
    setting: Setting,
) -> DataFrame:
    taken_claims = inherited.where("_taken").select(*_SEGMENT_KEY, "_claim.*")
    df = _filter_segments(union_placed_bids(offers, taken_claims), segment_ids)
    partitioned = df.repartitionById(max(segment_ids) + 1, col("_segment"))
    return validate_bid_groups(partitioned, _SEGMENT_KEY, order, setting.rules)


def _explode_claims(bids: DataFrame) -> DataFrame:
    """Explode each bid into one `_claim` per non-null unique key: time, and (user, amount)."""
    null_user = lit(None).cast(TEXT)
    null_amount = lit(None).cast(MONEY)
    time_claim = struct(
        null_user.alias("user_id"), null_amount.alias("amount"), "bid_time"
    )
    key_claim = struct("user_id", "amount", lit(None).cast(TIME).alias("bid_time"))
    claims = array(
        when(all_present("bid_time"), time_claim),
        when(all_present("user_id", "amount"), key_claim),
    )
    return bids.withColumn("_claim", explode(claims)).where(all_present("_claim"))


def _find_conflicting_claims(offers: DataFrame, stored_bids: DataFrame) -> DataFrame:
    """Return claims shared by multiple segments, or by a segment and a `stored` bid."""
    stored = stored_bids.withColumn("_segment", lit(_STORED_SEGMENT))
    return (
        _explode_claims(offers.select(stored.columns).union(stored))
        .groupBy("item_id", "_claim")
        .agg(F.min("_segment").alias("first"), F.max("_segment").alias("last"))
        .where(col("first") < col("last"))
        .select("item_id", "_claim", (col("first") == _STORED_SEGMENT).alias("stored"))
    )


def _compute_inherited_state(
    validated: DataFrame, conflicts: DataFrame, rules: PriceRules
) -> DataFrame:
    """Return one initial-state row per segment, plus one row for each of its conflicting claims.

    A claim is `_taken` if a bid accepted before the segment holds it, and `_tried` if a bid in the
    segment with that claim passed the price checks.
    """
    passed_price_checks = ~null_as_false(col("reason").isin(*PRICE_REASONS))
    accepted_earlier = F.max(count("nth") > 0).over(
        preceding_rows_window(["item_id", "_claim"], ["_segment"])
    )
    claims = (
        skew.lookup(_explode_claims(validated), conflicts, ["item_id", "_claim"])
        .groupBy(_CLAIM_KEY)
        .agg(
            null_as_false(F.max("stored") | accepted_earlier).alias("_taken"),
            F.max(passed_price_checks).alias("_tried"),
        )
    )
    return _compute_initial_states(validated, rules).unionByName(
        claims, allowMissingColumns=True
    )


def _compute_initial_states(validated: DataFrame, rules: PriceRules) -> DataFrame:
    segment_stats = validated.groupBy(*_SEGMENT_KEY, *_STORED_STATE_COLUMNS).agg(
        count("nth").alias("accepted"), max_by("amount", "nth").alias("last")
    )
    preceding = preceding_rows_window(["item_id"], ["_segment"])
    increment = int(rules.count_bids)
    initial_count = col("number_of_bids") + increment * col("_before")
    final_count = initial_count + increment * col("accepted")

    # Once the preceding segments have converged, the price is their last accepted amount. The
    # amount that closed the auction, or the maximum when amounts increase, is then the same value,
    # but it propagates to all later segments in a single pass.
    last_amount, prices = col("last"), []
    if rules.set_price and rules.buy_price_closes:
        prices.append(
            F.max(
                when(
                    (last_amount == col("buy_price")) & (final_count != 0), last_amount
                )
            )
        )
    if rules.set_price and rules.min_amount:
        prices.append(F.max(when(final_count >= 0, last_amount)))
    if rules.set_price:
        prices.append(last(last_amount, ignorenulls=True))
    return segment_stats.withColumn(
        "_before", zeroifnull(F.sum("accepted").over(preceding))
    ).select(
        *_SEGMENT_KEY,
        "_before",
        coalesce(*(price.over(preceding) for price in prices), "currently").alias(
            "_price"
        ),
        # The rules treat all positive counts the same, so cap at 1 to avoid needless reprocessing.
        when(initial_count > 0, 1).otherwise(initial_count).alias("_count"),
    )


def _find_state_mismatches(assumed: DataFrame, inherited: DataFrame) -> DataFrame:
    """Return inherited state that differs from the assumed state and can affect the result."""
    compare_cols = [*_CLAIM_KEY, "_price", "_count", "_taken"]
    relevant = inherited.where(isnull("_claim") | col("_tried"))
    return relevant.select(compare_cols).subtract(assumed.select(compare_cols))
