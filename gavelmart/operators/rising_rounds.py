"""Window-based `bid_rounds` for the standard rules, where bid times and amounts both increase.

Under these rules, offers with the same timestamp are adjacent in sort order, and the first one to
beat the price is accepted. Each round therefore needs only one window over the group's preceding
offers that have not been eliminated:

- If the best one has the current offer's timestamp, it or an earlier offer with that timestamp is
  accepted instead.
- An offer with no preceding competitor at its timestamp is flagged `_leads`. Whether it is accepted
  or outbid, the price after it is at least its amount. It wins if it beats the best one.

Amounts need not increase when the bid count is null or negative, so those auctions fall back to
the sequential scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gavelmart.functions.nulls import all_present, null_as_false, first_matching_name
from gavelmart.operators.bid_rules import BID_KEYS, PriceRules, is_closed, is_too_low

_NUM_ROUNDS = 3


class WindowedContest:
    """The general bid resolution steps, using one window per round and one for the outcomes."""

    def __init__(
        self, group_cols: Sequence[str], order: Sequence[str], rules: PriceRules
    ):
        self._group = group_cols
        self._may_close = rules.buy_price_closes
        order_by = ", ".join(f"{name} NULLS LAST" for name in order)
        window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY bid_time, _placed DESC, {order_by}"
        self._earlier, self._whole_group = (
            f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
            for frame_end in ("1 PRECEDING", "UNBOUNDED FOLLOWING")
        )

    def after_rounds(self, df: DataFrame) -> DataFrame:
        """Run the rounds and return the offers with `_won` (null if unresolved) and `_closes`."""
        columns = df.columns
        preceding = self._earlier
        key_cols = BID_KEYS["dup_key"]
        is_stored = F.max("_placed").over(Window.partitionBy(*self._group, *key_cols))
        is_invalid = all_present(*key_cols) & is_stored | is_too_low(
            col("_price"), col("_count")
        )
        state = df.withColumn(
            "_out", expr("_placed OR NOT _undecided") | null_as_false(is_invalid)
        )

        # The first round detects timestamp conflicts with stored bids. No offer has `_leads` yet,
        # so there is no price floor.
        time_taken_sql = (
            f"(max(if(_placed, bid_time, NULL)) OVER {preceding} = bid_time) IS TRUE"
        )
        floor_sql = "NULL"
        for _ in range(_NUM_ROUNDS):
            state = self._after_round(state, columns, time_taken_sql, floor_sql)
            time_taken_sql = "_time_taken"
            floor_sql = f"max(if(_leads, amount, NULL)) OVER {preceding}"
        return state.selectExpr(
            *columns,
            "_time_taken",
            "CASE WHEN _out THEN false WHEN _leads AND _beats_all THEN true END AS _won",
            "_leads AND _beats_all AND amount = buy_price AS _closes",
        )

    def after_walk(self, offers: DataFrame) -> DataFrame:
        """Add `_closes`. An offer that raises a negative bid count to zero closes no auction."""
        count_after = expr(f"_count + count_if(_won) OVER {self._earlier} + 1")
        return offers.withColumn(
            "_closes", col("_won") & is_closed(col("amount"), count_after)
        )

    def with_verdicts(self, offers: DataFrame) -> DataFrame:
        """Derive outcomes from the winners, flagging offers in unresolved groups `_unsettled`."""
        with_history = offers.selectExpr(
            "*",
            f"max(_won IS NULL) OVER {self._whole_group} AS _any_open",
            f"count_if(_won) OVER {self._earlier} AS _before",
            f"last(if(_won, amount, NULL), true) OVER {self._earlier} AS _last_amount",
            f"max(if(_won, bid_time, NULL)) OVER {self._earlier} AS _last_time",
            f"max(_closes) OVER {self._earlier} AS _closed",
        )
        price = expr("coalesce(_last_amount, _price)")
        count = expr("_count + _before")
        closed = col("_closed") | is_closed(col("_price"), col("_count"))
        checks = {
            "closed": closed & self._may_close,
            "too_low": is_too_low(price, count),
            "dup_time": expr("_time_taken OR _last_time = bid_time"),
            "dup_key": expr("NOT _won"),
        }
        is_undecided = col("_undecided")
        reason = first_matching_name(checks)
        return with_history.withColumns(
            {
                "_unsettled": expr("_undecided AND _any_open"),
                "_price_met": price,
                "_count_met": count,
                "reason": when(is_undecided, reason).otherwise(col("reason")),
                "nth": when(is_undecided & reason.isNull(), expr("_before + 1")),
            }
        )

    def _after_round(
        self, state: DataFrame, columns: list[str], time_taken_sql: str, floor_sql: str
    ) -> DataFrame:
        best_offer_sql = (
            "min(if(_out, NULL, struct(-amount AS minus_amount, bid_time)))"
        )
        with_history = state.selectExpr(
            *columns,
            "_out",
            f"{time_taken_sql} AS _time_taken",
            f"{floor_sql} AS _floor",
            f"{best_offer_sql} OVER {self._earlier} AS _best",
            f"max(if(_out, NULL, bid_time)) OVER {self._earlier} AS _last_time",
        )
        is_outbid = (
            "(amount <= _floor OR _count >= 0 AND _best.bid_time = bid_time) IS TRUE"
        )
        is_eliminated = f"(_out OR _time_taken OR {is_outbid})"
        is_first_at_time = (
            "(_count >= 0) IS TRUE AND (_last_time = bid_time) IS NOT TRUE"
        )
        return with_history.where("NOT _placed").selectExpr(
            *columns,
            "_time_taken",
            f"NOT {is_eliminated} AND {is_first_at_time} AS _leads",
            "(amount <= -_best.minus_amount) IS NOT TRUE AS _beats_all",
            f"{is_eliminated} AS _out",
        )
