"""Sequential scan of offers the window rounds left unresolved: the tails of long conflict chains.

Spark partitions and sorts the offers, then a small Arrow function processes them batch by batch,
keeping only the current group's accepted times and keys in memory.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from gavelmart.operators.bid_rules import PriceRules

_OFFER_COLUMNS = ("user_id", "amount", "bid_time", "_price_met", "_count_met")


def walk(
    offers: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    rules: PriceRules,
) -> DataFrame:
    """Validate `offers` sequentially within each group and populate `_won`.

    Assumes that no bid accepted outside `offers` shares a time or key with any of them.
    `_price_met` and `_count_met` hold the price and count that those bids produce at each offer.
    """
    # The window forces Spark to co-locate and sort each group immediately before the scan.
    window = Window.partitionBy(*group_cols).orderBy(*map(asc_nulls_last, order))
    flagged = offers.withColumn("_opens", row_number().over(window) == 1)
    return flagged.mapInArrow(partial(_validate_batches, rules), offers.schema)


class _AuctionState:
    """Accepted-bid state for one auction. Amounts are in cents and times in microseconds."""

    def __init__(self, rules: PriceRules):
        self.rules = rules
        self.times, self.keys = set(), set()
        self.accepted = 0
        self.last_amount = None

    def accepts(self, user_id, amount, bid_time, price, bid_count) -> bool:
        """Record the offer and return True, unless it duplicates a time or key or is too low."""
        if (
            bid_time in self.times
            or (user_id, amount) in self.keys
            or self._is_low(amount, price, bid_count)
        ):
            return False
        if bid_time is not None:
            self.times.add(bid_time)
        if user_id is not None and amount is not None:
            self.keys.add((user_id, amount))
        self.accepted += 1
        self.last_amount = amount
        return True

    def _is_low(self, amount, price, bid_count) -> bool:
        if not self.rules.min_amount or bid_count is None:
            return False
        if self.rules.set_price and self.accepted:
            # The price can only decrease if the count is negative, and in that case no offers were
            # accepted outside this scan.
            use_last_amount = price is None or bid_count < 0
            price = (
                self.last_amount if use_last_amount else max(price, self.last_amount)
            )
        bid_count += self.accepted * self.rules.count_bids
        return (
            price is not None
            and bid_count >= 0
            and (amount <= price if bid_count else amount < price)
        )


def _validate_batches(
    rules: PriceRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = None
    for batch in batches:
        accepted = []
        for is_group_start, *offer in zip(
            *(_to_python_values(batch[name]) for name in ("_opens", *_OFFER_COLUMNS))
        ):
            if is_group_start:
                state = _AuctionState(rules)
            accepted.append(state.accepts(*offer))
        won_index = batch.schema.get_field_index("_won")
        yield batch.set_column(
            won_index, "_won", pa.array(accepted, pa.bool_())
        ).drop_columns("_opens")


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, representing timestamps and decimals as integers."""
    if pa.types.is_decimal(column.type):
        column = column.view(pa.decimal128(column.type.precision, 0)).cast(pa.int64())
    elif pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    return column.to_pylist()
