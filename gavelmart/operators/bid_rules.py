"""Bid validation rules that depend on previously accepted bids."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Unique keys for bids within an auction, indexed by the rejection reason for a duplicate.
BID_KEYS = {"dup_time": ["bid_time"], "dup_key": ["amount", "user_id"]}

# Rejection reasons that take precedence over the unique key checks.
PRICE_REASONS = ("closed", "too_low")


@dataclass(frozen=True)
class PriceRules:
    """Rules that read or update an auction's price and bid count. Both unique keys always apply.

    `times_rise` guarantees that offers reaching these rules have non-decreasing bid times.
    """

    min_amount: bool = False
    buy_price_closes: bool = False
    count_bids: bool = False
    set_price: bool = False
    times_rise: bool = False

    @property
    def amounts_rise(self) -> bool:
        """Whether accepted amounts are strictly increasing, assuming a non-negative bid count."""
        return self.min_amount and self.set_price and self.count_bids


def is_closed(price: Column, bid_count: Column) -> Column:
    """Check whether a bid matched the buy price exactly. A higher bid leaves the auction open."""
    return (price == col("buy_price")) & (bid_count != 0)


def is_too_low(price: Column, bid_count: Column) -> Column:
    """Check whether the amount fails to exceed the price. Only the first bid may equal it."""
    amount = col("amount")
    return when(bid_count == 0, amount < price).when(bid_count > 0, amount <= price)
