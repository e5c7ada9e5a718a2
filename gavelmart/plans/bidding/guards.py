"""Bidding rule predicates for a bid joined to its auction. A null required input yields null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gavelmart.functions.nulls import any_of, null_as_false
from gavelmart.operators.bid_rules import is_closed, is_too_low


def before_start() -> Column:
    """Check whether the bid is before the auction starts. The exact start time is allowed."""
    return col("bid_time") < col("started")


def after_end() -> Column:
    """Check whether the bid is after the auction ends. The exact end time is allowed."""
    return col("bid_time") > col("ends")


def self_bid() -> Column:
    """Check whether the bidder is the seller."""
    return col("user_id") == col("seller_id")


def closed() -> Column:
    """Check whether the auction is closed, based on its stored price and bid count."""
    return is_closed(col("currently"), col("number_of_bids"))


def too_low() -> Column:
    """Check whether the amount is too low, based on the auction's stored price and bid count."""
    return is_too_low(col("currently"), col("number_of_bids"))


def flag_violations(
    df: DataFrame, columns: Sequence[str], checks: dict[str, Column]
) -> DataFrame:
    """Return rows where any predicate is true, with `columns` and a non-null flag per check."""
    flags = (null_as_false(predicate).alias(name) for name, predicate in checks.items())
    return df.select(*columns, *flags).where(any_of(col(name) for name in checks))
