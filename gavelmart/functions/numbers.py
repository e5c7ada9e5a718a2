"""Monetary arithmetic that is independent of partitioning and of Spark's decimal rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, try_divide, try_mod, when

from gavelmart.schemas import MONEY, MONEY_TOTAL


def safe_ratio(part: Column, total: Column) -> Column:
    """Return `part / total` as a double, or null if `total` is zero.

    Both operands are cast to double first, because dividing high-precision decimals keeps only
    six decimal places.
    """
    return try_divide(part.cast("double"), total.cast("double"))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `100 * part / total` for monetary totals, rounded half away from zero to two places.

    Decimal division already rounds, so this uses whole basis points to avoid double rounding.
    """
    dividend = F.abs(part) * 20000 + F.abs(total)
    divisor = F.abs(total) * 2
    basis_points = try_divide(dividend - try_mod(dividend, divisor), divisor)
    signed_bps = when((part < 0) != (total < 0), -basis_points).otherwise(basis_points)
    return (signed_bps / 100).cast(MONEY_TOTAL)


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals, so the result is independent of row order and ties stay tied."""
    return F.sum(value.cast("decimal(38,18)")).cast("double")


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(number: Column) -> Column:
    """Convert integer cents to a monetary amount; the inverse of `to_cents`."""
    return (number.cast("decimal(20,0)") / 100).cast(MONEY)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the given bounds."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
