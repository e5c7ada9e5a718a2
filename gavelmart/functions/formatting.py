"""Format values for auction listings. Values the parsers could not round-trip become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    element_at,
    format_number,
    format_string,
    lit,
    month,
    right,
    when,
    year,
)

from gavelmart.functions.parsing import MONTHS
from gavelmart.functions.times import format_iso_time


def format_dollars(amount: Column) -> Column:
    """Format an amount like `$1,204.75`, or return null if it is negative."""
    return when(amount >= 0, concat(lit("$"), format_number(amount, 2)))


def format_listing_time(timestamp: Column) -> Column:
    """A time such as `Dec-07-01 18:04:59`, cut to seconds; null outside the years 2000 to 2099."""
    date = timestamp.cast("date")
    parts = element_at(lit(MONTHS), month(date)), day(date), year(date) % 100
    formatted = format_string(
        "%s-%02d-%02d %s", *parts, right(format_iso_time(timestamp), lit(8))
    )
    return when(year(date).between(2000, 2099), formatted)
