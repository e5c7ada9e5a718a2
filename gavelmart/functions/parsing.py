"""Parse raw text into typed values. Malformed or overflowing values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    find_in_set,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from gavelmart.schemas import MONEY, TIME

# Month abbreviations used in listings, in calendar order.
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_TIME_OF_DAY = r"\d\d:\d\d:[0-5]\d"
_LISTING_TIME = (
    rf"\A\s*((?:{'|'.join(MONTHS)}|\d\d)-\d\d-\d\d {_TIME_OF_DAY})(?: |\s*\z)"
)


def with_pushdown_barrier(expensive_expr: Column) -> Column:
    """Wrap an expensive expression so that Spark doesn't re-evaluate it in each downstream filter.

    Predicate pushdown inlines a projection's expressions into filters, but stops at a generator.
    """
    return explode(array(expensive_expr))


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign; reject spaces, plus signs and decimals."""
    return _cast_if_matches(text, r"-?\d+", data_type)


def parse_amount(text: Column) -> Column:
    """Parse a plain signed number such as `-12.5`, rounding half up to cents."""
    return _cast_if_matches(text, r"-?[\d.]+", MONEY)


def parse_dollars(text: Column) -> Column:
    """Parse a listing price such as `$1,204.75`, rounding half up to cents.

    Only digits and dots are kept, so currency symbols, separators and minus signs are stripped.
    """
    return regexp_replace(text, r"[^0-9.]+", "").try_cast(MONEY)


def parse_iso_time(text: Column) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` timestamp."""
    return _cast_if_matches(text, rf"(?!0000)\d{{4}}-\d\d-\d\d {_TIME_OF_DAY}", TIME)


def parse_listing_time(text: Column) -> Column:
    """A time as shown on a listing, such as `Dec-07-01 18:04:59`, in the years 2000 to 2099.

    The month may be two digits instead. Outer white space and words after the time are ignored.
    """
    timestamp_text = regexp_extract(text, _LISTING_TIME, 1)
    month = substring_index(timestamp_text, "-", 1)
    month_index = find_in_set(month, lit(",".join(MONTHS)))
    iso_text = concat(
        lit("20"),
        substring(timestamp_text, -11, 2),
        lit("-"),
        when(month_index > 0, month_index.cast("string")).otherwise(month),
        substring(timestamp_text, -15, 3),
        substring(timestamp_text, -9, 9),
    )
    return iso_text.try_cast(TIME)
