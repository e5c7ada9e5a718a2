"""Operations on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from gavelmart.schemas import TIME

_EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime) -> Column:
    """Convert a naive `datetime` to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(sep=" ")).cast(TIME)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast(TIME) + make_dt_interval(hours=hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def to_utc_timestamp(timestamp: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, for functions that only accept instants."""
    return timestamp_seconds((timestamp - time_literal(_EPOCH)).cast("decimal(18,6)"))


def time_bucket_index(timestamp: Column, minutes: int) -> Column:
    """Return the index of the `minutes`-wide bucket containing a timestamp, from the Unix epoch.

    Spark pushes filters on this index down to Parquet, but not filters on a TIMESTAMP_NTZ.
    """
    return floor(unix_seconds(to_utc_timestamp(timestamp)) / (60 * minutes))


def time_bucket_start(bucket_index: Column, minutes: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return time_literal(_EPOCH) + bucket_index * lit(timedelta(minutes=minutes))


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)
