"""The retail calendar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast


def with_holiday_flag(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `isholiday` by joining on `weekdate`; it is null where the calendar has no value.

    The calendar has one row per week regardless of the number of stores, so it is broadcast.
    """
    return rows.join(broadcast(holidays), "weekdate", "left")
