"""Word tokenization for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
)


def distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, or an empty array for null text."""
    lowered = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
