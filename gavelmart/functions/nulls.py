"""Predicates and sort keys with explicit null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def all_present(*columns: str) -> Column:
    """Check that all of the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def first_matching_name(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct sort key that orders by the columns ascending, with nulls last."""
    key_fields = []
    for name in columns:
        key_fields += [isnull(name).alias(f"no_{name}"), col(name)]
    return struct(*key_fields)
