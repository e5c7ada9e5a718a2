"""Array literals and binary search over sorted arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    expr,
    get,
    lit,
    log2,
    sequence,
    size,
    when,
)


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal in one JVM call; `F.lit` would make one call per element."""
    return expr(
        f"cast(array({', '.join(f'{value}L' for value in values)}) AS array<bigint>)"
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    highest_bit = log2(size(sorted_array) + 1).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)
