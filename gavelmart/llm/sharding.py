"""Reproducible shuffling of the corpus into shards using a keyed permutation of row numbers.

A Feistel network permutes the integers below a power of two. Reapplying it to any out-of-range
result ("cycle walking") restricts the permutation to valid row numbers (Black and Rogaway, 2002).
A row's position depends only on its row number, the row count and the seed, so reshuffling for a
new epoch does not require another sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from gavelmart.llm.corpus import document_key, temp_column_name
from gavelmart.llm.numbering import with_row_numbers

_ROUNDS = 8
# Row numbers cover over half of the network's domain, so a longer walk has probability below 2**-100.
_MAX_CYCLE_WALK_STEPS = 100


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 0,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add each row's `shard`, its `slot` within the shard, and the `row_number` both derive from.

    Shard sizes differ by at most one row, and slots are consecutive from 0. Rows are numbered by
    `order`, which defaults to the document key. Every row gets a unique slot, including duplicates
    and rows with nulls. Rows that tie on `order` may swap slots between runs.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    row_number_col = temp_column_name()
    position_col = temp_column_name()
    numbered_docs, row_count = with_row_numbers(
        docs, order or document_key(), row_number_col
    )
    return (
        numbered_docs.withColumn(
            position_col, shuffled_position(col(row_number_col), row_count, seed)
        )
        .withColumns(
            {
                "shard": (col(position_col) % shards).cast("int"),
                "slot": expr(f"{position_col} DIV {shards}"),
                "row_number": col(row_number_col),
            }
        )
        .drop(row_number_col, position_col)
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write a new Parquet table partitioned by shard.

    Reading a partition's files in name order yields its rows in slot order. A large shard is
    written by multiple tasks.
    """
    sharded_docs = assign_shards(docs, shards, seed).repartitionByRange("shard", "slot")
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def shuffled_position(row_number: Column, row_count: int, seed: int = 0) -> Column:
    """Map a row number to its position in the seeded permutation of 0 to `row_count` - 1."""
    bits = max((row_count - 1).bit_length(), 2)
    low_bits, high_bits = bits // 2, bits - bits // 2

    def apply_round(value: Column, round_number: Column) -> Column:
        high = shiftright(value, low_bits)
        low = value.bitwiseAND(2**low_bits - 1)
        mask = xxhash64(lit(seed).cast("long"), round_number, low).bitwiseAND(
            2**high_bits - 1
        )
        return shiftleft(low, high_bits).bitwiseOR(high.bitwiseXOR(mask))

    def apply_feistel(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_ROUNDS)), value, apply_round)

    return aggregate(
        sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
        apply_feistel(row_number.cast("long")),
        lambda value, _step: when(value < row_count, value).otherwise(
            apply_feistel(value)
        ),
        lambda value: when(value < row_count, value).otherwise(
            raise_error("not a row number")
        ),
    )
