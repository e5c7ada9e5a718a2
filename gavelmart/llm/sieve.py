"""Bloom filter pre-filtering for large-to-small joins, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from gavelmart.llm.corpus import temp_column_name
from gavelmart.operators.skew import lookup

# Maximum filter size in 64-bit words, regardless of the number of keys inserted.
_BLOOM_FILTER_WORDS = 2**20


def bloom_filtered_lookup(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup` against `table` after pre-filtering `df` with a Bloom filter."""
    return lookup(split_by_bloom_filter(df, table, join_keys)[0], table, join_keys)


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose join key may be in `table` and rows whose key definitely is not.

    Broadcasts a fixed-size Bloom filter. The false positive rate is low up to roughly ten million
    keys and keeps rising beyond that.
    """
    key_hash = xxhash64(*join_keys)
    index_col = temp_column_name()
    bits_col = temp_column_name()
    # shiftleft uses only the low six bits of the shift amount, so no masking is needed.
    bit_positions = (shiftright(key_hash, shift).cast("int") for shift in (40, 50))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = broadcast(
        table.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    might_contain = (word_index == col(index_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
