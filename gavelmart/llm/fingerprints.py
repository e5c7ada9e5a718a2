"""Order MinHash: fingerprints whose similarity tracks the edit distance between two texts.

Plain MinHash treats a text as a set, so it ignores both repetition and reordering. Order MinHash
tags each k-mer with its occurrence index, selects the few with the smallest hashes, and hashes them
together in text order (Marçais, DeBlasio, Pandey and Kingsford, 2019).

All computation is per row, so there is no shuffle. Each k-mer is packed into a long, with its hash
in the high bits and its position in the low bits, so that sorting operates on primitives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gavelmart.functions.arrays import count_below, long_array
from gavelmart.llm.corpus import temp_column_name
from gavelmart.llm.expressions import let, matches

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
WORD_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."

_POSITION_MASK = 2**30 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Configuration for a fingerprint with `permutations * bins` entries.

    A k-mer is `k` consecutive matches of the `unit` regex. Each permutation rehashes all k-mers and
    splits the hash range into `bins`; the `tuple_size` smallest k-mers in a bin form one entry.
    `bins=1` is the published algorithm. More bins give more entries for the same amount of work.
    """

    k: int = 2
    tuple_size: int = 2
    permutations: int = 4
    bins: int = 16
    unit: str = WORD_PATTERN

    def __post_init__(self):
        if (
            min(self.k, self.tuple_size, self.permutations) < 1
            or self.bins.bit_count() != 1
        ):
            raise ValueError("sizes must be positive, and bins a power of two")


def with_fingerprint(
    docs: DataFrame,
    config: OrderMinHash = OrderMinHash(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of the full text: an array of ints, with null for each empty bin.

    Rows are fingerprinted independently, and identical texts get identical fingerprints. A text
    with fewer than `k` tokens is a single k-mer, so null, empty and blank texts share a fingerprint.
    """
    # Keep each step in its own projection. Inside a lambda, Spark would sort boxed values.
    tokens_col, kmers_col, indexed_col, *permuted_cols = (
        temp_column_name() for _ in range(3 + config.permutations)
    )
    permutations = {
        col: _permute_kmers(F.col(indexed_col), salt)
        for salt, col in enumerate(permuted_cols)
    }
    return (
        docs.withColumn(tokens_col, matches(F.col(text), config.unit))
        .withColumn(kmers_col, _sorted_kmers(F.col(tokens_col), config.k))
        .withColumn(indexed_col, _hash_with_occurrence_index(F.col(kmers_col)))
        .withColumns(permutations)
        .withColumn(
            name,
            concat(*(_compute_bin_hashes(F.col(col), config) for col in permuted_cols)),
        )
        .drop(tokens_col, kmers_col, indexed_col, *permuted_cols)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries, ignoring those null in both fingerprints."""
    match_flags = zip_with(
        left, right, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return let(
        array_compact(match_flags),
        lambda flags: array_size(array_remove(flags, False)) / array_size(flags),
    )


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as eight hex digits per entry, with dashes for null entries."""
    hex_entries = transform(
        fingerprint, lambda entry: lpad(F.hex(entry.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(hex_entries, "", "-" * 8))


def _sorted_kmers(tokens: Column, k: int) -> Column:
    def build_kmer(start: Column) -> Column:
        return _pack_kmer(
            xxhash64(*(get(tokens, start + offset) for offset in range(k))), start
        )

    starts = sequence(lit(0), greatest(size(tokens) - k, lit(0)))
    return sort_array(transform(starts, build_kmer))


def _hash_with_occurrence_index(kmers: Column) -> Column:
    """Rehash repeated k-mers with their occurrence index. `kmers` must be sorted."""

    def rehash_if_repeated(kmer: Column, index: Column) -> Column:
        is_repeat = _extract_hash(get(kmers, index - 1)) == _extract_hash(kmer)
        occurrence_index = index - count_below(kmers, _extract_hash(kmer))
        rehashed = _pack_kmer(
            xxhash64(_extract_hash(kmer), occurrence_index), _position(kmer)
        )
        return when(is_repeat, rehashed).otherwise(kmer)

    return transform(kmers, rehash_if_repeated)


def _permute_kmers(kmers: Column, salt: int) -> Column:
    def rehash(kmer: Column) -> Column:
        return _pack_kmer(xxhash64(_pack_kmer(kmer, lit(salt))), _position(kmer))

    return sort_array(transform(kmers, rehash))


def _compute_bin_hashes(sorted_kmers: Column, config: OrderMinHash) -> Column:
    """Hash the smallest k-mers of each bin in text order."""
    bin_width = 2**64 // config.bins
    lower_bounds = range(-(2**63), 2**63, bin_width)

    def take_tuple(start: Column) -> Column:
        return array(
            *(get(sorted_kmers, start + offset) for offset in range(config.tuple_size))
        )

    def hash_bin(low: Column, high: Column) -> Column:
        min_kmers = F.filter(
            let(count_below(sorted_kmers, low), take_tuple), lambda kmer: kmer <= high
        )
        return let(min_kmers, _hash_in_text_order)

    return zip_with(
        long_array(lower_bounds),
        long_array(low + bin_width - 1 for low in lower_bounds),
        hash_bin,
    )


def _hash_in_text_order(kmers: Column) -> Column:
    unpacked = transform(
        kmers,
        lambda kmer: struct(
            _position(kmer).alias("at"), _extract_hash(kmer).alias("hash")
        ),
    )
    return when(size(kmers) > 0, F.hash(sort_array(unpacked)["hash"]))


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return _extract_hash(hash_value).bitwiseOR(position)


def _extract_hash(kmer: Column) -> Column:
    return kmer.bitwiseAND(~_POSITION_MASK)


def _position(kmer: Column) -> Column:
    return kmer.bitwiseAND(_POSITION_MASK)
