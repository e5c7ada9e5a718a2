"""Shingle sets of distinct texts and their prefixes under a global rarest-first ordering.

The ordering needs the document frequency of the shingle at every word position in the corpus. One
row per shingle would be many times the size of the corpus, so texts are hash-partitioned into
blocks of a few megabytes that exchange their counts as packed rows (see `packed_counts`).
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from gavelmart.llm.batches import (
    Words,
    map_texts,
    lengths_to_offsets,
    run_start_mask,
    splitmix64,
)
from gavelmart.llm.expressions import null_to_empty
from gavelmart.llm.packed_counts import PACKS, Route, commonness

# Number of 64-bit words in a set's `parity` bitmap.
PARITY_WORDS = 8

_BLOCK_BYTES = 2**21


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def shingle_set(text: Column, width: int) -> Column:
    """Return the 64-bit hashes of a text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words forms a single shingle, and a text with no words has none.
    """

    def compute_sets(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(*_shingle_sets(texts, width))

    return map_texts(compute_sets, "array<long>", text)


def compute_rarest_prefixes(
    docs: DataFrame, text_bytes: int, width: int, min_percent: int
) -> DataFrame:
    """Return one row per distinct text in `docs`. `text_bytes` is the approximate total text size.

    Prefixes are long enough that they must overlap for any two sets with a Jaccard similarity of at
    least `min_percent`. Each row has the text digest as `node`, the set's `size`, a `prefix_digest`
    of the prefix and size, and `shared`, the trailing prefix shingles that also occur in other
    texts. `unshared` counts the prefix shingles before those. `parity` is a bitmap in which each
    shingle of the set toggles one bit.
    """
    spark = docs.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(math.ceil(text_bytes / _BLOCK_BYTES), shuffle_partitions)
    text = null_to_empty(col("text"))
    # Duplicate texts hash to the same block, and each task deduplicates them before the shuffle.
    blocks = (
        docs.groupBy(pmod(xxhash64(text), lit(n_blocks)).alias("block"))
        .agg(collect_set(text).alias("texts"))
        .select("block", explode("texts").alias("text"))
        .select("block", text_digest(col("text")), make_valid_utf8("text"))
        .toDF("block", "node", "text")
        .groupBy("block")
    )
    route = Route.among(n_blocks)
    compute_prefixes = partial(_compute_block_prefixes, width, min_percent)
    packed_counts = blocks.applyInArrow(
        lambda block: _count_block_shingles(width, route, block), PACKS
    )
    return blocks.cogroup(route.answers(packed_counts)).applyInArrow(
        lambda block, totals: compute_prefixes(block, totals),
        "node binary, size long, prefix_digest binary, unshared long, shared array<long>,"
        " parity array<long>",
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated values of the texts' sorted shingle sets."""
    words = Words.of(texts)
    hashes = words.hashes(pc.ascii_lower)
    remaining = words.remaining
    shingles = splitmix64(hashes)
    for step in range(1, width):
        shingles = splitmix64(shingles + np.roll(hashes, -step) * (remaining > step))
    shingles = shingles.view(np.int64)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        text_shingles = np.sort(shingles[start:end][: max(end - start - width + 1, 1)])
        sets.append(text_shingles[run_start_mask(text_shingles)])
    return lengths_to_offsets([len(values) for values in sets]), np.concatenate(sets)


def _count_block_shingles(width: int, route: Route, block: pa.Table) -> pa.Table:
    """Count the block's texts containing each shingle. Overestimated totals cannot lose a match."""
    shingles = np.sort(_shingle_sets(block["text"].combine_chunks(), width)[1])
    run_starts = np.flatnonzero(run_start_mask(shingles))
    counts = np.diff(run_starts, append=len(shingles))
    return route.packs(block["block"][0].as_py(), shingles[run_starts], counts)


def _compute_block_prefixes(
    width: int, min_percent: int, block: pa.Table, totals: pa.Table
) -> pa.Table:
    offsets, shingles = _shingle_sets(block["text"].combine_chunks(), width)
    frequencies = commonness(totals, shingles)
    digests = []
    unshared_counts = []
    shared_shingles = []
    for start, end in pairwise(offsets.tolist()):
        size = end - start
        set_frequencies = frequencies[start:end]
        rarest_indices = np.argsort(set_frequencies, kind="stable")[
            : size * (100 - min_percent) // 100 + 1
        ]
        prefix = shingles[start:end][rarest_indices]
        digests.append(xxhash.xxh3_128_digest(prefix, seed=size))
        unshared_counts.append(
            len(prefix) - np.count_nonzero(set_frequencies[rarest_indices])
        )
        shared_shingles.append(prefix[unshared_counts[-1] :])
    shared_offsets = lengths_to_offsets([len(values) for values in shared_shingles])
    return pa.table(
        {
            "node": block["node"],
            "size": np.diff(offsets),
            "prefix_digest": digests,
            "unshared": unshared_counts,
            "shared": pa.ListArray.from_arrays(
                shared_offsets, np.concatenate(shared_shingles)
            ),
            "parity": _compute_parity_bitmaps(offsets, shingles),
        }
    )


def _compute_parity_bitmaps(offsets: np.ndarray, shingles: np.ndarray) -> pa.Array:
    n_sets = len(offsets) - 1
    n_bits = 64 * PARITY_WORDS
    bit_indices = np.repeat(np.arange(n_sets) * n_bits, np.diff(offsets)) + (
        shingles & (n_bits - 1)
    )
    bitmap_words = np.packbits(
        np.bincount(bit_indices, minlength=n_sets * n_bits) & 1
    ).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(n_sets + 1) * PARITY_WORDS, bitmap_words)
