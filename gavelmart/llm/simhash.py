"""SimHash signatures of lines, split into blocks that serve as LSH keys for near-duplicate search.

Each signature bit is a majority vote over a line's feature hashes (Charikar, 2002). By the
pigeonhole principle, signatures that differ in fewer bits than they have blocks share at least one
block. If every feature contributed to every block, a few edits would flip bits in all of them.
Each block therefore uses only a few features, sampled consistently across lines. Edits then change
some blocks and leave the others intact, regardless of line length.

There are two feature types, each with its own blocks. Character n-grams are robust to replaced,
inserted or deleted words. Positional characters are robust to substitutions, even evenly spread.

Very short lines have too few features. They allow at most two edits, so they get exact keys
instead: the hashes of all variants obtained by deleting up to that many characters.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gavelmart.llm.batches import (
    code_points,
    lengths_to_offsets,
    splitmix64,
    iter_slices,
)
from gavelmart.llm.edit_distance import max_edit_distance

# Minimum length of a pair's shorter line -> (n-gram width, number of blocks).
# Wide n-grams rarely match by chance. Few survive edits in a short line, so it needs more blocks.
_NGRAM_SCALES = {0: (8, 168), 64: (9, 84), 128: (10, 42)}
_NGRAM_SAMPLES = 3
_PLACE_BLOCKS, _PLACE_VOTERS = 10, 7

ANY_LENGTH = range(2**31)
# Pairs are split into two ranges by their shorter line's length, each with about 40 keys per line.
PARTS = (ANY_LENGTH[:128], ANY_LENGTH[128:])
KEYS_PER_PART = 40

_RING_SLOT_BITS = 7
_EMPTY_SLOT = 2**32 - 1
_SHORT_LINE_LENGTH = 19
_SLICE_BYTES = 2**17


def line_keys(
    lines: pa.Array, min_percent: int, part: range = ANY_LENGTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of line indices and each line's distinct 64-bit keys.

    Lines must be non-empty.
    """
    line_indices, keys = zip(*_keys_by_kind(lines, min_percent, part))
    return np.concatenate(line_indices), np.concatenate(keys)


def _keys_by_kind(lines: pa.Array, min_percent: int, part: range) -> Iterator[tuple]:
    """Yield (line indices, keys) for every key type that applies to a line or its near-duplicates."""
    lengths = _lengths(lines)
    max_edits = max_edit_distance(lengths, min_percent)
    max_exact_length = max(
        n
        for n in range(_SHORT_LINE_LENGTH + 1)
        if max_edit_distance(n, min_percent) <= 2
    )
    if 0 in part and len(selected := np.flatnonzero(lengths <= max_exact_length)):
        keys = np.sort(
            _hash_deletion_variants(lines.take(selected), max_edits[selected, None])
        )
        is_distinct = np.diff(keys, prepend=keys[:, :1] + 1) != 0
        yield np.repeat(selected.astype(np.int32), is_distinct.sum(1)), splitmix64(
            keys[is_distinct]
        )

    needs_signature = lengths * 100 // min_percent > max_exact_length
    for low, high in pairwise([*_NGRAM_SCALES, np.inf]):
        selected = np.flatnonzero(
            needs_signature & (lengths >= low) & (lengths - max_edits < high)
        )
        if low in part and len(selected):
            selected, offset = selected.astype(np.int32), 0
            for chunk in iter_slices(lines.take(selected), _SLICE_BYTES):
                line_indices = selected[offset : offset + len(chunk)]
                offset = offset + len(chunk)
                for blocks in _compute_signatures(
                    chunk, lengths[line_indices], *_NGRAM_SCALES[low]
                ):
                    # An odd multiplier keeps blocks distinct and mixes all bits into the high bits.
                    blocks *= np.uint64(0xBF58476D1CE4E5B9)
                    yield np.tile(line_indices, len(blocks)), blocks.ravel()


def _compute_signatures(
    lines: pa.Array, lengths: np.ndarray, width: int, num_ngram_blocks: int
) -> Iterator[np.ndarray]:
    """Yield the 64-bit n-gram blocks, then the positional blocks, with one column per line.

    Lines wrap around, so characters at either end carry full weight.
    """
    wrap_length = width - 1
    texts = lines.to_numpy(zero_copy_only=False)
    wrapped_lines = [
        f"{line}\n{line[:wrap_length].ljust(wrap_length)}\n" for line in texts
    ]
    codes = np.frombuffer("".join(wrapped_lines).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(lengths + width + 1)

    # Each vote is a sampled feature's hash, spread over all bits by a per-sample multiplier.
    slot_hashes = _sample_ngrams_by_slot(codes, offsets, width).T.astype(
        np.uint64, order="C"
    )
    yield _bitwise_majority(
        [
            slot_hashes[slot] * multiplier
            for slot, multiplier in zip(*_ngram_sampler_params(width, num_ngram_blocks))
        ]
    )

    relative_positions, multipliers = _position_sampler_params(width)
    characters = codes[
        offsets[:-1] + (lengths.astype(float) * relative_positions).astype(np.int64)
    ]
    yield _bitwise_majority((lengths << 21 | characters).view(np.uint64) * multipliers)


@cache
def _ngram_sampler_params(width: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash ring slot and multiplier for each n-gram sample of each block."""
    multipliers = _odd_constants(width, _NGRAM_SAMPLES, blocks)
    return _assign_ring_slots(multipliers), multipliers[:, :, None]


@cache
def _position_sampler_params(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the relative line position and multiplier for each character sample of each block."""
    multipliers = _odd_constants(-width, _PLACE_VOTERS, _PLACE_BLOCKS)
    segments = np.arange(_PLACE_VOTERS)[:, None]
    relative_positions = (
        segments + np.argsort(multipliers) / _PLACE_BLOCKS
    ) / _PLACE_VOTERS
    return relative_positions[:, :, None], multipliers[:, :, None]


def _assign_ring_slots(random_values: np.ndarray) -> np.ndarray:
    """Assign a ring slot to each sample, spacing a block's slots apart to pick different n-grams."""
    num_samples, num_blocks = random_values.shape
    jittered_order = np.argsort(np.arange(num_blocks) // 7 + random_values / 2.0**64)
    slot_offsets = np.arange(num_samples)[:, None] * (
        2**_RING_SLOT_BITS // num_samples + 1
    )
    return (num_samples * jittered_order + slot_offsets) % 2**_RING_SLOT_BITS


def _sample_ngrams_by_slot(
    codes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return each line's next n-gram hash after every slot on the ring, as in consistent hashing."""
    hashes, hashed_width = codes, 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        extended = hashes * np.uint32(pow(0x9E3779B1, hashed_width, 2**32))
        extended[:-step] += hashes[step:]
        hashes = extended
        hashed_width = hashed_width + step
    hashes ^= hashes >> 15
    hashes *= np.uint32(0x85EBCA77)
    hashes[offsets[1:, None] - np.arange(1, width + 1)] = _EMPTY_SLOT

    slots = np.full((len(offsets) - 1, 2**_RING_SLOT_BITS), _EMPTY_SLOT, np.uint32)
    slot_indices = np.repeat(np.arange(len(slots)) << _RING_SLOT_BITS, np.diff(offsets))
    slot_indices += ~hashes >> 32 - _RING_SLOT_BITS
    np.minimum.at(slots.ravel(), slot_indices, hashes)
    np.minimum.accumulate(slots, axis=1, out=slots)
    return np.where(slots == _EMPTY_SLOT, slots[:, -1:], slots)


def _hash_deletion_variants(lines: pa.Array, max_edits: np.ndarray) -> np.ndarray:
    """Hash every variant of each line obtained by deleting up to its `max_edits` characters.

    Two characters are always deleted, but they may be padding, which does not affect the hash.
    """
    size = _SHORT_LINE_LENGTH + 2
    codes = code_points(pc.utf8_rpad(lines, size, "\0")).reshape(len(lines), -1)[
        :, :size
    ]
    first, second = np.triu_indices(size, 1)
    first = np.where(max_edits < 1, size - 2, first)
    second = np.where(max_edits < 2, size - 1, second)
    segments = (0 * first, first), (first + 1, second), (second + 1, 0 * second + size)
    multipliers = _odd_constants(0, 1, size)[0]
    hashes = np.uint64(0)
    for num_deleted, bounds in enumerate(segments):
        prefix_sums = np.pad(
            np.cumsum(codes * np.roll(multipliers, num_deleted), axis=1),
            [(0, 0), (1, 0)],
        )
        start_sum, end_sum = (
            np.take_along_axis(prefix_sums, bound, axis=1) for bound in bounds
        )
        hashes = hashes + (end_sum - start_sum)
    return hashes


def _bitwise_majority(votes: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bits that are set in more than half of the votes."""
    majority = len(votes) // 2 + 1
    count_exceeds = [votes[0].copy()]
    for num_seen, vote in enumerate(votes[1:], start=1):
        max_count = len(count_exceeds) - 1
        if num_seen < majority:
            count_exceeds.append(count_exceeds[-1] & vote)
        # Skip counts that cannot reach a majority with the remaining votes.
        for count in range(max_count, max(majority + num_seen - len(votes), 0) - 1, -1):
            count_exceeds[count] |= count_exceeds[count - 1] & vote if count else vote
    return count_exceeds[-1]


def _lengths(lines: pa.Array) -> np.ndarray:
    return pc.utf8_length(lines).to_numpy().astype(np.int64)


def _odd_constants(seed: int, num_rows: int, num_cols: int) -> np.ndarray:
    counters = (np.arange(1, num_rows * num_cols + 1) + (seed << 32)).view(np.uint64)
    return (splitmix64(counters) | 1).reshape(num_rows, num_cols)
