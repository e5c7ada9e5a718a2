"""Batched Levenshtein distance threshold checks for pairs of texts.

Only a diagonal band of the distance matrix is computed, one column at a time, as two bit vectors
(Myers, 1999; Hyyrö, 2003). Each pair's band is packed into a lane of one big integer, so a single
step advances all pairs. A narrow band is tried first, since near-duplicates align close to the
diagonal. Common prefixes and suffixes are skipped, and a pair exits its batch once it is decided.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import as_strided, sliding_window_view

from gavelmart.llm.batches import code_points, lengths_to_offsets, run_start_mask

# Initial number of diagonals beyond the length difference, and its multiplier on each retry.
_FIRST_SLACK, _WIDENING = 160, 8
_BITS_AT_ONCE, _CHARACTERS_AT_ONCE = 2**15, 2**19
# Bit width of the match counters, which are flushed before they overflow.
_COUNTER_BITS = 6
_HISTOGRAM_BITS = 11


def max_edit_distance(length: int | np.ndarray, min_percent: int) -> int | np.ndarray:
    """Return the most edits that still meet `min_percent`, given the longer text's `length`."""
    return length * (100 - min_percent) // 100


class TextBatch:
    """A batch of texts to compare, with pairs specified by two index arrays."""

    def __init__(self, texts: pa.Array):
        codes = code_points(texts)
        self._outside = int(codes.max(initial=0)) + 1
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        # Pad both ends so that windows can extend past the first and last text.
        padding = 2 * int(self.lengths.max(initial=0)) + 64
        self._codes = np.zeros(
            len(codes) + 2 * padding, np.min_scalar_type(self._outside + 1)
        )
        self._codes[padding:-padding] = codes
        self._starts = padding + lengths_to_offsets(self.lengths + 1)

    def are_alike(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Check whether each pair's edit similarity (by the longer length) meets `min_percent`."""
        is_swapped = self.lengths[left] < self.lengths[right]
        longer = np.where(is_swapped, right, left)
        shorter = np.where(is_swapped, left, right)
        max_edits = max_edit_distance(self.lengths[longer], min_percent)
        length_diff = self.lengths[longer] - self.lengths[shorter]
        starts, trimmed_lengths = self._cores(longer, shorter)
        is_similar = length_diff + trimmed_lengths <= max_edits
        slack = _FIRST_SLACK
        pending = np.flatnonzero((length_diff <= max_edits) & ~is_similar)
        while len(pending):
            widths = np.minimum(max_edits, length_diff + slack) + 1
            for batch in _batch_by_length(pending, self.lengths[longer], widths):
                spans = (starts[:, batch], trimmed_lengths[batch], length_diff[batch])
                width = int(widths[batch].max())
                is_similar[batch] = self._within_band(*spans, max_edits[batch], width)
            pending = pending[(~is_similar & (widths <= max_edits))[pending]]
            slack *= _WIDENING
        return is_similar

    def may_be_alike(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Prefilter pairs without false negatives: an edit changes at most six trigram counts."""
        first_offset = self._starts[0]
        num_texts = len(self.lengths)
        codes = self._codes[first_offset : self._starts[-1] + 2].astype(np.uint32)
        multiplier = np.uint32(0x9E3779B1)
        starts = self._starts[:, None] - first_offset
        trigram_hashes = (
            (codes[:-2] * multiplier + codes[1:-1]) * multiplier + codes[2:]
        ) * multiplier
        buckets = np.repeat(np.arange(num_texts) << _HISTOGRAM_BITS, self.lengths + 1)
        buckets |= trigram_hashes >> 32 - _HISTOGRAM_BITS
        # Trigrams that run past the end of their text are counted in an extra, unused row.
        buckets[np.maximum(starts[1:] - [1, 2, 3], starts[:-1])] = (
            num_texts << _HISTOGRAM_BITS
        )
        # Counts may overflow, which is safe because it can only underestimate a difference.
        histograms = np.zeros((num_texts + 1, 2**_HISTOGRAM_BITS), np.int8)
        np.add.at(histograms.ravel(), buckets, np.int8(1))

        l1_distances = np.empty(len(left), np.int64)
        for start in range(0, len(left), 128):
            batch = slice(start, start + 128)
            count_diffs = np.abs(histograms[left[batch]] - histograms[right[batch]])
            l1_distances[batch] = count_diffs.view(np.uint8).sum(1, np.uint32)
        max_lengths = np.maximum(self.lengths[left], self.lengths[right])
        return l1_distances <= 6 * max_edit_distance(max_lengths, min_percent)

    def _cores(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Trim common prefixes and suffixes; return the new offsets and shorter-text lengths."""
        pairs = np.stack([longer, shorter])
        starts = self._starts[pairs]
        reversed_starts = len(self._codes) + 1 - self._starts[pairs + 1]
        prefix_len = _common_prefix_lengths(self._codes, starts, self.lengths[shorter])
        suffix_len = _common_prefix_lengths(
            self._codes[::-1].copy(),
            reversed_starts,
            self.lengths[shorter] - prefix_len,
        )
        return starts + prefix_len, self.lengths[shorter] - prefix_len - suffix_len

    def _within_band(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        length_diff: np.ndarray,
        max_edits: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Check for a distance within `max_edits`, using a band of at least `width` diagonals.

        Each pair is two substrings beginning at `starts`. The second has length `lengths`, and the
        first is `length_diff` longer. The distance is non-decreasing along the diagonal that ends
        in the last cell of the matrix, so it is tracked there until it either exceeds the limit or
        can no longer do so.
        """
        lane_bits = max(width // 8 + 1, 3) * 8
        upper_diags = (lane_bits - 2 - length_diff) // 2
        num_steps = int(lengths.max())
        rows = self._padded(
            starts[0], lengths + length_diff, upper_diags, num_steps + lane_bits
        )
        columns = self._padded(
            starts[1], lengths, np.zeros_like(upper_diags), num_steps
        )

        # The top bit of each lane stays clear to absorb the carry.
        bits = np.arange(lane_bits)
        target_diag = upper_diags + length_diff
        band_mask = _bits_to_int(np.tile(bits < lane_bits - 1, len(length_diff)))
        v_neg = _bits_to_int(bits < upper_diags[:, None])
        target_mask = _bits_to_int(bits == target_diag[:, None])
        v_pos = band_mask ^ v_neg
        edits_left = max_edits - length_diff
        pending = np.arange(len(length_diff))
        for start in range(0, num_steps, 2**_COUNTER_BITS - 1):
            stop = min(start + 2**_COUNTER_BITS - 1, num_steps)
            chunk = np.ascontiguousarray(rows[pending, start : stop + lane_bits - 1])
            strides = chunk.itemsize, chunk.strides[0], chunk.itemsize
            windows = as_strided(
                chunk, (stop - start, len(pending), lane_bits), strides
            )
            is_equal = np.equal(
                windows, columns[pending, start:stop].T[:, :, None], order="C"
            )
            match_counters = 0
            for column in np.packbits(is_equal, bitorder="little").reshape(
                stop - start, -1
            ):
                eq_or_neg = int.from_bytes(column, "little") | v_neg
                d_zero = (((eq_or_neg & v_pos) + v_pos) ^ v_pos | eq_or_neg) & band_mask
                h_pos = v_neg | (d_zero | v_pos) ^ band_mask
                d_shifted = d_zero >> 1 & band_mask
                v_pos = d_zero & v_pos | (d_shifted | h_pos) ^ band_mask
                v_neg = d_shifted & h_pos
                match_counters += d_zero & target_mask
            counter_bytes = np.frombuffer(
                match_counters.to_bytes(len(pending) * lane_bits // 8 + 1, "little"),
                "u1",
            )
            byte, bit = np.divmod(
                np.arange(len(pending)) * lane_bits + target_diag[pending], 8
            )
            counts = (
                counter_bytes[byte + 1].astype(np.int64) << 8 | counter_bytes[byte]
            ) >> bit
            edits_left[pending] -= stop - start - counts % 2**_COUNTER_BITS
            is_active = (edits_left[pending] >= 0) & (
                edits_left[pending] < lengths[pending] - stop
            )
            if not is_active.any():
                break
            if not is_active.all():
                vectors, pending = (band_mask, target_mask, v_pos, v_neg), pending[
                    is_active
                ]
                band_mask, target_mask, v_pos, v_neg = (
                    _select_lanes(vector, lane_bits, is_active) for vector in vectors
                )
        return edits_left >= 0

    def _padded(
        self, starts: np.ndarray, lengths: np.ndarray, left_pad: np.ndarray, size: int
    ) -> np.ndarray:
        """Build a row per substring. Left padding matches nothing; right padding matches itself."""
        rows = sliding_window_view(self._codes, size)[starts - left_pad]
        positions = np.arange(size)
        rows[:, : left_pad.max()][positions[: left_pad.max()] < left_pad[:, None]] = (
            self._outside + 1
        )
        rows[positions >= (left_pad + lengths)[:, None]] = self._outside
        return rows


def _common_prefix_lengths(
    codes: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of `starts`, capped at `max_lengths`."""
    prefix_lengths = np.zeros_like(max_lengths)
    pending = np.flatnonzero(max_lengths)
    window_size = 8
    while len(pending):
        window_size = min(2 * window_size, _CHARACTERS_AT_ONCE // len(pending) + 1)
        left, right = sliding_window_view(codes, window_size)[
            starts[:, pending] + prefix_lengths[pending]
        ]
        mismatches = left != right
        first_mismatch = mismatches.argmax(1)
        is_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        prefix_lengths[pending] += np.where(is_equal, window_size, first_mismatch)
        pending = pending[is_equal & (prefix_lengths[pending] < max_lengths[pending])]
    return np.minimum(prefix_lengths, max_lengths)


def _select_lanes(vector: int, lane_bits: int, keep_mask: np.ndarray) -> int:
    """Repack a bit vector with only the lanes selected by `keep_mask`."""
    lanes = np.frombuffer(
        vector.to_bytes(len(keep_mask) * lane_bits // 8, "little"), np.uint8
    )
    return int.from_bytes(
        lanes.reshape(len(keep_mask), -1)[keep_mask].tobytes(), "little"
    )


def _batch_by_length(
    pairs: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> list[np.ndarray]:
    """Split the pairs into small batches of similar text length."""
    pairs = pairs[np.argsort(lengths[pairs])]
    batches = []
    length_buckets = np.floor(2 * np.log2(lengths[pairs] + 32))
    for bucket in np.split(pairs, np.flatnonzero(run_start_mask(length_buckets))[1:]):
        num_splits = max(
            widths[bucket].sum() // _BITS_AT_ONCE,
            lengths[bucket].sum() // _CHARACTERS_AT_ONCE,
        )
        batches += np.array_split(bucket, min(num_splits + 1, len(bucket)))
    return batches


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")
