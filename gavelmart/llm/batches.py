"""Vectorized Arrow and NumPy helpers for word- and character-level text processing in tasks."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from gavelmart.llm.expressions import null_to_empty

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
_SLICE_BYTES = 2**19


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    schema: str,
    text: Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to small slices of non-null text, giving one value per text."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, slice_bytes))

    return arrow_udf(map_slices, schema)(make_valid_utf8(null_to_empty(text)))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    # `owners` is each word's text index; `offsets` is each text's start offset, plus the final end.
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_indices,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.owners] - np.arange(len(self.codes))

    def totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum a value over the words of each text, given one value per vocabulary entry."""
        values = vocab_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def hashes(self, normalise: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """Return a 64-bit hash of each normalised word."""
        entries = (
            normalise(self.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[
            self.codes
        ]


def code_points(texts: pa.Array) -> np.ndarray:
    """Concatenate the code points of all texts into one array, with a newline after each text."""
    joined = "\n".join([*texts.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32)


def fold_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, marks and digits, and replace every other character with a space."""
    lookup_table = np.zeros(codes.max() + 1, np.uint32)
    lookup_table[codes] = ord(" ")
    for code in np.flatnonzero(lookup_table).tolist():
        if unicodedata.category(chr(code))[0] in "LMN":
            lookup_table[code] = ord(chr(code).lower()[0])
    return lookup_table.take(codes)


def fold_texts(texts: pa.Array) -> pa.Array:
    """Apply `fold_code_points` to each text, preserving character positions."""
    codes = fold_code_points(code_points(texts))
    codes[lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[1:] - 1] = ord("\n")
    return pa.array(codes[:-1].tobytes().decode("utf-32-le").split("\n"), pa.string())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive span lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def span_digests(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute a 128-bit digest of each span of an array, split into `high` and `low` integers."""
    view = memoryview(values)
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return {"high": high, "low": low}


def records(**fields: Iterable) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, each about `slice_bytes` in size."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(run_start_mask(end_offsets // slice_bytes))[1:]
    for start, stop in pairwise([0, *slice_starts.tolist(), len(texts)]):
        yield texts[start:stop]
