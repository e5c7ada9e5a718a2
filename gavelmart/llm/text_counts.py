"""Exact per-text word, symbol and repetition counts used for quality filtering."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gavelmart.llm.batches import Words, map_texts, records

SYMBOL_PATTERN = "[#*$%&|<>]"

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long,"
    " n_repeat_words long"
)


def text_counts(text: Column) -> Column:
    """Return a struct of counts for `text`. All counts are 0 for null text.

    - `n_words`, `word_chars`: number of words and total code points in them
    - `n_symbols`: characters matching `SYMBOL_PATTERN`
    - `n_lines`, `n_dup_lines`: non-blank lines, and how many of them duplicate an earlier line
    - `n_repeat_words`: words covered by a word trigram that occurs more than once
    """
    return map_texts(
        lambda texts: records(**compute_text_counts(texts, Words.of(texts))),
        _SCHEMA,
        text,
    )


def compute_text_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the `text_counts` fields for a batch of texts and their words."""
    line_counts, distinct_line_counts = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_keys = np.unique(
        _factorize(lines.flatten().filter(has_word)) * len(texts) + text_indices
    )
    return (
        np.bincount(text_indices, minlength=len(texts)),
        np.bincount(distinct_keys % len(texts), minlength=len(texts)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    num_texts = len(words.counts)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.remaining >= 3)
    first, second, third = (words.codes[starts + offset] for offset in range(3))
    bigram_ids = _factorize(pa.array(first * vocab_size + second))
    trigram_ids = _factorize(
        pa.array((bigram_ids * vocab_size + third) * num_texts + words.owners[starts])
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=num_texts)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode `values` as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
