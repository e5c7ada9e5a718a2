"""Deduplicate passages across the corpus by hashing units of text.

Lines or paragraphs are normalised, hashed and grouped by digest across the whole corpus, and all
but the first occurrence are removed. That alone would miss a passage pasted into the middle of a
line, so all n-grams of `min_words` words are compared too.

To avoid emitting one row per word, each n-gram selects a content-defined minimizer (winnowing:
Schleimer, Wilkerson and Aiken, 2003), and consecutive n-grams with the same minimizer form a single
unit, a minimizer span. Equal n-grams have equal minimizers, so n-grams only need to be hashed
individually where spans share a minimizer but differ in content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from gavelmart.llm import batches
from gavelmart.llm.batches import Words
from gavelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_document_results,
    document_key,
    refresh_char_count,
)
from gavelmart.llm.sieve import bloom_filtered_lookup
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize_with_cleanup, materialize

_DIGEST_COLUMNS = ("high", "low")
_POSITION_COLUMNS = (*DOC_KEY_COLUMNS, "word", "words")
_UNITS_SCHEMA = "array<struct<word: int, words: int, start: int, length: int, high: long, low: long>>"
_BREAKS_BETWEEN = {"line": 1, "paragraph": 2}


@dataclass(frozen=True)
class PassageDedupConfig:
    """Passage deduplication settings. Units are compared by their NFKC-normalised, lowercased words.

    Every duplicate line or paragraph is removed, regardless of length.

    A duplicate passage of at least `min_words` words is removed in full, wherever it falls within a
    line. Its n-grams are hashed in minimizer spans of at most `sure_words` words, a limit that
    affects cost but not the result. If it is None, only whole lines or paragraphs are compared.
    """

    unit: Literal["line", "paragraph"] = "line"
    min_words: int = 40
    sure_words: int | None = 50

    def __post_init__(self):
        if self.unit not in _BREAKS_BETWEEN:
            raise ValueError(f"unit must be one of {', '.join(_BREAKS_BETWEEN)}")
        if self.sure_words is not None and not 2 <= self.min_words <= self.sure_words:
            raise ValueError("min_words must be from 2 to sure_words")


def dedup_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return all rows of `docs` with duplicate passages removed and listed in `removed_spans`.

    Adjacent or overlapping duplicates are merged into one span, with a `start` and an exclusive
    `end` in code points of the original text. Spans of at least `min_words` words also appear in
    `removed_passages`. Text outside the spans is unchanged, including whitespace. The occurrence
    kept is the first one in the lowest-ranked document; a text that repeats itself periodically
    keeps only what precedes its first repeat. Null text stays null. `n_chars` is updated if present.
    """
    spans_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, passages)
    )

    def remove_spans(df: DataFrame, duplicates: Column) -> DataFrame:
        removed_spans = coalesce(duplicates["spans"], array())
        kept_segments = zip_with(
            array_prepend(removed_spans["end"], 0),
            array_append(removed_spans["start"], length("text")),
            lambda start, end: substring("text", start + 1, end - start),
        )
        text = when(duplicates.isNull(), col("text")).otherwise(
            array_join(kept_segments, "")
        )
        removed_passages = coalesce(duplicates["passages"], array())
        return df.withColumns(
            {
                "text": text,
                "removed_spans": removed_spans,
                "removed_passages": removed_passages,
            }
        )

    return refresh_char_count(apply_document_results(docs, spans_df, remove_spans))


def hash_units(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return one row per unit of each document, with its position in the text and its digest."""
    units = batches.map_texts(
        partial(_extract_units, passages), _UNITS_SCHEMA, col("text")
    )
    # If the array were a separate column, Spark would evaluate it twice to filter out empty arrays.
    return docs.select(*document_key(), inline(units))


def _find_duplicate_spans(docs: DataFrame, passages: PassageDedupConfig) -> DataFrame:
    """Return each affected document's sorted `spans` to remove and the long `passages` among them."""
    units = materialize(hash_units(docs, passages))

    # Most units are unique, and counting digests alone is the cheapest way to filter them out.
    repeated_digests = materialize(
        units.groupBy("high").count().where(col("count") > 1).select("high")
    )
    candidates = materialize(bloom_filtered_lookup(units, repeated_digests, ["high"]))
    first_occurrences = materialize(_get_first_occurrences(candidates))
    duplicates = _find_duplicate_units(candidates, first_occurrences)
    if passages.sure_words is not None:
        ngrams = materialize(
            _expand_candidate_ngrams(docs, first_occurrences, passages)
        )
        duplicates = duplicates.unionByName(
            _find_duplicate_units(ngrams, _get_first_occurrences(ngrams))
        )

    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("word")
    next_word = col("word") + col("words")
    max_previous_end = F.max(next_word).over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    bounds = struct("start", "end")
    is_long = expr("next_word - span") >= passages.min_words
    return (
        duplicates.withColumn(
            "opens", coalesce(col("word") > max_previous_end, lit(True))
        )
        .withColumn("span", F.max(when(col("opens"), col("word"))).over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "span")
        .agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("length")).alias("end"),
            F.max(next_word).alias("next_word"),
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(collect_list(bounds)).alias("spans"),
            sort_array(collect_list(when(is_long, bounds))).alias("passages"),
        )
    )


def _get_first_occurrences(units: DataFrame) -> DataFrame:
    """Return the position of the first unit with each digest, in the `keeper` column."""
    return units.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("keeper")
    )


def _find_duplicate_units(units: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    return lookup(units, first_occurrences, _DIGEST_COLUMNS).where(
        struct(*_POSITION_COLUMNS) != col("keeper")
    )


def _expand_candidate_ngrams(
    docs: DataFrame, first_occurrences: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return one unit per n-gram of each retained span that shares its minimizer with another."""
    minimizer_spans = first_occurrences.select("high", "keeper.*").where(
        col("words") >= passages.min_words
    )
    shared_minimizers = materialize(
        minimizer_spans.groupBy("high").count().where(col("count") > 1).select("high")
    )
    candidate_spans = materialize(
        bloom_filtered_lookup(minimizer_spans, shared_minimizers, ["high"])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list(struct("word", "words")).alias("stretches"))
    )

    @arrow_udf(_UNITS_SCHEMA)
    def ngrams_udf(
        batch_iter: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batch_iter:
            for chunk in batches.iter_slices(texts):
                yield _extract_ngrams(passages, chunk, spans[: len(chunk)])
                spans = spans[len(chunk) :]

    candidate_docs = bloom_filtered_lookup(
        docs.select(*document_key(), "text"), candidate_spans, DOC_KEY_COLUMNS
    )
    return candidate_docs.select(
        *DOC_KEY_COLUMNS, inline(ngrams_udf(make_valid_utf8("text"), "stretches"))
    )


def _extract_units(passages: PassageDedupConfig, texts: pa.Array) -> pa.Array:
    """Extract each text's lines or paragraphs and its minimizer spans.

    A span's `high` is taken from the digest of its minimizer.
    """
    layout = _Layout(texts)
    newlines = np.flatnonzero(layout.codes == ord("\n"))
    newline_counts = np.diff(np.searchsorted(newlines, layout.starts), prepend=0)
    is_unit_start = (
        newline_counts >= _BREAKS_BETWEEN[passages.unit]
    ) | batches.run_start_mask(layout.words.owners)
    start_words = np.flatnonzero(is_unit_start)
    sizes = np.diff(start_words, append=len(layout.hashes))
    unit_fields = [start_words, sizes, *layout.digests(start_words, sizes)]
    if passages.sure_words is not None:
        unit_fields = list(
            map(np.append, unit_fields, _compute_minimizer_spans(layout, passages))
        )
    return layout.units(*unit_fields)


def _compute_minimizer_spans(
    layout: "_Layout", passages: PassageDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the start word, size, minimizer digest and span digest of the spans covering all n-grams.

    An n-gram's minimizer is the candidate whose first and last words have the lowest combined hash.
    """
    hashes = layout.hashes
    window_size = min(
        passages.sure_words - passages.min_words + 1, passages.min_words // 2
    )
    minimizer_size = passages.min_words - window_size + 1
    ngram_starts = np.flatnonzero(layout.words.remaining >= passages.min_words)
    candidate_hashes = batches.splitmix64(
        batches.splitmix64(hashes) + np.roll(hashes, 1 - minimizer_size)
    )
    hash_and_index = candidate_hashes >> 32 << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_min = reduce(
        np.minimum, (np.roll(hash_and_index, -step) for step in range(window_size))
    )
    minimizer_starts = window_min[ngram_starts].astype(np.uint32).astype(np.int64)
    boundaries = np.flatnonzero(batches.run_start_mask(minimizer_starts))
    start_words = ngram_starts[boundaries]
    sizes = np.diff(boundaries, append=len(ngram_starts)) + passages.min_words - 1
    minimizer_digests = layout.digests(minimizer_starts[boundaries], minimizer_size)[0]
    return start_words, sizes, minimizer_digests, layout.digests(start_words, sizes)[1]


def _extract_ngrams(
    passages: PassageDedupConfig, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    """Extract each text's n-grams of `min_words` words that lie within one of its `spans`."""
    layout = _Layout(texts)
    span_starts, sizes = (field.to_numpy() for field in spans.flatten().flatten())
    text_offsets = np.repeat(
        layout.words.offsets[:-1], spans.value_lengths().to_numpy()
    )
    ngram_counts = sizes - passages.min_words + 1
    offsets = batches.lengths_to_offsets(ngram_counts)
    start_words = np.repeat(
        text_offsets + span_starts - offsets[:-1], ngram_counts
    ) + np.arange(offsets[-1])
    sizes = np.full(len(start_words), passages.min_words)
    return layout.units(start_words, sizes, *layout.digests(start_words, sizes))


class _Layout:
    """The `words` of a batch of texts, with their `hashes` and `starts`/`ends` offsets in `codes`."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        self.hashes = self.words.hashes(
            lambda words: pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
        )
        self.codes = codes = batches.code_points(texts)
        is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
        )
        self._text_starts = batches.lengths_to_offsets(
            pc.utf8_length(texts).to_numpy() + 1
        )

    def digests(
        self, start_words: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return both digest halves for the spans of `sizes` words beginning at `start_words`."""
        return tuple(
            batches.span_digests(self.hashes, start_words, start_words + sizes).values()
        )

    def units(
        self, start_words: np.ndarray, sizes: np.ndarray, *digest_halves: np.ndarray
    ) -> pa.Array:
        """Build the list of unit structs for each text.

        Each has its first `word` index, number of `words`, `start` and `length` in code points,
        and digest.
        """
        sort_order = np.argsort(start_words, kind="stable")
        start_words = start_words[sort_order]
        sizes = sizes[sort_order]
        text_indices = self.words.owners[start_words]
        units = batches.records(
            word=(start_words - self.words.offsets[text_indices]).astype(np.int32),
            words=sizes.astype(np.int32),
            start=(self.starts[start_words] - self._text_starts[text_indices]).astype(
                np.int32
            ),
            length=(
                self.ends[start_words + sizes - 1] - self.starts[start_words]
            ).astype(np.int32),
            **{
                name: half[sort_order]
                for name, half in zip(_DIGEST_COLUMNS, digest_halves)
            },
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(start_words, self.words.offsets), units
        )
