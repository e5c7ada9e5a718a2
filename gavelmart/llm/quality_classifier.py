"""Document quality scoring with an additive model trained on labelled documents.

The features are ratios and lengths that apply to any whitespace-delimited language. The model has
one directly interpretable lookup table per feature, which can be used to explain a score.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, xxhash64

from gavelmart.llm.additive_model import AdditiveModel, BoostingConfig
from gavelmart.llm.batches import Words, map_texts, lengths_to_offsets, run_start_mask
from gavelmart.llm.corpus import DOC_KEY_COLUMNS, document_key
from gavelmart.llm.text_counts import compute_text_counts
from gavelmart.sources.scratch import (
    materialize,
    materialize_measured,
    short_lived_folders,
)

# Each of these features is the fraction of a text's words that match its pattern.
_WORD_PATTERNS = {
    "short_words": r"^.{1,3}$",
    "upper_case_words": r"\p{Lu}\p{Lu}",
    "words_with_digits": r"[0-9]",
    "words_without_letters": r"^\PL+$",
    "sentence_ends": r"[.?!]$",
}
FEATURES = (
    "log_words",
    "word_length",
    "words_per_line",
    "symbols_per_word",
    "repeated_lines",
    "repeated_words",
    "distinct_words",
    *_WORD_PATTERNS,
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict each `doc_id`'s binary `quality` in `labels` from its text alone.

    Trains on at most `max_rows` labelled documents, sampled deterministically by a hash of their
    id. Only their features are collected to the driver. Labels with a null or no matching document
    are ignored, and multiple labels for an id are averaged. With no usable labels, the model scores
    everything 0.5.
    """
    sample_hash = xxhash64("doc_id")
    valid_labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with short_lived_folders():
        valid_labels, label_count = materialize_measured(valid_labels, count("*"))
        # Downsample first so the task that takes the lowest hashes stays small at any label count.
        downsampled = valid_labels.where(
            sample_hash / 2.0**64 + 0.5 <= (2 * max_rows + 100) / max(label_count, 1)
        )
        sampled_labels = materialize(downsampled.orderBy(sample_hash).limit(max_rows))
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                *("doc_id", *document_key(), "label"),
                map_texts(_extract_feature_lists, "array<double>", col("text")).alias(
                    "features"
                ),
            )
            .distinct()
            .orderBy(sample_hash, *DOC_KEY_COLUMNS)
            .limit(max_rows)
            .toArrow()
        )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(features, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a `score` column with the probability of label 1. Null text is scored as empty text."""

    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return docs.withColumn("score", map_texts(predict_scores, "double", col("text")))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. A text with no words gets all zeros."""
    words = Words.of(texts)
    counts = compute_text_counts(texts, words)
    n_words = np.maximum(counts["n_words"], 1)
    n_lines = np.maximum(counts["n_lines"], 1)
    word_text_pairs = np.sort(words.codes * len(texts) + words.owners)
    n_distinct = np.bincount(
        word_text_pairs[run_start_mask(word_text_pairs)] % len(texts),
        minlength=len(texts),
    )
    features = {
        "log_words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "repeated_lines": counts["n_dup_lines"] / n_lines,
        "repeated_words": counts["n_repeat_words"] / n_words,
        "distinct_words": n_distinct / n_words,
    }
    for name, pattern in _WORD_PATTERNS.items():
        features[name] = (
            words.totals(pc.match_substring_regex(words.vocabulary, pattern)) / n_words
        )
    return np.column_stack([features[name] for name in FEATURES])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(np.full(len(texts), len(FEATURES)))
    return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())
