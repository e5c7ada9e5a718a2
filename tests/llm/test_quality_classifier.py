"""The additive model learns shape functions and interactions, and generalizes to held-out data."""

import math

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, when

from gavelmart.llm import queries
from gavelmart.llm.additive_model import AdditiveModel, BoostingConfig
from gavelmart.llm.corpus import load_labels
from gavelmart.llm.quality_classifier import (
    score_quality,
    extract_text_features,
    train_classifier,
)
from tests.llm import texts
from tests.llm.test_quality_rules import reference_counts
from tests.llm.texts import documents, make_edge_case_rows, generate_text, words_of
from tests.support import assert_same_rows, collect_rows


def held_out_accuracy(label_fn, config: BoostingConfig) -> tuple[float, AdditiveModel]:
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = label_fn(features).astype(float)
    model = AdditiveModel.fit(features[:4000], labels[:4000], config)
    return ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean(), model


def features_by_hand(text: str) -> list[float]:
    words = words_of(text)
    num_lines = max(sum(bool(words_of(line)) for line in text.split("\n")), 1)
    num_words, num_chars, num_symbols, repeated_lines, repeated_words = (
        reference_counts(text)
    )
    predicates = (
        lambda word: len(word) <= 3,
        lambda word: bool(regex.search(r"\p{Lu}{2}", word)),
        lambda word: any(digit in word for digit in "0123456789"),
        lambda word: not any(map(str.isalpha, word)),
        lambda word: word[-1] in ".?!",
    )
    match_counts = (sum(map(predicate, words)) for predicate in predicates)
    totals = num_chars, num_symbols, repeated_words, len(set(words)), *match_counts
    mean_word_length, symbol_ratio, *ratios = (
        total / max(num_words, 1) for total in totals
    )
    return [
        math.log(1 + num_words),
        mean_word_length,
        num_words / num_lines,
        symbol_ratio,
        repeated_lines / num_lines,
        *ratios,
    ]


def reference_tree(rows: list[tuple], depth: int) -> dict[int, float]:
    """Fit a tree to (index, features, residual, hessian) rows; return leaf values by index."""

    def leaf_value(leaf: list[tuple]) -> float:
        return sum(row[2] for row in leaf) / (sum(row[3] for row in leaf) + 1)

    def score(*leaves: list[tuple]) -> float:
        return sum(leaf_value(leaf) * sum(row[2] for row in leaf) for leaf in leaves)

    splits = [
        (
            [row for row in rows if row[1][feature] <= threshold],
            [row for row in rows if row[1][feature] > threshold],
        )
        for feature in range(len(rows[0][1]) if depth else 0)
        for threshold in sorted({row[1][feature] for row in rows})[:-1]
    ]
    best_split = max(splits, key=lambda split: score(*split), default=None)
    if best_split is None or score(*best_split) <= score(rows):
        return dict.fromkeys((row[0] for row in rows), leaf_value(rows))
    return reference_tree(best_split[0], depth - 1) | reference_tree(
        best_split[1], depth - 1
    )


def test_features_and_scores_match_reference(spark, sample_dir):
    rows = texts.read_document_rows(sample_dir) + make_edge_case_rows()
    doc_texts = [text or "" for _, text, *_ in rows]
    features = np.array(list(map(features_by_hand, doc_texts)))
    assert extract_text_features(pa.array(doc_texts)) == pytest.approx(features)

    model = AdditiveModel.fit(features, (features[:, 1] > 5).astype(float))
    expected = []
    for (doc_id, *_), values in zip(rows, features):
        bins = [
            sum(edge < value for edge in edges)
            for value, edges in zip(values, model.edges)
        ]
        term_sum = sum(
            table[tuple(bins[i] for i in term)] for term, table in model.tables.items()
        )
        expected.append((doc_id, 1 / (1 + math.exp(-model.intercept - term_sum))))
    scored = score_quality(documents(spark, rows), model)
    assert_same_rows(scored.select("doc_id", "score"), expected)


def test_model_matches_reference_cyclic_boosting():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 7, (300, 2)).astype(float)
    labels = (features.prod(1) + rng.normal(0, 5, 300) > 9).astype(float)
    log_odds = [math.log((labels.sum() + 1) / (301 - labels.sum()))] * 300
    for term in [[0], [1]] * 3 + [[0, 1]] * 3:
        probabilities = enumerate(1 / (1 + math.exp(-logit)) for logit in log_odds)
        rows = [
            (n, features[n, term], labels[n] - p, p * (1 - p)) for n, p in probabilities
        ]
        for n, step in reference_tree(rows, depth=2).items():
            log_odds[n] += 0.5 * step
    model = AdditiveModel.fit(
        features, labels, BoostingConfig(cycles=3, learning_rate=0.5)
    )
    assert model.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_main_effect_learns_an_interval():
    accuracy, _ = held_out_accuracy(
        lambda features: abs(features[:, 2]) < 0.4, BoostingConfig(pairs=0)
    )
    assert accuracy > 0.95


def test_interaction_requires_pairwise_term():
    def has_same_sign(features):
        return features[:, 1] * features[:, 3] > 0

    assert held_out_accuracy(has_same_sign, BoostingConfig(pairs=0))[0] < 0.6
    accuracy, model = held_out_accuracy(has_same_sign, BoostingConfig(pairs=1))
    assert accuracy > 0.9 and (1, 3) in model.tables


def test_held_out_recall_is_at_least_90_percent_per_class(spark, larger_dir):
    scored = queries.quality_scores(spark, larger_dir).where("held_out")
    pairs = collect_rows(
        scored.join(load_labels(spark, larger_dir), "doc_id"), "predicted", "quality"
    )
    for label in 0, 1:
        assert (
            np.mean(
                [predicted == label for predicted, actual in pairs if actual == label]
            )
            >= 0.9
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path
):
    baseline = queries.quality_scores(spark, sample_dir)
    flipped = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labels = (
        load_labels(spark, sample_dir)
        .join(baseline, "doc_id")
        .withColumn("quality", flipped)
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    reversed_rows = texts.read_document_rows(sample_dir)[::-1]
    text_only_dir = texts.write_documents(tmp_path, (row[:2] for row in reversed_rows))
    assert_same_rows(queries.quality_scores(spark, text_only_dir), baseline)


def test_handles_edge_case_rows_and_labels_with_bounded_training_sample(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n) if n % 2 else "spam " * 80) for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (None, 1),
        (3, None),
        (5, 0),
        (777, 1),
        (9000, 0),
    ]
    docs = texts.with_clashing_columns(documents(spark, rows))
    model = train_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), 40
    )
    assert max(map(len, model.edges)) < 40
    scored = score_quality(docs, model)
    assert scored.columns == docs.columns and scored.count() == len(rows)
    scores = dict(collect_rows(scored, "doc_id", "score"))
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[9000] == scores[9001]
    )
    assert all((scores[n] > 0.5) == n % 2 for n in range(200))


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    model = train_classifier(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert_same_rows(score_quality(docs, model).select("score"), [(0.5,)] * 2)
