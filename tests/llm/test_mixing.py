"""Source targets match a reference, and Pareto sampling meets them at the stated probabilities."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc

from gavelmart.llm import queries
from gavelmart.llm.corpus import document_key
from gavelmart.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    reference_xxhash64,
    read_document_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def reference_targets(sizes: dict, weights: dict, volume: Fraction) -> dict:
    capped = {}
    while True:
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_training_mixture(plan, rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(words_of(row[1]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_targets(sizes, weights, Fraction(3, 2))
    expected = [
        (doc_id, len(words_of(text)), sizes[source], float(targets[source]))
        for doc_id, text, _, source, *_ in rows
    ]
    assert_same_rows(plan.select("doc_id", "size", "source_size", "target"), expected)
    plan_rows = plan.collect()
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in plan_rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        max_size = max(
            size * count
            for (_, size), count in Counter(row[:2] for row in source_rows).items()
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 1e-3
        )


def test_each_source_is_within_half_a_document_of_target(spark, larger_dir):
    plan = queries.source_mix(spark, larger_dir)
    assert_meets_training_mixture(plan, read_document_rows(larger_dir))


def test_mix_is_order_independent_with_edge_case_rows_and_skewed_source(spark):
    rows = [
        (n, generate_text(n, 5 + n), "en", "hot" if n % 3 else f"s{n % 7}")
        for n in range(400)
    ]
    rows += make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    plan = plan_mix(docs, queries.TRAINING_MIXTURE).select(
        "doc_id", "size", "source_size", "target", "source", "copies", "taken"
    )
    assert_meets_training_mixture(plan, rows)
    mixed = mix_sources(
        docs.orderBy(desc("text")).coalesce(1), queries.TRAINING_MIXTURE
    )
    assert mixed.columns == docs.columns
    expected = [
        (row.doc_id, copy + 1) for row in plan.collect() for copy in range(row.copies)
    ]
    assert_same_rows(mixed.select("doc_id", "copy"), expected)


def test_fixed_size_sample_follows_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'all' AS source"
    )
    mixture = MixtureConfig({"all": 1}, volume=1.4, fixed_in="documents")
    plan = plan_mix(docs, mixture, preference=col("doc_id") % 3 / 2)
    assert plan.agg(F.sum("copies"), F.min("copies")).first() == (28_000, 1)
    inclusion_rates = (
        plan.groupBy("inclusion").agg(avg("copies") - 1).orderBy("inclusion")
    )
    planned, observed = np.array(collect_rows(inclusion_rates)).T
    assert planned == pytest.approx([0.28, 0.4, 0.52], abs=1e-3)
    assert observed == pytest.approx(planned, abs=0.02)


@pytest.mark.parametrize("fixed_in", ["words", "documents"])
def test_sample_matches_reference_pareto_sampling_and_excludes_empty_texts(
    spark, fixed_in
):
    rows = [
        (n, generate_text(n, n % 70) if n % 5 else None, "en", "ab"[n % 2])
        for n in range(600)
    ]
    docs = documents(spark, rows)
    hashes = dict(collect_rows(docs.select(document_key(col("source")))))
    word_counts = {doc_id: len(words_of(text)) for doc_id, text, *_ in rows}
    expected = dict.fromkeys(word_counts, 0)
    for source in "ab":
        sizes = {
            row[0]: word_counts[row[0]]
            for row in rows
            if row[3] == source and word_counts[row[0]]
        }
        base_copies, fraction = divmod(
            1.4 * sum(word_counts.values()) / 2 / sum(sizes.values()), 1
        )
        preferences = {doc_id: size / (size + 250) for doc_id, size in sizes.items()}
        mean = sum(sizes[doc_id] * preferences[doc_id] for doc_id in sizes) / sum(
            sizes.values()
        )
        ranks, costs, budget = {}, {}, 0
        for doc_id, size in sizes.items():
            probability = fraction + fraction * (1 - fraction) * (
                preferences[doc_id] - mean
            )
            uniform = (
                (reference_xxhash64((0, 4), (doc_id, 8), (hashes[doc_id], 8)) >> 12)
                + 0.5
            ) / 2**52
            ranks[doc_id] = uniform / (1 - uniform) / (probability / (1 - probability))
            costs[doc_id] = size if fixed_in == "words" else 1
            budget += probability * costs[doc_id]
        for doc_id in sorted(ranks, key=ranks.get):
            expected[doc_id] = int(base_copies) + (costs[doc_id] / 2 < budget)
            budget -= costs[doc_id]
    plan = plan_mix(
        docs, MixtureConfig({"a": 1, "b": 1}, volume=1.4, fixed_in=fixed_in)
    )
    assert dict(collect_rows(plan, "doc_id", "copies")) == expected


def test_excludes_unlisted_sources_and_caps_copies(spark):
    docs = documents(
        spark, [(n, generate_text(n), "en", ("a", None, "c")[n % 3]) for n in range(9)]
    )
    plan = plan_mix(docs, MixtureConfig({"a": 5, None: 1}, volume=10))
    assert set(collect_rows(plan, "source", "copies")) == {
        ("a", 2),
        (None, 2),
        ("c", 0),
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig([1, -1])
