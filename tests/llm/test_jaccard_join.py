"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from gavelmart.llm import packed_counts, queries, sql
from gavelmart.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm import texts
from tests.llm.texts import (
    ascii_lower,
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def reference_shingles(text: str | None, width: int) -> set:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_similar_pairs(
    corpus: list[str], similarity: JaccardConfig
) -> list[tuple[int, int]]:
    shingle_sets = [reference_shingles(text, similarity.width) for text in corpus]
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left
        and 100 * len(left & right) >= similarity.min_percent * len(left | right)
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate successive small edits over a small vocabulary, so many pairs are borderline."""
    rng = random.Random(seed)
    vocabulary = generate_text(seed, 60).split()
    corpus = []
    for size in 1, 2, 4, 9, 19, 20, 40, 60, 100, 150:
        variants = [rng.choices(vocabulary, k=size)]
        for _ in range(25):
            words = list(rng.choice(variants[-4:]))
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                inserted = rng.choices(vocabulary, k=rng.randint(0, 1))
                words[pos : pos + rng.randint(0, 1)] = inserted
            variants.append(words)
        corpus += [" ".join(words) for words in variants]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(3, 90), JaccardConfig(), JaccardConfig(1, 60)]
)
def test_groups_match_brute_force(spark, similarity):
    corpus = make_near_duplicate_texts(similarity.width)
    groups = find_connected_components(
        range(len(corpus)), reference_similar_pairs(corpus, similarity)
    )
    expected = [
        (
            n,
            len(reference_shingles(text, similarity.width)),
            min(groups[n]),
            len(groups[n]),
        )
        for n, text in enumerate(corpus)
    ]
    assert_same_rows(
        find_similar_groups(documents(spark, enumerate(corpus)), similarity), expected
    )


def test_groups_match_brute_force_with_limited_fan_out(spark, monkeypatch):
    monkeypatch.setattr(packed_counts, "_MAX_FAN_OUT", 3)
    corpus = [*make_near_duplicate_texts(11), "", None]
    groups = find_connected_components(
        range(len(corpus)), reference_similar_pairs(corpus, JaccardConfig())
    )
    result = find_similar_groups(documents(spark, enumerate(corpus))).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result, [(n, min(groups[n])) for n in range(len(corpus))])


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    corpus = make_near_duplicate_texts(7)
    similarity = JaccardConfig(2, 85)
    edges, membership = find_similar_pairs(
        documents(spark, enumerate(corpus)), similarity
    )
    canonical_ids = [corpus.index(text) for text in corpus]
    expected = {
        tuple(sorted((canonical_ids[a], canonical_ids[b])))
        for a, b in reference_similar_pairs(corpus, similarity)
    }
    assert_same_rows(edges, [pair for pair in expected if pair[0] != pair[1]])
    assert_same_rows(membership, list(enumerate(canonical_ids)))


def test_verifies_pairs_within_an_isolated_prefix_group(spark):
    common = generate_text(1, 30).split()
    rare = [f"rare{n}" for n in range(3)]
    group_members = [
        rare + common[:17],
        rare + common[1:18],
        rare + common[13:],
        rare + common[12:29],
    ]
    fillers = [generate_text(100 + n, 200).split() + common for n in range(20)]
    docs = documents(spark, enumerate(map(" ".join, group_members + fillers)))
    result = find_similar_groups(docs, JaccardConfig(1, 90)).where("component_size > 1")
    assert_same_rows(
        result.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 2)]
    )


def test_query_matches_reference_sql(spark, larger_dir):
    result = queries.jaccard_groups(spark, larger_dir)
    texts.assert_matches_corpus_sql(result, larger_dir, sql.JACCARD_GROUPS)


def test_groups_and_deduplicates_edge_case_rows(spark):
    duplicates = [
        (9100, generate_text(9003) + " more"),
        (9101, "two\n\nWORDS"),
        (9102, ""),
    ]
    docs = texts.with_clashing_columns(
        documents(spark, make_edge_case_rows() + duplicates)
    )
    component_by_text = {generate_text(9003): 9100, "Two words": 9101}
    expected = [
        (doc_id, len(reference_shingles(text, 5)), component_by_text.get(text, doc_id))
        for doc_id, text, *_ in make_edge_case_rows() + duplicates
    ]
    assert_same_rows(find_similar_groups(docs).drop("component_size"), expected)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_deduplicated = {
        row[:2]
        for row in make_edge_case_rows() + duplicates
        if row[1] not in component_by_text
    }
    assert_same_rows(deduplicated.select("doc_id", "text"), expected_deduplicated)
