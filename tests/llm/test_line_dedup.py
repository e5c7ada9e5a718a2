"""Line deduplication matches an all-pairs comparison; blocking keys tolerate the allowed edits."""

import random
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, spark_partition_id

from gavelmart.llm import line_tiles, queries
from gavelmart.llm.corpus import load_documents
from gavelmart.llm.edit_distance import TextBatch
from gavelmart.llm.line_dedup import LineDedupConfig, dedup_lines
from gavelmart.llm.line_forms import normalize_lines
from gavelmart.llm.shared_keys import shared_buckets
from gavelmart.llm.simhash import line_keys
from gavelmart.session import temporary_settings
from tests.llm import texts as corpus
from tests.llm.texts import (
    find_connected_components,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


def bit_parallel_edit_distance(left: str, right: str) -> int:
    """Compute `reference_edit_distance`, encoding each DP table column as two bit vectors."""
    match_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        match_masks[char] = match_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        match_or_neg = match_masks.get(char, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ full_mask) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def form_by_hand(line: str) -> str:
    chars = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in line
    )
    return " ".join("".join(chars).split())


def are_alike(pairs: list[tuple[str, str]], percent: int) -> list[bool]:
    """Return whether each pair is similar, asserting that the prefilter has no false negatives."""
    batch = TextBatch(pa.array([text for pair in pairs for text in pair]))
    left_indices, right_indices = np.arange(2 * len(pairs)).reshape(-1, 2).T
    is_similar = batch.are_alike(left_indices, right_indices, percent)
    assert batch.may_be_alike(left_indices, right_indices, percent)[is_similar].all()
    return is_similar.tolist()


def compute_blocking_keys(lines: list[str]) -> list[set[int]]:
    keys = [set() for _ in lines]
    for line_index, key in zip(
        *(array.tolist() for array in line_keys(pa.array(lines), 85))
    ):
        keys[line_index].add(key)
    return keys


def share_a_key(forms: list[str]) -> list[tuple[str, str]]:
    """Return the pairs of lines that share a blocking key."""
    buckets = defaultdict(list)
    for form, keys in zip(forms, compute_blocking_keys(forms)):
        for key in keys:
            buckets[key].append(form)
    return list(
        {pair for bucket in buckets.values() for pair in combinations(bucket, 2)}
    )


def all_pairs(forms: list[str]) -> list[tuple[str, str]]:
    return list(combinations(forms, 2))


def reference_line_dedup(
    texts: list[str], get_candidate_pairs: Callable
) -> list[tuple]:
    """Return each deduplicated text and its removed line numbers, clustering similar candidates."""
    lines_by_doc = [text.split("\n") for text in texts]
    normalized = {
        line: form_by_hand(line) for doc_lines in lines_by_doc for line in doc_lines
    }
    distinct = sorted(set(normalized.values()) - {""})
    components = find_connected_components(
        distinct,
        (
            pair
            for pair in get_candidate_pairs(distinct)
            if is_within_edit_threshold(*pair)
        ),
    )
    seen, results = set(), []
    for doc_lines in lines_by_doc:
        kept_lines, removed_lines = [], []
        for line_number, line in enumerate(doc_lines):
            component = components.get(normalized[line])
            if component and component in seen:
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            seen.add(component)
        results.append(("\n".join(kept_lines), removed_lines))
    return results


def is_within_edit_threshold(left: str, right: str) -> bool:
    max_length = max(len(left), len(right))
    passes_length_filter = 100 * abs(len(left) - len(right)) <= 15 * max_length
    return (
        passes_length_filter
        and 100 * bit_parallel_edit_distance(left, right) <= 15 * max_length
    )


def reword_to_threshold(line: str, rng: random.Random) -> tuple[str, str]:
    """Randomly edit words; return the last synthetic copy within the threshold and the next one."""
    last_similar = edited = line
    while is_within_edit_threshold(line, edited):
        last_similar, words = edited, edited.split()
        index = rng.randrange(len(words))
        new_word = generate_text(rng.randrange(10**6), 1)
        words[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, words[index]]]
        )
        edited = " ".join(words)
    return last_similar, edited


def inject_typos(line: str, num_typos: int, rng: random.Random) -> str:
    """Return a synthetic copy of the line, deliberately corrupted with random character edits."""
    for _ in range(num_typos):
        index = rng.randrange(len(line))
        line = (
            line[:index] + rng.choice(["", "x", "y" + line[index]]) + line[index + 1 :]
        )
    return line


def inject_replacements(line: str, positions) -> str:
    """Return a synthetic copy of the line, deliberately corrupted with "x" at `positions`."""
    return "".join("x" if i in positions else char for i, char in enumerate(line))


PERTURBATIONS = {
    "words, to the limit": lambda line, rng: reword_to_threshold(line, rng)[0],
    "15% replaced": lambda line, rng: inject_replacements(
        line, set(rng.sample(range(len(line)), len(line) * 15 // 100))
    ),
    "every eighth replaced": lambda line, _: inject_replacements(
        line, range(7, len(line), 8)
    ),
    "5% typos": lambda line, rng: inject_typos(line, len(line) // 20, rng),
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(*[st.text("ab é😀", max_size=90)] * 2), min_size=1, max_size=6),
    st.integers(1, 100),
)
def test_similarity_matches_reference_edit_distance(pairs, percent):
    distances = [reference_edit_distance(*pair) for pair in pairs]
    assert [bit_parallel_edit_distance(*pair) for pair in pairs] == distances
    max_distances = (max(map(len, pair)) * (100 - percent) / 100 for pair in pairs)
    assert are_alike(pairs, percent) == [
        d <= limit for d, limit in zip(distances, max_distances)
    ]


def test_classifies_long_pairs_near_threshold():
    rng, pairs = random.Random(6), []
    for seed in range(300):
        line = generate_text(seed, rng.choice([10, 40, 150, 600]))
        shift, num_typos = (
            len(line) * rng.randint(*bounds) // 100 for bounds in [(5, 9), (14, 19)]
        )
        pairs += [
            (line, line[shift:] + line[:shift]),
            (line, inject_typos(line, num_typos, rng)),
        ]
    expected = [is_within_edit_threshold(*pair) for pair in pairs]
    assert 200 < sum(expected) < 400 and are_alike(pairs, 85) == expected


def test_compares_very_long_lines():
    line = generate_text(1, 30_000)
    variants = (
        inject_typos(line, 200, random.Random(1)),
        line[100_000:] + line[:100_000],
    )
    pairs = [
        *((line, variant) for variant in variants),
        (line[:9000], generate_text(2, 30_000)[:9000]),
    ]
    assert are_alike(pairs, 85) == [True, False, False]


@pytest.mark.parametrize(
    ("words", "typos", "recall"), [(12, 1, 1), (50, 1, 1), (50, 2, 1)]
)
def test_lines_with_typos_share_a_bucket_and_unrelated_lines_do_not(
    words, typos, recall
):
    rng = random.Random(0)
    lines = [generate_text(n, words) for n in range(500)]
    copy_keys = compute_blocking_keys(
        [inject_typos(line, typos, rng) for line in lines]
    )
    assert (
        sum(
            bool(left & right)
            for left, right in zip(compute_blocking_keys(lines), copy_keys)
        )
        / 500
        >= recall
    )
    collisions = np.array(
        [list(map(lines.index, pair)) for pair in share_a_key(lines)], int
    )
    assert len(collisions) <= 1
    assert (
        not TextBatch(pa.array(lines))
        .may_be_alike(*collisions.reshape(-1, 2).T, 85)
        .any()
    )


@pytest.mark.parametrize("edit", PERTURBATIONS)
@pytest.mark.parametrize("words", [4, 10, 20, 60])
def test_blocking_recall_is_at_least_90_percent(edit, words):
    rng = random.Random(0)
    lines = [generate_text(n, words) for n in range(300)]
    copy_keys = compute_blocking_keys(
        [PERTURBATIONS[edit](line, rng) for line in lines]
    )
    assert (
        sum(
            bool(left & right)
            for left, right in zip(compute_blocking_keys(lines), copy_keys)
        )
        >= 270
    )


def test_blocking_has_full_recall_for_lines_under_twenty_characters():
    rng, lines = random.Random(0), ["all rights reserved", "all rights reservd"]
    for seed in range(150):
        line = generate_text(seed, 4)[: 1 + seed % 17]
        lines += [
            line,
            *(inject_typos(line + "z", num_typos, rng) for num_typos in (1, 1, 2)),
        ]
    lines = sorted({line for line in lines if 0 < len(line) < 20})
    similar_pairs = {
        pair for pair in all_pairs(lines) if is_within_edit_threshold(*pair)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= set(share_a_key(lines))


def test_blocking_keys_are_independent_of_other_lines_in_batch():
    lines = [
        "a",
        generate_text(1, 3000),
        "bc",
        generate_text(2, 4),
        generate_text(3, 40),
        "d e",
        generate_text(4, 900),
    ]
    assert (
        compute_blocking_keys(lines)
        == compute_blocking_keys(lines[::-1])[::-1]
        == [compute_blocking_keys([line])[0] for line in lines]
    )


def test_hot_key_forms_one_bucket_spread_across_partitions(spark):
    def compute_keys(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes = contents.cast(pa.uint64()).to_numpy() * np.uint64(0x9E3779B97F4A7C15)
        return np.arange(len(contents)), hashes

    node_expr = "monotonically_increasing_id() AS node"
    content_expr = (
        "string(if(id % 3 = 0, 7, if(id < 600, 10 + id DIV 3, id))) AS content"
    )
    items = spark.range(30_000, numPartitions=12).selectExpr(node_expr, content_expr)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        bucket_rows = collect_rows(
            shared_buckets(items, compute_keys, 30_000).select(
                "*", spark_partition_id()
            )
        )
    assert Counter(Counter(bucket for bucket, *_ in set(bucket_rows)).values()) == {
        10_000: 1,
        2: 200,
    }
    assert (
        max(Counter(partition_id for *_, partition_id in bucket_rows).values()) < 5000
    )


def test_normalizes_text_with_many_short_lines(spark):
    docs = documents(spark, [(1, "\n".join(["a", "b c"] * 30_000))])
    rows = docs.select(explode(normalize_lines(col("text")))).collect()
    assert len(rows) == 60_000 and len(set(rows)) == 2


def test_exhaustive_search_removes_exactly_the_duplicates_within_threshold(spark):
    rng, lines = random.Random(3), []
    for seed, num_words in enumerate([*range(4, 60), 80, 100, 150, 200, 400]):
        line, other_line = generate_text(seed, num_words), generate_text(
            1000 + seed, num_words
        )
        lines += [line, reword_to_threshold(line, rng)[0]]
        lines += [other_line, reword_to_threshold(other_line, rng)[1]]
        lines.append(form_by_hand(inject_typos(line, len(line) * 15 // 100, rng)))
    repetitive_line = " ".join([generate_text(2000, 3)] * 30)
    lines += [repetitive_line, reword_to_threshold(repetitive_line, rng)[0]]

    components = find_connected_components(
        lines, (pair for pair in all_pairs(lines) if is_within_edit_threshold(*pair))
    )
    first_indices = {
        min(map(lines.index, component)) for component in components.values()
    }
    expected = [(n, line if n in first_indices else "") for n, line in enumerate(lines)]
    result = dedup_lines(
        documents(spark, enumerate(lines)), LineDedupConfig(exhaustive=True)
    )
    assert 170 < len(first_indices) < 200
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_removed_lines_match_all_pairs_reference(spark):
    rng, pool = random.Random(2), ["", "* * *", "Chapter 1", "Chapter 2", "CHAPTER 1!"]
    for cluster in range(12):
        variants = [generate_text(cluster, 6 + 3 * cluster)]
        for _ in range(14):
            variants.append(inject_typos(rng.choice(variants), rng.randint(1, 3), rng))
        pool += [
            *variants,
            variants[0].upper(),
            f"{variants[0]} {generate_text(cluster + 50, 2 + cluster)}",
        ]
    texts = ["\n".join(rng.choices(pool, k=8)) for _ in range(60)]

    reference = enumerate(reference_line_dedup(texts, all_pairs))
    expected = [
        (doc_id, text, len(text), removed) for doc_id, (text, removed) in reference
    ]
    result = dedup_lines(documents(spark, enumerate(texts)))
    assert sum(is_within_edit_threshold(*pair) for pair in all_pairs(pool)) > 100
    assert_same_rows(
        result.select("doc_id", "text", "n_chars", "removed_lines"), expected
    )


def test_tiled_comparison_matches_reference_for_lines_sharing_a_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(line_tiles, "_SIDE", 2**14)
    rng = random.Random(7)
    passage = generate_text(0, 16)
    lines = [
        f"{generate_text(n, 1 + n % 5)} {passage} {generate_text(500 + n, 6 - n % 5)}"
        for n in range(1, 120)
    ]
    lines += [inject_typos(line, 2, rng) for line in lines[::3]]
    expected = reference_line_dedup(lines, share_a_key)
    assert (
        len(share_a_key(lines)) > 10_000
        and 40 <= sum(not text for text, _ in expected) < 100
    )
    result = dedup_lines(documents(spark, enumerate(lines))).orderBy("doc_id")
    assert collect_rows(result, "text", "removed_lines") == expected


def test_query_matches_reference_and_exhaustive_search(spark, larger_dir):
    texts = [text for _, text, *_ in sorted(corpus.read_document_rows(larger_dir))]
    result = queries.line_dedup(spark, larger_dir).orderBy("doc_id")
    assert collect_rows(result, "text", "removed_lines") == reference_line_dedup(
        texts, share_a_key
    )
    exhaustive_result = dedup_lines(
        load_documents(spark, larger_dir), LineDedupConfig(exhaustive=True)
    )
    assert_same_rows(
        result.select("doc_id", "text"), exhaustive_result.select("doc_id", "text")
    )


def test_edge_case_rows_are_unchanged_and_null_id_sorts_last(spark):
    duplicate_rows = [(None, f"{generate_text(9004)}\nown"), (9500, "ONE.\r\n\r\nnew")]
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + duplicate_rows)
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    expected = [(*row[:2], []) for row in make_edge_case_rows()] + [
        (None, "own", [0]),
        (9500, "\r\nnew", [0]),
    ]
    assert_same_rows(result.select("doc_id", "text", "removed_lines"), expected)
