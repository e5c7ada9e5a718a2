"""Test that fingerprints match a Python reference and similarity decreases with edit distance."""

import random
import struct
from collections import Counter
from itertools import combinations

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from gavelmart.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    fingerprint_to_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows


def truncated_xxhash64(*values: bytes) -> int:
    """Compute Spark's `xxhash64` with the low 30 bits cleared."""
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return struct.unpack("q", struct.pack("Q", state))[0] >> 30 << 30


def reference_tuples(text: str, config: OrderMinHash) -> list[tuple]:
    words = [word.encode() for word in text.split()]
    kmer_counts = Counter()
    kmers = []
    for pos in range(max(len(words) - config.k, 0) + 1):
        kmer = truncated_xxhash64(*words[pos : pos + config.k])
        occurrence_hash = truncated_xxhash64(
            struct.pack("q", kmer), struct.pack("i", kmer_counts[kmer])
        )
        kmers.append(occurrence_hash if kmer_counts[kmer] else kmer)
        kmer_counts[kmer] += 1
    tuples = []
    for salt in range(config.permutations):
        hashes = [truncated_xxhash64(struct.pack("q", kmer | salt)) for kmer in kmers]
        ranked = sorted((h, pos) for pos, h in enumerate(hashes))
        for bin_index in range(config.bins):
            bin_entries = [
                (pos, h)
                for h, pos in ranked
                if (h + 2**63) * config.bins >> 64 == bin_index
            ]
            tuples.append(tuple(h for _, h in sorted(bin_entries[: config.tuple_size])))
    return tuples


def compute_similarities(spark, pairs, config=OrderMinHash()) -> list[float]:
    pairs_df = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df, config), config, text="lang", name="other"
    )
    similarities = pairs_df.select(
        "doc_id", fingerprint_similarity(col("fingerprint"), col("other"))
    )
    return [value for _, value in sorted(collect_rows(similarities))]


@pytest.mark.parametrize(
    "kind", [OrderMinHash(), OrderMinHash(1, 3, permutations=10, bins=1)]
)
def test_similarity_matches_reference(spark, kind):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcde", k=size))
        for size in (0, 1, 2, 9, 40, 41, 300, 310)
    ]
    texts += [texts[-1][:length] for length in (300, 450, 550, 600)]
    pairs = list(combinations(texts, 2))
    expected = []
    for pair in pairs:
        entries = [
            (a, b)
            for a, b in zip(*(reference_tuples(text, kind) for text in pair))
            if a or b
        ]
        expected.append(sum(a == b for a, b in entries) / len(entries))
    assert compute_similarities(spark, pairs, kind) == expected
    assert len(set(expected)) > 3


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_text(1, 2000).split()
    edited = [
        [word if pos % n else "x" for pos, word in enumerate(words)]
        for n in (200, 20, 5)
    ]
    reordered = [
        word for start in range(1900, -1, -100) for word in words[start : start + 100]
    ]
    variants = [words, *edited, generate_text(2, 2000).split(), reordered, words * 4]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants]
    *edit_scores, reordered_score, repeated_score = compute_similarities(spark, pairs)
    assert edit_scores == sorted(set(edit_scores), reverse=True) and (
        edit_scores[0],
        edit_scores[-1],
    ) == (1, 0)
    assert reordered_score < 0.3 and repeated_score < 0.3


def test_supports_unspaced_scripts_and_character_tokenization(spark):
    han_text = "".join(chr(0x4E00 + n) for n in range(300))
    assert (
        0.7
        < compute_similarities(spark, [(han_text, han_text[:150] + han_text[155:])])[0]
        < 1
    )
    unspaced_text = generate_text(3).replace(" ", "")
    char_config = OrderMinHash(k=4, unit=CHARACTER_PATTERN)
    assert (
        0.7
        < compute_similarities(
            spark,
            [(unspaced_text, unspaced_text[:200] + unspaced_text[210:])],
            char_config,
        )[0]
        < 1
    )


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result = with_fingerprint(docs)
    assert result.columns == docs.columns
    rows = collect_rows(result.select("text", fingerprint_to_hex(col("fingerprint"))))
    assert all(
        regex.fullmatch("(?:[0-9a-f]{8}|-{8}){64}", hex_digest)
        for _, hex_digest in rows
    )
    distinct_texts = {(text or "").strip() for text, _ in rows}
    assert len(rows) == len(make_edge_case_rows()) and len(
        {hex_digest for _, hex_digest in rows}
    ) == len(distinct_texts)
    plan = get_physical_plan(
        with_fingerprint(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
