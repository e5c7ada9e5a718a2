"""Duplicate lines, paragraphs and passages are removed, and all other text is preserved."""

import random
import re
import unicodedata
from itertools import accumulate, pairwise

import pytest

from gavelmart.llm import queries
from gavelmart.llm.substring_dedup import PassageDedupConfig, dedup_passages, hash_units
from tests.llm import texts
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan


def dedup_and_verify(
    spark, input_texts: list[str], config: PassageDedupConfig = PassageDedupConfig()
) -> list[str]:
    """Return the deduplicated texts, asserting each equals its original minus `removed_spans`."""
    rows = (
        dedup_passages(documents(spark, enumerate(input_texts)), config)
        .orderBy("doc_id")
        .collect()
    )
    for original, row in zip(input_texts, rows, strict=True):
        for start, end in reversed(row.removed_spans):
            original = original[:start] + original[end:]
        assert (row.text, row.n_chars) == (original, len(original))
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", r"\n"), ("paragraph", r"\n\s*\n")]
)
def test_keeps_only_first_occurrence_of_duplicate_units(spark, unit, separator):
    rng = random.Random(1)
    pool = [generate_text(n, n % 4) for n in range(24)] + [
        " ",
        "Ünï  CÖDE 😀",
        "ünï cöde\t😀\r",
    ]
    input_texts = ["\n".join(rng.choices(pool, k=6)) for _ in range(60)]
    seen, expected = set(), []
    for text in input_texts:
        expected.append([])
        for segment in re.split(separator, text):
            normalized = tuple(words_of(segment.lower()))
            expected[-1] += [] if normalized in seen else words_of(segment)
            seen.add(normalized)
    deduped = dedup_and_verify(
        spark, input_texts, PassageDedupConfig(unit, min_words=1, sure_words=None)
    )
    assert list(map(words_of, deduped)) == expected


def test_detects_fifty_word_passage_at_any_offset_in_line(spark):
    passages = [generate_text(n, 50 + n % 3 * 20) for n in range(40)]
    contexts = [
        (generate_text(100 + n, n % 17), generate_text(300 + n, 30)) for n in range(120)
    ]
    wrapped = [passages[n % 40].replace(" ", "\n", n % 3) for n in range(120)]
    input_texts = [
        f"{before} {passage} {after}"
        for (before, after), passage in zip(contexts, wrapped)
    ]
    deduped = dedup_and_verify(spark, input_texts)
    assert deduped[:40] == input_texts[:40]
    for (before, after), text in zip(contexts[40:], deduped[40:]):
        assert text.startswith(before) and text.endswith(after)
        assert not words_of(text[len(before) : -len(after)])


def test_removes_exactly_the_words_in_duplicate_40_grams(spark):
    rng = random.Random(4)
    source_words = words_of(generate_text(1, 1500))
    input_texts = [" ".join([generate_text(2, 7)] * 20)]
    for n in range(150):
        offset = rng.randrange(1400)
        passage = source_words[
            offset : offset + rng.choice([39, 40, 41, 45, 49, 50, 90])
        ]
        input_texts.append(
            " ".join(
                [
                    generate_text(100 + n, n % 13),
                    *passage,
                    generate_text(300 + n, 1 + n % 7),
                ]
            )
        )
    seen, expected = set(), []
    for words in map(words_of, input_texts):
        removed_indices = set()
        for offset in range(len(words) - 39):
            if (ngram := tuple(words[offset : offset + 40])) in seen:
                removed_indices.update(range(offset, offset + 40))
            seen.add(ngram)
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    assert list(map(words_of, dedup_and_verify(spark, input_texts))) == expected


def test_removes_duplicate_lines_but_keeps_short_inline_repeats(spark):
    lines = [generate_text(n, 12) for n in range(8)]
    input_texts = [
        "\n".join(lines),
        f"{lines[0]}\n{generate_text(20)} {lines[1]} {lines[2]} {lines[3]}",
        "\n".join(lines).upper().replace("SS", "ß"),
        "\n".join([generate_text(21), *lines[::-2]]),
        f"{generate_text(22, 60)}\n{generate_text(23)}\n{generate_text(22, 60)}",
    ]
    expected = [
        input_texts[0],
        input_texts[1].removeprefix(lines[0]),
        "",
        f"{generate_text(21)}\n",
    ]
    assert dedup_and_verify(spark, input_texts) == [
        *expected,
        f"{generate_text(22, 60)}\n{generate_text(23)}\n",
    ]


def test_query_matches_reference_implementation(spark, larger_dir):
    seen_lines = set()
    seen_ngrams = set()
    expected = []
    for doc_id, text, *_ in sorted(texts.read_document_rows(larger_dir)):
        words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
        normalized = tuple(
            unicodedata.normalize("NFKC", word[0]).lower() for word in words
        )
        line_offsets = list(
            accumulate((len(words_of(line)) for line in text.split("\n")), initial=0)
        )
        ngram_ranges = ((i, i + 40) for i in range(len(words) - 39))
        duplicate_mask = bytearray(len(words))
        for seen, units in (seen_lines, pairwise(line_offsets)), (
            seen_ngrams,
            ngram_ranges,
        ):
            for first, stop in units:
                if normalized[first:stop] in seen:
                    duplicate_mask[first:stop] = b"x" * (stop - first)
                seen.add(normalized[first:stop])
        removed_runs = [
            words[slice(*match.span())] for match in re.finditer(b"x+", duplicate_mask)
        ]
        spans, long_spans = (
            [
                (run[0].start(), run[-1].end())
                for run in removed_runs
                if len(run) >= min_words
            ]
            for min_words in (1, 40)
        )
        char_counts = [
            sum(end - start for start, end in span_list)
            for span_list in (spans, long_spans)
        ]
        expected.append(
            (doc_id, char_counts[0], spans, len(long_spans), char_counts[1], long_spans)
        )
    assert any(row[2] != row[5] and row[5] for row in expected)
    assert_same_rows(queries.substring_dedup(spark, larger_dir).drop("text"), expected)


def test_edge_case_rows_are_unchanged_and_null_id_ranks_last(spark):
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (None, f"😀\n{generate_text(9004)}")])
    )
    result = dedup_passages(docs)
    assert result.columns == docs.columns
    expected = [(*row[:2], []) for row in make_edge_case_rows()] + [
        (None, "😀\n", [(2, 2 + len(generate_text(9004)))])
    ]
    assert_same_rows(result.select("doc_id", "text", "removed_spans"), expected)


def test_hashes_each_text_once(spark):
    units_df = hash_units(documents(spark, make_edge_case_rows()))
    assert get_physical_plan(units_df).count("ArrowEvalPython (") == 1
