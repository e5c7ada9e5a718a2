"""Test the license scan's filtered join against a brute-force block-by-template comparison."""

import random
import re
from itertools import pairwise

import pytest

from gavelmart.llm import queries
from gavelmart.llm.license_notices import IDENTIFIERS, PHRASES, TEMPLATES
from gavelmart.llm.license_scan import scan_licenses
from tests.llm import texts
from tests.llm.texts import ascii_lower, documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_phrase_matches(
    text: str | None, notices=PHRASES
) -> list[tuple[int, str]]:
    words = split_words(text)
    phrases = [(label, split_words(notice)) for label, notice in notices]
    return [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def reference_blocks(text: str, min_percent: int) -> list[tuple]:
    words, matches = split_words(text), set()
    for label, template in TEMPLATES:
        template_bigrams = set(pairwise(split_words(template)))
        required_bigrams = [
            set(pairwise(split_words(part))) for part in re.findall(r"\[.*?]", template)
        ]
        stride = next(
            2**bits for bits in range(20) if 2**bits >= len(split_words(template))
        )
        for start in range(0, max(len(words) - stride, 1), stride):
            block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
            overlap = len(block_bigrams & template_bigrams)
            if 100 * overlap >= min_percent * len(template_bigrams) and all(
                map(block_bigrams.issuperset, required_bigrams)
            ):
                matches.add((start, label, overlap / len(template_bigrams)))
    return sorted(matches)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_blocks_match_brute_force(spark, percent):
    rng, corpus = random.Random(percent), []
    for i in range(200):
        # Synthetic notices with words randomly dropped or replaced.
        notice_words = " ".join(
            template for _, template in rng.sample(TEMPLATES, 2)
        ).split()
        noisy_words = [
            rng.choices([word, "", "other"], [30 + i, 1, 1])[0] for word in notice_words
        ]
        corpus.append(
            " ".join(
                [generate_text(i, i % 90), *noisy_words, generate_text(i, i % 7 * 9)]
            )
        )
    scanned = scan_licenses(documents(spark, enumerate(corpus)), min_percent=percent)
    expected = [reference_blocks(text, percent) for text in corpus]
    rows = scanned.orderBy("doc_id").collect()
    assert [row.blocks for row in rows] == expected
    assert [row.names for row in rows] == [
        reference_phrase_matches(text, IDENTIFIERS) for text in corpus
    ]
    assert sum(map(bool, expected)) > 100


def test_query_finds_all_phrases_in_sample_and_edge_case_rows(
    spark, larger_dir, tmp_path
):
    edge_case_texts = [
        "CC-BY-NC cc_by\nnc; UNDER THE MİT LICENSE",
        "écc by nc, cc by ncx",
        "(Apache License/version 2)",
    ]
    rows = (
        texts.read_document_rows(larger_dir)
        + make_edge_case_rows()
        + list(enumerate(edge_case_texts, start=5000))
    )
    expected = []
    for doc_id, text, *_ in rows:
        starts, labels = (
            [match[i] for match in reference_phrase_matches(text)] for i in (0, 1)
        )
        start_bounds = min(starts, default=None), max(starts, default=None)
        joined_labels = ",".join(sorted(set(labels)))
        expected.append(
            (doc_id, len(split_words(text)), len(starts), *start_bounds, joined_labels)
        )
    result = queries.license_scan(
        spark, texts.write_documents(tmp_path, rows)
    ).collect()
    assert_same_rows([row[:6] for row in result], expected)
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score >= 0.85) == bool(row.labels) and row.score <= 1


def test_labels_reworded_multiline_notice(spark):
    notice = (
        "# Redistribution and use in source and binary\n# forms, with or without changes, are\n"
        "# permitted provided that the following conditions are met:"
    )
    rows = [
        (1, f"{generate_text(1)}\n{notice}"),
        (1, "the license of the public, version 3"),
    ]
    scanned = scan_licenses(texts.with_clashing_columns(documents(spark, rows)))
    assert collect_rows(scanned.orderBy("score"), "labels", "score") == [
        ([], 0.0),
        (["bsd"], 0.9),
    ]


def test_matches_identifiers_exactly_and_detects_license_version(spark):
    notice_template = (
        "Frobnicate is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU {}General Public License as published by the Free Software Foundation; either"
        " version {} of the License, or (at your option) any later version."
    )
    cases = {
        "Send a cc by mail. We won by 4 goals, 4 0 at home.": [],
        "All rights belong to the people, and the rights reserved to the states are few.": [],
        "Photo: CC BY-SA 3.0": ["cc-by-sa"],
        "(CC BY 3.0)": ["cc-by"],
        "Creative Commons Attribution-NoDerivs 2.5": ["cc-by-nd"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        notice_template.format("", 3): ["gpl", "gpl-3"],
        notice_template.format("", 2): ["gpl", "gpl-2"],
        notice_template.format("Lesser ", 2.1): ["lgpl", "lgpl-2.1"],
        notice_template.format("Affero ", 3): ["agpl", "agpl-3"],
    }
    scanned = scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [row.labels for row in scanned.collect()] == list(cases.values())


def test_rejects_templates_too_short_to_tokenize(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), templates=[("mit", "MIT")])
