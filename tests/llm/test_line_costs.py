"""Test that line deduplication optimizations skip redundant work without changing results."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gavelmart.llm import line_dedup, line_tiles
from gavelmart.llm.edit_distance import TextBatch
from gavelmart.llm.line_forms import normalize_lines
from gavelmart.llm.shared_keys import shared_buckets
from gavelmart.session import temporary_settings
from tests.llm.test_line_dedup import (
    all_pairs,
    are_alike,
    reference_line_dedup,
    form_by_hand,
    inject_typos,
)
from tests.llm.texts import documents, generate_text
from tests.support import get_physical_plan, collect_rows


def test_search_avoids_shuffling_lines_and_reads_long_lines_once(spark, monkeypatch):
    plans = []

    def shared_buckets_spy(lines, *args):
        plans.append(get_physical_plan(lines.select("node", "content")))
        return shared_buckets(lines, *args)

    monkeypatch.setattr(line_dedup, "shared_buckets", shared_buckets_spy)
    docs = documents(spark, [(1, "a brass lamp\nA brass lamp!")])
    assert collect_rows(line_dedup.dedup_lines(docs), "text") == [("a brass lamp",)]
    assert not any("Window" in plan or "SortMergeJoin" in plan for plan in plans)
    assert ["long_form" in plan for plan in plans] == [False, True]


@pytest.mark.parametrize("most_mapped", [0, 2**28])
def test_searches_each_normalized_line_once_with_or_without_bitmap(
    spark, monkeypatch, most_mapped
):
    searched_lines = []

    def shared_buckets_spy(lines, *args):
        searched_lines.append(
            [content for (content,) in collect_rows(lines, "content")]
        )
        return shared_buckets(lines, *args)

    monkeypatch.setattr(line_dedup, "shared_buckets", shared_buckets_spy)
    monkeypatch.setattr(line_dedup, "_MOST_MAPPED_LINES", most_mapped)
    rng, line_pool = random.Random(0), [
        generate_text(n, 3 + n % 40) for n in range(150)
    ]
    line_pool += [inject_typos(line, 1, rng) for line in line_pool[::3]]
    texts = ["\n".join(rng.choices(line_pool[: 5 * n], k=40)) for n in range(1, 41)]
    result = line_dedup.dedup_lines(documents(spark, enumerate(texts)).coalesce(1))
    expected = reference_line_dedup(texts, all_pairs)
    assert collect_rows(result.orderBy("doc_id"), "text", "removed_lines") == expected
    assert all(len(lines) == len(set(lines)) for lines in searched_lines)
    assert set().union(*searched_lines) == set(
        map(form_by_hand, "\n".join(texts).split("\n"))
    )


def test_single_edit_skips_banded_edit_distance(monkeypatch):
    monkeypatch.delattr(TextBatch, "_within_band")
    line = generate_text(1, 200)
    pairs = [(line, line[:pos] + line[pos + 1 :]) for pos in (0, 1, 500, len(line) - 1)]
    assert are_alike(pairs, 85) == [True] * 4


def test_tile_compares_only_pairs_that_share_no_earlier_bucket():
    rng = random.Random(0)
    tiles = [-7] * 3 + [2] * 40 + [5] + [9] * 12
    earlier_buckets = [rng.sample(range(300), rng.randrange(25)) for _ in tiles]
    nodes = list(range(len(tiles)))
    constant_columns = {
        "content": "a brass lamp",
        "is_main": False,
        "is_row": True,
        "is_column": True,
    }
    lines = pa.record_batch(
        {"tile": tiles, "node": nodes, "component": nodes, "earlier": earlier_buckets}
        | {name: [value] * len(tiles) for name, value in constant_columns.items()}
    )
    edges = pa.Table.from_batches(
        line_tiles._search_tiles(85, iter([lines[:20], lines[20:]]))
    )
    assert sorted(zip(*edges.to_pydict().values())) == [
        (left, right)
        for left, right in combinations(nodes, 2)
        if tiles[left] == tiles[right]
        and not set(earlier_buckets[left]) & set(earlier_buckets[right])
    ]


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_normalize_lines_handles_multibyte_and_invalid_utf8(spark, batch_rows):
    texts = ["", " A,  b!\r\n\n_1", "Ça—VA «Ωμέγα» 語。😀𐐀 é", "İSTANBUL\n5 K", "Ⱥ Ⱥ"]
    # Synthetic byte strings that are deliberately invalid UTF-8.
    invalid_utf8 = [b"A\xffB\xe2\x82\nc\xc3", b"\xa9d \xed\xa0\x80e", b"\xc3A\xa9"]
    encoded_texts = [*map(str.encode, texts), *invalid_utf8]
    docs = spark.createDataFrame(
        [(text,) for text in encoded_texts], "text binary"
    ).coalesce(1)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result = docs.select(normalize_lines(col("text").cast("string"))).collect()
    expected = [
        map(form_by_hand, text.decode(errors="replace").split("\n"))
        for text in encoded_texts
    ]
    assert [normalized for (normalized,) in result] == [
        [(line, len(line)) for line in lines] for lines in expected
    ]
