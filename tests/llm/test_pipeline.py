"""Each pipeline stage takes effect, and all queries and stages handle empty and edge-case input."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gavelmart.llm import queries
from gavelmart.llm.corpus import DOCUMENTS_SCHEMA
from gavelmart.llm.fingerprints import with_fingerprint
from gavelmart.sources.scratch import materialize
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

JOBS = [
    queries.quality_rules,
    queries.source_mix,
    queries.shuffled_shards,
    queries.line_dedup,
    queries.quality_scores,
    queries.jaccard_groups,
    queries.substring_dedup,
    queries.bpe_round_trip,
    queries.license_scan,
    queries.personal_data,
    corpus_pipeline.run,
]


def test_each_stage_consumes_previous_stage_output(spark):
    footer = generate_text(500, 12)
    near_duplicate = generate_text(2, 200).replace(" ", "\n", 150) + " and more"
    rows = [
        (n, f"{generate_text(n, 200)}\n{footer}", "en", f"s{n % 3}") for n in range(60)
    ]
    rows += [
        (100, "too short", "en", "s0"),
        (101, *rows[1][1:]),
        (102, near_duplicate, "en", "s1"),
    ]
    docs = with_clashing_columns(documents(spark, rows + make_edge_case_rows()))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or results[-1].dtypes == documents(spark, []).dtypes
        results.append(materialize(stage(spark, docs, "unused")))
        docs = with_clashing_columns(results[-1])

    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(doc_id for (doc_id,) in collect_rows(result, "doc_id"))
        for result in results
    )
    assert not {100, 9000, 9001, 9002} & set(filtered) and set(range(60)) <= set(
        doc_deduped
    )
    assert filtered - line_deduped == {101: 1}
    assert results[1].where(results[1].text.contains(footer)).count() == 1
    assert line_deduped - doc_deduped == {102: 1, 9004: 1}
    assert {mixed[doc_id] / doc_deduped[doc_id] for doc_id in mixed} == {1, 2}
    assert encoded == mixed


def test_removes_long_near_duplicate_lines_with_changed_words(spark):
    rng = random.Random(0)
    lines = [generate_text(n, 60) for n in range(40)]
    near_duplicates = []
    # The near-duplicates are synthetic test data.
    for n, line in enumerate(lines):
        words = line.split()
        for index in rng.sample(range(len(words)), 2 + n % 4):
            words[index] = generate_text(rng.randrange(100, 10**6), 1)
        near_duplicates.append(" ".join(words))
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (
            lines,
            near_duplicates[:20],
            [*near_duplicates[20:], generate_text(99)],
        )
    ]
    result = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, enumerate(texts)), ""
    )
    assert_same_rows(
        result.select("doc_id", "text"), [(0, texts[0]), (2, generate_text(99))]
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    labels = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table()
    pq.write_table(labels, tmp_path / "labels.parquet")
    result = job(spark, write_documents(tmp_path, []))
    assert result.columns[0] == "doc_id" and result.collect() == []


def test_adds_fingerprint_column_to_empty_table(spark):
    result = with_fingerprint(documents(spark, []))
    assert (
        result.columns == [*DOCUMENTS_SCHEMA.names, "fingerprint"]
        and result.collect() == []
    )
