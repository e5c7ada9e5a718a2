"""Shards are balanced, slots are contiguous, and the shuffle is a reproducible permutation."""

from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from gavelmart.llm import queries
from gavelmart.llm.numbering import with_row_numbers
from gavelmart.llm.sharding import assign_shards, shuffled_position, write_shards
from gavelmart.session import temporary_settings
from tests.llm import texts
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_shuffled_positions(spark, count: int, seed: int = 0) -> list[int]:
    shuffled_df = spark.range(count).select(shuffled_position(col("id"), count, seed))
    return [position for (position,) in shuffled_df.collect()]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 65, 2049])
def test_shuffle_is_a_permutation(spark, count):
    assert sorted(get_shuffled_positions(spark, count)) == list(range(count))


@pytest.mark.parametrize(
    ("count", "highs", "lows"), [(3, 2, 2), (65, 16, 8), (1000, 32, 32)]
)
def test_permutation_matches_reference_feistel_cycle_walk(spark, count, highs, lows):
    def cycle_walk(value: int) -> int:
        for round_num in range(1, 9):
            high, low = divmod(value, lows)
            value = low * highs + (
                high
                ^ texts.reference_xxhash64((7, 8), (round_num, 4), (low, 8)) % highs
            )
        return value if value < count else cycle_walk(value)

    assert get_shuffled_positions(spark, count, seed=7) == list(
        map(cycle_walk, range(count))
    )


def test_shuffle_is_uncorrelated_and_depends_on_seed(spark):
    first = get_shuffled_positions(spark, 20_000)
    second = get_shuffled_positions(spark, 20_000, seed=1)
    for left, right in (range(20_000), first), (first, second), (first[1:], first[:-1]):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def test_computes_positions_for_huge_corpus(spark):
    count = 2**40 + 1
    sample_df = spark.range(count - 500, count).select(
        shuffled_position(col("id"), count)
    )
    positions = {position for (position,) in sample_df.collect()}
    assert len(positions) == 500 and 0 <= min(positions) and max(positions) < count


def test_row_numbers_are_contiguous_across_range_partitions_with_ties(spark):
    df = spark.range(0, 900, numPartitions=6).selectExpr(
        "nullif(id % 3 * id, 4) AS key"
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df, count = with_row_numbers(df, [col("key")], "number")
    keys = sorted(key for (key,) in df.dropna().collect()) + [None, None]
    assert count == 900
    assert_same_rows(numbered_df, [(key, number) for number, key in enumerate(keys)])


def test_query_assigns_unique_slots_to_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows() + [(n, generate_text(n % 20)) for n in range(100)]
    result = queries.shuffled_shards(spark, write_documents(tmp_path, rows))
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(text) + 1, crc32(text), "rows", None) for doc_id, text in contents
    ]
    assert_same_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_same_rows(
        result.select("slot", "shard"), [divmod(i, 16) for i in range(len(rows))]
    )


def test_written_shards_are_sorted_by_slot_regardless_of_input_order(spark, folder):
    docs = with_clashing_columns(
        documents(
            spark, make_edge_case_rows() + [(n, generate_text(n)) for n in range(200)]
        )
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        write_shards(docs, folder, shards=3)
    for shard in range(3):
        files = sorted(Path(folder, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(files) > 1
    assigned_df = assign_shards(docs.orderBy("text").coalesce(1), shards=3)
    assert assigned_df.columns == docs.columns
    columns = ["doc_id", "text", "shard", "slot"]
    assert_same_rows(
        spark.read.parquet(folder).select(columns), assigned_df.select(columns)
    )
