"""Every block receives global counts that match a reference count, for any number of hops."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gavelmart.llm import packed_counts
from gavelmart.llm.packed_counts import PACKS, Route, commonness
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(("fan_out", "hops"), [(30, 1), (6, 2), (3, 3)])
def test_totals_match_reference_counts(spark, monkeypatch, fan_out, hops):
    monkeypatch.setattr(packed_counts, "_MAX_FAN_OUT", fan_out)
    route = Route.among(25)
    assert len(route.fan_outs) == hops
    value_expr = (
        "xxhash64(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -id ELSE bigint(sqrt(id)) END)"
    )
    df = spark.range(6000).selectExpr("id % 25 AS block", f"{value_expr} AS value")

    def pack_counts(block: pa.Table) -> pa.Table:
        value_counts = np.unique(block["value"].to_numpy(), return_counts=True)
        return route.packs(block["block"][0].as_py(), *value_counts)

    def append_log_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        log_counts = commonness(responses, block["value"].to_numpy())
        return block.append_column("step", pa.array(log_counts, pa.int64()))

    blocks = df.groupBy("block")
    cogrouped = blocks.cogroup(route.answers(blocks.applyInArrow(pack_counts, PACKS)))
    totals = Counter(value for _, value in collect_rows(df))
    expected = [
        (*row, math.ceil(4 * math.log2(totals[row[1]]))) for row in collect_rows(df)
    ]
    assert_same_rows(
        cogrouped.applyInArrow(append_log_counts, "block long, value long, step long"),
        expected,
    )


@pytest.mark.parametrize("blocks", [1, 4096, 4097, 15_000, 50_000_000])
def test_rows_emitted_per_block_are_bounded_for_any_block_count(blocks):
    hashes = np.unique(np.random.default_rng(0).integers(-(2**63), 2**63, 300_000))
    route = Route.among(blocks)
    packs = route.packs(blocks - 1, hashes, np.ones(len(hashes)))
    assert len(packs) <= 4096 and len(route.fan_outs) <= 3
    assert blocks <= math.prod(route.fan_outs) < 1.1 * blocks
