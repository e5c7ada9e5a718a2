"""Aggregate 64-bit hash counts across blocks and return to each block the totals for its hashes.

Each block sends one packed row per hash range. Each range sums the counts and responds with one
byte per hash. With as many ranges as blocks, the row count would grow quadratically with the corpus
while each row held fewer hashes, so each sender is limited to `_MAX_FAN_OUT` rows. With more blocks
than that, counts pass through relays: each merges one coarse range from a few blocks, forwards it
to finer ranges as a block would, and routes the responses back. Every task holds about one block's
worth of hashes.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from gavelmart.llm.batches import lengths_to_offsets, run_start_mask

PACKS = "sender long, receiver long, cells binary, counts binary"

_ANSWERS = "sender long, receiver long, commonness binary"
_MAX_FAN_OUT = 4096
# Totals are quantized on a log scale with this many steps per doubling.
_STEPS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Route:
    """The `fan_outs` of the remaining hops, for hashes already partitioned into `ranges` ranges."""

    fan_outs: tuple[int, ...]
    ranges: int = 1

    @classmethod
    def among(cls, num_blocks: int) -> "Route":
        """Return the route with the fewest hops that aggregates blocks numbered from 0."""
        hops = next(hops for hops in count(1) if _MAX_FAN_OUT**hops >= num_blocks)
        return cls(
            (next(fan_out for fan_out in count(1) if fan_out**hops >= num_blocks),)
            * hops
        )

    @property
    def rest(self) -> "Route":
        """The remaining route after the first hop."""
        return Route(self.fan_outs[1:], self.ranges * self.fan_outs[0])

    def packs(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack a sender's distinct, sorted `hashes` and their `counts` into `PACKS` rows.

        The last hop sends only the low 32 bits. Hashes that collide on both range and low bits are
        counted together, which can only overestimate their frequency.
        """
        next_route = self.rest
        range_ids = ((hashes >> 32) + 2**31) * next_route.ranges >> 32
        starts = np.flatnonzero(run_start_mask(range_ids))
        boundaries = np.append(starts, len(hashes))
        num_relays = math.prod(next_route.fan_outs)
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "receiver": range_ids[starts] * num_relays + sender % num_relays,
                "cells": _pack_array(
                    hashes if next_route.fan_outs else hashes.astype(np.uint32),
                    boundaries,
                ),
                "counts": _pack_array(
                    np.minimum(counts, 2**32 - 1).astype(np.uint32), boundaries
                ),
            }
        )

    def answers(self, packs: DataFrame) -> GroupedData:
        """Aggregate `packs` and return the responses grouped by sender, for `commonness` to decode."""
        by_receiver = packs.groupBy("receiver")
        next_route = self.rest
        if not next_route.fan_outs:
            return by_receiver.applyInArrow(_compute_range_totals, _ANSWERS).groupBy(
                "sender"
            )
        forwarded = by_receiver.applyInArrow(
            lambda table: _merge_packed_counts(next_route, table), PACKS
        )
        cogrouped = by_receiver.cogroup(next_route.answers(forwarded))
        return cogrouped.applyInArrow(_build_count_responses, _ANSWERS).groupBy(
            "sender"
        )


def commonness(answers: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Return the log-scaled total of each of a sender's `hashes` as a byte, with 0 for a total of 1."""
    log_counts = _unpack_array(answers.sort_by("receiver")["commonness"], np.uint8)
    return log_counts[np.unique(hashes, return_inverse=True)[1]]


def _merge_packed_counts(route: Route, packs: pa.Table) -> pa.Table:
    hashes, inverse = np.unique(
        _unpack_array(packs["cells"], np.int64), return_inverse=True
    )
    counts = np.bincount(inverse, _unpack_array(packs["counts"], np.uint32))
    return route.packs(packs["receiver"][0].as_py(), hashes, counts)


def _build_count_responses(packs: pa.Table, answers: pa.Table) -> pa.Table:
    return _pack_responses(
        packs, commonness(answers, _unpack_array(packs["cells"], np.int64))
    )


def _compute_range_totals(packs: pa.Table) -> pa.Table:
    hash_indices = (
        pa.array(_unpack_array(packs["cells"], np.uint32))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.bincount(hash_indices, _unpack_array(packs["counts"], np.uint32))
    return _pack_responses(
        packs,
        np.ceil(_STEPS_PER_DOUBLING * np.log2(totals)).astype(np.uint8)[hash_indices],
    )


def _pack_responses(packs: pa.Table, log_counts: np.ndarray) -> pa.Table:
    boundaries = lengths_to_offsets(pc.binary_length(packs["counts"]).to_numpy() // 4)
    routing_keys = packs.select(["sender", "receiver"])
    return routing_keys.append_column("commonness", _pack_array(log_counts, boundaries))


def _pack_array(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Pack each slice of `values` between consecutive `boundaries` into one binary value."""
    offsets = (boundaries * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


def _unpack_array(packed: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), kind)
