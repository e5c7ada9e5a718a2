"""Large-scale self-join of items that each have dozens of hashed keys, nearly all of them unique.

One row per key would be larger than the items themselves. Keys are instead shuffled in packed
binary form to one task per hash range, and only keys shared by multiple items become rows.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gavelmart.llm.batches import lengths_to_offsets, run_start_mask, splitmix64

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A posting is a single integer: the high bits of a key followed by this many low bits of a node id.
NODE_BITS = 16
_POSTINGS_PER_RANGE = 2**20
# A pack sends at most this many postings per key to the task for its range. That is enough to show
# that the key is shared, so the overflow can be salted and sent to any task.
_MAX_POSTINGS_PER_KEY = 16
# A pack stores its range and the high bits of its node ids once, so each posting takes six bytes.
_POSTING_DTYPE = np.dtype([("key", "<u4"), ("node", "<u2")])
_PACKED_POSTINGS_SCHEMA = "range long, salt long, base long, postings binary"


def shared_buckets(
    items: DataFrame, keys_of: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return (`bucket`, `node`) rows that group nodes whose `content` values share a key.

    `keys_of` returns two parallel arrays: content indices and each content's distinct 64-bit keys.
    The key array is modified in place. A small group of items sharing many keys gets a single
    bucket, which may appear many times. About one key in 4000 also collides with an unrelated key.
    Consecutive rows are packed together while their node ids differ only in the low `NODE_BITS`.
    """
    shuffle_partitions = int(
        items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_bits = max(
        expected_keys // _POSTINGS_PER_RANGE, 2 * shuffle_partitions
    ).bit_length()
    return (
        items.select("node", "content")
        .mapInArrow(
            partial(_build_packed_postings, keys_of, range_bits),
            _PACKED_POSTINGS_SCHEMA,
        )
        .groupBy("range", "salt")
        .applyInArrow(_build_buckets, "bucket long, node long")
    )


def _build_packed_postings(
    keys_of: KeyExtractor, range_bits: int, items: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in items:
        bases, node_offsets = np.divmod(batch["node"].to_numpy(), 2**NODE_BITS)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(bases)), len(batch)]
        ):
            item_indices, postings = keys_of(batch["content"][start:stop])
            postings &= np.uint64(2**64 - 2 ** _unused_bits(range_bits))
            postings |= node_offsets[start:stop].astype(_POSTING_DTYPE["node"])[
                item_indices
            ]
            postings.sort()
            pack_postings = partial(
                _pack_by_range, range_bits=range_bits, base=bases[start]
            )
            if len(overflow_indices := _find_overflow_indices(postings)):
                yield pack_postings(
                    postings[overflow_indices], salt=2 * bases[start] + 1
                )
                postings = np.delete(postings, overflow_indices)
            yield pack_postings(postings, salt=0)


def _unused_bits(range_bits: int) -> int:
    """Return the number of low key bits to drop, keeping up to 32 bits after the range prefix."""
    return max(32 - range_bits, NODE_BITS)


def _high_bits_view(postings: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the high 32 bits of each posting."""
    return postings.view("<u4")[1::2]


def _find_overflow_indices(postings: np.ndarray) -> np.ndarray:
    """Return the indices of the sorted postings beyond the first `_MAX_POSTINGS_PER_KEY` per key."""
    candidates = np.flatnonzero(
        _high_bits_view(postings[_MAX_POSTINGS_PER_KEY:])
        == _high_bits_view(postings[:-_MAX_POSTINGS_PER_KEY])
    )
    return (
        candidates[
            postings[candidates] ^ postings[candidates + _MAX_POSTINGS_PER_KEY]
            < 2**NODE_BITS
        ]
        + _MAX_POSTINGS_PER_KEY
    )


def _pack_by_range(
    postings: np.ndarray, range_bits: int, base: int, salt: int
) -> pa.RecordBatch:
    """Pack sorted postings into one row per non-empty hash range."""
    range_ids = _high_bits_view(postings) >> 32 - range_bits
    starts = np.flatnonzero(run_start_mask(range_ids))
    ranges = range_ids[starts].astype(np.int64)
    packed = np.empty(len(postings), _POSTING_DTYPE)
    np.right_shift(
        postings, _unused_bits(range_bits), out=packed["key"], casting="unsafe"
    )
    packed["node"] = postings
    offsets = (np.append(starts, len(postings)) * _POSTING_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.view(np.uint8))]
    packs = pa.Array.from_buffers(pa.binary(), len(ranges), buffers)
    constant_columns = {
        "salt": np.full(len(packs), salt),
        "base": np.full(len(packs), base),
    }
    return pa.record_batch({"range": ranges, **constant_columns, "postings": packs})


def _build_buckets(packs: pa.Table) -> pa.Table:
    """Build a bucket per shared key.

    The bucket id is a hash of its members if they are all in this group, and the key otherwise.
    """
    buffers = [pack.as_buffer() for pack in packs["postings"]]
    postings = np.frombuffer(b"".join(buffers), _POSTING_DTYPE)
    sort_buffer = np.arange(len(postings), dtype="<u8")
    indices, keys = sort_buffer.view("<u4").reshape(-1, 2).T
    keys[:] = postings["key"]
    sort_buffer.sort()
    is_overflow = packs["salt"][0].as_py() != 0
    is_run_start = run_start_mask(keys)
    shared_indices = (
        indices if is_overflow else indices[~(is_run_start & np.roll(is_run_start, -1))]
    )

    pack_ends = np.cumsum(
        [len(buffer) // _POSTING_DTYPE.itemsize for buffer in buffers]
    )
    keys = np.int64(packs["range"][0].as_py() << 32) | postings["key"][shared_indices]
    bases = packs["base"].to_numpy()[
        np.searchsorted(pack_ends, shared_indices, "right")
    ]
    nodes = bases << NODE_BITS | postings["node"][shared_indices]
    run_starts = np.flatnonzero(run_start_mask(keys))
    sizes = np.diff(run_starts, append=len(keys))
    hash_prefix_sums = lengths_to_offsets(
        splitmix64(~nodes.view(np.uint64)).view(np.int64)
    )
    member_hashes = hash_prefix_sums[run_starts + sizes] - hash_prefix_sums[run_starts]
    bucket_ids = np.where(
        is_overflow | (sizes >= _MAX_POSTINGS_PER_KEY), keys[run_starts], member_hashes
    )
    return pa.table({"bucket": np.repeat(bucket_ids, sizes), "node": nodes})
