"""Tiled pairwise search for the line matches that hub comparisons missed.

Lines that only share a substring produce large buckets with few matches, so candidate pairs are
never materialized as rows. Each bucket is split into a grid of small tiles, and each tile's lines
are shuffled to one task and compared there. A pair is compared only in its first shared bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gavelmart.llm.batches import lengths_to_offsets, run_start_mask
from gavelmart.llm.edit_distance import TextBatch, max_edit_distance
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize

# Approximate number of characters per tile side, and the minimum that each line counts for.
_SIDE, _LEAST_WEIGHT = 2**18, 2**10
_ROWS_AT_ONCE = 2**9


def find_cross_component_edges(
    lines: DataFrame, labelled: DataFrame, min_percent: int
) -> DataFrame:
    """Return `source`/`target` edges for similar lines in the same bucket but different components.

    `lines` holds each `node` with its `content`, `length` and `buckets`, and `labelled` maps it to
    its `component`. Two-line buckets are skipped because the hub comparison already covered them.
    """
    weight = greatest("length", lit(_LEAST_WEIGHT)).alias("weight")
    postings = lines.join(labelled, "node").select(
        "node", "component", weight, explode("buckets").alias("bucket")
    )
    grid = struct("bucket", "main", "rows", "columns")
    node_grids = materialize(
        lookup(postings, _build_tile_grids(postings), "bucket")
        .groupBy("node", "component")
        .agg(sort_array(collect_list(grid)).alias("grids"))
    )

    # Every line gets a grid column. Only lines outside the bucket's main component get a grid row.
    grid_row = when(
        col("component") != col("grid.main"), pmod(F.hash("node"), "grid.rows")
    )
    grid_column = pmod(xxhash64("node"), "grid.columns")
    # Replicate each line to every tile in its column, then to the remaining tiles in its row.
    replica_count = col("grid.rows") + when(grid_row.isNull(), 0).otherwise(
        col("grid.columns") - 1
    )
    column_offset = greatest(col("step") + 1 - col("grid.rows"), lit(0))
    tile_row = when(column_offset == 0, col("step")).otherwise(grid_row)
    tile_column = (grid_column + column_offset) % col("grid.columns")
    return (
        node_grids.join(lines.select("node", "content"), "node")
        .withColumn("buckets", col("grids.bucket"))
        .select("*", posexplode("grids").alias("at", "grid"))
        .withColumn("step", explode(sequence(lit(0), replica_count - 1)))
        .select(
            xxhash64("grid.bucket", tile_row, tile_column).alias("tile"),
            *("node", "component", "content"),
            F.slice("buckets", 1, "at").alias("earlier"),
            grid_row.isNull().alias("is_main"),
            grid_row.eqNullSafe(tile_row).alias("is_row"),
            (column_offset == 0).alias("is_column"),
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_search_tiles, min_percent), "source long, target long")
    )


def _build_tile_grids(postings: DataFrame) -> DataFrame:
    """Return the `main` component and grid `rows` and `columns` of each multi-component bucket."""
    # Pack the weight and a hash tiebreaker into one number to avoid a sort-based aggregation.
    scaled_weight = least(floor(col("weight") / _LEAST_WEIGHT), lit(2**30))
    return (
        postings.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"), count("*").alias("lines"))
        .groupBy("bucket")
        .agg(
            max_by("component", scaled_weight * 2**32 + F.hash("component")).alias(
                "main"
            ),
            ceil((F.sum("weight") - F.max("weight")) / _SIDE).alias("rows"),
            ceil(F.sum("weight") / _SIDE).alias("columns"),
            F.sum("lines").alias("lines"),
        )
        .where((col("rows") > 0) & (col("lines") > 2))
    )


def _search_tiles(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges in each tile, buffering a batch's last tile since it may be incomplete."""
    pending = []
    for batch in batches:
        (lines,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_tile_start = np.flatnonzero(run_start_mask(lines["tile"].to_numpy()))[-1]
        pending = [lines[last_tile_start:]]
        if last_tile_start:
            yield _find_edges(lines[:last_tile_start], min_percent)
    yield from (_find_edges(lines, min_percent) for lines in pending)


def _find_edges(lines: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    pairs = _deduplicate_pairs_across_buckets(
        lines, _find_candidate_pairs(lines, min_percent)
    )
    paired_indices = np.flatnonzero(np.bincount(pairs.ravel()))
    paired_nodes = lines["node"].to_numpy()[paired_indices]
    nodes, first_indices, inverse = np.unique(
        paired_nodes, return_index=True, return_inverse=True
    )
    node_indices = np.zeros(len(lines), np.int64)
    node_indices[paired_indices] = inverse
    texts = TextBatch(lines["content"].take(paired_indices[first_indices]))
    pairs = node_indices[pairs]
    pairs = pairs[:, texts.may_be_alike(*pairs, min_percent)]
    sources, targets = nodes[pairs[:, texts.are_alike(*pairs, min_percent)]]
    return pa.record_batch({"source": sources, "target": targets})


def _find_candidate_pairs(lines: pa.RecordBatch, min_percent: int) -> np.ndarray:
    """Return each tile's cross-component (row, column) index pairs that pass the length filter."""
    tiles, components, is_main, is_row, is_column = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "component", "is_main", "is_row", "is_column")
    )
    lengths = pc.utf8_length(lines["content"]).to_numpy().astype(np.int64)
    min_lengths = lengths - max_edit_distance(lengths, min_percent)
    columns = np.flatnonzero(is_column)
    pair_chunks = []
    for rows in np.array_split(
        np.flatnonzero(is_row), is_row.sum() // _ROWS_AT_ONCE + 1
    ):
        starts = np.searchsorted(tiles[columns], tiles[rows])
        counts = np.searchsorted(tiles[columns], tiles[rows], "right") - starts
        left = np.repeat(rows, counts)
        right = columns[
            np.arange(len(left))
            + np.repeat(starts - lengths_to_offsets(counts)[:-1], counts)
        ]
        is_candidate = (
            (is_main[right] | (components[left] < components[right]))
            & (lengths[left] >= min_lengths[right])
            & (min_lengths[left] <= lengths[right])
        )
        pair_chunks.append(np.stack([left[is_candidate], right[is_candidate]]))
    return np.hstack(pair_chunks)


def _deduplicate_pairs_across_buckets(
    lines: pa.RecordBatch, pairs: np.ndarray
) -> np.ndarray:
    """Drop pairs that share an `earlier` bucket, using bitsets of buckets numbered per tile."""
    tiles = np.cumsum(run_start_mask(lines["tile"].to_numpy())) - 1
    line_indices = np.repeat(
        np.arange(len(lines)), lines["earlier"].value_lengths().to_numpy()
    )
    buckets = lines["earlier"].flatten().dictionary_encode().indices.to_numpy()
    tile_bucket_keys, key_indices = np.unique(
        tiles[line_indices] << 32 | buckets, return_inverse=True
    )
    bucket_counts = np.bincount(tile_bucket_keys >> 32, minlength=tiles[-1] + 1)
    words, bits = np.divmod(
        key_indices - lengths_to_offsets(bucket_counts)[tiles[line_indices]], 64
    )
    pair_chunks = []
    for word in range(bucket_counts.max() // 64 + 1):
        bitsets = np.zeros(len(lines), np.int64)
        word_entries = np.flatnonzero(words == word)
        np.bitwise_or.at(bitsets, line_indices[word_entries], 1 << bits[word_entries])
        pairs = pairs[:, bitsets[pairs[0]] & bitsets[pairs[1]] == 0]
        has_more_words = bucket_counts[tiles[pairs[0]]] > 64 * (word + 1)
        pair_chunks.append(pairs[:, ~has_more_words])
        pairs = pairs[:, has_more_words]
    return np.hstack(pair_chunks)
