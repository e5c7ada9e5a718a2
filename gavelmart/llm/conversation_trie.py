"""Build a prefix trie of conversations to find shared prefixes and the tokens that sharing saves.

Identical conversations are first deduplicated into one weighted sequence with a list of terminal
ids (the conversations that end there). A sequence that is not a proper prefix of another is a leaf.
Every node metric is then an aggregate over the weighted prefixes of the sequences, so no
level-by-level traversal is needed.

Each prefix is keyed by a 128-bit digest: the XOR of the hashes of its (depth, turn) pairs.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    regexp_count,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gavelmart.llm.corpus import WORD_PATTERN
from gavelmart.llm.expressions import null_to_empty
from gavelmart.operators import running
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize_with_cleanup, materialize

_DIGEST_COLUMNS = ("high", "low")
# Terminal ids are stored in blocks; ids in the same block differ only in this many low bits.
_BLOCK_BITS = 12
_CHECKSUMS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """A trie in which each `node` is a distinct turn prefix, shared by its member conversations.

    `nodes` has one row per `node`, with its `parent` (null for the root, which has no turns) and:

    - `conv_id` and `parent_conv_id`: the lowest member id of the node and of its parent
    - `depth`, `n_convs` and `n_children`: the number of turns, members and children
    - `n_leaves`: the number of leaves in its subtree, including the node itself
    - `saved_tokens`: the words saved in its subtree by storing each node's turn only once

    `ends` lists the members that terminate at each node, as sorted `conv_ids` in ascending `block`s.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_checksums(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the digest of all their comma-joined terminal ids.

        SHA-256 can't be computed in parallel, so each node's blocks are hashed sequentially.
        """
        checksums = (
            self.ends.repartition("node")
            .sortWithinPartitions("node", "block")
            .select("node.*", array_join(col("conv_ids").cast("array<string>"), ","))
            .mapInArrow(_compute_checksums, "high long, low long, ends_sha256 string")
            .select(struct(*_DIGEST_COLUMNS).alias("node"), "ends_sha256")
        )
        checksum_or_default = coalesce("ends_sha256", sha2(lit(""), 256))
        return self.nodes.join(checksums, "node", "left").withColumn(
            "ends_sha256", checksum_or_default
        )


def number_turns(turns: DataFrame, **columns: Column) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, and `columns` derived from `role` and `text`.

    Turns are ordered by `turn` with nulls first, then by role and text, treating null as empty.
    Duplicate rows count as separate turns, and rows with a null `conv_id` are dropped. Text is
    shuffled only when it is needed as a tiebreaker or selected by `columns`.
    """
    valid_turns = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        "turn",
        struct("turn").alias("slot"),
        *(null_to_empty(col(name)).alias(name) for name in ("role", "text")),
    )
    duplicate_keys = materialize(
        valid_turns.groupBy("conv_id", "slot").count().where(col("count") > 1)
    )
    projected = lookup(valid_turns, duplicate_keys, ["conv_id", "slot"], "left").select(
        "conv_id",
        "turn",
        when(col("count").isNotNull(), struct("role", "text")).alias("tie"),
        *(column.alias(name) for name, column in columns.items()),
    )
    running_aggs = {"before": running.total(lit(1))}
    ordered = running.with_earlier(
        projected, "conv_id", ["turn", "tie"], running_aggs, sized_by=valid_turns
    )
    return ordered.select("conv_id", (col("before") + 1).alias("depth"), *columns)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the trie from `conv_id`, `turn`, `role` and `text` rows, ordered by `number_turns`.

    A `conv_id` that appears only in `conversations` has no turns and terminates at the root. Other
    columns are ignored. With no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    turn_deltas = materialize_with_cleanup(
        spark, lambda: _build_turn_deltas(turns, conversations)
    )
    terminal_ids = materialize_with_cleanup(
        spark, lambda: _collect_terminal_ids(turn_deltas)
    )
    return Trie(
        materialize_with_cleanup(
            spark, lambda: _build_nodes(turn_deltas, terminal_ids)
        ),
        terminal_ids,
    )


def _build_turn_deltas(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return the word count and digest contribution of each turn and each conversation's root."""
    hashes = {part: xxhash64(lit(part), "role", "text") for part in _DIGEST_COLUMNS}
    numbered = number_turns(
        turns, words=regexp_count("text", lit(WORD_PATTERN)), **hashes
    )
    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    zero_columns = dict.fromkeys(numbered.columns[1:], lit(0))
    roots = (
        conv_ids.select(col("conv_id").cast("long"))
        .dropna()
        .distinct()
        .withColumns(zero_columns)
    )
    return numbered.withColumns(
        {part: xxhash64("depth", part) for part in _DIGEST_COLUMNS}
    ).union(roots)


def _collect_terminal_ids(turn_deltas: DataFrame) -> DataFrame:
    conversation_digest = struct(
        *(bit_xor(part).alias(part) for part in _DIGEST_COLUMNS)
    )
    return (
        turn_deltas.groupBy("conv_id")
        .agg(conversation_digest.alias("node"))
        .groupBy("node", shiftright("conv_id", _BLOCK_BITS).alias("block"))
        .agg(sort_array(collect_list("conv_id")).alias("conv_ids"))
    )


def _build_nodes(turn_deltas: DataFrame, terminal_ids: DataFrame) -> DataFrame:
    """Aggregate the weighted prefixes into one row of metrics per node.

    A sequence is keyed by its lowest `conv_id` and owns the nodes where that is the lowest member
    id. Each node has exactly one owner, so a subtree total is the sum, over the sequences passing
    through the subtree's root, of the values each one owns from that node down.
    """
    sequences = materialize(
        terminal_ids.groupBy("node").agg(
            F.min(get("conv_ids", 0)).alias("conv_id"),
            F.sum(size("conv_ids")).alias("weight"),
        )
    )
    prefixes = materialize(_expand_prefixes(turn_deltas, sequences.drop("node")))
    internal_nodes = prefixes.select(col("parent").alias("node")).distinct()
    leaves = sequences.join(internal_nodes, "node", "left_anti").select(
        "conv_id", lit(1).alias("leaf")
    )
    member_stats = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("owner"), F.sum("weight").alias("n_convs")
    )

    is_owner = col("owner") == col("conv_id")
    saved_tokens = when(is_owner, (col("n_convs") - 1) * col("words")).otherwise(0)
    descendant_aggs = {
        "saved_below": running.total(saved_tokens),
        "owns_child": running.latest(is_owner),
    }
    paths = lookup(lookup(prefixes, member_stats, "node"), leaves, "conv_id", "left")
    nodes = (
        running.with_earlier(
            paths, "conv_id", ["height"], descendant_aggs, sized_by=prefixes
        )
        .groupBy("node", "parent", col("owner").alias("conv_id"), "depth", "n_convs")
        .agg(
            count_if("owns_child").alias("n_children"),
            count("leaf").alias("n_leaves"),
            F.sum(saved_tokens + col("saved_below")).alias("saved_tokens"),
        )
    )
    parents = member_stats.select("node", "owner").toDF("parent", "parent_conv_id")
    return lookup(nodes, parents, "parent", "left").select(
        *nodes.columns, "parent_conv_id"
    )


def _expand_prefixes(turn_deltas: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per prefix of each conversation in `weights`, with its `node` and `parent`."""
    parent_aggs = {
        f"parent_{part}": _running_xor(col(part)) for part in _DIGEST_COLUMNS
    }
    weighted = lookup(turn_deltas, weights, "conv_id")
    parent = struct(*(col(f"parent_{part}").alias(part) for part in _DIGEST_COLUMNS))
    node = struct(
        *(parent[part].bitwiseXOR(col(part)).alias(part) for part in _DIGEST_COLUMNS)
    )
    return running.with_earlier(
        weighted, "conv_id", ["depth"], parent_aggs, sized_by=turn_deltas
    ).select(
        *("conv_id", "weight", "words", "depth"),
        (-col("depth")).alias("height"),
        node.alias("node"),
        when(col("depth") > 0, parent).alias("parent"),
    )


def _running_xor(value: Column) -> running.RunningAggregate:
    return running.RunningAggregate(
        value,
        bit_xor,
        lambda column, _order: bit_xor(column),
        lambda carry, local: zeroifnull(carry).bitwiseXOR(zeroifnull(local)),
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_blocks(blocks: Iterator[tuple]) -> str:
        digest = hashlib.sha256(next(blocks)[-1].encode())
        for *_, ids in blocks:
            digest.update(f",{ids}".encode())
        return digest.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    checksum_rows = (
        (*node, hash_blocks(blocks)) for node, blocks in groupby(rows, itemgetter(0, 1))
    )
    while chunk := list(islice(checksum_rows, _CHECKSUMS_PER_BATCH)):
        yield pa.record_batch(dict(zip([*_DIGEST_COLUMNS, "ends_sha256"], zip(*chunk))))
