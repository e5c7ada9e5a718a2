"""Test conversation trie statistics against an in-memory reference trie."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from gavelmart.llm.conversation_trie import build_trie
from gavelmart.schemas import ID, INT, TEXT, build_struct
from tests.llm.texts import generate_text, with_clashing_columns, words_of
from tests.support import assert_same_rows, table

TURNS = build_struct(conv_id=ID, turn=INT, role=TEXT, text=TEXT)
RESULT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def reference_conversations(rows: list[tuple]) -> dict[int, tuple]:
    """Return each conversation's ordered turns as `(role, text)` pairs."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    """Return the expected `RESULT_COLUMNS` values for each trie node."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[turns[:depth]].append(conv_id)
    leaf_counts, saved_tokens, nodes = {}, {}, []
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        conv_ids, child_nodes = conv_ids_by_node[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes)
        if node:
            children[node[:-1]].append(node)
            saved_tokens[node] += (len(conv_ids) - 1) * len(words_of(node[-1][1]))
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        position = (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
        )
        counts = len(conv_ids), len(child_nodes), leaf_counts[node], saved_tokens[node]
        nodes.append(
            (*position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return nodes


def make_synthetic_turns() -> list[tuple]:
    """Generate synthetic chat turns with nulls, ties, duplicates and a long conversation."""
    rng, rows = random.Random(5), []
    for conv_id in rng.sample(range(20_000), 150) + list(range(60)):
        for turn in range(rng.randint(1, 5)):
            text = rng.choice(["hi", "hi there", "", None, " a\tb c "])
            rows.append(
                (conv_id, turn * 3, rng.choice(["user", "user", None, ""]), text)
            )
    rows += [(30_000, turn, "user", generate_text(turn % 3, 2)) for turn in range(300)]
    rows += [
        (30_001, 1, "b", "x"),
        (30_001, 1, "a", "y"),
        (30_001, None, "z", "first"),
    ] * 2
    rows += [
        (30_002, 0, "ab", "c"),
        (30_003, 0, "a", "bc"),
        (None, 0, "user", "of nobody"),
    ]
    return rows + [
        (2**63 - 1, 0, "user", generate_text(1, 40_000)),
        (30_004, 0, "user", generate_text(1, 40_000)),
    ]


@pytest.mark.parametrize("is_split", [False, True])
def test_node_statistics_match_reference(spark, request, is_split):
    if is_split:
        request.getfixturevalue("splitting")
    rows = make_synthetic_turns()
    turns = with_clashing_columns(table(spark, TURNS, rows).repartition(3))
    turns = turns.withColumns(
        dict.fromkeys(["depth", "words", "tie", "high"], lit("extra"))
    )
    trie = build_trie(turns, conversations=table(spark, TURNS, [(-7,), (3,), (None,)]))
    expected = reference_trie({-7: (), **reference_conversations(rows)})
    assert_same_rows(trie.with_end_checksums().select(RESULT_COLUMNS), expected)


def test_duplicate_conversations_share_one_path_with_chunked_ids(spark):
    turns = spark.range(30_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'u' role", "'a b' text"
    )
    trie = build_trie(turns)
    expected = reference_trie(dict.fromkeys(range(30_000), (("u", "a b"),)))
    assert_same_rows(trie.with_end_checksums().select(RESULT_COLUMNS), expected)
    assert trie.ends.agg(F.max(size("conv_ids"))).first()[0] == 4096


def test_empty_input_returns_no_nodes(spark):
    assert (
        build_trie(table(spark, TURNS, []))
        .with_end_checksums()
        .select(RESULT_COLUMNS)
        .collect()
        == []
    )
