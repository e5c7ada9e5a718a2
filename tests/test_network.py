"""Tests for connected components, PageRank and frequent itemsets against brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from gavelmart.operators.graph import connected_components, page_rank
from gavelmart.plans.auctions import queries
from gavelmart.schemas import TEXT, build_struct
from tests.support import (
    assert_same_rows,
    database,
    collect_rows,
    read_table_rows,
    table,
)

EDGES = build_struct(source=TEXT, target=TEXT)


def links(data_dir):
    query = """
        SELECT DISTINCT user_id, seller_id FROM auction_bids JOIN auctions USING (item_id)
        WHERE user_id <> seller_id
    """
    return database(data_dir).sql(query).fetchall()


def reference_components(edges) -> set[frozenset]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        smaller, larger = sorted(
            (component_by_node[source], component_by_node[target]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {frozenset(members) for members in component_by_node.values()}


def assert_matches_exact_scores(scores, edges):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    transition = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        transition[node_index[target], node_index[source]] = 1
    transition[:, transition.sum(axis=0) == 0] = 1
    transition /= transition.sum(axis=0)
    exact_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition, np.full(len(node_index), 0.15)
    )
    in_degrees = Counter(target for _, target in edges)
    actual = collect_rows(scores)
    assert sorted(row[0] for row in actual) == sorted(node_index)
    for node, score, in_degree in actual:
        assert score == pytest.approx(exact_scores[node_index[node]], rel=0.01)
        assert in_degree == in_degrees[node]


def test_trading_communities_match_reference_components(spark, data_dir):
    expected = [
        (user, min(members), len(members))
        for members in reference_components(links(data_dir))
        for user in members
    ]
    assert_same_rows(queries.trading_communities(spark, data_dir), expected)


def test_connected_components_separates_long_chain_star_and_pair(spark):
    edges = list(pairwise(f"chain{i:04d}" for i in range(600)))
    edges += [(f"leaf{i}", "hub") for i in range(300)] + [("", "x"), ("x", "")]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(table(spark, EDGES, edges))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


def test_seller_influence_matches_exact_page_rank(spark, data_dir):
    assert_matches_exact_scores(
        queries.seller_influence(spark, data_dir), links(data_dir)
    )


def test_page_rank_with_high_fan_in_to_closed_cycle(spark):
    edges = [(f"fan{i}", "a") for i in range(200)] + [("a", "b"), ("b", "a")]
    edges += pairwise(f"chain{i}" for i in range(30))
    assert_matches_exact_scores(page_rank(table(spark, EDGES, edges)), edges)


def test_frequent_category_sets(spark, data_dir):
    baskets = defaultdict(set)
    for item, category in read_table_rows(data_dir, "auction_categories"):
        if None not in (item, category):
            baskets[item].add(category)
    support_counts = Counter(
        itemset
        for basket in baskets.values()
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    min_support = max(3, math.ceil(len(baskets) / 1000))
    expected = [
        (list(itemset), len(itemset), n)
        for itemset, n in support_counts.items()
        if n >= min_support
    ]
    assert expected
    assert_same_rows(queries.frequent_category_sets(spark, data_dir), expected)
