"""Connected components and PageRank over an edge table with the columns `source` and `target`.

Both algorithms iterate joins and aggregations. A node's neighbours are never collected in one
place, so the cost of a high-degree node is proportional to its edges. Several iterations run as one
query, in which Spark shuffles the edges only once, before checkpointing to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import IterationCheckpoint, materialize

_HOPS_PER_PASS = 4
_STEPS_PER_PASS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by one of the member nodes.

    Uses randomized contraction: each pass merges every node into the nearby node with the lowest
    hash under a new salt, keeping only edges between different merged nodes. The graph shrinks by a
    constant factor on average, so even a long chain needs few passes (Bögeholz, Brand and Todor,
    ICDE 2020).
    """
    mappings = []
    checkpoint = IterationCheckpoint()
    edge_count = None
    while edge_count != 0:
        mapping = materialize(_find_min_rank_neighbours(edges, salt=len(mappings)))
        mappings.append(mapping)
        edges, edge_count = checkpoint.advance(_merge_nodes(edges, mapping), count("*"))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup(mapping, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the PageRank `score` and `in_degree` of each `node`. Edges must be distinct.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. This only rescales
    the result, so the iteration omits it and scores are normalized to a mean of 1 at the end.
    Iteration stops once every score is guaranteed to be within the relative `tolerance` of the
    exact solution.
    """
    nodes = materialize(
        _compute_degrees(edges).withColumn("id", monotonically_increasing_id())
    )
    sources = nodes.select(
        col("node").alias("source"),
        "id",
        try_divide(lit(damping), "out_degree").alias("weight"),
        (col("in_degree") > 0).alias("from_inner"),
    )
    targets = nodes.select("node", "id", col("out_degree") > 0).toDF(
        "target", "to", "to_inner"
    )
    weighted_edges = lookup(lookup(edges, sources, "source"), targets, "target").drop(
        "source", "target"
    )
    weighted_edges = materialize(weighted_edges)

    # Iterate only over inner nodes, which have both incoming and outgoing edges. The remaining
    # scores are derived from theirs.
    base_score = lit(1 - damping)
    unscaled_tolerance = tolerance / (2 + tolerance)
    inner_scores = _compute_unscaled_scores(
        weighted_edges.where("to_inner"), base_score, unscaled_tolerance
    )
    contributions = (
        lookup(weighted_edges, inner_scores, "id", "left")
        .groupBy(col("to").alias("id"))
        .agg(F.sum(col("weight") * coalesce("score", base_score)).alias("received"))
    )
    scores = nodes.join(contributions, "id", "left").withColumn(
        "score", base_score + zeroifnull("received")
    )
    mean_score = scores.agg(avg("score")).scalar()
    return scores.select(
        "node", (col("score") / mean_score).alias("score"), "in_degree"
    )


def _compute_unscaled_scores(
    edges: DataFrame, base_score: Column, tolerance: float
) -> DataFrame:
    """Compute the unscaled `score` of each target node `id` in the weighted `edges`."""
    external_weight = F.sum(when(col("from_inner"), 0.0).otherwise(col("weight")))
    constant_terms = edges.groupBy("to").agg(
        (base_score * (1 + external_weight)).alias("fixed")
    )
    # Store each node's constant per-iteration term on a zero-weight self-loop.
    terms = materialize(
        constant_terms.select(
            col("to").alias("id"), "to", lit(0.0).alias("weight"), "fixed"
        ).union(edges.where("from_inner").select("id", "to", "weight", lit(0.0)))
    )

    def run_pass(scores: DataFrame) -> DataFrame:
        sum_exprs = [
            expr(f"sum(fixed + weight * {name}) AS {name}")
            for name in scores.columns[1:]
        ]
        for _ in range(_STEPS_PER_PASS):
            scores = (
                lookup(terms, scores, "id")
                .groupBy(col("to").alias("id"))
                .agg(*sum_exprs)
            )
        return scores

    # `floor` is the result of one pass starting from all zeros. If no score changes by more than a
    # given fraction of its floor in a pass, that fraction bounds the relative error of every score.
    initial_scores = terms.where(col("fixed") > 0).selectExpr(
        "id", "1D AS score", "0D AS floor"
    )
    checkpoint = IterationCheckpoint()
    scores, max_delta = checkpoint.advance(run_pass(initial_scores), F.max(lit(1.0)))
    while max_delta is not None and max_delta > tolerance:
        previous_scores = scores.withColumnRenamed("score", "before")
        scores, max_delta = checkpoint.advance(
            run_pass(scores.drop("floor")).join(previous_scores, "id"),
            F.max(F.abs(col("score") - col("before")) / col("floor")),
        )
        scores = scores.drop("before")
    return scores.drop("floor")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    return endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("out_degree"),
        count_if(col("end") == 1).alias("in_degree"),
    )


def _find_min_rank_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the lowest salted hash within `_HOPS_PER_PASS` hops."""
    symmetric_edges = edges.select(
        stack(lit(2), "source", "target", "target", "source").alias("node", "neighbour")
    )

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(salt)).alias("hash"), col(node_col).alias("node")
        )

    def min_rank_per_node(ranks: DataFrame) -> DataFrame:
        return (
            ranks.toDF("node", "first")
            .groupBy("node")
            .agg(F.min("first").alias("first"))
        )

    min_ranks = min_rank_per_node(
        symmetric_edges.select("node", least(hash_rank("node"), hash_rank("neighbour")))
    )
    for _ in range(_HOPS_PER_PASS - 1):
        propagated = lookup(symmetric_edges, min_ranks, "node").select(
            "neighbour", "first"
        )
        min_ranks = min_rank_per_node(propagated)
    return min_ranks.select("node", col("first.node").alias("component"))


def _merge_nodes(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    source_mapped = lookup(edges, mapping.toDF("source", "one"), "source")
    return (
        lookup(source_mapped, mapping.toDF("target", "other"), "target")
        .where(col("one") != col("other"))
        .select(
            least("one", "other").alias("source"),
            greatest("one", "other").alias("target"),
        )
        .distinct()
    )
