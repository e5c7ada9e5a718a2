"""Connected components of similar items within buckets, without an all-pairs comparison.

Each item is first compared with the hub of each of its buckets, which connects a cluster of
near-duplicates in linear time. After that, only cross-component pairs can affect the result, and
all of those are checked. The components are therefore identical to those from comparing every pair
in every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gavelmart.operators.graph import connected_components
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize_with_cleanup, materialize

# Salt the pair join so that each bucket has one join key per this many postings.
_POSTINGS_PER_TILE = 64
# Larger buckets also get randomly chosen hubs, in case the primary hub is an outlier.
_RANDOM_HUB_COUNT = 2


@dataclass(frozen=True)
class Candidates:
    """Candidate nodes for similarity matching, and the predicates that filter and verify pairs.

    - `members` maps each `node` to a `group` of nodes that are equivalent under all filters. The
      group ID is the ID of one of its members.
    - `postings` has one row per `group` and `bucket`, with the group's `traits`. Only groups that
      share a bucket can match. The group with the smallest traits is the bucket's hub.
    - `may_link` is a cheap, symmetric prefilter on the traits of two postings.
    - `contents` holds the `content` of each `node`.
    - `is_link` verifies a match from the contents of two nodes.
    - `precedence` is an optional number, unique within a bucket, whose minimum selects the hub
      instead. If the traits are also numeric, hubs are then selected without sorting.
    """

    members: DataFrame
    postings: DataFrame
    may_link: Callable[[Column, Column], Column]
    contents: DataFrame
    is_link: Callable[[Column, Column], Column]
    precedence: Column | None = None

    def components(
        self, find_cross_edges: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the connected `component` of at least every `node` that has an edge.

        If given, `find_cross_edges` replaces the default join of all cross-component pairs. It
        receives each `node` with its current `component` and returns the edges between components.
        """
        hub_pairs = materialize(self._hub_pairs())
        edges = materialize(self._verified(hub_pairs))
        labels = materialize_with_cleanup(
            edges.sparkSession, lambda: connected_components(edges)
        )

        labelled = materialize(
            self.members.join(labels, "node", "left").withColumn(
                "component", coalesce("component", "node")
            )
        )
        cross_edges = materialize(
            find_cross_edges(labelled)
            if find_cross_edges
            else self._untried_links(labelled, hub_pairs)
        )
        if cross_edges.isEmpty():
            return labels
        node_components = labelled.select("node", "component")
        with_source = lookup(
            cross_edges, node_components.toDF("source", "one"), "source"
        )
        component_edges = lookup(
            with_source, node_components.toDF("target", "other"), "target"
        ).select("one", "other")
        merged = connected_components(
            materialize(component_edges.toDF("source", "target"))
        )
        return lookup(
            node_components, merged.toDF("component", "merged"), "component", "left"
        ).select("node", coalesce("merged", "component").alias("component"))

    def links(self) -> DataFrame:
        """Return each edge once as `source` and `target`. A cluster of n yields up to n^2/2."""
        singletons = self.members.withColumn("component", col("node"))
        return self._verified(self._pairs_across(singletons))

    def _hub_pairs(self) -> DataFrame:
        """Pair each member with the representative of its group and of each compatible hub."""
        posting = struct("traits", "group")
        is_large = count("*") > _POSTINGS_PER_TILE
        random_keys = (
            xxhash64("group", lit(salt)) for salt in range(_RANDOM_HUB_COUNT)
        )
        if self.precedence is None:
            primary_hub, random_hubs = F.min(posting), [
                min_by(posting, key) for key in random_keys
            ]
        else:
            primary_hub, *random_hubs = (
                struct(*(min_by(name, key).alias(name) for name in ("traits", "group")))
                for key in (self.precedence, *random_keys)
            )
        selected_hubs = array(
            primary_hub, *(when(is_large, hub) for hub in random_hubs)
        )
        hubs = self.postings.groupBy("bucket").agg(
            explode(array_compact(selected_hubs)).alias("hub")
        )
        group_hub_pairs = (
            lookup(self.postings, hubs, "bucket")
            .where(col("group") != col("hub.group"))
            .where(self.may_link(col("traits"), col("hub.traits")))
            .select("group", col("hub.group").alias("target"))
            .distinct()
        )
        node_hub_pairs = lookup(self.members, group_hub_pairs, "group").select(
            "node", "target"
        )
        pairs = node_hub_pairs.union(self.members.select("node", "group")).toDF(
            "source", "target"
        )
        return pairs.where(col("source") != col("target"))

    def _untried_links(
        self, labelled: DataFrame, checked_pairs: DataFrame
    ) -> DataFrame:
        symmetric_pairs = checked_pairs.union(checked_pairs.select("target", "source"))
        unchecked_pairs = self._pairs_across(labelled).join(
            symmetric_pairs, ["source", "target"], "left_anti"
        )
        return self._verified(unchecked_pairs)

    def _pairs_across(self, labelled: DataFrame) -> DataFrame:
        """Return all member pairs that pass the filters and differ in `component`.

        A cell is the subset of a group within one component. Cell pairs are filtered first, then
        expanded to node pairs. Cells in a bucket's main component are never joined to each other.
        """
        cell = struct("component", "group").alias("cell")
        cells = labelled.select("group", cell).distinct()
        cell_postings = materialize(lookup(self.postings, cells, "group").drop("group"))
        multi_component_buckets = (
            cell_postings.groupBy("bucket", "cell.component")
            .count()
            .groupBy("bucket")
            .agg(
                F.max(struct("count", "component"))["component"].alias("main"),
                ceil(F.sum("count") / _POSTINGS_PER_TILE).alias("tiles"),
                count("*").alias("components"),
            )
            .where(col("components") > 1)
        )
        candidate_cells = materialize(
            lookup(cell_postings, multi_component_buckets, "bucket")
        )
        non_main_cells = candidate_cells.where(
            col("cell.component") != col("main")
        ).select(
            "bucket",
            explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
            col("cell").alias("outsider"),
            col("traits").alias("outsider_traits"),
        )
        component = col("cell.component")
        cell_pairs = (
            candidate_cells.withColumn("tile", pmod(xxhash64("cell"), "tiles"))
            .join(non_main_cells, ["bucket", "tile"])
            .where((component == col("main")) | (component < col("outsider.component")))
            .where(self.may_link(col("outsider_traits"), col("traits")))
            .select(least("outsider", "cell"), greatest("outsider", "cell"))
            .toDF("one", "other")
            .distinct()
        )
        nodes = labelled.select(cell, "node")
        with_source = lookup(cell_pairs, nodes.toDF("one", "source"), "one")
        return lookup(with_source, nodes.toDF("other", "target"), "other").select(
            "source", "target"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        contents = self.contents.select("node", "content")
        with_source = lookup(pairs, contents.toDF("source", "one"), "source")
        content_pairs = lookup(with_source, contents.toDF("target", "other"), "target")
        return content_pairs.where(self.is_link(col("one"), col("other"))).select(
            "source", "target"
        )
