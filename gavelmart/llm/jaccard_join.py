"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is the grouped prefix join of Bouros, Ge and Mamoulis (2012). Texts with the same prefix and
set size pass or fail every filter together, so they are collapsed into one group. Pairs of groups
are filtered by prefix, length and position, and only then expanded to members and verified.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    octet_length,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from gavelmart.functions.parsing import with_pushdown_barrier
from gavelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_document_results,
    document_key,
    temp_column_name,
)
from gavelmart.llm.links import Candidates
from gavelmart.llm.shingle_prefixes import (
    PARITY_WORDS,
    compute_rarest_prefixes,
    shingle_set,
    text_digest,
)
from gavelmart.llm.sieve import bloom_filtered_lookup
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    materialize_measured,
)


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle width and the minimum Jaccard similarity, in percent, for documents to match.

    A shingle is `width` consecutive ASCII-lowercased words, or all words of a shorter text. Shingles
    are compared by 64-bit hash. A text with no words has no shingles and never matches.
    """

    width: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("width must be positive, and min_percent from 1 to 100")

    def is_reached(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether two sets sharing `overlap` shingles meet the similarity threshold."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def may_link(self, left: Column, right: Column) -> Column:
        """Apply the `has_room` filters plus a bitmap filter.

        The Hamming distance between the `parity` bitmaps is a lower bound on the number of differing
        shingles. A group whose members have different bitmaps has a null `parity` and passes.
        """
        xor_words = (
            left["parity"][i].bitwiseXOR(right["parity"][i])
            for i in range(PARITY_WORDS)
        )
        max_overlap = (
            left["size"] + right["size"] - zeroifnull(sum(map(bit_count, xor_words)))
        ) / 2
        return self.has_room(left, right) & self.is_reached(
            max_overlap, left["size"], right["size"]
        )

    def has_room(self, left: Column, right: Column) -> Column:
        """Apply the length and positional filters, using each set's `size` and shingle `position`.

        The overlap is bounded by the shingles remaining in either set from the first shared one.
        """
        max_overlap = least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        return self.is_reached(max_overlap, left["size"], right["size"])

    def is_link(self, left: Column, right: Column) -> Column:
        """Check whether two shingle sets meet the similarity threshold."""
        sets = array_intersect(left, right), left, right
        return self.is_reached(*(size(shingles).cast("long") for shingles in sets))


def find_similar_groups(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Assign each row of `docs` to its connected component in the similarity graph.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum `doc_id` in the component) and
    `component_size` (its row count). Rows with a null `doc_id` are matched like any other, but
    `component_id` is null only if every `doc_id` in the component is null.
    """
    groups = materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_groups(docs, config)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the first document of each `find_similar_groups` group, deduplicating repeated rows."""

    def find_first_docs() -> DataFrame:
        return (
            _assign_groups(docs, config)
            .where("is_first")
            .groupBy(*DOC_KEY_COLUMNS)
            .count()
        )

    def deduplicate(df: DataFrame, result: Column) -> DataFrame:
        unique_rows = df.where(result["count"] == 1)
        key_col = temp_column_name()
        if not has_duplicate_rows:
            return unique_rows
        duplicate_rows = df.where(result["count"] > 1).withColumn(key_col, result)
        return unique_rows.union(duplicate_rows.dropDuplicates([key_col]).drop(key_col))

    first_docs = materialize_with_cleanup(docs.sparkSession, find_first_docs)
    has_duplicate_rows = not first_docs.where(col("count") > 1).isEmpty()
    return apply_document_results(docs, first_docs, deduplicate)


def find_similar_pairs(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to those texts.

    Each distinct text is represented by its minimum `doc_id`. The first DataFrame has the pairs,
    with `doc_id <= similar_id`. The second maps each row's `doc_id` to its `representative`.
    """
    doc_nodes, _, candidates = _prepare_candidates(docs, config)
    representatives = materialize(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("representative"))
    )
    with_source_id = lookup(
        candidates.links(), representatives.toDF("source", "one"), "source"
    )
    pairs = lookup(
        with_source_id, representatives.toDF("target", "other"), "target"
    ).select(
        least("one", "other").alias("doc_id"),
        greatest("one", "other").alias("similar_id"),
    )
    return pairs, lookup(doc_nodes, representatives, "node").select(
        "doc_id", "representative"
    )


def _assign_groups(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    doc_nodes, prefixes, candidates = _prepare_candidates(docs, config)
    node_components = prefixes.select("node", "size").join(
        candidates.components(), "node", "left"
    )
    singleton_id = text_digest(concat_ws(" ", *DOC_KEY_COLUMNS))
    component = when(col("size") > 0, coalesce("component", "node")).otherwise(
        singleton_id
    )
    assignments = materialize(
        lookup(doc_nodes, node_components, "node").withColumn("component", component)
    )
    components = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id"),
        count("*").alias("component_size"),
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first"),
    )
    return lookup(assignments, components, "component").select(
        *(
            *DOC_KEY_COLUMNS,
            "doc_id",
            col("size").alias("n_shingles"),
            "component_id",
            "component_size",
        ),
        (struct(*DOC_KEY_COLUMNS) == col("first")).alias("is_first"),
    )


def _prepare_candidates(
    docs: DataFrame, config: JaccardConfig
) -> tuple[DataFrame, DataFrame, Candidates]:
    """Return each row's text digest (`node`), each node's prefix, and the candidate pairs."""
    docs = docs.select("doc_id", "text")
    node = text_digest(col("text")).alias("node")
    doc_nodes, text_bytes = materialize_measured(
        docs.select(
            *document_key(), "doc_id", node, octet_length("text").alias("bytes")
        ),
        zeroifnull(F.sum("bytes")),
    )
    prefixes = materialize(
        compute_rarest_prefixes(docs, text_bytes, config.width, config.min_percent)
    )

    # A text that shares no prefix shingle with another text can only match its exact duplicates.
    shared_prefixes = prefixes.where(size("shared") > 0)
    groups = materialize(
        shared_prefixes.groupBy("prefix_digest").agg(
            F.min("node").alias("group"),
            count("*").alias("texts"),
            *(any_value(name).alias(name) for name in ("size", "unshared", "shared")),
            when(F.min("parity") == F.max("parity"), F.min("parity")).alias("parity"),
        )
    )
    postings = materialize(_build_candidate_postings(groups, config))
    candidate_groups = groups.join(postings.select("group").distinct(), "group")
    members = materialize(
        lookup(shared_prefixes, candidate_groups, "prefix_digest").select(
            "node", "group"
        )
    )
    node_texts = docs.select(with_pushdown_barrier(node).alias("node"), "text")
    shingle_sets = materialize(
        bloom_filtered_lookup(node_texts, members.select("node"), ["node"])
        .distinct()
        .select("node", shingle_set(col("text"), config.width).alias("content"))
    )
    candidates = Candidates(
        members, postings, config.may_link, shingle_sets, config.is_link
    )
    return doc_nodes, prefixes, candidates


def _build_candidate_postings(groups: DataFrame, config: JaccardConfig) -> DataFrame:
    """Build an inverted index from prefix shingles to groups, pruning postings that can't match."""
    position = (col("unshared") + col("at")).alias("position")
    postings = groups.select("*", posexplode("shared").alias("at", "bucket")).select(
        "group", "texts", "bucket", struct(position, "size", "parity").alias("traits")
    )
    # Prune against a best-case posting: the bucket's smallest set size and most remaining shingles.
    min_size = F.min("traits.size")
    max_remaining = F.max(expr("traits.size - traits.position"))
    best_case = struct(
        (min_size - max_remaining).alias("position"), min_size.alias("size")
    )
    buckets = postings.groupBy("bucket").agg(
        best_case.alias("ideal"), F.sum("texts").alias("rivals")
    )
    return (
        lookup(postings, buckets.where(col("rivals") > 1), "bucket")
        .where(config.has_room(col("traits"), col("ideal")))
        .select("group", "bucket", "traits")
    )
