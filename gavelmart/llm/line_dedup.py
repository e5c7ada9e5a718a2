"""Corpus-wide removal of exact and near-duplicate lines.

Lines with the same normalized form are collapsed first. Distinct lines are then bucketed by blocks
of their SimHash signatures, candidate pairs are verified by edit distance, and only the earliest
occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gavelmart.llm import simhash
from gavelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_document_results,
    document_key,
    refresh_char_count,
)
from gavelmart.llm.edit_distance import TextBatch
from gavelmart.llm.expressions import let
from gavelmart.llm.line_forms import normalize_lines
from gavelmart.llm.line_tiles import find_cross_component_edges
from gavelmart.llm.links import Candidates
from gavelmart.llm.shared_keys import NODE_BITS, shared_buckets
from gavelmart.llm.sieve import split_by_bloom_filter, bloom_filtered_lookup
from gavelmart.operators.skew import lookup
from gavelmart.session import temporary_settings
from gavelmart.sources.scratch import materialize_with_cleanup, materialize

_PLACE = (*DOC_KEY_COLUMNS, "line_no")
_DIGEST = ("high", "low")
# Each normalized line is stored in the column for the first applicable range in `simhash.PARTS`.
_FORMS = ("short_form", "long_form")
# Up to this many lines, broadcast a bitmap with one bit per line: 32 MB, in pages of 16 64-bit words.
_MOST_MAPPED_LINES, _PAGE_BITS = 2**28, 10
# Intermediate tables hold mostly hashes, IDs and text, which don't benefit from dictionary encoding.
_NO_DICTIONARIES = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineDedupConfig:
    """Matching settings. Two lines match if they are similar and share a `simhash.line_keys` key.

    Lines are similar if their normalized forms have an edit similarity of at least `min_percent`,
    defined as one minus the edit distance divided by the longer length. All matches are found.

    Similar lines under 20 characters always share a blocking key. For longer lines, recall is above
    90% even right at an 85% threshold, for word substitutions, insertions and deletions as well as
    character substitutions. It drops sharply when character insertions or deletions are scattered
    across more than about 1 in 20 positions. An `exhaustive` search requires no shared key and
    finds every similar pair, but its cost is quadratic in the number of lines.
    """

    min_percent: int = 85
    exhaustive: bool = False

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from `docs` and list their zero-based indices in `removed_lines`.

    All rows are returned. Lines are split on "\\n". The occurrence kept is the first one in the
    document with the lowest rank. Lines with no letter or digit are always kept, null text stays
    null, and text that loses every line becomes empty. `n_chars` is updated if present.
    """
    texts = docs.select(*document_key(), "text")
    with temporary_settings(docs.sparkSession, _NO_DICTIONARIES):
        duplicates = materialize_with_cleanup(
            docs.sparkSession, lambda: _find_duplicate_lines(texts, config)
        )

    def remove_duplicates(df: DataFrame, result: Column) -> DataFrame:
        def join_remaining_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), result["lines"]
            )
            return array_join(
                transform(kept_indices, lambda index: get(lines, index)), "\n"
            )

        text = when(result.isNull(), col("text")).otherwise(
            let(split("text", "\n"), join_remaining_lines)
        )
        removed_lines = coalesce(result["lines"], array())
        return df.withColumns({"text": text, "removed_lines": removed_lines})

    return refresh_char_count(
        apply_document_results(docs, duplicates, remove_duplicates)
    )


def _find_duplicate_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the sorted indices of the `lines` to remove for each document with duplicates."""
    lines = materialize(_explode_lines(texts, config)).withColumn(
        "content", coalesce(*_FORMS)
    )
    # Lines with the same normalized form are interchangeable, so search only one representative.
    exact_groups = materialize(
        lines.groupBy(*_DIGEST)
        .agg(F.min("node").alias("proxy"), count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    exact_duplicates = materialize(
        bloom_filtered_lookup(lines, exact_groups, _DIGEST).select(
            "node", "proxy", *_PLACE
        )
    )
    normalized = lines.select("node", "length", *_FORMS)
    line_count = lines.count()
    anti_join = (
        _bitmap_anti_join
        if line_count <= _MOST_MAPPED_LINES
        else _anti_join_preserving_locality
    )
    buckets = _assign_buckets(
        anti_join(normalized, exact_duplicates.where("node != proxy")),
        config,
        line_count,
    )
    node_buckets = materialize(
        buckets.groupBy("node")
        .agg(collect_set("bucket").alias("buckets"))
        .join(
            exact_groups.select(col("proxy").alias("node"), "occurrences"),
            "node",
            "left",
        )
    )
    candidates = materialize(
        bloom_filtered_lookup(lines.drop(*_DIGEST, *_FORMS), node_buckets, ["node"])
    )
    components = _find_components(candidates, config.min_percent)

    unique_candidates = candidates.where(col("occurrences").isNull())
    members = exact_duplicates.select("proxy", *_PLACE).union(
        unique_candidates.select("node", *_PLACE)
    )
    positions = materialize(
        lookup(members, components.toDF("proxy", "component"), "proxy", "left").select(
            coalesce("component", "proxy").alias("component"),
            struct(*_PLACE).alias("place"),
        )
    )
    first_occurrences = positions.groupBy("component").agg(
        F.min("place").alias("keeper")
    )
    return (
        lookup(positions, first_occurrences, "component")
        .where("place != keeper")
        .select("place.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("line_no")).alias("lines"))
    )


def _explode_lines(texts: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each non-empty normalized line with its `node` ID, position, `length` and digest."""
    content = col("form.content")
    length = col("form.length").cast("long")
    is_short = _min_match_length(length, config) < simhash.PARTS[0].stop
    return (
        texts.select(
            *DOC_KEY_COLUMNS,
            posexplode(normalize_lines(col("text"))).alias("line_no", "form"),
        )
        .where(length > 0)
        .select(
            *_PLACE,
            monotonically_increasing_id().alias("node"),
            length.alias("length"),
            *(xxhash64(lit(name), content).alias(name) for name in _DIGEST),
            *(
                when(condition, content).alias(name)
                for condition, name in zip((is_short, ~is_short), _FORMS)
            ),
        )
    )


def _min_match_length(length: Column, config: LineDedupConfig) -> Column:
    return ceil(length * config.min_percent / 100)


def _bitmap_anti_join(lines: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Anti-join on `node` without shuffling `lines`. Long runs of IDs keep the bitmap small."""
    words_per_page = 2 ** (_PAGE_BITS - 6)
    page = shiftright("node", _PAGE_BITS)
    word = (shiftright("node", 6) % words_per_page).cast("int")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("node") % 64).cast("int")
    )
    bitmap = array(
        *(bit_or(when(word == i, bit_mask).otherwise(0)) for i in range(words_per_page))
    )
    pages = broadcast(unwanted.groupBy(page.alias("page")).agg(bitmap.alias("marks")))
    is_bit_set = (page == col("page")) & (get("marks", word).bitwiseAND(bit_mask) != 0)
    return lines.join(pages, is_bit_set, "left_anti")


def _anti_join_preserving_locality(lines: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Anti-join on `node`, keeping adjacent node IDs colocated for `shared_buckets`."""
    possible_matches, non_matches = split_by_bloom_filter(lines, unwanted, ["node"])
    block_window = Window.partitionBy(shiftright("node", NODE_BITS))
    node_window = block_window.orderBy("node").rangeBetween(0, 0)
    combined = possible_matches.unionByName(
        unwanted.select("node"), allowMissingColumns=True
    )
    false_positives = combined.withColumn("rows", count("*").over(node_window)).where(
        col("rows") == 1
    )
    return non_matches.union(false_positives.drop("rows"))


def _find_components(lines: DataFrame, min_percent: int) -> DataFrame:
    """Return a `component` for at least every `node` that matches another in its `buckets`."""
    # Use the line with the most occurrences and shared buckets as the hub: it is likely the original.
    weight = least(coalesce("occurrences", lit(1)) * size("buckets"), lit(2**22))
    rarity = (shiftrightunsigned(xxhash64("node"), 24) - weight * 2**40).alias("rarity")
    group = col("node").alias("group")
    traits = col("length").alias("traits")

    def passes_length_filter(*lengths: Column) -> Column:
        return 100 * least(*lengths) >= min_percent * greatest(*lengths)

    @arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = np.arange(2 * len(left)).reshape(2, -1)
        return pa.array(
            TextBatch(pa.concat_arrays([left, right])).are_alike(*pairs, min_percent)
        )

    candidates = Candidates(
        members=lines.select("node", group),
        postings=lines.select(
            group, traits, rarity, explode("buckets").alias("bucket")
        ),
        may_link=passes_length_filter,
        contents=lines,
        is_link=is_match,
        precedence=col("rarity"),
    )
    return candidates.components(
        lambda labelled: find_cross_component_edges(lines, labelled, min_percent)
    )


def _assign_buckets(
    normalized: DataFrame, config: LineDedupConfig, line_count: int
) -> DataFrame:
    """Assign each `node` to the `bucket`s it shares with its candidate matches."""
    # Use the stored length, since recomputing it would scan the text on every reference.
    length = col("length")
    min_length = _min_match_length(length, config)
    if config.exhaustive:
        length_bins = sequence(
            *(floor(4 * log2(bound)) for bound in (min_length, length))
        )
        return normalized.select("node", explode(length_bins).alias("bucket"))

    def bucket_length_range(index: int, length_range: range) -> DataFrame:
        in_range = normalized.where(
            (length >= length_range.start) & (min_length < length_range.stop)
        )
        lines = in_range.withColumn("content", coalesce(*_FORMS[: index + 1]))
        key_fn = partial(
            simhash.line_keys, min_percent=config.min_percent, part=length_range
        )
        return materialize(
            shared_buckets(lines, key_fn, line_count * simhash.KEYS_PER_PART)
        )

    # Process length ranges sequentially so that only one range's keys are on disk at a time.
    return reduce(
        DataFrame.union, starmap(bucket_length_range, enumerate(simhash.PARTS))
    )
