"""License notice detection using an exact set-similarity join of text blocks with templates.

Tokens are word bigrams. A block matches a template if it contains a given percentage of the
template's tokens. Tokens are ordered by ascending corpus frequency, and the prefix, length and
positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008) prune the candidate pairs without false
negatives. Only the templates and their tokens are broadcast.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from gavelmart.llm.expressions import ascii_lower, let, matches
from gavelmart.llm.license_notices import IDENTIFIERS, PHRASES, TEMPLATES
from gavelmart.sources.scratch import materialize

# Words are delimited by any ASCII character other than a digit or lowercase letter.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Limits the amount of data that is broadcast and collected to the driver.
MAX_TEMPLATE_TOKENS = 200_000
# Templates with fewer tokens would match by chance.
MIN_TEMPLATE_TOKENS = 10

Notices = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class _Template:
    """A tokenized license template.

    A matching block of `2 * stride` words contains at least `needed` of the `tokens`, including
    all the required (`telling`) ones.
    """

    label: str
    tokens: frozenset[str]
    telling: frozenset[str]
    needed: int
    stride: int

    @classmethod
    def of(cls, label: str, wording: str, min_percent: int) -> "_Template":
        tokens = _extract_bigrams(wording)
        required_tokens = frozenset().union(
            *map(_extract_bigrams, re.findall(r"\[(.*?)]", wording))
        )
        stride = 1 << (len(_split_words(wording)) - 1).bit_length()
        return cls(
            label, tokens, required_tokens, -(-len(tokens) * min_percent // 100), stride
        )


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    identifiers: Notices = IDENTIFIERS,
    min_percent: int = 85,
) -> DataFrame:
    """Detect the licenses mentioned in each row of `docs`, ignoring ASCII case.

    Word offsets are zero-based. Returns `doc_id`, `n_words` and:

    - `places`: the start offset (`word`) and `label` of each exact match of the `phrases`
    - `names`: the same for the `identifiers`
    - `blocks`: the start offset (`word`), `label` and `containment` of each block that contains at
      least `min_percent` of a template's tokens, including all those in square brackets. Blocks
      overlap by 50%. The stride is the template's word count rounded up to a power of two, so a
      notice fits entirely within one block but can't be spread over a much longer span.
    - `labels`: the sorted, distinct labels from all three
    - `score`: 1 if a phrase or identifier matches, otherwise the highest containment, or 0 if none

    Null and empty texts have no words and no matches. Rows are scanned independently.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    parsed_templates = [_Template.of(*template, min_percent) for template in templates]
    sizes = [len(template.tokens) for template in parsed_templates]
    if (
        not parsed_templates
        or min(sizes) < MIN_TEMPLATE_TOKENS
        or sum(sizes) > MAX_TEMPLATE_TOKENS
    ):
        raise ValueError(
            f"need templates of {MIN_TEMPLATE_TOKENS} tokens or more, {MAX_TEMPLATE_TOKENS} in all"
        )
    if not all(_extract_bigrams(wording) for _, wording in (*phrases, *identifiers)):
        raise ValueError("phrases and identifiers must have two words or more")

    vocabulary = frozenset().union(*(template.tokens for template in parsed_templates))
    scanned = materialize(
        _scan_documents(docs, vocabulary, places=phrases, names=identifiers)
    )
    block_matches = (
        _find_matching_blocks(scanned, parsed_templates, vocabulary)
        .groupBy("row")
        .agg(
            sort_array(collect_set(struct("word", "label", "containment"))).alias(
                "blocks"
            )
        )
    )
    exact_matches = concat("places", "names")
    blocks = coalesce("blocks", array())
    max_containment = coalesce(array_max(blocks["containment"]), lit(0.0))
    return scanned.join(block_matches, "row", "left").select(
        *("doc_id", "n_words", "places", "names"),
        blocks.alias("blocks"),
        sort_array(array_union(exact_matches["label"], blocks["label"])).alias(
            "labels"
        ),
        when(F.size(exact_matches) > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def _split_words(wording: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, wording.encode().lower().decode())


def _extract_bigrams(wording: str) -> frozenset[str]:
    return frozenset(map(" ".join, pairwise(_split_words(wording))))


def _scan_documents(
    docs: DataFrame, vocabulary: frozenset[str], **exact_notices: Notices
) -> DataFrame:
    """Collect exact matches and token hits in a single pass over the texts.

    Tokens that appear in no template can't contribute to an overlap, so they are dropped unless
    they start one of the `exact_notices`.
    """

    def get_first_tokens(notices: Notices) -> set[str]:
        return {" ".join(_split_words(wording)[:2]) for _, wording in notices}

    search_tokens = vocabulary.union(*map(get_first_tokens, exact_notices.values()))

    def find_exact_matches(words: Column, hits: Column, notices: Notices) -> Column:
        notices_json = json.dumps(
            [{"label": label, "words": _split_words(text)} for label, text in notices]
        )
        patterns = from_json(
            lit(notices_json), "array<struct<label: string, words: array<string>>>"
        )

        def find_matches_at(offset: Column) -> Column:
            def is_match(wording: Column) -> Column:
                return (
                    F.slice(words, offset + 1, F.size(wording["words"]))
                    == wording["words"]
                )

            return transform(
                F.filter(patterns, is_match)["label"],
                lambda label: struct(
                    offset.cast("long").alias("word"), label.alias("label")
                ),
            )

        candidate_hits = F.filter(
            hits, lambda hit: hit["token"].isin(sorted(get_first_tokens(notices)))
        )
        return flatten(transform(candidate_hits["at"], find_matches_at))

    def build_result(words: Column, hits: Column) -> Column:
        match_cols = (
            find_exact_matches(words, hits, notices).alias(name)
            for name, notices in exact_notices.items()
        )
        return struct(
            F.size(words).cast("long").alias("n_words"), *match_cols, hits.alias("hits")
        )

    def scan(words: Column) -> Column:
        def token_at(offset: Column) -> Column:
            return concat(get(words, offset), lit(" "), get(words, offset + 1))

        first_words = sorted({token.split(" ")[0] for token in search_tokens})
        hit_offsets = F.filter(
            sequence(lit(0), F.size(words)),
            lambda offset: get(words, offset).isin(first_words)
            & token_at(offset).isin(sorted(search_tokens)),
        )
        hits = transform(
            hit_offsets,
            lambda offset: struct(offset.alias("at"), token_at(offset).alias("token")),
        )
        return let(hits, lambda bound_hits: build_result(words, bound_hits))

    scan_result = let(matches(ascii_lower(col("text")), LICENSE_WORD_PATTERN), scan)
    return docs.select("doc_id", inline(array(scan_result))).withColumn(
        "row", monotonically_increasing_id()
    )


def _find_matching_blocks(
    scanned: DataFrame, templates: list[_Template], vocabulary: frozenset[str]
) -> DataFrame:
    """Return the `row`, start `word`, `label` and `containment` of each block-template match."""
    hits = scanned.withColumn("variety", F.size(array_distinct("hits.token")))
    hits = hits.select("row", "n_words", "variety", inline("hits"))
    token_counts = dict(hits.groupBy("token").count().collect())
    rarest_first = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    ranks = {token: rank for rank, token in enumerate(rarest_first)}

    def create_broadcast_df(rows: list[tuple], *column_names: str) -> DataFrame:
        return broadcast(
            scanned.sparkSession.createDataFrame(
                pa.table(list(zip(*rows)), column_names)
            )
        )

    token_index = create_broadcast_df(
        _build_token_index(templates, ranks), "token", "rank", "stride", "least"
    )
    stride = col("stride")
    min_overlap = col("least")
    block_start = col("at") - col("at") % stride
    # Skip a trailing half block, which the previous block already covers.
    is_valid_block = (col("word") == 0) | col("word").between(
        0, col("n_words") - stride - 1
    )
    blocks = (
        hits.join(token_index, "token")
        .where(col("variety") >= min_overlap)
        .withColumn("word", explode(array(block_start - stride, block_start)))
        .where(is_valid_block)
        .groupBy("row", "stride", "least", "word")
        .agg(sort_array(collect_set("rank")).alias("tokens"))
    )

    prefix_rows = _build_template_prefixes(templates, ranks)
    template_prefixes = create_broadcast_df(
        prefix_rows, "stride", "rank", "label", "needed", "template", "telling"
    )
    size = F.size("tokens")
    required_overlap = col("needed")
    block_prefix = F.slice(
        "tokens", 1, greatest(size - min_overlap + 1, lit(0)).cast("int")
    )
    candidates = (
        blocks.select("*", posexplode(block_prefix).alias("position", "rank"))
        .join(template_prefixes, ["stride", "rank"])
        .where(size >= required_overlap)
        .where(size - col("position") >= required_overlap)
    )
    shared = array_intersect("tokens", "template")
    missing_required = array_except(
        F.slice("template", 1, col("telling").cast("int")), "tokens"
    )
    # The join emits a pair once per shared prefix token, so deduplicate by keeping the first.
    is_first = get(shared, 0) == col("rank")
    return candidates.where(
        is_first
        & (F.size(shared) >= required_overlap)
        & (F.size(missing_required) == 0)
    ).select(
        "row",
        "word",
        "label",
        (F.size(shared) / F.size("template")).alias("containment"),
    )


def _build_token_index(
    templates: list[_Template], ranks: dict[str, int]
) -> list[tuple]:
    """Build a (token, rank, stride, minimum overlap) row for each token used at each stride."""
    rows = []
    for stride in {template.stride for template in templates}:
        stride_templates = [
            template for template in templates if template.stride == stride
        ]
        tokens = frozenset().union(*(template.tokens for template in stride_templates))
        min_overlap = min(template.needed for template in stride_templates)
        rows += [(token, ranks[token], stride, min_overlap) for token in tokens]
    return rows


def _build_template_prefixes(
    templates: list[_Template], ranks: dict[str, int]
) -> list[tuple]:
    """Index each template by its prefix: enough of its rarest tokens that any match includes one.

    Each row ends with the ranks of all tokens, required ones first, and the required token count.
    """
    rows = []
    for template in templates:
        token_ranks = [
            ranks[token]
            for token in (*template.telling, *(template.tokens - template.telling))
        ]
        template_fields = (
            template.label,
            template.needed,
            token_ranks,
            len(template.telling),
        )
        prefix = sorted(token_ranks)[: len(token_ranks) - template.needed + 1]
        rows += [(template.stride, rank, *template_fields) for rank in prefix]
    return rows
