"""Masking of PII and of the context terms that could be used to re-identify it.

Anyone with the corpus can reverse a mask if a rare nearby word co-occurs with just one address. An
entity c has information content IC(c) = -log p(c), of which a term t discloses PMI(c, t) =
log p(c, t) / (p(c) p(t)) (Sánchez and Batet, 2016). Probabilities are fractions of all
documents. A term that discloses too much is generalised to a safe prefix, or else removed.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from gavelmart.llm import batches
from gavelmart.llm.batches import Words
from gavelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    apply_document_results,
    document_key,
    refresh_char_count,
)
from gavelmart.llm.expressions import null_to_empty
from gavelmart.llm.personal_data import (
    PII_KINDS,
    PII_PREFILTER_PATTERN,
    Mention,
    find_mentions,
)
from gavelmart.llm.sieve import split_by_bloom_filter, bloom_filtered_lookup
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize_with_cleanup, materialize

SPAN_KINDS = (*PII_KINDS, "protected", "term")

_TERM = re.compile("[^ ]+")
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_MENTION_TYPE = pa.struct(
    {
        "kind": pa.string(),
        **_SPAN_FIELDS,
        "entity": pa.binary(),
        "context": pa.list_(pa.string()),
    }
)
_MENTIONS_SCHEMA = "array<struct<kind string, start int, end int, entity binary, context array<string>>>"
_OCCURRENCES_SCHEMA = "array<struct<start int, end int, term string>>"
_COUNT_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class SanitisationPolicy:
    """Disclosure thresholds, and terms to protect in addition to addresses and numbers.

    A term is a lowercased run of letters, marks and digits. It co-occurs with an entity in a
    document if it is within `reach` terms before or after a mention. It is disclosing if it
    co-occurs in at least `min_texts` distinct texts and reveals at least `max_share` of the entity's
    information content. It is then truncated to the first length in `kept_letters` that is safe.

    `min_texts` defaults to 1 because a word unique to one text identifies that text. Each of the
    `protected_terms`, such as a name or a diagnosis, is also treated as an entity.
    """

    max_share: float = 0.9
    reach: int = 10
    min_texts: int = 1
    kept_letters: tuple[int, ...] = (4, 2)
    protected_terms: frozenset[str] = frozenset()

    def forms_of(self, term: str) -> list[str]:
        """Return a term and its generalisations, each matching all longer terms with that prefix."""
        return [
            term,
            *(
                f"{term[:prefix_len]}*"
                for prefix_len in self.kept_letters
                if len(term) > prefix_len
            ),
        ]


def find_private_spans(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add a `private_spans` column to `docs`, sorted in `SPAN_KINDS` order and then by `start`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `replacement`. Spans
    of different kinds may overlap. Every occurrence of a term gets a span if the document mentions
    an entity that the term discloses, so texts without mentions, including null and empty ones,
    have no spans. All rows count towards the probabilities, including duplicates.
    """
    spans = materialize_with_cleanup(docs.sparkSession, lambda: _spans(docs, policy))

    def attach_spans(df: DataFrame, result: Column) -> DataFrame:
        return df.withColumn("private_spans", coalesce(result["spans"], array()))

    return apply_document_results(docs, spans, attach_spans)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Run `find_private_spans` and replace the spans in `text`. Offsets refer to the original text.

    Null text stays null. `n_chars` is updated if the column exists.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    text = redact(make_valid_utf8("text"), "private_spans")
    return refresh_char_count(find_private_spans(docs, policy).withColumn("text", text))


def _spans(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the sorted `spans` of each document that has any. Identical texts share a `digest`."""
    mention_array = batches.map_texts(
        partial(_extract_mentions, policy), _MENTIONS_SCHEMA, col("text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    doc_mentions = materialize(
        docs.select(*document_key(), digest, inline(mention_array))
    )
    mentions = materialize(
        doc_mentions.groupBy("digest", *_MENTION_TYPE.names).agg(
            count("*").alias("copies"), F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        )
    )
    mention_spans = mentions.withColumn("replacement", format_string("<%s>", "kind"))
    term_spans = _find_disclosing_spans(
        docs,
        mentions,
        materialize(_find_disclosing_terms(docs, mentions, policy)),
        policy,
    )
    span = struct("kind", "start", "end", "replacement").alias("span")
    ranked_span = struct(array_position(lit(list(SPAN_KINDS)), col("kind")), span)
    spans_by_digest = (
        term_spans.union(mention_spans.select(term_spans.columns))
        .groupBy("digest")
        .agg(sort_array(collect_list(ranked_span))["span"].alias("spans"))
    )
    return lookup(
        doc_mentions.select(*DOC_KEY_COLUMNS, "digest").distinct(),
        spans_by_digest,
        "digest",
    ).drop("digest")


def _find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Pair each `entity` with every `term` or generalisation that reaches the disclosure threshold."""

    def count_documents(count_column: str, *group_keys: Column) -> DataFrame:
        by_text = mentions.select("digest", "copies", *group_keys).distinct()
        aggregates = F.sum("copies").alias(count_column), count("*").alias("texts")
        totals = by_text.groupBy(by_text.columns[2:]).agg(*aggregates)
        return totals.where(col("texts") >= policy.min_texts).drop("texts")

    entity_counts = count_documents("with_entity", col("entity"))
    pair_counts = materialize(
        count_documents("with_both", col("entity"), explode("context").alias("term"))
    )
    texts = docs.select(make_valid_utf8(null_to_empty(col("text"))).alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_terms, policy), "term string, documents long"
    )
    term_counts = (
        split_by_bloom_filter(partial_counts, pair_counts, ["term"])[0]
        .groupBy("term")
        .agg(F.sum("documents").alias("n"))
    )
    corpus_size = max(docs.count(), 1)

    def is_disclosing(entity_count: Column) -> Column:
        information = -log2(entity_count / corpus_size)
        residual_information = -log2(col("with_both") / col("n"))
        return (information > 0) & (
            residual_information <= (1 - policy.max_share) * information
        )

    # Most terms would not disclose even the rarest possible entity, so drop them before the second join.
    candidates = lookup(pair_counts, term_counts, "term").where(
        is_disclosing(col("with_both"))
    )
    disclosing_terms = lookup(candidates, entity_counts, "entity").where(
        is_disclosing(col("with_entity"))
    )
    return disclosing_terms.select("entity", "term")


def _find_disclosing_spans(
    docs: DataFrame,
    mentions: DataFrame,
    disclosing_terms: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return a span for each occurrence of a term that discloses an entity in the same text."""
    prefixes = (
        when(
            length("term") > prefix_len, concat(left("term", lit(prefix_len)), lit("*"))
        )
        for prefix_len in policy.kept_letters
    )
    generalisations = array_compact(array("term", *prefixes, lit("")))
    forms = disclosing_terms.withColumn("form", explode(generalisations))
    unsafe_forms = lookup(
        forms, disclosing_terms.toDF("entity", "form"), ["entity", "form"], "left_semi"
    )

    at_risk = lookup(
        mentions, disclosing_terms.select("entity").distinct(), "entity", "left_semi"
    )
    at_risk = materialize(at_risk.select("first.*", "digest", "entity").distinct())
    at_risk_keys = at_risk.drop("entity").distinct()
    texts = bloom_filtered_lookup(
        docs.select(*document_key(), "text"), at_risk_keys, DOC_KEY_COLUMNS
    )
    occurrence_array = batches.map_texts(
        partial(_extract_term_occurrences, policy), _OCCURRENCES_SCHEMA, col("text")
    )
    occurrences = split_by_bloom_filter(
        texts.select("digest", inline(occurrence_array)), disclosing_terms, ["term"]
    )[0]
    return (
        lookup(
            lookup(occurrences, unsafe_forms, "term"),
            at_risk,
            ["digest", "entity"],
            "left_semi",
        )
        .groupBy("digest", lit("term").alias("kind"), "start", "end", "term")
        .agg(
            get(array_except(generalisations, collect_set("form")), 0).alias(
                "replacement"
            )
        )
        .drop("term")
    )


def _scan_texts(
    policy: SanitisationPolicy, texts: pa.Array
) -> Iterator[tuple[list[Mention], list[tuple]]]:
    """Yield each text's mentions and, if it has any, the (start, end, term) of its other terms."""
    prefilter_matches = pc.match_substring_regex(
        texts, PII_PREFILTER_PATTERN
    ).to_pylist()
    for text, may_contain_pii in zip(texts, prefilter_matches):
        mentions = list(find_mentions(text.as_py())) if may_contain_pii else []
        terms = []
        if mentions or policy.protected_terms:
            (normalised,) = batches.fold_texts(pa.array([text])).to_pylist()
            mention_mask = bytearray(len(normalised))
            for _, start, end, _ in mentions:
                mention_mask[start:end] = b"\1" * (end - start)
            for term in _TERM.finditer(normalised):
                if term[0] in policy.protected_terms:
                    mentions.append(Mention("protected", *term.span(), term[0]))
                elif mention_mask.find(1, *term.span()) < 0:
                    terms.append((*term.span(), term[0]))
        yield mentions, terms


def _extract_mentions(policy: SanitisationPolicy, texts: pa.Array) -> pa.Array:
    """Return each text's mentions, with an entity digest and all forms of the context terms."""

    def build_record(mention: Mention, terms: list[tuple]) -> tuple:
        index = bisect_left(terms, (mention.start,))
        window = terms[max(index - policy.reach, 0) : index + policy.reach]
        context = {form for *_, term in window for form in policy.forms_of(term)}
        entity_digest = xxhash.xxh3_128_digest(
            f"{mention.kind} {mention.entity}".encode()
        )
        return mention.kind, mention.start, mention.end, entity_digest, sorted(context)

    records = (
        [build_record(mention, terms) for mention in mentions]
        for mentions, terms in _scan_texts(policy, texts)
    )
    return pa.array(records, pa.list_(_MENTION_TYPE))


def _extract_term_occurrences(policy: SanitisationPolicy, texts: pa.Array) -> pa.Array:
    arrow_type = pa.list_(pa.struct({**_SPAN_FIELDS, "term": pa.string()}))
    return pa.array((terms for _, terms in _scan_texts(policy, texts)), arrow_type)


def _count_terms(
    policy: SanitisationPolicy, corpus: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequencies of terms and their generalisations for each slice of texts."""
    for batch in corpus:
        for texts in batches.iter_slices(batch["text"], _COUNT_SLICE_BYTES):
            words = Words.of(batches.fold_texts(texts))
            terms = words.vocabulary
            lengths = pc.utf8_length(words.vocabulary)
            yield _count_document_frequencies(words, terms)
            for prefix_len in policy.kept_letters:
                prefixes = pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(terms, 0, prefix_len), "*", ""
                )
                yield _count_document_frequencies(
                    words, pc.if_else(pc.greater(lengths, prefix_len), prefixes, None)
                )


def _count_document_frequencies(words: Words, forms: pa.Array) -> pa.RecordBatch:
    """Count the texts containing each form. `forms` has one value or null per vocabulary entry."""
    encoded = forms.dictionary_encode(null_encoding="encode")
    form_text_pairs = np.sort(
        encoded.indices.to_numpy().astype(np.int64)[words.codes] << 32 | words.owners
    )
    counts = np.bincount(form_text_pairs[batches.run_start_mask(form_text_pairs)] >> 32)
    return pa.record_batch(
        {"term": encoded.dictionary, "documents": counts}
    ).drop_null()


def _replace_spans(text: str | None, spans: list[dict]) -> str | None:
    pieces, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["end"] > cursor:
            pieces += [text[cursor : span["start"]], span["replacement"]]
            cursor = span["end"]
    return "".join([*pieces, text[cursor:]]) if spans else text
