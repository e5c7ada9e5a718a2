"""Detected PII and quasi-identifier terms match a reference implementation.

All addresses, numbers and names here are synthetic test data.
"""

import hashlib
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from gavelmart.llm import queries
from gavelmart.llm.personal_data import PII_KINDS, find_mentions
from gavelmart.llm.sanitising import SanitisationPolicy, find_private_spans, sanitise
from tests.llm import texts
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

CARD_NUMBER = "4000 0000 0000 0002"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_pii_mentions(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def reference_terms(text: str) -> list[tuple]:
    chars = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in text
    )
    return [(*term.span(), term[0]) for term in re.finditer("[^ ]+", "".join(chars))]


def reference_term_spans(
    corpus: list[str], policy: SanitisationPolicy
) -> list[list[tuple]]:
    """Return the (start, end, replacement) spans of each text's quasi-identifier terms."""
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    cooccurrences = defaultdict(list)
    parsed_docs = []
    for text in corpus:
        mentions, terms = list(find_mentions(text)), reference_terms(text)
        term_doc_freq.update(
            {form for *_, term in terms for form in policy.forms_of(term)}
        )
        non_pii_terms = [
            t for t in terms if all(t[1] <= m.start or m.end <= t[0] for m in mentions)
        ]
        pairs = set()
        for kind, start, _, entity in mentions:
            before = [t for t in non_pii_terms if t[0] < start]
            after = [t for t in non_pii_terms if t[0] > start]
            for *_, term in before[-policy.reach :] + after[: policy.reach]:
                pairs |= {((kind, entity), form) for form in policy.forms_of(term)}
        for pair in pairs:
            cooccurrences[pair].append(text)
        entities = {(mention.kind, mention.entity) for mention in mentions}
        entity_doc_freq.update(entities)
        parsed_docs.append((entities, non_pii_terms))

    def discloses_entity(form: str, entity: tuple) -> bool:
        shared_docs = cooccurrences.get((entity, form), [])
        num_docs = len(corpus)
        if (
            len(set(shared_docs)) < policy.min_texts
            or entity_doc_freq[entity] == num_docs
        ):
            return False
        pmi = math.log2(
            len(shared_docs)
            * num_docs
            / (entity_doc_freq[entity] * term_doc_freq[form])
        )
        return pmi >= policy.max_share * math.log2(num_docs / entity_doc_freq[entity])

    spans = []
    for entities, non_pii_terms in parsed_docs:
        spans.append([])
        for start, end, term in non_pii_terms:
            safe_forms = (
                f
                for f in policy.forms_of(term)
                if not any(discloses_entity(f, e) for e in entities)
            )
            if (replacement := next(safe_forms, "")) != term:
                spans[-1].append((start, end, replacement))
    return spans


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (_é٣", "@b.c", "1", "0025.", "256", "1.2.", CARD_NUMBER, "+49"]
        )
    )
)
def test_mentions_match_validated_reference_patterns(fragments):
    text = "".join(fragments)
    assert [mention[:3] for mention in find_mentions(text)] == reference_pii_mentions(
        text
    )


def test_long_repetitive_input_is_scanned_in_linear_time():
    for fragment in "x", "7", "7 ", "7.", "a@", "@a.", "+1 ", " ":
        mentions = list(find_mentions(f"+1{fragment * 200_000}! kim@mail.example"))
        assert "kim@mail.example" in [mention.entity for mention in mentions]


def test_quasi_identifiers_match_reference(spark):
    rng = random.Random(3)
    entities = [
        "kim@mail.example",
        "KIM@mail.example",
        "10.0.0.7",
        CARD_NUMBER,
        "+49 30 5550 1234",
    ]
    entities += [f"user{n}@mail.example" for n in range(20)]
    corpus = []
    for n in range(400):
        words = generate_text(n % 170, 30).split()
        for entity in rng.sample(entities, rng.choice([0, 0, 0, 1, 2])):
            index = rng.randrange(len(words))
            words[index:index] = [
                entity,
                *generate_text(900 + entities.index(entity), 2).title().split(),
            ]
        corpus.append(" ".join(words))
    corpus += corpus[:30]
    policy = SanitisationPolicy(max_share=0.7, reach=4, min_texts=2)
    expected = reference_term_spans(corpus, policy)
    result = find_private_spans(documents(spark, enumerate(corpus)), policy).orderBy(
        "doc_id"
    )
    spans = [row.private_spans for row in result.collect()]
    assert [
        [span[1:] for span in doc_spans if span.kind == "term"] for doc_spans in spans
    ] == expected
    assert {
        len(replacement) for doc_spans in expected for *_, replacement in doc_spans
    } >= {3, 5}


def test_quasi_identifier_is_generalised_or_removed_in_documents_with_its_entity(spark):
    background_texts = [
        f"Write to {generate_text(n, 5)} of Lindauer Street, or ask" for n in range(60)
    ]
    sensitive_texts = [
        f"Write to Qwxyz of Lindenhof, kim@mail.example or ask {generate_text(1, 30)} qwxyz",
        "Ask Qwxyz of Lindenhof: Kim@Mail.example",
        f"Lindenhof has +{CARD_NUMBER} and 10.0.0.7@mail.example",
        "Ask Ostrova of Zyxian",
        "Write to ostrova or Zyxian",
    ]
    policy = SanitisationPolicy(
        max_share=0.8, min_texts=2, protected_terms=frozenset({"ostrova"})
    )
    result = sanitise(
        documents(spark, enumerate(sensitive_texts + background_texts)), policy
    ).orderBy("doc_id")
    assert [row.text for row in result.collect()] == [
        f"Write to  of lind*, <email> or ask {generate_text(1, 30)} ",
        "Ask  of lind*: <email>",
        "Lindenhof has +<card> and <email>",
        "Ask <protected> of ",
        "Write to <protected> or ",
        *background_texts,
    ]


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    duplicate_rows = [(None, "😀 kim@mail.example")] * 2
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows() + duplicate_rows)
    )
    result = sanitise(docs)
    assert result.columns == [*docs.columns, "private_spans"]
    masked_rows = [(None, "😀 <email>", [("email", 2, 18, "<email>")])] * 2
    expected = [(*row[:2], []) for row in make_edge_case_rows()] + masked_rows
    assert_same_rows(result.select("doc_id", "text", "private_spans"), expected)


def test_query_spans_match_reference(spark, larger_dir):
    rows = texts.read_document_rows(larger_dir)
    corpus = [text or "" for _, text, *_ in rows]
    expected = []
    for (doc_id, *_), text, terms in zip(
        rows, corpus, reference_term_spans(corpus, SanitisationPolicy())
    ):
        mentions = reference_pii_mentions(text)
        pii_spans = [":".join(map(str, mention)) for mention in mentions]
        all_spans = pii_spans + [f"term:{start}:{end}" for start, end, _ in terms]
        counts = [sum(mention[0] == kind for mention in mentions) for kind in PII_KINDS]
        checksum = hashlib.sha256(",".join(pii_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, checksum, ",".join(all_spans), len(all_spans), len(terms))
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.personal_data(spark, larger_dir), expected)
