"""Token IDs and decoded texts match a reference BPE implementation and the tokenizers library."""

import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gavelmart.llm import queries
from gavelmart.llm.prefix_bpe import PrefixBpe
from gavelmart.llm.tokenization import WordTokenizer, decode_documents, encode_documents
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    read_document_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def reference_round_trip(library: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = library.encode(text or "", add_special_tokens=False).ids
    return ids, library.decode(ids, skip_special_tokens=False)


def assert_tokenizers_match(
    tokenizer: WordTokenizer, library: Tokenizer, texts: list[str]
) -> None:
    ids = tokenizer.encode(pa.array(texts))
    for text, *actual in zip(
        texts, ids.to_pylist(), tokenizer.decode(ids).to_pylist(), strict=True
    ):
        assert tuple(actual) == reference_round_trip(library, text), ascii(text)


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    parts = list(word)
    while candidates := set(pairwise(parts)) & set(merges):
        index = list(pairwise(parts)).index(min(candidates, key=merges.index))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_prefix_bpe_matches_reference_on_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    bpe = PrefixBpe({token: id_ for id_, token in enumerate(tokens)}, merges)
    for _ in range(200):
        word = "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 25)))
        assert [tokens[id_] for id_ in bpe.encode(word)] == reference_bpe_merge(
            word, merges
        )


def test_splitting_and_encoding_match_library_across_unicode(tokenizer, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x110000, 211),
    ]
    assert_tokenizers_match(
        tokenizer, library, [f"{c}A{c}'S{c}1{c}{c}.{c}" for c in map(chr, code_points)]
    )


# These special tokens and look-alikes are synthetic input and should be treated as plain text.
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "'",
    " ",
    "\n",
    "é",
    "ΟΣ",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=8)).map("".join),
        min_size=1,
    )
)
def test_mixed_text_encoding_matches_library(tokenizer, library, texts):
    assert_tokenizers_match(tokenizer, library, texts)


def test_query_checksums_match_library(spark, larger_dir, library):
    expected = []
    for doc_id, text, *_ in read_document_rows(larger_dir):
        ids, decoded = reference_round_trip(library, text)
        joined_ids = " ".join(map(str, ids))
        checksums = (
            sha256(value.encode()).hexdigest() for value in (joined_ids, decoded)
        )
        expected.append((doc_id, len(ids), *checksums))
    assert_same_rows(queries.bpe_round_trip(spark, larger_dir), expected)


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    result = decode_documents(encode_documents(docs, tokenizer), tokenizer)
    assert result.columns == docs.columns
    expected = [
        (row[0], *reference_round_trip(library, row[1]))
        for row in make_edge_case_rows()
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [(None,), ([0, None, 10**6, -4, 1],)], "ids array<int>"
    )
    assert collect_rows(decode_documents(ids_df, tokenizer), "decoded") == [
        ("",),
        ('! "',),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="must have"):
        WordTokenizer.load("byte_bpe_50k.json")
