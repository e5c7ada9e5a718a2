"""Encode documents to token ids and decode them, using an end-of-word BPE `tokenizer.json`.

No shuffle is needed: each task encodes its distinct words once with `PrefixBpe` and maps the ids
back to its texts. Words with characters outside the Latin blocks are normalised and split by the
tokenizers library, because their results depend on the Unicode tables it was built with.
"""

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gavelmart.llm.batches import Words, map_texts, lengths_to_offsets, records
from gavelmart.llm.corpus import temp_column_name
from gavelmart.llm.prefix_bpe import PrefixBpe

# Larger than the default, because cost scales with the number of distinct words per slice.
_SLICE_BYTES = 2**21
_MAX_CACHED_PIECES = 500_000

# Sentinel piece appended to every word. Its id does not collide with any token id.
_END_OF_WORD, _END_ID = "\n", -1


class WordTokenizer:
    """A lowercasing, byte-level BPE tokenizer that drops whitespace and marks word ends.

    Only the definition is serialised to tasks. Each task builds its lookup tables lazily.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _check_supported(spec)
        self._definition = definition
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._latin_splitter = regex.compile(f"{_END_OF_WORD}|{pattern}")
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", True
        )
        spec_without_vocab = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []}
        }
        self._normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(spec_without_vocab)
        ).normalizer

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_patterns = [
            regex.escape(token) for token in sorted(self._added, key=len, reverse=True)
        ]
        self._around_added = regex.compile(f"({'|'.join(added_patterns) or '(?!)'})")
        self._unusual = "|".join([r"[^\x00-\x{024F}]", *added_patterns])

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "WordTokenizer":
        """Load a tokenizer from `directory`, defaulting to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = Words.of(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        needs_fallback = np.asarray(
            pc.match_substring_regex(words.vocabulary, self._unusual), bool
        )
        pieces = self._latin_splitter.findall(
            _END_OF_WORD.join([*distinct_words[~needs_fallback], ""]).lower()
        )
        for word in distinct_words[needs_fallback]:
            pieces += self._split_unusual(word)

        ids = np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)
        lengths = np.diff(np.flatnonzero(ids == _END_ID), prepend=-1) - 1
        ids_by_distinct_word = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), ids[ids != _END_ID]
        )
        inverse_order = np.argsort(np.argsort(needs_fallback, kind="stable"))
        ids_by_word = ids_by_distinct_word.take(inverse_order[words.codes])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to a string of space-separated tokens."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    @cached_property
    def _pieces(self) -> "_PieceIds":
        return _PieceIds(_to_byte_level_bpe(json.loads(self._definition)["model"]))

    @cached_property
    def _tokens(self) -> pa.Array:
        token_to_id = json.loads(self._definition)["model"]["vocab"] | self._added
        id_to_token = {id_: token for token, id_ in token_to_id.items()}
        return pa.array([id_to_token.get(id_) for id_ in range(max(id_to_token) + 1)])

    def _split_unusual(self, word: str) -> Iterator[str | int]:
        for part in self._around_added.split(word):
            if part in self._added:
                yield self._added[part]
            else:
                normalized = self._normalizer.normalize_str(part)
                yield from (
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                )
        yield _END_OF_WORD


class _PieceIds(dict):
    """Per-task cache of packed token ids by piece. An int key is treated as a token id."""

    def __init__(self, bpe: PrefixBpe):
        super().__init__()
        self._bpe = bpe

    def __missing__(self, piece: str | int) -> bytes:
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if isinstance(piece, int):
            ids = [piece]
        elif piece == _END_OF_WORD:
            ids = [_END_ID]
        else:
            ids = self._bpe.encode(piece.encode().decode("latin-1"))
        self[piece] = packed = array("i", ids).tobytes()
        return packed


def encode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add an `ids` column with the untruncated token ids of each text, empty for null text.

    Special tokens are not inserted, but any that appear literally in the text map to their ids.
    """
    ids = map_texts(tokenizer.encode, "array<int>", col("text"), _SLICE_BYTES)
    return docs.withColumn("ids", ids)


def decode_documents(encoded_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add a `decoded` text column from `ids`, skipping null ids, unknown ids and null lists."""

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded_df.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def round_trip_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Apply the equivalent of `encode_documents` then `decode_documents` in a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return records(ids=ids, decoded=tokenizer.decode(ids))

    temp_col = temp_column_name()
    result = map_texts(
        round_trip, "ids array<int>, decoded string", col("text"), _SLICE_BYTES
    )
    fields = {field: col(temp_col)[field] for field in ("ids", "decoded")}
    return docs.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def _to_byte_level_bpe(model: dict) -> PrefixBpe:
    """Build a `PrefixBpe`, reversing the byte-level mapping of unprintable bytes to U+0100 and up."""
    printable = {
        ord(symbol) for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()
    }
    char_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=256)
    )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return PrefixBpe(
        {token.translate(char_to_byte): id_ for token, id_ in model["vocab"].items()},
        [
            (left.translate(char_to_byte), right.translate(char_to_byte))
            for left, right in merges
        ],
        model["end_of_word_suffix"] or "",
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    normalizers = [
        step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
    ]
    pre_tokenizers = [
        step["type"] for step in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    model_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a plain BPE model": model["type"] == "BPE" and not any(model_options),
        "a lower-casing NFC normaliser": normalizers == ["NFC", "Replace", "Lowercase"],
        "a split pattern before byte-level symbols": pre_tokenizers
        == ["Split", "ByteLevel"],
        "no decoder": spec["decoder"] is None,
        "plain added tokens": not any(
            any(map(token.get, token_options)) for token in spec["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {' and '.join(unmet)}")
