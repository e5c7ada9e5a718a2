"""Byte-pair encoding (BPE) of a single word by dynamic programming over its prefixes.

A token sequence is the BPE of its text if and only if every adjacent pair is compatible, meaning
the pair is the BPE of its own text. Of the tokens that end a given prefix, only one is therefore
compatible with the last token of the preceding text. An Aho-Corasick automaton finds the candidate
tokens, the compatible one is stored per prefix, and the encoding is recovered by backtracking from
the end of the word (Berglund and van der Merwe, 2023).
"""

import math
from collections.abc import Mapping, Sequence

import ahocorasick

# A word-final character is a distinct symbol, represented by offsetting it into a private use plane.
_WORD_END = 0xF0000
_UNMERGED = -1
_MAX_CACHED_PAIRS = 300_000


class PrefixBpe:
    """BPE encoder for a vocabulary and its merges. `suffix` is the end-of-word marker, if any."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[Sequence[str]], suffix: str = ""
    ):
        self._marks_ends = bool(suffix)
        self._size = max(ids.values()) + 1
        self._merge_ranks = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        # The (rank, left, right) of the merge that produces each token.
        self._origins = [(_UNMERGED, 0, 0)] * self._size
        self._compatible: dict[int, bool] = {}

        token_texts = {id_: token for token, id_ in ids.items() if len(token) == 1}
        for symbol in list(token_texts.values()) if suffix else []:
            token_texts[ids[symbol + suffix]] = chr(_WORD_END + ord(symbol))
        for rank, (a, b) in enumerate(merges):
            left, right = ids[a], ids[b]
            # A merge is unreachable if an earlier merge always consumes one of its parts.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, rank)
            ):
                token_texts[ids[a + b]] = token_texts[left] + token_texts[right]
                self._origins[ids[a + b]] = (rank, left, right)

        self._automaton = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._automaton.add_word(token_text, (token, len(token_text)))
        self._automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word whose characters are all in the vocabulary."""
        if self._marks_ends:
            word = word[:-1] + chr(_WORD_END + ord(word[-1]))
        if len(self._compatible) > _MAX_CACHED_PAIRS:
            self._compatible.clear()
        pair_cache = self._compatible
        vocab_size = self._size

        # The last token of each prefix and its length, which serves as the backpointer.
        last_tokens: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self._automaton.iter(word):
            if last_tokens[end]:
                continue
            token, length = match
            if length <= end:
                previous = last_tokens[end - length][0]
                is_compatible = pair_cache.get(
                    pair_key := previous * vocab_size + token
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        previous, token
                    )
                if not is_compatible:
                    continue
            last_tokens[end] = match

        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the boundary of two tokens.

        Undoes the tokens' merges in reverse order. The two parts adjacent to the boundary must not
        merge before either is consumed by another merge. Ties in rank are resolved leftmost first.
        """
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._origins[left]
            right_rank, right_head, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank != _UNMERGED:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
