"""Grouping by permuterm ranges matches a brute-force comparison of all word pairs."""

import random
from collections import Counter
from collections.abc import Iterable
from os.path import commonprefix

import pytest

from gavelmart.llm.spelling_variants import (
    SpellingConfig,
    group_spellings,
    extract_words,
)
from gavelmart.schemas import TEXT, build_struct
from tests.llm.texts import documents, make_edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_rows, table

RESULT_COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def is_within_one_edit(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([left, right]))
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(left) == len(right)) :]


def reference_spelling_groups(
    words: Iterable[str], config: SpellingConfig = SpellingConfig()
) -> list[tuple]:
    """Compute the expected `RESULT_COLUMNS` for each word by brute force."""
    counts = Counter(word for word in words if len(word) >= config.min_length)
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best is not None and counts[best] >= config.min_ratio * counts[word]:
            forms[word] = best

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def run_group_spellings(spark, words: list, config: SpellingConfig = SpellingConfig()):
    occurrences = table(
        spark, build_struct(word=TEXT), [(word,) for word in words]
    ).repartition(3)
    return group_spellings(with_clashing_columns(occurrences), config).select(
        *RESULT_COLUMNS
    )


def test_groups_dense_vocabulary_with_doubled_letters_and_ties(spark):
    rng, words = random.Random(1), []
    for _ in range(700):
        word = "".join(rng.choices("aab$é😀", k=rng.randint(1, 5)))
        words += [word] * rng.choice([1, 1, 2, 2, 5, 11])
    config = SpellingConfig(min_length=1, min_count=2, min_ratio=2)
    expected = reference_spelling_groups(words, config)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_same_rows(run_group_spellings(spark, [*words, None, ""], config), expected)


def test_compares_whole_words_at_any_length(spark):
    words = []
    for length in (7, 63, 64, 65, 66, 40_000):
        word = ("abcñ" * length)[:length]
        middle = length // 2
        # Synthetic misspellings for this test.
        variants = [
            word[1:],
            word + "z",
            word[:middle] + "z" + word[middle + 1 :],
            word[2:] + "zz",
        ]
        words += [word] * 20 + variants * 2
    assert_same_rows(
        run_group_spellings(spark, words), reference_spelling_groups(words)
    )


def test_resolves_chained_forms_to_root(spark):
    words = [
        "b" * step + "a" * (7 - step) for step in range(7) for _ in range(2 << step)
    ]
    assert set(
        collect_rows(
            run_group_spellings(spark, words, SpellingConfig(min_ratio=2)), "root"
        )
    ) == {("bbbbbba",)}


def test_extracts_words_from_edge_case_rows(spark):
    rows = [*make_edge_case_rows()[:3], (None, "ÉCOLE, Straße×2 naïve-İx")]
    words_df = extract_words(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        words_df, [(None, word) for word in ("École", "straße×", "naïve", "x")]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        group_spellings(extract_words(documents(spark, [])))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        SpellingConfig(min_ratio=1)
