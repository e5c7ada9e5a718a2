"""Group spelling variants using a permuterm index of the vocabulary.

Each word gets a terminator and is rotated so that each of its characters comes last in turn.
Dropping that character leaves a prefix. In sorted order, the prefix defines a range containing the
words with any character at that position, plus the one word with no character there. Two words are
therefore at edit distance 1 if and only if they share a range, and the alphabet size bounds the
size of a range.

    colour -> r$colou    colorr -> r$color    color -> r$colo        all in the range of r$colo
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    make_valid_utf8,
    nth_value,
    when,
    zeroifnull,
)

from gavelmart.llm.expressions import ascii_lower, matches
from gavelmart.llm.numbering import with_row_numbers
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import (
    IterationCheckpoint,
    materialize_with_cleanup,
    materialize,
)

LETTERS_PATTERN = r"[A-Za-zÀ-ÿ]+"

# These bytes never occur in valid UTF-8.
_TERMINATOR, _ABRIDGED = b"\xff", b"\xfe"
# Rotations take space quadratic in the word length, so longer words use digests instead.
_MAX_UNHASHED_LENGTH = 64
_ROTATIONS_SCHEMA = "prefix binary, rank long, skips boolean, is_doubled boolean"
_ROTATIONS_PER_BATCH = 50_000


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spelling variants.

    Only words with at least `min_length` code points and `min_count` occurrences are considered.
    A word is treated as a variant of a neighbour that is at least `min_ratio` times as frequent.
    """

    min_length: int = 7
    min_count: int = 2
    min_ratio: float = 10

    def __post_init__(self):
        if self.min_ratio <= 1:
            raise ValueError(
                "min_ratio must be above 1, or two words could be each other's form"
            )


def extract_words(docs: DataFrame, pattern: str = LETTERS_PATTERN) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each match of `pattern` in the ASCII-lowercased text."""
    words = matches(ascii_lower(col("text")), pattern)
    return docs.select("doc_id", explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one row per distinct eligible `word`, with its count `n` and its spelling group.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    `n_near` is the number of neighbours and `nearest` is the most frequent one, with ties broken by
    code point order. If it is frequent enough, it becomes the word's canonical `form`, with count
    `form_n`; otherwise both are null. Following `form` transitively gives the `root`, which
    identifies the group.

    Null words and other columns are ignored. There is no limit on word length.
    """

    def build_groups() -> DataFrame:
        word_counts = materialize(
            occurrences.where(F.length("word") >= config.min_length)
            .groupBy("word")
            .agg(count("*").alias("n"))
            .where(col("n") >= config.min_count)
        )
        ranked_df, _ = with_row_numbers(word_counts, [-col("n"), col("word")], "rank")
        nearest_df = ranked_df.toDF("nearest", "nearest_n", "best")
        is_variant = col("nearest_n") >= config.min_ratio * col("n")
        with_forms = materialize(
            ranked_df.join(
                lookup(_find_neighbours(ranked_df), nearest_df, "best"), "rank", "left"
            ).select(
                *("word", "n", zeroifnull("n_near").alias("n_near"), "nearest"),
                when(is_variant, col("nearest")).alias("form"),
                when(is_variant, col("nearest_n")).alias("form_n"),
            )
        )
        with_roots = with_forms.join(
            _resolve_roots(with_forms.select("word", "form").dropna()), "word", "left"
        )
        return with_roots.withColumn("root", coalesce("root", "word"))

    return materialize_with_cleanup(occurrences.sparkSession, build_groups)


def _find_neighbours(ranked_df: DataFrame) -> DataFrame:
    """Return the neighbour count and `best` neighbour rank for each `rank` that has neighbours.

    A single window pass over each prefix range computes both values for all words in the range.
    """
    rank, skips_char = col("rank"), col("skips")
    prefix_window = (
        Window.partitionBy("prefix")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Deleting either character of a doubled letter gives the same word, so count it only once.
    is_distinct_deletion = skips_char & ~col("is_doubled")
    window_aggs = {
        "shorter": F.min(when(~skips_char, rank)),
        "longer": count_if(skips_char),
        "shortening": count_if(is_distinct_deletion),
        "first": F.min(when(skips_char, rank)),
        "second": nth_value(when(skips_char, rank), 2, ignoreNulls=True),
    }
    best_substitution = when(rank == col("first"), col("second")).otherwise(
        col("first")
    )
    deletion_count = (is_distinct_deletion & col("shorter").isNotNull()).cast("int")
    neighbour_count = when(skips_char, col("longer") - 1 + deletion_count).otherwise(
        col("shortening")
    )
    best_rank = when(skips_char, least("shorter", best_substitution)).otherwise(
        col("first")
    )
    return (
        ranked_df.select(make_valid_utf8("word"), "rank")
        .mapInArrow(_generate_rotation_batches, _ROTATIONS_SCHEMA)
        .withColumns(
            {name: agg.over(prefix_window) for name, agg in window_aggs.items()}
        )
        .where(neighbour_count > 0)
        .groupBy("rank")
        .agg(F.sum(neighbour_count).alias("n_near"), F.min(best_rank).alias("best"))
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping, doubling the hops each pass."""
    roots = forms.toDF("word", "root")
    checkpoint = IterationCheckpoint()
    num_updated = None
    while num_updated != 0:
        joined_df = lookup(roots, roots.toDF("root", "further"), "root", "left")
        joined_df, num_updated = checkpoint.advance(joined_df, count("further"))
        roots = joined_df.select("word", coalesce("further", "root").alias("root"))
    return roots


def _generate_rotation_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ranked_words = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )
    rotations = (
        rotation
        for word, rank in ranked_words
        for rotation in _generate_rotations(word, rank)
    )
    while chunk := list(islice(rotations, _ROTATIONS_PER_BATCH)):
        yield pa.record_batch(
            dict(zip(("prefix", "rank", "skips", "is_doubled"), zip(*chunk)))
        )


def _generate_rotations(
    word: str, rank: int
) -> Iterator[tuple[bytes, int, bool, bool]]:
    """Yield a word's rotations, keyed first in full and then without their last character."""
    letters = [letter.encode() for letter in word]
    length = len(word)
    prefixes, suffixes = _ends(letters, abridge=length > _MAX_UNHASHED_LENGTH)
    for split in range(length + 1):
        yield suffixes[split] + prefixes[split], rank, False, False
    if length - 1 == _MAX_UNHASHED_LENGTH:
        prefixes, suffixes = _ends(letters, abridge=False)
    for i in range(length):
        yield suffixes[i + 1] + prefixes[i], rank, True, i > 0 and word[i] == word[
            i - 1
        ]


def _ends(letters: list[bytes], abridge: bool) -> tuple[list[bytes], list[bytes]]:
    """Return the prefix and terminated suffix at each split point, as digests if `abridge` is set."""
    if abridge:
        return _prefix_digests(letters), [
            suffix + _ABRIDGED for suffix in _prefix_digests(letters[::-1])[::-1]
        ]
    prefixes = list(accumulate(letters, initial=b""))
    terminated = b"".join(letters) + _TERMINATOR
    return prefixes, [terminated[len(prefix) :] for prefix in prefixes]


def _prefix_digests(letters: list[bytes]) -> list[bytes]:
    """Return a 128-bit digest of every prefix of `letters`, including the empty one."""
    hasher = xxhash.xxh3_128()
    digests = [hasher.digest()]
    for letter in letters:
        hasher.update(letter)
        digests.append(hasher.digest())
    return digests
