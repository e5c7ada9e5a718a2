"""Mix sources to target weights using full copies plus Pareto order sampling for the remainder.

If a source's target is 1.4 times its size, every document is included once. For the remaining 0.4,
documents are ranked by the odds of a uniform random number divided by the odds of their inclusion
probability, and the lowest ranks are selected (Rosén, 1997). Unlike Bernoulli sampling, this fixes
the sample size in advance.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    signum,
    sqrt,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gavelmart.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    apply_document_results,
    document_key,
)
from gavelmart.llm.expressions import null_to_empty
from gavelmart.llm.numbering import with_row_numbers
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize_with_cleanup, materialize

# Word count at which the default preference score is 0.5.
_TYPICAL_WORDS = 250


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition of a data mixture.

    `weights` is either a mapping from source to weight, where omitted sources get 0, or a sequence
    assigned round-robin to the sources in code point order with the null source last. The total
    word budget is `volume` times the corpus word count. Each document is included at most
    `max_copies` times, and any resulting shortfall is redistributed to the other sources by weight.

    `fixed_in` is the unit in which each source's sample size is fixed. With "words", a source is
    within half a document of its target. With "documents", it meets the target only in expectation.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    fixed_in: Literal["words", "documents"] = "words"
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_copies) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame, config: MixtureConfig, preference: Column | None = None
) -> DataFrame:
    """Return the number of `copies` to include and the words `taken` for each row of `docs`.

    The plan also has the `doc_id`, `source`, `size` in words, the source's `source_size` and
    `target`, and the `inclusion` probability of one copy beyond the guaranteed ones. That probability
    increases with `preference` (0 to 1, null treated as 0), which by default favours longer texts.

    Null is treated as a regular source. Documents with no words are never selected. Duplicate rows
    each count towards their source's size and are sampled together.
    """
    plan = _build_plan(docs, config, preference)
    row_index = explode(sequence(lit(1), "rows"))
    return plan.withColumn("rows", row_index).drop("rows", *DOC_KEY_COLUMNS)


def mix_sources(
    docs: DataFrame, config: MixtureConfig, preference: Column | None = None
) -> DataFrame:
    """Replicate the rows of `docs` according to `plan_mix`, adding a one-based `copy` number."""
    selected = (
        _build_plan(docs, config, preference)
        .where(col("copies") > 0)
        .select(*DOC_KEY_COLUMNS, "copies")
    )

    def replicate_rows(df: DataFrame, result: Column) -> DataFrame:
        return df.withColumn("copy", explode(sequence(lit(1), result["copies"])))

    return apply_document_results(docs, selected, replicate_rows, [col("source")])


def with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add a `target` word count to a DataFrame with each source's `source_size` and `weight`.

    Uses water-filling: each iteration caps the sources over their limit and redistributes the rest.
    The words per unit of weight never decrease, so the loop ends once no new source is capped.
    """
    weight = col("weight")
    limit = max_copies * col("source_size").cast("double")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = limit < weight * words_per_weight
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum("source_size")),
            count_if(is_capped),
            zeroifnull(F.sum(when(is_capped, limit))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = (volume * total_words - capped_words) / uncapped_weight
        prev_capped_count = capped_count


def _build_plan(
    docs: DataFrame, config: MixtureConfig, preference: Column | None
) -> DataFrame:
    def compute_plan() -> DataFrame:
        doc_sizes = materialize(_compute_document_sizes(docs, preference))
        sources = with_targets(
            _with_source_weights(doc_sizes, config), config.volume, config.max_copies
        )
        ranked = _with_pareto_ranks(
            lookup(doc_sizes, sources.drop("source"), "stratum"), config
        )
        flagged = _with_sample_flags(materialize(ranked))
        copies = col("certain") + col("drawn").cast("int")
        return flagged.select(
            *(
                *DOC_KEY_COLUMNS,
                "rows",
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                "inclusion",
            ),
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    return materialize_with_cleanup(docs.sparkSession, compute_plan)


def _compute_document_sizes(docs: DataFrame, preference: Column | None) -> DataFrame:
    """Return one narrow row per document, with `stratum` as a non-null key for its source."""
    size = col("size")
    custom_score = nanvl("preference", lit(0.0))
    word_counts = docs.select(
        *document_key(col("source")),
        "doc_id",
        "source",
        regexp_count(null_to_empty(col("text")), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        lit(preference).cast("double").alias("preference"),
    )
    score = size / (size + _TYPICAL_WORDS) if preference is None else custom_score
    return (
        word_counts.groupBy(*DOC_KEY_COLUMNS, "doc_id", "source", "size")
        .agg(
            count("*").alias("rows"),
            least(greatest(F.max(score), lit(0.0)), lit(1.0)).alias("preference"),
        )
        .withColumn("stratum", to_json(array("source")))
    )


def _with_source_weights(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    word_count = col("rows") * col("size")
    # Decimal sums are order-independent, which keeps the sample deterministic across reruns.
    weighted_preference = F.sum(
        (word_count * col("preference")).cast("decimal(28,6)")
    ).cast("double")
    sources = materialize(
        doc_sizes.groupBy("stratum", "source").agg(
            count("*").alias("source_docs"),
            F.sum(word_count).alias("source_size"),
            try_divide(weighted_preference, F.sum(word_count)).alias("mean_preference"),
        )
    )
    if isinstance(config.weights, Mapping):
        weight_rows = [
            (source, float(weight)) for source, weight in config.weights.items()
        ]
        weights = doc_sizes.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        joined = sources.join(broadcast(weights), equal_null("source", "name"), "left")
        return joined.fillna({"weight": 0.0}).drop("name")
    weight_cycle = [float(weight) for weight in config.weights]
    numbered, _ = with_row_numbers(sources, [col("source")], "turn")
    weight_index = (col("turn") % len(weight_cycle)).cast("int")
    return numbered.withColumn("weight", get(lit(weight_cycle), weight_index)).drop(
        "turn"
    )


def _with_pareto_ranks(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add guaranteed copies (`certain`), an extra copy's `inclusion` probability and Pareto `rank`."""
    rate = zeroifnull(try_divide("target", "source_size"))
    fraction = rate - floor(rate)
    # The inclusion probability stays in [0, 1], and its word-weighted mean per source is `fraction`.
    centered_preference = zeroifnull(col("preference") - col("mean_preference"))
    inclusion = when(
        col("size") > 0, fraction + fraction * (1 - fraction) * centered_preference
    ).otherwise(0.0)
    random_bits = shiftrightunsigned(xxhash64(lit(config.seed), *DOC_KEY_COLUMNS), 12)
    uniform = (random_bits + 0.5) / 2**52
    rank = coalesce(try_divide(_odds(uniform), _odds(col("inclusion"))), lit(math.inf))
    # Monotonic in rank and roughly uniform, so it splits a source into evenly sized bands.
    quantile = when(
        col("inclusion") > 0, 1 - 1 / (1 + rank * _odds(fraction))
    ).otherwise(uniform)
    units_per_row = (
        col("size") if config.fixed_in == "words" else signum("size").cast("long")
    )
    return docs.withColumn("inclusion", inclusion).withColumns(
        {
            "certain": when(col("size") > 0, floor(rate).cast("int")).otherwise(0),
            "rank": rank,
            "band": floor(quantile * sqrt("source_docs")),
            "amount": col("rows") * units_per_row,
        }
    )


def _with_sample_flags(ranked: DataFrame) -> DataFrame:
    """Add a `drawn` flag, selecting documents in rank order until the sample size is reached.

    A source with n documents has about sqrt(n) bands of sqrt(n) documents. One window runs over the
    band totals and another within each band, so a skewed source is never sorted in a single task.
    """
    amount = col("amount")
    source_window = Window.partitionBy("stratum")
    expected_amount = F.sum((amount * col("inclusion")).cast("decimal(28,9)"))
    preceding_amount = F.sum(F.sum(amount)).over(source_window.orderBy("band")) - F.sum(
        amount
    )
    remaining_budget = F.sum(expected_amount).over(source_window) - preceding_amount
    bands = ranked.groupBy("stratum", "band").agg(remaining_budget.alias("room"))
    running_total = F.sum(amount).over(
        Window.partitionBy("stratum", "band").orderBy("rank", *DOC_KEY_COLUMNS)
    )
    is_sampled = (col("inclusion") > 0) & (running_total - amount / 2 < col("room"))
    return ranked.join(bands, ["stratum", "band"]).withColumn("drawn", is_sampled)


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)
