"""Rule-based quality filtering that also rejects hosts by their documents' failure rate.

The observed failure rate of a host with few documents is noisy, so it is shrunk towards the mean
across hosts. The beta prior is fitted to the hosts in the corpus (empirical Bayes).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    var_samp,
    when,
)

from gavelmart.llm.corpus import DOC_KEY_COLUMNS, document_key, temp_column_name
from gavelmart.llm.sieve import split_by_bloom_filter
from gavelmart.llm.text_counts import text_counts
from gavelmart.operators.skew import lookup
from gavelmart.sources.scratch import materialize

# Bounds on the prior strength, as a pseudo-count of documents per host.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 12)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions that reject a document regardless of its host."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def warning_signs(self) -> dict[str, Column]:
        """Return the failure conditions that only count towards the host's failure rate.

        A good page, such as a table, may fail these, but a good host rarely does.
        """
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return {
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def extract_url_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading `www.`, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame, host: Column | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one quality verdict per row of `docs`. `host` defaults to the `source` column.

    Each row has `doc_id`, `host`, the `text_counts` fields, `failed_rules`, `base_failed`, the
    smoothed `host_failure_rate`, `host_rejected`, and `kept`, which is true if neither flag is set.
    Only the base rules apply to documents with a null host. Null or empty text fails as too short.
    Duplicate rows each count towards their host's failure rate.
    """
    return _compute_verdicts(docs, _host_or_source(host), rules).drop(*DOC_KEY_COLUMNS)


def filter_by_quality(
    docs: DataFrame, host: Column | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` marks as kept, with all their columns."""
    host = _host_or_source(host)
    verdicts = _compute_verdicts(docs, host, rules)
    join_keys = [temp_column_name() for _ in DOC_KEY_COLUMNS]
    rejected = materialize(
        verdicts.where(~col("kept")).select(*DOC_KEY_COLUMNS).distinct()
    ).toDF(*join_keys)
    # Most documents pass, so prefilter with a Bloom filter to avoid shuffling their text.
    candidates, passed = split_by_bloom_filter(
        docs.withColumns(dict(zip(join_keys, document_key(host)))), rejected, join_keys
    )
    return passed.drop(*join_keys).union(
        candidates.join(rejected, join_keys, "left_anti").drop(*join_keys)
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return one verdict per non-null `host`, based on the `failed_rules` of its documents."""
    host_stats = materialize(
        rule_results.dropna(subset="host")
        .groupBy("host")
        .agg(
            count("*").alias("host_docs"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (col("host_failures") + alpha) / (col("host_docs") + alpha + beta)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally regardless of size. Sampling variance, which is largest for small
    hosts, is subtracted first. If no variance remains, the maximum prior strength is used.
    """
    rate = col("host_failures") / col("host_docs")
    moments = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_docs"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * mean_inverse_size
    strength = (
        max_variance * (1 - mean_inverse_size) / excess_variance - 1
        if excess_variance > 0
        else _STRONGEST_PRIOR
    )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _host_or_source(host: Column | None) -> Column:
    return col("source") if host is None else host


def _compute_verdicts(docs: DataFrame, host: Column, rules: QualityRules) -> DataFrame:
    """Scan the texts once, materialize only their counts, aggregate by host and join back."""
    counts = text_counts(col("text")).alias("counts")
    doc_counts = docs.select(*document_key(host), "doc_id", host.alias("host"), counts)
    base_rules = rules.base_failures()
    failed_names = [
        when(condition, name)
        for name, condition in (base_rules | rules.warning_signs()).items()
    ]
    rule_results = materialize(
        doc_counts.select(*DOC_KEY_COLUMNS, "doc_id", "host", "counts.*")
    ).withColumns(
        {
            "failed_rules": array_compact(array(*failed_names)),
            "base_failed": greatest(*base_rules.values()),
        }
    )
    host_rejected = coalesce("host_rejected", lit(False))
    host_verdicts = evaluate_hosts(rule_results, rules.max_host_failure_rate)
    return lookup(rule_results, host_verdicts, "host", "left").select(
        *rule_results.columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~col("base_failed") & ~host_rejected).alias("kept"),
    )
