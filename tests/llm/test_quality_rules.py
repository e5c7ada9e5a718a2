"""Rule counts match a reference, and host failure rates are shrunk according to sample size."""

from collections import Counter
from statistics import fmean, variance

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gavelmart.llm import queries, sql
from gavelmart.llm.batches import Words
from gavelmart.llm.quality_rules import (
    fit_beta_prior,
    evaluate_documents,
    filter_by_quality,
    extract_url_host,
)
from gavelmart.llm.text_counts import compute_text_counts
from tests.llm import texts
from tests.llm.texts import documents, make_edge_case_rows, generate_text, words_of
from tests.support import assert_same_rows, collect_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.text("ab# \n\r\t\x0b\x1cé😀", max_size=40), min_size=1, max_size=6))
def test_counts_match_reference(doc_texts):
    array = pa.array(["left out", *doc_texts])[1:]
    counts = compute_text_counts(array, Words.of(array))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == [
        reference_counts(text) for text in doc_texts
    ]


def test_query_matches_reference_sql(spark, larger_dir):
    result = queries.quality_rules(spark, larger_dir)
    texts.assert_matches_corpus_sql(result, larger_dir, sql.QUALITY_RULES)


def test_drops_low_quality_host_but_keeps_host_with_small_sample(spark):
    page_counts = {f"good{n}": (36 - n, 4 + n) for n in range(12)} | {
        "farm": (5, 35),
        "small": (1, 2),
    }
    pages = [
        (
            host,
            (
                generate_text(len(host) + n)
                if n < good
                else generate_text(n).replace(" ", " $ ")
            ),
        )
        for host, (good, bad) in page_counts.items()
        for n in range(good + bad)
    ]
    docs = documents(
        spark, [(n, text, "en", host) for n, (host, text) in enumerate(pages)]
    )
    results = evaluate_documents(docs).collect()
    assert {row.host for row in results if not row.kept} == {"farm"}
    assert not any(row.base_failed for row in results)
    assert (
        0.25
        < next(row.host_failure_rate for row in results if row.host == "small")
        < 0.5
    )
    assert filter_by_quality(docs).count() == len(pages) - 40

    rates = [bad / (good + bad) for good, bad in page_counts.values()]
    mean = fmean(rates)
    mean_inverse_size = fmean(1 / sum(counts) for counts in page_counts.values())
    correlation = (variance(rates) / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    prior_strength = 1 / correlation - 1
    shrunk_rates = {
        host: (bad + mean * prior_strength) / (good + bad + prior_strength)
        for host, (good, bad) in page_counts.items()
    }
    assert {row.host: row.host_failure_rate for row in results} == pytest.approx(
        shrunk_rates
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(2, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(3, 9, 5000))
    hosts = spark.createDataFrame(
        pa.table({"host_docs": sizes, "host_failures": failures})
    )
    assert fit_beta_prior(hosts) == pytest.approx((3, 9), rel=0.12)


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://blog.example.org:80/",
        "no url",
        None,
    ]
    docs = documents(spark, [(n, generate_text(n), url) for n, url in enumerate(urls)])
    result = evaluate_documents(docs, extract_url_host(col("lang"))).orderBy("doc_id")
    assert collect_rows(result, "host") == [
        ("example.org",),
        ("blog.example.org",),
        (None,),
        (None,),
    ]


def test_evaluates_every_edge_case_row(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n), "en", "ab"[n % 2], 1) for n in range(30)
    ]
    docs = texts.with_clashing_columns(documents(spark, rows))
    expected = [
        (row[0], *reference_counts(row[1]), len(words_of(row[1])) >= 50) for row in rows
    ]
    assert_same_rows(
        evaluate_documents(docs).select("doc_id", *COUNT_COLUMNS, "kept"), expected
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id"), [row[:1] for row in expected if row[-1]]
    )
