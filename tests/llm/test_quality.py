import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm.quality import (
    SIGNALS,
    fit_beta_prior,
    drop_low_quality,
    classify_hosts,
    evaluate_document_quality,
)
from tickerloom.runtime import create_small_dataframe


def expected_signals(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def symbol_heavy_text(seed):
    """Generate synthetic low-quality text with a high symbol-to-word ratio."""
    return random_text(seed, 60).replace(" ", "### ")


def test_quality_signals_match_brute_force(spark):
    half_repeated = " ".join(
        [random_text(1, 15), random_text(2, 30), random_text(1, 15)]
    )
    rows = edge_case_rows() + [
        (20, "a a a a"),
        (21, "a b"),
        (22, "x\nx\n \n \nx\r\nx\n\u00a0\n\u00a0"),
        (23, "ab c d a bc d"),
        (24, random_text(7, 49)),
        (25, random_text(7, 50)),
        (26, half_repeated),
        (27, half_repeated.replace(random_text(2, 30), random_text(2, 29))),
        (28, "again " * 50_000),
        *((30 + n, random_text(n, 10 * n, vocabulary=6)) for n in range(12)),
    ]

    quality_df = evaluate_document_quality(make_documents_df(spark, rows))

    assert to_multiset(quality_df, "doc_id", *SIGNALS, "base_failed") == Counter(
        (doc_id, *expected_signals(text)) for doc_id, text in rows
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_host_verdict_determines_document_filtering(spark):
    host_counts = {
        "good.test": (100, 2),
        "fine.test": (100, 3),
        "mixed.test": (100, 30),
        "Farm.test": (100, 90),
        None: (50, 49),
    }
    rows = [
        (None, symbol_heavy_text(n) if n < failure_count else random_text(n, 60), host)
        for host, (doc_count, failure_count) in host_counts.items()
        for n in range(doc_count)
    ]
    rows += [
        (1, symbol_heavy_text(1), "tiny.test"),
        (2, symbol_heavy_text(2), "tiny.test"),
        (3, random_text(3, 60), "tiny.test"),
    ]

    quality_df = evaluate_document_quality(make_documents_df(spark, rows))

    assert to_multiset(quality_df, "host", "host_verdict", "kept") == {
        ("good.test", "trusted", True): 100,
        ("fine.test", "trusted", True): 100,
        ("mixed.test", "screened", True): 70,
        ("mixed.test", "screened", False): 30,
        ("farm.test", "blocked", False): 100,
        ("tiny.test", "screened", True): 1,
        ("tiny.test", "screened", False): 2,
        ("", "screened", True): 1,
        ("", "screened", False): 49,
    }
    assert drop_low_quality(make_documents_df(spark, rows)).count() == 272


def test_verdicts_match_brute_force(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 40)
    failures = rng.binomial(doc_counts, rng.beta(0.4, 0.9, 40))
    rows = [
        (
            100 * host + n,
            (
                random_text(n, 60)
                if n >= failures[host]
                else symbol_heavy_text(n) if n % 2 else "short"
            ),
            f"{host}.test",
        )
        for host, doc_count in enumerate(doc_counts)
        for n in range(doc_count)
    ]

    rates = failures / doc_counts
    mean_inverse_count = np.mean(1 / doc_counts)
    mean = rates.mean()
    prior_strength = np.clip(
        (1 - mean_inverse_count)
        / (rates.var() / (mean * (1 - mean)) - mean_inverse_count)
        - 1,
        2,
        1000,
    )
    posterior_means = (failures + mean * prior_strength) / (doc_counts + prior_strength)
    blocked = (
        posterior_means
        - 2
        * np.sqrt(
            posterior_means * (1 - posterior_means) / (doc_counts + prior_strength + 1)
        )
        > 0.5
    )
    expected = Counter(
        (
            n,
            bool(
                text != "short"
                and not blocked[n // 100]
                and (posterior_means[n // 100] <= 0.1 or "#" not in text)
            ),
        )
        for n, text, _ in rows
    )
    assert blocked.any() and (posterior_means <= 0.1).any()
    assert (
        to_multiset(
            evaluate_document_quality(make_documents_df(spark, rows)), "doc_id", "kept"
        )
        == expected
    )


def test_recovers_beta_prior_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(5)
    true_rates = rng.beta(3, 12, 5000)
    doc_counts = rng.integers(1, 40, 5000)
    failures = rng.binomial(doc_counts, true_rates)
    hosts = create_small_dataframe(
        spark,
        host=[f"{n:04}" for n in range(5000)],
        documents=doc_counts,
        failures=failures,
    )

    posterior_means = (
        classify_hosts(hosts).orderBy("host").toArrow()["host_rate"].to_numpy()
    )

    assert fit_beta_prior(hosts) == pytest.approx((3, 12), rel=0.2)
    assert np.mean((posterior_means - true_rates) ** 2) < 0.5 * np.mean(
        (failures / doc_counts - true_rates) ** 2
    )


def test_drop_low_quality_preserves_columns_and_filters_duplicate_ids_independently(
    spark,
):
    docs = make_documents_df(
        spark,
        [
            (1, random_text(1, 60), "a"),
            (1, random_text(1, 60), "a"),
            (1, "short", "a"),
            (None, random_text(2, 60), None),
        ],
    )

    filtered_df = drop_low_quality(docs)

    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "text", "host") == {
        (1, random_text(1, 60), "mine"): 2,
        (None, random_text(2, 60), "mine"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(make_documents_df(spark, [])).isEmpty()
