"""Test quality signals, rule thresholds and host filtering based on smoothed failure rates."""

from statistics import mean, variance

import numpy as np
import pytest

from hearthledger.llm.quality import (
    ANY_RULE,
    SIGNALS,
    host_failure_rates,
    evaluate_quality,
)
from tests.llm.brute_force import compute_quality_signals
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)
from tests.support import create_df


def test_signals_match_brute_force(spark):
    rng = TextGenerator(8).random
    texts = generate_mixed_texts(seed=8)
    texts += [
        "".join(rng.choices(["a ", "b\n", "\r\n", "<é> "], k=n)) for n in range(60)
    ]
    actual = collect_by_doc_id(
        evaluate_quality(documents(spark, enumerate(texts))), *SIGNALS[:5]
    )
    assert actual == {
        doc_id: compute_quality_signals(text) for doc_id, text in enumerate(texts)
    }


def test_rules_trigger_at_thresholds(spark):
    unique_words = [f"w{number}" for number in range(40)]
    repeated_phrase = "a b c d e".split()
    texts = {
        "nine words": unique_words[:9],
        "ten words": unique_words[:10],
        "a fifth repeated": repeated_phrase + unique_words + repeated_phrase,
        "more repeated": repeated_phrase + unique_words[1:] + repeated_phrase,
        "symbols": [f"{word}$" for word in unique_words],
        "same lines": [*unique_words, "\nhome\nhome\nhome"],
    }
    rows = [(n, " ".join(words), None) for n, words in enumerate(texts.values())]
    actual = collect_by_doc_id(
        evaluate_quality(documents(spark, rows)), "failed_rules", "kept", "host_rate"
    )
    assert {name: actual[n] for n, name in enumerate(texts)} == {
        "nine words": (["too_short"], False, None),
        "ten words": ([], True, None),
        "a fifth repeated": ([], True, None),
        "more repeated": (["repetitive"], False, None),
        "symbols": (["symbol_heavy"], False, None),
        "same lines": (["repeated_lines"], True, None),
    }


def test_rejects_high_failure_host_only_with_sufficient_sample_size(spark):
    hosts = {f"fine{n}": (n % 3, 20) for n in range(30)} | {
        "farm": (180, 20),
        "tiny": (2, 1),
    }
    valid_text = TextGenerator(9).text(30)
    pages = [
        (t, h)
        for h, (n_failed, n_passed) in hosts.items()
        for t in ["buy"] * n_failed + [valid_text] * n_passed
    ]
    quality_df = evaluate_quality(
        documents(spark, [(n, *page) for n, page in enumerate(pages)])
    )
    passing_rows = quality_df.filter("size(failed_rules) = 0").collect()
    assert {row.host for row in passing_rows if not row.kept} == {"farm"}
    assert {row.host for row in passing_rows if row.kept} == hosts.keys() - {"farm"}


@pytest.mark.parametrize(("last", "is_weakest"), [((1, 4), False), ((1, 1), True)])
def test_host_failure_rates_match_reference_computation(spark, last, is_weakest):
    hosts = {"a": (0, 12), "b": (3, 9), "c": (25, 40), "d": (2, 25), "e": last}
    rows = [
        (h, ["rule"] * (n < n_failed))
        for h, (n_failed, size) in hosts.items()
        for n in range(size)
    ]
    quality_df = create_df(
        spark, "host string, failed_rules array<string>", [*rows, (None, ["rule"])]
    )
    actual = host_failure_rates(quality_df, ["rule", "unbroken"]).collect()

    raw_rates = [n_failed / size for n_failed, size in hosts.values()]
    prior_mean = mean(raw_rates)
    noise = mean(1 / size for _, size in hosts.values())
    correlation = (variance(raw_rates) / (prior_mean * (1 - prior_mean)) - noise) / (
        1 - noise
    )
    prior_strength = max(1 / correlation - 1, 2)
    assert (prior_strength == 2) == is_weakest
    alpha = prior_strength * prior_mean
    beta = prior_strength * (1 - prior_mean)
    expected = {
        (host, rule): (
            0 if rule == "unbroken" else (n_failed + alpha) / (size + alpha + beta)
        )
        for host, (n_failed, size) in hosts.items()
        for rule in ("rule", "unbroken", ANY_RULE)
    }
    assert {(row.host, row.rule): row.rate for row in actual} == pytest.approx(expected)


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    rows = [
        (str(host), ["rule"] if failed else [])
        for host, rate in enumerate(rng.beta(2, 8, 2000))
        for failed in rng.random(rng.integers(5, 40)) < rate
    ]
    rates_df = host_failure_rates(
        create_df(spark, "host string, failed_rules array<string>", rows), []
    )
    for row in rates_df.collect():
        assert row.rule == ANY_RULE
        assert row.rate == pytest.approx(
            (row.failures + 2) / (row.documents + 10), abs=0.03
        )
