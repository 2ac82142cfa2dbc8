"""The classifier detects toxic words in unseen texts of any length."""

from collections import Counter
from math import exp, log
from random import Random
from string import ascii_lowercase, digits

import numpy as np
import pytest

from hearthledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)
from tests.support import create_df, collect_sorted_rows

# Synthetic nonsense words used as placeholders for insults.
INSULTS = ["grxblq", "zzwfyt", "qujjhx"]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows)


def test_detects_insults_in_unseen_variants_and_at_end_of_long_text(spark):
    generator, rows = TextGenerator(5), []
    for doc_id in range(300):
        insults = generator.random.sample(INSULTS, 2) if doc_id % 5 == 0 else []
        rows.append(
            (doc_id, " ".join(generator.words(20) + insults + generator.words(20)))
        )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    label_rows += [(0, 0), (1, None), (None, 1), (300, 0), (999, 1)]
    model = train_toxicity(
        documents(spark, [*rows, rows[1], (300, None)]),
        create_labels_df(spark, label_rows),
    )

    padding = generator.text(50_000)
    toxic = ["GRXBLQ, you zzwfyts!", f"{padding} qujjhx grxblq"]
    clean = [generator.text(40), padding, *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(
        score_toxicity(documents(spark, enumerate(toxic + clean)), model), "score"
    )
    assert all(0.7 < scores[doc_id] <= 1 for doc_id in range(len(toxic)))
    assert all(0 <= scores[doc_id] < 0.2 for doc_id in range(len(toxic), len(scores)))


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 0), (2, 1), (3, 1)], 0.6)],
)
def test_scores_fall_back_to_class_prior_without_features(spark, known, score):
    docs_df = documents(spark, [(1, "some text"), (2, "more text"), (3, None)])
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, create_labels_df(spark, known))
    )
    assert collect_by_doc_id(scores_df, "score") == pytest.approx(
        dict.fromkeys([1, 2, 3], score)
    )


def test_unrelated_clean_text_does_not_drop_features(spark):
    # Synthetic data: random letters represent insults and random digits represent long clean texts.
    rng = Random(6)
    insults = "".join(rng.choices(ascii_lowercase, k=200))
    rows = [(n, f"{insults} {n}") for n in range(10)]
    rows += [(n, "".join(rng.choices(digits, k=100_000))) for n in range(10, 30)]
    label_rows = [(n, int(n < 10)) for n, _ in rows]
    model = train_toxicity(documents(spark, rows), create_labels_df(spark, label_rows))

    padded = f" {insults} "
    expected = {
        padded[i : i + n] for n in model.widths for i in range(len(padded) - n + 1)
    }
    assert len(model.grams) == len(expected)


def count_char_ngrams(text):
    padded = f" {(text or '').lower()} "
    return Counter(
        padded[i : i + n] for n in (4, 5, 6) for i in range(len(padded) - n + 1)
    )


def compute_expected_log_ratios(texts, labels):
    """Return the log-count ratio of each n-gram meeting the default lift and G-test thresholds."""
    class_sizes = [labels.count(0), labels.count(1)]
    doc_freqs = [Counter(), Counter()]
    log_ratios = {}
    for text, label in zip(texts, labels):
        doc_freqs[label].update(count_char_ngrams(text).keys())
    for ngram, toxic_freq in doc_freqs[1].items():
        observed = np.array(
            [
                [freqs[ngram], size - freqs[ngram]]
                for freqs, size in zip(doc_freqs, class_sizes)
            ]
        )
        expected = np.outer(class_sizes, observed.sum(axis=0)) / len(labels)
        g_statistic = 2 * sum(
            n * log(n / e) for n, e in zip(observed.flat, expected.flat) if n
        )
        if (
            toxic_freq / class_sizes[1] >= 5 * doc_freqs[0][ngram] / class_sizes[0]
            and g_statistic >= 20
        ):
            clean_freq, toxic_freq = (observed[:, 0] + 1) / (np.array(class_sizes) + 1)
            log_ratios[ngram] = log(toxic_freq / clean_freq)
    return log_ratios


def test_scores_match_reference_logistic_regression_fitted_by_newtons_method(spark):
    generator = TextGenerator(7)
    labels = [int(n % 4 == 0) for n in range(240)]
    insults = [
        generator.random.choices(INSULTS, k=3 * labels[n] + (n % 9 == 0))
        for n in range(240)
    ]
    texts = [
        " ".join(generator.words(15) + doc_insults[n % 3 :])
        for n, doc_insults in enumerate(insults)
    ]
    model = train_toxicity(
        documents(spark, enumerate(texts)), create_labels_df(spark, enumerate(labels))
    )
    log_ratios = compute_expected_log_ratios(texts, labels)
    assert len(model.grams) == len(log_ratios) > 0

    def extract_features(text):
        counts = count_char_ngrams(text)
        return [
            1,
            *(
                (1 + log(counts[g])) * log_ratios[g] if g in counts else 0
                for g in log_ratios
            ),
        ]

    features = np.array([extract_features(text) for text in texts])
    sample_weights = np.where(labels, 3, 1)
    ridge = np.diag([0] + [10] * len(log_ratios))
    coefs = np.zeros(len(log_ratios) + 1)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
        coefs -= np.linalg.solve(
            hessian, features.T @ (sample_weights * (probs - labels)) + ridge @ coefs
        )

    test_rows = [
        (None, "GRXBLQ grxblq"),
        (1, "zzwfyt"),
        (1, "zzwfyt"),
        (2, None),
        (3, texts[4]),
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, test_rows), model)
    )
    for actual, (doc_id, text) in zip(scored_rows, test_rows, strict=True):
        assert actual == (
            doc_id,
            pytest.approx(1 / (1 + exp(-coefs @ extract_features(text))), abs=1e-3),
        )


def test_max_examples_limits_training_examples_per_class(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(9)])
    model = train_toxicity(
        docs_df,
        create_labels_df(spark, [(n, int(n < 1)) for n in range(9)]),
        max_examples=3,
    )
    assert model.intercept == pytest.approx(log(2 / 4))
