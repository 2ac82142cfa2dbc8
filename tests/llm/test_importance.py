"""Test that weights, scores and ranks match a reference and sampling favours the target domain."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from hearthledger.llm.importance import (
    FeatureConfig,
    sample_by_weight,
    fit_gains,
    resample,
    apply_gains,
    compute_importance_weights,
)
from tests.llm.brute_force import lower
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)
from tests.support import create_df, collect_sorted_rows


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def hash_ngrams_to_buckets(text, features):
    words = tokenize_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + ngram_size]).encode())
        % features.buckets
        for ngram_size in range(1, features.longest_run + 1)
        for start in range(len(words) - ngram_size + 1)
    ]


def compute_expected_sample(texts, target, features, percent):
    doc_buckets = {
        doc_id: hash_ngrams_to_buckets(text, features) for doc_id, text in texts.items()
    }
    corpus_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams_to_buckets(text, features)
    )
    totals = (
        corpus_counts.total() + features.buckets,
        target_counts.total() + features.buckets,
    )
    likelihood_ratios = {
        b: (target_counts[b] + 1) * totals[0] / ((corpus_counts[b] + 1) * totals[1])
        for b in corpus_counts
    }
    rows = {}
    for doc_id, buckets in doc_buckets.items():
        weight = sum(
            math.floor(1000 * math.log(likelihood_ratios[bucket])) for bucket in buckets
        )
        uniform = (
            int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        rows[doc_id] = len(buckets), weight, score
    candidates = sorted(
        (-rows[n][2], n) for n in texts if len(tokenize_words(texts[n])) >= 20
    )
    sampled = candidates[: percent * len(candidates) // 100]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(sampled, 1)}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


def create_target_df(spark, texts):
    return create_df(spark, "text string, weight int", [(text, 0) for text in texts])


@pytest.mark.parametrize(
    ("features", "target"),
    [
        (FeatureConfig(), [TextGenerator(1).text(500), *EDGE_CASE_TEXTS]),
        (FeatureConfig(2, 70_000), []),
    ],
)
def test_sample_matches_reference_implementation(spark, features, target):
    texts = dict(
        enumerate(
            [*generate_mixed_texts(seed=30), "é" * 9000 + " x", "." * 9000 + "Y z"], -7
        )
    )
    weighted_df = compute_importance_weights(
        documents(spark, texts.items()), create_target_df(spark, target), features
    )
    actual = collect_by_doc_id(
        sample_by_weight(weighted_df, percent=30),
        "n_features",
        "weight",
        "score",
        "rank",
    )
    assert actual == compute_expected_sample(texts, target, features, 30)


def test_breaks_score_ties_by_id_and_never_samples_null_ids(spark):
    schema = "doc_id long, n_words long, weight long"
    noise = collect_by_doc_id(
        sample_by_weight(create_df(spark, schema, [(n, 20, 0) for n in range(4)])),
        "score",
    )
    rows = [(n, 20, -noise[n]) for n in (3, 2, 1, 1, 0)] + [
        (None, 20, 9999),
        (9, 19, 9999),
    ]
    ranked_df = sample_by_weight(create_df(spark, schema, rows), percent=80)
    expected = [(None, None), (0, 1), (1, 2), (1, 3), (2, 4), (3, None), (9, None)]
    assert collect_sorted_rows(ranked_df, "doc_id", "rank") == expected


def test_resample_returns_full_documents_similar_to_target(spark):
    generator = TextGenerator(31)
    topic_words = [f"topic{number}" for number in range(12)]
    on_topic_texts = [
        " ".join(generator.random.choices(topic_words, k=60)) for _ in range(30)
    ]
    docs_df = documents(
        spark, enumerate(on_topic_texts[:10] + [generator.text(60) for _ in range(90)])
    )
    sampled_df = resample(
        docs_df, create_target_df(spark, on_topic_texts[10:]), percent=10
    )
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        docs_df.filter("doc_id < 10")
    )


def test_saved_gains_reproduce_full_corpus_weights_for_later_batch(spark, tmp_path):
    generator = TextGenerator(32)
    features = FeatureConfig(2, 500)
    path = str(tmp_path / "gains")
    texts = dict(
        enumerate([*(generator.text(40) for _ in range(30)), *EDGE_CASE_TEXTS])
    )
    docs_df = documents(spark, texts.items())
    target = [generator.text(200)]
    fit_gains(docs_df, create_target_df(spark, target), features).write.parquet(path)
    gains_df = spark.read.parquet(path)

    actual = collect_by_doc_id(
        apply_gains(docs_df.filter("doc_id >= 20"), gains_df), "n_features", "weight"
    )
    expected = compute_expected_sample(texts, target, features, 0)
    assert actual == {
        doc_id: row[:2] for doc_id, row in expected.items() if doc_id >= 20
    }
    for invalid_gains_df in (
        gains_df.limit(0),
        gains_df.filter("bucket <> 7"),
        gains_df.union(gains_df),
    ):
        with pytest.raises(ValueError, match="each bucket once"):
            apply_gains(docs_df, invalid_gains_df)


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError):
        FeatureConfig(buckets=0)
    with pytest.raises(ValueError):
        sample_by_weight(spark.range(1), percent=101)
