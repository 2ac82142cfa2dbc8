"""Test that a line is removed if and only if an earlier line meets the similarity threshold."""

import re

import pytest

from hearthledger.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from hearthledger.sources.scratch import materialize
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)


def run_line_dedup(spark, texts, threshold="0.8", shingle=5):
    docs = documents(spark, texts.items())
    return collect_by_doc_id(
        remove_repeated_lines(docs, float(threshold), shingle), "text"
    )


def test_matches_brute_force_on_prose(spark):
    texts = dict(enumerate(generate_mixed_texts(seed=13, long_words=5000), -30))
    texts |= {500: "Tabs\tand  CASE \r\n\n tabs and case\n", 501: "tabs and case"}
    deduped = run_line_dedup(spark, texts)
    assert deduped == deduplicate_lines(texts, "0.8", 5)


@pytest.mark.parametrize(
    ("threshold", "shingle", "letters"), [("0.8", 1, 26), ("0.6", 2, 5)]
)
def test_matches_brute_force_with_many_ties(spark, threshold, shingle, letters):
    rng = TextGenerator(14).random
    alphabet = "abcdefghijklmnopqrstuvwxyz"[:letters]
    lines = [" ".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(450)]
    texts = {n: "\n".join(lines[n::150]) for n in range(150)}
    deduped = run_line_dedup(spark, texts, threshold, shingle)
    assert deduped == deduplicate_lines(texts, threshold, shingle)


@pytest.mark.parametrize("shingle", [3, 5])
def test_matches_brute_force_near_similarity_threshold(spark, shingle):
    generator, lines = TextGenerator(15), []
    for length in range(1, 130):
        words = generator.words(length)
        n_edits = max(length - shingle + 1, 0) // 5 + length % 2
        edited = words[: length - n_edits // 2] + generator.words(
            n_edits // 2 + length % 3
        )
        lines += [words, words[n_edits:] if length % 4 < 2 else edited]
    generator.random.shuffle(lines)
    texts = dict(enumerate(map(" ".join, lines)))
    deduped = run_line_dedup(spark, texts, shingle=shingle)
    assert deduped == deduplicate_lines(texts, "0.8", shingle)


def test_matches_brute_force_when_lines_share_only_frequent_tokens(spark):
    generator = TextGenerator(16)
    passage = generator.words(24)
    texts = {n: " ".join(passage + generator.words(1 + n % 7)) for n in range(600)}
    deduped = run_line_dedup(spark, texts)
    assert deduped == deduplicate_lines(texts, "0.8", 5)


def test_finds_match_when_different_texts_share_doc_id(spark):
    generator = TextGenerator(17)
    line = generator.words(40)
    other_line = generator.words(200)
    rows = [(1, line), (2, [*line, "more"]), (2, other_line + generator.words(200))]
    rows += [(n, other_line + generator.words(200)) for n in range(3, 8)]
    rows += [(n, line + generator.words(40)) for n in range(8, 20)]
    docs = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    assert [tuple(row) for row in find_repeated_lines(docs).collect()] == [(2, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(None, "a b"), (None, "a b"), (1, None), (2, " \n")]]
)
def test_preserves_all_rows_when_no_lines_are_comparable(spark, rows):
    docs = documents(spark, rows)
    deduped_df = remove_repeated_lines(docs)
    assert sorted(deduped_df.collect(), key=str) == sorted(docs.collect(), key=str)


def test_no_stage_runs_python_on_executors(spark, monkeypatch):
    plans = []

    def capture_plan(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr("hearthledger.llm.staging.materialize", capture_plan)
    capture_plan(
        remove_repeated_lines(documents(spark, [(1, "a b c"), (2, "a b c")])), "result"
    )
    assert len(plans) > 5
    assert not any(re.search("Python|InArrow|InPandas", plan) for plan in plans)
