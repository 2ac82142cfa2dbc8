"""Documents sharing a common phrase rarely need alignment, and pruning misses no passages.

All test words are synthetic, and most are plain integer IDs.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearthledger.llm import stock_passages
from hearthledger.llm.batches import arrow_schema, map_texts
from hearthledger.llm.chaining import Match, longest_through
from hearthledger.llm.coded_texts import OTHER_BLANK
from hearthledger.llm.passage_rule import PassageConfig
from hearthledger.llm.passage_screens import find_candidate_rows

RULE = PassageConfig()


def make_unrelated_contexts(num_docs, config=RULE):
    """Build context windows for ``num_docs`` documents that share only the seed phrase."""
    width = 2 * config.reach + config.seed_words
    words = np.arange(1000, 1000 + num_docs * width, dtype=np.uint32).reshape(
        num_docs, width
    )
    words[:, config.reach : config.reach + config.seed_words] = 7
    return words


def search(words, config=RULE):
    """Return the passage matches in a single tile with one document per row of ``words``."""
    common_fields = dict(
        key=0,
        tile=0,
        start=config.reach,
        before=0,
        open=True,
        block=0,
        band=0,
        home=True,
    )
    rows = [
        dict(common_fields, doc_id=n, text=(row << 1).tobytes())
        for n, row in enumerate(words)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(7)
    match_batches = stock_passages._search_tiles(
        config, arrow_schema(stock_passages._MATCHES_SCHEMA), batches
    )
    return sorted(
        tuple(row.values())[:7] for batch in match_batches for row in batch.to_pylist()
    )


def align_every_pair(words, config):
    for doc_id, doc_words in enumerate(np.maximum(words, OTHER_BLANK)):
        covered_end = 0
        for source_id, source_words in enumerate(words[:doc_id]):
            mismatches = np.flatnonzero(doc_words != source_words)
            start = mismatches[mismatches < config.reach].max(initial=-1) + 1
            end = mismatches[mismatches > config.reach].min(initial=len(doc_words))
            if end > covered_end:
                seed_match = Match(start, end, start, end)
                match = longest_through(
                    seed_match,
                    doc_words,
                    source_words,
                    config.min_identity,
                    config.reach,
                )
                if match.end - match.start >= config.min_words:
                    covered_end = match.end
                    yield doc_id, *match[:2], source_id, *match[2:4], match.identity


def test_skips_alignment_between_short_and_long_runs_of_repeated_word(
    spark, monkeypatch
):
    alignment_calls = []
    monkeypatch.setattr(
        stock_passages,
        "longest_through",
        lambda *args: alignment_calls.append(args) or longest_through(*args),
    )
    for repeats in range(4, 29):
        words = make_unrelated_contexts(4)
        for row, count in zip(words, (repeats, repeats, 60, 60)):
            row[RULE.reach : RULE.reach + count] = 7
        assert search(words[:3]) == []
        assert search(words) == [(3, 125, 185, 2, 125, 185, 1.0)]
    assert len(alignment_calls) == 25


def test_documents_sharing_only_one_line_are_pruned_before_pairing():
    words = make_unrelated_contexts(3000)
    words[:, 129:145] = np.arange(10, 26)
    words[2500, 100:160] = words[40, 100:160]
    assert find_candidate_rows(RULE, words, np.arange(3000))[0].tolist() == [40, 2500]


@pytest.mark.parametrize("rule", [RULE, PassageConfig(20, 0.9), PassageConfig(60, 0.7)])
@pytest.mark.parametrize("vocabulary", [2, 6, 900])
def test_prefilters_have_no_false_negatives(spark, rule, vocabulary):
    rng = np.random.default_rng(vocabulary)
    words = make_unrelated_contexts(40, rule)
    originals = rng.integers(7, 7 + vocabulary, (2, rule.reach)).tolist()
    for row in words:
        for context, original in zip(
            (row[: rule.reach][::-1], row[-rule.reach :]), originals
        ):
            mutated = original[
                : rng.integers(rng.choice([rule.min_words, rule.reach + 9]))
            ]
            for _ in range(
                int(len(mutated) * (1 - rule.min_identity) * rng.uniform(0.3, 1.5))
            ):
                position, (num_deleted, num_inserted) = rng.integers(
                    len(mutated)
                ), rng.integers(2, size=2)
                mutated[position : position + num_deleted] = [
                    rng.integers(7, 907)
                ] * num_inserted
            context[: len(mutated)] = mutated[: len(context)]
            context[rng.integers(2 * rule.reach) :] = 0
    expected = sorted(align_every_pair(words, rule))
    assert expected and search(words, rule) == expected


@pytest.mark.parametrize("holders", [3, 16, 24, 70])
def test_each_document_pair_is_compared_in_exactly_one_tile(
    spark, monkeypatch, holders
):
    monkeypatch.setattr(stock_passages, "_BLOCK_HOLDERS", 2)
    codes = make_unrelated_contexts(holders) << 1
    codes[:, RULE.reach] |= 1
    texts = [(n, row.tobytes()) for n, row in enumerate(codes)]
    texts_df = spark.createDataFrame(texts, "doc_id long, text binary").coalesce(2)
    occurrences_df = map_texts(
        texts_df,
        partial(stock_passages._occurrences_by_text, RULE),
        stock_passages._TEXT_OCCURRENCES_SCHEMA,
    )
    rows = stock_passages._build_tiles(
        occurrences_df, stock_passages._candidate_phrases(occurrences_df), RULE
    ).collect()
    assert {(row.doc_id, bytes(row.text)) for row in rows} == set(texts)
    compared_pairs = [
        (left.doc_id, right.doc_id)
        for left, right in combinations(sorted(rows, key=lambda row: row.doc_id), 2)
        if left.tile == right.tile and (right.home or left.band != right.band)
    ]
    assert sorted(compared_pairs) == list(combinations(range(holders), 2))
