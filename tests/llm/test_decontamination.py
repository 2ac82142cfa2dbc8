"""Test that decontamination finds every benchmark n-gram match, with no false positives."""

import math

import pytest

from hearthledger.llm.decontamination import find_contamination
from tests.llm.brute_force import tokenize_words, windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
)
from tests.support import create_df


def compute_expected_hits(text, items, containment):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        for window in windows(item, min(10, len(item))) if item else []:
            width = min(5, len(window))
            min_matches = math.ceil(containment * (len(window) - width + 1))
            for start, doc_window in enumerate(windows(words, len(window))):
                pairs = zip(windows(doc_window, width), windows(window, width))
                if (
                    set(doc_window) & set(window)
                    and sum(a == b for a, b in pairs) >= min_matches
                ):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_hits_match_brute_force(spark, containment):
    generator = TextGenerator(4)
    long_words = generator.words(16)
    short_text = generator.text(7)
    items = [
        (10, " ".join(long_words)),
        (9, " ".join(long_words[2:12])),
        (9, short_text),
        (None, "Two words"),
    ]
    items += [(2, "one"), (3, "ab " * 12), (4, None), (5, "?!"), (2, "one")]
    excerpts = [
        long_words,
        long_words[:9],
        long_words[3:13],
        [*long_words[:8], "x", *long_words[9:]],
        long_words[8:] + long_words[:8],
    ]
    texts = [
        f"{generator.text(n)} {', '.join(excerpt)} {generator.text(n)}"
        for excerpt in excerpts
        for n in (0, 9)
    ]
    texts += [
        short_text.upper(),
        short_text[:-1],
        f"{generator.text(3000)} {short_text}",
        *EDGE_CASE_TEXTS,
    ]

    benchmark_df = create_df(spark, "item_id long, text string", items)
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(docs_df, benchmark_df, containment=containment)
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == {
        doc_id: compute_expected_hits(text, items, containment)
        for doc_id, text in enumerate(texts)
    }


def test_empty_benchmark_produces_no_hits(spark):
    benchmark_df = create_df(spark, "item_id long, text string", [])
    result_df = find_contamination(documents(spark, [(1, "some words")]), benchmark_df)
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "spans") == {
        1: (2, 0, [], [])
    }
