"""Test that each source meets its word budget and the mixed corpus matches the allocation."""

from collections import Counter
from itertools import accumulate, cycle

import pytest

from hearthledger.llm.mixing import MixConfig, allocate, mix
from hearthledger.llm.prefix_sums import prefix_sums
from tests.llm.brute_force import split_on_whitespace, compute_mix_targets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)
from tests.support import collect_sorted_rows

SOURCES = ["B", "a", "b", "é", "😀", None]
ROWS = [
    (doc_id, text, SOURCES[doc_id % 6] if doc_id % 5 == 0 else "b")
    for doc_id, text in enumerate(generate_mixed_texts(seed=3, long_words=3000))
]


def test_prefix_sums_accumulate_across_blocks_of_large_group(spark):
    df = spark.range(0, 900, 1, 5).selectExpr(
        "id", "IF(id % 9 < 7, NULL, id % 9) AS kind"
    )
    actual = collect_sorted_rows(prefix_sums(df, ["kind"], ["id"], before="id"))
    for kind in (None, 7, 8):
        ids, _, sums = zip(*(row for row in actual if row[1] == kind))
        assert list(sums) == [0, *accumulate(ids)][:-1]


def test_each_source_meets_target_word_count(spark):
    config = MixConfig((3, 1, 2), volume=1.5, max_epochs=2)
    docs = documents(spark, ROWS)
    sizes, allocated_words = Counter(), Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_on_whitespace(text))
    targets = compute_mix_targets(
        sizes, dict(zip(SOURCES, cycle(config.weights))), 1.5, 2
    )
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    allocation = collect_by_doc_id(
        allocate(docs, config), "size", "source_size", "target", "taken"
    )
    for doc_id, text, source in ROWS:
        size = len(split_on_whitespace(text))
        assert allocation[doc_id][:3] == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= allocation[doc_id][3] <= 2 * size
        allocated_words[source] += allocation[doc_id][3]
    assert dict(allocated_words) == pytest.approx(targets, abs=0.5)

    mixed_df = mix(docs.coalesce(1), config)
    word_counts = Counter()
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "epoch",
    ]
    for row in mixed_df.collect():
        assert ROWS[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(split_on_whitespace(row.text))
    assert word_counts == {
        doc_id: row[3] for doc_id, row in allocation.items() if row[3]
    }


def test_named_weights_exclude_unlisted_sources_and_seed_controls_sampling(spark):
    docs = documents(
        spark, [(n, "w w w w", ["a", "b", None][n % 3]) for n in range(90)]
    )
    sampled_ids = []
    for seed in (1, 2):
        allocation = allocate(
            docs, MixConfig({"a": 4, None: 1}, volume=0.25, seed=seed)
        ).collect()
        totals = [
            sum(row.taken for row in allocation if row.source == s)
            for s in ("a", "b", None)
        ]
        assert totals == [72, 0, 18]
        sampled_ids.append({row.doc_id for row in allocation if row.taken})
    assert sampled_ids[0] != sampled_ids[1]
