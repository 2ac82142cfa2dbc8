"""Test that exact and near-duplicate passages are removed and other text is preserved."""

from itertools import product

import numpy as np

from hearthledger.llm import passage_dedup, stock_passages
from hearthledger.llm.passage_dedup import remove_repeated_passages
from tests.llm.brute_force import split_on_whitespace, edit_distance, lower, windows
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    generator = TextGenerator(10)
    at_threshold = generator.text(50)
    too_short = generator.text(49)
    long_words = generator.words(200)
    with_insertion = " ".join(long_words[:40] + generator.words(12) + long_words[40:80])
    bodies = [
        at_threshold,
        at_threshold,
        too_short,
        too_short,
        " ".join(long_words),
        with_insertion,
    ]
    bodies += [generator.edited(" ".join(long_words), edits=12) for _ in range(10)]
    padding = [(generator.text(70 + n), generator.text(40)) for n in range(len(bodies))]
    texts = [
        f"{prefix} {body} {suffix}" for body, (prefix, suffix) in zip(bodies, padding)
    ]

    result_df = remove_repeated_passages(documents(spark, enumerate(texts)))
    actual = collect_by_doc_id(result_df, "n_removed", "kept", "passages")
    assert all(actual[n] == (0, texts[n], []) for n in (0, 2, 3, 4))
    assert actual[1] == (50, "  ".join(padding[1]), [(71, 121, 0, 70, 120, 1.0)])
    assert actual[5] == (92, "  ".join(padding[5]), [(75, 167, 4, 74, 154, 80 / 92)])
    for n in range(6, len(texts)):
        n_removed, deduped, _ = actual[n]
        assert deduped.startswith(padding[n][0]) and deduped.endswith(padding[n][1])
        assert n_removed >= 0.9 * len(bodies[n].split())


def test_covers_all_exact_duplicates_without_false_positives(spark):
    texts = dict(enumerate(generate_mixed_texts(seed=11), -5))
    texts |= {500: "de " * 30 + "x " * 300 + "de " * 55, 501: "de " * 400}
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts.items())), "passages"
    )
    words = {doc_id: split_on_whitespace(lower(text)) for doc_id, text in texts.items()}
    seen = set()
    for doc_id, passages in sorted(actual.items()):
        covered = {pos for match in passages for pos in range(match.start, match.end)}
        for start, window in enumerate(windows(words[doc_id], 50)):
            assert window not in seen or covered.issuperset(range(start, start + 50))
        seen.update(windows(words[doc_id], 50))

        for match in passages:
            target_span = words[doc_id][match.start : match.end]
            source_span = words[match.source_id][match.source_start : match.source_end]
            identity = 1 - edit_distance(target_span, source_span) / max(
                len(target_span), len(source_span)
            )
            assert match.source_id < doc_id and len(target_span) >= 50
            assert identity + 1e-9 >= match.identity >= 0.8


def test_finds_passage_source_despite_earlier_partial_matches(spark):
    generator = TextGenerator(12)
    texts = []
    expected = []
    for case in range(20):
        passage = generator.words(60)
        duplicate = [
            "changed" if case % 2 and n in (20, 40) else word
            for n, word in enumerate(passage)
        ]
        for body in passage[:45], passage[15:], passage, duplicate:
            texts.append(" ".join(generator.words(30) + body + generator.words(30)))
        expected += [[], [], [], [(30, 90, len(texts) - 2)]]
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, enumerate(texts))), "passages"
    )
    assert [[match[:3] for match in actual[n]] for n in range(len(texts))] == expected


def test_finds_passages_with_up_to_20_percent_edits_regardless_of_position(spark):
    generator, cases = TextGenerator(13), []
    for length, percent, layout in product((50, 60, 75, 100), (10, 15, 20), range(12)):
        passage, n_edits = generator.words(length), length * percent // 100
        evenly_spaced = [2 + n * (length - 5) // (n_edits - 1) for n in range(n_edits)]
        layouts = {
            0: evenly_spaced,
            1: range(2, 2 + n_edits),
            2: range(20, 20 + 2 * n_edits, 2),
        }
        positions = layouts.get(layout) or generator.random.sample(
            range(2, length - 2), n_edits
        )
        source = list(passage)
        for pos in sorted(positions, reverse=True):
            n_deleted, n_inserted = (
                generator.random.choice([(1, 1), (0, 1), (1, 0)])
                if layout > 6
                else (1, 1)
            )
            source[pos : pos + n_deleted] = ["changed"] * n_inserted
        assert edit_distance(passage, source) <= length // 5
        cases.append((source, passage))
    texts = [
        " ".join(generator.words(30) + body + generator.words(30))
        for pair in cases
        for body in pair
    ]

    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, enumerate(texts))), "passages"
    )
    for n, (source, passage) in enumerate(cases):
        covered = {
            pos - 30
            for match in actual[2 * n + 1]
            for pos in range(match.start, match.end)
        }
        assert not actual[2 * n] and len(covered) >= 50
        for start, window in enumerate(windows(passage, 4)):
            assert window not in windows(source, 4) or covered.issuperset(
                range(start, start + 4)
            )
        for match in actual[2 * n + 1]:
            target_span = texts[2 * n + 1].split()[match.start : match.end]
            source_span = texts[match.source_id].split()[
                match.source_start : match.source_end
            ]
            assert 5 * edit_distance(target_span, source_span) <= max(
                len(target_span), len(source_span)
            )


def find_covered_words_brute_force(words, source):
    """Return word positions in duplicate passages, using an exhaustive edit distance search."""
    match_matrix = np.array(words)[:, None] == np.array(source)
    bigram_matches = np.argwhere(match_matrix[:-1, :-1] & match_matrix[1:, 1:]).tolist()
    covered = set()
    for start, source_start in bigram_matches:
        gap_costs = np.arange(len(source) - source_start + 1)
        distances = [gap_costs]
        for is_match in match_matrix[start:, source_start:]:
            prev_row = distances[-1]
            row = np.append(
                prev_row[0] + 1, np.minimum(prev_row[:-1] + ~is_match, prev_row[1:] + 1)
            )
            distances.append(np.minimum.accumulate(row - gap_costs) + gap_costs)
        for n_target, n_source in (
            (i + 2 - start, j + 2 - source_start) for i, j in bigram_matches
        ):
            if (
                n_target >= 50
                and n_source >= 2
                and 5 * distances[n_target][n_source] <= max(n_target, n_source)
            ):
                covered.update(range(start, start + n_target))
    return covered


def collect_covered_words(spark, texts):
    docs = documents(spark, enumerate(map(" ".join, texts)))
    passages = collect_by_doc_id(remove_repeated_passages(docs), "passages")
    return [
        {pos for match in passages[n] for pos in range(*match[:2])}
        for n in range(len(texts))
    ]


def test_recall_against_brute_force_for_rare_and_frequent_near_duplicates(spark):
    generator, texts, pairs_by_variant_count = TextGenerator(14), [], {2: [], 30: []}
    for n_variants in [2] * 30 + [30] * 3:
        passage, source_id = generator.text(generator.random.randint(55, 90)), len(
            texts
        )
        variants = [
            generator.edited(passage, generator.random.randint(4, 16))
            for _ in range(n_variants)
        ]
        texts += [
            generator.words(5) + body.split() + generator.words(5)
            for body in [passage, *variants]
        ]
        pairs_by_variant_count[n_variants] += [
            (n, source_id) for n in range(source_id + 1, len(texts))
        ]

    actual = collect_covered_words(spark, texts)
    for pairs in pairs_by_variant_count.values():
        expected = {
            n: find_covered_words_brute_force(texts[n], texts[source_id])
            for n, source_id in pairs
        }
        true_positives = sum(len(actual[n] & expected[n]) for n in expected)
        assert true_positives >= 0.95 * sum(map(len, expected.values())) > 2000
        assert not any(actual[source_id] for _, source_id in pairs)


def test_finds_boilerplate_only_passage_despite_earlier_phrase_matches(spark):
    generator = TextGenerator(15)
    lines = [generator.words(count) for count in (20, 20, 20, 20)]
    texts = [generator.words(70) + line + generator.words(70) for line in lines * 20]
    # The first document below shares only the opening and closing lines. It is the earliest
    # candidate for every seed pair linking them, but is not the source of the passage.
    for middle in lines[3], lines[1], lines[1], lines[1]:
        texts.append(
            lines[0] + generator.words(1) + middle + generator.words(1) + lines[2]
        )
    assert collect_covered_words(spark, texts) == [set()] * 82 + [set(range(62))] * 2


def test_finds_sources_sharing_few_frequent_seeds_despite_earlier_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(stock_passages, "_BLOCK_HOLDERS", 6)
    generator = TextGenerator(18)
    texts = []
    expected = []
    # Cases: scattered phrases, a single line with no other seed, and scattered phrases
    # where the first three are rare.
    scattered = [4, 9, 14, 19, 24, 29, 34, 38, 42, 46]
    for edits, n_rare in [
        (scattered, 0),
        ([*range(30, 48, 2), 47], 0),
        (scattered, 3),
    ] * 2:
        source = generator.words(50)
        duplicate = [
            generator.words(1)[0] + "x" if n in edits else word
            for n, word in enumerate(source)
        ]
        runs = [source[low + 1 : high] for low, high in zip([-1, *edits], [*edits, 50])]
        phrases = [run for run in runs if len(run) >= 4][n_rare:]
        reordered = [word for phrase in reversed(phrases) for word in phrase]
        for body in [reordered] * 12 + [source, duplicate]:
            texts.append(generator.words(20) + body + generator.words(20))
        expected += [set()] * 13 + [
            find_covered_words_brute_force(texts[-1], texts[-2])
        ]
        assert expected[-1] >= set(range(20, 70))
    assert collect_covered_words(spark, texts) == expected


def test_common_line_requires_one_alignment_per_document(spark, monkeypatch):
    generator = TextGenerator(16)
    pair_dfs = []
    original_aligned = passage_dedup._aligned
    monkeypatch.setattr(
        passage_dedup,
        "_aligned",
        lambda *args: pair_dfs.append(args[1]) or original_aligned(*args),
    )
    line = generator.words(30)
    texts = [generator.words(25) + line + generator.words(25) for _ in range(20_000)]
    assert not any(collect_covered_words(spark, texts))
    assert sum(df.count() for df in pair_dfs) < 1.01 * len(texts)


def test_shared_line_and_distant_phrase_do_not_form_passage(spark):
    generator, texts = TextGenerator(17), []
    for distance in range(45, 60):
        line, phrase = generator.words(10), generator.words(4)
        texts += [
            line + generator.words(distance) + phrase + generator.words(9)
            for _ in range(2)
        ]
    assert not any(collect_covered_words(spark, texts))


def test_long_periodic_texts_are_covered_by_few_passages(spark):
    docs = documents(spark, enumerate(["a b " * 30, "a b " * 10_000, "b a " * 10_000]))
    actual = collect_by_doc_id(
        remove_repeated_passages(docs), "n_removed", "size(passages) < 1000"
    )
    assert actual == {0: (0, True), 1: (20_000, True), 2: (20_000, True)}
