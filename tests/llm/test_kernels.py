"""The NumPy steps that run inside tasks, against their definitions."""

import re
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthledger.llm.arrays import merge_spans
from hearthledger.llm.bucket_pointers import find_repeated_suffixes
from hearthledger.llm.chaining import Match, align_chain, build_collinear_chains
from hearthledger.llm.hashing import (
    byte_window_hashes,
    window_hashes,
    window_minimizers,
)
from hearthledger.llm.pigeonhole import allocate_thresholds, partition_bits
from hearthledger.llm.words import ALPHANUMERIC, LINE, NON_BLANK, split_words
from tests.llm.brute_force import edit_distance, windows

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
small_alphabet_bytes = st.text("ab", max_size=60).map(str.encode)
edge_case_text = st.text("aZ é\n\t.\0😀", max_size=30)
start_and_length = st.tuples(st.integers(0, 40), st.integers(1, 8))


def assert_hashes_match_equality(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@deterministic_settings
@given(st.lists(edge_case_text), st.sampled_from([NON_BLANK, ALPHANUMERIC, LINE]))
def test_words_are_the_matches_of_their_pattern(texts, pattern):
    words = split_words(
        pa.array([text.encode() for text in texts], pa.binary()), pattern
    )
    expected = [[word.encode() for word in re.findall(pattern, text)] for text in texts]
    strings = words.strings().to_pylist()
    assert [strings[low:high] for low, high in pairwise(words.offsets)] == expected
    assert_hashes_match_equality(words.hashes(), strings)


@deterministic_settings
@given(small_alphabet_bytes, st.integers(1, 21))
def test_windows_hash_alike_exactly_if_they_are_alike(data, width):
    assert_hashes_match_equality(byte_window_hashes(data, width), windows(data, width))
    assert_hashes_match_equality(
        window_hashes(np.frombuffer(data, np.uint8), width), windows(data, width)
    )


@deterministic_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 9))
def test_each_window_picks_its_first_minimum(values, width):
    expected = [
        at + each.index(min(each)) for at, each in enumerate(windows(values, width))
    ]
    assert (
        window_minimizers(np.array(values, np.uint64) << 40, width).tolist() == expected
    )


def test_spans_merge_where_they_touch_but_not_across_owners():
    spans = np.array([(1, 0, 4), (0, 5, 9), (0, 0, 5), (0, 1, 2), (0, 10, 11)]).T
    assert np.array(merge_spans(*spans)).T.tolist() == [
        [0, 0, 9],
        [0, 10, 11],
        [1, 0, 4],
    ]


@deterministic_settings
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=3), st.integers(1, 40))
def test_refinement_sorts_and_buckets_the_repeated_suffixes(strings, depth):
    strings = [*strings, strings[0][3:]]
    data = b"".join(strings)
    room = np.array([left for string in strings for left in range(len(string), 0, -1)])
    prefixes = {at: data[at : at + depth] for at in np.flatnonzero(room >= depth)}
    uses = Counter(prefixes.values())

    suffixes, buckets = find_repeated_suffixes(data, room, depth)
    found = [prefixes[suffix] for suffix in suffixes]
    assert found == sorted(prefix for prefix in prefixes.values() if uses[prefix] > 1)
    assert_hashes_match_equality(buckets, found)


@deterministic_settings
@given(st.dictionaries(st.integers(0, 30), start_and_length, max_size=8))
def test_the_first_chain_is_the_best_of_all(by_diagonal):
    anchors = sorted(
        Match(at, at + n, at + d, at + d + n) for d, (at, n) in by_diagonal.items()
    )

    def score(chain):
        gaps = [
            (b.start - a.end, b.source_start - a.source_end) for a, b in pairwise(chain)
        ]
        if any(min(gap) < 0 for gap in gaps):
            return -np.inf
        return sum(match.end - match.start for match in chain) - 0.2 * sum(
            map(sum, gaps)
        )

    chains = build_collinear_chains(anchors, gap_cost=0.2)
    best = max(
        score(c)
        for size in range(len(anchors) + 1)
        for c in combinations(anchors, size)
    )
    assert score(chains[0] if chains else []) == pytest.approx(best)
    assert sorted(match for chain in chains for match in chain) == anchors


@deterministic_settings
@given(small_alphabet_bytes, small_alphabet_bytes, st.sampled_from([0.6, 0.8, 1.0]))
def test_aligned_stretches_are_as_similar_as_they_claim(words, source, min_identity):
    pairs = product(enumerate(windows(words, 4)), enumerate(windows(source, 4)))
    anchors = [
        Match(i, i + 4, j, j + 4) for (i, here), (j, there) in pairs if here == there
    ]
    for chain in build_collinear_chains(anchors, 0.05)[:3]:
        stretches = align_chain(chain, words, source, min_identity)
        assert stretches
        for found in stretches:
            sides = (
                words[found.start : found.end],
                source[found.source_start : found.source_end],
            )
            assert edit_distance(*sides) <= found.edits
            assert found.identity >= min_identity


@pytest.mark.parametrize(("parts", "distance"), [(1, 2), (2, 2), (3, 2), (4, 5)])
def test_thresholds_are_the_cheapest_that_lose_no_neighbour(parts, distance):
    steps = np.random.default_rng(0).random((parts, 20, distance + 2)) ** 4
    steps[:, :, 0] = 0
    costs = steps.cumsum(axis=2)
    choices = product(range(-1, distance + 1), repeat=parts)
    allowed = [choice for choice in choices if sum(choice) == distance - parts + 1]
    for row, found in enumerate(allocate_thresholds(list(costs), distance)):
        cheapest = min(
            allowed, key=lambda c: sum(costs[p, row, t + 1] for p, t in enumerate(c))
        )
        assert tuple(found) == cheapest


def test_correlated_bits_share_a_partition():
    family = np.arange(64) % 4
    masks = partition_bits(0.5 * (family[:, None] == family), 4)
    assert sorted(mask % 2**64 for mask in masks) == [
        0x1111111111111111 << n for n in range(4)
    ]
