"""Test SimHash fingerprints and Hamming distance search against brute-force implementations."""

from itertools import combinations
from random import Random

import pytest

from hearthledger.llm.pigeonhole import find_hamming_pairs
from hearthledger.llm.simhash import group_near_duplicates
from tests.llm.brute_force import compute_simhash, find_connected_components
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)
from tests.support import create_df


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 1000), (2, 1000), (2, 60), (5, 1000)]
)
def test_hamming_pairs_match_brute_force(spark, distance, max_bucket):
    rng = Random(distance)
    fingerprints = {0, 1, 3, 2**63, 2**64 - 1}
    for cluster_size, max_flips in [(600, 4)] + [(4, 3)] * 60:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_flips))
            fingerprints.add(center ^ sum(1 << bit for bit in flipped_bits))
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)

    pairs_df = find_hamming_pairs(
        create_df(spark, "fingerprint long", zip(signed)), distance, max_bucket
    )
    assert set(map(tuple, pairs_df.collect())) == {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_groups_near_duplicates_transitively(spark):
    generator = TextGenerator(12)
    revisions = [generator.text(1500)]
    for _ in range(25):
        revisions.append(generator.edited(revisions[-1], edits=1))
    texts = generate_mixed_texts(seed=12, long_words=40_000) + revisions[::-1]
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in enumerate(texts)}
    components = find_connected_components(fingerprints, 2)
    assert any(
        (fingerprints[n] ^ fingerprints[components[n]]).bit_count() > 2
        for n in fingerprints
    )

    result_df = group_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_by_doc_id(result_df, "hex(fingerprint)", "component_id") == {
        doc_id: (f"{fingerprints[doc_id]:X}", components[doc_id])
        for doc_id in fingerprints
    }
