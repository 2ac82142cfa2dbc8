"""Deduplication removes exactly the bytes covered by a substring of an earlier document."""

import pytest

from hearthledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpus import (
    TextGenerator,
    collect_by_doc_id,
    documents,
    generate_mixed_texts,
)


@pytest.mark.parametrize(
    "crowd_bytes", [1 << 20, 0], ids=["fragments", "single windows"]
)
def test_matches_brute_force_on_prose(spark, crowd_bytes):
    texts = dict(enumerate(generate_mixed_texts(seed=6), -20))
    texts[1000] = max(filter(None, texts.values()), key=len)[1:]
    result_df = remove_repeated_bytes(
        documents(spark, texts.items()), crowd_bytes=crowd_bytes
    )
    assert collect_by_doc_id(
        result_df, "size(spans)", "kept"
    ) == remove_duplicate_substrings(texts, 50)


def test_matches_brute_force_on_repetitive_random_text(spark):
    rng = TextGenerator(7).random
    texts = {n: "".join(rng.choices("aé", k=rng.randrange(90))) for n in range(80)}
    result_df = remove_repeated_bytes(
        documents(spark, texts.items()), 19, q=6, crowd_bytes=4000
    )
    assert collect_by_doc_id(
        result_df, "size(spans)", "kept"
    ) == remove_duplicate_substrings(texts, 19)


def test_requires_full_length_match_in_a_single_other_document(spark):
    texts = ["abcdefgh abcdefgh", "ijklmnop", "<abcde><efgh><ghijk>", "<abcde><"]
    result_df = remove_repeated_bytes(documents(spark, enumerate(texts)), length=5, q=3)
    assert collect_by_doc_id(result_df, "string(kept)") == {
        0: texts[0],
        1: texts[1],
        2: "<><efgh><ghijk>",
        3: "",
    }
