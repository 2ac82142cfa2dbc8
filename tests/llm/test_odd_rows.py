"""Test the documented handling of duplicate rows, duplicate and null IDs, and extra columns."""

import pytest

from hearthledger.llm.decontamination import decontaminate, find_contamination
from hearthledger.llm.licenses import scan_licenses
from hearthledger.llm.line_dedup import remove_repeated_lines
from hearthledger.llm.mixing import MixConfig, allocate
from hearthledger.llm.passage_dedup import remove_repeated_passages
from hearthledger.llm.quality import filter_quality
from hearthledger.llm.sieve import left_hash_join, exclude_documents
from hearthledger.llm.simhash import drop_near_duplicates
from hearthledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import documents
from tests.support import create_df, collect_sorted_rows

TEXT = " ".join(f"w{number}" for number in range(58)) + " MIT License"
ROWS = [(None, TEXT), (1, TEXT), (1, TEXT), (2, "short"), (2, TEXT)]


@pytest.fixture
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture
def items(spark):
    return create_df(
        spark, "item_id long, text string, words int", [(7, "w1 w2 w3", 0)]
    )


def assert_documents(result_df, docs, expected_rows):
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(docs.sparkSession, expected_rows)
    )


def test_scans_evaluate_each_row_independently(docs, items):
    expected = [(None, 1), (1, 1), (1, 1), (2, 0), (2, 1)]
    assert (
        collect_sorted_rows(scan_licenses(docs), "doc_id", "size(matches)") == expected
    )
    assert (
        collect_sorted_rows(find_contamination(docs, items), "doc_id", "size(spans)")
        == expected
    )


def test_filters_drop_all_rows_of_rejected_id_and_keep_null_ids(docs, items):
    assert_documents(filter_quality(docs), docs, ROWS[:3])
    assert_documents(drop_near_duplicates(docs), docs, ROWS[:3])
    assert_documents(decontaminate(docs, items), docs, ROWS[:1])


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_removes_duplicate_spans_from_all_rows_of_higher_id(docs, remove):
    assert collect_sorted_rows(remove(docs), "doc_id", "string(kept)") == [
        *ROWS[:3],
        (2, ""),
        (2, ""),
    ]


def test_removes_duplicate_lines_from_all_rows_of_higher_id(docs):
    assert_documents(remove_repeated_lines(docs), docs, [*ROWS[:3], (2, ""), (2, "")])


def test_duplicate_rows_split_remaining_word_budget(spark):
    allocation_df = allocate(
        documents(spark, [(None, TEXT)] * 3), MixConfig([1], volume=0.5)
    )
    assert collect_sorted_rows(allocation_df, "doc_id", "taken") == [(None, 30)] * 3


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("hearthledger.llm.sieve._SLOTS", 1)
    docs = create_df(spark, "doc_id long", [(None,), (-63,), (1,), (2,), (65,)])
    flagged_df = create_df(
        spark, "doc_id long, note string", [(1, "found"), (None, "lost")]
    )
    assert collect_sorted_rows(exclude_documents(docs, flagged_df)) == [
        (None,),
        (-63,),
        (2,),
        (65,),
    ]
    assert collect_sorted_rows(left_hash_join(docs, flagged_df, "doc_id")) == [
        (None, None),
        (-63, None),
        (1, "found"),
        (2, None),
        (65, None),
    ]
