"""Streaming jobs produce the same table regardless of input order, batching or restarts."""

from datetime import date
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from hearthledger import sql_models
from hearthledger.sources import tables
from hearthledger.sources.quarantine import quarantine_table
from hearthledger.sources.store import Store
from hearthledger.streaming import jobs
from hearthledger.streaming.catch_up import MissingCheckpointError
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    make_feed_document,
    connect_duckdb,
    append_input_file,
    make_ledger_rows,
    make_html_page,
    collect_sorted_rows,
    fail_after_commit,
    fail_before_commit,
    write_inputs,
)

STREAMS = {
    "stream_daily_quotes": ("feed_docs", tables.STREAMED_QUOTES),
    "stream_fx_rates": ("feed_docs", tables.STREAMED_RATES),
    "stream_index_values": ("feed_docs", tables.STREAMED_INDEX),
    "stream_live_bars": ("feed_docs", tables.HOURLY_BARS),
    "stream_cash_position": ("tr_transaction", tables.STREAMED_FLOWS),
    "stream_cashflow_totals": ("tr_transaction", tables.CASHFLOW_TOTALS),
    "stream_holdings_value": ("st_price", tables.CURRENT_QUOTES),
}


@pytest.mark.parametrize("name", STREAMS)
def test_shuffled_and_replayed_batches_match_sql_model(
    spark, input_dir, tmp_path, name
):
    source, table = STREAMS[name]
    rows_by_table = generate_edge_case_rows(seed=4)
    full_input_dir = write_inputs(str(tmp_path / "whole"), **rows_by_table)
    source_rows = rows_by_table.pop(source)
    Random(0).shuffle(source_rows)
    write_inputs(input_dir, **rows_by_table, **{source: source_rows[0::3]})
    run = partial(
        getattr(jobs, name),
        spark,
        input_dir,
        str(tmp_path / "store"),
        files_per_batch=1,
    )

    with fail_after_commit(table), pytest.raises(StreamingQueryException):
        run()
    append_input_file(input_dir, source, source_rows[1::3])
    append_input_file(input_dir, source, source_rows[2::3])
    assert_same_rows(
        run().collect(),
        connect_duckdb(full_input_dir).sql(sql_models.build_model_sql(name)).fetchall(),
    )


def test_replayed_batch_does_not_duplicate_quarantined_rows(
    spark, input_dir, store_dir
):
    entries = [
        (1, "good", 5, 1, None, "2016-01-01", 1),
        (1, "undated", 5, 1, None, None, 1),
        (1, "orphan", 5, 2, None, "2016-01-01", 1),
    ]
    write_inputs(input_dir, tr_transaction=entries, tr_account=[(1, 1, "Salary", 1)])
    with fail_before_commit(tables.CASHFLOW_TOTALS), pytest.raises(
        StreamingQueryException
    ):
        jobs.stream_cashflow_totals(spark, input_dir, store_dir)

    totals_df = jobs.stream_cashflow_totals(spark, input_dir, store_dir)
    assert collect_sorted_rows(totals_df) == [(1, "2016-01-01", 1, 1, 5, 0)]
    quarantined_df = Store(spark, input_dir, store_dir).read(
        quarantine_table("streamed_entries")
    )
    assert collect_sorted_rows(quarantined_df, "reason") == [
        ("no date",),
        ("unknown account",),
    ]


def test_new_anchor_balance_applies_to_previously_streamed_entries(
    spark, input_dir, store_dir
):
    entries = [(1, str(year), 5, 1, None, f"{year}-02-01", 1) for year in (2015, 2016)]
    write_inputs(input_dir, tr_transaction=entries, tr_balance=[(1, "2015-01-01", 100)])
    assert collect_sorted_rows(
        jobs.stream_cash_position(spark, input_dir, store_dir), "cash"
    ) == [(110,)]
    append_input_file(input_dir, "tr_balance", [(1, "2016-01-01", 200)])
    assert collect_sorted_rows(
        jobs.stream_cash_position(spark, input_dir, store_dir), "cash"
    ) == [(205,)]


def test_single_household_batch_rewrites_one_bucket(spark, input_dir, store_dir):
    write_inputs(
        input_dir,
        tr_transaction=[(n, "first", 5, 1, None, "2016-02-01", 1) for n in range(3)],
        tr_balance=[(n, "2016-01-01", 100) for n in range(3)],
    )
    jobs.stream_cash_position(spark, input_dir, store_dir)
    store = Store(spark, input_dir, store_dir)
    (first_write,) = store.current_writes(tables.CASH_POSITIONS)

    append_input_file(
        input_dir, "tr_transaction", [(2, "second", 7, 1, None, "2016-01-01", 1)]
    )
    positions_df = jobs.stream_cash_position(spark, input_dir, store_dir)
    assert collect_sorted_rows(positions_df, "cash", "entries") == [
        (105, 1),
        (105, 1),
        (112, 2),
    ]
    assert store.changed_since(tables.CASH_POSITIONS, first_write) == {2}


def count_rows_written(store, table, previous_files):
    """Count the rows in the data files of ``table``, excluding ``previous_files``."""
    new_files = set(store.read(table).inputFiles()) - set(previous_files)
    return store.spark.read.parquet(*new_files).count() if new_files else 0


def test_batch_appends_new_days_and_rewrites_only_corrected_months(
    spark, input_dir, store_dir
):
    history_csv = "\n".join(
        f"{day}.{month}.2016,5" for month in (4, 5, 6) for day in range(1, 11)
    )
    write_inputs(
        input_dir,
        feed_docs=[make_feed_document(2, "index_csv", "2016-06-10", history_csv)],
    )
    store = Store(spark, input_dir, store_dir)
    table = tables.STREAMED_INDEX
    jobs.stream_index_values(spark, input_dir, store_dir)

    batches = [
        (3, "11", "11.6.2016,6", 1),
        (1, "09", "1.4.2016,7", 0),
        (4, "12", "1.5.2016,8", 10),
    ]
    for fetch_id, day, body, expected_count in batches:
        previous_files = store.read(table).inputFiles()
        append_input_file(
            input_dir,
            "feed_docs",
            [make_feed_document(fetch_id, "index_csv", f"2016-06-{day}", body)],
        )
        index_df = jobs.stream_index_values(spark, input_dir, store_dir)
        assert count_rows_written(store, table, previous_files) == expected_count
    assert collect_sorted_rows(index_df, "count(*)", "sum(obs_value)") == [
        (31, "159.00")
    ]


def test_failure_between_rewrite_and_append_does_not_double_count(
    spark, input_dir, store_dir
):
    initial_rows = make_ledger_rows(("2016-01-01", 1, 5))
    write_inputs(
        input_dir, tr_transaction=initial_rows, tr_account=[(1, 1, "Salary", 1)]
    )
    run = partial(jobs.stream_cashflow_totals, spark, input_dir, store_dir)
    run()
    append_input_file(
        input_dir,
        "tr_transaction",
        make_ledger_rows(("2016-01-01", 1, 10), ("2016-02-01", 1, 100)),
    )
    with fail_after_commit(tables.CASHFLOW_TOTALS), pytest.raises(
        StreamingQueryException
    ):
        run()
    assert collect_sorted_rows(run(), "month_start", "reality") == [
        ("2016-01-01", 15),
        ("2016-02-01", 100),
    ]


@pytest.mark.parametrize(
    ("name", "pending"),
    [
        ("stream_daily_quotes", tables.PENDING_QUOTES),
        ("stream_fx_rates", tables.PENDING_RATES),
    ],
    ids=["quotes", "rates"],
)
def test_rows_stay_pending_until_their_day_has_ended(
    spark, input_dir, store_dir, name, pending
):
    bodies = {
        "daily_quotes": make_html_page(["", "BAAAAA", "", "5"]),
        "fx_rates": '{"base": "CZK", "rates": {"EUR": 0.04, "USD": 0.05, "GBP": 0.03}}',
    }
    fetches = [
        (feed, f"2016-06-{day}", bodies[feed])
        for feed in bodies
        for day in (14, 15, 16)
    ]
    write_inputs(
        input_dir,
        stock=[(1, "AAA", *[None] * 5)],
        feed_docs=[
            make_feed_document(fetch_id, *fetch)
            for fetch_id, fetch in enumerate(fetches)
        ],
    )
    store = Store(spark, input_dir, store_dir)
    table = STREAMS[name][1]
    run = partial(getattr(jobs, name), spark, input_dir, store_dir)

    def collect_days(df):
        return sorted(row.b_date.day for row in df.collect())[
            :: 4 if "fx" in name else 1
        ]

    assert (
        collect_days(run(date(2016, 6, 15))) == collect_days(store.read(table)) == [14]
    )
    with fail_before_commit(pending), pytest.raises(InterruptedError):
        run(date(2016, 6, 16))
    assert (
        collect_days(run(date(2016, 6, 16)))
        == collect_days(store.read(table))
        == [14, 15]
    )
    assert collect_days(store.read(pending)) == [16]


def test_streaming_into_existing_table_without_checkpoint_raises(
    spark, input_dir, store_dir
):
    store = Store(spark, write_inputs(input_dir), store_dir)
    store.replace(tables.CURRENT_QUOTES, store.read(tables.PRICES), "batch0")
    with pytest.raises(MissingCheckpointError):
        jobs.stream_holdings_value(spark, input_dir, store_dir)
