"""Tests for what the load jobs write to the store and for their idempotency."""

import json
from datetime import date
from pathlib import Path

import pytest

from hearthledger import cli, sql_models
from hearthledger.feeds import jobs as feeds
from hearthledger.sources import tables
from hearthledger.sources.quarantine import quarantine_table
from hearthledger.sources.store import Store
from hearthledger.workbooks import jobs as workbooks
from tests.awkward import write_edge_case_inputs
from tests.support import (
    assert_same_rows,
    make_feed_document,
    connect_duckdb,
    read_file_contents,
    append_input_file,
    make_html_page,
    collect_sorted_rows,
    make_tab_cells,
    write_inputs,
)

STOCK = (1, "AAA", 10, "CZK", "Alpha", 1, [("2010-01-01", 2)])
RATES = '{"base": "CZK", "rates": {"EUR": 0.037, "USD": 0.32, "GBP": 3e-2}}'


@pytest.fixture
def location(spark, input_dir, store_dir):
    return spark, input_dir, store_dir


@pytest.fixture
def store(location):
    return Store(*location)


def read_quarantine_reasons(store, subject):
    return [
        reason
        for (reason,) in collect_sorted_rows(
            store.read(quarantine_table(subject)), "reason"
        )
    ]


@pytest.mark.parametrize(
    ("job", "model", "table"),
    [
        (workbooks.register_accounts, "merged_accounts", tables.ACCOUNTS),
        (workbooks.load_securities, "merged_stocks", tables.STOCKS),
    ],
    ids=["accounts", "stocks"],
)
def test_upsert_assigns_unique_ids_and_is_idempotent(
    location, store, job, model, table
):
    write_edge_case_inputs(store.input_dir, seed=2)
    merged_df = job(*location)
    id_column, *other_columns = merged_df.columns
    expected = (
        connect_duckdb(store.input_dir)
        .sql(sql_models.build_model_sql(model))
        .select(*other_columns)
        .fetchall()
    )
    merged_rows = merged_df.collect()
    assert_same_rows((row[1:] for row in merged_rows), expected)
    assert len({row[0] for row in merged_rows}) == len(merged_rows)
    assert {row.stored_id in (None, row[0]) for row in merged_rows} == {True}
    assert any(row.stored_id is None for row in merged_rows)
    assert collect_sorted_rows(store.read(table), id_column) == sorted(
        row[:1] for row in merged_rows
    )

    written_rows = collect_sorted_rows(store.read(table))
    assert job(*location).filter("stored_id IS NULL").isEmpty()
    assert collect_sorted_rows(store.read(table)) == written_rows


def test_ledger_load_overwrites_only_affected_year_partitions(location, store):
    metrics = {3: {1: "Rent", 2: "Needs", 11: "2016"}, 4: ["Pets", "Hobbies"]}
    write_inputs(
        store.input_dir,
        sheet_cells=make_tab_cells(1, 1, "Metrics", metrics)
        + make_tab_cells(1, 1, "JAN", {2: {5: "Rent", 6: "10"}, 3: {5: "Pets", 6: "5"}})
        + make_tab_cells(2, 1, "JAN", {2: {5: "Rent", 6: "10"}}),
        tr_account=[(1, 1, "Rent", 4), (2, 1, "Rent", 4)],
        tr_transaction=[
            (
                1,
                "2016_1_C_2",
                -1,
                1,
                "same id, filed under another year",
                "2013-01-01",
                1,
            ),
            (1, "2016_9_C_2", -2, 1, "same year", "2016-09-01", 1),
            (1, "2015_1_C_2", -3, 1, "other year", "2015-01-01", 1),
            (1, "2016_2_C_2", -4, 1, "undated", None, 1),
            (2, "2016_1_C_2", -5, 1, "other household", "2016-01-01", 1),
        ],
    )
    for _ in range(2):
        workbooks.load_cashflow(*location)
        ledger = collect_sorted_rows(store.read(tables.LEDGER), "amount", "account_id")
        assert ledger == [(-10, 2), (-5, 1), (-4, 1), (-3, 1)]

    written_partitions = {
        folder.name for folder in Path(store.path).glob("tr_transaction/*/part=*")
    }
    assert written_partitions == {"part=2013", "part=2016"}
    assert read_quarantine_reasons(store, "accounts") == ["unknown category"]
    assert read_quarantine_reasons(store, "workbooks") == ["workbook without a year"]
    quarantined_df = cli.sql(
        store.spark, store.input_dir, "TABLE quarantine_entries", store.path
    )
    ((reason, record),) = quarantined_df.collect()
    assert (reason, json.loads(record)["entry_id"]) == ("unknown account", "2016_1_C_3")


def test_reconcile_forecast_preserves_unchanged_text_and_is_idempotent(
    spark, location, store, tmp_path
):
    other_cells = make_tab_cells(1, 1, "Metrics", {3: {11: "2016"}})
    other_cells += make_tab_cells(1, 1, "Report", {8: ["", "1000", "7", "8"]})
    forecast_cells = make_tab_cells(
        1,
        1,
        "Forecast",
        {1: ["Title"], 8: {1: "Salary", 2: "1,000.50", 3: "5", 9: "6 Kč"}},
    )
    write_inputs(store.input_dir, sheet_cells=other_cells + forecast_cells * 2)
    assert workbooks.reconcile_forecast(*location).filter("changed").count() == 2

    written_cells = collect_sorted_rows(store.read(tables.FORECAST_TABS))
    assert [cell[-1] for cell in written_cells] == [
        "Title",
        "Salary",
        "1,000.50",
        "7",
        "8",
        "6 Kč",
    ]
    rerun_input_dir = write_inputs(
        str(tmp_path / "again"), sheet_cells=other_cells + written_cells
    )
    assert (
        workbooks.reconcile_forecast(spark, rerun_input_dir).filter("changed").isEmpty()
    )


def test_refresh_watchlist_writes_only_when_live_quotes_exist(location, store):
    watchlist = make_tab_cells(
        1, 0, "Analysis", {2: ["AAA"], 3: {1: "BBB", 12: "5"}, 5: {1: "AAA", 12: "6"}}
    )
    write_inputs(store.input_dir, stock=[STOCK], sheet_cells=watchlist)
    with pytest.raises(workbooks.NoLiveQuotesError):
        workbooks.refresh_watchlist(*location)
    assert not Path(store.path).exists()

    live_quotes_html = make_html_page(["<a>Alpha</a>", "", "1 234,5"])
    append_input_file(
        store.input_dir,
        "feed_docs",
        [make_feed_document(1, "live_quotes", "2016-06-15", live_quotes_html)],
    )
    workbooks.refresh_watchlist(*location)
    prices_df = store.read(tables.ANALYSIS_TABS).filter("col_no = 12")
    assert collect_sorted_rows(prices_df, "row_no", "cell_text") == [
        (2, "1234.50"),
        (3, None),
        (5, "6"),
    ]


def test_load_securities_overwrites_tables_with_valid_rows(location, store):
    tabs = {
        "Analysis": {2: ["AAA"], 3: ["NEW"]},
        "Trades": {
            3: ["AAA", "2016-1-5", "10", "2"],
            4: ["WHO", "2016-1-5", "10", "2"],
        },
        "Dividends": {
            2: ["AAA", "soon", "1", "15%", "", "1"],
            4: ["NEW", "2016-1-5", *"1111"],
        },
        "AAA": {2: ["2015Q1", *"1234"], 3: ["2015Q2", *"123"]},
    }
    write_inputs(
        store.input_dir,
        stock=[STOCK, (2, *STOCK[1:])],
        st_trades=[(9, 1, 1, "2010-01-01", 1, 1, None, None, None)],
        sheet_cells=[
            cell
            for name, rows in tabs.items()
            for cell in make_tab_cells(1, 0, name, rows)
        ],
    )
    preserved_columns = ["stock_id", "company", "market_id", "splits"]
    stocks_before = collect_sorted_rows(store.read(tables.STOCKS), *preserved_columns)
    new_id = (
        workbooks.load_securities(*location).filter("ticker = 'NEW'").first().stock_id
    )

    assert collect_sorted_rows(store.read(tables.STOCKS), *preserved_columns) == [
        *stocks_before,
        (new_id, None, None, None),
    ]
    assert collect_sorted_rows(
        store.read(tables.TRADES), "household_id", "stock_id"
    ) == [(1, 2)]
    assert collect_sorted_rows(store.read(tables.DIVIDENDS), "stock_id") == [(new_id,)]
    assert collect_sorted_rows(store.read(tables.REPORTS)) == [
        (2, "2015-04-01", 2015, 4, 1, 3, 4, 1, 2)
    ]
    assert read_quarantine_reasons(store, "trades") == ["unknown ticker"]
    assert read_quarantine_reasons(store, "dividends") == ["unreadable record_day"]
    assert read_quarantine_reasons(store, "reports") == ["unreadable equity"]


@pytest.mark.parametrize(
    ("job", "table", "rows", "refused"),
    [
        (feeds.load_daily_quotes, tables.PRICES, 2, {}),
        (feeds.load_quote_archive, tables.QUOTE_ARCHIVE, 1, {}),
        (feeds.load_fx_rates, tables.RATES, 4, {"fx_rates": ["not a JSON object"] * 2}),
        (feeds.load_index, tables.INDEX, 1, {"px": ["unreadable day"]}),
        (feeds.load_gdp, tables.GDP, 1, {"gdp": ["no year", "repeated quarter"]}),
    ],
    ids=["quotes", "archive", "rates", "index", "gdp"],
)
def test_incremental_load_is_idempotent(location, store, job, table, rows, refused):
    documents = [
        make_feed_document(
            1, "daily_quotes", "2016-06-01", make_html_page(["", "BAAAAA", "", "9,5"])
        ),
        make_feed_document(2, "fx_rates", "2016-06-01", RATES[:20]),
        make_feed_document(3, "fx_rates", "2016-06-02", RATES),
        make_feed_document(4, "fx_rates", "2016-06-03", None),
        make_feed_document(5, "index_csv", "2016-06-01", '"Day,Level\n1.6.2016,"5"\n'),
        make_feed_document(6, "gdp_csv", "2016-06-01", ",Q4,1\n2016,Q1,2\n,Q1,3\n"),
    ]
    existing_prices = [(1, 1, "2016-01-04")]
    write_inputs(
        store.input_dir, stock=[STOCK], st_price=existing_prices, feed_docs=documents
    )
    job(*location)
    files_after_first_run = read_file_contents(store.path)
    job(*location)
    assert read_file_contents(store.path) == files_after_first_run
    assert store.read(table).count() == rows
    assert {
        subject: read_quarantine_reasons(store, subject) for subject in refused
    } == refused


def test_latest_file_lookup_falls_back_to_join_above_id_limit(location, monkeypatch):
    monkeypatch.setattr("hearthledger.feeds.documents._MOST_LISTED_IDS", 1)
    documents = [
        make_feed_document(n, "index_csv", "2016-06-01", f"1.6.2016,{n}", n % 2)
        for n in range(4)
    ]
    write_inputs(location[1], feed_docs=documents)
    assert collect_sorted_rows(feeds.load_index(*location), "obs_value") == [
        ("2.00",),
        ("3.00",),
    ]


def test_quote_archive_filters_by_codes_and_start_date(location, input_dir):
    daily_quotes_html = make_html_page(["", "BAAAAA", "", "1"], ["", "BOND", "", "2"])
    documents = [
        make_feed_document(n, "daily_quotes", f"2016-06-0{n}", daily_quotes_html)
        for n in (1, 2)
    ]
    write_inputs(input_dir, stock=[STOCK], feed_docs=documents)
    archive_df = feeds.load_quote_archive(
        *location, codes=["BOND"], first_day=date(2016, 6, 2)
    )
    assert collect_sorted_rows(archive_df) == [("2016-06-02", "BOND", "2.00")]


def test_quote_revisions_replace_all_quotes_for_same_date(location, store):
    write_inputs(
        store.input_dir,
        stock=[STOCK],
        st_price=[
            (1, 1, "2016-05-10"),
            (1, 2, "2016-05-10"),
            (1, 3, "2016-05-11"),
            (1, 4, None),
        ],
        feed_docs=[
            make_feed_document(
                1, "daily_quotes", "2016-05-10", make_html_page(["", "BAAAAA", "", "9"])
            )
        ],
    )
    actions = [
        collect_sorted_rows(feeds.merge_quote_revisions(*location), "action")
        for _ in range(2)
    ]
    assert actions == [[("updated",)], [("unchanged",)]]
    assert collect_sorted_rows(store.read(tables.PRICES), "price") == [
        ("3.00",),
        ("4.00",),
        ("9.00",),
    ]


def test_csv_directories_are_parsed_like_landed_documents(spark, input_dir, tmp_path):
    write_inputs(input_dir)
    files = {
        "tabs/my book+1/JAN.csv": '\ufeffa,"b\nč"\r\n\r\n,c',
        # Intentionally malformed: the quote is never closed.
        "tabs/other/FEB.csv": '"a,b\n',
        "index/7/levels.csv": "1.6.2016,5.005\r\n",
    }
    for name, body in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(body.encode())

    cells_df = workbooks.read_cells(spark, input_dir, str(tmp_path / "tabs")).drop(
        "fetch_id"
    )
    assert [cell for cell in collect_sorted_rows(cells_df) if cell[0] != "other"] == [
        ("my book+1", "JAN", 1, 1, "a"),
        ("my book+1", "JAN", 1, 2, "b\nč"),
        ("my book+1", "JAN", 3, 2, "c"),
    ]
    levels_df = feeds.load_index(spark, input_dir, csv_dir=str(tmp_path / "index"))
    assert collect_sorted_rows(levels_df) == [(7, "2016-06-01", "5.01")]
