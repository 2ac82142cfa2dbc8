"""Tests for safely updating master data: stocks, splits, base currencies and workbook order."""

from datetime import date

import pytest

from hearthledger.feeds import jobs as feeds
from hearthledger.operators.keys import DuplicateKeyError
from hearthledger.securities import jobs as securities
from hearthledger.sources import tables
from hearthledger.sources.quarantine import quarantine_table
from hearthledger.sources.store import Store
from hearthledger.workbooks import jobs as workbooks
from hearthledger.workbooks.ordering import read_ordered_cells
from tests.support import (
    make_feed_document,
    append_input_file,
    collect_as_lines,
    make_html_page,
    collect_sorted_rows,
    make_tab_cells,
    write_inputs,
)


@pytest.fixture
def location(spark, input_dir, store_dir):
    return spark, input_dir, store_dir


@pytest.fixture
def store(location):
    return Store(*location)


@pytest.fixture
def stated(tmp_path):
    def write_csv(*lines):
        (tmp_path / "stated.csv").write_text("\n".join(lines))
        return str(tmp_path / "stated.csv")

    return write_csv


def read_quarantined_rows(store, subject, field):
    quarantined_df = store.read(quarantine_table(subject))
    return collect_as_lines(
        quarantined_df, f"get_json_object(record, '$.{field}')", "reason"
    )


def export(fetch_id, file_name, year):
    body = f"\n\nSalary,Job,,,,,,,,,{year}\n"
    return fetch_id, "tab_csv", None, file_name, "2016-06-01", "2016-06-01 12:00", body


def make_landed_workbook(book_no, year):
    return make_tab_cells(
        1, book_no, "Metrics", {3: {1: "Salary", 2: "Job", 11: str(year)}}
    )


def test_new_ticker_gets_live_price_and_split_adjusted_mart_row(
    location, store, stated
):
    daily_quotes_html = make_html_page(
        ["New &Ccaron;o", "BAANEW", "", "90"], ["Other name", "BAAOLD", "", "7"]
    )
    live_quotes_html = make_html_page(
        ["<a>New Čo</a>", "", "31"], ["<a>Told</a>", "", "2"]
    )
    write_inputs(
        store.input_dir,
        stock=[(1, "OLD", 5, "CZK", "Old", 3, None)],
        sheet_cells=make_tab_cells(1, 0, "Analysis", {2: ["NEW"], 3: ["UNLISTED"]}),
        feed_docs=[
            make_feed_document(
                1, "daily_quotes", "2016-06-01", daily_quotes_html, market=4
            ),
            make_feed_document(
                2,
                "daily_quotes",
                "2016-05-31",
                make_html_page(["Earlier", "BAANEW", "", "60"]),
                9,
            ),
            make_feed_document(3, "live_quotes", "2016-06-15", live_quotes_html),
        ],
    )
    csv_path = stated("ticker,company,market_id", "UNLISTED,Told,")
    assert collect_as_lines(
        workbooks.record_listings(*location, stated_csv=csv_path)
    ) == [
        "None NEW New Čo 4 True 31.00",
        "None UNLISTED Told None True 2.00",
        "1 OLD Old 3 False None",
    ]
    assert (
        collect_as_lines(workbooks.record_listings(*location), "changed")
        == ["False"] * 3
    )

    feeds.load_daily_quotes(*location)
    new_id = store.read(tables.STOCKS).filter("ticker = 'NEW'").first().stock_id
    csv_path = stated("stock_id,last_pre_split_date,factor", f"{new_id},2016-05-31,3")
    securities.record_splits(*location, stated_csv=csv_path)
    mart_df = securities.stock_analysis(*location).filter("ticker = 'NEW'")
    assert collect_as_lines(mart_df, "b_date", "price") == [
        "2016-05-31 20.00",
        "2016-06-01 90.00",
    ]


def test_announced_splits_are_recorded_only_when_effective(location, store):
    announced_splits = [
        (1, "2015-01-06", 4),
        (1, "2016-06-15", 2),
        (1, "2016-06-15", 5),
    ]
    announced_splits += [
        (1, "2016-06-16", 2),
        (1, "2014-01-01", 0),
        (9, "2016-01-01", 2),
    ]
    quotes = [(100, "2015-01-05"), (40, "2016-06-01"), (50, "2016-06-01"), (9, None)]
    write_inputs(
        store.input_dir,
        stock=[(1, "AAA", *[None] * 4, [("2015-01-05", 2), ("2016-06-14", 0)])],
        st_shares=[
            (stock_id, day, None, factor) for stock_id, day, factor in announced_splits
        ],
        st_price=[(1, *quote) for quote in quotes],
    )
    assert collect_as_lines(securities.record_splits(*location)) == [
        "1 2015-01-05 4.0000 known 1 50.00 10.00",
        "1 2016-06-14 5.0000 recorded 3 50.00 10.00",
        "1 2016-06-15 2.0000 pending 3 50.00 10.00",
        "9 2015-12-31 2.0000 rejected 0 None None",
    ]
    assert read_quarantined_rows(store, "splits", "stock_id") == ["9 unknown stock"]
    stocks_after_first_run = collect_sorted_rows(store.read(tables.STOCKS))
    rerun_df = securities.record_splits(*location)
    assert collect_as_lines(rerun_df, "action") == [
        "known",
        "known",
        "pending",
        "rejected",
    ]
    assert collect_sorted_rows(store.read(tables.STOCKS)) == stocks_after_first_run


@pytest.mark.parametrize("name", ["load_trades", "load_dividends", "load_reports"])
def test_single_table_load_preserves_existing_stocks_and_does_not_reuse_orphaned_ids(
    location, store, name
):
    stock = (1, "AAA", 1000, "EUR", "A", 1, None)
    write_inputs(
        store.input_dir,
        stock=[stock],
        sheet_cells=make_tab_cells(1, 0, "Analysis", {2: ["AAA"], 3: ["NEW"]}),
        **{
            "load_trades": {"st_dividends": [(9000, "2016-01-04", 1, None, 0, 1)]},
            "load_dividends": {
                "st_report": [(9000, "2016-01-01", 2015, 1, 1, 1, 1, 1, 1)]
            },
            "load_reports": {
                "st_trades": [(1, 9000, 1, "2016-01-04", 1, 0, None, None, None)]
            },
        }[name],
    )
    getattr(workbooks, name)(*location)
    existing_stock, new_stock = collect_sorted_rows(store.read(tables.STOCKS))
    assert existing_stock == stock
    assert new_stock[0] > 9000 and new_stock[1] == "NEW"


def test_imported_workbooks_do_not_supersede_latest_workbook(location, store):
    cells = (
        make_landed_workbook(1, 2016)
        + make_landed_workbook(2, 2015)
        + make_tab_cells(1, 0, "Analysis", {2: ["AAA"]})
    )
    cells += make_tab_cells(1, 1, "JAN", {2: ["Salary", "7"]}) + make_tab_cells(
        1, 1, "Forecast", {8: ["Salary", "5"]}
    )
    exports = [
        export(1, "book-1-2013/Metrics.csv", 2013),
        export(2, "family budget/JAN.csv", 0),
    ]
    write_inputs(
        store.input_dir,
        sheet_cells=cells + make_landed_workbook(2, 2015),
        feed_docs=exports,
    )

    assert collect_as_lines(workbooks.order_workbooks(*location)) == [
        "1 1 None 2013 False 3",
        "1 2 2 2015 False 3",
        "1 3 1 2016 True 7",
    ]
    assert read_quarantined_rows(store, "exports", "file_name") == [
        "family budget/JAN.csv unlisted workbook"
    ]
    assert collect_as_lines(read_ordered_cells(store).filter("book_no = 0")) == [
        "1 0 Analysis 2 1 AAA"
    ]
    assert set(collect_as_lines(workbooks.reconcile_forecast(*location), "year")) == {
        "2016"
    }
    assert collect_as_lines(workbooks.load_cashflow_latest(*location)) == [
        "1 2016 True 1 7 0 0"
    ]


def test_explicit_order_accepts_any_file_name_and_persists_when_new_workbooks_arrive(
    location, store, stated
):
    write_inputs(
        store.input_dir,
        sheet_cells=make_landed_workbook(1, 2016) + make_landed_workbook(2, 2015),
        feed_docs=[export(1, "family budget/Metrics.csv", 2017)],
    )
    header = "household_id,workbook,old_book_no,place"
    with pytest.raises(DuplicateKeyError):
        workbooks.order_workbooks(
            *location, stated_csv=stated(header, "1,,1,5", "1,,2,5")
        )
    csv_path = stated(header, "1,,2,10", "1,family budget,,20")
    cells_df = workbooks.import_workbooks(*location, stated_csv=csv_path)
    expected_years = ["1 2015", "2 2017", "3 2016"]
    assert (
        collect_as_lines(cells_df.filter("col_no = 11"), "book_no", "cell_text")
        == expected_years
    )

    append_input_file(store.input_dir, "sheet_cells", make_landed_workbook(3, 2018))
    cells_df = read_ordered_cells(store)
    assert collect_as_lines(cells_df.filter("col_no = 11"), "book_no", "cell_text") == [
        *expected_years,
        "4 2018",
    ]


def test_loads_include_cells_and_workbooks_that_arrive_after_ordering(location, store):
    cells = (
        make_landed_workbook(1, 2016)
        + make_landed_workbook(2, 2015)
        + make_tab_cells(1, 1, "JAN", {2: ["Salary", "7"]})
    )
    write_inputs(store.input_dir, sheet_cells=cells)
    workbooks.order_workbooks(*location)
    assert store.read(tables.EXPORTED_CELLS).isEmpty()

    append_input_file(
        store.input_dir,
        "sheet_cells",
        make_tab_cells(1, 1, "FEB", {2: ["Salary", "100"]}),
    )
    assert collect_as_lines(workbooks.load_cashflow_latest(*location)) == [
        "1 2016 True 2 107 0 0"
    ]
    append_input_file(
        store.input_dir,
        "sheet_cells",
        make_landed_workbook(3, 2017)
        + make_tab_cells(1, 3, "JAN", {2: ["Salary", "9"]}),
    )
    for _ in range(2):
        result_df = workbooks.load_cashflow_latest(*location)
        assert collect_as_lines(result_df) == [
            "1 2016 False 2 107 0 0",
            "1 2017 True 1 9 0 0",
        ]


def test_new_base_currency_uses_separate_table_and_loads_incrementally(location, store):
    existing_rates = [
        ("2016-06-01", *rate)
        for rate in {"EUR": 32, "CZK": 1, "USD": 20, "GBP": 40}.items()
    ]
    existing_rates += [("2016-06-02", "EUR", 0), ("2016-06-02", "CZK", 1)]
    bodies = [
        f'{{"base": "{b}", "rates": {{"CZK": 27, "USD": 0.32}}}}'
        for b in ("CZK", "EUR")
    ]
    days = ["2016-06-02", "2016-06-03", "2016-06-15"]
    responses = [("fx_rates", day, body) for day in days for body in bodies]
    write_inputs(
        store.input_dir,
        exchange_rate=existing_rates,
        feed_docs=[
            make_feed_document(n, *response) for n, response in enumerate(responses)
        ],
    )
    settings = {"base_currency": "EUR", "currencies": ["CZK", "USD"]}
    for _ in range(2):
        assert collect_as_lines(feeds.change_base_currency(*location, **settings)) == [
            "2016-06-01 CZK 0.03 0.031250 restated",
            "2016-06-01 EUR 1.00 1.000000 restated",
            "2016-06-01 USD 0.63 0.625000 restated",
            "2016-06-03 CZK 0.04 0.037037 loaded",
            "2016-06-03 EUR 1.00 1.000000 loaded",
            "2016-06-03 USD 3.13 3.125000 loaded",
        ]
    assert read_quarantined_rows(store, "fx_rates_EUR", "fetch_id") == [
        "2 missing or other base currency"
    ]
    assert feeds.load_fx_rates(*location, date(2016, 6, 16), **settings).count() == 3
    assert store.read(tables.rates_in("EUR")).count() == 9
    assert not store.has_written(tables.RATES)


def test_failed_downloads_are_quarantined(location, store):
    # The response bodies are intentionally malformed.
    rates_json = '{"base": "CZK", "rates": {"EUR": 0.04, "USD": 0.05, "GBP": 0.03}}'
    suffixes = [',"date":"x"', ',"complete":true}', f",{rates_json}", "]", " 1"]
    pages = [None, "<html><h1>503</h1></html>", make_html_page()]
    responses = [("fx_rates", rates_json + suffix) for suffix in suffixes] + [
        ("daily_quotes", p) for p in pages
    ]
    documents = [
        make_feed_document(n, feed, "2016-06-01", body)
        for n, (feed, body) in enumerate(responses)
    ]
    write_inputs(store.input_dir, feed_docs=documents)

    assert feeds.load_fx_rates(*location).isEmpty()
    assert read_quarantined_rows(store, "fx_rates", "fetch_id") == [
        f"{n} not a JSON object" for n in range(5)
    ]
    assert feeds.load_daily_quotes(*location).isEmpty()
    assert read_quarantined_rows(store, "price_lists", "fetch_id") == [
        "5 no body",
        "6 no table",
    ]
