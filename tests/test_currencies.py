"""A store has a single base currency, and changing it preserves all ratios."""

from datetime import date

import pytest

from hearthledger import cli
from hearthledger.feeds import jobs as feeds
from hearthledger.plans.marts import build_marts, rebase_store
from hearthledger.securities import jobs as securities
from hearthledger.sources import tables
from hearthledger.sources.currencies import resolve_currencies
from hearthledger.sources.store import Store
from hearthledger.streaming.jobs import stream_fx_rates
from tests.support import (
    make_feed_document,
    collect_as_lines,
    collect_sorted_rows,
    fail_before_commit,
    write_inputs,
)

EURO_RATES = '{"base": "EUR", "rates": {"CZK": 20, "USD": 1.25, "GBP": 0.8, "CHF": 1}}'
RATIO_COLUMNS = ["b_date", "pe", "pb", "ps", "dy", "change_percent_pa"]


@pytest.fixture
def location(spark, input_dir, store_dir):
    czk_rates = {"CZK": 1, "EUR": 25, "USD": 20}
    write_inputs(
        input_dir,
        stock=[(1, "AAA", 1000, "USD", "A", 1, [("2016-05-31", 2)])],
        st_price=[(1, 1000, "2016-05-31"), (1, 600, "2016-06-01"), (1, 5, None)],
        st_report=[(1, "2016-01-01", 2015, 1, 1, 30_000, 10_000, 5000, 1000)],
        st_dividends=[(1, "2016-04-01", 1, None, 0, 30)],
        exchange_rate=[
            (d, *rate)
            for d in ("2016-05-31", "2016-06-01")
            for rate in czk_rates.items()
        ],
        feed_docs=[
            make_feed_document(day, "fx_rates", f"2016-06-{day}", EURO_RATES)
            for day in (14, 15)
        ],
    )
    return spark, input_dir, store_dir


def test_rebase_is_idempotent_and_preserves_ratios(location):
    czk_ratios = collect_sorted_rows(
        securities.stock_analysis(*location), *RATIO_COLUMNS
    )
    signals = collect_sorted_rows(securities.stock_signals(*location))
    for _ in range(2):
        rebased_df = rebase_store(*location)
        assert collect_as_lines(rebased_df.drop(*RATIO_COLUMNS)) == [
            "1 EUR None None None None None None None",
            "1 EUR 0.040000 0.800000 20.000000 24000 8000 800 4000",
            "1 EUR 0.040000 0.800000 24.000000 24000 8000 800 4000",
        ]
    store = Store(*location)
    assert collect_sorted_rows(rebased_df, *RATIO_COLUMNS) == czk_ratios
    assert collect_sorted_rows(store.read(tables.STOCK_SIGNALS)) == signals != []
    assert not any(
        map(store.has_written, (tables.PRICES, tables.DIVIDENDS, tables.RATES))
    )
    max_price_df = cli.sql(
        *location[:2], "SELECT max(price) FROM dm_stock_analysis", store.path
    )
    assert collect_as_lines(max_price_df) == ["24.000000"]

    round_trip_df = rebase_store(
        *location, base_currency="CZK", currencies=["EUR", "USD"]
    )
    assert collect_sorted_rows(round_trip_df, *RATIO_COLUMNS) == czk_ratios
    rates_df = store.read(tables.RATES).filter("b_date = '2016-06-14'")
    assert collect_as_lines(rates_df, "currency", "price") == [
        "CZK 1.00",
        "EUR 20.00",
        "USD 16.00",
    ]


def test_subsequent_jobs_use_store_base_currency(location):
    feeds.change_base_currency(*location)
    assert collect_as_lines(securities.adjust_splits(*location), "exchange_rate") == [
        "None",
        "0.80",
        "0.80",
    ]
    assert collect_as_lines(securities.stock_screener(*location), "pe", "dy") == [
        "30.00 0.0500"
    ]
    point_in_time_df = securities.point_in_time_analysis(*location)
    assert collect_as_lines(point_in_time_df, "equity_czk", "pe") == [
        "8000 25.00",
        "8000 30.00",
    ]

    tomorrow = date(2016, 6, 16)
    missing_days_df = feeds.missing_days(*location, tomorrow).filter(
        "feed = 'fx_rates'"
    )
    assert collect_as_lines(missing_days_df, "day") == ["2016-06-15"]
    for job in feeds.load_fx_rates, stream_fx_rates:
        czk_rate_df = job(*location, tomorrow).filter(
            "currency = 'CZK' AND b_date = '2016-06-15'"
        )
        assert collect_as_lines(czk_rate_df, "price") == ["0.05"]


def test_interrupted_rebase_leaves_each_table_in_a_single_base_currency(location):
    securities.stock_analysis(*location)
    max_price_query = "SELECT max(price) FROM dm_stock_analysis"
    for table, expected_base in (tables.CURRENCY_SETTINGS, "CZK"), (
        tables.STOCK_ANALYSIS,
        "EUR",
    ):
        with fail_before_commit(table), pytest.raises(InterruptedError):
            rebase_store(*location)
        assert resolve_currencies(Store(*location)).base == expected_base
        assert collect_as_lines(
            cli.sql(*location[:2], max_price_query, location[2])
        ) == ["600.00"]
    assert collect_as_lines(securities.stock_analysis(*location), "max(price)") == [
        "24.000000"
    ]
