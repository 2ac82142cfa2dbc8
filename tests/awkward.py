"""Generate a small synthetic input dataset with a high density of edge cases.

Values are sampled from short lists of boundary cases, so ties, duplicates, gaps, nulls, zeros and
orphaned foreign keys are common. Text values are intentionally malformed.
"""

import csv
import io
import json
from datetime import date, timedelta
from random import Random

from hearthledger.workbooks.layout import MONTH_TABS
from tests.support import make_html_page, make_tab_cells, write_inputs

_HOUSEHOLDS = range(1, 7)
_NAMES = ["Salary", "salary", "Rent", "Rent ", "Café", "Gifts", " "]
_CATEGORIES = ["Job", "Passive", "Rest", "Needs", "Savings", "Wants", "wants", "", None]
_NOTES = [None, "", "Shop", " SHOP\n", "Šnek  bar", "it's", "\t"]
_AMOUNTS = [
    "1,234.99",
    "1 234",
    "(50)",
    "-12 Kč",
    "+7",
    " 300",
    "",
    None,
    "9" * 25,
    "300",
    "500",
]
_NUMBERS = ["10", "2.5", "-2.5", " 1,000.505 ", "0", "7", "3"]
_NUMBERS += ["12 m", "", None, "1e3", "999999.995"]
_FEES = ["15%", "27.5%", "free", "", "1,040.256", "-3", "99999999"]
_DAYS = [
    "2015-1-5",
    "2015-07-01",
    "2016-05-11",
    "2014-12-31",
    "2015-02-30",
    "5.1.2015",
    " ",
    None,
]
_PERIODS = [
    "2014",
    "2015H1",
    "2015H2",
    "2015Q4",
    "2016Q1",
    "2015Q5",
    "1899",
    "2015 ",
    "",
    "x",
]
_TICKERS = ["AAA", "BBB", "CCC", "aaa", "NEW", "NEWER"]
_PAGE_PRICES = [
    "1 234,50 Kč",
    "<b>12,345</b>",
    "7&nbsp;000",
    "-",
    "",
    "0,00",
    "-5,5",
    "99,9",
]


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate rows for every input table, deterministically for a given ``seed``."""
    random = Random(seed)
    return {
        **_generate_ledger_tables(random),
        **_generate_market_tables(random),
        "macro_series": _generate_macro_series(random),
        "sheet_cells": _generate_cells(random),
        "feed_docs": _generate_documents(random) + _build_extra_documents(),
        **_generate_shares_and_publications(random),
    }


def write_edge_case_inputs(input_dir: str, seed: int) -> str:
    """Write the tables from ``generate_edge_case_rows`` to ``input_dir``."""
    return write_inputs(input_dir, **generate_edge_case_rows(seed))


def _generate_ledger_tables(random: Random) -> dict[str, list]:
    pick = random.choice
    accounts = [
        (account, pick(_HOUSEHOLDS), pick(_NAMES), pick([0, 1, 2, 3, 4, 4, 5, 6, 6, 7]))
        for account in range(1, 25)
    ]
    entries = {}
    for _ in range(2500):
        household = pick([1, 1, 1, 2, 3, 4, 9])
        year = pick([2015, 2016])
        month = pick(range(1, 13))
        entry_id = (
            f"{year}_{month}_{pick('RC')}_{random.randint(2, 40)}{pick(['', '', '_F'])}"
        )
        day = pick(
            [date(year, month, 1)] * 12
            + [date(year, month, 15), date(2012, 2, 29), None]
        )
        account = pick([1, 1, 1, 2, random.randint(1, 30)])
        amount = pick([-100, -100, -100, -101, 0, 250, 1000, -99999])
        if household != 3 or month % 4 == 0:
            entries[household, entry_id] = (
                amount,
                account,
                pick(_NOTES),
                day,
                pick([1, 1, 1, 2, 3]),
            )
    balance_dates = ["2015-01-01", "2016-01-01", "2016-01-01", "2015-06-15", None]
    return {
        "tr_account": accounts,
        "tr_transaction": [(*key, *values) for key, values in entries.items()],
        "tr_balance": [
            (pick([1, 2, 3, 5]), pick(balance_dates), pick([0, -5, 10**6]))
            for _ in range(12)
        ]
        + [(4, "2030-01-01", 7)],
    }


def _generate_market_tables(random: Random) -> dict[str, list]:
    pick = random.choice
    invalid_splits = [
        None,
        (None, 2),
        ("2015-03-02", None),
        ("2015-03-02", 0),
        ("2015-03-02", -2),
    ]
    stocks = [
        (1, "AAA", 1000, "EUR", "A & A", 1, [("2015-07-01", 5), ("2015-07-01", "1.5")]),
        (
            2,
            "AAA",
            777,
            "CZK",
            "A & A",
            1,
            [("2016-01-04", "0.3333"), ("2014-12-31", 3)],
        ),
        (3, "BBB", 0, "CZK", "", 1, invalid_splits),
        (4, "CCC", 10**15, "USD", "C", 1, []),
        (5, "aaa", None, "eur", "C", 2, None),
        (6, "DDD", 5000, "CZK", None, None, [("2015-01-05", 1000)]),
        (7, "FLAT", 5000, "CZK", "FLAT", 1, None),
        (8, "UNQUOTED", 1, None, None, 2, None),
    ]
    trading_days = [date(2013, 12, 2) + timedelta(n) for n in range(900) if n % 7 < 3]
    prices = [(stock, "55.55", None) for stock in (1, 1, 9)]
    for day in trading_days:
        market_factor = random.uniform(0.8, 1.25)
        prices.append((7, "8.00", day))
        for stock in (1, 1, 2, 3, 4, 5, 6, 9):
            typical_price = f"{40 * market_factor * random.uniform(0.9, 1.1):.2f}"
            if random.random() < 0.9:
                price = pick([typical_price] * 40 + ["0.00", "-1.00", "56.00", "40.00"])
                prices.append((stock, price, day))
    prices += [(6, "0.01", "2014-10-31"), (5, "99999999.99", "2015-10-31")]

    boundary_dates = [
        *trading_days[::40],
        "2014-12-31",
        "2015-01-01",
        "2015-01-31",
        "2016-06-15",
        "2016-06-16",
    ]
    trades = [
        (pick([1, 1, 2, 3, 7]), pick([1, 1, 2, 3, 6, 7, 8, 9]), pick([1, 3, 10, 0, -4]))
        + (
            pick([*boundary_dates, "2001-01-01"]),
            pick(["0", "10.01", "45.55"]),
            pick(["0", "1.25"]),
        )
        + (
            pick([None, pick(boundary_dates)]),
            pick([None, "50.00", "0.01"]),
            pick([None, "2.00"]),
        )
        for _ in range(150)
    ]
    net_amounts = ["0.25", "1.50", "2.25", "0", "-1"]
    dividends = [
        (
            pick([1, 2, 4, 6, 7, 9]),
            pick(boundary_dates),
            "1",
            None,
            "0.15",
            pick(net_amounts),
        )
        for _ in range(90)
    ]
    report_values = [0, 1, -2001, 10**16] + [2001, 4002, 5000, 12_345] * 4
    reports = []
    for _ in range(160):
        year = pick([2013, 2014, 2015])
        periods = pick([1, 2, 4, 4, 4, 4, 3, 0])
        period_number = pick([1, 1, periods, periods, random.randint(0, 5)])
        report_date = pick([date(year + 1, 1, 1), date(year, 7, 1), date(year, 10, 1)])
        stock = pick([1, 2, 3, 4, 5, 6, 7, 9])
        reports.append(
            (
                stock,
                report_date,
                year,
                periods,
                period_number,
                *random.choices(report_values, k=4),
            )
        )
    rates_by_currency = {"CZK": ["1"], "EUR": ["27.05", "0.5"], "USD": ["0", "999"]}
    rates = [
        (day, currency, pick(choices))
        for day in trading_days
        for currency, choices in rates_by_currency.items()
        if random.random() < 0.95
    ]
    return {
        "stock": stocks,
        "st_price": prices,
        "st_trades": trades + trades[:10],
        "st_dividends": dividends,
        "st_report": reports + reports[:10],
        "exchange_rate": rates,
    }


def _generate_shares_and_publications(random: Random) -> dict[str, list]:
    pick = random.choice
    days = [
        "2013-01-01",
        "2014-03-03",
        "2015-03-03",
        "2015-07-02",
        "2016-06-15",
        "2016-06-16",
    ]
    share_counts = [
        (pick([1, 2, 3, 4, 5, 8, 9]), pick(days), pick([None, 0, 900, 1200]))
        + (pick([None, None, 0, 2, "0.5"]),)
        for _ in range(50)
    ]
    publications = [
        (
            pick([1, 2, 6, 7]),
            report_date,
            pick([1, 2, 4]),
            pick([None, report_date + timedelta(delay)]),
        )
        for report_date in [
            date(year, month, 1) for year in (2014, 2015) for month in (1, 7, 10)
        ]
        for delay in (-5, 0, 30, 30, 60, 100, 400) * 2
    ]
    return {"st_shares": share_counts, "st_publication": publications}


def _build_extra_documents() -> list:
    """Build EUR-based FX rate documents and tab exports with valid or borderline invalid names."""
    rates = {"CZK": 27.1, "USD": 0.32, "GBP": 2e6, "CHF": 1.6e-6}
    rate_variants = [rates | {"CHF": None}, rates, rates | {"USD": 2}]
    books = ["1-2016", "8-2001", "01-2013", "1-13", f"{2**63}-2013"]
    files = [
        ("fx_rates", "rates", json.dumps({"base": "EUR", "rates": variant}))
        for variant in rate_variants
    ]
    files += [("tab_csv", f"book-{book}/FEB.csv", "a,,b") for book in books]
    files += [("tab_csv", "book-8-2001/FEB.csv", None)]
    return [
        (fetch_id, feed, None, name, "2016-06-01", "2016-06-01 12:00", body)
        for fetch_id, (feed, name, body) in enumerate(files, 1000)
    ]


def _generate_macro_series(random: Random) -> list:
    pick = random.choice
    rows = [(5, "2015-01-01", "1", "cpi"), (4, "2015-03-31", "5", "gdp")]
    for market in (1, 2, 3):
        for n in random.sample(range(850), 600 // market):
            index_level = pick(
                ["1005.00", "990.55", "1200", "1005.00", "0", "-7", None]
            )
            rows.append((market, date(2014, 1, 1) + timedelta(n), index_level, "px"))
        for n in random.sample(range(850), 12 if market < 3 else 0):
            gdp = pick(["1000000", "1100000.55", "0", "-900000", None])
            rows.append((market, date(2014, 1, 1) + timedelta(n), gdp, "gdp"))
    return rows


def _generate_cells(random: Random) -> list:
    def generate_grid(
        rows: range, columns: dict[int, list], fill_rate: float = 0.96
    ) -> dict:
        return {
            row: {column: random.choice(texts) for column, texts in columns.items()}
            for row in rows
            if random.random() < fill_rate
        }

    cells = []
    for household in _HOUSEHOLDS:
        for book in (1, 2, 3):
            labels = ["Balance BOY", "balance boy"] + [None] * 25
            metrics = generate_grid(
                range(1, 38), {1: _NAMES, 2: _CATEGORIES, 10: labels, 11: _AMOUNTS}, 0.3
            )
            year = random.choice(
                ["2015", "2016", "2,016", "2016 (draft)", "2017", "16"]
            )
            tabs = {"Metrics": metrics | {3: {11: year}}}
            for name in ("Forecast", "Report"):
                month_columns = dict.fromkeys(range(2, 15), _AMOUNTS)
                tabs[name] = generate_grid(
                    range(7, 42), {1: [*_NAMES, ""], **month_columns}, 0.2
                )
            for name in random.sample([*MONTH_TABS, "jan"], 4):
                entry_columns = [[*_NAMES * 3, ""], _AMOUNTS, _NOTES]
                tabs[name] = generate_grid(
                    range(1, 9),
                    dict(enumerate([*entry_columns, ["x"], *entry_columns], 1)),
                )
            for name, rows in tabs.items():
                cells += make_tab_cells(household, book, name, rows) * random.choice(
                    [0, 1, 1, 1, 1, 1, 2]
                )

        sale_columns = {15: [*_DAYS, "", ""], 16: _NUMBERS, 17: _FEES}
        tickers = [*_TICKERS, "NONE"]
        tabs = {
            "Analysis": generate_grid(
                range(1, 6), {1: _TICKERS, 12: ["1"], 14: ["EUR", ""], 15: _NUMBERS}
            ),
            "Trades": generate_grid(
                range(1, 70),
                {1: tickers, 2: _DAYS, 3: _NUMBERS, 4: _NUMBERS} | sale_columns,
            ),
            "Dividends": generate_grid(
                range(1, 20), dict(enumerate([tickers, _DAYS, _NUMBERS, _FEES], 1))
            ),
        }
        for row in tabs["Dividends"].values():
            row |= {5: random.choice(_NUMBERS), 6: random.choice(_NUMBERS)}
        for name in random.sample(tickers, 3):
            tabs[name] = generate_grid(
                range(1, 25), dict(enumerate([_PERIODS, *[_NUMBERS] * 4], 1))
            )
        for name, rows in tabs.items():
            cells += make_tab_cells(household, 0, name, rows) * random.choice([1, 1, 2])
    return cells


def _generate_documents(random: Random) -> list:
    pick = random.choice

    def generate_csv(*columns: list) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=pick(["\n", "\r\n"]))
        for _ in range(25):
            writer.writerow(
                [pick(texts) for texts in columns][: pick([0, 1, 9, 9, 9, 9, 9])]
            )
        return buffer.getvalue()

    def generate_rates_json() -> str:
        values = [0.32, 0.037, 0.04, 1.6, 250, 0.041692] * 8 + [0, None, "0.04", 1e-6]
        rates = {currency: pick(values) for currency in ("EUR", "USD", "GBP", "JPY")}
        text = json.dumps({"base": pick(["CZK"] * 5 + ["czk"]), "rates": rates})
        return pick(
            [text] * 6 + [text[:-1], f"{text} x", f"{text}}}", f"[{text}]", "null"]
        )

    codes = [f"BAA{ticker}" for ticker in _TICKERS] + [" BAAAAA", "<i>BAA</i>BBB"]
    links = [
        "<a>A &amp; A</a>",
        "<A HREF=x>A &amp;</A>-<a> A</a>",
        "<a>C</a>",
        "C",
        "<a></a>",
    ]
    index_days = [
        "1.6.2016",
        "01.06.2016",
        "2.6.2016",
        "3.1.2014",
        "31.4.2016",
        "1.1.2007",
        "Day",
    ]
    body_generators = {
        "daily_quotes": lambda: make_html_page(
            *(
                ["x", pick(codes), "", pick(_PAGE_PRICES)][: pick([3, 4, 4, 4])]
                for _ in range(6)
            )
        ),
        "live_quotes": lambda: make_html_page(
            *(
                [pick(links), "", pick(_PAGE_PRICES)][: pick([2, 3, 3, 3])]
                for _ in range(6)
            )
        ),
        "fx_rates": generate_rates_json,
        "index_csv": lambda: generate_csv(index_days, _NUMBERS, ["x"]),
        "gdp_csv": lambda: generate_csv(
            ["", "", "", "2016", "2017", "2006", "Total", "20166"],
            ["Q1", "Q2*", "est.\nQ3 or Q4", "Q4", "q1", "year"],
            [*_NUMBERS, ".."],
        ),
        "tab_csv": lambda: pick(["", "\ufeff"])
        + generate_csv(_NAMES, [*_NOTES, 'a "b", c'], _AMOUNTS),
    }
    days = [
        "2007-01-01",
        "2016-05-16",
        "2016-05-18",
        "2016-05-19",
        "2016-06-14",
        "2016-06-15",
    ]
    file_names = ["book-1-2013/JAN.csv", "a/7_0/Report.csv.csv", "plain.csv", "book/"]
    timestamps = [
        "2016-06-15 09:59:59",
        "2016-06-15 10:00",
        "2016-06-15 10:30",
        "2016-06-14 23:10",
    ]
    return [
        (
            fetch_id,
            feed,
            pick([1, 2, 6, None]),
            pick(file_names),
            pick(days),
            pick(timestamps),
        )
        + (pick([body_generators[feed]()] * 12 + [None, ""]),)
        for fetch_id, feed in enumerate(list(body_generators) * 25)
    ]
