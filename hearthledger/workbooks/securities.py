"""Extract watchlists, trades, dividends and company reports from stock workbooks.

Unparseable values become null. Rows that cannot be loaded as a result get a rejection ``reason``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from hearthledger.functions.dates import DateFormat, parse_date, parse_period
from hearthledger.functions.text import parse_fee, parse_number, parse_percent
from hearthledger.operators.grid import overwrite_cells, tab_rows, take_until_blank
from hearthledger.operators.joins import lookup_join
from hearthledger.sources.quarantine import rejection_reason
from hearthledger.workbooks import layout

_HOUSEHOLD_KEY = ["household_id"]
_PER_SHARE_TYPE = "decimal(8,2)"


def get_stock_cells(cells: DataFrame) -> DataFrame:
    """Return the stock workbook cells, the only cells that this module's extractors read."""
    return cells.filter(f"book_no = {layout.STOCK_BOOK}")


def extract_securities(cells: DataFrame) -> DataFrame:
    """Extract every household's watchlist, with each ticker's report currency and issued shares."""
    rows = take_until_blank(
        _get_tab_cells(cells, layout.WATCHLIST_TAB),
        _HOUSEHOLD_KEY,
        layout.WATCHLIST_COLUMNS,
        layout.WATCHLIST_FIRST_ROW,
    )
    return rows.withColumn("shares", parse_number("shares", "bigint"))


def extract_trades(cells: DataFrame) -> DataFrame:
    """Extract purchased lots. A lot with no sale date is open, regardless of other sale fields."""
    rows = take_until_blank(
        _get_tab_cells(cells, layout.TRADES_TAB),
        _HOUSEHOLD_KEY,
        layout.TRADE_COLUMNS,
        layout.TRADES_FIRST_ROW,
    )
    is_sold = expr("sell_date IS NOT NULL")
    parsed = rows.withColumns(
        {
            "sold": is_sold,
            "buy_date": parse_date("buy_date", DateFormat.ISO),
            "buy_price": parse_number("buy_price", _PER_SHARE_TYPE),
            "quantity": parse_number("quantity", "int"),
            "buy_charge": parse_fee("buy_charge"),
            "sell_date": parse_date("sell_date", DateFormat.ISO),
            "sell_price": when(is_sold, parse_number("sell_price", _PER_SHARE_TYPE)),
            "sell_charge": when(is_sold, parse_fee("sell_charge")),
        }
    )
    checks = _build_parse_checks(["buy_date", "buy_price", "quantity"])
    checks |= _build_parse_checks(["sell_date", "sell_price"], needed="sold")
    return parsed.withColumn("reason", rejection_reason(checks)).drop("sold")


def extract_dividends(cells: DataFrame) -> DataFrame:
    """Extract dividends per share. The net amount is used as entered, not derived from gross."""
    rows = tab_rows(
        _get_tab_cells(cells, layout.DIVIDENDS_TAB),
        _HOUSEHOLD_KEY,
        layout.DIVIDEND_COLUMNS,
        layout.DIVIDENDS_FIRST_ROW,
    )
    parsed = rows.withColumns(
        {
            "record_day": parse_date("record_day", DateFormat.ISO),
            "dividend_brutto": parse_number("dividend_brutto", _PER_SHARE_TYPE),
            "tax_rate": parse_percent("tax_rate"),
            "exchange_rate": parse_number("exchange_rate", _PER_SHARE_TYPE),
            "dividend_netto_czk": parse_number("dividend_netto_czk", _PER_SHARE_TYPE),
        }
    )
    checks = _build_parse_checks(
        ["record_day", "dividend_brutto", "dividend_netto_czk"]
    )
    return parsed.withColumn("reason", rejection_reason(checks))


def extract_reports(cells: DataFrame, stocks: DataFrame) -> DataFrame:
    """Extract company results from tabs whose name matches a ticker in ``stocks``."""
    stock_cells = get_stock_cells(cells).withColumnRenamed("sheet", "ticker")
    report_cells = lookup_join(
        stock_cells, stocks.select("ticker").distinct(), ["ticker"], "left_semi"
    )
    tab_key = [*_HOUSEHOLD_KEY, "ticker"]
    measures = ["income", "profit", "assets", "equity"]
    parsed = (
        tab_rows(report_cells, tab_key, layout.REPORT_COLUMNS, layout.REPORTS_FIRST_ROW)
        .withColumn("period", parse_period("period"))
        .withColumns({name: parse_number(name, "bigint") for name in measures})
        .withColumn(
            "reason", rejection_reason(_build_parse_checks(["period", *measures]))
        )
    )
    return parsed.selectExpr(*tab_key, "row_no", "period.*", *measures, "reason")


def refresh_watchlist(watchlist: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add a ``price`` to each watchlist row. Tickers with no quote get null, not the old price."""
    with_prices = lookup_join(watchlist, quotes, ["ticker"], "left")
    return with_prices.select("household_id", "row_no", "ticker", "price")


def update_watchlist_tabs(cells: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return the cells of the watchlist tabs, updated with the refreshed prices."""
    updates = refreshed.selectExpr(
        "household_id",
        f"{layout.STOCK_BOOK} AS book_no",
        f"'{layout.WATCHLIST_TAB}' AS sheet",
        "row_no",
        f"{layout.LIVE_PRICE_COLUMN} AS col_no",
        "string(price) AS cell_text",
    )
    return overwrite_cells(
        _get_tab_cells(cells, layout.WATCHLIST_TAB), updates, layout.TAB
    )


def _get_tab_cells(cells: DataFrame, tab_name: str) -> DataFrame:
    return cells.filter(f"book_no = {layout.STOCK_BOOK} AND sheet = '{tab_name}'")


def _build_parse_checks(columns: Sequence[str], needed: str = "true") -> dict[str, str]:
    return {f"unreadable {name}": f"{needed} AND {name} IS NULL" for name in columns}
