"""Load stock workbook data into the stock, trade, dividend and report tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthledger.concurrency import run_concurrently
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.keys import new_members, resolve_keys
from hearthledger.operators.rows import first_per_key, union_all
from hearthledger.sources.footers import max_id
from hearthledger.sources.quarantine import filter_valid_rows, replace_quarantine
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import (
    CELLS,
    DIVIDENDS,
    PRICES,
    REPORTS,
    STOCKS,
    TRADES,
    Table,
)
from hearthledger.workbooks import securities


@dataclass(frozen=True)
class StockWorkbooks:
    """The stock workbooks of a ``store``, read once and shared across the steps of a run."""

    store: Store

    @cached_property
    def cells(self) -> DataFrame:
        """The stock workbook cells, materialized so readers avoid scanning cash-flow workbooks."""
        return materialize(
            securities.get_stock_cells(self.store.read(CELLS)), "stock-cells"
        )

    @cached_property
    def watchlists(self) -> DataFrame:
        """Every household's watchlist."""
        return materialize(securities.extract_securities(self.cells), "watchlist")


def update_securities(stocks: DataFrame, tickers: DataFrame) -> DataFrame:
    """Overwrite currency and shares, even with null, for every stock that matches ``tickers``."""
    updates = tickers.selectExpr("ticker", "struct(report_currency, shares) AS listed")
    return lookup_join(stocks, updates, ["ticker"], "left").selectExpr(
        "* EXCEPT (report_currency, shares, listed)",
        "IF(listed IS NULL, report_currency, listed.report_currency) AS report_currency",
        "IF(listed IS NULL, shares, listed.shares) AS shares",
        "IF(listed IS NULL, 'kept', 'updated') AS action",
        "stock_id AS stored_id",
    )


def register_tickers(
    stocks: DataFrame, tickers: DataFrame, facts: Sequence[DataFrame] = ()
) -> DataFrame:
    """Build rows for the ``tickers`` missing from ``stocks``, with IDs not used in ``facts``."""
    return new_members(stocks, tickers, ["ticker"], "stock_id", facts).selectExpr(
        "stock_id", "ticker", "report_currency", "shares", "'inserted' AS action"
    )


def merge_stocks(store: Store, watchlists: DataFrame | None = None) -> DataFrame:
    """Return the stocks with all watchlists upserted, including ``stored_id`` and ``action``."""
    tickers = _get_listed_tickers(store, watchlists)
    return union_all(
        [
            update_securities(store.read(STOCKS), tickers),
            _build_new_stocks(store, tickers),
        ]
    )


def load_stocks(store: Store, watchlists: DataFrame | None = None) -> DataFrame:
    """Overwrite the stock table with the result of ``merge_stocks`` and return the merged rows."""
    merged = merge_stocks(store, watchlists)
    store.replace(STOCKS, merged)
    return merged.select(
        "stock_id", "stored_id", "ticker", "report_currency", "shares", "action"
    )


def add_new_stocks(store: Store) -> None:
    """Append new watchlist tickers to the stock table without updating existing rows."""
    store.append(STOCKS, _build_new_stocks(store, _get_listed_tickers(store)))


def refresh_trades(store: Store, cells: DataFrame) -> DataFrame:
    """Overwrite the trade table; return every sheet row with an ``accepted`` flag."""
    return _refresh_table(store, TRADES, "trades", securities.extract_trades(cells))


def refresh_dividends(store: Store, cells: DataFrame) -> DataFrame:
    """Overwrite the dividend table; return every sheet row with an ``accepted`` flag."""
    return _refresh_table(
        store, DIVIDENDS, "dividends", securities.extract_dividends(cells)
    )


def refresh_reports(store: Store, cells: DataFrame) -> DataFrame:
    """Overwrite the report table; return every sheet row with an ``accepted`` flag."""
    reports = securities.extract_reports(cells, store.read(STOCKS))
    return _refresh_table(store, REPORTS, "reports", reports)


def _get_listed_tickers(store: Store, watchlists: DataFrame | None = None) -> DataFrame:
    """Deduplicate watchlists by ticker, keeping the last row of the highest ``household_id``."""
    if watchlists is None:
        watchlists = securities.extract_securities(store.read(CELLS))
    tickers = first_per_key(watchlists, ["ticker"], "household_id DESC, row_no DESC")
    return materialize(tickers, "listed-tickers")


def _build_new_stocks(store: Store, tickers: DataFrame) -> DataFrame:
    max_used_id = max_id(store, (PRICES, TRADES, DIVIDENDS, REPORTS), "stock_id")
    stocks = store.read(STOCKS)
    facts = store.spark.sql(f"VALUES ({max_used_id}L) AS facts(stock_id)")
    return union_all([stocks.limit(0), register_tickers(stocks, tickers, [facts])])


def _refresh_table(
    store: Store, table: Table, dataset_name: str, df: DataFrame
) -> DataFrame:
    resolved = resolve_keys(df, store.read(STOCKS), ["ticker"], "stock_id")
    reason = expr("IF(stock_id IS NULL, 'unknown ticker', reason)")
    validated = materialize(resolved.withColumn("reason", reason), dataset_name)
    run_concurrently(
        store.spark,
        lambda: store.replace(table, filter_valid_rows(validated)),
        lambda: replace_quarantine(store, dataset_name, validated),
    )
    return validated.selectExpr(
        *df.drop("reason").columns, "reason IS NULL AS accepted"
    )
