"""Entry points that read, validate and load household workbooks."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthledger.cashflow.codes import IS_FORECAST, IS_REALITY
from hearthledger.concurrency import run_concurrently
from hearthledger.feeds import quotes
from hearthledger.feeds.documents import TAB_CSV
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate
from hearthledger.securities import master_data
from hearthledger.settings import DEFAULT_AS_OF, SHARE_CODE_PREFIX
from hearthledger.sources import tables
from hearthledger.sources.files import landed_documents, read_stated_list
from hearthledger.sources.quarantine import replace_quarantine
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import (
    ACCOUNTS,
    CELLS,
    DOCUMENTS,
    LEDGER,
    LOADED_TABS,
    STOCKS,
)
from hearthledger.workbooks import (
    budget,
    cashflow_load,
    entries,
    ordering,
    securities,
    securities_load,
)
from hearthledger.workbooks import cells as tab_exports
from hearthledger.workbooks.books import (
    list_current_workbooks,
    list_dated_workbooks,
    get_latest_per_household,
    list_workbooks,
)
from hearthledger.workbooks.layout import BOOK
from hearthledger.workbooks.manifest import WorkbookLoader
from hearthledger.workbooks.securities_load import StockWorkbooks


class NoLiveQuotesError(RuntimeError):
    """Raised when no live page quotes a known company, meaning the source is down or changed."""


def read_cells(
    spark: SparkSession, input_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Parse CSV exports of workbook tabs into cells with row and column numbers.

    Reads ``<csv_dir>/<workbook>/<tab>.csv`` if ``csv_dir`` is set, otherwise the landed documents.
    """
    return tab_exports.read_cells(landed_documents(spark, input_dir, TAB_CSV, csv_dir))


def order_workbooks(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    stated_csv: str | None = None,
) -> DataFrame:
    """Number landed and exported workbooks sequentially so that loads can identify the latest.

    ``stated_csv`` has the columns ``household_id,workbook,old_book_no,place``. Each row identifies
    an exported workbook by name or a landed one by number. Without it, workbooks are ordered by
    year, and exports must be named ``book-<household>-<year>``. Exports without a position are
    quarantined.

    Reads ``<csv_dir>/<workbook>/<tab>.csv`` if ``csv_dir`` is set, otherwise the landed documents.
    """
    store = Store(spark, input_dir, store_dir)
    explicit_order = (
        read_stated_list(spark, stated_csv, ordering.EXPLICIT_ORDER_SCHEMA)
        if stated_csv
        else None
    )
    exports = landed_documents(spark, input_dir, TAB_CSV, csv_dir)
    books = ordering.order_workbooks(store, exports, explicit_order)
    return ordering.describe_order(books, ordering.read_ordered_cells(store))


def import_workbooks(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    csv_dir: str | None = None,
    stated_csv: str | None = None,
) -> DataFrame:
    """Run ``order_workbooks`` and return all cells as a complete new ``sheet_cells`` table."""
    store = Store(spark, input_dir, store_dir)
    order_workbooks(spark, input_dir, store.path, csv_dir, stated_csv)
    return ordering.read_ordered_cells(store)


def misread_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the amount cells that load without error but are parsed to the wrong value."""
    return entries.find_misparsed_amounts(Store(spark, input_dir).read(CELLS))


def extract_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the accounts and categories declared in each dated cash-flow workbook."""
    cells = Store(spark, input_dir).read(CELLS)
    return entries.extract_accounts(cells, list_dated_workbooks(cells))


def extract_opening_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the opening cash balance for each workbook's year."""
    cells = Store(spark, input_dir).read(CELLS)
    return entries.extract_opening_balance(cells, list_dated_workbooks(cells))


def extract_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract revenues and costs from the month tabs as signed ledger entries."""
    return entries.extract_transactions(*_read_cells_and_workbooks(spark, input_dir))


def extract_budget(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract planned and actual amounts for each budget line and month."""
    return budget.extract_budget(*_read_cells_and_workbooks(spark, input_dir))


def extract_securities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each household's watchlist, with report currencies and share counts."""
    return securities.extract_securities(Store(spark, input_dir).read(CELLS))


def remaining_forecast(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the remaining amount of each budget as forecast ledger entries."""
    budget_lines = budget.extract_named_budget(
        *_read_cells_and_workbooks(spark, input_dir)
    )
    return budget.build_remaining_forecast(budget_lines, as_of)


def combine_ledger(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all actual and forecast ledger entries extracted from the workbooks."""
    return cashflow_load.combine_ledger(
        *_read_cells_and_workbooks(spark, input_dir), as_of
    )


def budget_variance(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the year-to-date variance and full-year projection for each budget line."""
    budget_lines = budget.extract_named_budget(
        *_read_cells_and_workbooks(spark, input_dir)
    )
    return budget.compute_budget_variance(budget_lines, as_of)


def report_tab_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect broken spreadsheet formulas by reconciling summary figures with their entries."""
    return budget.find_report_tab_mismatches(
        *_read_cells_and_workbooks(spark, input_dir)
    )


def ledger_reload_diff(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Preview how loading the workbooks would change the actual ledger entries (dry run)."""
    store = Store(spark, input_dir, store_dir)
    cells = ordering.read_ordered_cells(store)
    new_entries = entries.extract_transactions(cells, list_current_workbooks(cells))
    new_entries = materialize(new_entries, "entries")
    return cashflow_load.compute_ledger_diff(
        store.read(LEDGER), store.read(ACCOUNTS), new_entries
    )


def reconcile_forecast(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reconcile each household's current plan with actuals and write the updated plan tab.

    Returns every budget cell with its planned amount before and after reconciliation.
    """
    store = Store(spark, input_dir, store_dir)
    cells = ordering.read_ordered_cells(store)
    current_budget = budget.extract_budget(
        cells, get_latest_per_household(list_workbooks(cells))
    )
    reconciled = materialize(
        budget.reconcile_forecast(current_budget, as_of), "reconciled"
    )
    store.replace(tables.FORECAST_TABS, budget.update_plan_tabs(cells, reconciled))
    return reconciled.drop("book_no", "side", "account")


def register_accounts(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign IDs to new accounts in the workbooks and return the account table."""
    store = Store(spark, input_dir, store_dir)
    cells = ordering.read_ordered_cells(store)
    write_quarantine = partial(replace_quarantine, store)
    return cashflow_load.load_accounts(
        store, cells, list_dated_workbooks(cells), write_quarantine
    )


def upsert_balance(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the workbooks' opening balances and return the balance table."""
    store = Store(spark, input_dir, store_dir)
    cells = ordering.read_ordered_cells(store)
    return cashflow_load.load_balances(store, cells, list_dated_workbooks(cells))


def load_cashflow(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    latest_only: bool = False,
) -> DataFrame:
    """Load the cash-flow workbooks into accounts, ledger and balances, and return the ledger.

    A workbook is the source of truth for its year, so its actual and forecast entries overwrite
    all of the household's stored entries for that year. ``latest_only`` limits the load to each
    household's latest workbook. Workbooks unchanged since the last load are not parsed again.
    """
    store = Store(spark, input_dir, store_dir)
    cashflow_load.load_workbooks(_create_workbook_loader(store, as_of, latest_only))
    account_names = store.read(ACCOUNTS).selectExpr(
        "account_id", "account_name AS account"
    )
    return (
        store.read(LEDGER)
        .join(account_names, "account_id", "left")
        .select(
            "household_id",
            "entry_id",
            "t_date",
            "account",
            "amount",
            "note",
            "version_code",
        )
    )


def load_cashflow_latest(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load each household's latest workbook, the only one that changes daily.

    Returns control totals per household and year. ``reloaded`` flags the years loaded from these
    workbooks, either in this run or when the workbook last changed.
    """
    store = Store(spark, input_dir, store_dir)
    loader = _create_workbook_loader(store, as_of, latest_only=True)
    cashflow_load.load_workbooks(loader)
    loaded_tabs = (
        store.read(LOADED_TABS)
        .filter("accepted > 0")
        .join(loader.books, BOOK, "left_semi")
    )
    measures = {
        "reality_rows": f"count_if({IS_REALITY})",
        "reality_total": f"sum(IF({IS_REALITY}, amount, 0))",
        "forecast_rows": f"count_if({IS_FORECAST})",
        "forecast_total": f"sum(IF({IS_FORECAST}, amount, 0))",
    }
    dated_entries = store.read(LEDGER).filter("t_date IS NOT NULL")
    reloaded_years = loaded_tabs.selectExpr(
        "household_id", "year", "true AS reloaded"
    ).distinct()
    return (
        aggregate(dated_entries, ["household_id", "year(t_date) AS year"], **measures)
        .join(reloaded_years, ["household_id", "year"], "left")
        .selectExpr(
            "household_id", "year", "reloaded IS NOT NULL AS reloaded", *measures
        )
    )


def load_changed_workbooks(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the workbooks like ``load_cashflow`` and return a change summary for each."""
    store = Store(spark, input_dir, store_dir)
    return cashflow_load.sync_workbooks(store, store.read(CELLS), as_of)


def refresh_watchlist(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    books: StockWorkbooks | None = None,
) -> DataFrame:
    """Update each watchlist ticker with its latest live price and return the watchlists.

    Raises ``NoLiveQuotesError`` if the pages yield no quotes, to avoid clearing every price.
    """
    store = Store(spark, input_dir, store_dir)
    books = books or StockWorkbooks(store)
    live_prices = quotes.current_prices(store.read(DOCUMENTS), store.read(STOCKS))
    prices, watchlist = run_concurrently(
        spark,
        lambda: materialize(live_prices, "live-prices"),
        lambda: books.watchlists,
    )
    if prices.isEmpty():
        raise NoLiveQuotesError("none of the latest live pages quotes a known company")
    refreshed = securities.refresh_watchlist(watchlist, prices)
    store.replace(
        tables.ANALYSIS_TABS, securities.update_watchlist_tabs(books.cells, refreshed)
    )
    return refreshed


def load_securities(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    books: StockWorkbooks | None = None,
) -> DataFrame:
    """Load the stock workbooks into stocks, trades, dividends and reports; return the stocks."""
    store = Store(spark, input_dir, store_dir)
    books = books or StockWorkbooks(store)
    stocks = securities_load.load_stocks(store, books.watchlists)
    run_concurrently(
        spark,
        lambda: securities_load.refresh_trades(store, books.cells),
        lambda: securities_load.refresh_dividends(store, books.cells),
        lambda: securities_load.refresh_reports(store, books.cells),
    )
    return stocks


def load_trades(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new tickers, then load trades; return each row with its validation status."""
    store = Store(spark, input_dir, store_dir)
    securities_load.add_new_stocks(store)
    return securities_load.refresh_trades(store, store.read(CELLS))


def load_dividends(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new tickers, then load dividends; return each row with its validation status."""
    store = Store(spark, input_dir, store_dir)
    securities_load.add_new_stocks(store)
    return securities_load.refresh_dividends(store, store.read(CELLS))


def load_reports(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new tickers, then load reports; return each row with its validation status."""
    store = Store(spark, input_dir, store_dir)
    securities_load.add_new_stocks(store)
    return securities_load.refresh_reports(store, store.read(CELLS))


def record_listings(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    stated_csv: str | None = None,
    share_prefix: str = SHARE_CODE_PREFIX,
) -> DataFrame:
    """Upsert the watchlists into the stock table and fill missing company names and home markets.

    The live price lookup requires a company name. Names and markets come from ``stated_csv``
    (columns ``ticker,company,market_id``), falling back to the latest price list that contains the
    ticker. Returns every stock with a ``changed`` flag and its current ``live_price``.
    """
    store = Store(spark, input_dir, store_dir)
    documents = store.read(DOCUMENTS)
    enriched_stocks = master_data.fill_missing_listings(
        securities_load.merge_stocks(store),
        quotes.latest_listings(documents, share_prefix),
        read_stated_list(spark, stated_csv, master_data.STATED_LISTINGS_SCHEMA),
    )
    enriched_stocks = materialize(enriched_stocks, "completed-stocks")
    live_prices = quotes.current_prices(
        documents, store.replace(STOCKS, enriched_stocks)
    )
    return lookup_join(enriched_stocks, live_prices, ["ticker"], "left").selectExpr(
        "stored_id", "ticker", "company", "market_id", "changed", "price AS live_price"
    )


def _create_workbook_loader(
    store: Store, as_of: date, latest_only: bool
) -> WorkbookLoader:
    return WorkbookLoader(store, ordering.read_ordered_cells(store), as_of, latest_only)


def _read_cells_and_workbooks(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all cells and the current workbook for each household and year."""
    cells = Store(spark, input_dir).read(CELLS)
    return cells, list_current_workbooks(cells)
