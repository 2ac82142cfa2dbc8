"""Rebuild the six mart tables and convert the two stock marts to another base currency."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.cashflow.balances import daily_totals
from hearthledger.cashflow.jobs import balance_by_month, cashflow_by_month
from hearthledger.cashflow.statements import roll_up_to_years
from hearthledger.concurrency import run_concurrently
from hearthledger.feeds.jobs import change_base_currency
from hearthledger.operators.rows import aggregate, union_all
from hearthledger.plans.views import register_tables
from hearthledger.portfolio.jobs import portfolio_value
from hearthledger.securities.jobs import stock_analysis
from hearthledger.securities.mart import MarketData, get_mart_table
from hearthledger.securities.signals import stock_signals
from hearthledger.settings import BUY_MAX_RETURN, DEFAULT_AS_OF, SELL_MIN_RETURN
from hearthledger.sources import tables
from hearthledger.sources.currencies import EURO_BASE
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store

# Maps each mart table to the column summed for its control total.
_HOUSEHOLD_MARTS = {
    tables.CASHFLOW_BY_MONTH: "cashflow",
    tables.CASHFLOW_BY_YEAR: "costs",
    tables.BALANCE_BY_MONTH: "balance_eop",
    tables.PORTFOLIO: "value",
}
_STOCK_MARTS = {tables.STOCK_ANALYSIS: "pe", tables.STOCK_SIGNALS: "ratio"}

_RESTATED_FIGURES = """stock_id b_date base_currency quote_rate report_rate price assets_base
    equity_base profit_last_4q_base revenue_last_4q_base pe pb ps dy change_percent_pa""".split()


def build_marts(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    stocks_only: bool = False,
    base_currency: str | None = None,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Overwrite all marts, or only the two stock marts, and register them as temp views.

    Returns each table's row count and control total for reconciliation between runs.
    """
    store = Store(spark, input_dir, store_dir)
    job_args = spark, input_dir, store.path
    market = MarketData.read(store, base_currency)
    last_day = market.last_day

    def build_stock_marts() -> None:
        analysis = stock_analysis(*job_args, as_of, market=market)
        store.replace(
            tables.STOCK_SIGNALS, stock_signals(analysis, last_day, buy_max, sell_min)
        )

    def build_cashflow_marts() -> None:
        store.replace(
            tables.CASHFLOW_BY_YEAR, roll_up_to_years(cashflow_by_month(*job_args))
        )

    def build_wealth_marts() -> None:
        totals = materialize(daily_totals(store.read(tables.LEDGER)), "daily-totals")
        run_concurrently(
            spark,
            lambda: balance_by_month(*job_args, entries=totals),
            lambda: portfolio_value(*job_args, entries=totals, last_day=last_day),
        )

    if stocks_only:
        build_stock_marts()
    else:
        run_concurrently(
            spark, build_stock_marts, build_cashflow_marts, build_wealth_marts
        )

    control_columns = _STOCK_MARTS if stocks_only else _HOUSEHOLD_MARTS | _STOCK_MARTS
    mart = get_mart_table(store)
    control_columns = {
        mart if table.name == mart.name else table: column
        for table, column in control_columns.items()
    }
    register_tables(store, control_columns)
    return union_all(
        [
            aggregate(
                store.read(table),
                [],
                mart=f"'{table.name}'",
                row_count="count(*)",
                control_total=f"coalesce(sum(CAST({column} AS DECIMAL(28,2))), 0)",
            )
            for table, column in control_columns.items()
        ]
    )


def rebase_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    base_currency: str = EURO_BASE.base,
    currencies: Sequence[str] = EURO_BASE.listed,
    quote_currency: str | None = None,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Change the store's base currency and rebuild the stock marts in that currency.

    Quotes and company financials are both converted at the quote date's rates, so valuation
    multiples change only by rounding. Returns the mart's converted columns, or all columns if the
    store is back in its original currency. Safe to rerun after an interruption.
    """
    store = Store(spark, input_dir, store_dir)
    job_args = spark, input_dir, store.path
    change_base_currency(*job_args, as_of, base_currency, currencies, quote_currency)
    build_marts(*job_args, as_of, stocks_only=True, buy_max=buy_max, sell_min=sell_min)
    mart = get_mart_table(store)
    return store.read(mart).select(
        "*" if mart is tables.STOCK_ANALYSIS else _RESTATED_FIGURES
    )
