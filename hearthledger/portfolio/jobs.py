"""Entry points for the portfolio reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthledger.cashflow.balances import cash_position
from hearthledger.portfolio import history, holdings, returns
from hearthledger.securities.mart import MarketData, stock_analysis
from hearthledger.securities.prices import daily_closes
from hearthledger.securities.signals import stock_signals
from hearthledger.settings import DEFAULT_AS_OF
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import (
    BALANCES,
    DIVIDENDS,
    LEDGER,
    PORTFOLIO,
    PRICES,
    STOCKS,
    TRADES,
)


def holdings_value(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the share count and current market value of each household's stock holdings."""
    return _load_holdings(Store(spark, input_dir, store_dir))


def portfolio_value(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    entries: DataFrame | None = None,
    last_day: Column | None = None,
) -> DataFrame:
    """Refresh the portfolio table with each household's current cash and stock positions.

    To avoid recomputation, callers can pass the ledger's ``daily_totals`` as ``entries`` and the
    latest quote date across all stocks as ``last_day``.
    """
    store = Store(spark, input_dir, store_dir)
    entries = store.read(LEDGER) if entries is None else entries
    cash = cash_position(entries, store.read(BALANCES))
    return store.replace(
        PORTFOLIO, holdings.portfolio(cash, _load_holdings(store, last_day))
    )


def holdings_with_signals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each holding's portfolio weight and its position within the signal band."""
    store = Store(spark, input_dir, store_dir)
    market = MarketData.read(store)
    signals = stock_signals(stock_analysis(market, as_of), market.last_day)
    positions = holdings.holdings_value(
        store.read(TRADES), market.stocks, market.digest
    )
    return holdings.holdings_with_signals(materialize(positions, "holdings"), signals)


def distinct_buyers(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the distinct households that bought each stock, per year and cumulatively."""
    return holdings.distinct_buyers(Store(spark, input_dir, store_dir).read(TRADES))


def rebalance_weights(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute target portfolio weights so that no stock dominates trailing one-year risk."""
    store = Store(spark, input_dir, store_dir)
    is_leap_day = (as_of.month, as_of.day) == (2, 29)
    lookback_start = as_of.replace(
        year=as_of.year - 1, day=28 if is_leap_day else as_of.day
    )
    return holdings.rebalance_weights(
        store.read(TRADES), _load_closes(store), lookback_start
    )


def portfolio_daily_value(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the daily market value and cost basis of each household's stock holdings."""
    store = Store(spark, input_dir, store_dir)
    return history.portfolio_daily_value(
        store.read(TRADES), store.read(PRICES), _load_closes(store)
    )


def net_worth_by_month(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each household's month-end net worth in cash and stocks."""
    store = Store(spark, input_dir, store_dir)
    return history.net_worth_by_month(
        store.read(LEDGER),
        store.read(BALANCES),
        store.read(TRADES),
        _load_closes(store),
    )


def dividend_income(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Sum received and upcoming dividends per holding and year."""
    store = Store(spark, input_dir, store_dir)
    return history.dividend_income(store.read(TRADES), store.read(DIVIDENDS), as_of)


def lot_returns(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the return on each lot, including fees and dividends."""
    store = Store(spark, input_dir, store_dir)
    return returns.lot_returns(
        store.read(TRADES), store.read(PRICES), store.read(DIVIDENDS), as_of
    )


def money_weighted_return(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each household's annual money-weighted return, comparable to savings interest."""
    return returns.money_weighted_return(
        lot_returns(spark, input_dir, store_dir, as_of), as_of
    )


def _load_holdings(store: Store, last_day: Column | None = None) -> DataFrame:
    latest_quotes = store.read_newest(PRICES)
    if last_day is not None:
        latest_quotes = latest_quotes.filter(col("b_date") == last_day)
    return holdings.holdings_value(
        store.read(TRADES), store.read(STOCKS), latest_quotes
    )


def _load_closes(store: Store) -> DataFrame:
    return daily_closes(store.read(PRICES), store.read(STOCKS))
