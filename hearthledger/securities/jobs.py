"""Entry points for the stock mart, its intermediate steps, and price and valuation analyses."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.functions.exact import from_cents
from hearthledger.operators.increments import latest_day_snapshot
from hearthledger.securities import (
    backtest,
    dividends,
    mart,
    master_data,
    movements,
    point_in_time,
    prices,
    registers,
    reports,
    signals,
    studies,
)
from hearthledger.securities.dividends import (
    CALENDAR_YEAR,
    dividend_history,
    dividends_to_date,
)
from hearthledger.securities.mart import MarketData
from hearthledger.settings import BUY_MAX_RETURN, DEFAULT_AS_OF, SELL_MIN_RETURN
from hearthledger.sources.currencies import resolve_currencies
from hearthledger.sources.files import read_stated_list
from hearthledger.sources.quarantine import rejection_reason, replace_quarantine
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import (
    DIVIDENDS,
    INDEX,
    PRICES,
    PUBLICATIONS,
    REPORTS,
    SHARE_COUNTS,
    STOCK_SIGNALS,
    STOCKS,
)


def adjust_splits(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return split-adjusted quotes joined with stock attributes and exchange rates."""
    store = Store(spark, input_dir, store_dir)
    quotes = prices.adjust_splits(
        prices.attach_security(store.read(PRICES), store.read(STOCKS))
    )
    stock_columns = ["ticker", "shares", "report_currency"]
    return prices.attach_fx(quotes, _load_rates(store)).selectExpr(
        "stock_id", "b_date", *stock_columns, "raw_price", "price", "exchange_rate"
    )


def record_splits(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    stated_csv: str | None = None,
) -> DataFrame:
    """Record splits that have taken effect but are missing from the stock table.

    Splits come from the share register and from ``stated_csv``, which has the columns
    ``stock_id,last_pre_split_date,factor``. Returns every split with the ``action`` taken and its
    effect on the last pre-split price. Splits of unknown stocks are quarantined.
    """
    store = Store(spark, input_dir, store_dir)
    stocks = store.read(STOCKS)
    manual_splits = read_stated_list(
        spark, stated_csv, master_data.STATED_SPLITS_SCHEMA
    )
    announced_splits = master_data.announced_splits(
        store.read_optional(SHARE_COUNTS), manual_splits
    )
    splits = materialize(
        master_data.classify_splits(announced_splits, stocks, as_of), "splits"
    )
    reason = rejection_reason({"unknown stock": "action = 'rejected'"})
    replace_quarantine(store, "splits", splits.withColumn("reason", reason))
    updated_stocks = master_data.add_splits(
        stocks, splits.filter("action = 'recorded'")
    )
    updated_stocks = store.replace(STOCKS, updated_stocks)
    return master_data.split_effects(splits, store.read(PRICES), stocks, updated_stocks)


def latest_price(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each stock's latest price and quote date, the end point for all of its returns."""
    return prices.latest_price(Store(spark, input_dir, store_dir).read(PRICES))


def split_into_quarters(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Normalize company results to calendar quarters, regardless of reporting frequency."""
    return _load_quarters(spark, input_dir, store_dir).select(
        "stock_id", "report_date", "quarter_date", "income", "profit"
    )


def trailing_four_quarters(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute trailing four-quarter profit and revenue per report to smooth out seasonality."""
    return reports.trailing_four_quarters(
        Store(spark, input_dir, store_dir).read(REPORTS)
    )


def report_coverage(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find missing and duplicate quarters, which distort trailing results."""
    return reports.report_coverage(_load_quarters(spark, input_dir, store_dir))


def attach_latest_report(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each quote to the company's latest balance sheet as of the quote date."""
    store = Store(spark, input_dir, store_dir)
    return mart.attach_latest_report(store.read(PRICES), store.read(REPORTS)).select(
        "stock_id", "b_date", "last_report_publish_date", "assets", "equity"
    )


def total_return(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute the total return to date (price change plus dividends) from each historical quote."""
    store = Store(spark, input_dir, store_dir)
    quotes = store.read(PRICES)
    latest_quotes = materialize(prices.latest_quotes_per_bucket(quotes), "price-digest")
    histories = [
        mart.split_history(store.read(STOCKS)),
        mart.latest_prices(latest_quotes),
        dividend_history(
            store.read(DIVIDENDS), dividends_ahead=dividends_to_date(as_of)
        ),
    ]
    return mart.total_return(
        mart.join_histories(quotes, histories, latest_quotes), as_of
    ).selectExpr(
        "stock_id",
        "b_date",
        "price",
        "CAST(latest_price * 0.01 AS DECIMAL(10,2)) AS latest_price",
        "dividends_total_netto_czk",
        "change_percent",
        "change_percent_pa",
    )


def dividend_yield(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each quote's dividend yield from the net dividends of its calendar year."""
    store = Store(spark, input_dir, store_dir)
    histories = [
        mart.split_history(store.read(STOCKS)),
        dividend_history(store.read(DIVIDENDS), year_dividends=CALENDAR_YEAR),
    ]
    return mart.dividend_yield(
        mart.join_histories(store.read(PRICES), histories)
    ).selectExpr(
        "stock_id",
        "b_date",
        "price",
        f"{from_cents('year_dividends')} AS year_dividends",
        "dy",
    )


def stock_analysis(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    base_currency: str | None = None,
    *,
    market: MarketData | None = None,
) -> DataFrame:
    """Fully refresh the daily stock mart, since a new quote changes every historical return.

    The mart uses the store's base currency; a ``base_currency`` that does not match is rejected.
    Callers that have already loaded the store's ``market`` data can pass it instead.
    """
    store = Store(spark, input_dir, store_dir)
    return mart.write_mart(
        store, market or MarketData.read(store, base_currency), as_of
    )


def signal_thresholds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    base_currency: str | None = None,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Return each ticker's raw band levels, for diagnosing missing signals."""
    market = MarketData.read(Store(spark, input_dir, store_dir), base_currency)
    analysis = mart.stock_analysis(market, as_of)
    return signals.signal_thresholds(analysis, market.last_day, buy_max, sell_min)


def stock_signals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    base_currency: str | None = None,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Refresh the signals table with each ticker's value score relative to its historical band."""
    store = Store(spark, input_dir, store_dir)
    market = MarketData.read(store, base_currency)
    analysis = mart.stock_analysis(market, as_of)
    bands = signals.stock_signals(analysis, market.last_day, buy_max, sell_min)
    return store.replace(STOCK_SIGNALS, bands)


def stock_screener(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Screen each market for the best-value stocks on the latest quote date."""
    store = Store(spark, input_dir, store_dir)
    latest_quotes = latest_day_snapshot(store.read_newest(PRICES), "b_date")
    market = replace(MarketData.read(store), prices=latest_quotes, price_parts=())
    return signals.stock_screener(mart.stock_analysis(market, as_of))


def score_forward_returns(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Aggregate one-year forward price returns by value score to assess its predictive power."""
    market = _load_market_data(spark, input_dir, store_dir)
    month_end_quotes = prices.month_end_quotes(market.prices, market.stocks)
    return studies.score_forward_returns(
        mart.stock_analysis(market, as_of, month_end_quotes)
    )


def valuation_percentiles(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute price-to-earnings percentiles per market and year."""
    market = _load_market_data(spark, input_dir, store_dir)
    return studies.valuation_percentiles(mart.stock_analysis(market, as_of))


def fit_return_model(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Fit a model of annual returns on value, profitability and debt factors."""
    market = _load_market_data(spark, input_dir, store_dir)
    return studies.fit_return_model(mart.stock_analysis(market, as_of))


def published_results(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delay_days: int = registers.PUBLICATION_DELAY_DAYS,
) -> DataFrame:
    """Return the point-in-time history of each company's published financials.

    A publication date missing from the register defaults to ``delay_days`` after the report date.
    """
    return _load_published_results(Store(spark, input_dir, store_dir), delay_days)


def market_capitalisation(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each company's market cap and weight in its home market on every quote date."""
    market_caps = _load_market_values(Store(spark, input_dir, store_dir))
    return registers.market_weights(materialize(market_caps, "market-values"))


def market_concentration(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each market's daily total market cap and concentration to assess index breadth."""
    return registers.market_concentration(
        _load_market_values(Store(spark, input_dir, store_dir))
    )


def point_in_time_analysis(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    delay_days: int = registers.PUBLICATION_DELAY_DAYS,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Return each stock's daily metrics and band without look-ahead bias, for backtesting.

    The band matches what ``stock_signals`` would have returned if run on that day.
    """
    point_in_time_mart = _load_point_in_time_mart(
        Store(spark, input_dir, store_dir), delay_days
    )
    return point_in_time.with_bands(
        point_in_time_mart, point_in_time.COLUMNS, buy_max, sell_min
    )


def tune_signal_thresholds(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Tune each market's band thresholds, holding out the last two full years for validation."""
    history = backtest.with_past_year(
        _load_point_in_time_mart(Store(spark, input_dir, store_dir))
    )
    return backtest.tune_signal_thresholds(history, date(as_of.year - 2, 1, 1))


def backtest_signals(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Backtest the daily band signals and compare each position with its market index."""
    store = Store(spark, input_dir, store_dir)
    columns = ["stock_id", "market_id", "b_date", "adjusted_cents", "ratio"]
    daily_bands = point_in_time.with_bands(
        _load_point_in_time_mart(store), columns, buy_max, sell_min
    )
    positions = materialize(backtest.replay_signals(daily_bands), "positions")
    return backtest.position_outcomes(
        positions, store.read(DIVIDENDS), store.read(INDEX)
    )


def doubtful_dividends(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find likely data entry errors in net dividends, which feed all yields and returns."""
    return dividends.find_inconsistent_dividends(
        Store(spark, input_dir, store_dir).read(DIVIDENDS)
    )


def rate_gaps(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find missing exchange rates that leave quotes without valuation multiples."""
    store = Store(spark, input_dir, store_dir)
    return prices.rate_gaps(store.read(PRICES), store.read(STOCKS), _load_rates(store))


def quote_gaps(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find gaps in each stock's quote history to detect failed downloads and delistings."""
    return movements.quote_gaps(Store(spark, input_dir, store_dir).read(PRICES))


def price_jumps(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find implausible overnight price changes, which suggest a bad quote or unrecorded split."""
    return movements.price_jumps(_load_closes(Store(spark, input_dir, store_dir)))


def rolling_price_stats(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute rolling trend, range and volatility indicators per stock and day."""
    return movements.rolling_price_stats(
        _load_closes(Store(spark, input_dir, store_dir))
    )


def max_drawdown(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each stock's maximum drawdown and its recovery date."""
    return movements.max_drawdown(_load_closes(Store(spark, input_dir, store_dir)))


def stock_beta(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each stock's beta against its market index."""
    store = Store(spark, input_dir, store_dir)
    return movements.stock_beta(
        _load_closes(store), store.read(STOCKS), store.read(INDEX)
    )


def return_correlation(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each market's correlation matrix of daily returns, one row per pair of stocks."""
    store = Store(spark, input_dir, store_dir)
    return movements.return_correlation(_load_closes(store), store.read(STOCKS))


def correlated_pairs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    min_correlation: float = 0.5,
) -> DataFrame:
    """Return stock pairs filtered by ``min_correlation``, for when the full matrix is too large."""
    store = Store(spark, input_dir, store_dir)
    return movements.return_correlation(
        _load_closes(store), store.read(STOCKS), min_correlation
    )


def correlated_stock_groups(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find clusters of correlated stocks, which offer limited diversification."""
    store = Store(spark, input_dir, store_dir)
    return movements.correlated_stock_groups(_load_closes(store), store.read(STOCKS))


def _load_market_data(
    spark: SparkSession, input_dir: str, store_dir: str | None
) -> MarketData:
    return MarketData.read(Store(spark, input_dir, store_dir))


def _load_rates(store: Store) -> DataFrame:
    return store.read(resolve_currencies(store).rates)


def _load_published_results(store: Store, delay_days: int) -> DataFrame:
    publications = store.read_optional(PUBLICATIONS)
    return registers.published_results(store.read(REPORTS), publications, delay_days)


def _load_market_values(store: Store) -> DataFrame:
    sources = store.read(PRICES), store.read(STOCKS), store.read_optional(SHARE_COUNTS)
    return registers.market_values(registers.traded_days(*sources))


def _load_point_in_time_mart(
    store: Store, delay_days: int = registers.PUBLICATION_DELAY_DAYS
) -> DataFrame:
    financials = _load_published_results(store, delay_days)
    share_counts = store.read_optional(SHARE_COUNTS)
    return point_in_time.build_point_in_time_mart(
        MarketData.read(store), financials, share_counts
    )


def _load_quarters(
    spark: SparkSession, input_dir: str, store_dir: str | None
) -> DataFrame:
    return reports.split_into_quarters(Store(spark, input_dir, store_dir).read(REPORTS))


def _load_closes(store: Store) -> DataFrame:
    return prices.daily_closes(store.read(PRICES), store.read(STOCKS))
