"""Daily stock mart: each quote with its valuation metrics and subsequent returns.

Each metric is derived from already rounded inputs, so any column can be verified from the other
columns in its row. The mart looks back from ``as_of`` using all currently available data; use
``point_in_time`` for backtests to avoid look-ahead bias.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame

from hearthledger.functions.exact import (
    to_cents,
    from_cents,
    ratio,
    multiply_divide,
    scale_amount,
    divide_rounded,
    multiply_by_cents,
    multiply_by_rate,
)
from hearthledger.operators.asof import as_of_join
from hearthledger.operators.increments import high_water_mark
from hearthledger.operators.rows import with_expressions, union_all
from hearthledger.securities import reports
from hearthledger.securities.dividends import (
    CALENDAR_YEAR,
    dividend_history,
    dividends_to_date,
)
from hearthledger.securities.prices import (
    adjust_splits,
    attach_cross_rates,
    attach_fx,
    latest_price,
    latest_quotes_per_bucket,
    split_periods,
)
from hearthledger.session import compilable_methods
from hearthledger.sources import tables
from hearthledger.sources.currencies import Currencies, resolve_currencies
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import Table

_REPORTED_COLUMNS = ("profit_last_4q", "revenue_last_4q", "assets", "equity")
_MULTIPLES = {
    "pe": "profit_last_4q_czk",
    "pb": "equity_czk",
    "ps": "revenue_last_4q_czk",
}
_NONZERO_SHARES = "IF(shares = 0, NULL, shares)"
_RESTATED = "restated"


@dataclass(frozen=True)
class MarketData:
    """Source tables for the mart."""

    prices: DataFrame
    stocks: DataFrame
    rates: DataFrame
    reports: DataFrame
    dividends: DataFrame
    currencies: Currencies = Currencies()
    # The rows of ``prices``, split into parts that are more efficient to join separately.
    price_parts: Sequence[DataFrame] = ()

    @classmethod
    def read(cls, store: Store, base_currency: str | None = None) -> "MarketData":
        """Read the current tables from ``store``, rejecting a mismatched base currency."""
        currencies = resolve_currencies(store, base_currency)
        sources = (
            tables.PRICES,
            tables.STOCKS,
            currencies.rates,
            tables.REPORTS,
            tables.DIVIDENDS,
        )
        return cls(
            *map(store.read, sources), currencies, store.read_in_parts(tables.PRICES)
        )

    @cached_property
    def digest(self) -> DataFrame:
        """Materialized ``latest_quotes_per_bucket``, so only the final pass rescans the quotes."""
        return materialize(latest_quotes_per_bucket(self.prices), "price-digest")

    @property
    def last_day(self) -> Column:
        """The latest quote date across all stocks."""
        return high_water_mark(self.digest, "b_date")


def stock_analysis(
    market: MarketData, as_of: date, quotes: DataFrame | None = None
) -> DataFrame:
    """Return one row per quote with the mart columns and extras such as ``market_id``.

    ``price`` stays in the quote currency, so returns exclude FX effects. ``quotes`` restricts the
    output to a subset of ``market.prices`` without changing any values. Everything that depends
    only on stock and period is computed first and attached to the quotes in a single join.
    """
    histories = [
        *security_histories(market.stocks),
        latest_prices(market.digest),
        reports.as_history(
            reports.profitability(reports.report_figures(market.reports))
        ),
        dividend_history(
            market.dividends,
            year_dividends=CALENDAR_YEAR,
            dividends_ahead=dividends_to_date(as_of),
        ),
    ]
    parts = (market.price_parts or [market.prices]) if quotes is None else [quotes]
    enriched = union_all(
        [join_histories(part, histories, market.digest) for part in parts]
    )
    return total_return(dividend_yield(valuation(enriched, market)), as_of)


def write_mart(store: Store, market: MarketData, as_of: date) -> DataFrame:
    """Overwrite and return the mart. A restated mart has all amounts in the base currency."""
    df = stock_analysis(market, as_of)
    base_currency = market.currencies.base
    with compilable_methods(store.spark):
        if not market.currencies.restates:
            return store.replace(tables.STOCK_ANALYSIS, df)
        base_columns = {
            f"{name}_base": f"{name}_czk" for name in (*_REPORTED_COLUMNS, "debt")
        }
        df = with_expressions(
            df, base_currency=f"'{base_currency}'", price="base_price", **base_columns
        )
        return store.replace(tables.restated_analysis(), df, _RESTATED)


def get_mart_table(store: Store) -> Table:
    """Return the table definition that the mart was last written with."""
    is_restated = "".join(store.current_writes(tables.STOCK_ANALYSIS)).endswith(
        _RESTATED
    )
    return tables.restated_analysis() if is_restated else tables.STOCK_ANALYSIS


def join_histories(
    quotes: DataFrame,
    histories: list[DataFrame],
    bucket_source: DataFrame | None = None,
    num_tasks: int | None = None,
) -> DataFrame:
    """As-of join quotes to ``histories`` and split-adjust them using the joined split ratios."""
    return adjust_splits(
        as_of_join(quotes, "stock_id", "b_date", histories, bucket_source, num_tasks)
    )


def security_histories(stocks: DataFrame) -> list[DataFrame]:
    """Return the static stock attributes and the split ratio history."""
    return [
        stocks.select("stock_id", "ticker", "shares", "report_currency", "market_id"),
        split_history(stocks),
    ]


def split_history(stocks: DataFrame) -> DataFrame:
    """Return the split ratio history for stocks with at least one split."""
    stocks_with_splits = stocks.filter("size(splits) > 0").select("stock_id", "splits")
    return split_periods(stocks_with_splits).drop("valid_until")


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return each stock's ``latest_price`` in cents, as a history valid for all dates."""
    return latest_price(prices).selectExpr(
        "stock_id", f"{to_cents('price')} AS latest_price"
    )


def attach_latest_report(quotes: DataFrame, company_reports: DataFrame) -> DataFrame:
    """Add the date, assets and equity of the latest report as of each quote date."""
    history = reports.as_history(reports.balance_sheets(company_reports))
    return as_of_join(quotes, "stock_id", "b_date", [history])


def valuation(quotes: DataFrame, market: MarketData) -> DataFrame:
    """Add leverage and valuation multiples, with prices and financials in the base currency."""
    if not market.currencies.restates:
        return valuation_multiples(
            leverage(convert_currency(attach_fx(quotes, market.rates)))
        )
    restated = restate_currency(
        attach_cross_rates(quotes, market.rates, market.currencies.quotes)
    )
    multiples = {
        name: scale_amount("base_price", _NONZERO_SHARES, metric)
        for name, metric in _MULTIPLES.items()
    }
    return with_expressions(leverage(restated), **multiples)


def convert_currency(quotes: DataFrame) -> DataFrame:
    """Add the reported financials in the base currency, at the quote date's exchange rate."""
    return with_expressions(
        quotes,
        **{
            f"{name}_czk": multiply_by_cents(name, "rate_cents")
            for name in _REPORTED_COLUMNS
        },
    )


def restate_currency(quotes: DataFrame) -> DataFrame:
    """Like ``convert_currency``, but use six-decimal rates and also add ``base_price``."""
    return with_expressions(
        quotes,
        base_price="try_cast(price * quote_rate AS DECIMAL(22,6))",
        **{
            f"{name}_czk": multiply_by_rate(name, "report_rate")
            for name in _REPORTED_COLUMNS
        },
    )


def leverage(quotes: DataFrame) -> DataFrame:
    """Add debt and ``debt_percent``, the debt-to-equity ratio (a fraction, not a percentage)."""
    debt = "try_subtract(assets_czk, equity_czk)"
    return with_expressions(
        quotes, debt_czk=debt, debt_percent=ratio(debt, "equity_czk", 2)
    )


def valuation_multiples(quotes: DataFrame) -> DataFrame:
    """Add the price-to-earnings, price-to-book and price-to-sales ratios."""
    multiples = {
        name: from_cents(multiply_divide(_NONZERO_SHARES, "price_cents", metric))
        for name, metric in _MULTIPLES.items()
    }
    return with_expressions(quotes, **multiples)


def dividend_yield(quotes: DataFrame) -> DataFrame:
    """Add the dividend yield ``dy``: ``year_dividends`` divided by the price, both in cents."""
    return with_expressions(quotes, dy=ratio("year_dividends", "price_cents", 4))


def total_return(quotes: DataFrame, as_of: date) -> DataFrame:
    """Add the buy-and-hold total return since each quote, as a fraction of its price.

    Requires ``latest_price`` and ``dividends_ahead`` in cents. The annualized return is a simple
    average over the calendar years spanned, not a compound rate.
    """
    with_dividends = with_expressions(
        quotes,
        dividends_total_netto_czk=divide_rounded("coalesce(dividends_ahead, 0)", "100"),
    )
    gain = "latest_price + 100 * dividends_total_netto_czk - price_cents"
    return with_expressions(
        with_expressions(
            with_dividends, change=multiply_divide(gain, 100, "price_cents")
        ),
        change_percent=from_cents("change"),
        change_percent_pa=from_cents(
            divide_rounded("change", f"{as_of.year + 1} - year(b_date)")
        ),
    )
