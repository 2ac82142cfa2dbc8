"""Point-in-time mart and signal bands, using only the data available on each date.

This module removes the regular mart's four sources of look-ahead bias:

* Prices and share counts use each date's share units instead of today's.
* A report takes effect when it is published instead of the day after its period ends.
* Dividend yield uses the trailing year instead of the full calendar year.
* Bands use returns up to each date instead of returns up to today.
"""

from pyspark.sql import DataFrame

from hearthledger.functions.exact import to_cents
from hearthledger.operators.rows import with_expressions
from hearthledger.securities import mart, reports
from hearthledger.securities.dividends import (
    DividendWindow,
    dividend_history,
    trailing_days,
)
from hearthledger.securities.registers import traded_days
from hearthledger.securities.running_bands import running_levels
from hearthledger.securities.signals import BAND, band_position, value_score
from hearthledger.settings import BUY_MAX_RETURN, SELL_MIN_RETURN

YEAR_DAYS = 365

COLUMNS = [
    *"""stock_id b_date ticker price shares report_currency exchange_rate report_date assets equity
    profit_last_4q revenue_last_4q profit_last_4q_czk revenue_last_4q_czk assets_czk equity_czk
    debt_czk debt_percent roe npm pe pb ps dy""".split(),
    *BAND,
    "ratio",
]

_END_OF_TIME = "DATE'9999-12-31' + 1"


def build_point_in_time_mart(
    market: mart.MarketData, financials: DataFrame, share_counts: DataFrame
) -> DataFrame:
    """Build one row per stock and date with a positive price, from financials published by then.

    Dividends are stored in today's share units, so they are compared with ``adjusted_cents``, the
    split-adjusted price. That is the only value affected by a later split.
    """
    report_history = with_expressions(
        reports.profitability(financials), valid_from="known_from"
    )
    dividend_totals = dividend_history(
        market.dividends,
        year_dividends=trailing_days(YEAR_DAYS),
        paid_before=DividendWindow("record_day + 1", _END_OF_TIME),
        paid_by=DividendWindow("record_day", _END_OF_TIME),
    )
    histories = report_history.drop("known_from", "superseded_on"), dividend_totals
    quotes = mart.dividend_yield(
        traded_days(market.prices, market.stocks, share_counts, *histories)
    )
    as_traded = with_expressions(
        quotes, adjusted_cents="price_cents", price_cents=to_cents("price")
    )
    return value_score(mart.valuation(as_traded, market), keep_order=True)


def with_bands(
    mart_df: DataFrame,
    columns: list[str],
    buy_max: float = BUY_MAX_RETURN,
    sell_min: float = SELL_MIN_RETURN,
) -> DataFrame:
    """Add each date's band to the output of ``build_point_in_time_mart`` and select ``columns``."""
    passthrough_columns = [name for name in columns if name in mart_df.columns]
    levels = with_expressions(
        running_levels(mart_df, passthrough_columns, buy_max, sell_min), current="score"
    )
    return band_position(levels).select(columns)
