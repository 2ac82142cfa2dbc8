"""Dividends per share, mainly as windowed sums for ``as_of_join``.

A windowed sum changes only when a dividend enters or leaves the window. Precomputing it at those
dates for each stock replaces a range join, which would pair every quote with every dividend, with
an as-of lookup.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthledger.functions.exact import to_cents
from hearthledger.operators.asof import MIN_DATE
from hearthledger.operators.rows import aggregate


class DividendWindow(NamedTuple):
    """SQL expressions for the date range ``[start, end)`` in which a dividend is included."""

    start: str
    end: str


# Includes all dividends in the lookup date's calendar year, even those after that date.
CALENDAR_YEAR = DividendWindow(
    "trunc(record_day, 'year')", "add_months(trunc(record_day, 'year'), 12)"
)


def dividends_to_date(as_of: date) -> DividendWindow:
    """Return a window covering dividends from the lookup date through ``as_of``."""
    return DividendWindow(
        MIN_DATE, f"IF(record_day <= DATE'{as_of}', record_day + 1, {MIN_DATE})"
    )


def trailing_days(days: int) -> DividendWindow:
    """Return a trailing window of ``days`` days ending on the lookup date, inclusive."""
    return DividendWindow("record_day", f"record_day + {days}")


def dividend_history(dividends: DataFrame, **windows: DividendWindow) -> DataFrame:
    """Sum net dividends in cents, with one column per named window; null where it is empty."""
    stack_args = ", ".join(
        f"'{name}', {window.start}, 1, '{name}', {window.end}, -1"
        for name, window in windows.items()
    )
    changes = dividends.selectExpr(
        "stock_id",
        f"{to_cents('dividend_netto_czk')} AS net",
        f"stack({2 * len(windows)}, {stack_args}) AS (target, valid_from, sign)",
    )
    daily_changes = aggregate(
        changes,
        ["stock_id", "valid_from"],
        **{name: f"sum(IF(target = '{name}', sign * net, 0))" for name in windows},
        **{f"{name}_count": f"sum(IF(target = '{name}', sign, 0))" for name in windows},
    )
    running_window = "OVER (PARTITION BY stock_id ORDER BY valid_from)"
    totals = (
        f"IF(sum({name}_count) {running_window} > 0, sum({name}) {running_window}, NULL) AS {name}"
        for name in windows
    )
    return daily_changes.selectExpr("stock_id", "valid_from", *totals)


def find_inconsistent_dividends(dividends: DataFrame) -> DataFrame:
    """Return dividends whose recorded net amount does not match gross, exchange rate and tax.

    A missing exchange rate defaults to 1. Gross and net are rounded to cents, so the tolerance is
    one cent of the base currency plus one cent of the payment currency.
    """
    rate = "coalesce(exchange_rate, 1)"
    gross = f"dividend_brutto * {rate}"
    tolerance = f"0.01 * (1 + abs({rate}))"
    expected_net = f"{gross} * (1 - tax_rate)"
    return dividends.filter(
        f"abs(dividend_netto_czk - {expected_net}) > {tolerance}"
    ).selectExpr(
        "*",
        f"CAST({expected_net} AS DECIMAL(18,2)) AS expected_netto_czk",
        f"abs(dividend_netto_czk - {gross}) <= {tolerance} AS tax_ignored",
    )
