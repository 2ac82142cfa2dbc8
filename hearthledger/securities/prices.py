"""Quote transformations: security lookups, split adjustment, exchange rates and daily closes.

Quotes are stored unadjusted, whereas share counts, lots and dividends use today's share units.
Dividing a quote by the factors of all subsequent splits converts it to the same units.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hearthledger.functions.exact import (
    to_cents,
    from_cents,
    divide_by_product,
    multiply_divide,
)
from hearthledger.operators.asof import MIN_DATE, time_bucket
from hearthledger.operators.rows import (
    aggregate,
    with_pushdown_barrier,
    with_expressions,
)
from hearthledger.operators.sizing import repartition_for_tasks, estimate_num_tasks

# Per-stock window. With one close per day, partition size is bounded by the number of dates.
BY_DAY = "PARTITION BY stock_id ORDER BY b_date"

USABLE_SPLITS = "filter(coalesce(splits, array()), s -> s.factor > 0 AND s.last_pre_split_date IS NOT NULL)"

# Orders quotes by date, then price. Unlike a struct, a numeric key allows hash aggregation.
_RECENCY_SORT_KEY = f"unix_date(b_date) * {10**11} + {to_cents('price')}"


def split_periods(stocks: DataFrame) -> DataFrame:
    """Return one row per stock and period between splits, from ``valid_from`` to ``valid_until``.

    Prices in a period are adjusted by ``split_times / split_over``, the inverse of the product of
    subsequent split factors. If that fraction needs more than 18 digits, ``split_factors`` lists
    the factors instead, scaled by 10,000.
    """
    # A power of ten that scales the factor ``f`` to an integer.
    scale = "CASE WHEN f % 1 = 0 THEN 1 WHEN f % 0.01 = 0 THEN 100 ELSE 10000 END"
    stock_columns = stocks.drop("splits").columns
    periods = stocks.selectExpr(
        *stock_columns, f"{USABLE_SPLITS} AS usable"
    ).selectExpr(
        "*",
        f"""array_sort(
            array_union(array({MIN_DATE}), transform(usable, s -> s.last_pre_split_date + 1))
        ) AS starts""",
    )
    fractions = (
        periods.selectExpr("*", "posexplode(starts) AS (position, valid_from)")
        .selectExpr(
            "*",
            "filter(usable, s -> s.last_pre_split_date >= valid_from).factor AS later",
        )
        .selectExpr(
            "*",
            f"aggregate(later, 1L, (p, f) -> try_multiply(p, {scale})) AS units",
            f"aggregate(later, 1L, (p, f) -> try_multiply(p, bigint(f * {scale}))) AS wholes",
        )
    )
    fits_bigint = "units IS NOT NULL AND wholes IS NOT NULL"
    return fractions.selectExpr(
        *stock_columns,
        "valid_from",
        "get(starts, position + 1) AS valid_until",
        "units AS split_times",
        "wholes AS split_over",
        f"IF({fits_bigint}, NULL, transform(later, f -> bigint(f * 10000))) AS split_factors",
    )


def attach_security(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Left join each quote to its stock's attributes and the split ratio for its date."""
    periods = split_periods(stocks).withColumnRenamed("stock_id", "period_of")
    join_condition = expr(
        "stock_id = period_of AND (valid_until IS NULL OR b_date < valid_until) "
        "AND (b_date IS NULL OR b_date >= valid_from)"
    )
    return prices.join(periods, join_condition, "left").drop(
        "period_of", "valid_from", "valid_until"
    )


def adjust_splits(quotes: DataFrame) -> DataFrame:
    """Split-adjust ``price``, add it as ``price_cents`` and keep the original as ``raw_price``."""
    by_fraction = multiply_divide(
        "coalesce(split_times, 1)", to_cents("price"), "coalesce(split_over, 1)"
    )
    by_factors = divide_by_product(to_cents("price"), "split_factors", 10000)
    adjusted_cents = f"IF(split_factors IS NULL, {by_fraction}, {by_factors})"
    with_cents = with_expressions(quotes, raw_price="price", price_cents=adjusted_cents)
    return with_expressions(with_cents, price=from_cents("price_cents"))


def attach_fx(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the report currency's ``exchange_rate`` on the quote date, without forward filling."""
    daily_rates = rates.selectExpr(
        "b_date",
        "currency AS report_currency",
        "price AS exchange_rate",
        f"{to_cents('price')} AS rate_cents",
    )
    return quotes.join(daily_rates, ["b_date", "report_currency"], "left")


def attach_cross_rates(
    quotes: DataFrame, rates: DataFrame, quote_currency: str
) -> DataFrame:
    """Like ``attach_fx``, but add six-decimal ``report_rate`` and ``quote_rate`` columns."""
    precise_rate = f"CAST({'fine_price' if 'fine_price' in rates.columns else 'price'} AS DECIMAL(18,6))"
    report_rates = rates.selectExpr(
        "b_date",
        "currency AS report_currency",
        "price AS exchange_rate",
        f"{precise_rate} AS report_rate",
    )
    quote_rates = rates.filter(col("currency") == quote_currency)
    return quotes.join(report_rates, ["b_date", "report_currency"], "left").join(
        quote_rates.selectExpr("b_date", f"{precise_rate} AS quote_rate"),
        "b_date",
        "left",
    )


def rate_gaps(prices: DataFrame, stocks: DataFrame, rates: DataFrame) -> DataFrame:
    """Find dates and report currencies with no exchange rate, and count the affected ``quotes``."""
    counts = aggregate(
        prices.filter("b_date IS NOT NULL"), ["stock_id", "b_date"], n="count(*)"
    )
    currencies = stocks.filter("report_currency IS NOT NULL").select(
        "stock_id", "report_currency"
    )
    required_rates = aggregate(
        counts.join(currencies, "stock_id"),
        ["b_date", "report_currency"],
        quotes="sum(n)",
    )
    return (
        attach_fx(required_rates, rates)
        .filter("exchange_rate IS NULL")
        .select(*required_rates.columns)
    )


def latest_price(prices: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest dated raw quote per stock and ``within`` group, the highest if tied."""
    return aggregate(
        prices.filter("b_date IS NOT NULL"),
        ["stock_id", *within],
        b_date="max(b_date)",
        price=f"max_by(price, {_RECENCY_SORT_KEY})",
    )


def latest_quotes_per_bucket(prices: DataFrame) -> DataFrame:
    """Return the latest quote per stock and ``as_of_join`` time bucket, the highest if tied.

    The result has the same buckets, latest prices and last date as ``prices`` in ~1% of the rows.
    """
    return aggregate(
        prices,
        ["stock_id", f"{time_bucket('b_date')} AS bucket"],
        b_date="max(b_date)",
        price=f"max_by(price, {_RECENCY_SORT_KEY})",
    ).drop("bucket")


def month_end_quotes(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the last raw quote per stock and month that is positive after split adjustment."""
    raw_quotes = _usable_quotes(prices, stocks).selectExpr(
        "stock_id", "b_date", "raw_price AS price"
    )
    return latest_price(raw_quotes, ["trunc(b_date, 'month') AS month"]).drop("month")


def daily_quotes(prices: DataFrame, partition_by_stock: bool = True) -> DataFrame:
    """Deduplicate to the highest quote per stock and date, which limits downstream skew.

    Disable ``partition_by_stock`` if the caller repartitions the result together with other rows.
    """
    keys = ["stock_id", "b_date"]
    num_tasks = estimate_num_tasks(prices)
    partitioned = repartition_for_tasks(
        prices.filter("b_date IS NOT NULL"), num_tasks, *keys
    )
    quotes = aggregate(partitioned, keys, price="max(price)")
    return (
        repartition_for_tasks(quotes, num_tasks, "stock_id")
        if partition_by_stock
        else quotes
    )


def daily_closes(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the positive split-adjusted ``close`` per stock and date, in integer cents."""
    return _usable_quotes(prices, stocks).selectExpr(
        "stock_id", "b_date", "price_cents AS close"
    )


def log_returns(closes: DataFrame) -> DataFrame:
    """Compute the close-to-close ``log_return``, dropping each stock's first row."""
    return_expr = f"ln(close / lag(close) OVER ({BY_DAY})) AS log_return"
    return closes.selectExpr("stock_id", "b_date", return_expr).filter(
        "log_return IS NOT NULL"
    )


def return_series(returns: DataFrame) -> DataFrame:
    """Collect each stock's returns into date-ordered ``days`` (since epoch) and ``values``."""
    points = "sort_array(collect_list(struct(unix_date(b_date) AS day, log_return)))"
    return aggregate(
        returns, ["stock_id"], days=f"{points}.day", values=f"{points}.log_return"
    )


def _usable_quotes(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    quotes = attach_security(daily_quotes(prices), stocks.select("stock_id", "splits"))
    return with_pushdown_barrier(adjust_splits(quotes), "price_cents").filter(
        "price_cents > 0"
    )
