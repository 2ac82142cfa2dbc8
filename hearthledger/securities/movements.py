"""Price movement analytics: gaps, jumps, rolling statistics, drawdowns, beta and correlation.

``closes`` is the output of ``daily_closes``, with ``close`` in integer cents.
"""

from pyspark.sql import DataFrame

from hearthledger.functions.exact import from_cents
from hearthledger.operators.calendars import observed_calendar
from hearthledger.operators.components import connected_components
from hearthledger.operators.correlation import correlated_links, pairwise_correlation
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rolling import with_rolling_range
from hearthledger.operators.rows import aggregate, with_expressions, first_per_key
from hearthledger.securities.prices import BY_DAY, log_returns, return_series
from hearthledger.sources.scratch import materialize

# Minimum number of overlapping days for a meaningful correlation or beta.
MIN_OBSERVATIONS = 60


def quote_gaps(prices: DataFrame) -> DataFrame:
    """Find runs of trading days with no positive price after each stock's first quote."""
    calendar = observed_calendar(prices, "b_date")
    quote_dates = prices.filter("price > 0 AND b_date IS NOT NULL").select(
        "stock_id", "b_date"
    )
    resume_dates = calendar.selectExpr(
        "day AS resumed", "day_no AS resumed_no", "previous_day AS day_before"
    )
    return (
        quote_dates.distinct()
        .selectExpr(
            "stock_id", "b_date AS day", f"lead(b_date) OVER ({BY_DAY}) AS resumed"
        )
        .join(calendar, "day")
        .filter("resumed IS DISTINCT FROM next_day")
        .join(resume_dates, "resumed", "left")
        .selectExpr(
            "stock_id",
            "next_day AS first_day",
            "coalesce(day_before, last_day) AS last_day",
            "coalesce(resumed_no, days) - day_no - 1 AS gap_days",
            "resumed IS NULL AS ongoing",
        )
    )


def price_jumps(
    closes: DataFrame,
    rise_percent: int = 40,
    fall_percent: int = 30,
    revert_percent: int = 10,
) -> DataFrame:
    """Find large close-to-close moves. ``reverted`` ones suggest bad data, the others splits."""
    adjacent_closes = closes.selectExpr(
        "*",
        f"lag(b_date) OVER ({BY_DAY}) AS previous_day",
        f"lag(close) OVER ({BY_DAY}) AS previous_close",
        f"lead(close) OVER ({BY_DAY}) AS next_close",
    )
    jumps = adjacent_closes.filter(
        f"100 * close >= {100 + rise_percent} * previous_close "
        f"OR 100 * close <= {100 - fall_percent} * previous_close"
    ).selectExpr(
        "* EXCEPT (next_close)",
        f"(100 * abs(next_close - previous_close) <= {revert_percent} * previous_close) IS TRUE"
        " AS reverted",
    )
    return _convert_from_cents(jumps, "close", "previous_close")


def rolling_price_stats(closes: DataFrame) -> DataFrame:
    """Add 50- and 200-period moving averages, the 52-week range and 20-period volatility."""
    cumulative = closes.selectExpr(
        "*",
        f"row_number() OVER ({BY_DAY}) AS seen",
        f"sum(close) OVER ({BY_DAY}) AS total",
        f"ln(close / lag(close) OVER ({BY_DAY})) AS log_return",
    )
    # Unlike a sliding frame, differencing cumulative sums costs the same for any window size.
    sums = {n: f"total - lag(total, {n}, 0) OVER ({BY_DAY})" for n in (50, 200)}
    means = {
        f"mean_{n}": f"IF(seen >= {n}, ({sums[n]}) / {n * 100}, NULL)" for n in sums
    }
    volatility = f"stddev_samp(log_return) OVER ({BY_DAY} ROWS 19 PRECEDING)"
    stats = cumulative.selectExpr(
        *closes.columns,
        *(f"{mean} AS {name}" for name, mean in means.items()),
        f"IF(seen > 20, {volatility}, NULL) AS volatility_20",
    )
    with_range = with_rolling_range(
        stats, "stock_id", "b_date", "close", days=365
    ).selectExpr(
        *closes.columns, *means, "low AS low_52w", "high AS high_52w", "volatility_20"
    )
    return _convert_from_cents(with_range, "close", "low_52w", "high_52w")


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Return each stock's maximum drawdown as a fraction, with peak, trough and recovery dates."""
    running_peaks = closes.selectExpr(
        "*", f"max(struct(close, b_date)) OVER ({BY_DAY}) AS peak"
    )
    # A drawdown period runs from one peak date to the next, which is its recovery date.
    drawdowns = aggregate(
        running_peaks,
        ["stock_id", "peak.b_date AS peak_day"],
        drawdown="1 - min(close) / max(close)",
        trough_day="min(struct(close, b_date)).b_date",
    ).selectExpr(
        "stock_id",
        "drawdown",
        "peak_day",
        "trough_day",
        "lead(peak_day) OVER (PARTITION BY stock_id ORDER BY peak_day) AS recovery_day",
    )
    return first_per_key(drawdowns, ["stock_id"], "drawdown DESC, trough_day")


def stock_beta(
    closes: DataFrame, stocks: DataFrame, market_index: DataFrame
) -> DataFrame:
    """Compute beta and correlation of each stock's log returns against its home market index."""
    index_levels = market_index.filter("obs_value > 0").selectExpr(
        "market_id", "obs_day AS b_date", "bigint(obs_value * 100) AS level"
    )
    aligned = closes.join(stocks.select("stock_id", "market_id"), "stock_id").join(
        index_levels, ["market_id", "b_date"]
    )
    returns = aligned.selectExpr(
        "stock_id",
        "market_id",
        f"ln(level / lag(level) OVER ({BY_DAY})) AS x",
        f"ln(close / lag(close) OVER ({BY_DAY})) AS y",
    )
    return aggregate(
        returns.filter("x IS NOT NULL"),
        ["stock_id", "market_id"],
        observations="count(*)",
        beta="try_divide(covar_pop(x, y), var_pop(x))",
        correlation="try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))",
    ).filter(f"observations >= {MIN_OBSERVATIONS}")


def return_correlation(
    closes: DataFrame, stocks: DataFrame, min_correlation: float | None = None
) -> DataFrame:
    """Compute pairwise daily return correlations per market, filtered by ``min_correlation``."""
    series = _market_series(closes, stocks)
    return pairwise_correlation(
        series, MIN_OBSERVATIONS, at_least=min_correlation
    ).selectExpr(
        "a AS stock_a",
        "b AS stock_b",
        "group AS market_id",
        "shared_days",
        "correlation",
    )


def correlated_stock_groups(
    closes: DataFrame, stocks: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Assign each stock to a connected component of highly correlated stocks in its market."""
    edges = correlated_links(
        _market_series(closes, stocks), MIN_OBSERVATIONS, min_correlation
    )
    edges = materialize(edges, "links")
    components = connected_components(edges.selectExpr("id AS a", "reaches AS b"))
    members = (
        stocks.selectExpr("stock_id AS id")
        .join(components, "id", "left")
        .join(aggregate(edges, ["id"], links="sum(links)"), "id", "left")
        .selectExpr("id", "coalesce(component, id) AS component", "links")
    )
    sizes = aggregate(components, ["component"], others="count(*)")
    return lookup_join(members, sizes, ["component"], "left").selectExpr(
        "id AS stock_id",
        "component AS group_id",
        "coalesce(others, 0) + 1 AS group_size",
        "coalesce(links, 0) AS links",
    )


def _market_series(closes: DataFrame, stocks: DataFrame) -> DataFrame:
    markets = stocks.filter("market_id IS NOT NULL").select("stock_id", "market_id")
    series = return_series(log_returns(closes)).join(markets, "stock_id")
    return series.selectExpr("market_id AS group", "stock_id AS id", "days", "values")


def _convert_from_cents(df: DataFrame, *columns: str) -> DataFrame:
    return with_expressions(df, **{name: from_cents(name) for name in columns})
