"""Investment returns per lot and per household."""

from datetime import date

from pyspark.sql import DataFrame

from hearthledger.functions.exact import to_cents, from_cents, ratio
from hearthledger.operators.asof import as_of_join
from hearthledger.operators.rows import aggregate, with_expressions
from hearthledger.operators.sizing import spread
from hearthledger.portfolio.history import MONEY
from hearthledger.securities.dividends import dividend_history, dividends_to_date
from hearthledger.securities.prices import latest_price

# Annual growth factors above this, or below its inverse, are not reported.
_MAX_GROWTH = 100
# This many bisection steps on the log growth factor give an error below 1e-12.
_BISECTION_STEPS = 44


def lot_returns(
    trades: DataFrame, prices: DataFrame, dividends: DataFrame, as_of: date
) -> DataFrame:
    """Compute each lot's cost, proceeds, dividends and gain. Open lots use the latest price."""
    remaining_dividends = dividend_history(
        dividends, dividends_ahead=dividends_to_date(as_of)
    )
    latest_prices = latest_price(prices.filter("price > 0")).selectExpr(
        "stock_id", "price AS latest_price"
    )
    enriched_trades = as_of_join(
        trades, "stock_id", "buy_date", [latest_prices, remaining_dividends]
    )
    # A lot earns the dividends remaining at its buy date minus those remaining at its sell date.
    forgone_dividends = remaining_dividends.withColumnRenamed(
        "dividends_ahead", "dividends_forgone"
    )
    dividends_per_share = from_cents(
        "coalesce(dividends_ahead, 0) - coalesce(dividends_forgone, 0)"
    )
    lots = as_of_join(
        enriched_trades, "stock_id", "sell_date", [forgone_dividends], like=trades
    ).selectExpr(
        "household_id",
        "stock_id",
        "buy_date",
        "sell_date",
        "quantity",
        f"CAST(quantity * buy_price + buy_charge AS {MONEY}) AS cost",
        f"""CAST(IF(sell_date IS NULL, quantity * latest_price,
                    quantity * sell_price - coalesce(sell_charge, 0)) AS {MONEY}) AS proceeds""",
        f"CAST(IF(sell_date < buy_date, 0, quantity * {dividends_per_share}) AS {MONEY}) AS dividends",
        f"CAST(proceeds + dividends - cost AS {MONEY}) AS gain",
    )
    return with_expressions(
        lots, gain_ratio=ratio(to_cents("gain"), to_cents("cost"), 4)
    )


def money_weighted_return(lots: DataFrame, as_of: date) -> DataFrame:
    """Compute each household's money-weighted return as an annual ``growth`` factor.

    This is the factor that compounds lot costs to their proceeds plus dividends, solved by
    bisection on its logarithm. Lots with the same holding period compound identically, so they are
    pre-aggregated, which limits each household to one term per distinct number of days held.
    """
    lots_with_duration = lots.selectExpr(
        "*", f"datediff(coalesce(sell_date, DATE'{as_of}'), buy_date) AS days"
    )
    totals_by_duration = aggregate(
        lots_with_duration.filter("days > 0 AND cost > 0 AND proceeds IS NOT NULL"),
        ["household_id", "days"],
        lots="count(*)",
        cost="sum(cost)",
        returned="sum(proceeds + dividends)",
    )
    household_totals = aggregate(
        spread(totals_by_duration, "household_id"),
        ["household_id"],
        lots="sum(lots)",
        invested=f"CAST(sum(cost) AS {MONEY})",
        returned=f"CAST(sum(returned) AS {MONEY})",
        terms="sort_array(collect_list(struct(days / 365 AS years, double(cost) AS cost)))",
    )

    def future_value_sql(log_rate: str) -> str:
        return f"aggregate(terms, 0D, (total, t) -> total + t.cost * exp({log_rate} * t.years))"

    max_log_rate = f"ln({_MAX_GROWTH})"
    log_rate = f"""aggregate(
        sequence(2, {_BISECTION_STEPS}),
        sign(returned - invested) * {max_log_rate} / 2,
        (rate, step) -> rate + sign(returned - {future_value_sql("rate")}) * {max_log_rate} / pow(2, step)
    )"""
    # The tolerance prevents rounding error from excluding a factor that lies exactly on a bound.
    lower_bound = f"{future_value_sql(f'-{max_log_rate}')} * (1 - 1E-13)"
    upper_bound = f"{future_value_sql(max_log_rate)} * (1 + 1E-13)"
    in_range = f"returned BETWEEN {lower_bound} AND {upper_bound}"
    return household_totals.selectExpr(
        "* EXCEPT (terms)",
        f"CASE WHEN returned = invested THEN 1D WHEN {in_range} THEN exp({log_rate}) END AS growth",
    )
