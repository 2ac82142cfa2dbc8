"""Cash-flow statements. Costs are negative, but entries are classified by account, not by sign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthledger.cashflow import codes
from hearthledger.cashflow.ledger import (
    MONTH,
    YEAR,
    partial_account_totals,
    filter_actuals,
    monthly_spending,
)
from hearthledger.functions.exact import ratio
from hearthledger.operators.calendars import fill_periods
from hearthledger.operators.quantiles import approximate_quantiles
from hearthledger.operators.rows import aggregate, with_expressions, top_per_key

_CATEGORY_CODES = {name.lower(): code for code, name in codes.CATEGORY_NAMES.items()}

# With no matching entries, type totals are null, whereas category totals are 0.
_MEASURES = {
    "cashflow": "sum(amount)",
    "revenues": f"sum(amount) FILTER (WHERE {codes.IS_REVENUE})",
    "costs": f"sum(amount) FILTER (WHERE {codes.IS_COST})",
} | {
    name: f"sum(IF(category_code = {_CATEGORY_CODES[name]}, amount, 0))"
    for name in ("job", "passive", "rest", "needs", "wants", "savings")
}


def cashflow_by_month(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute net, type and category totals per household and month, including forecasts."""
    month_keys = [
        "household_id",
        "year(month_start) AS year",
        "month(month_start) AS month",
    ]
    return aggregate(
        partial_account_totals(ledger, accounts, MONTH), month_keys, **_MEASURES
    )


def cashflow_by_year(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute net, type and category totals per household and year, including forecasts."""
    return aggregate(
        partial_account_totals(ledger, accounts, YEAR),
        ["household_id", "year"],
        **_MEASURES,
    )


def roll_up_to_years(monthly: DataFrame) -> DataFrame:
    """Derive ``cashflow_by_year`` from a monthly statement to avoid rescanning the ledger."""
    sum_exprs = {name: f"sum({name})" for name in _MEASURES}
    return aggregate(monthly, ["household_id", "year"], **sum_exprs)


def cashflow_rollup(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute yearly totals at ``depth`` 0 (all), 1 (type), 2 (category) and 3 (account name)."""
    account_totals = partial_account_totals(ledger, accounts, YEAR).selectExpr(
        "*",
        f"{codes.TYPE_NAME} AS type",
        f"{codes.CATEGORY_NAME} AS category",
        "account_name AS account",
    )
    year_keys = ["household_id", "year"]
    levels = ["type", "category", "account"]
    measures = ["entries", "reality", "forecast"]
    subtotals = account_totals.groupingSets(
        [year_keys + levels[:depth] for depth in range(len(levels) + 1)],
        *year_keys,
        *levels,
    ).agg(*(F.sum(name).alias(name) for name in measures))
    return subtotals.selectExpr(
        *year_keys,
        " + ".join(f"int({level} IS NOT NULL)" for level in levels) + " AS depth",
        *(f"coalesce({level}, '') AS {level}" for level in levels),
        *measures,
    )


def spending_mix(
    ledger: DataFrame, accounts: DataFrame, window_months: int = 12
) -> DataFrame:
    """Compute each cost category's share of revenue over a rolling ``window_months`` window."""
    cost_cols = [name.lower() for name in codes.COST_CATEGORIES.values()]
    monthly = aggregate(
        partial_account_totals(filter_actuals(ledger), accounts, MONTH),
        ["household_id", "month_start"],
        active_months="1",
        revenues=f"sum(IF({codes.IS_REVENUE}, amount, 0))",
        **{name: _MEASURES[name] for name in cost_cols},
    )
    window = f"(PARTITION BY household_id ORDER BY month_start ROWS {window_months - 1} PRECEDING)"
    rolling_totals = fill_periods(monthly, "household_id", "month_start").selectExpr(
        "household_id",
        "month_start",
        f"int(sum(active_months) OVER {window}) AS active_months",
        *(f"sum({name}) OVER {window} AS {name}" for name in ("revenues", *cost_cols)),
    )
    share_exprs = {
        f"{name}_share": ratio(f"-{name}", "greatest(revenues, 0)", 4)
        for name in cost_cols
    }
    return with_expressions(rolling_totals, **share_exprs).drop(*cost_cols)


def top_cost_accounts(
    ledger: DataFrame, accounts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` accounts by spending per household and year."""
    year_keys = ["household_id", "year"]
    prior_year_window = (
        "(PARTITION BY household_id, account_id ORDER BY year "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    costs = partial_account_totals(filter_actuals(ledger), accounts, YEAR).filter(
        codes.IS_COST
    )
    spending = (
        aggregate(
            costs,
            [*year_keys, "account_id", "account_name AS account"],
            spent="-sum(amount)",
        )
        .selectExpr("*", f"sum(spent) OVER {prior_year_window} AS spent_before")
        .filter("spent > 0")
    )
    return (
        top_per_key(spending, year_keys, "spent DESC, account_id", top_n)
        .join(aggregate(spending, year_keys, total="sum(spent)"), year_keys)
        .withColumn("share", expr(ratio("spent", "total", 4)).cast("decimal(5,4)"))
        .select(
            *year_keys,
            "place",
            "account_id",
            "account",
            "spent",
            "share",
            "spent_before",
        )
    )


def spending_percentiles(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate monthly spending percentiles across households, per year and cost category."""
    return approximate_quantiles(
        monthly_spending(ledger, accounts),
        ["year(month_start) AS year", "category_code"],
        "spent",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
