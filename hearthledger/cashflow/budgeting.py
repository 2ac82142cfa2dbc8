"""Budget forecasting and household segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthledger.cashflow import codes
from hearthledger.cashflow.ledger import (
    YEAR,
    partial_account_totals,
    filter_actuals,
    monthly_spending,
)
from hearthledger.operators.kmeans import cluster
from hearthledger.operators.rows import aggregate
from hearthledger.sources.scratch import materialize

_SERIES_KEYS = ["household_id", "category_code"]


def forecast_costs(
    ledger: DataFrame,
    accounts: DataFrame,
    year: int,
    closed_months: int,
    min_months: int = 6,
) -> DataFrame:
    """Forecast each household's spending per cost category and month of ``year``.

    The forecast is the household's median monthly spending in the previous year, multiplied by a
    seasonal index for the category and month. The index is estimated from all households' earlier
    years, because a single household's history is too noisy. Medians make both factors robust to
    one-off purchases and typos. Years with entries in fewer than ``min_months`` months are
    excluded. Actual spending is included for the first ``closed_months`` months.
    """
    yearly = aggregate(
        monthly_spending(ledger, accounts).filter(f"year(month_start) <= {year}"),
        [*_SERIES_KEYS, "year(month_start) AS year"],
        by_month="map_from_entries(collect_list(struct(month(month_start), spent)))",
    ).selectExpr(
        *_SERIES_KEYS,
        "year",
        "size(by_month) AS active_months",
        "transform(sequence(1, 12), month -> coalesce(by_month[month], 0)) AS spent",
        "(double(sort_array(spent)[5]) + sort_array(spent)[6]) / 2 AS level",
    )
    yearly = materialize(yearly, "yearly-spending")
    history = yearly.filter(f"year < {year} AND active_months >= {min_months}")
    actuals = yearly.filter(f"year = {year}").selectExpr(
        *_SERIES_KEYS, "spent AS realised"
    )
    return (
        history.filter(f"year = {year - 1}")
        .join(actuals, _SERIES_KEYS, "left")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .join(broadcast(_seasonal_indices(history)), ["category_code", "month"], "left")
        .selectExpr(
            *_SERIES_KEYS,
            "month",
            f"IF(month <= {closed_months}, coalesce(realised[month - 1], 0), NULL) AS actual",
            "greatest(level, 0) * greatest(coalesce(season, 1), 0) AS predicted",
        )
    )


def household_segments(
    ledger: DataFrame, accounts: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Cluster households by each cost category's share of their total spending."""
    spend_exprs = {
        name.lower(): f"greatest(-sum(IF(category_code = {code}, amount, 0)), 0)"
        for code, name in codes.COST_CATEGORIES.items()
    }
    costs = partial_account_totals(filter_actuals(ledger), accounts, YEAR).filter(
        codes.IS_COST
    )
    total = f"({' + '.join(spend_exprs)})"
    features = (
        aggregate(costs, ["household_id"], **spend_exprs)
        .filter(f"{total} > 0")
        .selectExpr(
            "household_id",
            *(f"{name} / {total} AS {name}_share" for name in spend_exprs),
        )
    )
    return cluster(features, features.columns[1:], num_segments).withColumnRenamed(
        "cluster", "segment"
    )


def _seasonal_indices(yearly: DataFrame) -> DataFrame:
    """Compute the median ratio of monthly spending to the yearly level (12 rows per category)."""
    monthly = yearly.filter("level > 0").selectExpr(
        "category_code", "level", "posexplode(spent) AS (position, amount)"
    )
    median_expr = "percentile_approx(amount / level, 0.5)"
    return aggregate(
        monthly, ["category_code", "position + 1 AS month"], season=median_expr
    )
