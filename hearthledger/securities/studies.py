"""Statistical analyses that evaluate the mart's value score and valuation multiples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.functions.exact import to_cents, from_cents
from hearthledger.operators.quantiles import approximate_quantiles
from hearthledger.operators.rows import (
    aggregate,
    with_pushdown_barrier,
    with_expressions,
)
from hearthledger.securities.signals import value_score

_FEATURES = ["score", "roe", "debt_percent"]
_TARGET = "change_percent_pa"
_MODEL_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "coefficient": pa.float64(),
        "n": pa.int64(),
        "rmse": pa.float64(),
    }
)

# Selects the same month one year later. Assumes one row per stock and month.
NEXT_YEAR_WINDOW = (
    "(PARTITION BY stock_id ORDER BY year(b_date) * 12 + month(b_date) "
    "RANGE BETWEEN 12 FOLLOWING AND 12 FOLLOWING)"
)


def score_forward_returns(month_end_mart: DataFrame) -> DataFrame:
    """Aggregate 12-month forward price returns by year and integer score band.

    ``month_end_mart`` must have one row per stock and month, with a positive price.
    """
    observations = value_score(month_end_mart).selectExpr(
        "year(b_date) AS year",
        "int(floor(score)) AS score_band",
        "price",
        f"max(price) OVER {NEXT_YEAR_WINDOW} AS later_price",
    )
    return aggregate(
        observations.filter("score_band IS NOT NULL AND later_price IS NOT NULL"),
        ["year", "score_band"],
        observations="count(*)",
        winners="count_if(later_price > price)",
        mean_return="avg(double(later_price) / double(price) - 1)",
    )


def valuation_percentiles(mart: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of positive P/E ratios per market and year."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    listed_quotes = with_expressions(
        mart.filter("market_id IS NOT NULL"), pe=to_cents("pe")
    )
    percentiles = approximate_quantiles(
        with_pushdown_barrier(listed_quotes, "pe").filter("pe > 0"),
        ["market_id", "year(b_date) AS year"],
        "pe",
        quantiles,
        rank_error=0.002,
    )
    return with_expressions(
        percentiles, **{name: from_cents(name) for name in quantiles}
    )


def fit_return_model(mart: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a ridge regression of annualized return on value score, return on equity and leverage.

    Means and covariances are computed in one pass, then the coefficients and RMSE are derived in
    closed form. ``penalty`` is the L2 weight on the slopes, relative to the sum of squared errors.
    """
    columns = [*_FEATURES, _TARGET]
    training_df = value_score(mart).selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    )
    upper_idx = np.triu_indices(len(columns))
    covariance_exprs = (
        f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(*upper_idx)
    )
    mean_exprs = (f"avg({name})" for name in columns)
    moments = aggregate(
        with_pushdown_barrier(training_df, *columns).dropna(),
        [],
        n="count(*)",
        means=f"array({', '.join(mean_exprs)})",
        covariances=f"array({', '.join(covariance_exprs)})",
    ).first()
    if not moments.n:
        return mart.sparkSession.createDataFrame(_MODEL_SCHEMA.empty_table())

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_idx] = covariance.T[upper_idx] = moments.covariances
    ridge = penalty / moments.n * np.eye(len(_FEATURES))
    slopes = np.linalg.solve(covariance[:-1, :-1] + ridge, covariance[:-1, -1])
    residual_weights = np.append(-slopes, 1.0)
    rmse = np.sqrt(max(residual_weights @ covariance @ residual_weights, 0.0))
    terms = zip(["intercept", *_FEATURES], [residual_weights @ moments.means, *slopes])
    model = [
        {"term": term, "coefficient": c, "n": moments.n, "rmse": rmse}
        for term, c in terms
    ]
    return mart.sparkSession.createDataFrame(pa.Table.from_pylist(model, _MODEL_SCHEMA))
