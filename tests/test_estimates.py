"""Validate jobs with no SQL equivalent by defining equation, error bound or held-out score."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from hearthledger import sql_models
from hearthledger.cashflow import jobs as cashflow
from hearthledger.portfolio import jobs as portfolio
from hearthledger.securities import jobs as securities
from tests.awkward import write_edge_case_inputs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    write_inputs,
)

MONTHLY_SPENDING_SQL = """
    SELECT household_id, category_code, year, month, -sum(amount)::BIGINT AS spent FROM model
    WHERE version = 'Reality' AND type = 'Cost' AND year IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return str(sample_dir / "sf0.01")
    return write_edge_case_inputs(str(tmp_path_factory.mktemp("awkward")), seed=5)


def select(input_dir, model_name, query):
    """Run ``query`` in DuckDB, exposing the SQL model ``model_name`` as the CTE ``model``."""
    return connect_duckdb(input_dir).sql(
        f"WITH model AS ({sql_models.build_model_sql(model_name)}) {query}"
    )


def test_costs_compounded_at_growth_factor_equal_returned_amount(spark, data_dir):
    query = """
        SELECT household_id, count(*), sum(cost), sum(proceeds + dividends), list([cost, days])
        FROM (SELECT *, coalesce(sell_date, DATE '2016-06-15') - buy_date AS days FROM model)
        WHERE days > 0 AND cost > 0 AND proceeds IS NOT NULL GROUP BY ALL ORDER BY 1"""
    expected = select(data_dir, "lot_returns", query).fetchall()
    actual = sorted(portfolio.money_weighted_return(spark, data_dir).collect())
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for row, (*_, lots) in zip(actual, expected):
        costs, days = np.array(lots, float).T
        years, returned = days / 365, float(row.returned)
        if row.growth is None:
            assert not costs @ 0.01**years <= returned <= costs @ 100**years
        else:
            assert costs @ row.growth**years == pytest.approx(returned, rel=1e-9)


def test_growth_factor_is_exact_at_one_and_null_out_of_bounds(spark, input_dir):
    sale_prices = ["0.99", "1", "100", "100.01", "10000", "10000.01"]
    lots = [
        (n, 1, 1, "2014-01-01", 100, 0, "2015-01-01", price, 0)
        for n, price in enumerate(sale_prices)
    ]
    result_df = portfolio.money_weighted_return(
        spark, write_inputs(input_dir, st_trades=lots)
    )
    growth = [
        row[1] for row in collect_sorted_rows(result_df, "household_id", "growth")
    ]
    assert growth[1:-1] == pytest.approx([0.01, 1, 1.0001, 100], rel=1e-11)
    assert (growth[0], growth[2], growth[-1]) == (None, 1, None)


def test_rebalance_weights_satisfy_risk_parity(spark, data_dir):
    query = """FROM model WHERE b_date > DATE '2015-06-15' AND log_return IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY stock_id) >= 60"""
    returns = select(data_dir, "closes", query).df()
    returns = returns.pivot(
        index="b_date", columns="stock_id", values="log_return"
    ).fillna(0)
    query = (
        "SELECT DISTINCT household_id, stock_id FROM st_trades WHERE sell_date IS NULL"
    )
    holdings = [
        row
        for row in connect_duckdb(data_dir).sql(query).fetchall()
        if row[1] in returns
    ]

    actual = portfolio.rebalance_weights(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in actual), holdings)
    rows_by_household = defaultdict(list)
    for row in actual:
        rows_by_household[row.household_id].append(row)
    for rows in rows_by_household.values():
        holding_returns = returns[[row.stock_id for row in rows]].to_numpy()
        weights = np.array([row.weight for row in rows])
        risk_contributions = weights * (
            (holding_returns.T @ holding_returns + 0.01 * np.eye(len(rows))) @ weights
        )
        assert {row.stocks for row in rows} == {len(rows)}
        assert np.abs(weights).sum() == weights.sum() == pytest.approx(1)
        assert risk_contributions == pytest.approx(risk_contributions.mean(), rel=1e-9)


def test_category_predictions_outperform_majority_class_baseline(spark, sample_dir):
    input_dir = str(sample_dir / "sf0.01")
    query = "FROM model WHERE version = 'Reality' AND note <> '' AND year IS NOT NULL"
    entries = (
        select(input_dir, "named_entries", query).df().eval("is_cost = amount < 0")
    )
    train_entries = entries.query("year < 2015")
    test_entries = entries.query("year >= 2015")
    majority_classes = train_entries.groupby("is_cost").category_code.agg(
        lambda codes: codes.mode()[0]
    )
    baseline_errors = (
        test_entries.is_cost.map(majority_classes) != test_entries.category_code
    ).sum()

    predictions = cashflow.predict_category(spark, input_dir).toPandas()
    assert len(predictions) == len(test_entries)
    assert (
        predictions.predicted_code != predictions.actual_code
    ).sum() <= baseline_errors / 2
    assert predictions.confidence.between(0, 1).all()


def test_predictions_ignore_case_held_out_labels_and_unseen_categories(
    spark, input_dir
):
    train_rows = (
        [("Bakery Brno", -50, 4)] * 3
        + [("Cinema Brno", -50, 6)] * 2
        + [("Pay", 900, 1)]
    )
    test_rows = [
        ("cinema", -50, 6),
        (" CINEMA", -50, 4),
        ("unheard of", 2**62, 2),
        (" ", 0, 5),
    ]
    entries = [
        (
            1,
            str(n),
            amount,
            code,
            note,
            "2014-12-31" if n < len(train_rows) else "2015-01-01",
            1,
        )
        for n, (note, amount, code) in enumerate(train_rows + test_rows)
    ]
    accounts = [(code, 1, "Account", code) for code in range(1, 7)]
    write_inputs(input_dir, tr_transaction=entries, tr_account=accounts)

    lowercase_row, uppercase_row, *unseen_rows = sorted(
        cashflow.predict_category(spark, input_dir).collect()
    )
    assert (lowercase_row.predicted_code, lowercase_row.confidence) == (
        6,
        uppercase_row.confidence,
    )
    assert [row.predicted_code for row in (uppercase_row, *unseen_rows)] == [6, 4, 4]
    assert cashflow.predict_category(spark, input_dir, as_of=date(2010, 1, 1)).isEmpty()


def test_cost_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    input_dir = str(sample_dir / "sf0.01")
    monthly_spending = defaultdict(dict)
    for *key, year, month, spent in select(
        input_dir, "named_entries", MONTHLY_SPENDING_SQL
    ).fetchall():
        monthly_spending[*key, year][month] = spent
    expected_keys = [
        key[:2]
        for key, months in monthly_spending.items()
        if key[2] == 2015 and len(months) >= 6
    ]

    forecasts = cashflow.forecast_costs(spark, input_dir).collect()
    assert_same_rows(
        (r[:3] for r in forecasts),
        [(*key, m) for key in expected_keys for m in range(1, 13)],
    )
    errors = np.zeros(2)
    for *key, month, actual, predicted in forecasts:
        last_year = monthly_spending[*key, 2015]
        assert actual == (
            monthly_spending[*key, 2016].get(month, 0) if month <= 4 else None
        )
        assert 0 <= predicted < np.inf
        if month <= 4:
            scale = max(1, sum(map(abs, last_year.values())) / 12)
            errors += (
                np.abs(np.array([predicted, last_year.get(month, 0)]) - actual) / scale
            )
    assert errors[0] <= 0.95 * errors[1]


def test_cost_forecast_ignores_outliers_and_forecast_year_actuals(spark, input_dir):
    amounts = {f"2015-{month:02}-01": -100 for month in range(1, 13)}
    amounts |= {"2015-12-01": -90_000, "2016-01-01": -7}
    entries = [(1, day, amount, 1, None, day, 1) for day, amount in amounts.items()]
    write_inputs(input_dir, tr_transaction=entries, tr_account=[(1, 1, "Rent", 4)])
    assert collect_sorted_rows(cashflow.forecast_costs(spark, input_dir))[0] == (
        1,
        4,
        1,
        7,
        100.0,
    )


def test_household_segments_converge_to_compact_clusters(spark, sample_dir):
    input_dir = str(sample_dir / "sf0.01")
    spending = select(input_dir, "named_entries", MONTHLY_SPENDING_SQL).df()
    totals = spending.pivot_table(
        "spent", "household_id", "category_code", "sum", 0
    ).clip(lower=0)
    shares = totals.div(totals.sum(axis=1), axis=0).dropna()

    actual = np.array(sorted(cashflow.household_segments(spark, input_dir).collect()))
    assert actual[:, :4] == pytest.approx(shares.reset_index().to_numpy())
    points = actual[:, 1:4]
    segments = actual[:, 4].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assigned_distances = np.linalg.norm(points - centroids[segments], axis=1)
    assert (
        assigned_distances
        <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 0.01
    ).all()
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "job",
    [
        cashflow.spending_percentiles,
        cashflow.predict_category,
        cashflow.forecast_costs,
        cashflow.household_segments,
        portfolio.money_weighted_return,
        portfolio.rebalance_weights,
        securities.valuation_percentiles,
        securities.fit_return_model,
        securities.tune_signal_thresholds,
    ],
)
def test_empty_input_returns_empty_result(spark, input_dir, job):
    assert job(spark, write_inputs(input_dir)).isEmpty()
