"""Test that the point-in-time mart and its backtests are free of look-ahead bias."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from hearthledger.securities import backtest, jobs
from hearthledger.securities.signals import BAND
from hearthledger.sources import tables
from tests.awkward import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_lines,
    collect_sorted_rows,
    write_inputs,
)

SPLIT_YEAR = date(2014, 1, 1)


def test_later_data_does_not_change_historical_rows(spark, tmp_path):
    cutoff = "2015-10-20"
    rows = generate_edge_case_rows(seed=6)
    date_indexes = dict(
        st_price=2, st_report=1, st_dividends=1, exchange_rate=0, st_shares=1
    )
    snapshot_rows = {
        n: [row for row in rows[n] if str(row[i]) <= cutoff]
        for n, i in date_indexes.items()
    }
    snapshot_df = jobs.point_in_time_analysis(
        spark, write_inputs(str(tmp_path / "a"), **rows | snapshot_rows)
    )
    full_df = jobs.point_in_time_analysis(
        spark, write_inputs(str(tmp_path / "b"), **rows)
    )

    expected = snapshot_df.collect()
    assert any(row.ratio is not None for row in expected)
    assert_same_rows(full_df.where(f"b_date <= '{cutoff}'").collect(), expected)


def test_later_stock_split_does_not_change_historical_rows(spark, tmp_path):
    quotes = {"2014-06-02": "10.40", "2015-06-02": "6.10"}
    results = []
    for factor, later_splits in [(1, []), (10, [("2016-01-04", 10)])]:
        input_dir = write_inputs(
            str(tmp_path / str(factor)),
            stock=[
                (
                    1,
                    "AAA",
                    200 * factor,
                    "CZK",
                    "A",
                    1,
                    [("2015-01-05", 2), *later_splits],
                )
            ],
            st_price=[(1, price, day) for day, price in quotes.items()],
            exchange_rate=[(day, "CZK", 1) for day in quotes],
            st_dividends=[(1, day, 1, None, 0, 10 / factor) for day in quotes],
            st_report=[(1, "2014-01-01", 2013, 1, 1, 2000, 1000, 500, 100)],
        )
        results.append(jobs.point_in_time_analysis(spark, input_dir))
    assert collect_sorted_rows(results[0]) == collect_sorted_rows(results[1])
    assert collect_as_lines(results[1], "b_date", "price", "shares", "pe", "dy") == [
        "2014-06-02 10.40 100 10.40 1.9231",
        "2015-06-02 6.10 200 12.20 1.6393",
    ]


def test_reports_dividends_and_returns_apply_only_once_available(spark, input_dir):
    quotes = {"2014-05-15": 10, "2014-05-16": 10, "2015-02-15": 20, "2015-05-18": 11}
    write_inputs(
        input_dir,
        stock=[(1, "AAA", 100, "CZK", "A", 1, None)],
        st_price=[(1, price, day) for day, price in quotes.items()],
        exchange_rate=[(day, "CZK", 1) for day in quotes],
        st_dividends=[(1, day, 1, None, 0, 1) for day in ("2014-05-16", "2015-05-01")],
        st_report=[
            (1, "2014-04-01", 2014, 4, 1, 2000, 1000, 500, 100),
            (1, "2015-01-01", 2014, 1, 1, 2000, 1000, 2000, 800),
        ],
    )
    result_df = jobs.point_in_time_analysis(spark, input_dir, delay_days=45)
    assert collect_as_lines(
        result_df, "b_date", "profit_last_4q", "dy", *BAND, "ratio"
    ) == [
        "2014-05-15 None None None None None None",
        "2014-05-16 100 0.1000 -4.60 -4.60 -4.60 None",
        "2015-02-15 900 0.0500 -4.48 -4.48 -4.48 None",
        "2015-05-18 900 0.0909 -4.60 -2.69 -2.69 -1.00",
    ]
    # As of the last date, the annualized return is 0.15 for the second quote and -0.40 for the third.
    strict_df = jobs.point_in_time_analysis(
        spark, input_dir, None, 45, buy_max=0.14, sell_min=0.15
    )
    assert collect_as_lines(strict_df.where("b_date = '2015-05-18'"), *BAND) == [
        "-4.48 -2.69 -4.60"
    ]


def test_publication_and_share_tables_determine_effective_dates(spark, input_dir):
    write_inputs(
        input_dir,
        stock=[
            (1, "A", 101, "CZK", "A", 1, [("2014-07-09", 2)]),
            (2, "B", 49, None, "B", 1, None),
        ],
        st_price=[
            (1, 10, day) for day in ("2014-07-09", "2014-07-10", "2014-09-01", None)
        ]
        + [
            (stock_id, price, "2014-07-09")
            for stock_id, price in [(2, 10), (2, 3), (3, 5), (4, 0)]
        ],
        st_report=[
            (1, "2014-04-01", 2014, 4, 1, 2000, 1000, 500, 100),
            (1, "2014-07-01", 2014, 4, 2, 2000, 1200, 500, 30),
            (1, "2014-10-01", 2014, 4, 5, 2100, 1300, 500, 30),
        ],
        st_publication=[
            (1, "2014-04-01", 4, day) for day in ("2014-03-01", "2014-09-01", None)
        ]
        + [(1, "2014-07-01", 4, day) for day in ("2014-07-10", "2014-08-10")],
        st_shares=[(1, "2014-07-10", n, None) for n in (70, 80)]
        + [(1, "2014-08-01", 0, None)],
    )
    assert collect_as_lines(jobs.published_results(spark, input_dir)) == [
        "1 2014-07-10 2014-09-01 2014-07-01 2000 1200 30 500",
        "1 2014-09-01 2015-01-29 2014-07-01 2000 1200 130 1000",
        "1 2015-01-29 None 2014-10-01 2100 1300 None None",
    ]
    assert collect_as_lines(jobs.market_capitalisation(spark, input_dir)) == [
        "1 2014-07-09 1 10.00 51 True 510.00 0.51",
        "1 2014-07-10 1 10.00 80 False 800.00 1.0",
        "1 2014-09-01 1 10.00 80 False 800.00 1.0",
        "2 2014-07-09 1 10.00 49 True 490.00 0.49",
        "3 2014-07-09 None 5.00 None True None None",
    ]
    assert collect_as_lines(jobs.market_concentration(spark, input_dir))[0].endswith(
        "2 1000.00 0.51 1.9992"
    )
    analysis_df = jobs.point_in_time_analysis(spark, input_dir).where("stock_id = 1")
    assert collect_as_lines(
        analysis_df, "b_date", "shares", "equity", "profit_last_4q"
    ) == [
        "2014-07-09 51 None None",
        "2014-07-10 80 1200 30",
        "2014-09-01 80 1200 130",
    ]


def test_trades_execute_on_day_after_signal(spark):
    ratios = {
        1: [-1, "0.99", 1, None, 2, -1, 1, "-0.99", 0],
        2: [1, -1, 1],
        3: [0, 1, -1],
        4: [0, 1],
    }
    signals_df = create_df(
        spark,
        "stock_id long, market_id long, b_date date, adjusted_cents long, ratio decimal(18,2)",
        [
            (stock_id, stock_id, f"2016-01-0{day}", 100 * day, ratio)
            for stock_id in ratios
            for day, ratio in enumerate(ratios[stock_id], 1)
        ],
    )
    dividends = [
        (1, f"2016-01-0{day}", 1, None, 0, f"0.0{day}") for day in (3, 4, 4, 7, 8, 9)
    ]
    index_levels = [
        (1, f"2016-01-0{day}", level, "px")
        for day, level in {2: 50, 4: 0, 7: 60}.items()
    ]
    outcomes_df = backtest.position_outcomes(
        backtest.replay_signals(signals_df),
        create_df(spark, tables.DIVIDENDS.columns, dividends),
        create_df(
            spark, tables.INDEX.columns, [*index_levels, (2, "2016-01-03", 5, "px")]
        ),
    )
    assert collect_as_lines(outcomes_df) == [
        "1 2016-01-04 2016-01-07 2016-01-07 0.08 1.77 1.2",
        "1 2016-01-08 None 2016-01-09 0.08 1.135 1.0",
        "2 2016-01-02 2016-01-03 2016-01-03 0.00 1.5 None",
        "3 2016-01-03 None 2016-01-03 0.00 1.0 None",
    ]


def test_backtest_matches_day_by_day_replay(spark, sample_dir):
    input_dir = str(sample_dir / "sf0.001")
    expected = []
    analysis_pdf = (
        jobs.point_in_time_analysis(spark, input_dir).orderBy("b_date").toPandas()
    )
    for stock_id, stock_pdf in analysis_pdf.groupby("stock_id"):
        entry_date, trade_pending = None, False
        for day, ratio in zip(stock_pdf.b_date, stock_pdf.ratio):
            if trade_pending and entry_date:
                expected.append((stock_id, entry_date, day, day))
            if trade_pending:
                entry_date = None if entry_date else day
            trade_pending = ratio is not None and (
                ratio <= -1 if entry_date else ratio >= 1
            )
        if entry_date:
            expected.append((stock_id, entry_date, None, day))
    assert expected
    actual = jobs.backtest_signals(spark, input_dir).collect()
    assert_same_rows([row[:4] for row in actual], expected)


def generate_synthetic_market(
    market_id: int, num_stocks: int, thresholds: tuple[float, float] | None
) -> list:
    """Generate month-end rows whose returns follow the band set by ``thresholds``, or noise if None."""
    rng, rows = np.random.default_rng(market_id), []
    for stock_id in range(1000 * market_id, 1000 * market_id + num_stocks):
        scores = rng.standard_cauchy(60)
        returns = rng.normal(0, 0.3, 60)
        for month in range(12, 60):
            history = list(zip(scores[: month - 11], returns))
            if thresholds:
                buy = min(
                    (score for score, ret in history if ret <= thresholds[0]),
                    default=np.nan,
                )
                sell = max(
                    (score for score, ret in history if ret >= thresholds[1]),
                    default=np.nan,
                )
                if abs(sell - buy) > 0:
                    position = np.clip(
                        (buy + sell - 2 * scores[month]) / (sell - buy), -1, 1
                    )
                    returns[month] = 0.05 * position + rng.normal(0, 0.01)
            day = date(2011 + month // 12, month % 12 + 1, 28)
            rows.append((market_id, stock_id, day, scores[month], *history[-1]))
    return rows


def compute_expected_skill_scores(
    month_ends_pdf: pd.DataFrame, thresholds: tuple[float, float]
) -> list[float]:
    """Compute training and validation skill for the given and the fixed thresholds, row by row."""
    samples = []
    for _, stock_pdf in month_ends_pdf.groupby("stock_id"):
        for row, next_year_row in zip(
            stock_pdf.itertuples(), stock_pdf[12:].itertuples()
        ):
            history = stock_pdf.loc[: row.Index]
            positions = []
            for buy_max, sell_min in (thresholds, (0.2, 0.0)):
                buy = history.past_year_score[history.past_year_return <= buy_max].min()
                sell = history.past_year_score[
                    history.past_year_return >= sell_min
                ].max()
                if abs(sell - buy) > 0:
                    positions.append(
                        np.clip(1 + 2 * (buy - row.score) / (sell - buy), -1, 1)
                    )
            if len(positions) == 2:
                samples.append(
                    (
                        row.b_date,
                        next_year_row.b_date,
                        *positions,
                        next_year_row.past_year_return,
                    )
                )
    samples_pdf = pd.DataFrame(
        samples, columns=["start", "end", "own", "fixed", "outcome"]
    )
    subsets = (
        samples_pdf[samples_pdf.end <= SPLIT_YEAR - timedelta(1)],
        samples_pdf[samples_pdf.start >= SPLIT_YEAR],
    )
    return [
        subset[name].corr(subset.outcome)
        for name in ("own", "fixed")
        for subset in subsets
    ]


def test_tuning_recovers_true_thresholds_without_overfitting_noise(spark):
    true_thresholds = (-0.2, 0.4)
    rows = generate_synthetic_market(
        1, 100, true_thresholds
    ) + generate_synthetic_market(2, 1, true_thresholds)
    rows += [
        row
        for market_id in range(3, 9)
        for row in generate_synthetic_market(market_id, 10, None)
    ]
    df = create_df(
        spark,
        "market_id long, stock_id long, b_date date, score double, past_year_score double, "
        "past_year_return double",
        rows,
    )
    first, *others = sorted(backtest.tune_signal_thresholds(df, SPLIT_YEAR).collect())
    assert (first.buy_max, first.sell_min, first.tuned) == (*true_thresholds, True)
    assert [(row.buy_max, row.sell_min, row.tuned) for row in others] == [
        (0.2, 0.0, False)
    ] * 7

    actual = [first.training_skill, first.validation_skill]
    actual += [first.fixed_training_skill, first.fixed_validation_skill]
    assert actual == pytest.approx(
        compute_expected_skill_scores(
            df.where("market_id = 1").toPandas(), true_thresholds
        )
    )
