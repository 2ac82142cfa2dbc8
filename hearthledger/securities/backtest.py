"""Backtest the signal bands against forward returns using ``point_in_time`` data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from hearthledger.functions.exact import from_cents
from hearthledger.operators.asof import MIN_DATE, as_of_join
from hearthledger.operators.rows import aggregate, with_expressions, first_per_key
from hearthledger.securities.dividends import DividendWindow, dividend_history
from hearthledger.securities.point_in_time import YEAR_DAYS
from hearthledger.securities.prices import BY_DAY
from hearthledger.securities.studies import NEXT_YEAR_WINDOW
from hearthledger.settings import BUY_MAX_RETURN, SELL_MIN_RETURN

# Candidate thresholds for the grid search; the fixed baseline thresholds are always included too.
BUY_MAX_CANDIDATES = (-0.2, -0.1, 0.0, 0.1, 0.4)
SELL_MIN_CANDIDATES = (-0.2, -0.1, 0.1, 0.2, 0.4)

# Annual returns from 12 consecutive month ends overlap, giving about one independent observation.
_MONTHS = 12
# Maximum staleness, in days, of a close used as the price one year ago.
_MAX_STALE_DAYS = 14


def replay_signals(daily_bands: DataFrame) -> DataFrame:
    """Simulate positions by buying at a band ``ratio`` of 1 or more and selling at -1 or less.

    Trades execute on the stock's next trading day, and open positions end on its last one. A
    position is held exactly while the latest signal is a buy, so no sequential pass is needed.
    """
    signal = "CASE WHEN ratio >= 1 THEN true WHEN ratio <= -1 THEN false END"
    preceding_window = f"({BY_DAY} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    states = with_expressions(
        daily_bands,
        held=f"coalesce(last({signal}) IGNORE NULLS OVER {preceding_window}, false)",
    )
    transitions = with_expressions(
        states,
        traded=f"held <> lag(held, 1, false) OVER ({BY_DAY})",
        is_last=f"lead(b_date) OVER ({BY_DAY}) IS NULL",
        day="struct(b_date, adjusted_cents, held)",
    ).filter("traded OR is_last")
    intervals = with_expressions(
        transitions, ending=f"coalesce(lead(day) OVER ({BY_DAY}), day)"
    )
    return intervals.filter("traded AND held").selectExpr(
        "stock_id",
        "market_id",
        "b_date AS buy_date",
        "IF(ending.held, NULL, ending.b_date) AS sell_date",
        "ending.b_date AS end_date",
        "adjusted_cents AS buy_cents",
        "ending.adjusted_cents AS end_cents",
    )


def position_outcomes(
    positions: DataFrame, dividends: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute each position's ``dividends``, total ``growth`` and benchmark ``index_growth``."""
    endpoints = positions.selectExpr(
        "*", "stack(2, true, buy_date, false, end_date) AS (is_buy, day)"
    )
    remaining_dividends = dividend_history(
        dividends, ahead=DividendWindow(MIN_DATE, "record_day + 1")
    )
    index_levels = index.filter("obs_value > 0").selectExpr(
        "market_id", "obs_day AS valid_from", "double(obs_value) AS level"
    )
    with_dividends = as_of_join(endpoints, "stock_id", "day", [remaining_dividends])
    return aggregate(
        as_of_join(with_dividends, "market_id", "day", [index_levels], like=endpoints),
        positions.columns,
        paid="sum(IF(is_buy, 1, -1) * coalesce(ahead, 0))",
        index_growth="max(IF(is_buy, NULL, level)) / max(IF(is_buy, level, NULL))",
    ).selectExpr(
        "stock_id",
        "buy_date",
        "sell_date",
        "end_date",
        f"{from_cents('paid')} AS dividends",
        "try_divide(end_cents + paid, buy_cents) AS growth",
        "index_growth",
    )


def with_past_year(point_in_time_mart: DataFrame) -> DataFrame:
    """Add what buying a year earlier, at ``past_year_score``, has given as ``past_year_return``."""
    lookback_window = (
        f"({BY_DAY} RANGE BETWEEN UNBOUNDED PRECEDING AND {YEAR_DAYS} PRECEDING)"
    )
    with_prior_year = with_expressions(
        point_in_time_mart,
        past=f"last(struct(b_date, adjusted_cents, score)) OVER {lookback_window}",
    )
    gain = "adjusted_cents + coalesce(year_dividends, 0) - past.adjusted_cents"
    is_recent = f"past.b_date >= b_date - {YEAR_DAYS + _MAX_STALE_DAYS}"
    return with_expressions(
        with_prior_year,
        past_year_score="past.score",
        past_year_return=f"IF({is_recent}, try_divide({gain}, past.adjusted_cents), NULL)",
    )


def tune_signal_thresholds(
    history: DataFrame,
    validation_start: date,
    buy_candidates: Sequence[float] = BUY_MAX_CANDIDATES,
    sell_candidates: Sequence[float] = SELL_MIN_CANDIDATES,
    standard_errors: float = 2.0,
) -> DataFrame:
    """Grid-search thresholds per market before ``validation_start`` and validate out of sample.

    ``history`` is the output of ``with_past_year``. A past day contributes to a band based on its
    one-year forward return. That is computed once, so all threshold pairs run in a single pass.

    At each month end, every threshold pair yields a band position clamped to [-1, 1]. A pair's
    skill is the correlation of that position with the one-year forward return. It is compared with
    the fixed baseline pair on the month ends where both have a band. To avoid leakage, training
    only uses returns that are known before validation starts.

    A market keeps the baseline unless another pair's skill exceeds both the baseline's and zero by
    more than ``standard_errors``, over more than two years' worth of month-end observations.
    """
    buy_thresholds = sorted({BUY_MAX_RETURN, *buy_candidates})
    sell_thresholds = sorted({SELL_MIN_RETURN, *sell_candidates})
    is_training = f"compared AND outcome_day < DATE'{validation_start}'"
    is_validation = f"compared AND b_date >= DATE'{validation_start}'"
    results = aggregate(
        _threshold_trials(history, buy_thresholds, sell_thresholds),
        ["market_id", "buy_max", "sell_min"],
        tuned=f"buy_max <> {BUY_MAX_RETURN}D OR sell_min <> {SELL_MIN_RETURN}D",
        training_observations=f"count_if({is_training})",
        training_skill=_position_correlation("position", is_training),
        validation_observations=f"count_if({is_validation})",
        validation_skill=_position_correlation("position", is_validation),
        fixed_training_skill=_position_correlation("fixed_position", is_training),
        fixed_validation_skill=_position_correlation("fixed_position", is_validation),
    )
    error_margin = f"{standard_errors}D / sqrt(training_observations / {_MONTHS})"
    improvement = f"""CASE
        WHEN NOT tuned THEN 0
        WHEN training_observations > {2 * _MONTHS}
            THEN round(training_skill - greatest(fixed_training_skill, 0) - {error_margin}, 9)
    END"""
    baseline_distance = (
        f"abs(buy_max - {BUY_MAX_RETURN}D) + abs(sell_min - {SELL_MIN_RETURN}D)"
    )
    return first_per_key(
        results,
        ["market_id"],
        f"{improvement} DESC, {baseline_distance}, buy_max, sell_min",
    )


def _threshold_trials(
    history: DataFrame,
    buy_thresholds: Sequence[float],
    sell_thresholds: Sequence[float],
) -> DataFrame:
    """Return position, baseline position and forward return per month end and threshold pair."""

    def position_sql(buy_level: str, sell_level: str) -> str:
        ratio = (
            f"({buy_level} + {sell_level} - 2 * score) / ({sell_level} - {buy_level})"
        )
        return f"IF({sell_level} <> {buy_level}, greatest(least({ratio}, 1), -1), NULL)"

    buy_levels = ", ".join(
        f"{value}D, {_running_level('min', '<=', value)}" for value in buy_thresholds
    )
    sell_levels = ", ".join(
        f"{value}D, {_running_level('max', '>=', value)}" for value in sell_thresholds
    )
    daily_levels = history.filter("market_id IS NOT NULL").selectExpr(
        "*",
        f"map({buy_levels}) AS buy_levels",
        f"map({sell_levels}) AS sell_levels",
        f"coalesce(lead(b_date) OVER ({BY_DAY}) > last_day(b_date), true) AS is_month_end",
    )
    baseline_position = position_sql(
        f"buy_levels[{BUY_MAX_RETURN}D]", f"sell_levels[{SELL_MIN_RETURN}D]"
    )
    return (
        daily_levels.filter("is_month_end")
        .selectExpr(
            "*",
            f"max(past_year_return) OVER {NEXT_YEAR_WINDOW} AS outcome",
            f"max(b_date) OVER {NEXT_YEAR_WINDOW} AS outcome_day",
        )
        .filter("score IS NOT NULL AND outcome IS NOT NULL")
        .selectExpr(
            "*",
            f"{baseline_position} AS fixed_position",
            "explode(buy_levels) AS (buy_max, buy)",
        )
        .selectExpr("*", "explode(sell_levels) AS (sell_min, sell)")
        .selectExpr("*", f"{position_sql('buy', 'sell')} AS position")
        .selectExpr("*", "position + fixed_position IS NOT NULL AS compared")
    )


def _running_level(agg_func: str, comparison_op: str, threshold: float) -> str:
    """Build SQL for the running min or max score of days whose forward return met the threshold."""
    meets_threshold = f"past_year_return {comparison_op} {threshold}D"
    return f"{agg_func}(IF({meets_threshold}, past_year_score, NULL)) OVER ({BY_DAY})"


def _position_correlation(position_col: str, predicate: str) -> str:
    """Build SQL correlating position and outcome over matching rows; null if either is constant."""
    filter_clause = f"FILTER (WHERE {predicate})"
    return (
        f"try_divide(covar_pop({position_col}, outcome) {filter_clause}, "
        f"stddev_pop({position_col}) {filter_clause} * stddev_pop(outcome) {filter_clause})"
    )
