"""Point-in-time buy and sell levels for every date in a stock's history.

Whether a past date defines a level depends on its return up to the evaluation date, so a running
aggregate cannot compute the levels, and a self-join would be quadratic. Instead, each stock is
processed as one group, bounded by the number of dates, and candidate purchase dates are tested in
score order against all later dates. Each date takes its level from the first candidate that meets
the return threshold, and most are resolved by the first few candidates.
"""

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hearthledger.operators.matrices import register_pickle_by_value

_MONEY_COLUMNS = ["adjusted_cents", "paid_before", "paid_by"]
_CANDIDATE_BATCH_SIZE = 64
# The maximum amount for overflow-safe int64 arithmetic, and the exclusive limit on stored returns.
_SAFE_AMOUNT, _TOO_LARGE = 10**15, 10**18


def running_levels(
    df: DataFrame, passthrough_columns: Sequence[str], buy_max: float, sell_min: float
) -> DataFrame:
    """Return ``passthrough_columns`` and unrounded ``score``, ``buy_when_under``, ``sell_when_over``.

    ``df`` has one row per ``stock_id`` and ``b_date``, with ``score``, ``adjusted_cents`` and
    cumulative dividends in cents, excluding (``paid_before``) and including (``paid_by``) that day.
    """
    df = df.select(
        *dict.fromkeys(
            [*passthrough_columns, "stock_id", "b_date", "score", *_MONEY_COLUMNS]
        )
    )
    schema = StructType([*df.schema]).add("buy_when_under", "double")
    buy_max_pct = math.floor(Decimal(str(buy_max)) * 100)
    sell_min_pct = math.ceil(Decimal(str(sell_min)) * 100)
    return df.groupBy("stock_id").applyInArrow(
        lambda table: _with_levels(table, buy_max_pct, sell_min_pct),
        schema.add("sell_when_over", "double"),
    )


def _with_levels(table: pa.Table, buy_max_pct: int, sell_min_pct: int) -> pa.Table:
    table = table.sort_by("b_date")
    scores = table["score"].to_numpy()
    years = pc.year(table["b_date"]).to_numpy()
    has_price = table["adjusted_cents"].is_valid().to_numpy()
    amounts = np.array([table[name].fill_null(0).to_numpy() for name in _MONEY_COLUMNS])
    prices, paid_before, paid_by = amounts.astype(
        object if abs(amounts).max() > _SAFE_AMOUNT else int
    )

    def compute_levels(
        candidates: np.ndarray, meets_threshold: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        levels = np.full(len(table), np.nan)
        pending_idx = np.flatnonzero(has_price)
        while len(pending_idx) and len(
            candidates := candidates[candidates <= pending_idx[-1]]
        ):
            buy_idx = candidates[:_CANDIDATE_BATCH_SIZE, None]
            candidates = candidates[_CANDIDATE_BATCH_SIZE:]
            dividends = 100 * _divide_half_up(
                paid_by[pending_idx] - paid_before[buy_idx], 100
            )
            gain = prices[pending_idx] + dividends - prices[buy_idx]
            return_pct = _divide_half_up(100 * gain, prices[buy_idx])
            annualized_pct = _divide_half_up(
                return_pct, np.maximum(years[pending_idx] - years[buy_idx] + 1, 1)
            )
            matches = (
                (buy_idx <= pending_idx)
                & meets_threshold(annualized_pct)
                & (abs(return_pct) < _TOO_LARGE)
            )
            has_match = matches.any(axis=0)
            levels[pending_idx[has_match]] = scores[
                buy_idx[matches.argmax(axis=0)[has_match], 0]
            ]
            pending_idx = pending_idx[~has_match]
        return pa.array(levels, from_pandas=True)

    valid_idx = np.flatnonzero(~np.isnan(scores) & (prices > 0))
    sorted_idx = valid_idx[np.argsort(scores[valid_idx])]
    table = table.append_column(
        "buy_when_under", compute_levels(sorted_idx, lambda pct: pct <= buy_max_pct)
    )
    return table.append_column(
        "sell_when_over",
        compute_levels(sorted_idx[::-1], lambda pct: pct >= sell_min_pct),
    )


def _divide_half_up(
    numerators: np.ndarray, denominators: np.ndarray | int
) -> np.ndarray:
    """Divide by positive denominators and round to integers, with ties away from zero."""
    return np.sign(numerators) * (
        (2 * abs(numerators) + denominators) // (2 * denominators)
    )


register_pickle_by_value(__name__)
