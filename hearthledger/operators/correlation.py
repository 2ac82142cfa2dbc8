"""Pairwise correlations between the series in each group, using block matrix multiplication.

The input has one row per series: ``group``, ``id``, ``days`` and ``values``. A self-join on day
would produce a row per pair and day. Instead, each group is split into tiles with a bounded number
of series, and each task multiplies one pair of tiles. Large groups increase the task count rather
than the task size, and per-pair rows are only emitted for the pairs the caller requested.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.matrices import series_matrix, register_pickle_by_value
from hearthledger.operators.rows import aggregate
from hearthledger.operators.sizing import spread
from hearthledger.sources.scratch import materialize

TILE_SIZE = 512

# Below this fraction of the sum of squares, cancellation makes a variance from raw sums unreliable.
_CANCELLATION_TOLERANCE = 1e-6


class _Block(NamedTuple):
    """Correlations between two tiles. ``wanted`` selects unique pairs with enough shared days."""

    left_ids: np.ndarray
    right_ids: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray
    wanted: np.ndarray


def pairwise_correlation(
    series: DataFrame,
    min_days: int,
    tile_size: int = TILE_SIZE,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each pair ``a < b`` in a group over their shared days.

    Pairs with fewer than ``min_days`` shared days are excluded. The correlation is null if either
    series is constant on those days. ``at_least`` sets a minimum correlation, applied in each task.
    """

    def compute_pairs(tiles: pa.Table) -> pa.Table:
        block = _correlate_block(tiles, min_days)
        meets_threshold = at_least is None or block.correlation >= at_least
        left, right = np.nonzero(block.wanted & meets_threshold)
        ids = block.left_ids[left], block.right_ids[right]
        return pa.table(
            {
                "group": pa.repeat(tiles["group"][0], len(left)),
                "a": np.minimum(*ids),
                "b": np.maximum(*ids),
                "shared_days": block.shared_days[left, right].astype(np.int64),
                "correlation": pa.array(
                    block.correlation[left, right], from_pandas=True
                ),
            }
        )

    schema = "group bigint, a bigint, b bigint, shared_days bigint, correlation double"
    return _for_each_block(series, min_days, tile_size, compute_pairs, schema)


def correlated_links(
    series: DataFrame, min_days: int, threshold: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Summarise the graph of pairs with correlation >= ``threshold`` without emitting its edges.

    Each block emits one row per linked ``id``, with its degree in that block (``links``) and the
    minimum id in its connected component (``reaches``). This preserves degrees and connectivity.
    """

    def compute_components(tiles: pa.Table) -> pa.Table:
        block = _correlate_block(tiles, min_days)
        left, right = np.nonzero(block.wanted & (block.correlation >= threshold))
        endpoints = np.concatenate([block.left_ids[left], block.right_ids[right]])
        ids, nodes, degrees = np.unique(
            endpoints, return_inverse=True, return_counts=True
        )
        neighbours = np.roll(nodes, len(left))
        labels = np.arange(len(ids))
        while (labels[nodes] != labels[neighbours]).any():
            np.minimum.at(labels, nodes, labels[neighbours])
            labels = labels[labels]
        return pa.table({"id": ids, "links": degrees, "reaches": ids[labels]})

    schema = "id bigint, links bigint, reaches bigint"
    return _for_each_block(series, min_days, tile_size, compute_components, schema)


def _for_each_block(
    series: DataFrame,
    min_days: int,
    tile_size: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    series = materialize(series.where(f"size(days) >= {min_days}"), "series")
    tile_counts = aggregate(series, ["group"], tiles=f"ceil(count(*) / {tile_size})")
    replicated = (
        lookup_join(series, tile_counts, ["group"])
        .selectExpr("*", "pmod(xxhash64(id), tiles) AS tile")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr(
            *series.columns,
            "least(tile, other) AS left_tile",
            "greatest(tile, other) AS right_tile",
            "tile <= other AS is_left",
            "tile >= other AS is_right",
        )
    )
    block_keys = ["group", "left_tile", "right_tile"]
    return (
        spread(replicated, *block_keys).groupBy(*block_keys).applyInArrow(func, schema)
    )


def _correlate_block(tiles: pa.Table, min_days: int) -> _Block:
    matrix = series_matrix(tiles, np.nan)
    ids = tiles["id"].to_numpy()
    is_left = tiles["is_left"].to_numpy()
    is_right = tiles["is_right"].to_numpy()
    left, right = matrix[is_left], matrix[is_right]
    # Centre each series to limit precision loss in the sums below, whichever days a pair shares.
    centred = np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
    x, y = centred[is_left], centred[is_right].T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T

    shared_days = has_x @ has_y
    pair_mask = shared_days >= min_days
    if (is_left & is_right).any():
        pair_mask = np.triu(pair_mask, 1)

    sum_x, sum_y = x @ has_y, has_x @ y
    sum_sq_x, sum_sq_y = x**2 @ has_y, has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_x = sum_sq_x - sum_x**2 / shared_days
        scatter_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y - sum_x * sum_y / shared_days) / np.sqrt(
            scatter_x * scatter_y
        )

    unstable = (scatter_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        scatter_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in zip(*np.nonzero(pair_mask & unstable)):
        correlation[i, j] = _centred_correlation(left[i], right[j])
    return _Block(
        ids[is_left], ids[is_right], shared_days, np.clip(correlation, -1, 1), pair_mask
    )


def _centred_correlation(x: np.ndarray, y: np.ndarray) -> float:
    shared = np.isfinite(x) & np.isfinite(y)
    x, y = x[shared], y[shared]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan


register_pickle_by_value(__name__)
