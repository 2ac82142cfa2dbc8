"""K-means clustering for low-dimensional points with features between 0 and 1.

Lloyd's algorithm is sensitive to initialisation, and each restart would cost dozens of passes over
the data. Restarts therefore run on a coarse histogram of the points, and only the best result is
refined on the full dataset, which then takes one or two passes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from hearthledger.operators.rows import aggregate
from hearthledger.sources.scratch import materialize

# Bins per axis. The histogram has at most (_GRID_SIZE + 1) ** dimensions rows for any input size.
_GRID_SIZE = 32
_MAX_DIMENSIONS = 3
_RESTARTS = 16
_MAX_ITERATIONS = 200

# Points whose squared distance is below this differ only by rounding error.
_SAME_POINT_TOLERANCE = 1e-26


def cluster(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float = 1e-3
) -> DataFrame:
    """Add a ``cluster`` label from 0 to ``k - 1``. All are used, given enough distinct points.

    Converges when every centre moves by less than ``tolerance`` in an iteration.
    """
    if len(features) > _MAX_DIMENSIONS:
        raise ValueError(f"at most {_MAX_DIMENSIONS} coordinates are supported")
    points = materialize(points, "points")
    mean_expr = f"array({', '.join(f'avg({name})' for name in features)})"
    bin_exprs = [f"floor({name} * {_GRID_SIZE})" for name in features]
    histogram = sorted(
        aggregate(points, bin_exprs, mean=mean_expr, weight="count(*)").collect()
    )
    if not histogram:
        return points.selectExpr("*", "0 AS cluster")

    centres = _best_initial_centres(
        np.array([row.mean for row in histogram]),
        np.array([row.weight for row in histogram], dtype=float),
        k,
    )
    for _ in range(_MAX_ITERATIONS):
        centres = _add_furthest_centres(points, features, centres, k)
        assigned = points.selectExpr(
            "*", f"{_nearest_centre(features, centres)}.number AS cluster"
        )
        clusters = sorted(aggregate(assigned, ["cluster"], mean=mean_expr).collect())
        means = np.array([row.mean for row in clusters])
        if (
            len(means) == len(centres)
            and np.linalg.norm(means - centres, axis=1).max() < tolerance
        ):
            return assigned
        centres = means
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} steps")


def _nearest_centre(features: Sequence[str], centres: np.ndarray) -> str:
    """Build a SQL struct of the nearest centre's squared ``distance`` and index (``number``)."""
    candidates = []
    for index, centre in enumerate(centres.tolist()):
        distance = " + ".join(
            f"pow({name} - {x!r}D, 2)" for name, x in zip(features, centre)
        )
        candidates.append(f"struct({distance} AS distance, {index} AS number)")
    return f"array_min(array({', '.join(candidates)}))"


def _add_furthest_centres(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, k: int
) -> np.ndarray:
    """Repeatedly add the point furthest from its nearest centre, up to ``k`` centres."""
    while len(centres) < k:
        candidate = f"{_nearest_centre(features, centres)}.distance, array({', '.join(features)})"
        distance, point = points.selectExpr(f"max(struct({candidate}))").first()[0]
        if distance < _SAME_POINT_TOLERANCE:
            break
        centres = np.vstack([centres, point])
    return centres


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the sorted centres of the lowest-inertia weighted k-means++ run on the histogram."""
    rng = np.random.default_rng(0)
    runs = [
        _run_kmeans(points, weights, min(k, len(points)), rng) for _ in range(_RESTARTS)
    ]
    best = min(
        runs,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )
    return np.array(sorted(best.tolist()))


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, seed_weights = points[:0], weights
    while len(centres) < k and seed_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(points, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * _squared_distances(points, centres).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        membership = (labels == np.unique(labels)[:, None]) * weights
        previous = centres
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
        if np.array_equal(previous, centres):
            break
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)
