"""Shared helpers for operators that run linear algebra on executors.

Each series is a row with ``days`` and ``values`` arrays, bounded in length by the date range.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def series_matrix(
    series: pa.Table, fill_value: float, axis: np.ndarray | None = None
) -> np.ndarray:
    """Build a matrix with a row per series and a column per day in ``axis`` (default: all seen)."""
    days = pc.list_flatten(series["days"]).to_numpy()
    if axis is None:
        axis = np.unique(days)
    row_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    matrix = np.full((len(series), len(axis)), fill_value)
    matrix[row_idx, np.searchsorted(axis, days)] = pc.list_flatten(
        series["values"]
    ).to_numpy()
    return matrix


register_pickle_by_value(__name__)
