"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``, preserving the order of equal keys.

    Sorting values is many times faster than an argsort, so this sorts on each 32-bit half of the
    64-bit keys in turn, with the indices packed into the low bits.
    """
    indices = np.arange(len(keys))
    order = np.sort((keys << 32 | indices).view(np.uint64)).view(np.int64) & 0xFFFFFFFF
    high_bits = keys & -(1 << 32)
    return (
        order[np.sort(high_bits[order] | indices) & 0xFFFFFFFF]
        if high_bits.any()
        else order
    )


def merge_spans(
    parent_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans per parent ID and return them sorted."""
    offsets = parent_ids.astype(np.int64) << 32
    starts = np.sort(starts + offsets)
    ends = np.sort(ends + offsets)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices with total weight below ``limit``, excluding their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def to_list_array(
    values: np.ndarray | pa.Array, parent_ids: np.ndarray, count: int
) -> pa.ListArray:
    """Group ``values`` into ``count`` lists by ``parent_ids``, which must be sorted."""
    offsets = np.searchsorted(parent_ids, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
