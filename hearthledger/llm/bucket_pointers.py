"""Sort suffixes to a fixed depth by bucket-pointer refinement.

See Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from hearthledger.llm.arrays import run_start_mask
from hearthledger.llm.hashing import uint64_windows

_INITIAL_DEPTH = 8


def find_repeated_suffixes(
    data: bytes, suffix_lengths: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes with a repeated ``depth``-byte prefix, and their bucket pointers.

    ``suffix_lengths`` bounds the suffix at each position, so ``data`` can hold multiple strings.

    Suffixes are first bucketed by their leading bytes, each with a pointer to its bucket's start in
    the suffix array. Each pass sorts a bucket by the pointers at a later offset, which represent
    prefixes of the depth sorted so far. Pointers are updated in place, so the depth doubles with
    each pass. Suffixes in singleton buckets are unique and are dropped.
    """
    sorted_depth = min(_INITIAL_DEPTH, depth)
    suffixes = np.flatnonzero(suffix_lengths >= sorted_depth)
    keys = uint64_windows(data)[suffixes].byteswap() >> np.uint64(64 - 8 * sorted_depth)
    pointers = np.zeros(len(data), np.int64)
    while True:
        suffixes = _refine_buckets(suffixes, keys, pointers)
        step = min(sorted_depth, depth - sorted_depth)
        if not step:
            return suffixes, pointers[suffixes]
        sorted_depth += step
        suffixes = suffixes[suffix_lengths[suffixes] >= sorted_depth]
        keys = pointers[suffixes] << 32 | pointers[suffixes + step]


def _refine_buckets(
    suffixes: np.ndarray, keys: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Split buckets by ``keys``, update ``pointers`` in place and return non-singleton suffixes."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_bucket_start = run_start_mask(keys[order])
    positions = np.arange(len(suffixes))
    old_starts = np.maximum.accumulate(positions * run_start_mask(pointers[suffixes]))
    pointers[suffixes] += (
        np.maximum.accumulate(positions * is_bucket_start) - old_starts
    )
    return suffixes[~(is_bucket_start & np.roll(is_bucket_start, -1))]
