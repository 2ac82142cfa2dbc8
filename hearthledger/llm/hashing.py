"""Vectorized 64-bit hashing of words and sliding windows."""

import numpy as np

from hearthledger.llm.arrays import lengths_to_offsets, concat_ranges

# The odd multipliers of the public-domain SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers."""
    values = values * np.uint64(_FIRST)
    values ^= values >> np.uint64(32)
    values *= np.uint64(_SECOND)
    values ^= values >> np.uint64(29)
    return values


def uint64_windows(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def substring_hashes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each of the given substrings, which must be non-empty."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    values = (
        uint64_windows(data)[np.repeat(starts, block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    values += remaining_bytes.astype(np.uint64) * np.uint64(_GOLDEN)
    return np.add.reduceat(mix_bits(values), lengths_to_offsets(block_counts)[:-1])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values in O(log ``width``) passes."""
    values = values.astype(np.uint64, copy=False)
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * np.uint64(pow(_GOLDEN, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[current_width:]
            current_width += 1
    return mix_bits(hashes)


def byte_window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes. Only the high bits are well mixed."""
    num_windows = max(len(data) - width + 1, 0)
    values = np.ascontiguousarray(uint64_windows(data))
    hashes = np.full(num_windows, _GOLDEN, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += (
            values[offset : offset + num_windows]
            & _LOW_BYTE_MASKS[min(width - offset, 8)]
        )
        hashes *= np.uint64(_FIRST)
    return hashes


def window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in every sliding window of ``width`` hashes.

    Identical windows therefore select the same element wherever they occur. Only the high 32 bits
    of each hash are compared, so that the low 32 bits can store the position.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_MASK).view(np.int64)
