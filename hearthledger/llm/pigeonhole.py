"""Hamming-distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m partitions
and assign each a threshold of at least -1, such that the thresholds sum to ``distance - m + 1``.
Two fingerprints within the distance are then within the threshold on at least one partition. Each
fingerprint is indexed by its bits in every partition and gets its own thresholds, so it can skip a
partition where its bucket is large and compensate by probing a wider radius in another.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, expr, lit, map_from_arrays

from hearthledger.llm.staging import stage
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, with_expressions, union_all

BITS = 64

# Approximate cost of shuffling one probe row, measured in candidate comparisons.
_PROBE_COST = 50
# Cost estimates use exact sizes for this many of the largest buckets, and the mean for the rest.
_MAX_TRACKED_BUCKETS = 1 << 16
_ESTIMATE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A subset of the bits, with the sorted ``keys`` and the ``sizes`` of its largest buckets."""

    mask: int
    keys: np.ndarray
    sizes: np.ndarray
    mean_size: float
    max_radius: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost of each threshold from -1 to ``max_radius`` for each fingerprint."""
        costs = np.zeros((len(fingerprints), self.max_radius + 2))
        for radius in range(self.max_radius + 1):
            probes = (fingerprints & self.mask)[:, None] ^ np.array(
                _flip_masks(self.mask, radius)
            )
            positions = np.searchsorted(self.keys, probes)
            is_tracked = np.append(self.keys, 0)[positions] == probes
            sizes = np.where(
                is_tracked, np.append(self.sizes, 0)[positions], self.mean_size
            )
            costs[:, radius + 1] = costs[:, radius] + (_PROBE_COST + sizes).sum(axis=1)
        return costs


def find_hamming_pairs(
    fingerprints: DataFrame, distance: int, max_bucket: int = 1000
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of the distinct ``fingerprint`` values within ``distance`` bits.

    The result may contain duplicate pairs. ``fingerprints`` is read several times. Buckets with
    more than ``max_bucket`` members are split on additional bits, without losing any pairs.
    """
    if not 0 <= distance < BITS // 4:
        raise ValueError(f"the distance must be from 0 to {BITS // 4 - 1}")
    fingerprints = fingerprints.select("fingerprint")
    count, correlations = _bit_correlations(fingerprints)
    masks = partition_bits(correlations, _partition_count(count, distance))
    index = fingerprints.select(
        "fingerprint", explode(_long_array(masks)).alias("mask")
    )
    index = with_expressions(index, value="fingerprint", key="fingerprint & mask")

    partitions = _collect_partition_stats(index, masks, count, distance)
    probes = fingerprints.mapInArrow(
        partial(_generate_probes, partitions, distance),
        "fingerprint long, mask long, value long",
    )
    probes = with_expressions(probes, key="value & mask")
    return union_all(
        [
            _verify_candidates(*sides, distance)
            for sides in _split_skewed_buckets(
                index, probes, distance, max(max_bucket, 2 ** (distance + 1))
            )
        ]
    )


def partition_bits(correlations: np.ndarray, num_partitions: int) -> list[int]:
    """Greedily group the most correlated bits into equal-width partitions and return their masks.

    Grouping correlated bits concentrates skew in one partition, which a fingerprint can then skip.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, masks = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        members: list[int] = []
        for _ in range(len(unassigned) // remaining):
            affinity = abs_correlations[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(int(affinity.argmax())))
        masks.append(_bits_to_mask(members))
    return masks


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return each fingerprint's minimum-cost thresholds that sum to ``distance - len(costs) + 1``.

    ``costs[i][:, t + 1]`` is the cost of threshold t in partition i. Counted from -1, the
    thresholds share a budget of ``distance + 1``, which is allocated one partition at a time by
    dynamic programming.
    """
    rows = np.arange(len(costs[0]))
    budget = distance + 1
    min_costs = np.full((len(rows), budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((*min_costs.shape, budget + 1), np.inf)
        for spent in range(min(cost.shape[1], budget + 1)):
            options[:, spent:, spent] = (
                min_costs[:, : budget + 1 - spent] + cost[:, [spent]]
            )
        min_costs = options.min(axis=2)
        choices.append(options.argmin(axis=2))

    remaining = np.full(len(rows), budget)
    thresholds = []
    for choice in reversed(choices):
        spent = choice[rows, remaining]
        thresholds.append(spent - 1)
        remaining = remaining - spent
    return np.column_stack(thresholds[::-1])


def _bits_to_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _mask_to_bits(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if mask >> bit & 1]


def _flip_masks(mask: int, radius: int) -> list[int]:
    return [_bits_to_mask(bits) for bits in combinations(_mask_to_bits(mask), radius)]


def _long_array(values: Sequence[int]) -> Column:
    return array(*(lit(value).cast("long") for value in values))


def _uniform_cost(count: int, width: int, threshold: int) -> float:
    """Estimate a threshold's cost, assuming ``count`` fingerprints uniform over ``width`` bits."""
    num_probes = sum(math.comb(width, radius) for radius in range(threshold + 1))
    return num_probes * (_PROBE_COST + count / 2**width)


def _partition_count(count: int, distance: int) -> int:
    """Choose the number of bit partitions with the lowest estimated cost.

    Larger inputs favour fewer, wider partitions, which give smaller buckets but need more probes.
    """

    def estimate_cost(num_parts: int) -> float:
        thresholds = [
            (distance + 1 + part) // num_parts - 1 for part in range(num_parts)
        ]
        return sum(
            _uniform_cost(count, BITS // num_parts, threshold)
            for threshold in thresholds
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the pairwise correlation matrix of the bits."""

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            with_ones = np.column_stack([bits, np.ones(len(bits))])
            sums += with_ones.T @ with_ones
        yield pa.record_batch({"bit": np.arange(BITS + 1), "sums": sums.tolist()})

    partial_sums = fingerprints.mapInArrow(
        compute_moments, "bit long, sums array<double>"
    )
    sum_exprs = ", ".join(f"sum(sums[{bit}])" for bit in range(BITS + 1))
    sums = np.zeros((BITS + 1, BITS + 1))
    for row in aggregate(partial_sums, ["bit"], sums=f"array({sum_exprs})").collect():
        sums[row.bit] = row.sums
    count = int(sums[BITS, BITS])
    moments = sums / max(count, 1)
    covariances = (moments - np.outer(moments[BITS], moments[BITS]))[:BITS, :BITS]
    scales = np.sqrt(np.outer(covariances.diagonal(), covariances.diagonal()))
    is_constant = covariances.diagonal() == 0
    # Treat constant bits as perfectly correlated with each other.
    correlations = np.outer(is_constant, is_constant).astype(float)
    return count, np.divide(covariances, scales, out=correlations, where=scales > 0)


def _collect_partition_stats(
    index: DataFrame, masks: Sequence[int], count: int, distance: int
) -> list[BitPartition]:
    buckets = aggregate(index, ["mask", "key"], size="count(*)").filter("size > 1")
    largest = buckets.orderBy(desc("size"), "mask", "key").limit(_MAX_TRACKED_BUCKETS)
    bucket_masks, keys, sizes = (
        column.to_numpy() for column in largest.toArrow().sort_by("key").columns
    )
    # One more than an even allocation lets a partition be skipped; larger radii cost far more.
    radius = min(distance, math.ceil((distance + 1) / len(masks)))
    return [
        BitPartition(
            mask,
            keys[in_partition],
            sizes[in_partition],
            count / 2 ** len(_mask_to_bits(mask)),
            radius,
        )
        for mask in masks
        for in_partition in [bucket_masks == mask]
    ]


def _generate_probes(
    partitions: Sequence[BitPartition], distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint with every ``value`` within its threshold on the bits of ``mask``."""
    max_probes = max(
        math.comb(len(_mask_to_bits(part.mask)), part.max_radius) for part in partitions
    )
    for batch in batches:
        chunk_size = max(_ESTIMATE_BATCH_SIZE // max_probes, 1)
        for start in range(0, len(batch), chunk_size):
            fingerprints = batch["fingerprint"].to_numpy()[start : start + chunk_size]
            costs = [partition.costs(fingerprints) for partition in partitions]
            for partition, thresholds in zip(
                partitions, allocate_thresholds(costs, distance).T
            ):
                for radius in range(thresholds.max() + 1):
                    active = fingerprints[thresholds >= radius]
                    values = active[:, None] ^ np.array(
                        _flip_masks(partition.mask, radius)
                    )
                    yield pa.record_batch(
                        {
                            "fingerprint": np.repeat(active, values.shape[1]),
                            "mask": np.full(values.size, partition.mask),
                            "value": values.ravel(),
                        }
                    )


def _split_skewed_buckets(
    index: DataFrame, probes: DataFrame, distance: int, max_bucket: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield ``(index, probes)`` subsets whose buckets have at most ``max_bucket`` index entries.

    Two matching fingerprints in a skewed bucket also agree on at least one of any ``distance + 1``
    slices of the remaining bits. The bucket is therefore re-keyed on each slice, repeatedly, until
    it is within the limit.
    """
    while True:
        skewed = aggregate(index, ["mask", "key"], size="count(*)").filter(
            f"size > {max_bucket}"
        )
        skewed = stage(skewed, "crowded-buckets")
        masks = [row.mask for row in skewed.select("mask").distinct().collect()]
        if not masks:
            yield index, probes
            return

        split_masks = {
            mask: [
                mask | _bits_to_mask(_mask_to_bits(~mask)[part :: distance + 1])
                for part in range(distance + 1)
            ]
            for mask in masks
        }
        split_map = map_from_arrays(
            _long_array(masks), array(*map(_long_array, split_masks.values()))
        )
        sides = [
            stage(lookup_join(side, skewed, ["mask", "key"], "left"), "bucket-members")
            for side in (index, probes)
        ]
        yield tuple(side.filter("size IS NULL").drop("size") for side in sides)
        index, probes = (
            side.filter("size IS NOT NULL")
            .select(
                "fingerprint", "value", explode(split_map[col("mask")]).alias("mask")
            )
            .distinct()
            .withColumn("key", expr("value & mask"))
            for side in sides
        )


def _verify_candidates(index: DataFrame, probes: DataFrame, distance: int) -> DataFrame:
    candidates = lookup_join(
        probes.selectExpr("mask", "key", "fingerprint AS a"),
        index.selectExpr("mask", "key", "fingerprint AS b"),
        ["mask", "key"],
    )
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {distance}").select(
        "a", "b"
    )
