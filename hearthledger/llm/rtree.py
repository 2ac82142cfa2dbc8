"""Exact inner-product search over labelled integer vectors, using a forest of packed R-trees.

Trees are bulk-loaded with the sort-tile-recursive method of Leutenegger et al., "STR: A Simple and
Efficient Algorithm for R-Tree Packing" (1997), with the label as the first coordinate. Spark does
the first split by range-partitioning into shards of bounded size, and each shard becomes one tree.

Queries are processed in blocks. Each task searches one tree for one block and returns only its
top-k rows, so its memory use is independent of the total number of vectors and queries.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, spark_partition_id

from hearthledger.llm.arrays import parent_indices, concat_ranges, run_start_mask
from hearthledger.llm.batches import arrow_schema, to_record_batch, flat, list_lengths
from hearthledger.llm.staging import stage
from hearthledger.operators.rows import top_per_key
from hearthledger.operators.sizing import spread

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Leaves store ``ids`` and their ``points`` in row-major order; internal nodes store ``children``.
_NODES_SCHEMA = """shard int, node int, is_root boolean, lows array<long>, highs array<long>,
    children array<int>, ids array<long>, points array<long>"""
_MATCHES_SCHEMA = "query_id long, window int, vec_id long, score long"


@dataclass(frozen=True)
class ForestConfig:
    """Sizing parameters for a forest. They affect search performance but not results."""

    leaf_rows: int = 256
    fanout: int = 8
    shard_values: int = 1 << 20
    block_queries: int = 2048


@dataclass(frozen=True)
class Forest:
    """The materialised ``nodes`` of one R-tree per shard, and the number of ``shards``."""

    nodes: DataFrame
    shards: int
    packing: ForestConfig


def build_forest(vectors: DataFrame, packing: ForestConfig = ForestConfig()) -> Forest:
    """Index a materialised table of ``vec_id`` (unique), ``label`` and ``vector``, all integers.

    The id is part of the sort key, so duplicate vectors and frequent labels spread across shards.
    """
    num_rows, width = vectors.selectExpr(
        "count(*)", "zeroifnull(max(size(vector))) + 1"
    ).first()
    num_shards = max(math.ceil(num_rows * width / packing.shard_values), 1)
    shards = vectors.repartitionByRange(num_shards, "label", get("vector", 0), "vec_id")
    shards = shards.withColumn("shard", spark_partition_id())
    build_tree = partial(_build_tree, packing, arrow_schema(_NODES_SCHEMA))
    nodes = stage(shards.mapInArrow(build_tree, _NODES_SCHEMA), "r-trees")
    return Forest(
        nodes, nodes.selectExpr("zeroifnull(max(shard)) + 1").first()[0], packing
    )


def search(forest: Forest, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Return the top ``k`` matches in each score window of each query.

    ``queries`` is a materialised table of ``query_id``, ``label``, ``vector`` and ``windows``, a
    list of inclusive ``low`` and ``high`` score bounds. A vector is eligible if its id differs from
    the query's and its label matches (or differs, if ``same_label`` is false). The result has
    ``query_id``, ``window`` (0-based), ``vec_id``, ``score`` and ``place`` (1-based rank). Ties are
    broken by the smaller id.
    """
    num_blocks = max(math.ceil(queries.count() / forest.packing.block_queries), 1)
    roots = forest.nodes.filter("is_root").selectExpr(
        "shard", "lows[0] AS low", "highs[0] AS high"
    )
    label_filter = (
        "label BETWEEN low AND high" if same_label else "label <> low OR label <> high"
    )
    shard_queries = queries.selectExpr(
        "*",
        f"int(pmod(xxhash64(query_id), {num_blocks})) AS block",
        f"explode(sequence(0, {forest.shards - 1})) AS shard",
    )
    shard_queries = shard_queries.join(roots, "shard").filter(label_filter)
    trees = forest.nodes.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    tiles = [
        spread(side, "shard", "block").groupBy("shard", "block")
        for side in (trees, shard_queries)
    ]
    search_tile = partial(_search_tile, k, same_label, arrow_schema(_MATCHES_SCHEMA))
    matches = (
        tiles[0]
        .cogroup(tiles[1])
        .applyInArrow(lambda tree, block: search_tile(tree, block), _MATCHES_SCHEMA)
    )
    return top_per_key(matches, ["query_id", "window"], "score DESC, vec_id", k)


def tile(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Group row indices of ``points`` into pages of ``capacity``, sorting and splitting by axis.

    There are far fewer splits than dimensions, so axes after the label go by descending variance.
    """
    axes = [0, *(1 + np.argsort(-points[:, 1:].var(axis=0), kind="stable")).tolist()]

    def split_rows(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        if (num_pages := math.ceil(len(rows) / capacity)) == 1:
            return [rows]
        num_slabs = math.ceil(num_pages ** (1 / (len(axes) - depth)))
        rows = rows[np.argsort(points[rows, axes[depth]], kind="stable")]
        slab_size = math.ceil(num_pages / num_slabs) * capacity
        starts = range(0, len(rows), slab_size)
        return [
            page
            for start in starts
            for page in split_rows(rows[start : start + slab_size], depth + 1)
        ]

    return split_rows(np.arange(len(points)), 0)


def score_intervals(
    queries: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product for each query and bounding box.

    Each coordinate contributes the interval between its products with the box's two limits. The
    sums are widened by more than the possible floating-point error.
    """
    queries, lows, highs = (
        array.astype(np.float64) for array in (queries, lows, highs)
    )
    midpoints = queries @ ((lows + highs) / 2).T
    radii = (
        np.abs(queries) @ ((highs - lows) / 2 + 1e-9 * (np.abs(lows) + np.abs(highs))).T
    )
    return midpoints - radii, midpoints + radii


def _build_tree(
    packing: ForestConfig, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (non_empty := [batch for batch in batches if len(batch)]):
        return
    shard = pa.Table.from_batches(non_empty).sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    points = np.column_stack(
        [shard["label"].to_numpy(), _to_padded_matrix(shard["vector"])]
    )
    nodes = [
        {
            "lows": leaf.min(axis=0),
            "highs": leaf.max(axis=0),
            "ids": ids[rows],
            "points": leaf.ravel(),
        }
        for rows in tile(points, packing.leaf_rows)
        for leaf in [points[rows]]
    ]
    level_start = 0
    while len(nodes) - level_start > 1:
        lows, highs = (
            np.array([n[side] for n in nodes[level_start:]])
            for side in ("lows", "highs")
        )
        parents = [
            {
                "lows": lows[page].min(axis=0),
                "highs": highs[page].max(axis=0),
                "children": level_start + page,
            }
            for page in tile(lows / 2 + highs / 2, packing.fanout)
        ]
        level_start, nodes = len(nodes), nodes + parents
    columns = {name: [node.get(name) for node in nodes] for name in schema.names}
    node_ids = np.arange(len(nodes))
    columns |= {"node": node_ids, "is_root": node_ids == level_start}
    yield to_record_batch(
        columns | {"shard": np.full(len(nodes), shard["shard"][0].as_py())}, schema
    )


class _TopK:
    """The running top ``k`` rows for each window. Empty slots have the score ``LOWEST``."""

    def __init__(self, windows: int, k: int) -> None:
        self.scores = np.full((windows, k), LOWEST)
        self.ids = np.full((windows, k), HIGHEST)

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        affected = np.unique(windows)
        windows = np.append(windows, np.repeat(affected, k))
        scores = np.append(scores, self.scores[affected])
        ids = np.append(ids, self.ids[affected])
        order = np.lexsort((ids, ~scores, windows))
        top_indices = order[
            np.flatnonzero(run_start_mask(windows[order]))[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )


def _search_tile(
    k: int, same_label: bool, schema: pa.Schema, tree: pa.Table, block: pa.Table
) -> pa.Table:
    """Search the tree best-first, visiting each node only for windows it could still improve."""
    if not len(tree) or not len(block):
        return schema.empty_table()
    tree = tree.sort_by("node").combine_chunks()
    lows = _to_padded_matrix(tree["lows"])
    highs = _to_padded_matrix(tree["highs"])
    vectors = _to_padded_matrix(block["vector"], lows.shape[1] - 1)
    query_ids = block["query_id"].to_numpy()
    labels = block["label"].to_numpy()
    counts = list_lengths(block["windows"])
    windows = block["windows"].combine_chunks().flatten()
    min_scores = windows.field("low").to_numpy()
    max_scores = windows.field("high").to_numpy()
    window_to_query = parent_indices(counts)
    top_k = _TopK(len(windows), k)

    def visit_children(children: np.ndarray, active_windows: np.ndarray) -> None:
        query_rows, inverse = np.unique(
            window_to_query[active_windows], return_inverse=True
        )
        lower, upper = score_intervals(
            vectors[query_rows], lows[children, 1:], highs[children, 1:]
        )
        label = labels[query_rows, None]
        low = lows[children, 0]
        high = highs[children, 0]
        label_mask = (
            (low <= label) & (label <= high)
            if same_label
            else (label != low) | (label != high)
        )
        bounds = np.minimum(upper[inverse], max_scores[active_windows, None])
        is_candidate = label_mask[inverse] & (
            bounds >= np.maximum(lower[inverse], min_scores[active_windows, None])
        )
        for child, mask, bound in zip(children.tolist(), is_candidate.T, bounds.T):
            if mask.any():
                heapq.heappush(
                    queue,
                    (-bound[mask].max(), child, active_windows[mask], bound[mask]),
                )

    def scan_leaf(leaf: int, active_windows: np.ndarray) -> None:
        ids = tree["ids"][leaf].values.to_numpy()
        points = tree["points"][leaf].values.to_numpy().reshape(len(ids), -1)
        query_rows, inverse = np.unique(
            window_to_query[active_windows], return_inverse=True
        )
        is_eligible = (labels[query_rows, None] == points[:, 0]) == same_label
        is_eligible &= query_ids[query_rows, None] != ids
        scores = _inner_products(vectors[query_rows], points[:, 1:])[inverse]
        cutoffs = np.maximum(
            min_scores[active_windows], top_k.scores[active_windows, -1]
        )
        is_match = (
            is_eligible[inverse]
            & (scores >= cutoffs[:, None])
            & (scores <= max_scores[active_windows, None])
        )
        window_rows, point_rows = np.nonzero(is_match)
        top_k.offer(
            active_windows[window_rows],
            scores[window_rows, point_rows],
            ids[point_rows],
        )

    queue = [
        (0.0, len(tree) - 1, np.arange(len(windows)), np.full(len(windows), np.inf))
    ]
    while queue:
        _, node, active_windows, bounds = heapq.heappop(queue)
        # Don't prune a node that can only tie the k-th best score: it may contain a smaller id.
        if len(
            active_windows := active_windows[bounds >= top_k.scores[active_windows, -1]]
        ):
            if (children := tree["children"][node]).is_valid:
                visit_children(children.values.to_numpy(), active_windows)
            else:
                scan_leaf(node, active_windows)

    is_filled = top_k.scores > LOWEST
    window_rows = np.nonzero(is_filled)[0]
    window_numbers = concat_ranges(np.zeros_like(counts), counts)
    columns = (
        query_ids[window_to_query[window_rows]],
        window_numbers[window_rows],
        top_k.ids[is_filled],
        top_k.scores[is_filled],
    )
    return pa.table(to_record_batch(dict(zip(schema.names, columns)), schema))


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floats when no sum can reach 2 ** 53."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    return queries @ points.T


def _to_padded_matrix(lists: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert the lists to zero-padded matrix rows, truncated to ``width`` if given."""
    lengths = list_lengths(lists)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flat(lists)
    return matrix[:, :width]
