"""Test that mined triples match brute-force all-pairs scoring, regardless of R-tree packing."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hearthledger.llm import rtree
from hearthledger.llm.batches import arrow_schema
from hearthledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from hearthledger.llm.rtree import ForestConfig
from tests.support import create_df, collect_sorted_rows

TINY_PACKING = ForestConfig(leaf_rows=4, fanout=3, shard_values=500, block_queries=16)


def run_mining(spark, rows, config=MiningConfig(), packing=ForestConfig()):
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<double>, label int", rows
    )
    conflicting_columns = dict.fromkeys(
        ("vector", "score", "shard", "is_anchor"), lit("extra")
    )
    embeddings_df = embeddings_df.repartition(3).withColumns(conflicting_columns)
    return collect_sorted_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0, config, packing)
    )


def mine_brute_force(rows, config=MiningConfig()):
    vectors = {
        n: [math.floor(config.scale * x) for x in vector] for n, vector, _ in rows
    }
    labels = {n: label for n, _, label in rows}
    triples = []
    for anchor in (n for n in vectors if n % 10 == 0):
        scores = {
            n: sum(map(int.__mul__, vectors[anchor], vectors[n])) for n in vectors
        }
        ranked = sorted(vectors.keys() - {anchor}, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if labels[n] == labels[anchor]][
            : config.positives
        ]:
            positive_score = scores[positive]
            candidates = [
                n
                for n in ranked
                if config.min_percent * positive_score
                <= 100 * scores[n]
                <= 100 * positive_score
            ]
            negatives = [n for n in candidates if labels[n] != labels[anchor]][
                : config.negatives
            ]
            triples += [
                (anchor, positive, rank, n, positive_score, scores[n])
                for rank, n in enumerate(negatives, 1)
            ]
    return sorted(triples)


def generate_embedding_rows(seed, count, dimensions, spread=1.0):
    random = np.random.default_rng(seed)
    vectors = random.normal(0, spread, (count, dimensions))
    labels = random.integers(0, 4, count)
    return list(zip(range(-50, count - 50), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize(
    ("width", "packing"), [(3, TINY_PACKING), (24, ForestConfig())]
)
def test_triples_match_brute_force(spark, width, packing):
    rows = generate_embedding_rows(1, 600, width)
    assert run_mining(spark, rows, packing=packing) == mine_brute_force(rows) != []


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    rows = [
        (n, [1, 1] if n % 3 else vector, label)
        for n, vector, label in generate_embedding_rows(2, 400, 2)
    ]
    config = MiningConfig(positives=3, negatives=7, min_percent=50, scale=1)
    assert run_mining(spark, rows, config, TINY_PACKING) == mine_brute_force(
        rows, config
    )


def test_scores_are_exact_beyond_float_precision(spark):
    rows = generate_embedding_rows(3, 200, 3, spread=1e6)
    expected = mine_brute_force(rows)
    assert max(row[-1] for row in expected) > 2**55
    assert run_mining(spark, rows, packing=TINY_PACKING) == expected


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = generate_embedding_rows(4, 120, 3) + [
        (200, [], 1),
        (210, [2.0], 2),
        (220, [1.0] * 5, 77),
    ]
    vectors = (
        None,
        [1, None, 1],
        [math.nan] * 3,
        [math.inf, 0, 0],
        [1e30] * 3,
        [1e300] * 3,
    )
    invalid_rows = [(300 + 10 * n, vector, 1) for n, vector in enumerate(vectors)]
    invalid_rows += [(None, [9, 9, 9], 1), (400, [9, 9, 9], None), (0, [9, 9, 9], 9)]
    assert run_mining(
        spark, rows * 2 + invalid_rows, packing=TINY_PACKING
    ) == mine_brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_returns_no_triples_without_anchor_positive_or_negative(spark, rows):
    assert run_mining(spark, rows) == []


def test_tile_fills_pages_and_assigns_each_point_once():
    pages = rtree.tile(np.random.default_rng(5).integers(0, 99, (1003, 3)), 10)
    assert sorted(map(len, pages)) == [3] + [10] * 100
    assert sorted(np.concatenate(pages)) == list(range(1003))


def test_score_intervals_match_min_and_max_bounding_box_corner_scores():
    queries, lows, extents = np.random.default_rng(6).integers(-50, 50, (3, 8, 4))
    highs = lows + abs(extents)
    corners = np.array([list(product(*zip(*box))) for box in zip(lows, highs)])
    scores = np.einsum("qd,bcd->qbc", queries, corners)
    lower_bounds, upper_bounds = rtree.score_intervals(queries, lows, highs)
    assert (np.ceil(lower_bounds) == scores.min(axis=2)).all()
    assert (np.floor(upper_bounds) == scores.max(axis=2)).all()


def test_low_dimensional_search_scans_few_leaves(spark, monkeypatch):
    vectors = np.random.default_rng(7).integers(-999, 999, (4000, 2))
    zeros = np.zeros(len(vectors), np.int32)
    shard = {
        "vec_id": range(len(vectors)),
        "label": zeros,
        "shard": zeros,
        "vector": list(vectors),
    }
    nodes = rtree._build_tree(
        TINY_PACKING, arrow_schema(rtree._NODES_SCHEMA), [pa.record_batch(shard)]
    )
    window = {"low": rtree.LOWEST, "high": rtree.HIGHEST}
    query = pa.table(
        {"query_id": [-1], "label": [0], "vector": [[3, -4]], "windows": [[window]]}
    )
    leaf_scans = []
    inner_products = rtree._inner_products
    monkeypatch.setattr(
        rtree,
        "_inner_products",
        lambda *args: leaf_scans.append(args) or inner_products(*args),
    )
    tree = pa.Table.from_batches(list(nodes))
    schema = arrow_schema(rtree._MATCHES_SCHEMA)
    matches = rtree._search_tile(5, True, schema, tree, query)
    assert matches["score"].to_pylist() == sorted(vectors @ [3, -4], reverse=True)[:5]
    assert len(leaf_scans) < 30
