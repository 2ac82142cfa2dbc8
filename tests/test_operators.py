"""Test the generic operators against brute-force results, including code paths for very large keys."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random
from statistics import median_low

import numpy as np
import pytest

from hearthledger.operators import increments
from hearthledger.operators.asof import as_of_join
from hearthledger.operators.components import connected_components
from hearthledger.operators.correlation import correlated_links, pairwise_correlation
from hearthledger.operators.grid import take_until_blank
from hearthledger.operators.keys import DuplicateKeyError, new_members, require_unique
from hearthledger.operators.kmeans import cluster
from hearthledger.operators.quantiles import median_and_mad
from hearthledger.operators.risk_parity import equal_risk_weights
from hearthledger.operators.rolling import with_rolling_range
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SERIES_SCHEMA = "group bigint, id bigint, days array<int>, values array<double>"


def day(offset: int) -> date:
    return date(1970, 1, 1) + timedelta(offset)


def compute_expected_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group.intersection(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


@pytest.mark.parametrize("tasks", [None, 1, 3])
def test_as_of_join_matches_latest_record_in_each_history(spark, tasks):
    rng = Random(1)
    days = [day(n) for n in (-129, -128, -1, 0, 1, 127, 128, 129, 5000, 90_000)]
    rows = [(key, as_of) for key in (1, 1, 2, 3) for as_of in [*days, None]]
    histories = [
        {
            (key, valid_from): rng.choice([None, 1, 2])
            for key in (1, 2)
            for valid_from in rng.sample(days, 4)
        }
        for _ in "ab"
    ]
    history_dfs = [
        create_df(
            spark,
            f"key int, valid_from date, {name} int",
            [(*k, v) for k, v in history.items()],
        )
        for name, history in zip("ab", histories)
    ]
    static_df = create_df(spark, "key int, label string", [(2, "two")])
    left_df = create_df(spark, "key int, day date", rows)
    result_df = as_of_join(
        left_df, "key", "day", [*history_dfs, static_df], tasks=tasks
    )

    def get_value_as_of(history, key, as_of):
        candidates = [
            entry
            for entry in history
            if entry[0] == key and as_of and entry[1] <= as_of
        ]
        return history[max(candidates)] if candidates else None

    assert_same_rows(
        result_df.collect(),
        [
            (
                *row,
                *(get_value_as_of(h, *row) for h in histories),
                {2: "two"}.get(row[0]),
            )
            for row in rows
        ],
    )


@pytest.mark.parametrize("tasks", [None, 1, 3])
def test_as_of_join_preserves_left_rows_and_never_matches_null_keys(spark, tasks):
    left_df = create_df(
        spark, "key int, day date", [(None, day(1)), (1, None), *[(1, day(1))] * 2]
    )
    history_rows = [
        (None, day(0), "keyless"),
        (1, None, "undated"),
        (1, day(1), None),
        (2, day(0), "x"),
    ]
    history_df = create_df(
        spark, "key int, valid_from date, label string", history_rows
    )
    duplicates_df = create_df(spark, "key int, size int", [(1, 7), (1, 7), (None, 8)])
    assert_same_rows(
        as_of_join(
            left_df, "key", "day", [history_df, duplicates_df], tasks=tasks
        ).collect(),
        [
            (None, day(1), None, None),
            (1, None, "undated", 7),
            *[(1, day(1), None, 7)] * 2,
        ],
    )
    assert as_of_join(
        left_df.limit(0), "key", "day", [history_df], tasks=tasks
    ).isEmpty()


def test_take_until_blank_stops_at_first_blank_row_at_any_position(spark):
    blank_rows = [2, 3, 33, 34, 35, 65, 66, 67, 200]
    cells = [
        (b, row, 1, "" if row == b else "x")
        for b in blank_rows
        for row in range(1, 130)
    ]
    cells += [(0, row, 1, "only scribbles") for row in range(34, 99)]
    cells_df = create_df(
        spark, "tab int, row_no int, col_no int, cell_text string", cells * 2
    )
    result_df = take_until_blank(cells_df, ["tab"], {"name": 1}, start=2)
    expected = [
        (blank, row) for blank in blank_rows for row in range(2, min(blank, 130))
    ]
    assert collect_sorted_rows(result_df, "tab", "row_no") == expected


def test_rolling_range_respects_window_bounds(spark):
    rng = Random(2)
    rows = [(key, day(n), rng.randrange(99)) for key in (1, 2) for n in range(-40, 40)]
    rows = rng.sample(rows, 90)
    result_df = with_rolling_range(
        create_df(spark, "key int, day date, x int", rows), "key", "day", "x", 7
    )

    def get_window(key, end):
        return [
            x
            for row_key, row_date, x in rows
            if row_key == key and 0 <= (end - row_date).days < 7
        ]

    assert_same_rows(
        result_df.collect(),
        [(*r, min(get_window(*r[:2])), max(get_window(*r[:2]))) for r in rows],
    )


def test_watermarks_fall_back_to_default_and_never_yield_reversed_ranges(spark):
    empty_df = create_df(spark, "day date", [])
    stored_df = create_df(spark, "day date", [(day(5),), (None,)])
    assert increments.newer_than(stored_df, empty_df, "day", day(4)).collect() == [
        (day(5),)
    ]
    assert increments.newer_than(stored_df, stored_df, "day", day(4)).isEmpty()
    assert increments.missing_days(empty_df, "day", day(1), day(3)).collect() == [
        (day(2), day(1))
    ]
    assert increments.missing_days(stored_df, "day", day(1), day(3)).isEmpty()


def test_new_ids_are_unique_deterministic_and_above_orphaned_ids(spark):
    existing_df = create_df(spark, "id bigint, name string", [(7, "0")])
    orphans_df = create_df(spark, "id bigint", [(9000,)])
    names_df = spark.range(10_000).selectExpr("string(id) AS name")
    first, second = (
        dict(
            new_members(
                existing_df,
                names_df.repartition(num_partitions),
                ["name"],
                "id",
                [orphans_df],
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert len(set(first.values())) == 9999
    assert min(first.values()) > 9000


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(DuplicateKeyError, match="'id': 4"):
        require_unique(create_df(spark, "id int", [(3,), (4,), (4,)]), ["id"])


@pytest.mark.parametrize("sort_limit", [1000, 20])
def test_median_and_mad_are_exact_with_and_without_large_groups(spark, sort_limit):
    rng = Random(3)
    groups = {
        1: [rng.randrange(-(2**60), 2**60) for _ in range(300)],
        2: [rng.choice([-65537, -65536, -1, 0, 65535, 65536]) for _ in range(101)],
        3: [5] * 40,
        4: [4, 1, 3, 2],
        5: [-9],
    }
    df = create_df(
        spark, "key int, x bigint", [(key, x) for key, xs in groups.items() for x in xs]
    )
    assert collect_sorted_rows(median_and_mad(df, ["key"], "x", sort_limit)) == [
        (key, len(xs), median_low(xs), median_low(abs(x - median_low(xs)) for x in xs))
        for key, xs in groups.items()
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = Random(4).sample(range(1000), 80)
    edges = [*zip(nodes[:59], nodes[1:60]), *((nodes[60], node) for node in nodes[60:])]
    result_df = connected_components(create_df(spark, "a bigint, b bigint", edges * 2))
    assert collect_sorted_rows(result_df) == compute_expected_components(edges)


@pytest.mark.parametrize("tile_size", [100, 3])
def test_correlations_and_links_are_independent_of_tile_size(spark, tile_size):
    rng = Random(5)
    series = {
        n: {d: rng.gauss(0, 1) for d in rng.sample(range(14), 10)} for n in range(16)
    }
    series |= {
        16: dict.fromkeys(range(14), 0.1),
        17: dict.fromkeys(range(14), 0.0),
        18: {1: 1.0},
    }
    group_by_id = {n: int(n < 3) for n in series}
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [(group_by_id[n], n, [*s], [*s.values()]) for n, s in series.items()],
    )

    expected_pairs = []
    for a, b in combinations(series, 2):
        x, y = ([series[n][d] for d in series[a] if d in series[b]] for n in (a, b))
        if group_by_id[a] == group_by_id[b] and len(x) >= 7:
            has_variance = len(set(x)) > 1 and len(set(y)) > 1
            expected_pairs.append(
                (
                    group_by_id[a],
                    a,
                    b,
                    len(x),
                    np.corrcoef(x, y)[0, 1] if has_variance else None,
                )
            )
    assert_same_rows(pairwise_correlation(df, 7, tile_size).collect(), expected_pairs)

    edges = [
        (a, b)
        for _, a, b, _, correlation in expected_pairs
        if (correlation or 0) >= 0.5
    ]
    links = correlated_links(df, 7, 0.5, tile_size).collect()
    assert Counter(row.id for row in links for _ in range(row.links)) == Counter(
        np.ravel(edges)
    )
    assert (
        compute_expected_components([(row.id, row.reaches) for row in links])
        == compute_expected_components(edges)
        != []
    )


@pytest.mark.parametrize("task_limit", [100, 4])
def test_weights_equalize_risk_contributions(spark, task_limit):
    rng = np.random.default_rng(6)
    groups = {size: rng.normal(0, 0.03, (size, 6)) for size in (1, 3, 5, 12)}
    groups[3][1] = -40 * groups[3][0]
    groups[12][:3, :4] = 0
    rows = [
        (
            size,
            100 * size + index,
            np.flatnonzero(returns).tolist(),
            returns[returns != 0].tolist(),
        )
        for size, matrix in groups.items()
        for index, returns in enumerate(matrix)
    ]
    series_df = create_df(spark, SERIES_SCHEMA, rows)
    members_df = series_df.select("group", "id")
    actual = collect_sorted_rows(
        equal_risk_weights(members_df, series_df.drop("group"), 0.01, task_limit)
    )
    for size, matrix in groups.items():
        weights = np.array([weight for group, _, _, weight in actual if group == size])
        risk_contributions = weights * (
            (matrix @ matrix.T + 0.01 * np.eye(size)) @ weights
        )
        assert weights.min() > 0
        assert weights.sum() == pytest.approx(1)
        assert risk_contributions == pytest.approx(risk_contributions.mean(), rel=1e-9)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [([], 0), ([0.1] * 7 + [0.9], 2), ([0.5, 0.5001, 0.5002, 0.5003, 0.5003], 4)],
)
def test_kmeans_uses_as_many_clusters_as_distinct_points_allow(spark, points, clusters):
    actual = cluster(
        create_df(spark, "x double", [(x,) for x in points]), ["x"], 4
    ).collect()
    assert len(actual) == len(points)
    assert len({row.cluster for row in actual}) == len(set(actual)) == clusters
