"""Risk parity weights, which give every member of a group an equal risk contribution.

With the members' daily returns as the rows of R and a ridge term L, risk is x'(RR' + L)x. Equal
contributions require x(i) * (r(i) . z + L x(i)) = 1 for all i, where z = R'x is the group's daily
return. Given z, this is an independent quadratic equation per member. Newton's method therefore
solves for z, which has one entry per day regardless of group size, and only needs sums over the
members. Small groups are solved in a single task; large groups use distributed aggregation.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.matrices import series_matrix, register_pickle_by_value
from hearthledger.operators.rows import aggregate
from hearthledger.sources.scratch import materialize

TASK_LIMIT = 20_000

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-14
_WEIGHTS_SCHEMA = "group bigint, id bigint, members bigint, weight double"
_SEARCH_STATE_SCHEMA = (
    "group bigint, base array<double>, loss double, trial array<double>, done boolean"
)


class _SearchState(NamedTuple):
    """Solver state: the best point so far, its loss, the next trial and a convergence flag."""

    base: np.ndarray
    loss: float
    trial: np.ndarray
    done: bool


def equal_risk_weights(
    members: DataFrame, series: DataFrame, ridge: float, task_limit: int = TASK_LIMIT
) -> DataFrame:
    """Compute each member's ``weight`` and group size (``members``). Weights sum to 1 per group.

    ``members`` has one row per ``group`` and ``id``. ``series`` holds each id's returns as ``days``
    and ``values``. Missing returns are treated as 0, and members without a series are excluded.

    Small groups are hashed into buckets of about ``task_limit`` members. Each series is shuffled
    to a bucket only once, even if several groups in that bucket share the member.
    """

    def solve_bucket(bucket: pa.Table, bucket_series: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        bucket_series = bucket_series.sort_by("id")
        returns = series_matrix(bucket_series, 0.0)
        row_idx = np.searchsorted(
            bucket_series["id"].to_numpy(), bucket["id"].to_numpy()
        )
        groups = np.split(
            row_idx, np.flatnonzero(np.diff(bucket["group"].to_numpy())) + 1
        )
        weights = [_solve_in_task(returns[group], ridge) for group in groups]
        return _with_weights(bucket, np.concatenate(weights))

    members = lookup_join(members, series.select("id"), ["id"], "left_semi")
    members = lookup_join(
        members, aggregate(members, ["group"], members="count(*)"), ["group"]
    )
    members = materialize(members, "members")
    row_count, max_group_size = members.selectExpr(
        "count(*)", "coalesce(max(members), 0)"
    ).first()
    num_buckets = (
        row_count // task_limit + members.sparkSession.sparkContext.defaultParallelism
    )

    small_groups = members.filter(f"members <= {task_limit}")
    small_groups = small_groups.selectExpr(
        "*", f"pmod(xxhash64(group), {num_buckets}) AS bucket"
    )
    series_ids = small_groups.selectExpr("bucket AS needed_in", "id").distinct()
    cogrouped = small_groups.groupBy("bucket").cogroup(
        lookup_join(series_ids, series, ["id"]).groupBy("needed_in")
    )
    weights = cogrouped.applyInArrow(solve_bucket, _WEIGHTS_SCHEMA)
    if max_group_size <= task_limit:
        return weights
    large_groups = lookup_join(
        members.filter(f"members > {task_limit}"), series, ["id"]
    )
    return weights.unionByName(_solve_distributed(large_groups, ridge, task_limit))


def _solve_in_task(returns: np.ndarray, ridge: float) -> np.ndarray:
    if len(returns) < returns.shape[1]:
        # QR decomposition reduces the matrix to one column per member while preserving risk.
        returns = np.linalg.qr(returns.T, mode="r").T
    origin = np.zeros(returns.shape[1])
    state = _SearchState(origin, np.inf, origin, False)
    for _ in range(_MAX_ITERATIONS):
        state = _newton_step(state, _loss_and_derivatives(returns, state.trial, ridge))
        if state.done:
            sizes = _position_sizes(returns @ state.trial, ridge)
            return sizes / sizes.sum()
    raise RuntimeError("the weights of a group did not settle")


def _solve_distributed(members: DataFrame, ridge: float, task_limit: int) -> DataFrame:
    chunk_expr = f"pmod(xxhash64(id), ceil(members / {task_limit})) AS chunk"
    members = materialize(members.selectExpr("*", chunk_expr), "members")
    chunks = materialize(members.select("group", "chunk").distinct(), "chunks")
    # All chunks must index z by the same days. The date range bounds the size of this collect.
    days = members.selectExpr("explode(days)").distinct().collect()
    axis = np.sort([day for (day,) in days])

    def compute_sums(chunk: pa.Table, state: pa.Table) -> pa.Table:
        sums = _loss_and_derivatives(
            series_matrix(chunk, 0.0, axis), _read_search_state(state).trial, ridge
        )
        group = pa.repeat(chunk["group"][0], len(sums))
        return pa.table(
            {"group": group, "position": np.arange(len(sums)), "total": sums}
        )

    def update_state(totals: pa.Table, state: pa.Table) -> pa.Table:
        updated = _newton_step(
            _read_search_state(state), totals.sort_by("position")["total"].to_numpy()
        )
        return pa.Table.from_pylist([{"group": state["group"][0], **updated._asdict()}])

    def compute_sizes(chunk: pa.Table, state: pa.Table) -> pa.Table:
        exposure = series_matrix(chunk, 0.0, axis) @ _read_search_state(state).trial
        return _with_weights(chunk, _position_sizes(exposure, ridge))

    def map_chunks(states: DataFrame, func: Callable, schema: str) -> DataFrame:
        matched = members.join(states.select("group"), "group", "left_semi")
        replicated = chunks.join(states, "group")
        cogrouped = matched.groupBy("group", "chunk").cogroup(
            replicated.groupBy("group", "chunk")
        )
        return cogrouped.applyInArrow(func, schema)

    origin = f"array_repeat(0D, {len(axis)})"
    init_exprs = (
        f"{origin} AS base",
        "double('inf') AS loss",
        f"{origin} AS trial",
        "false AS done",
    )
    states = chunks.select("group").distinct().selectExpr("group", *init_exprs)
    for _ in range(_MAX_ITERATIONS):
        states = materialize(states, "searches")
        active = states.filter("NOT done")
        if active.isEmpty():
            sizes = materialize(
                map_chunks(states, compute_sizes, _WEIGHTS_SCHEMA), "sizes"
            )
            with_total = lookup_join(
                sizes, aggregate(sizes, ["group"], total="sum(weight)"), ["group"]
            )
            return with_total.selectExpr(
                "group", "id", "members", "weight / total AS weight"
            )
        partials = map_chunks(
            active, compute_sums, "group bigint, position bigint, total double"
        )
        totals = aggregate(partials, ["group", "position"], total="sum(total)")
        cogrouped = totals.groupBy("group").cogroup(active.groupBy("group"))
        states = cogrouped.applyInArrow(update_state, _SEARCH_STATE_SCHEMA).unionByName(
            states.filter("done")
        )
    raise RuntimeError("the weights of a large group did not settle")


def _position_sizes(exposure: np.ndarray, ridge: float) -> np.ndarray:
    """Return the positive root of ``x * (exposure + ridge * x) = 1``, avoiding cancellation."""
    return np.exp(-np.arcsinh(exposure / (2 * np.sqrt(ridge)))) / np.sqrt(ridge)


def _loss_and_derivatives(
    returns: np.ndarray, point: np.ndarray, ridge: float
) -> np.ndarray:
    """Return these members' partial sums of the convex loss, gradient and Hessian as one vector."""
    exposure = returns @ point
    sizes = _position_sizes(exposure, ridge)
    loss = np.sum(np.log(sizes) - sizes * (exposure + ridge * sizes / 2))
    hessian = returns.T / (ridge + sizes**-2) @ returns
    return np.concatenate([[loss], -sizes @ returns, hessian.ravel()])


def _newton_step(state: _SearchState, sums: np.ndarray) -> _SearchState:
    """Take a Newton step from the trial point, or backtrack halfway if the loss increased."""
    point, dim = state.trial, len(state.trial)
    loss = sums[0] + point @ point / 2
    if loss > state.loss + 1e-10 * (1 + abs(state.loss)):
        return state._replace(trial=(state.base + point) / 2)
    gradient = sums[1 : dim + 1] + point
    step = np.linalg.solve(sums[dim + 1 :].reshape(dim, dim) + np.eye(dim), gradient)
    return _SearchState(
        point, loss, point - step, bool(gradient @ step < _CONVERGENCE_TOLERANCE)
    )


def _read_search_state(state: pa.Table) -> _SearchState:
    row = state.to_pylist()[0]
    return _SearchState(
        np.array(row["base"]), row["loss"], np.array(row["trial"]), row["done"]
    )


def _with_weights(members: pa.Table, weights: np.ndarray) -> pa.Table:
    return members.select(["group", "id", "members"]).append_column(
        "weight", pa.array(weights)
    )


register_pickle_by_value(__name__)
