"""Approximate and exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate
from hearthledger.sources.scratch import materialize

_DIGIT_BITS = 16


def approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each group's exact count ``n`` and estimate its quantiles with a mergeable sketch.

    Each quantile is a value from the group, with a rank error of at most ``rank_error * n``.
    """
    levels = ", ".join(map(str, quantiles.values()))
    sketch = f"percentile_approx({value_col}, array({levels}), {round(1 / rank_error)})"
    return aggregate(df, by, n=f"count({value_col})", _found=sketch).selectExpr(
        "* EXCEPT (_found)",
        *(f"_found[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def median_and_mad(
    df: DataFrame, by: Sequence[str], value_col: str, sort_limit: int = 500_000
) -> DataFrame:
    """Compute each group's count ``n``, exact ``median`` and median absolute deviation ``spread``.

    ``value_col`` must be a non-null ``bigint``. Even-sized groups use the lower median. Groups of
    up to ``sort_limit`` rows are sorted in a single task; larger groups stay distributed.
    """
    by = list(by)
    values = df.selectExpr(*by, f"{value_col} AS value")
    large_groups = aggregate(values, by, n="count(*)").filter(f"n > {sort_limit}")
    if large_groups.isEmpty():
        return _median_and_mad_by_sort(values, by)

    large_groups = materialize(large_groups, "large-groups")
    counts = aggregate(
        lookup_join(values, large_groups, by), [*by, "n", "value"], copies="count(*)"
    )
    with_median = _with_median(
        materialize(counts, "value-counts"), by, "value", "median"
    )
    with_mad = _with_median(with_median, by, "abs(value - median)", "spread")
    return _median_and_mad_by_sort(
        lookup_join(values, large_groups, by, "left_anti"), by
    ).unionByName(with_mad.select(*by, "n", "median", "spread").distinct())


def _median_and_mad_by_sort(values: DataFrame, by: list[str]) -> DataFrame:
    median_idx = "int((n - 1) div 2)"
    groups = aggregate(
        values, by, n="count(*)", ordered="sort_array(collect_list(value))"
    )
    return groups.selectExpr("*", f"ordered[{median_idx}] AS median").selectExpr(
        "* EXCEPT (ordered)",
        f"sort_array(transform(ordered, value -> abs(value - median)))[{median_idx}] AS spread",
    )


def _with_median(
    counts: DataFrame, by: list[str], value_expr: str, output_col: str
) -> DataFrame:
    """Add each group's median using radix selection, 16 bits per pass from the most significant.

    Clamping values to the range known to contain the median leaves the median unchanged, so each
    pass counts at most 65,536 distinct prefixes per group.
    """
    running_count = (
        f"sum(copies) OVER (PARTITION BY {', '.join(by)} ORDER BY prefix) AS reached"
    )
    with_prefix, clamped = counts, value_expr
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix = f"({clamped}) >> {shift} AS prefix"
        prefix_counts = aggregate(with_prefix, [*by, "n", prefix], copies="sum(copies)")
        upper_half = prefix_counts.selectExpr("*", running_count).filter(
            "2 * reached >= n"
        )
        median_prefix = aggregate(
            upper_half, by, **{output_col: f"min(prefix) << {shift}"}
        )
        with_prefix = lookup_join(
            counts, materialize(median_prefix, "median-prefix"), by
        )
        clamped = f"least(greatest({value_expr}, {output_col}), {output_col} + {(1 << shift) - 1})"
    return with_prefix
