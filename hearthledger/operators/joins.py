"""An equi-join that tolerates skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthledger.operators.rows import with_pushdown_barrier


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. Splitting only applies if both sides come directly from a
    shuffle and the next operator does not rely on the join's partitioning. Grouping by the join key
    just before or after the join would silently disable it. Passing the key through a generator at
    both points hides its partitioning from the planner.
    """
    return with_pushdown_barrier(
        df.join(with_pushdown_barrier(lookup_df, *on), list(on), how), *on
    )
