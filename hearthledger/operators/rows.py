"""General-purpose DataFrame transformations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(df: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by columns or aliased SQL expressions, aliasing each SQL aggregate to its keyword."""
    return df.groupBy(*map(F.expr, by)).agg(
        *(F.expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def with_expressions(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given keyword arguments that map names to SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_per_key(df: DataFrame, by: Sequence[str], order_by: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ``order_by``, ranked from 1 in ``place``.

    Spark applies the limit in each task before the shuffle, so even a hot key shuffles only
    ``n`` rows per task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY {order_by}) AS place"
    )
    return df.selectExpr("*", rank_expr).filter(f"place <= {n}")


def first_per_key(df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by the SQL ``order_by``."""
    return top_per_key(df, by, order_by, 1).drop("place")


def forward_fill(
    df: DataFrame, column: str, by: Sequence[str], order_by: str
) -> DataFrame:
    """Fill nulls in ``column`` with the key's last non-null value, ordered by ``order_by``.

    Each key is sorted in one task, so its size must be bounded (e.g. one document or a row per day).
    """
    window = f"(PARTITION BY {', '.join(by)} ORDER BY {order_by})"
    return df.withColumn(column, F.expr(f"last({column}) IGNORE NULLS OVER {window}"))


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns``, leaving the data unchanged.

    Spark pushes a filter below a projection by inlining the column's expression, so a parsed or
    derived column would be recomputed for every predicate on it. Routing these columns through a
    generator prevents that, while filters on other columns are still pushed down. It also hides
    any partitioning on these columns from the planner, which ``lookup_join`` relies on.
    """
    aliases = {name: f"_once_{name}" for name in columns}
    generator = f"inline(array(struct({', '.join(aliases)}))) AS ({', '.join(aliases.values())})"
    return df.selectExpr("*", generator).selectExpr(
        *(
            f"{aliases[name]} AS {name}" if name in aliases else name
            for name in df.columns
        )
    )
