"""Surrogate key lookup and generation, upserts and uniqueness checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, union_all

_ID_LANES = 4096


class DuplicateKeyError(ValueError):
    """Raised when the rows to be written contain a duplicate key."""


def resolve_keys(
    df: DataFrame, dimension: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add each row's surrogate key from ``dimension``: the highest matching id, or null if none."""
    ids = aggregate(dimension, key_cols, **{id_col: f"max({id_col})"})
    return lookup_join(df, ids, key_cols, "left")


def new_members(
    dimension: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    facts: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the incoming rows missing from ``dimension``, each with a new surrogate key.

    ``incoming`` must be unique by ``key_cols``. New ids also exceed every id in ``facts``, so
    orphaned fact rows cannot accidentally match a new member.

    A global sequence would require a single task. Instead, rows are hashed into buckets, and bucket
    ``i`` assigns ids at offset ``i`` with stride ``_ID_LANES``. Ids may have gaps but are
    deterministic, so a retried task assigns the same ones.
    """
    key_sql = ", ".join(key_cols)
    bucket = f"pmod(xxhash64({key_sql}), {_ID_LANES})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {key_sql}) - 1L"
    used_ids = union_all([table.select(id_col) for table in (dimension, *facts)])
    next_id = used_ids.selectExpr(f"coalesce(max({id_col}), 0) + 1").scalar()
    unmatched = incoming.join(
        dimension.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    return unmatched.withColumn(
        id_col, next_id + expr(f"({row_index}) * {_ID_LANES} + {bucket}")
    )


def upsert(existing: DataFrame, incoming: DataFrame, by: Sequence[str]) -> DataFrame:
    """Insert ``incoming`` rows (one per key), replacing all existing rows with a matching key."""
    return lookup_join(existing, incoming.select(*by), by, "left_anti").unionByName(
        incoming
    )


def require_unique(df: DataFrame, by: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if any key is duplicated."""
    duplicate = df.groupBy(*by).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(f"repeated key: {duplicate.asDict()}")
