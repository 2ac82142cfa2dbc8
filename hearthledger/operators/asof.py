"""As-of join: enrich each row with the values in effect on its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthledger.operators.rows import union_all
from hearthledger.operators.sizing import repartition_for_tasks

# Sentinel ``valid_from`` that precedes all other dates.
MIN_DATE = "DATE'0001-01-01'"

# Each time bucket covers 2 ** 7 days.
_BUCKET_BITS = 7
TIME_BUCKET = "time_bucket"
_UNDATED, _NEVER = -(2**31), 2**31 - 1


def as_of_join(
    df: DataFrame,
    key: str,
    date_col: str,
    histories: Sequence[DataFrame],
    like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each row to the latest record for its key in every history, as of ``date_col``.

    A history has the ``key`` column and a ``valid_from`` date, and is unique on that pair. A history
    without ``valid_from`` has one record per key, which always applies, even to rows with a null
    date. A history's columns always come from a single record, and are null if none matches. Input
    rows are never dropped or duplicated.

    The histories are merged into validity intervals, which are split at the start of every time
    bucket that contains rows. The lookup is then a single hash join on key and bucket, regardless
    of the number of histories, and ``df`` is never sorted. A skewed key is spread across its
    buckets, which adaptive query execution can split further.

    Finding the buckets scans ``df`` a second time. If that is expensive, pass a cheaper DataFrame
    with the same keys and time buckets as ``like``. Input that is already bucketed by key and a
    ``TIME_BUCKET`` column is joined without being shuffled.

    If the row count per key is bounded by the number of dates, set ``tasks`` to the desired
    parallelism. The rows are then unioned with the history records, sorted and forward-filled, in
    one shuffle and without intervals. The output is partitioned by key, so a subsequent per-key
    step does not need to shuffle the enriched rows again.
    """
    names = [f"_history_{i}" for i in range(len(histories))]
    entries = [
        _history_entries(history, key, name) for history, name in zip(histories, names)
    ]
    window = f"(PARTITION BY {key} ORDER BY _from)"
    forward_fill_exprs = [
        f"last({name}) IGNORE NULLS OVER {window} AS {name}" for name in names
    ]
    value_cols = [f"{name}.*" for name in names]

    epoch_day = _day_number(date_col)
    bucket = time_bucket(date_col)
    if tasks is not None:
        tagged_df = df.selectExpr("*", f"{epoch_day} AS _from", "true AS _is_row")
        valid_entries = [entry.filter(f"{key} IS NOT NULL") for entry in entries]
        timeline = repartition_for_tasks(
            union_all([tagged_df, *valid_entries]), tasks, key
        )
        filled_df = timeline.selectExpr(*df.columns, "_is_row", *forward_fill_exprs)
        return filled_df.filter("_is_row").selectExpr(*df.columns, *value_cols)

    join_bucket = TIME_BUCKET if TIME_BUCKET in df.columns else bucket
    bucket_source = df if like is None else like
    bucket_starts = bucket_source.selectExpr(
        key, f"{bucket} << {_BUCKET_BITS} AS _from"
    ).distinct()
    intervals = (
        union_all([bucket_starts, *entries])
        .selectExpr(
            f"{key} AS _key",
            "_from",
            f"lead(_from, 1, {_NEVER}) OVER {window} AS _until",
            *forward_fill_exprs,
        )
        .filter("_from < _until")
        .selectExpr("_key", "_from", "_until", *value_cols)
    )

    join_condition = expr(
        f"{key} = _key AND {join_bucket} = (_from >> {_BUCKET_BITS}) "
        f"AND {epoch_day} >= _from AND {epoch_day} < _until"
    )
    return df.join(intervals.hint("shuffle_hash"), join_condition, "left").drop(
        "_key", "_from", "_until"
    )


def time_bucket(date_col: str) -> str:
    """Return a SQL expression for the time bucket of ``date_col``. Nulls get their own bucket."""
    return f"({_day_number(date_col)} >> {_BUCKET_BITS})"


def _day_number(date_col: str) -> str:
    return f"coalesce(unix_date({date_col}), {_UNDATED})"


def _history_entries(history: DataFrame, key: str, alias: str) -> DataFrame:
    value_cols = ", ".join(
        column for column in history.columns if column not in (key, "valid_from")
    )
    start = "unix_date(valid_from)" if "valid_from" in history.columns else _UNDATED
    return history.selectExpr(
        key, f"{start} AS _from", f"struct({value_cols}) AS {alias}"
    )
