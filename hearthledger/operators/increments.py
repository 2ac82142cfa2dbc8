"""High-water mark helpers for incremental loads."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit

from hearthledger.operators.rows import aggregate


def high_water_mark(
    df: DataFrame, date_col: str, default: date | None = None
) -> Column:
    """Return a scalar subquery for the maximum ``date_col``, falling back to ``default``."""
    return df.agg(
        ifnull(F.max(date_col), lit(default and str(default)).cast("date"))
    ).scalar()


def latest_day_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Return all rows for the latest date in the table."""
    return df.filter(col(date_col) == high_water_mark(df, date_col))


def newer_than(
    incoming: DataFrame,
    existing: DataFrame,
    date_col: str,
    default: date = date.min,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return incoming rows after the high-water mark of ``existing``, globally or per ``by`` key.

    ``default`` is used where there is no high-water mark.
    """
    if not by:
        return incoming.filter(
            col(date_col) > high_water_mark(existing, date_col, default)
        )
    max_dates = aggregate(existing, by, _mark=f"max({date_col})")
    joined = incoming.join(max_dates, list(by), "left")
    return joined.filter(f"{date_col} > coalesce(_mark, DATE'{default}')").drop("_mark")


def missing_days(
    existing: DataFrame, date_col: str, default: date, as_of: date
) -> DataFrame:
    """Return ``(day, mark)`` for each date after the high-water mark and before ``as_of``."""
    max_date = aggregate(
        existing, [], mark=f"coalesce(max({date_col}), DATE'{default}')"
    )
    return max_date.filter(f"mark + 1 < DATE'{as_of}'").selectExpr(
        f"explode(sequence(mark + 1, DATE'{as_of}' - 1)) AS day", "mark"
    )
