"""Calendar tables and time series gap filling. Output size scales with date range, not volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthledger.operators.rows import aggregate


def fill_periods(df: DataFrame, key: str, start_col: str, months: int = 1) -> DataFrame:
    """Zero-fill the missing periods between each key's first and last period.

    ``df`` has one row per key and period. ``start_col`` holds the first day of each period, and
    ``months`` is the period length.
    """
    measures = [name for name in df.columns if name not in (key, start_col)]
    next_start = f"lead({start_col}) OVER (PARTITION BY {key} ORDER BY {start_col})"
    return (
        df.selectExpr(
            "*",
            f"coalesce(int(months_between({next_start}, {start_col})), 1) AS _apart",
        )
        .selectExpr("*", f"explode(sequence(0, _apart - 1, {months})) AS _later")
        .selectExpr(
            key,
            f"add_months({start_col}, _later) AS {start_col}",
            *(f"IF(_later = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def observed_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Build a calendar of the distinct non-null dates in ``date_col``.

    Each ``day`` has a zero-based ``day_no``, its ``previous_day`` and ``next_day``, and the
    calendar's ``last_day`` and total number of ``days``. There is at most one row per date, so the
    result is marked for broadcast.
    """
    distinct_dates = df.filter(f"{date_col} IS NOT NULL").select(date_col).distinct()
    sorted_dates = aggregate(
        distinct_dates, [], ordered=f"sort_array(collect_list({date_col}))"
    )
    calendar = sorted_dates.selectExpr(
        "ordered", "posexplode(ordered) AS (day_no, day)"
    ).selectExpr(
        "day",
        "day_no",
        "get(ordered, day_no - 1) AS previous_day",
        "get(ordered, day_no + 1) AS next_day",
        "element_at(ordered, -1) AS last_day",
        "size(ordered) AS days",
    )
    return broadcast(calendar)
