"""Rolling minimum and maximum over a window of days, at a cost independent of the window size."""

from pyspark.sql import DataFrame


def with_rolling_range(
    df: DataFrame, key_col: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add the ``low`` and ``high`` of ``value_col`` over the ``days`` days ending at each row.

    ``df`` must have one row per key and date. Spark would rescan a sliding frame for every row, so
    this uses the van Herk/Gil-Werman algorithm. With blocks of ``days`` days, any window is a
    suffix of one block plus a prefix of the next, and both only need a running min and max. Each
    row is therefore replicated into the next block, where it contributes to rows at lower offsets.
    """
    partition_by = f"PARTITION BY {key_col}, _block"
    with_blocks = df.selectExpr(
        "*",
        f"floor(unix_date({date_col}) / {days}) AS _block",
        f"pmod(unix_date({date_col}), {days}) AS _offset",
    )
    prefix_ranges = with_blocks.selectExpr(
        "*",
        f"min({value_col}) OVER ({partition_by} ORDER BY _offset) AS _low",
        f"max({value_col}) OVER ({partition_by} ORDER BY _offset) AS _high",
    )
    replicated = prefix_ranges.selectExpr(
        "* EXCEPT (_block)",
        "stack(2, _block, false, _block + 1, true) AS (_block, _lent)",
    )
    suffix = f"(IF(_lent, {value_col}, NULL)) OVER ({partition_by} ORDER BY _offset DESC, _lent)"
    ranges = replicated.selectExpr(
        *df.columns,
        "_lent",
        f"least(_low, min{suffix}) AS low",
        f"greatest(_high, max{suffix}) AS high",
    )
    return ranges.filter("NOT _lent").drop("_lent")
