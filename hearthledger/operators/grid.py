"""Pivot spreadsheet cells into rows, and apply updated values back to cells.

Each cell is a row with ``row_no``, ``col_no``, ``cell_text`` and the key columns of its tab.
A cell is blank if it is missing, null or empty. Duplicate deliveries of a tab are deduplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.keys import upsert
from hearthledger.operators.rows import aggregate

_WORD_BITS = 32


def tab_rows(
    cells: DataFrame, by: Sequence[str], layout: Mapping[str, int], start: int
) -> DataFrame:
    """Pivot cells into one row per tab and ``row_no``, beginning at row ``start``.

    ``layout`` maps output column names to column numbers. Blank cells become null, and rows whose
    first ``layout`` column is blank are dropped.
    """
    col_nos = ", ".join(map(str, layout.values()))
    non_blank = cells.filter(
        f"row_no >= {start} AND col_no IN ({col_nos}) AND cell_text <> ''"
    )
    aggs = {
        name: f"max(IF(col_no = {n}, cell_text, NULL))" for name, n in layout.items()
    }
    return aggregate(non_blank, [*by, "row_no"], **aggs).filter(
        f"{next(iter(layout))} IS NOT NULL"
    )


def take_until_blank(
    cells: DataFrame,
    by: Sequence[str],
    layout: Mapping[str, int],
    start: int,
    only: DataFrame | None = None,
) -> DataFrame:
    """Like ``tab_rows``, but truncate each tab at the first blank in the first ``layout`` column.

    ``only`` filters tabs by joining on the columns it shares with ``by``. Its other columns are
    added to the result, which avoids a separate row-level join.
    """
    cutoffs = _first_blank_row(cells, by, next(iter(layout.values())), start)
    if only is not None:
        cutoffs = cutoffs.join(only, [name for name in by if name in only.columns])
    pivoted = tab_rows(cells, by, layout, start)
    return (
        lookup_join(pivoted, cutoffs, by)
        .filter("row_no < first_blank")
        .drop("first_blank")
    )


def overwrite_cells(
    cells: DataFrame, changes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Deduplicate ``cells`` and upsert ``changes`` by cell address."""
    return upsert(cells.distinct(), changes, [*by, "row_no", "col_no"])


def _first_blank_row(
    cells: DataFrame, by: Sequence[str], col_no: int, start: int
) -> DataFrame:
    """Find each tab's ``first_blank`` row in column ``col_no``, without a single-task sort.

    Non-blank rows are encoded in a bitmap of 32-bit words. Each row also emits an empty next word,
    so a run that ends on a word boundary is still followed by an unset bit. The result is the
    lowest unset bit across all words, or ``start`` if the first word is missing.
    """
    bits = cells.filter(
        f"row_no >= {start} AND col_no = {col_no} AND cell_text <> ''"
    ).selectExpr(
        *by,
        f"(row_no - {start}) div {_WORD_BITS} AS word",
        f"1L << ((row_no - {start}) % {_WORD_BITS}) AS bit",
    )
    padded = bits.selectExpr(*by, "stack(2, word, bit, word + 1, 0L) AS (word, bit)")
    words = aggregate(
        padded, [*by, "word"], run="bit_count(bit_or(bit) & ~(bit_or(bit) + 1))"
    )
    run_length = f"min(word * {_WORD_BITS} + run) FILTER (WHERE run < {_WORD_BITS})"
    return aggregate(
        words, by, first_blank=f"{start} + IF(min(word) = 0, {run_length}, 0)"
    )
