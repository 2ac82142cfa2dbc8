"""Select the cash-flow workbooks for a job to process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from hearthledger.functions.dates import FIRST_YEAR, LAST_YEAR
from hearthledger.functions.text import parse_amount
from hearthledger.operators.rows import aggregate, first_per_key
from hearthledger.workbooks import layout
from hearthledger.workbooks.layout import BOOK

_IS_CASHFLOW = f"book_no > {layout.STOCK_BOOK}"
_IS_YEAR_CELL = (
    f"sheet = '{layout.METRICS_TAB}' "
    f"AND row_no = {layout.YEAR_ROW} AND col_no = {layout.YEAR_COLUMN}"
)
_VALID_YEAR_EXPR = (
    f"IF(number >= {FIRST_YEAR} AND number <= {LAST_YEAR}, int(number), NULL)"
)


def get_cashflow_cells(cells: DataFrame) -> DataFrame:
    """Return the cash-flow workbook cells, with ``year`` set on year cells that hold a valid year."""
    parsed_year = when(expr(_IS_YEAR_CELL), parse_amount("cell_text"))
    parsed_cells = cells.filter(_IS_CASHFLOW).withColumn("number", parsed_year)
    return parsed_cells.selectExpr(*cells.columns, f"{_VALID_YEAR_EXPR} AS year")


def list_workbooks(cells: DataFrame) -> DataFrame:
    """List every cash-flow workbook with its ``year``, which is null if missing or invalid."""
    return aggregate(get_cashflow_cells(cells), BOOK, year="max(year)")


def list_dated_workbooks(cells: DataFrame) -> DataFrame:
    """List the cash-flow workbooks that have a valid year, reading only the year cells."""
    return filter_dated(list_workbooks(cells.filter(_IS_YEAR_CELL)))


def list_current_workbooks(cells: DataFrame) -> DataFrame:
    """List the latest workbook per household and year, reading only the year cells."""
    year_cells = cells.filter(f"{_IS_CASHFLOW} AND {_IS_YEAR_CELL}")
    parsed_cells = year_cells.withColumn("number", parse_amount("cell_text"))
    return get_latest_per_year(
        parsed_cells.selectExpr(*BOOK, f"{_VALID_YEAR_EXPR} AS year")
    )


def filter_dated(books: DataFrame) -> DataFrame:
    """Keep the workbooks with a non-null year."""
    return books.filter("year IS NOT NULL")


def filter_with_tab(books: DataFrame, cells: DataFrame, tab_name: str) -> DataFrame:
    """Keep the workbooks that contain the tab ``tab_name``, even if all its cells are blank."""
    return books.join(
        cells.filter(f"sheet = '{tab_name}'").select(*BOOK).distinct(),
        BOOK,
        "left_semi",
    )


def get_latest_per_year(books: DataFrame) -> DataFrame:
    """Return the latest workbook (highest ``book_no``) per household and year."""
    return aggregate(
        filter_dated(books), ["household_id", "year"], book_no="max(book_no)"
    )


def get_latest_per_household(books: DataFrame) -> DataFrame:
    """Return each household's latest workbook, whether or not it has a year."""
    return first_per_key(books, ["household_id"], "book_no DESC")
