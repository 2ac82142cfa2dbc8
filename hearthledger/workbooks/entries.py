"""Extract accounts, opening balances and actual entries from cash-flow workbooks.

Each extractor takes the cells of all workbooks and the ``books`` to extract from.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hearthledger.cashflow import codes
from hearthledger.functions.text import amount_parse_error, parse_amount
from hearthledger.operators.grid import tab_rows, take_until_blank
from hearthledger.operators.rows import first_per_key
from hearthledger.workbooks import layout
from hearthledger.workbooks.books import filter_dated
from hearthledger.workbooks.layout import BOOK


def extract_accounts(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Extract the listed accounts; ``category_code`` is null for unknown categories."""
    account_cells = cells.filter(
        f"sheet = '{layout.METRICS_TAB}' AND row_no IN {layout.ACCOUNT_ROWS}"
    )
    rows = tab_rows(
        account_cells, BOOK, layout.ACCOUNT_COLUMNS, min(layout.ACCOUNT_ROWS)
    )
    code_expr = codes.translate(
        "category", {name: code for code, name in codes.CATEGORY_NAMES.items()}
    )
    return rows.join(filter_dated(books), BOOK, "left_semi").selectExpr(
        "*", f"{code_expr} AS category_code"
    )


def extract_opening_balance(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Extract each household's 1 January balance from the year's latest workbook that has one."""
    metrics_cells = cells.filter(f"sheet = '{layout.METRICS_TAB}'")
    rows = tab_rows(
        metrics_cells, BOOK, layout.BALANCE_COLUMNS, layout.BALANCE_FIRST_ROW
    )
    balance_rows = rows.filter(f"label = '{layout.BALANCE_LABEL}'").join(
        filter_dated(books), BOOK
    )
    return (
        first_per_key(balance_rows, ["household_id", "year"], "book_no DESC, row_no")
        .withColumn("balance", parse_amount("balance"))
        .selectExpr("household_id", "make_date(year, 1, 1) AS b_date", "balance")
    )


def extract_transactions(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Extract entries from the month tabs. Revenue and cost blocks each end at their first blank."""
    offset = layout.COST_BLOCK_OFFSET
    block_cells = cells.filter(f"sheet IN {layout.MONTH_TABS}").selectExpr(
        *BOOK,
        f"int(array_position(array{layout.MONTH_TABS}, sheet)) AS month",
        f"IF(col_no > {offset}, 'C', 'R') AS side",
        "row_no",
        f"IF(col_no > {offset}, col_no - {offset}, col_no) AS col_no",
        "cell_text",
    )
    block_key = [*BOOK, "month", "side"]
    entries = take_until_blank(
        block_cells,
        block_key,
        layout.ENTRY_COLUMNS,
        layout.ENTRY_FIRST_ROW,
        only=filter_dated(books),
    ).withColumn("magnitude", parse_amount("amount"))
    return to_ledger_entries(entries, forecast=False).selectExpr(
        "household_id",
        "entry_id",
        "t_date",
        "side",
        "account",
        "amount",
        "coalesce(note, '') AS note",
    )


def find_misparsed_amounts(cells: DataFrame) -> DataFrame:
    """Find amount cells on month and budget tabs that lose more than their decimals when parsed.

    A value is ``unreadable`` if it does not start with a number, e.g. ``(50)``, and ``cut short``
    if more digits follow the leading number, e.g. ``1 234``.
    """
    amount_col = layout.ENTRY_COLUMNS["amount"]
    month_cols = tuple(layout.BUDGET_MONTH_COLUMNS)
    is_entry_amount = (
        f"sheet IN {layout.MONTH_TABS} AND row_no >= {layout.ENTRY_FIRST_ROW} "
        f"AND col_no IN {amount_col, amount_col + layout.COST_BLOCK_OFFSET}"
    )
    is_budget_amount = (
        f"sheet IN {layout.PLAN_TAB, layout.ACTUAL_TAB} "
        f"AND row_no IN {layout.BUDGET_ROWS} AND col_no IN {month_cols}"
    )
    amount_cells = cells.filter(
        f"book_no > {layout.STOCK_BOOK} AND cell_text <> '' AND ({is_entry_amount} OR {is_budget_amount})"
    )
    validated = amount_cells.withColumns(
        {
            "read_as": parse_amount("cell_text"),
            "problem": amount_parse_error("cell_text"),
        }
    )
    return validated.filter("problem IS NOT NULL").distinct()


def to_ledger_entries(df: DataFrame, forecast: bool) -> DataFrame:
    """Add a ledger entry id, date and signed amount to sheet rows that have a ``magnitude``."""
    return df.withColumns(
        {
            "entry_id": build_transaction_id(
                "year", "month", "side", "row_no", forecast
            ),
            "t_date": expr("make_date(year, month, 1)"),
            "amount": expr("IF(side = 'C', -magnitude, magnitude)"),
        }
    )


def build_transaction_id(
    year: str, month: str, side: str, row: str, forecast: bool
) -> Column:
    """Build an entry id from its workbook position: ``2016_2_C_23``, or ``..._F`` for a forecast."""
    parts = [year, month, side, row, *(["'F'"] if forecast else [])]
    return expr(f"concat_ws('_', {', '.join(parts)})")
