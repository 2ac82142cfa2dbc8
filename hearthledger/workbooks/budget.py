"""Extract and compare the planned and actual budget amounts in cash-flow workbooks.

The plan and actual tabs are matched by cell position, not by account name. Both hold unsigned
amounts, including for costs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthledger.functions.text import parse_amount
from hearthledger.operators.grid import overwrite_cells
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, union_all
from hearthledger.workbooks import layout
from hearthledger.workbooks.books import filter_dated, filter_with_tab
from hearthledger.workbooks.entries import to_ledger_entries, extract_transactions
from hearthledger.workbooks.layout import ACTUAL_TAB, BOOK, PLAN_TAB


def extract_budget(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Return ``plan`` and ``actual`` for every budget row and month of workbooks with a plan tab.

    Blank cells default to 0, and ``account`` is null where the plan tab has no account name.
    """
    grid = filter_with_tab(filter_dated(books), cells, PLAN_TAB).selectExpr(
        *BOOK, "year", f"explode(array{layout.BUDGET_ROWS}) AS row_no"
    )
    return _explode_months(
        grid.join(_extract_budget_lines(cells, PLAN_TAB), [*BOOK, "row_no"], "left")
    )


def extract_named_budget(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Return the ``extract_budget`` rows that have an account, without building the full grid."""
    named_lines = _extract_budget_lines(cells, PLAN_TAB).filter("account IS NOT NULL")
    return _explode_months(named_lines.join(filter_dated(books), BOOK))


def reconcile_forecast(budget: DataFrame, as_of: date) -> DataFrame:
    """Set ``plan`` to ``actual`` for past months, and for the current month if ``actual`` is higher."""
    return budget.withColumnRenamed("plan", "plan_before").selectExpr(
        "*",
        f"""CASE WHEN {_month_offset_sql(as_of)} < 0 THEN actual
                 WHEN {_month_offset_sql(as_of)} = 0 THEN greatest(plan_before, actual)
                 ELSE plan_before END AS plan""",
        "plan <> plan_before AS changed",
    )


def update_plan_tabs(cells: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Return the plan tab cells of the reconciled workbooks, overwriting only changed values."""
    books = reconciled.select(*BOOK).distinct()
    plan_cells = lookup_join(
        cells.filter(f"sheet = '{PLAN_TAB}'"), books, BOOK, "left_semi"
    )
    changes = reconciled.filter("changed").selectExpr(
        *BOOK,
        f"'{PLAN_TAB}' AS sheet",
        "row_no",
        f"month - 1 + {layout.BUDGET_MONTH_COLUMNS[0]} AS col_no",
        "string(plan) AS cell_text",
    )
    return overwrite_cells(plan_cells, changes, layout.TAB)


def build_remaining_forecast(budget: DataFrame, as_of: date) -> DataFrame:
    """Build forecast ledger entries for the remaining planned amounts from the current month on.

    Reconciling first has no effect, since it only changes cells that produce no entry either way.
    """
    remaining = budget.filter(
        f"account IS NOT NULL AND {_month_offset_sql(as_of)} >= 0 AND plan > actual"
    )
    entries = to_ledger_entries(
        remaining.selectExpr("*", "plan - actual AS magnitude"), forecast=True
    )
    return entries.select("household_id", "entry_id", "t_date", "account", "amount")


def compute_budget_variance(budget: DataFrame, as_of: date) -> DataFrame:
    """Compute each named budget line's variance over the closed months; positive is favorable."""
    monthly_variance = reconcile_forecast(
        budget.filter("account IS NOT NULL"), as_of
    ).selectExpr(
        "*",
        f"{_month_offset_sql(as_of)} < 0 AS closed",
        "IF(side = 'R', actual - plan_before, plan_before - actual) AS surplus",
    )
    return aggregate(
        monthly_variance,
        [*BOOK, "year", "row_no", "side", "account"],
        plan_closed="sum(IF(closed, plan_before, 0))",
        actual_closed="sum(IF(closed, actual, 0))",
        variance="sum(IF(closed, surplus, 0))",
        bad_months="int(count_if(closed AND surplus < 0))",
        outlook="sum(plan)",
    ).drop("book_no")


def find_report_tab_mismatches(cells: DataFrame, books: DataFrame) -> DataFrame:
    """Find the months and accounts whose reported actual differs from the sum of their entries."""
    books = filter_with_tab(filter_dated(books), cells, ACTUAL_TAB)
    lines = _extract_budget_lines(cells.filter(f"sheet = '{ACTUAL_TAB}'"), ACTUAL_TAB)
    reported = _explode_months(lines.join(books, BOOK)).filter(
        "account IS NOT NULL AND actual <> 0"
    )
    transactions = extract_transactions(cells, books).selectExpr(
        "household_id",
        "year(t_date) AS year",
        "month(t_date) AS month",
        "side",
        "account",
        "IF(side = 'C', -amount, amount) AS magnitude",
    )
    totals = aggregate(
        union_all([reported, transactions]),
        ["household_id", "year", "month", "side", "account"],
        reported="coalesce(sum(actual), 0)",
        entered="coalesce(sum(magnitude), 0)",
    )
    return totals.filter("reported <> entered").selectExpr(
        "*", "reported - entered AS difference"
    )


def _extract_budget_lines(cells: DataFrame, account_tab: str) -> DataFrame:
    """Pivot cells to one row per workbook and budget row, with monthly ``plans`` and ``actuals``."""

    def build_monthly_array_sql(tab: str) -> str:
        amount_exprs = (
            f"max(IF(col_no = {column} AND sheet = '{tab}', amount, NULL))"
            for column in layout.BUDGET_MONTH_COLUMNS
        )
        return f"array({', '.join(amount_exprs)})"

    is_account_cell = (
        f"col_no = {layout.BUDGET_ACCOUNT_COLUMN} AND sheet = '{account_tab}'"
    )
    non_empty_cells = cells.filter(
        f"sheet IN {PLAN_TAB, ACTUAL_TAB} AND row_no IN {layout.BUDGET_ROWS} AND cell_text <> ''"
    )
    return aggregate(
        non_empty_cells.withColumn("amount", parse_amount("cell_text")),
        [*BOOK, "row_no"],
        account=f"max(IF({is_account_cell}, cell_text, NULL))",
        plans=build_monthly_array_sql(PLAN_TAB),
        actuals=build_monthly_array_sql(ACTUAL_TAB),
    )


def _explode_months(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", expr("explode(sequence(1, 12))")).selectExpr(
        *BOOK,
        "year",
        "month",
        f"IF(row_no IN {layout.REVENUE_ROWS}, 'R', 'C') AS side",
        "row_no",
        "account",
        "coalesce(plans[month - 1], 0) AS plan",
        "coalesce(actuals[month - 1], 0) AS actual",
    )


def _month_offset_sql(as_of: date) -> str:
    """Return SQL for the number of months from ``as_of`` to a row's ``year`` and ``month``."""
    return f"((year - {as_of.year}) * 12 + month - {as_of.month})"
