"""Normalize annual, semiannual and quarterly company reports to calendar quarters."""

from pyspark.sql import DataFrame

from hearthledger.functions.dates import FIRST_YEAR, LAST_YEAR, quarter_start
from hearthledger.functions.exact import ratio, divide_rounded
from hearthledger.operators.calendars import fill_periods
from hearthledger.operators.rows import aggregate, with_expressions

REPORT_KEY = ["stock_id", "report_date"]
QUARTER_KEY = ["stock_id", "quarter_date"]

_WELL_FORMED = (
    "periods_per_year IN (1, 2, 4) AND period_number >= 1 AND period_number <= periods_per_year "
    f"AND period_year >= {FIRST_YEAR} AND period_year <= {LAST_YEAR}"
)

# When reports share a date, the maximum of this struct determines the balance sheet.
_BALANCE_SHEET = "struct(periods_per_year, assets, equity)"


def split_into_quarters(reports: DataFrame) -> DataFrame:
    """Explode each valid report into one row per quarter, allocating income and profit evenly.

    Each quarter is rounded independently, so the sum may differ from the reported total.
    """
    return with_quarters(reports.filter(_WELL_FORMED))


def last_reported_quarter(quarters: DataFrame) -> DataFrame:
    """Return the latest ``quarter_date`` covered per stock and report date."""
    return aggregate(quarters, REPORT_KEY, quarter_date="max(quarter_date)")


def balance_sheets(reports: DataFrame) -> DataFrame:
    """Return assets and equity per stock and report date, from the highest-frequency report."""
    deduplicated = aggregate(reports, REPORT_KEY, sheet=f"max({_BALANCE_SHEET})")
    return deduplicated.selectExpr(*REPORT_KEY, "sheet.assets", "sheet.equity")


def report_figures(reports: DataFrame) -> DataFrame:
    """Return the balance sheet and trailing four-quarter results per stock and report date.

    The window ends with the latest calendar quarter reported on that date. All reports are summed,
    so overlaps are double-counted and gaps leave a partial sum; ``report_coverage`` identifies
    both. Results are null for dates with only malformed periods.
    """
    quarterly = aggregate(
        with_quarters(reports),
        [*REPORT_KEY, "quarter_date"],
        sheet=f"max({_BALANCE_SHEET})",
        profit="try_sum(profit)",
        income="try_sum(income)",
    )
    trailing_window = (
        "(PARTITION BY stock_id ORDER BY year(quarter_date) * 4 + quarter(quarter_date) "
        "RANGE 3 PRECEDING)"
    )
    trailing = quarterly.selectExpr(
        *REPORT_KEY,
        "sheet",
        f"""struct(
            quarter_date AS last_reported_quarter,
            try_sum(profit) OVER {trailing_window} AS profit_last_4q,
            try_sum(income) OVER {trailing_window} AS revenue_last_4q
        ) AS results""",
    )
    latest = aggregate(trailing, REPORT_KEY, sheet="max(sheet)", results="max(results)")
    return latest.selectExpr(*REPORT_KEY, "sheet.assets", "sheet.equity", "results.*")


def trailing_four_quarters(reports: DataFrame) -> DataFrame:
    """Return only the trailing results of ``report_figures``, for dates with a valid report."""
    return report_figures(reports.filter(_WELL_FORMED)).drop("assets", "equity")


def profitability(financials: DataFrame) -> DataFrame:
    """Add return on equity and net profit margin, which need no exchange rate."""
    return with_expressions(
        financials,
        roe=ratio("profit_last_4q", "equity", 4),
        npm=ratio("profit_last_4q", "revenue_last_4q", 4),
    )


def as_history(financials: DataFrame) -> DataFrame:
    """Convert financials keyed by report date into a history for ``as_of_join``."""
    return financials.selectExpr(
        "* EXCEPT (report_date)",
        "report_date AS valid_from",
        "report_date AS last_report_publish_date",
    )


def report_coverage(quarters: DataFrame) -> DataFrame:
    """Find coverage gaps and overlaps between each stock's first and last reported quarter."""
    coverage = aggregate(
        quarters,
        QUARTER_KEY,
        reports="count(*)",
        # A quarter falls in one period per frequency, and frequencies 1, 2 and 4 act as bit flags.
        distinct_periods="bit_count(bit_or(periods_per_year))",
    )
    all_quarters = fill_periods(coverage, "stock_id", "quarter_date", months=3)
    return all_quarters.filter("reports <> 1").selectExpr(
        "*", "IF(reports = 0, 'gap', 'overlap') AS problem"
    )


def with_quarters(reports: DataFrame) -> DataFrame:
    """Like ``split_into_quarters``, but keep malformed reports with null quarter and results."""
    with_span = with_expressions(
        reports, span=f"IF({_WELL_FORMED}, int(4 div periods_per_year), NULL)"
    )
    covered_quarters = "sequence(span * (period_number - 1) + 1, span * period_number)"
    return with_expressions(
        with_span.selectExpr("*", f"explode_outer({covered_quarters}) AS quarter"),
        quarter_date=quarter_start("period_year", "quarter"),
        income=divide_rounded("income", "span"),
        profit=divide_rounded("profit", "span"),
    )
