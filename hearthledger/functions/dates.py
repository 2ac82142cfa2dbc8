"""Expressions for dates, quarters and reporting periods."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, regexp_substr, try_to_date

# Years outside this range are treated as typos.
FIRST_YEAR, LAST_YEAR = 1900, 2099
YEAR_PATTERN = "(?:19|20)[0-9]{2}"


class DateFormat(Enum):
    """Supported date formats, each with a validation regex, parse pattern and output pattern."""

    ISO = (YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}", "yyyy-M-d", "yyyy-MM-dd")
    DOTTED = (r"[0-9]{1,2}\.[0-9]{1,2}\." + YEAR_PATTERN, "d.M.yyyy", "dd.MM.yyyy")
    SLASHED = (r"[0-9]{1,2}/[0-9]{1,2}/" + YEAR_PATTERN, "M/d/yyyy", "MM/dd/yyyy")

    def __init__(self, shape: str, read_pattern: str, write_pattern: str) -> None:
        self.shape = shape
        self.read_pattern = read_pattern
        self.write_pattern = write_pattern


def parse_date(text: Column | str, fmt: DateFormat) -> Column:
    """Parse the entire string as a date with optional zero padding; return null if invalid."""
    return try_to_date(regexp_substr(text, lit(rf"\A{fmt.shape}\z")), fmt.read_pattern)


def format_date(date_col: Column | str, fmt: DateFormat) -> Column:
    """Format a date as a zero-padded string."""
    return date_format(date_col, fmt.write_pattern)


def parse_period(label: str) -> Column:
    """Parse ``2015``, ``2015H1`` or ``2015Q3`` from column ``label``; other formats return null.

    Returns a struct of ``period_year``, ``periods_per_year``, ``period_number`` and ``report_date``
    (the day after the period ends).
    """
    year = f"int(left({label}, 4))"
    periods = f"CASE substr({label}, 5, 1) WHEN 'Q' THEN 4 WHEN 'H' THEN 2 ELSE 1 END"
    number = f"IF(length({label}) = 4, 1, int(right({label}, 1)))"
    return expr(rf"""
        CASE WHEN {label} RLIKE r'\A{YEAR_PATTERN}(H[12]|Q[1-4])?\z' THEN struct(
            {year} AS period_year,
            {periods} AS periods_per_year,
            {number} AS period_number,
            add_months(make_date({year}, 1, 1), int(12 * {number} div {periods})) AS report_date
        ) END
        """)


def quarter_start(year: str, quarter: str) -> str:
    """Return a SQL expression for the first day of a quarter (1 to 4)."""
    return f"make_date({year}, 3 * ({quarter}) - 2, 1)"


def quarter_end(year: str, quarter: str) -> str:
    """Return a SQL expression for the last day of a quarter (1 to 4)."""
    return f"last_day(make_date({year}, 3 * ({quarter}), 1))"
