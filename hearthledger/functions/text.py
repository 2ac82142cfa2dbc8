"""Parse numbers from manually entered cells and web pages.

Amounts, fees and page prices are parsed leniently: the leading number is used, defaulting to 0.
Plain numbers are parsed strictly and default to null. A value that overflows its type is treated
as unparseable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    ifnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    when,
)

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(?:\.[0-9]+)?"


def try_cast_numeric(value: Column, data_type: str) -> Column:
    """Round and cast a number or numeric string to a decimal or integer type; null on overflow."""
    if data_type.startswith("decimal"):
        return value.try_cast(data_type)
    return value.try_cast("decimal(19,0)").try_cast(data_type)


def parse_amount(text: Column | str) -> Column:
    """Parse the leading integer (default 0), ignoring commas: ``1,234.99`` becomes 1234."""
    digits = regexp_extract(_remove_commas(text), rf"\A\s*({_INTEGER})", 1)
    return _zero_if_null(digits.try_cast("bigint"), "bigint")


def amount_parse_error(text: Column | str) -> Column:
    """Return why ``parse_amount`` would misparse a value: ``unreadable``, ``cut short`` or null."""
    cleaned = _remove_commas(text)
    has_leading_number = rlike(cleaned, lit(rf"\A\s*{_INTEGER}"))
    has_trailing_digits = rlike(cleaned, lit(rf"(?s)\A\s*(?>{_DECIMAL}).*[0-9]"))
    return when(~has_leading_number, "unreadable").when(
        has_trailing_digits, "cut short"
    )


def parse_number(text: Column | str, data_type: str) -> Column:
    """Parse the entire string as ``data_type``, ignoring thousands separators; null if invalid."""
    digits = regexp_extract(_remove_commas(text), rf"\A *({_DECIMAL}) *\z", 1)
    return try_cast_numeric(digits, data_type)


def parse_fee(text: Column | str) -> Column:
    """Parse the leading decimal (default 0): ``175.39 CZK`` is 175.39 and ``free`` is 0.00."""
    return _zero_if_null(
        try_cast_numeric(_extract_leading_decimal(text), "decimal(8,2)"), "decimal(8,2)"
    )


def parse_percent(text: Column | str) -> Column:
    """Parse the leading percentage as a fraction (default 0): ``27.5%`` becomes 0.28."""
    fraction = concat(_extract_leading_decimal(text), lit("E-2"))
    return _zero_if_null(try_cast_numeric(fraction, "decimal(4,2)"), "decimal(4,2)")


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse a price with spaces and a decimal comma (default 0): ``1 234,50 CZK`` is 1234.50."""
    normalized = translate(regexp_replace(text, r"(?U)\s", ""), ",", ".")
    digits = regexp_extract(normalized, rf"\A({_DECIMAL})", 1)
    return _zero_if_null(try_cast_numeric(digits, "decimal(10,2)"), "decimal(10,2)")


def normalize_note(note: Column | str) -> Column:
    """Lowercase and trim a note, collapsing consecutive whitespace to a single space."""
    return trim(regexp_replace(lower(note), r"[ \t\r\n]+", " "))


def _remove_commas(text: Column | str) -> Column:
    return replace(text, lit(","))


def _extract_leading_decimal(text: Column | str) -> Column:
    return regexp_extract(_remove_commas(text), rf"\A\s*({_DECIMAL})", 1)


def _zero_if_null(value: Column, data_type: str) -> Column:
    return ifnull(value, expr(f"CAST(0 AS {data_type})"))
