"""Version, type and category codes for ledger entries."""

from collections.abc import Mapping

REALITY, FORECAST = 1, 2
REVENUE, COST = 1, 2

VERSION_NAMES = {REALITY: "Reality", FORECAST: "Forecast"}
TYPE_NAMES = {REVENUE: "Revenue", COST: "Cost"}
REVENUE_CATEGORIES = {1: "Job", 2: "Passive", 3: "Rest"}
COST_CATEGORIES = {4: "Needs", 5: "Savings", 6: "Wants"}

CATEGORY_NAMES = REVENUE_CATEGORIES | COST_CATEGORIES
CATEGORY_TYPES = dict.fromkeys(REVENUE_CATEGORIES, REVENUE) | dict.fromkeys(
    COST_CATEGORIES, COST
)


def translate(column: str, mapping: Mapping[int | str, int | str]) -> str:
    """Build a SQL CASE expression to map ``column``; the lookup is too small to justify a join."""
    cases = " ".join(f"WHEN {code!r} THEN {value!r}" for code, value in mapping.items())
    return f"CASE {column} {cases} END"


# SQL expressions over the ``version_code`` and ``category_code`` columns.
IS_REALITY = f"version_code = {REALITY}"
IS_FORECAST = f"version_code = {FORECAST}"
IS_KNOWN_VERSION = f"version_code IN {tuple(VERSION_NAMES)}"
IS_REVENUE = f"category_code IN {tuple(REVENUE_CATEGORIES)}"
IS_COST = f"category_code IN {tuple(COST_CATEGORIES)}"
IS_KNOWN_CATEGORY = f"category_code IN {tuple(CATEGORY_NAMES)}"
VERSION_NAME = translate("version_code", VERSION_NAMES)
CATEGORY_NAME = translate("category_code", CATEGORY_NAMES)
TYPE_NAME = translate(
    "category_code",
    {category: TYPE_NAMES[type_code] for category, type_code in CATEGORY_TYPES.items()},
)
