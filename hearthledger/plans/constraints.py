"""Validate the integrity constraints that reports rely on but file storage cannot enforce."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthledger.cashflow import codes
from hearthledger.macro.jobs import all_series
from hearthledger.operators.rows import aggregate, union_all
from hearthledger.sources import tables
from hearthledger.sources.currencies import resolve_currencies
from hearthledger.sources.store import Store
from hearthledger.sources.tables import ACCOUNTS, STOCKS, Table


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for one table.

    Attributes:
        table: The table to validate.
        key: Columns that form a unique key.
        parent: A table whose id (its first column) every row must reference through a foreign key
            of the same name.
        bad_code: SQL predicate matching rows that reference an unknown code.
        incomplete: SQL predicate matching rows that are missing a required value.
    """

    table: Table
    key: tuple[str, ...] = ()
    parent: Table | None = None
    bad_code: str | None = None
    incomplete: str | None = None


CONSTRAINTS = (
    Constraints(
        tables.LEDGER,
        key=("household_id", "entry_id"),
        parent=ACCOUNTS,
        bad_code=f"NOT {codes.IS_KNOWN_VERSION}",
        incomplete="t_date IS NULL",
    ),
    Constraints(
        ACCOUNTS,
        key=("household_id", "account_name"),
        bad_code=f"NOT {codes.IS_KNOWN_CATEGORY}",
    ),
    Constraints(
        tables.BALANCES, key=("household_id", "b_date"), incomplete="b_date IS NULL"
    ),
    Constraints(STOCKS, key=("ticker",)),
    Constraints(
        tables.PRICES,
        key=("stock_id", "b_date"),
        parent=STOCKS,
        incomplete="b_date IS NULL",
    ),
    Constraints(
        tables.TRADES,
        parent=STOCKS,
        incomplete="sell_date IS NOT NULL AND sell_price IS NULL",
    ),
    Constraints(tables.DIVIDENDS, parent=STOCKS),
    Constraints(tables.REPORTS, key=("stock_id", "report_date"), parent=STOCKS),
    Constraints(tables.RATES, key=("b_date", "currency")),
    Constraints(
        tables.MACRO_SERIES,
        key=("market_id", "series", "obs_day"),
        incomplete="obs_value IS NULL",
    ),
)


def check_constraints(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count uniqueness, referential integrity and not-null violations in each base table."""
    store = Store(spark, input_dir, store_dir)
    return union_all(
        [df for rules in CONSTRAINTS for df in count_violations(store, rules)]
    )


def count_violations(store: Store, constraints: Constraints) -> Iterator[DataFrame]:
    """Yield DataFrames of ``table_name``, ``rule`` and ``violations``, with one row per rule."""
    table, parent = constraints.table, constraints.parent
    if table is tables.RATES:
        table = resolve_currencies(store).rates
    df = all_series(store) if table is tables.MACRO_SERIES else store.read(table)

    def sum_by_rule(counts: DataFrame, **exprs: str) -> DataFrame:
        sums = ", ".join(
            f"'{rule}', coalesce(sum({expr}), 0)" for rule, expr in exprs.items()
        )
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(exprs)}, {sums}) AS (rule, violations)",
        )

    aggs = {"key": "count(*) - 1"} if constraints.key else {}
    if constraints.incomplete:
        aggs["required"] = f"count_if({constraints.incomplete})"
    if constraints.bad_code and not parent:
        aggs["reference"] = f"count_if({constraints.bad_code})"
    if aggs:
        yield sum_by_rule(
            aggregate(df, constraints.key, **aggs), **{rule: rule for rule in aggs}
        )

    if parent:
        id_col = parent.schema.names[0]
        bad_codes_expr = f"count_if({constraints.bad_code or 'false'})"
        counts = aggregate(df, [id_col], uses="count(*)", bad_codes=bad_codes_expr)
        ids = store.read(parent).selectExpr(id_col, "true AS found")
        yield sum_by_rule(
            counts.join(ids, id_col, "left"), reference="IF(found, bad_codes, uses)"
        )
