"""Initialise a store from historical exports and summarise its tables."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthledger.cashflow import codes
from hearthledger.concurrency import run_concurrently
from hearthledger.operators.rows import union_all
from hearthledger.plans.maintenance import rewrite_table
from hearthledger.plans.views import register_ledger_view, register_tables
from hearthledger.sources import tables
from hearthledger.sources.currencies import resolve_currencies
from hearthledger.sources.exports import load_table, verify_export
from hearthledger.sources.store import Store, empty
from hearthledger.sources.tables import Table

_CODE_ROWS = {
    tables.VERSIONS: list(codes.VERSION_NAMES.items()),
    tables.TYPES: list(codes.TYPE_NAMES.items()),
    tables.CATEGORIES: [
        (code, name, codes.CATEGORY_TYPES[code])
        for code, name in codes.CATEGORY_NAMES.items()
    ],
}


def init_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    without_history: bool = False,
) -> DataFrame:
    """Write the code tables and load the exported base tables, overwriting any existing data.

    Afterwards the store no longer needs the exports; ``without_history`` creates empty base tables
    instead. Nothing is written if an export does not match its declared schema, and a table with a
    null in a required column is not written. Returns each table's row count and date range.
    """
    store = Store(spark, input_dir, store_dir)
    if not without_history:
        run_concurrently(
            spark,
            *(partial(verify_export, spark, input_dir, t) for t in tables.BASE_TABLES),
        )

    def init_table(table: Table) -> DataFrame:
        if table in _CODE_ROWS:
            arrow_table = pa.table(list(zip(*_CODE_ROWS[table])), table.schema.names)
            df = spark.createDataFrame(arrow_table).coalesce(1)
        elif without_history:
            df = empty(spark, table)
        else:
            df = load_table(spark, input_dir, table)
        return _summarise_table(table, rewrite_table(store, table, df))

    target_tables = [*tables.BASE_TABLES, *_CODE_ROWS]
    summaries = run_concurrently(
        spark, *(partial(init_table, table) for table in target_tables)
    )
    register_tables(store, target_tables)
    register_ledger_view(store)
    return union_all(summaries)


def high_water_marks(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each base table's row count and date range, for monitoring load progress."""
    store = Store(spark, input_dir, store_dir)
    rates = resolve_currencies(store).rates
    active_tables = [
        rates if table is tables.RATES else table for table in tables.BASE_TABLES
    ]
    return union_all(
        [_summarise_table(table, store.read(table)) for table in active_tables]
    )


def _summarise_table(table: Table, df: DataFrame) -> DataFrame:
    date_expr = table.day or "date(NULL)"
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"min({date_expr}) AS first_day",
        f"max({date_expr}) AS last_day",
    )
