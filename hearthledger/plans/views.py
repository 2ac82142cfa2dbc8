"""Register stored tables as temp views for SQL queries."""

from collections.abc import Iterable

from hearthledger.cashflow.ledger import ledger_view
from hearthledger.securities.mart import get_mart_table
from hearthledger.sources import tables
from hearthledger.sources.quarantine import list_quarantine_tables
from hearthledger.sources.store import Store
from hearthledger.sources.tables import Table

LEDGER_VIEW = "v_transactions"


def existing_tables(store: Store) -> list[Table]:
    """Return every table that has been exported or written."""
    prefix = f"{tables.RATES.name}_"
    base_currencies = [
        name.removeprefix(prefix)
        for name in store.table_names()
        if name.startswith(prefix)
    ]
    rate_templates = tables.RATES, tables.STREAMED_RATES, tables.PENDING_RATES
    rate_tables = [
        tables.rates_in(base, table)
        for base in base_currencies
        for table in rate_templates
    ]
    tables_by_name = tables.get_tables_by_name() | {
        tables.STOCK_ANALYSIS.name: get_mart_table(store)
    }
    return list(
        filter(
            store.exists,
            [*tables_by_name.values(), *rate_tables, *list_quarantine_tables(store)],
        )
    )


def register_tables(store: Store, source_tables: Iterable[Table]) -> None:
    """Register the current snapshot of each table as a temp view with the same name."""
    for table in source_tables:
        store.read(table).createOrReplaceTempView(table.name)


def register_ledger_view(store: Store) -> None:
    """Register a temp view of the ledger with codes resolved to names."""
    entries = ledger_view(store.read(tables.LEDGER), store.read(tables.ACCOUNTS))
    entries.createOrReplaceTempView(LEDGER_VIEW)


def register_all(store: Store) -> None:
    """Register all existing tables and the ledger view to initialize a new SQL session."""
    register_tables(store, existing_tables(store))
    if store.exists(tables.LEDGER):
        register_ledger_view(store)
