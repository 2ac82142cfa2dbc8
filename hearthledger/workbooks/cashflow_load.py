"""Merge cash-flow workbook data into the accounts, ledger and balances tables."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hearthledger.cashflow import codes
from hearthledger.concurrency import run_concurrently
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.keys import (
    new_members,
    require_unique,
    resolve_keys,
    upsert,
)
from hearthledger.operators.rows import (
    aggregate,
    with_expressions,
    first_per_key,
    union_all,
)
from hearthledger.sources.quarantine import (
    filter_valid_rows,
    rejection_reason,
    replace_quarantine,
    replace_quarantined_rows,
)
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import (
    Store,
    conform_to_schema,
    build_partition_filter,
    collect_partitions,
)
from hearthledger.sources.tables import ACCOUNTS, BALANCES, LEDGER, NOTABLE_ENTRIES
from hearthledger.workbooks import budget, entries
from hearthledger.workbooks.books import get_latest_per_year
from hearthledger.workbooks.layout import BOOK, METRICS_TAB
from hearthledger.workbooks.manifest import WorkbookLoader
from hearthledger.workbooks.ordering import read_ordered_cells

# Writes a DataFrame's rejected rows to quarantine under the given subject.
QuarantineWriter = Callable[[str, DataFrame], None]

_HOUSEHOLD_YEAR_EXPRS = ["household_id", "year(t_date) AS year"]
_ACCOUNT_KEY = ["household_id", "account_name"]
_ENTRY_KEY = ["household_id", "entry_id"]
_ANCHOR_KEY = ["household_id", "b_date"]
_IS_MISFILED = "t_date IS NULL OR NOT startswith(entry_id, year(t_date) || '_')"


def register_accounts(
    existing: DataFrame, listed: DataFrame, fact_tables: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return ``existing`` unchanged, plus the ``listed`` accounts that are new to their household.

    A new account takes its category from the last matching row of the earliest workbook listing it.
    New accounts get a null ``stored_id`` and an id that is not used in any of ``fact_tables``.
    """
    deduplicated = first_per_key(listed, _ACCOUNT_KEY, "book_no, row_no DESC")
    new_accounts = new_members(
        existing, deduplicated, _ACCOUNT_KEY, "account_id", fact_tables
    )
    account_cols = [*_ACCOUNT_KEY, "category_code"]
    return existing.selectExpr(
        "account_id", "account_id AS stored_id", *account_cols
    ).unionByName(
        new_accounts.selectExpr("account_id", "NULL AS stored_id", *account_cols)
    )


def upsert_balance(existing: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Upsert opening balances by household and date, tagging each row with an ``action``."""
    existing_keys = existing.selectExpr(*_ANCHOR_KEY, "'replaced' AS action").distinct()
    incoming = opening_balances.join(existing_keys, _ANCHOR_KEY, "left").fillna(
        {"action": "inserted"}
    )
    return upsert(existing.selectExpr("*", "'kept' AS action"), incoming, _ANCHOR_KEY)


def combine_ledger(cells: DataFrame, books: DataFrame, as_of: date) -> DataFrame:
    """Union the actual and forecast entries of ``books``, distinguished by ``version_code``."""
    actual = entries.extract_transactions(cells, books)
    forecast = budget.build_remaining_forecast(
        budget.extract_named_budget(cells, books), as_of
    )
    common_cols = [*_ENTRY_KEY, "t_date", "account AS account_name", "amount"]
    return actual.selectExpr(
        *common_cols, "note", f"{codes.REALITY} AS version_code"
    ).unionByName(
        forecast.selectExpr(
            *common_cols, "'' AS note", f"{codes.FORECAST} AS version_code"
        )
    )


def loaded_years(new_entries: DataFrame) -> DataFrame:
    """Return the distinct ``household_id`` and ``year`` pairs that ``new_entries`` overwrite."""
    return new_entries.selectExpr(*_HOUSEHOLD_YEAR_EXPRS).distinct()


def compute_ledger_diff(
    ledger: DataFrame, accounts: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that ``new_entries`` would apply to ledger actuals."""
    account_names = accounts.selectExpr("account_id", "account_name AS account")
    affected = _filter_by_household_years(
        ledger.filter(codes.IS_REALITY), loaded_years(new_entries), "left_semi"
    )
    old_entries = affected.join(account_names, "account_id", "left")
    value_struct = "struct(t_date, account, amount, coalesce(note, '') AS note)"
    joined = old_entries.selectExpr(*_ENTRY_KEY, f"{value_struct} AS old").join(
        new_entries.selectExpr(*_ENTRY_KEY, f"{value_struct} AS new"),
        _ENTRY_KEY,
        "full",
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        *_ENTRY_KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
        " AS change",
        "old.account AS old_account",
        "new.account AS new_account",
        "old.amount AS old_amount",
        "new.amount AS new_amount",
    )


def load_workbooks(delivery: WorkbookLoader) -> None:
    """Sync accounts, ledger and balances with a delivery, skipping all writes if up to date."""
    store, due_books = delivery.store, delivery.due
    if delivery.continues and due_books.isEmpty():
        return
    books = due_books.filter("delivered").select(*BOOK, "year")
    cells = delivery.due_cells
    # Materialize this small tab because both accounts and balances are read from it.
    metrics_cells = materialize(
        cells.filter(f"sheet = '{METRICS_TAB}'"), "metrics-cells"
    )

    def quarantine(subject: str, df: DataFrame) -> None:
        if delivery.continues:
            replace_quarantined_rows(store, subject, df, due_books.select(BOOK))
        else:
            replace_quarantine(store, subject, df)

    missing_year_reason = rejection_reason({"workbook without a year": "year IS NULL"})
    entry_counts, *_ = run_concurrently(
        store.spark,
        lambda: _load_ledger(
            store, cells, metrics_cells, books, delivery.as_of, quarantine
        ),
        lambda: load_balances(store, metrics_cells, books),
        lambda: quarantine(
            "workbooks", books.withColumn("reason", missing_year_reason)
        ),
        delivery.keep_cells,
    )
    delivery.record(entry_counts)


def sync_workbooks(store: Store, landed: DataFrame, as_of: date) -> DataFrame:
    """Load the changes from a full snapshot of cells and return a summary row per workbook.

    Each row has the columns of ``WorkbookLoader.changes``, plus the count (``entries``) and sum
    (``total``) of the ledger entries for that household and year after the load.
    """
    loader = WorkbookLoader(store, read_ordered_cells(store, landed), as_of)
    load_workbooks(loader)
    totals = aggregate(
        store.read(LEDGER),
        _HOUSEHOLD_YEAR_EXPRS,
        entries="count(*)",
        total="sum(amount)",
    )
    changes = loader.changes()
    return changes.join(totals, ["household_id", "year"], "left").selectExpr(
        *changes.columns, "zeroifnull(entries) AS entries", "zeroifnull(total) AS total"
    )


def load_accounts(
    store: Store,
    cells: DataFrame,
    books: DataFrame,
    quarantine: QuarantineWriter,
    ledger_summary: DataFrame | None = None,
) -> DataFrame:
    """Write and return ``register_accounts``; rows with an unknown category are quarantined.

    Stored accounts never change, so once the store has the table only the new ones are written.
    ``notable`` are the ``notable_entries``, if the caller has them at hand.
    """
    ledger_summary = (
        notable_entries(store) if ledger_summary is None else ledger_summary
    )
    listed = entries.extract_accounts(cells, books).withColumn(
        "reason", rejection_reason({"unknown category": "category_code IS NULL"})
    )
    listed = materialize(listed, "listed-accounts")
    accounts = register_accounts(
        store.read(ACCOUNTS), filter_valid_rows(listed), [ledger_summary]
    )
    if store.owns(ACCOUNTS):
        write_accounts = partial(
            store.append, ACCOUNTS, accounts.filter("stored_id IS NULL")
        )
    else:
        write_accounts = partial(store.replace, ACCOUNTS, accounts)
    run_concurrently(
        store.spark, write_accounts, lambda: quarantine("accounts", listed)
    )
    return accounts


def load_balances(store: Store, cells: DataFrame, books: DataFrame) -> DataFrame:
    """Write and return the result of ``upsert_balance`` for the opening balances of ``books``.

    Once the table is in the store, it is rewritten only when an existing anchor balance needs
    correcting. Otherwise new balances are appended.
    """
    opening_balances = materialize(
        entries.extract_opening_balance(cells, books), "opening"
    )
    existing = store.read(BALANCES)
    balances = upsert_balance(existing, opening_balances)
    if store.owns(BALANCES) and not _has_anchor_correction(existing, opening_balances):
        store.append(
            BALANCES, opening_balances.join(existing, _ANCHOR_KEY, "left_anti")
        )
    else:
        store.replace(BALANCES, balances)
    return balances


def replace_years(
    store: Store, new_entries: DataFrame, ledger_summary: DataFrame | None = None
) -> None:
    """Overwrite the household years covered by ``new_entries``, and any entry with a matching id.

    Within a year, only the buckets of the affected households are rewritten. Ids are prefixed with
    the year, so they can collide across years only if a stored entry is misfiled (its date and id
    disagree). All other entries skip the shuffle by id. See ``load_accounts`` for ``ledger_summary``.
    """
    misfiled = (
        notable_entries(store) if ledger_summary is None else ledger_summary
    ).filter(_IS_MISFILED)
    years, _ = run_concurrently(
        store.spark,
        lambda: materialize(loaded_years(new_entries), "loaded-years"),
        lambda: require_unique(new_entries, _ENTRY_KEY),
    )
    superseded = misfiled.join(new_entries.select(*_ENTRY_KEY), _ENTRY_KEY)
    affected_dates = union_all(
        [with_expressions(years, t_date="make_date(year, 1, 1)"), superseded]
    )
    partitions = collect_partitions(affected_dates, LEDGER)

    existing = store.read(LEDGER, partitions)
    retained = _filter_by_household_years(
        existing.filter(f"({_IS_MISFILED}) IS NOT TRUE"), years, "left_anti"
    )
    # The side table holds only the keys of misfiled entries; those read from an export are full rows.
    misfiled_source = (
        existing
        if store.owns(LEDGER)
        else misfiled.filter(build_partition_filter(LEDGER, partitions))
    )
    retained_misfiled = _filter_by_household_years(
        misfiled_source.filter(_IS_MISFILED), years, "left_anti"
    )
    merged = upsert(
        retained_misfiled, conform_to_schema(new_entries, LEDGER), _ENTRY_KEY
    )
    store.replace_partitions(LEDGER, retained.unionByName(merged), partitions)


def notable_entries(store: Store) -> DataFrame:
    """Return ledger rows that include every misfiled entry and the maximum account id.

    The rows are stored in a side table, refreshed incrementally from the partitions written since
    its last update. A ledger still read from its export has no partitions to prune and is returned
    in full.
    """
    if not store.owns(LEDGER):
        return store.read_optional(LEDGER)
    existing = store.read(NOTABLE_ENTRIES)
    latest_write = store.current_writes(LEDGER)[0]
    first_row = existing.first()
    changed_partitions = (
        store.changed_since(LEDGER, first_row.ledger_write) if first_row else None
    )
    if changed_partitions == set():
        return existing

    changed_rows = store.read(LEDGER, changed_partitions)
    max_exprs = {
        name: f"max({name})" for name in ("household_id", "account_id", "t_date")
    }
    summary_dfs = [
        changed_rows.filter(_IS_MISFILED),
        aggregate(changed_rows, [LEDGER.partition_id], **max_exprs),
    ]
    if changed_partitions:
        summary_dfs.append(
            existing.filter(f"NOT {build_partition_filter(LEDGER, changed_partitions)}")
        )
    ledger_summary = with_expressions(
        union_all(summary_dfs), ledger_write=f"'{latest_write}'"
    )
    return store.replace(NOTABLE_ENTRIES, ledger_summary)


def _materialize_notable_entries(store: Store) -> DataFrame:
    """Return ``notable_entries`` in a form that is cheap to reread, even for an exported ledger.

    A single scan of the export materializes the misfiled entries and observes the maximum account
    id. That id is added as a row with a null household, so it belongs to no partition.
    """
    ledger_summary = notable_entries(store)
    observation = Observation()
    if store.owns(LEDGER):
        return ledger_summary
    observed = ledger_summary.observe(observation, F.max("account_id").alias("highest"))
    misfiled = materialize(observed.filter(_IS_MISFILED), "misfiled-entries")
    max_account_id = lit(observation.get["highest"]).cast("bigint").alias("account_id")
    return union_all([misfiled, store.spark.sql("VALUES (0)").select(max_account_id)])


def _load_ledger(
    store: Store,
    cells: DataFrame,
    metrics_cells: DataFrame,
    books: DataFrame,
    as_of: date,
    quarantine: QuarantineWriter,
) -> DataFrame:
    """Write accounts and ledger; return ``accepted`` and ``rejected`` counts per household year."""
    latest_books = get_latest_per_year(books)
    ledger_summary = _materialize_notable_entries(store)
    new_entries, _ = run_concurrently(
        store.spark,
        lambda: materialize(
            combine_ledger(cells, latest_books, as_of), "named-entries"
        ),
        lambda: load_accounts(store, metrics_cells, books, quarantine, ledger_summary),
    )
    resolved = resolve_keys(
        new_entries, store.read(ACCOUNTS), _ACCOUNT_KEY, "account_id"
    )
    reason = rejection_reason({"unknown account": "account_id IS NULL"})
    validated = materialize(resolved.withColumn("reason", reason), "entries")
    with_book_no = lookup_join(
        with_expressions(validated, year="year(t_date)"),
        latest_books,
        ["household_id", "year"],
    )
    run_concurrently(
        store.spark,
        lambda: replace_years(store, filter_valid_rows(validated), ledger_summary),
        lambda: quarantine("entries", with_book_no),
    )
    return aggregate(
        validated,
        _HOUSEHOLD_YEAR_EXPRS,
        accepted="count(account_id)",
        rejected="count(reason)",
    )


def _has_anchor_correction(existing: DataFrame, opening_balances: DataFrame) -> bool:
    """Check whether any opening balance's key is stored with a different amount or has duplicates."""
    key_stats = aggregate(
        existing, _ANCHOR_KEY, anchors="count(*)", amount="max(balance)"
    )
    return (
        not key_stats.join(opening_balances, _ANCHOR_KEY)
        .filter("anchors > 1 OR amount <> balance")
        .isEmpty()
    )


def _filter_by_household_years(
    ledger: DataFrame, years: DataFrame, how: str
) -> DataFrame:
    """Keep (``left_semi``) or exclude (``left_anti``) the entries in the given household ``years``."""
    with_year = ledger.selectExpr("*", "year(t_date) AS year")
    return lookup_join(with_year, years, ["household_id", "year"], how).drop("year")
