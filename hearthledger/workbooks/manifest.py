"""Detect workbook changes for incremental loads, using a manifest of the previous load.

Each batch is a full snapshot, mostly unchanged from the previous day. A digest is computed for each
tab in a single pass, without shuffling cells. Only tabs whose digest has changed are compared cell
by cell, and only the household years that actual changes can affect are reparsed and rewritten.

The manifest is written last and records the ledger, account and balance table versions it
describes. If another job or an interrupted load has since written to those tables, the manifest is
treated as stale and a full load runs.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, with_expressions, union_all
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import Store
from hearthledger.sources.tables import (
    ACCOUNTS,
    BALANCES,
    LEDGER,
    LOADED_CELLS,
    LOADED_TABS,
)
from hearthledger.workbooks.books import get_cashflow_cells, get_latest_per_household
from hearthledger.workbooks.layout import BOOK, METRICS_TAB, TAB

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"
REMOVED = "removed"

_LOAD_STATUS_COLUMNS = ["as_of_month", "alone", "rejected"]
_HOUSEHOLD_WINDOW = "OVER (PARTITION BY household_id)"


def compute_tab_digests(cells: DataFrame) -> DataFrame:
    """Return each cash-flow tab with its declared ``year`` and a ``digest`` of its non-empty cells.

    The digest is based on a sum, so it is order-independent but changes if a tab is duplicated.
    """
    hashed = with_expressions(
        get_cashflow_cells(cells),
        hash="IF(cell_text <> '', xxhash64(row_no, col_no, cell_text), 0)",
    )
    digest_expr = f"xxhash64(sum(hash >> 32), sum(hash & {2**32 - 1}))"
    return aggregate(hashed, TAB, digest=digest_expr, year="max(year)")


def count_changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count ``changed_cells`` per changed tab. All blanks compare equal; duplicates count once."""
    combined = union_all(
        [
            with_expressions(before, old="cell_text"),
            with_expressions(after, new="cell_text"),
        ]
    )
    non_empty = combined.filter("cell_text <> ''")
    cell_pairs = aggregate(
        non_empty, [*TAB, "row_no", "col_no"], old="max(old)", new="max(new)"
    )
    return aggregate(
        cell_pairs.filter("old IS DISTINCT FROM new"), TAB, changed_cells="count(*)"
    )


def read_last_loaded_cells(store: Store, tabs: DataFrame | None = None) -> DataFrame:
    """Read the last loaded version of the cells in the given manifest ``tabs`` (default: all)."""
    version_key = [*TAB, "digest"]
    tabs = store.read(LOADED_TABS) if tabs is None else tabs
    return lookup_join(
        store.read(LOADED_CELLS), tabs.select(version_key), version_key, "left_semi"
    )


@contextmanager
def keeping_manifest(store: Store) -> Iterator[None]:
    """Keep a current manifest valid across writes that change no rows, such as compaction."""
    was_current = _is_manifest_current(store)
    yield
    if was_current and not _is_manifest_current(store):
        store.replace(LOADED_TABS, store.read(LOADED_TABS), _build_state_label(store))


@dataclass(frozen=True)
class WorkbookLoader:
    """State for incrementally loading a full snapshot of workbook ``cells`` into a ``store``."""

    store: Store
    cells: DataFrame
    as_of: date
    latest_only: bool = False

    @cached_property
    def continues(self) -> bool:
        """Whether the manifest still matches the store's tables, allowing an incremental load."""
        return _is_manifest_current(self.store)

    @cached_property
    def books(self) -> DataFrame:
        """Each workbook's ``year`` and ``status``, and whether it is ``due`` to be loaded.

        Removed workbooks are included because another workbook may now be current for their year.
        """
        books = aggregate(self._tabs, BOOK, year="max(year)", delivered="true")
        if self.store.has_written(LOADED_TABS):
            books = self._compared(books)
        else:
            books = with_expressions(
                books, status=f"'{NEW}'", changed_cells="bigint(NULL)"
            )
        if self.latest_only:
            removed = books.filter(f"status = '{REMOVED}'")
            books = get_latest_per_household(books.filter("delivered")).unionByName(
                removed
            )
        return materialize(self._with_due(books), "workbooks")

    @cached_property
    def due(self) -> DataFrame:
        """The ``books`` to load, materialized separately so a small set joins without a shuffle."""
        due_books = self.books.filter("due")
        return materialize(due_books, "due-workbooks") if self.continues else due_books

    @cached_property
    def due_cells(self) -> DataFrame:
        """The materialized cells of the ``due`` workbooks, or all cells on a full load."""
        if not self.continues and not self.latest_only:
            return self.cells
        return materialize(
            lookup_join(self.cells, self.due.select(BOOK), BOOK, "left_semi"), "cells"
        )

    def keep_cells(self) -> None:
        """Append the cells of due tabs with a new digest, as the baseline for the next batch."""
        changed_tabs = self._due_tabs().join(self._known, [*TAB, "digest"], "left_anti")
        non_empty = self.due_cells.filter("cell_text <> ''")
        digests = materialize(changed_tabs.select(*TAB, "digest"), "new-tabs")
        self.store.append(
            LOADED_CELLS, lookup_join(non_empty, digests, TAB), gather=False
        )

    def record(self, entry_counts: DataFrame) -> None:
        """Write the manifest with each loaded year's ``accepted`` and ``rejected`` entry counts."""
        loaded_tabs = self._due_tabs().join(
            entry_counts, ["household_id", "year"], "left"
        )
        loaded_tabs = loaded_tabs.fillna(0, ["accepted", "rejected"])
        parts = [
            with_expressions(
                loaded_tabs, as_of_month=self._month, alone=str(self.latest_only)
            )
        ]
        if self.continues:
            parts.append(self._known.join(self.due, BOOK, "left_anti"))
        self.store.replace(
            LOADED_TABS, union_all(parts), _build_state_label(self.store)
        )

    def changes(self) -> DataFrame:
        """Return the ``year``, ``status`` and ``changed_cells`` of each workbook in the batch.

        For a new workbook, every non-empty cell counts as changed.
        """
        new_books = self.due.filter(f"status = '{NEW}'").select(BOOK)
        cells_per_tab = count_changed_cells(
            self.cells.limit(0),
            lookup_join(self.due_cells, new_books, BOOK, "left_semi"),
        )
        cells_per_book = aggregate(cells_per_tab, BOOK, filled="sum(changed_cells)")
        return (
            self.books.filter("delivered")
            .join(cells_per_book, BOOK, "left")
            .selectExpr(
                *BOOK,
                "year",
                "status",
                "coalesce(changed_cells, filled, 0) changed_cells",
            )
        )

    @cached_property
    def _tabs(self) -> DataFrame:
        return materialize(compute_tab_digests(self.cells), "tab-digests")

    @cached_property
    def _known(self) -> DataFrame:
        return self.store.read(LOADED_TABS)

    @property
    def _month(self) -> str:
        return f"DATE'{self.as_of.replace(day=1)}'"

    def _due_tabs(self) -> DataFrame:
        return self._tabs.drop("year").join(self.due.select(*BOOK, "year"), BOOK)

    def _compared(self, current: DataFrame) -> DataFrame:
        status_aggs = {name: f"max({name})" for name in _LOAD_STATUS_COLUMNS}
        previous = aggregate(self._known, BOOK, old_year="max(year)", **status_aggs)
        changes = aggregate(
            self._edits(),
            BOOK,
            changed_cells="sum(changed_cells)",
            new_metrics=f"bool_or(sheet = '{METRICS_TAB}')",
        )
        status = f"""CASE WHEN as_of_month IS NULL THEN '{NEW}' WHEN delivered IS NULL
            THEN '{REMOVED}' WHEN changed_cells > 0 THEN '{CHANGED}' ELSE '{UNCHANGED}' END"""
        return with_expressions(
            current.join(previous, BOOK, "full").join(changes, BOOK, "left"),
            status=status,
        )

    def _edits(self) -> DataFrame:
        """Count changed cells in previously loaded workbooks, for tabs whose digests differ."""
        tabs = self._tabs.selectExpr(*TAB, "digest AS new_digest")
        digest_pairs = tabs.join(self._known.select(*TAB, "digest"), TAB, "full")
        book_window = f"OVER (PARTITION BY {', '.join(BOOK)})"
        digest_pairs = with_expressions(
            digest_pairs,
            in_both=f"count(digest) {book_window} * count(new_digest) {book_window} > 0",
        )
        candidate_tabs = digest_pairs.filter(
            "in_both AND digest IS DISTINCT FROM new_digest"
        ).drop("in_both")
        candidate_tabs = materialize(candidate_tabs, "suspect-tabs")
        current_cells = lookup_join(
            self.cells, candidate_tabs.select(TAB), TAB, "left_semi"
        )
        return count_changed_cells(
            read_last_loaded_cells(self.store, candidate_tabs), current_cells
        )

    def _with_due(self, books: DataFrame) -> DataFrame:
        """Flag workbooks whose load could change a table, and others in the same household year."""
        if not self.continues:
            return with_expressions(books, due="true")
        reload_conditions = [
            f"status <> '{UNCHANGED}'",
            # The remaining forecast depends on the as-of month.
            f"as_of_month <> {self._month} AND year >= year(least(as_of_month, {self._month}))",
            # Another workbook may now declare the unknown account that caused a rejection.
            f"rejected > 0 AND bool_or(status = '{NEW}' OR new_metrics) {_HOUSEHOLD_WINDOW}",
            # Earlier latest-only loads did not propagate their effects to the other workbooks.
            f"NOT {self.latest_only} AND bool_or(alone) {_HOUSEHOLD_WINDOW}",
        ]
        books = with_expressions(
            books, due=f"({' OR '.join(reload_conditions)}) IS TRUE"
        )
        due_years = f"flatten(collect_set(IF(due, array(year, old_year), NULL)) {_HOUSEHOLD_WINDOW})"
        is_affected = (
            f"size({due_years}) > 0"
            if self.latest_only
            else f"array_contains({due_years}, year)"
        )
        return with_expressions(books, due=f"(due OR {is_affected}) IS TRUE")


def _is_manifest_current(store: Store) -> bool:
    writes = store.current_writes(LOADED_TABS)
    return bool(writes) and writes[0].endswith(f"-{_build_state_label(store)}")


def _build_state_label(store: Store) -> str:
    latest_writes = (
        store.current_writes(table)[:1] for table in (LEDGER, ACCOUNTS, BALANCES)
    )
    return "after" + ".".join(
        "".join(writes).partition("-")[0] for writes in latest_writes
    )
