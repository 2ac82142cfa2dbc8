"""Incremental workbook loads produce the same tables as full loads."""

from datetime import date
from itertools import product
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest

from hearthledger.concurrency import run_concurrently
from hearthledger.plans.bootstrap import init_store
from hearthledger.plans.maintenance import compact_store
from hearthledger.settings import DEFAULT_AS_OF
from hearthledger.sources import tables
from hearthledger.sources.quarantine import quarantine_table
from hearthledger.sources.store import Store
from hearthledger.workbooks import cashflow_load
from hearthledger.workbooks.books import list_dated_workbooks
from hearthledger.workbooks.cashflow_load import load_workbooks, sync_workbooks
from hearthledger.workbooks.manifest import WorkbookLoader
from tests.support import (
    assert_same_rows,
    read_file_contents,
    create_df,
    collect_as_lines,
    collect_sorted_rows,
    fail_before_commit,
    make_tab_cells,
    write_inputs,
)


@pytest.fixture
def store(spark, input_dir, store_dir):
    return Store(spark, write_inputs(input_dir), store_dir)


def make_workbook(
    household, book_no, year, *entries, accounts=("Salary",), balance=None, plan=None
):
    """Build a workbook's cells, with (account, amount) ``entries`` as January revenues."""
    metrics = {3 + row: {1: name, 2: "Job"} for row, name in enumerate(accounts)}
    metrics[3][11] = str(year)
    if balance:
        metrics[2] = {10: "Balance BOY", 11: str(balance)}
    cells = make_tab_cells(household, book_no, "Metrics", metrics)
    cells += make_tab_cells(
        household, book_no, "Forecast", {8: {1: "Salary", 7: str(plan)}} if plan else {}
    )
    january_rows = {
        row: [name, str(amount)] for row, (name, amount) in enumerate(entries, 2)
    }
    return cells + make_tab_cells(household, book_no, "JAN", january_rows)


def create_cells_df(store, *workbooks):
    return create_df(
        store.spark,
        tables.CELLS.columns,
        [cell for workbook in workbooks for cell in workbook],
    )


def run_sync(store, *workbooks, as_of=DEFAULT_AS_OF):
    """Sync ``workbooks`` and return the report lines and the keys of the parsed workbooks."""
    parsed_keys = set()
    original_combine_ledger = cashflow_load.combine_ledger

    def combine_ledger_spy(cells_df, *args):
        parsed_keys.update(
            collect_sorted_rows(cells_df.select("household_id", "book_no").distinct())
        )
        return original_combine_ledger(cells_df, *args)

    with patch.object(cashflow_load, "combine_ledger", combine_ledger_spy):
        return (
            collect_as_lines(
                sync_workbooks(store, create_cells_df(store, *workbooks), as_of)
            ),
            parsed_keys,
        )


def snapshot_tables(store):
    """Collect the ledger, account and balance rows, dropping the arbitrary account IDs."""
    accounts_df = store.read(tables.ACCOUNTS)
    ledger_df = store.read(tables.LEDGER).join(
        accounts_df.drop("household_id"), "account_id"
    )
    return [
        collect_sorted_rows(df.drop("account_id"))
        for df in (ledger_df, accounts_df, store.read(tables.BALANCES))
    ]


def test_sync_parses_only_changed_workbooks_and_rewrites_only_their_bucket(store):
    prior_year_book = make_workbook(1, 1, 2015, ("Salary", 5))
    typo_book = make_workbook(2, 1, 2016, ("Typo", 1))
    assert run_sync(
        store, prior_year_book, make_workbook(1, 2, 2016, ("Salary", 7)), typo_book
    )[0] == [
        "1 1 2015 new 5 1 5",
        "1 2 2016 new 5 1 7",
        "2 1 2016 new 5 0 0",
    ]
    (first_write,) = store.current_writes(tables.LEDGER)

    blank_cells = make_tab_cells(1, 1, "FEB", {2: ["", None]})
    workbooks = (
        prior_year_book * 2 + blank_cells,
        make_workbook(1, 2, 2016, ("Salary", 8), ("Salary", 100)),
        typo_book,
    )
    assert run_sync(store, *workbooks) == (
        [
            "1 1 2015 unchanged 0 1 5",
            "1 2 2016 changed 3 2 108",
            "2 1 2016 unchanged 0 0 0",
        ],
        {(1, 2)},
    )
    assert store.changed_since(tables.LEDGER, first_write) == {201601}
    assert collect_as_lines(store.read(quarantine_table("entries")), "reason") == [
        "unknown account"
    ]

    files_before = read_file_contents(store.path)
    report, parsed_keys = run_sync(store, *workbooks, typo_book)
    assert [line.split()[3] for line in report] == ["unchanged"] * 3
    assert not parsed_keys and read_file_contents(store.path) == files_before

    compact_store(store.spark, store.input_dir, store.path, max_writes=1)
    loaded_cells_df = store.read(tables.LOADED_CELLS).filter(
        "book_no = 2 AND sheet = 'JAN' AND col_no = 2"
    )
    assert collect_as_lines(loaded_cells_df, "cell_text") == ["100", "8"]
    files_before = read_file_contents(store.path)
    assert (
        not run_sync(store, *workbooks)[1]
        and read_file_contents(store.path) == files_before
    )

    store.append(tables.LEDGER, store.read(tables.LEDGER))
    compact_store(store.spark, store.input_dir, store.path, max_writes=1)
    assert not WorkbookLoader(
        store, create_cells_df(store, *workbooks), DEFAULT_AS_OF
    ).continues


def test_accounts_and_balances_are_appended_unless_a_balance_is_corrected(store):
    def load_and_get_write_kinds(*workbooks):
        """Load accounts and balances, then return each table's current write kinds, newest first."""
        cells_df = create_cells_df(store, *workbooks)
        dated_books_df = list_dated_workbooks(cells_df)
        target_tables = (tables.ACCOUNTS, tables.BALANCES)
        cashflow_load.load_accounts(store, cells_df, dated_books_df, lambda *_: None)
        cashflow_load.load_balances(store, cells_df, dated_books_df)
        return [
            [write.split("-")[1] for write in store.current_writes(table)]
            for table in target_tables
        ]

    book_2015 = make_workbook(1, 1, 2015, balance=10)
    book_2016 = make_workbook(1, 2, 2016, accounts=["Salary", "Bonus"], balance=20)
    assert (
        load_and_get_write_kinds(book_2015)
        == load_and_get_write_kinds(book_2015)
        == [["full"], ["full"]]
    )
    assert load_and_get_write_kinds(book_2015, book_2016) == [
        ["append", "full"],
        ["append", "full"],
    ]
    appended_df = store.spark.read.parquet(store.paths(tables.ACCOUNTS)[0])
    assert collect_as_lines(appended_df, "account_name") == ["Bonus"]
    assert collect_as_lines(store.read(tables.BALANCES)) == [
        "1 2015-01-01 10",
        "1 2016-01-01 20",
    ]

    assert load_and_get_write_kinds(make_workbook(1, 1, 2015, balance=11)) == [
        ["append", "full"],
        ["full"],
    ]
    store.append(tables.BALANCES, store.read(tables.BALANCES).filter("balance = 20"))
    assert load_and_get_write_kinds(book_2016) == [["append", "full"], ["full"]]
    assert collect_as_lines(store.read(tables.BALANCES)) == [
        "1 2015-01-01 11",
        "1 2016-01-01 20",
    ]


@pytest.mark.parametrize("taken_over", [False, True])
def test_misdated_and_duplicate_entries_are_deleted_by_year_or_id(
    spark, input_dir, store_dir, taken_over
):
    stale_rows = [(1, "2015_1_R_2", day) for day in (None, None, "2014-03-01")]
    stale_rows += [
        (1, entry_id, "2015-03-01") for entry_id in ("2015_3_R_2", "2013_1_R_9", "")
    ]
    retained_rows = [
        (1, "2013_1_R_9", "2014-03-01"),
        (1, "", "2014-03-01"),
        (18, "2015_1_R_2", None),
    ]
    retained_rows += [(1, "2015_9_R_2", None), (1, "2014_3_R_2", "2014-03-01")] * 2
    entries = [
        (household, entry_id, 5, 7, None, day, 1)
        for household, entry_id, day in stale_rows + retained_rows
    ]
    orphan_entry = (2, "2012_1_R_2", 5, 10**6, None, "2012-01-01", 1)
    store = Store(
        spark,
        write_inputs(input_dir, tr_transaction=[*entries, orphan_entry]),
        store_dir,
    )
    if taken_over:
        store.replace(tables.LEDGER, store.read(tables.LEDGER))

    assert run_sync(store, make_workbook(1, 1, 2015, ("Salary", 9)))[0] == [
        "1 1 2015 new 5 1 9"
    ]
    actual_rows = collect_sorted_rows(
        store.read(tables.LEDGER), "household_id", "entry_id", "t_date"
    )
    new_and_orphan_rows = [
        (1, "2015_1_R_2", "2015-01-01"),
        (2, "2012_1_R_2", "2012-01-01"),
    ]
    assert_same_rows(actual_rows, retained_rows + new_and_orphan_rows)
    assert collect_sorted_rows(store.read(tables.ACCOUNTS), "account_id > 1000000") == [
        (True,)
    ]


def test_missing_ledger_has_no_account_id_in_use(spark, input_dir, store_dir):
    store = Store(spark, input_dir, store_dir)
    assert collect_sorted_rows(
        cashflow_load._materialize_notable_entries(store), "account_id"
    ) == [(None,)]


def test_unchanged_workbooks_reload_when_affected_by_other_workbooks_or_as_of_month(
    store,
):
    bonus_book = make_workbook(1, 1, 2014, ("Bonus", 5))
    unaffected_book = make_workbook(1, 2, 2015, ("Salary", 6))
    superseded_book = make_workbook(1, 3, 2016, ("Salary", 7), plan=30)
    run_sync(
        store,
        bonus_book,
        unaffected_book,
        superseded_book,
        make_workbook(1, 4, 2016, ("Salary", 9)),
    )

    new_account_book = make_workbook(1, 5, 2013, accounts=["Bonus"])
    report, parsed_keys = run_sync(
        store, bonus_book, unaffected_book, superseded_book, new_account_book
    )
    assert parsed_keys == {(1, 1), (1, 3), (1, 5)}
    assert [line.split()[-1] for line in report] == ["5", "6", "37", "0"]
    assert store.read(quarantine_table("entries")).isEmpty()

    report, parsed_keys = run_sync(
        store,
        bonus_book,
        unaffected_book,
        superseded_book,
        new_account_book,
        as_of=date(2016, 7, 1),
    )
    assert (report[2], parsed_keys) == ("1 3 2016 unchanged 0 1 7", {(1, 3)})


def test_sync_recovers_from_interrupted_load_and_external_write(store):
    original_book, edited_book = (
        make_workbook(1, 1, 2016, ("Salary", amount)) for amount in (7, 8)
    )
    run_sync(store, original_book)
    with fail_before_commit(tables.LOADED_TABS), pytest.raises(InterruptedError):
        run_sync(store, edited_book)
    assert collect_as_lines(store.read(tables.LEDGER), "amount") == ["8"]
    assert run_sync(store, original_book)[0] == ["1 1 2016 unchanged 0 1 7"]

    init_store(store.spark, store.input_dir, store.path)
    assert run_sync(store, original_book)[0] == ["1 1 2016 unchanged 0 1 7"]


def test_random_incremental_loads_match_full_loads(store, tmp_path):
    class FullRefreshLoader(WorkbookLoader):
        continues = False

    rng, workbooks = Random(1), {}
    full_refresh_store = Store(store.spark, store.input_dir, str(tmp_path / "in-full"))

    def make_random_workbook(household, book_no):
        account_names = ["Salary", "Bonus", "Rent", "Gift", "Tips"]
        entries = [(name, rng.randint(1, 99)) for name in rng.sample(account_names, 3)]
        kwargs = {
            key: rng.choice([None, rng.randint(1, 99)]) for key in ("balance", "plan")
        }
        year = rng.choice([2015, 2015, 2016, 2016, "none"])
        return make_workbook(
            household,
            book_no,
            year,
            *entries,
            accounts=rng.sample(account_names, 1),
            **kwargs
        )

    for month, latest_only in (6, False), (6, False), (6, True), (7, True), (7, False):
        for key in rng.sample(
            [*product(range(40), (1, 2, 3))], 30 if workbooks else 90
        ):
            workbooks[key] = make_random_workbook(*key) if rng.random() < 0.8 else []
        loader_args = (
            create_cells_df(store, *workbooks.values()),
            date(2016, month, 15),
            latest_only,
        )
        run_concurrently(
            store.spark,
            lambda: load_workbooks(WorkbookLoader(store, *loader_args)),
            lambda: load_workbooks(FullRefreshLoader(full_refresh_store, *loader_args)),
        )
        assert snapshot_tables(store) == snapshot_tables(full_refresh_store)
    for table in map(quarantine_table, ("entries", "accounts", "workbooks")):
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            full_refresh_store.read(table)
        )
    assert Path(
        store.path, "tr_transaction/00000001-partitions/part=2016/sub=1"
    ).is_dir()
