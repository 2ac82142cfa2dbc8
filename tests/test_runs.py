"""Test store initialization, daily runs and their recovery, and the CLI."""

import logging
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hearthledger import cli
from hearthledger.cashflow.jobs import balance_by_month
from hearthledger.plans.bootstrap import init_store
from hearthledger.plans.marts import build_marts
from hearthledger.portfolio.jobs import portfolio_value
from hearthledger.sources import tables
from hearthledger.sources.exports import SchemaMismatchError
from hearthledger.sources.store import Store
from hearthledger.workbooks.jobs import load_cashflow
from tests.support import (
    make_ledger_rows,
    collect_as_lines,
    collect_sorted_rows,
    write_inputs,
)

ENTRY = (1, "2016_1_R_2", 5, 1, None, "2016-01-01", 1)
ACCOUNT = (1, 1, "Salary", 1)


def snapshot_tables(store):
    written_tables = filter(store.has_written, tables.get_tables_by_name().values())
    return {
        table.name: collect_sorted_rows(store.read(table)) for table in written_tables
    }


def test_build_marts_matches_standalone_jobs_on_edge_case_rows(
    spark, input_dir, store_dir
):
    actuals = make_ledger_rows(
        ("2016-01-01", 1, None), ("2016-02-01", 1, None), (None, 1, 9)
    )
    non_actuals = make_ledger_rows(("2016-01-01", 1, 20), version=2) + make_ledger_rows(
        ("2016-03-01", 1, 7), version=None
    )
    quotes = [
        (1, 4, "2016-06-02"),
        (1, 6, "2016-06-02"),
        (1, 99, None),
        (3, 8, "2016-06-01"),
    ]
    write_inputs(
        input_dir,
        tr_transaction=[ENTRY, ENTRY, *actuals, *non_actuals, (None, *ENTRY[1:])],
        tr_account=[ACCOUNT],
        tr_balance=[(1, "2016-01-01", 100), (2, "2016-01-01", 50)],
        stock=[
            (n, ticker, 1, "CZK", None, 1, None) for n, ticker in enumerate("ABC", 1)
        ],
        st_price=[*quotes, *quotes, (2, 3, "2016-06-01"), (2, None, "2016-06-02")],
        st_trades=[(1, n, 10, "2016-01-04", 1, 0, None, None, None) for n in (1, 2, 3)],
    )
    build_marts(spark, input_dir, store_dir)

    store = Store(spark, input_dir, store_dir)
    portfolio_df = store.read(tables.PORTFOLIO)
    balances_df = store.read(tables.BALANCE_BY_MONTH)
    assert collect_as_lines(portfolio_df) == [
        "1 A 60",
        "1 B None",
        "1 cash 110",
        "2 cash None",
    ]
    assert collect_sorted_rows(portfolio_df) == collect_sorted_rows(
        portfolio_value(spark, input_dir)
    )
    assert collect_sorted_rows(balances_df) == collect_sorted_rows(
        balance_by_month(spark, input_dir)
    )


def test_initialized_store_supports_sql_without_input_files(
    spark, input_dir, store_dir, capsys
):
    write_inputs(input_dir, tr_transaction=[ENTRY], tr_account=[ACCOUNT])
    store = Store(spark, input_dir, store_dir)
    store.append(tables.ACCOUNTS, store.read(tables.ACCOUNTS))
    init_store(spark, input_dir, store_dir)
    assert collect_sorted_rows(
        spark.table("v_transactions"), "category", "version"
    ) == [("Job", "Reality")]

    statement = "SELECT name FROM tr_account JOIN tr_category USING (category_code)"
    dir_args = ["--input-dir", f"{input_dir}-gone", "--store-dir", store_dir]
    assert cli.main(["sql", *dir_args, "--statement", statement]) == 0
    assert capsys.readouterr().out.count("Job") == 1


def test_exported_csv_tabs_load_into_new_ledger(spark, input_dir, store_dir, tmp_path):
    workbook_dir = tmp_path / "tabs" / "book-7-2016"
    workbook_dir.mkdir(parents=True)
    (workbook_dir / "Metrics.csv").write_text("\n\nSalary,Job,,,,,,,,,2016\n")
    (workbook_dir / "MAR.csv").write_text('Revenue,Amount\nSalary,"1,200"\n')
    dir_args = ["--input-dir", input_dir, "--csv-dir", str(workbook_dir.parent)]
    cli.main(
        ["import_workbooks", *dir_args, "--output", f"{input_dir}/sheet_cells.parquet"]
    )

    init_store(spark, input_dir, store_dir, without_history=True)
    ledger_df = load_cashflow(spark, input_dir, store_dir)
    assert collect_sorted_rows(ledger_df) == [
        (7, "2016_3_R_2", "2016-03-01", "Salary", 1200, "", 1)
    ]


def test_init_store_rejects_missing_and_mistyped_columns(spark, input_dir, store_dir):
    write_inputs(input_dir)
    invalid_table = pa.table({"household_id": [1], "balance": ["much"]})
    pq.write_table(invalid_table, f"{input_dir}/tr_balance.parquet/part-0.parquet")
    with pytest.raises(
        SchemaMismatchError, match="b_date .* missing; balance .* string"
    ):
        init_store(spark, input_dir, store_dir)
    assert not Path(store_dir).exists()


def test_init_store_rejects_nulls_in_required_columns(spark, input_dir, store_dir):
    write_inputs(input_dir, tr_balance=[(1, None, None)])
    with pytest.raises(PySparkException, match="tr_balance.balance must not be null"):
        init_store(spark, input_dir, store_dir)
    assert not Store(spark, input_dir, store_dir).has_written(tables.BALANCES)


def test_build_marts_can_rebuild_only_stock_tables(spark, input_dir, store_dir):
    write_inputs(input_dir, st_price=[(1, 5, "2016-01-04")])
    totals_df = build_marts(spark, input_dir, store_dir, stocks_only=True)
    assert collect_sorted_rows(totals_df) == [
        ("dm_stock_analysis", 1, "0.00"),
        ("out_stock_analysis_pe_pb", 0, "0.00"),
    ]
    assert len(list(Path(store_dir).iterdir())) == 2
    assert collect_sorted_rows(spark.sql("SELECT price FROM dm_stock_analysis")) == [
        ("5.00",)
    ]


def test_cli_forwards_job_options_and_writes_output(spark, input_dir, tmp_path):
    write_inputs(input_dir)
    args = [
        "missing_days",
        "--input-dir",
        input_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    with pytest.raises(SystemExit):
        cli.main(args)
    assert cli.main([*args, "--as-of", "2007-01-02"]) == 0
    assert pq.read_table(tmp_path / "result")["day"].to_pylist() == [date(2007, 1, 1)]
