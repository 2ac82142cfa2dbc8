"""Test that partition sizes and shuffle volume stay small as the tables grow."""

import re

import pytest

from hearthledger.cashflow.jobs import recurring_payments
from hearthledger.operators import sizing
from hearthledger.securities.jobs import rolling_price_stats, stock_analysis
from hearthledger.settings import DEFAULT_AS_OF
from hearthledger.sources import tables
from hearthledger.sources.store import Store
from hearthledger.workbooks.cashflow_load import replace_years
from hearthledger.workbooks.manifest import WorkbookLoader
from tests.support import collect_sorted_rows, make_tab_cells, write_inputs


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the plan of the last write to each table, keyed by table name."""
    plans, original_write = {}, Store._write

    def record_write(store, table, df, *args):
        df.explain("formatted")
        plans[table.name] = capsys.readouterr().out
        return original_write(store, table, df, *args)

    monkeypatch.setattr(Store, "_write", record_write)
    return plans


def run_with_small_tasks(job, spark, input_dir, monkeypatch):
    """Assert that smaller tasks give the same output; return (row count, max rows per partition)."""
    expected = sorted(map(tuple, job(spark, input_dir).collect()))
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_TASK", 256)
    rows = job(spark, input_dir).selectExpr("*", "spark_partition_id()").collect()
    assert sorted(row[:-1] for row in rows) == expected
    partition_ids = [row[-1] for row in rows]
    return len(rows), max(map(partition_ids.count, set(partition_ids)))


def test_recurring_payments_parallelism_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    entries = [
        (1, f"2015_{month}_R_{amount}", amount, 7, None, f"2015-0{month}-01", 1)
        for amount in range(1, 61)
        for month in range(1, 7)
    ]
    input_dir = write_inputs(str(tmp_path / "my books"), tr_transaction=entries)
    row_count, max_partition_rows = run_with_small_tasks(
        recurring_payments, spark, input_dir, monkeypatch
    )
    assert row_count == 60 and max_partition_rows < row_count / 2


def test_rolling_price_stats_parallelism_scales_with_input_size(
    spark, input_dir, monkeypatch
):
    quotes = [
        (stock_id, day, f"2016-01-0{day}")
        for stock_id in range(60)
        for day in (4, 5, 5, 6)
    ]
    write_inputs(input_dir, st_price=quotes)
    row_count, max_partition_rows = run_with_small_tasks(
        rolling_price_stats, spark, input_dir, monkeypatch
    )
    assert row_count == 180 and max_partition_rows < row_count / 2


def test_loaded_cells_are_written_without_shuffle(
    spark, input_dir, store_dir, written_plans
):
    write_inputs(
        input_dir, sheet_cells=make_tab_cells(1, 1, "JAN", {2: ["Salary", "7"]})
    )
    store = Store(spark, input_dir, store_dir)
    WorkbookLoader(store, store.read(tables.CELLS), DEFAULT_AS_OF).keep_cells()
    assert sorted(
        collect_sorted_rows(store.read(tables.LOADED_CELLS), "cell_text")
    ) == [("7",), ("Salary",)]
    assert ") Exchange" not in written_plans[tables.LOADED_CELLS.name]


def test_only_entries_with_mismatched_year_are_compared_by_id(
    spark, input_dir, store_dir, written_plans
):
    year_by_id = {"2014_1_R_2": "2014", "2015_1_R_2": "2014", "2015_1_R_3": "2015"}
    entries = [
        (1, entry_id, 5, 7, None, f"{year}-01-01", 1)
        for entry_id, year in year_by_id.items()
    ]
    store = Store(spark, write_inputs(input_dir, tr_transaction=entries), store_dir)
    updates_df = spark.sql("VALUES (1L, '2015_1_R_2', 9L, 7L, '', DATE'2015-01-01', 1)")
    replace_years(store, updates_df.toDF(*tables.LEDGER.schema.names))
    actual = sorted(
        collect_sorted_rows(store.read(tables.LEDGER), "entry_id", "amount")
    )
    assert actual == [("2014_1_R_2", 5), ("2015_1_R_2", 9)]
    assert re.search(
        r"Condition.*StartsWith\(entry_id", written_plans[tables.LEDGER.name]
    )


def test_mart_build_overrides_and_restores_codegen_method_limit(
    spark, input_dir, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_values = []
    session.conf.set(conf_key, "65535")
    monkeypatch.setattr(
        Store, "replace", lambda *_: observed_values.append(session.conf.get(conf_key))
    )
    stock_analysis(session, write_inputs(input_dir))
    assert observed_values == ["8000"] and session.conf.get(conf_key) == "65535"
