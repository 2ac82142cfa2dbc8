"""Test the physical plans produced when no table is small enough to broadcast."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from hearthledger.catalog import discover_jobs
from hearthledger.operators import sizing
from hearthledger.operators.asof import as_of_join
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate
from hearthledger.plans.bootstrap import init_store
from hearthledger.securities.mart import MarketData, stock_analysis
from hearthledger.settings import DEFAULT_AS_OF
from hearthledger.sources import footers
from hearthledger.sources.store import Store
from hearthledger.sources.tables import ACCOUNTS, CELLS
from hearthledger.workbooks.cashflow_load import load_workbooks, sync_workbooks
from hearthledger.workbooks.manifest import WorkbookLoader
from tests.support import collect_sorted_rows, make_tab_cells, write_inputs

JOBS = discover_jobs()

# Jobs that run several plans, mapped to (largest table, maximum total scans of that table).
EXPECTED_SCANS = {
    "cashflow_by_month": ("tr_transaction", 1),
    "cashflow_by_year": ("tr_transaction", 1),
    "balance_by_month": ("tr_transaction", 1),
    "portfolio_value": ("tr_transaction", 1),
    "build_marts": ("tr_transaction", 2),
    "load_securities": ("sheet_cells", 1),
    "total_return": ("st_price", 2),
    "stock_analysis": ("st_price", 2),
    "stock_signals": ("st_price", 2),
    "holdings_with_signals": ("st_price", 2),
}

EXPENSIVE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Broadcast|SinglePartition"
)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return write_inputs(str(tmp_path_factory.mktemp("tables")))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(plan_of):
    """Provide a function that runs a job and returns the plans of its writes and its result."""

    def capture_plans(job, *args):
        written_dfs = []
        original_init = DataFrameWriter.__init__

        def record_write(writer, df):
            written_dfs.append(df)
            original_init(writer, df)

        with patch.object(DataFrameWriter, "__init__", record_write):
            result_df = job(*args)
        return [plan_of(df, "formatted") for df in (*written_dfs, result_df)]

    return capture_plans


@pytest.fixture(scope="module")
def filled_store(spark, tmp_path_factory):
    """Return (input_dir, store_dir) for a store seeded with three years of entries and quotes."""
    years = (2014, 2015, 2016)
    entries = [
        (1, f"{year}_1_R_2", 5, 9000 - year, None, f"{year}-01-01", 1) for year in years
    ]
    input_dir = write_inputs(
        str(tmp_path_factory.mktemp("history")),
        tr_transaction=entries,
        st_price=[(1, 5, f"{year}-01-04") for year in years] + [(1, 5, None)],
        sheet_cells=make_tab_cells(
            1, 1, "Metrics", {3: {1: "Salary", 2: "Job", 11: "2016"}}
        )
        + make_tab_cells(1, 1, "JAN", {2: ["Salary", "7"]}),
    )
    store_dir = str(tmp_path_factory.mktemp("store"))
    init_store(spark, input_dir, store_dir)
    return input_dir, store_dir


def get_scanned_partitions(job, *args):
    """Run a job and return the partitions whose files it, or its result, can read."""
    loaded_paths = []
    original_load = DataFrameReader.load

    def record_load(reader, paths):
        loaded_paths.extend(paths)
        return original_load(reader, paths)

    with patch.object(DataFrameReader, "load", record_load):
        job(*args)
    return set(re.findall(r"part=(\d+)", " ".join(loaded_paths)))


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_largest_table_scan_count_is_within_limit(
    spark_at_scale, tables_dir, plans_of, name
):
    table, max_scans = EXPECTED_SCANS[name]
    plans = "".join(plans_of(JOBS[name], spark_at_scale, tables_dir))
    assert 1 <= plans.count(f"/{table}.parquet") <= max_scans
    assert not re.findall("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans)


@pytest.mark.parametrize(
    "name", ["load_daily_quotes", "missing_days", "holdings_value"]
)
def test_watermarks_and_snapshots_scan_only_latest_partition(spark, filled_store, name):
    assert get_scanned_partitions(JOBS[name], spark, *filled_store) == {"2016"}


@pytest.mark.parametrize("name", ["portfolio_value", "stock_screener"])
def test_last_day_valuation_scans_only_latest_price_partition(
    spark, filled_store, plans_of, name
):
    plans = "".join(plans_of(JOBS[name], spark, *filled_store))
    assert set(re.findall(r"st_price/.*part=(.*)", plans)) == {"2016]"}


def test_daily_ledger_load_prunes_other_years(spark, filled_store):
    JOBS["load_cashflow_latest"](spark, *filled_store)
    store = Store(spark, *filled_store)
    assert collect_sorted_rows(store.read(ACCOUNTS), "account_id > 9000 - 2014") == [
        (True,)
    ]
    for as_of, years in (DEFAULT_AS_OF, set()), (date(2016, 7, 1), {"2016"}):
        assert (
            get_scanned_partitions(
                load_workbooks, WorkbookLoader(store, store.read(CELLS), as_of, True)
            )
            == years
        )


def test_initial_load_limits_ledger_and_cell_scans(spark, filled_store, plans_of):
    store = Store(spark, filled_store[0])
    *write_plans, _ = plans_of(sync_workbooks, store, store.read(CELLS), DEFAULT_AS_OF)
    assert "".join(write_plans).count("/tr_transaction.parquet") == 2
    assert "".join(write_plans).count("/sheet_cells.parquet") == 6


def test_price_lists_are_scanned_once_with_watermark_pushdown(
    spark, filled_store, plans_of
):
    plans = "".join(plans_of(JOBS["load_daily_quotes"], spark, *filled_store))
    assert plans.count("/feed_docs.parquet") == 1
    assert "GreaterThan(b_date,2016-01-04)" in plans and "/st_price" not in plans


def test_series_load_materializes_lines_and_writes_each_table_once(
    spark, tables_dir, plans_of
):
    *write_plans, _ = plans_of(JOBS["load_gdp"], spark, tables_dir)
    assert len(write_plans) == 3


def test_new_stock_ids_use_parquet_footer_statistics(
    spark, filled_store, plans_of, plan_of, monkeypatch
):
    max_dfs, original_maximum = [], footers._maximum
    monkeypatch.setattr(
        footers,
        "_maximum",
        lambda *args: max_dfs.append(original_maximum(*args)) or max_dfs[-1],
    )
    assert "/st_price" not in "".join(
        plans_of(JOBS["load_securities"], spark, *filled_store)
    )
    (plan,) = map(plan_of, max_dfs)
    assert "PushedAggregation: [MAX(stock_id)]" in plan


def test_mart_joins_bucketed_quotes_without_shuffle(
    spark_at_scale, filled_store, plan_of
):
    market = MarketData.read(Store(spark_at_scale, *filled_store))
    above_scan, _, from_scan = plan_of(stock_analysis(market, DEFAULT_AS_OF)).partition(
        "FileScan"
    )
    assert "Exchange" not in above_scan.rpartition("Join")[2]
    assert "Bucketed: true" in from_scan.splitlines()[0]
    assert not [
        table for table in spark_at_scale.catalog.listTables() if not table.isTemporary
    ]


@pytest.mark.parametrize("name", ["load_index", "load_gdp", "record_listings"])
def test_latest_document_selection_does_not_sort_or_shuffle_bodies(
    spark, tables_dir, plans_of, name
):
    plans = "".join(plans_of(JOBS[name], spark, tables_dir))
    assert not re.findall(r"\) (?:Sort|Exchange).*\nInput.*\bbody#", plans)


@pytest.mark.parametrize("join", ["lookup", "as of"])
def test_hot_key_triggers_aqe_skew_join(spark, plan_of, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key",
        "DATE'2016-01-04' AS day",
        "xxhash64(id) AS payload",
    )
    lookup_df = aggregate(skewed_df, ["key"], copies="count(*)")
    if join == "lookup":
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    else:
        joined_df = as_of_join(skewed_df, "key", "day", [lookup_df])

    result_df = aggregate(joined_df, ["key"], top="max(payload % copies)").filter(
        "top > 0"
    )
    assert len(result_df.collect()) == 1
    assert "skew=true" in plan_of(result_df)


def test_ledger_is_pruned_filtered_and_aggregated_before_shuffle(
    spark_at_scale, tables_dir, plan_of
):
    result_df = JOBS["spending_mix"](spark_at_scale, tables_dir)
    formatted_plan = plan_of(result_df, "formatted")
    assert "EqualTo(version_code,1)" in formatted_plan
    assert not re.findall("note|entry_id", formatted_plan)
    above_ledger_scan = re.split(
        r"FileScan parquet \[household_id", plan_of(result_df)
    )[0]
    assert "partial_sum" in above_ledger_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize("bytes_per_task", [256, 1 << 20])
def test_daily_bands_shuffle_and_sort_quotes_only_before_window(
    spark, tables_dir, plan_of, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_TASK", bytes_per_task)
    result_df = JOBS["point_in_time_analysis"](spark, tables_dir)
    above_window, _, below_window = (
        plan_of(result_df).partition("FileScan")[0].partition("Window")
    )
    assert not re.findall("Exchange|Sort", above_window)
    assert below_window.count("Exchange") == 2
    assert plan_of(result_df, "formatted").count("/st_price.parquet") == 1


def test_mart_avoids_per_stock_window_over_quotes(spark_at_scale, tables_dir, plan_of):
    market = MarketData.read(Store(spark_at_scale, tables_dir))
    above_quotes_scan = plan_of(stock_analysis(market, DEFAULT_AS_OF)).partition(
        "FileScan"
    )[0]
    assert "Window" not in above_quotes_scan
    assert above_quotes_scan.count("Join") == 2
