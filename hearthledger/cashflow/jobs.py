"""Entry points for the cash-flow reports and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthledger.cashflow import (
    balances,
    budgeting,
    categorizer,
    ledger,
    patterns,
    statements,
)
from hearthledger.settings import DEFAULT_AS_OF
from hearthledger.sources import tables
from hearthledger.sources.store import Store
from hearthledger.sources.tables import ACCOUNTS, BALANCES, LEDGER


def ledger_view(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List ledger entries with version, type, category and account names."""
    store = Store(spark, input_dir, store_dir)
    return ledger.ledger_view(store.read(LEDGER), store.read(ACCOUNTS))


def cashflow_by_month(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the table of each household's monthly income and spending by category."""
    store = Store(spark, input_dir, store_dir)
    monthly = statements.cashflow_by_month(store.read(LEDGER), store.read(ACCOUNTS))
    return store.replace(tables.CASHFLOW_BY_MONTH, monthly)


def cashflow_by_year(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the table of each household's yearly income and spending by category."""
    store = Store(spark, input_dir, store_dir)
    yearly = statements.cashflow_by_year(store.read(LEDGER), store.read(ACCOUNTS))
    return store.replace(tables.CASHFLOW_BY_YEAR, yearly)


def cashflow_rollup(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a yearly drill-down statement, from the grand total to individual accounts."""
    store = Store(spark, input_dir, store_dir)
    return statements.cashflow_rollup(store.read(LEDGER), store.read(ACCOUNTS))


def spending_mix(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute needs, savings and wants as shares of income over a rolling 12-month window."""
    store = Store(spark, input_dir, store_dir)
    return statements.spending_mix(store.read(LEDGER), store.read(ACCOUNTS))


def top_cost_accounts(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each household's cost accounts by yearly spending, with a prior-year comparison."""
    store = Store(spark, input_dir, store_dir)
    return statements.top_cost_accounts(store.read(LEDGER), store.read(ACCOUNTS))


def spending_percentiles(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute monthly spending percentiles for benchmarking households."""
    store = Store(spark, input_dir, store_dir)
    return statements.spending_percentiles(store.read(LEDGER), store.read(ACCOUNTS))


def latest_balance(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each household's latest recorded balance, the baseline for its cash calculations."""
    return balances.latest_balance(Store(spark, input_dir, store_dir).read(BALANCES))


def balance_by_month(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Refresh the table of each household's monthly opening and closing balances.

    Callers can pass the ledger's precomputed ``daily_totals`` as ``entries``.
    """
    store = Store(spark, input_dir, store_dir)
    entries = store.read(LEDGER) if entries is None else entries
    monthly_balances = balances.balance_by_month(entries, store.read(BALANCES))
    return store.replace(tables.BALANCE_BY_MONTH, monthly_balances)


def cash_position(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each household's current cash position, excluding forecasts."""
    store = Store(spark, input_dir, store_dir)
    return balances.cash_position(store.read(LEDGER), store.read(BALANCES))


def cash_shortfall(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Project each household's cash balance from its forecast to detect upcoming shortfalls."""
    store = Store(spark, input_dir, store_dir)
    return balances.cash_shortfall(store.read(LEDGER), store.read(BALANCES), as_of)


def balance_drift(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure the change between two recorded balances that ledger entries do not explain."""
    store = Store(spark, input_dir, store_dir)
    return balances.balance_drift(store.read(LEDGER), store.read(BALANCES))


def duplicate_entries(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List suspected duplicate entries and their impact on the totals."""
    return patterns.find_duplicate_entries(
        Store(spark, input_dir, store_dir).read(LEDGER)
    )


def recurring_payments(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Detect rents, salaries and subscriptions by their fixed amount in consecutive months."""
    return patterns.find_recurring_payments(
        Store(spark, input_dir, store_dir).read(LEDGER)
    )


def unusual_entries(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List entries whose amounts are outliers for their account and may be typos."""
    return patterns.find_outlier_entries(
        Store(spark, input_dir, store_dir).read(LEDGER)
    )


def frequent_notes(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank each category's notes by frequency across households to identify the main payees."""
    store = Store(spark, input_dir, store_dir)
    return patterns.rank_frequent_notes(store.read(LEDGER), store.read(ACCOUNTS))


def predict_category(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Backtest category predictions on entries since the start of the previous year.

    The model is trained only on earlier entries, so the result reflects out-of-sample accuracy.
    """
    store = Store(spark, input_dir, store_dir)
    split_date = date(as_of.year - 1, 1, 1)
    return categorizer.predict_category(
        store.read(LEDGER), store.read(ACCOUNTS), split_date
    )


def forecast_costs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast monthly costs for the year of ``as_of`` from previous years.

    Actual spending is included up to two months before ``as_of``, since the previous month's
    entries are usually still incomplete.
    """
    store = Store(spark, input_dir, store_dir)
    return budgeting.forecast_costs(
        store.read(LEDGER),
        store.read(ACCOUNTS),
        as_of.year,
        closed_months=as_of.month - 2,
    )


def household_segments(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster households into four segments by spending mix."""
    store = Store(spark, input_dir, store_dir)
    return budgeting.household_segments(store.read(LEDGER), store.read(ACCOUNTS))
