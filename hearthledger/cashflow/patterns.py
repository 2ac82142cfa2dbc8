"""Detect recurring payments, duplicates, outliers and frequent notes in the ledger."""

from pyspark.sql import DataFrame

from hearthledger.cashflow.ledger import (
    MONTH,
    filter_actuals,
    preaggregate_with_account,
)
from hearthledger.functions.text import normalize_note
from hearthledger.operators.quantiles import median_and_mad
from hearthledger.operators.rows import aggregate, with_pushdown_barrier, top_per_key
from hearthledger.operators.sizing import repartition_for_tasks, estimate_num_tasks
from hearthledger.sources.scratch import materialize


def find_recurring_payments(ledger: DataFrame, min_months: int = 6) -> DataFrame:
    """Find amounts that recur on an account for at least ``min_months`` consecutive months."""
    payment_keys = ["household_id", "account_id", "amount"]
    payments = filter_actuals(ledger).filter("t_date IS NOT NULL AND amount <> 0")
    partitioned = repartition_for_tasks(
        payments, estimate_num_tasks(ledger), *payment_keys
    )
    monthly = aggregate(partitioned, [*payment_keys, MONTH], entries="count(*)")
    # Gaps and islands: subtracting the row number maps consecutive months to the same group key.
    row_number = f"row_number() OVER (PARTITION BY {', '.join(payment_keys)} ORDER BY month_start)"
    runs = aggregate(
        monthly.selectExpr("*", f"add_months(month_start, -{row_number}) AS run"),
        [*payment_keys, "run"],
        first_month="min(month_start)",
        last_month="max(month_start)",
        months="int(count(*))",
        entries="sum(entries)",
        total="amount * sum(entries)",
    )
    return runs.filter(f"months >= {min_months}").drop("run")


def find_duplicate_entries(ledger: DataFrame) -> DataFrame:
    """Find groups of actual entries with the same account, date, amount and non-empty note.

    Entries without a note are excluded, as identical purchases in a month are too common to flag.
    """
    with_notes = filter_actuals(ledger).filter(
        "t_date IS NOT NULL AND amount <> 0 AND note <> ''"
    )
    groups = aggregate(
        with_notes,
        ["household_id", "account_id", "t_date", "amount", "note"],
        entries="count(*)",
    )
    return groups.filter("entries > 1").selectExpr(
        "*", "amount * (entries - 1) AS excess"
    )


def find_outlier_entries(
    ledger: DataFrame, min_entries: int = 12, mad_threshold: int = 10
) -> DataFrame:
    """Find entries over ``mad_threshold`` median absolute deviations from their account's median.

    The deviation must also exceed the median's absolute value, since a fixed payment has a MAD of
    zero and would otherwise be flagged for any small change.
    """
    account_keys = ["household_id", "account_id"]
    entries = filter_actuals(ledger).select(
        "household_id", "entry_id", "account_id", "amount"
    )
    account_stats = median_and_mad(entries, account_keys, "amount").filter(
        f"n >= {min_entries}"
    )
    return (
        entries.join(materialize(account_stats, "usual-amounts"), account_keys)
        .filter("abs(amount - median) > abs(median)")
        .filter(f"abs(amount - median) > try_multiply({mad_threshold}, spread)")
        .selectExpr(*entries.columns, "median AS median_amount", "spread")
    )


def rank_frequent_notes(
    ledger: DataFrame, accounts: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most frequent notes per category, normalizing case and whitespace.

    Counts are exact. Notes are partially aggregated before the shuffle and each task emits only
    its local top N, so an entire category is never shuffled to a single partition.
    """
    partial_counts = preaggregate_with_account(
        filter_actuals(ledger).filter("note <> ''"), accounts, ["note"], uses="1L"
    )
    raw_counts = aggregate(partial_counts, ["category_code", "note"], uses="sum(uses)")
    normalized = with_pushdown_barrier(
        raw_counts.withColumn("note", normalize_note("note")), "note"
    )
    counts = aggregate(
        normalized.filter("note <> ''"), ["category_code", "note"], estimate="sum(uses)"
    )
    return (
        top_per_key(counts, ["category_code"], "estimate DESC, note", top_n)
        .join(aggregate(counts, ["category_code"], n="sum(estimate)"), "category_code")
        .select("category_code", "place", "n", "note", "estimate")
    )
