"""Join the ledger to its accounts, either at entry level or pre-aggregated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthledger.cashflow import codes
from hearthledger.operators.rows import aggregate

MONTH = "trunc(t_date, 'month') AS month_start"
YEAR = "year(t_date) AS year"


def filter_actuals(ledger: DataFrame) -> DataFrame:
    """Return actual entries, excluding forecasts."""
    return ledger.filter(codes.IS_REALITY)


def with_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_name`` and ``category_code``; drop rows without a categorised account."""
    valid_accounts = accounts.filter(codes.IS_KNOWN_CATEGORY).drop("household_id")
    return df.join(valid_accounts, "account_id")


def ledger_view(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return entries with a valid version and account, mapping codes to names."""
    return with_account(ledger.filter(codes.IS_KNOWN_VERSION), accounts).selectExpr(
        "household_id",
        "entry_id",
        "year(t_date) AS year",
        "month(t_date) AS month",
        f"{codes.TYPE_NAME} AS type",
        f"{codes.CATEGORY_NAME} AS category",
        "account_name AS account",
        "amount",
        "note",
        f"{codes.VERSION_NAME} AS version",
    )


def preaggregate_with_account(
    entries: DataFrame,
    accounts: DataFrame,
    group_keys: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Sum ``measures`` by account and ``group_keys``, then apply ``with_account``.

    For callers that aggregate further. Pre-aggregation limits join skew from high-volume accounts.
    """
    sum_exprs = {name: f"sum({expr})" for name, expr in measures.items()}
    return with_account(
        aggregate(entries, ["account_id", *group_keys], **sum_exprs), accounts
    )


def partial_account_totals(
    ledger: DataFrame, accounts: DataFrame, period: str
) -> DataFrame:
    """Compute partial aggregates per household, account and ``period`` (``MONTH`` or ``YEAR``).

    Returns the count of dated ``entries`` and the ``amount``, ``reality`` and ``forecast`` sums.
    """
    return preaggregate_with_account(
        ledger.filter(f"t_date IS NOT NULL AND {codes.IS_KNOWN_VERSION}"),
        accounts,
        ["household_id", period],
        entries="1L",
        amount="amount",
        reality=f"IF({codes.IS_REALITY}, amount, 0)",
        forecast=f"IF({codes.IS_FORECAST}, amount, 0)",
    )


def monthly_spending(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum actual spending (``spent``) per household, month and cost category, net of refunds."""
    costs = partial_account_totals(filter_actuals(ledger), accounts, MONTH).filter(
        codes.IS_COST
    )
    return aggregate(
        costs, ["household_id", "category_code", "month_start"], spent="-sum(amount)"
    )
