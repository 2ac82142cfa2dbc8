"""Quarantine rejected rows with their rejection reason so that they can be corrected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from hearthledger.sources.store import Store
from hearthledger.sources.tables import Table

_PREFIX = "quarantine_"


def rejection_reason(checks: dict[str, str]) -> Column:
    """Return the first reason whose SQL condition is true, or null for a valid row."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return expr(f"CASE {cases} END")


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return rows.filter("reason IS NULL").drop("reason")


def quarantine_table(subject: str) -> Table:
    """Return a load's quarantine table; ``record`` holds each row and its source as JSON."""
    return Table(_PREFIX + subject, "reason string NOT NULL, record string NOT NULL")


def list_quarantine_tables(store: Store) -> list[Table]:
    """List the quarantine tables in ``store``."""
    names = (name for name in store.table_names() if name.startswith(_PREFIX))
    return [quarantine_table(name.removeprefix(_PREFIX)) for name in names]


def replace_quarantine(store: Store, subject: str, rows: DataFrame) -> None:
    """Overwrite the quarantine table with the rejected ``rows``; for full loads."""
    store.replace(
        quarantine_table(subject), _get_rejected_records(rows).hint("rebalance")
    )


def replace_quarantined_rows(
    store: Store, subject: str, rows: DataFrame, reloaded_keys: DataFrame
) -> None:
    """Replace quarantined rows whose source is in ``reloaded_keys`` with the rejected ``rows``."""
    table = quarantine_table(subject)
    source_key = from_json("record", reloaded_keys.schema).alias("origin")
    existing_df = (
        store.read(table)
        .select("*", source_key)
        .select(*table.schema.names, "origin.*")
    )
    retained_df = existing_df.join(
        reloaded_keys, reloaded_keys.columns, "left_anti"
    ).select(table.schema.names)
    store.replace(
        table, retained_df.union(_get_rejected_records(rows)).hint("rebalance")
    )


def append_quarantined_rows(store: Store, subject: str, rows: DataFrame) -> None:
    """Append the rejected ``rows`` that are not already quarantined; for incremental loads."""
    table = quarantine_table(subject)
    rejected_df = _get_rejected_records(rows)
    if store.has_written(table):
        rejected_df = rejected_df.join(
            store.read(table), ["reason", "record"], "left_anti"
        )
    store.append(table, rejected_df)


def quarantine_batch(
    store: Store, subject: str, rows: DataFrame, batch_label: str
) -> None:
    """Append the rejected rows of a micro-batch. Idempotent if the batch is replayed."""
    table = quarantine_table(subject)
    if not store.has_written(table, batch_label):
        store.append(table, _get_rejected_records(rows), batch_label)


def _get_rejected_records(rows: DataFrame) -> DataFrame:
    return rows.filter("reason IS NOT NULL").selectExpr(
        "reason", "to_json(struct(* EXCEPT (reason))) AS record"
    )
