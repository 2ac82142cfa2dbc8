"""Incrementally merge a file stream into a table with exactly-once semantics.

Corrections can arrive years late, so a watermark could never evict state and a state store would
grow into a second copy of the table. Instead, the target table serves as the state: each
micro-batch is reduced to one row per key, new keys are appended, and a partition is rewritten only
if one of its existing rows changes.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthledger.sources.folders import Folder
from hearthledger.sources.scratch import materialize
from hearthledger.sources.store import (
    Store,
    conform_to_schema,
    build_partition_filter,
    collect_partitions,
)
from hearthledger.sources.tables import Table


class MissingCheckpointError(RuntimeError):
    """The target table exists without its checkpoint, so the stream's progress is unknown."""


class DeferralPolicy(NamedTuple):
    """Defers rows to the ``pending`` table until they satisfy the SQL predicate ``is_due``."""

    pending: Table
    is_due: str


def run_incremental_merge(
    store: Store,
    stream: DataFrame,
    table: Table,
    extract: Callable[[DataFrame, str], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    embargo: DeferralPolicy | None = None,
) -> DataFrame:
    """Merge all input since the last run into ``table``, stop the stream, and return the table.

    ``extract`` transforms a micro-batch into table rows. It also receives a batch label that is
    stable across replays. ``combine`` reduces those rows to one per key. It must be commutative and
    associative, so the result is independent of arrival order and batching. With an ``embargo`` it
    must also be idempotent, because deferred rows may be merged more than once.

    The checkpoint records the files in each batch, and each table write is tagged with the batch
    label. A batch replayed after a crash is skipped if its label has already been committed.
    """
    checkpoint = Folder(store.spark, f"{store.path}/_checkpoints/{table.name}")
    if store.has_written(table) and not checkpoint.exists():
        raise MissingCheckpointError(
            f"{checkpoint.path} is missing; start afresh in a new store folder"
        )

    if (
        embargo
        and not (
            due_rows := store.read(embargo.pending).filter(embargo.is_due)
        ).isEmpty()
    ):
        _merge_changes(store, table, due_rows, combine)
        store.replace(
            embargo.pending,
            store.read(embargo.pending).filter(f"NOT ({embargo.is_due})"),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if store.has_written(table, label):
            return
        changes = combine(extract(batch, label).select(*table.schema.names))
        changes = materialize(changes, table.name)
        if (
            embargo
            and not (
                deferred_rows := changes.filter(f"NOT ({embargo.is_due})")
            ).isEmpty()
        ):
            _merge_changes(store, embargo.pending, deferred_rows, combine, label)
            changes = changes.filter(embargo.is_due)
        _merge_changes(store, table, changes, combine, label)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return store.read(table)


def _merge_changes(
    store: Store,
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    label: str = "",
) -> None:
    """Upsert ``changes``: rewrite partitions with updated rows, then append the remaining new keys.

    After a failure between the two steps, a retry detects the rewrite by its label and only appends.
    """
    if not store.has_written(table):
        store.replace(table, changes, label)
        return
    key_cols = list(table.key)
    rewrite_label = label and f"{label}-rewritten"
    existing = store.read(
        table, collect_partitions(changes, table) if table.partition else None
    )
    matched = materialize(
        existing.join(changes.select(key_cols), key_cols, "left_semi"), "met-rows"
    )
    inserts = changes.join(matched, key_cols, "left_anti")

    if not (label and store.has_written(table, rewrite_label)):
        stale = conform_to_schema(matched, table).subtract(
            conform_to_schema(combine(matched.unionByName(changes)), table)
        )
        if table.partition:
            stale_partitions = collect_partitions(stale, table)
            partition_filter = build_partition_filter(table, stale_partitions)
            merged = combine(
                store.read(table, stale_partitions).unionByName(
                    changes.filter(partition_filter)
                )
            )
            store.replace_partitions(table, merged, stale_partitions, rewrite_label)
            inserts = inserts.filter(f"NOT {partition_filter}")
        elif not stale.isEmpty():
            store.replace(table, combine(existing.unionByName(changes)), label)
            return
    store.append(table, inserts, label)
