"""Compact and bucket tables to maintain read performance in a long-lived store."""

import math

from pyspark.sql import DataFrame, SparkSession

from hearthledger.operators.rows import aggregate
from hearthledger.plans.views import existing_tables
from hearthledger.sources.store import Store
from hearthledger.sources.tables import LOADED_CELLS, Table
from hearthledger.workbooks.manifest import read_last_loaded_cells, keeping_manifest

_MAX_BUCKET_ROWS = 10_000_000


def compact_store(
    spark: SparkSession, input_dir: str, store_dir: str, max_writes: int = 50
) -> DataFrame:
    """Compact each table that is fragmented across more than ``max_writes`` writes.

    Returns the folders that are no longer referenced. The operator should delete them once jobs
    started before the compaction have finished. Outputs with a fixed sort order, such as the CSV
    report, are not compacted. The next load still skips unchanged workbooks.
    """
    store = Store(spark, input_dir, store_dir)
    tables = list(existing_tables(store))
    with keeping_manifest(store):
        for table in tables:
            if len(store.current_writes(table)) > max_writes and not table.order:
                df = (
                    read_last_loaded_cells(store)
                    if table is LOADED_CELLS
                    else store.read(table)
                )
                rewrite_table(store, table, df)
    unused = [
        (table.name, folder)
        for table in tables
        for folder in store.unused_folders(table)
    ]
    return spark.createDataFrame(unused, "table_name string, unused_folder string")


def rewrite_table(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df``, bucketed if configured, and return the data as read back.

    Each bucket is read by a single task. If any key has too many rows for one bucket, the table is
    written unbucketed so that joins can shuffle and split the skewed key.
    """
    if table.bucketed_by:
        key_counts = aggregate(df, list(table.bucketed_by.values()), size="count(*)")
        row_count, max_key_rows = key_counts.selectExpr(
            "sum(size)", "max(size)"
        ).first()
        if row_count and max_key_rows <= _MAX_BUCKET_ROWS:
            cores = store.spark.sparkContext.defaultParallelism
            return store.replace_bucketed(
                table, df, max(math.ceil(row_count / _MAX_BUCKET_ROWS), cores)
            )
    return store.replace(table, df)
