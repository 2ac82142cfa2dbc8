"""Repartitioning helpers for data whose byte size is a poor estimate of its processing cost."""

import math

from pyspark.sql import Column, DataFrame

from hearthledger.sources.folders import size_of_files

# Narrow rows take about 100x as much space in sorts and hash tables as in Parquet.
_STORED_BYTES_PER_TASK = 3 << 20


def spread(df: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame to the configured shuffle partition count.

    Otherwise, AQE would coalesce the partitions into a single task based on their byte size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *by)


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate how many tasks are needed to keep partitions small, based on input file size."""
    return math.ceil(
        size_of_files(df.sparkSession, df.inputFiles()) / _STORED_BYTES_PER_TASK
    )


def repartition_for_tasks(df: DataFrame, tasks: int, *by: Column | str) -> DataFrame:
    """Repartition ``df`` into at least ``tasks`` partitions, unless a single task is enough.

    AQE coalesces aggregation and window partitions but never splits them, so with the session's
    fixed shuffle partition count, per-task memory would grow with the table.
    """
    if tasks <= 1:
        return df
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, num_partitions), *by)
