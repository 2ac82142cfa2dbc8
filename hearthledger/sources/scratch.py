"""Scratch storage for intermediate results that are reused and must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.folders import Folder

_RUN_DIR_NAME = f"hearthledger-{uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in this run's own folder below ``spark.checkpoint.dir``.

    That folder is removed when the application ends.
    """
    checkpoint_dir = Folder(spark, _get_checkpoint_dir(spark))
    checkpoint_dir.make_temporary(_RUN_DIR_NAME)
    return f"{checkpoint_dir.path}/{_RUN_DIR_NAME}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, and downstream joins are planned on actual, not estimated, size.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
