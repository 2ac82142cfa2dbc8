"""Materialize results between expensive steps so that shuffle files do not accumulate on disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.scratch import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = Lock()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back.

    The upstream shuffle files will not be read again, so Spark is asked to delete them immediately
    instead of waiting for garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. Only the thread that enabled it disables it again."""
    with _CONF_LOCK:
        was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "true"
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if not was_enabled:
            with _CONF_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)
