"""Read column statistics from Parquet footers without scanning the data."""

import logging
from collections.abc import Sequence
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.store import Store
from hearthledger.sources.tables import Table

log = logging.getLogger(__name__)


def max_id(store: Store, tables: Sequence[Table], column: str) -> int:
    """Return an upper bound on ``column`` across ``tables``, or 0 if they have no rows.

    Falls back to scanning the column only if a file was written without statistics.
    """
    if not (paths := [path for table in tables for path in store.paths(table)]):
        return 0
    try:
        (max_value,) = _maximum(_footer_session(store.spark), paths, column).first()
    except (PySparkException, Py4JJavaError):
        log.warning("the footers do not give the highest %s; reading the rows", column)
        (max_value,) = _maximum(store.spark, paths, column).first()
    return max_value or 0


def _maximum(spark: SparkSession, paths: Sequence[str], column: str) -> DataFrame:
    df = spark.read.schema(f"{column} bigint").parquet(*paths, recursiveFileLookup=True)
    return df.selectExpr(f"max({column})")


@lru_cache(maxsize=4)
def _footer_session(spark: SparkSession) -> SparkSession:
    """Return an isolated session with the V2 Parquet reader, which aggregate pushdown requires."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", True)
    return session
