"""Write and read bucketed files so that joins can avoid a shuffle.

Spark keeps bucketing metadata only in a catalog. The store does not use one, so an external table
is registered just long enough to write or to plan a read. Dropping it does not delete the files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def save_bucketed(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    num_buckets: int,
    keys: Sequence[str],
) -> None:
    """Write to the new directory ``path``, bucketed by ``keys`` into ``num_buckets`` buckets."""
    with _temp_table_name(spark) as name:
        writer.bucketBy(num_buckets, *keys).option("path", path).saveAsTable(name)


def scan_bucketed(
    spark: SparkSession,
    path_glob: str,
    schema_ddl: str,
    num_buckets: int,
    keys: Sequence[str],
) -> DataFrame:
    """Read the Parquet output of ``save_bucketed`` from directories matching ``path_glob``."""
    with _temp_table_name(spark) as name:
        location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"hearthledger_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
