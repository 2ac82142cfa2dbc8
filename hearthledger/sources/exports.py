"""Read Parquet exports from the input directory, which all jobs treat as read-only."""

from pyspark.sql import DataFrame, SparkSession

from hearthledger.sources.folders import Folder
from hearthledger.sources.tables import Table


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an export or has the wrong type."""


def load_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the export of ``table`` with its declared schema."""
    df = spark.read.schema(table.columns).parquet(export_path(input_dir, table))
    return df.filter(table.export_filter) if table.export_filter else df


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the export of ``table`` as a stream that picks up new files in its directory."""
    reader = spark.readStream.schema(table.columns)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream rejects a single file path, but accepts a glob matching a file or directory.
    return reader.parquet(f"{input_dir}/{{{table.export}}}.parquet")


def has_export(spark: SparkSession, input_dir: str, table: Table) -> bool:
    """Return whether the input directory contains an export of ``table``."""
    return bool(table.export) and Folder(spark, export_path(input_dir, table)).exists()


def verify_export(spark: SparkSession, input_dir: str, table: Table) -> None:
    """Validate that the export has every declared column with its declared type.

    Reading with a schema is not enough, since Spark fills missing columns with nulls.
    """
    actual_types = dict(spark.read.parquet(export_path(input_dir, table)).dtypes)
    expected_types = {
        column.name: column.dataType.simpleString() for column in table.schema
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.export}: {'; '.join(mismatches)}")


def export_path(input_dir: str, table: Table) -> str:
    """Return the path of the Parquet file or directory containing the export of ``table``."""
    return f"{input_dir}/{table.export}.parquet"
