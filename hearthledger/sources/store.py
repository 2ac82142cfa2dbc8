"""Versioned table storage for loads and reports.

Overwriting plain Parquet in place loses the table if the job fails midway. Instead, every write
goes to a new version directory, which is committed by creating a marker file::

    <store>/st_price/00000001-full/         full snapshot
    <store>/st_price/00000002-append/       appended rows
    <store>/st_price/00000003-partitions/   overwritten year partitions

Writes to a table are therefore atomic, a job can read the table it is overwriting, and no rows are
ever physically deleted. Each table must have only one writer at a time.
"""

import logging
from collections.abc import Collection
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hearthledger.operators.rows import with_expressions
from hearthledger.sources.buckets import save_bucketed, scan_bucketed
from hearthledger.sources.exports import export_path, has_export, load_table
from hearthledger.sources.folders import Folder
from hearthledger.sources.scratch import new_scratch_path
from hearthledger.sources.tables import SUBPARTITIONS, Table

log = logging.getLogger(__name__)

_FULL = "full"
_APPEND = "append"
_PARTITIONS = "partitions"
_MARKER, _BUCKETS = "_COMMITTED", "buckets"
_PART, _SUBPART = "part", "sub"


class PartitionLayoutError(RuntimeError):
    """Raised when a stored table's partition layout does not match its definition."""


class Store:
    """Read and write tables according to their definitions.

    Until a base table has a full snapshot, rows that have not been overwritten are read from its
    export in ``input_dir``. A load can thus append a day without copying the history first.

    Without a ``store_dir``, the store uses scratch storage and is deleted on application exit,
    which makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, store_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self._folder = Folder(spark, store_dir or new_scratch_path(spark, "store"))
        if not store_dir:
            self._folder.make()

    @property
    def path(self) -> str:
        """The store's root directory."""
        return self._folder.path

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of ``table`` or the given partitions, unaffected by later writes."""
        partition_by_dir, overwritten = self._current_folders(table)
        data_dirs = [
            name
            for name in partition_by_dir
            if partitions is None or partition_by_dir[name] in partitions
        ]
        if self.owns(table):
            return self._scan(table, data_dirs)

        export_df = load_table(self.spark, self.input_dir, table)
        if overwritten:
            export_df = export_df.filter(
                f"NOT {build_partition_filter(table, overwritten)}"
            )
        if partitions is not None:
            export_df = export_df.filter(build_partition_filter(table, partitions))
        return (
            export_df.unionByName(self._scan(table, data_dirs))
            if data_dirs
            else export_df
        )

    def read_optional(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if it does not exist."""
        return self.read(table) if self.exists(table) else empty(self.spark, table)

    def read_newest(self, table: Table) -> DataFrame:
        """Read at least all rows for the latest date, pruning to one partition if possible."""
        if not (table.partition and self.owns(table)):
            return self.read(table)
        partition_by_dir, _ = self._current_folders(table)
        newest_first = sorted(partition_by_dir, key=partition_by_dir.get, reverse=True)
        non_empty_dirs = (
            name for name in newest_first if self._folder.names(f"{table.name}/{name}")
        )
        return self.read(
            table, [partition_by_dir[name] for name in islice(non_empty_dirs, 1)]
        )

    def read_in_parts(self, table: Table) -> list[DataFrame]:
        """Read the rows still bucketed by ``replace_bucketed`` and any other rows separately."""
        data_dirs = list(self._current_folders(table)[0])
        version = "".join(self.current_writes(table)[-1:])
        base_dirs = [name for name in data_dirs if name.startswith(version)]
        if not (num_buckets := version.partition(f"-{_BUCKETS}")[2]) or not base_dirs:
            return [self.read(table)]
        dir_names = ",".join(name.removeprefix(f"{version}/") for name in base_dirs)
        path_glob = self._folder.url(f"{table.name}/{version}/{{{dir_names}}}")
        schema_ddl = (
            with_expressions(empty(self.spark, table), **table.bucketed_by)
            .schema.toNullable()
            .toDDL()
        )
        bucketed_df = scan_bucketed(
            self.spark, path_glob, schema_ddl, int(num_buckets), list(table.bucketed_by)
        )
        delta_dirs = [name for name in data_dirs if name not in base_dirs]
        return (
            [bucketed_df, self._scan(table, delta_dirs)]
            if delta_dirs
            else [bucketed_df]
        )

    def paths(self, table: Table) -> list[str]:
        """Return the data paths of ``table``. An export may still contain superseded rows."""
        store_paths = [
            f"{self.path}/{table.name}/{name}"
            for name in self._current_folders(table)[0]
        ]
        if self.owns(table) or not has_export(self.spark, self.input_dir, table):
            return store_paths
        return [export_path(self.input_dir, table), *store_paths]

    def replace(self, table: Table, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite ``table`` with ``df`` and read it back."""
        self._commit(
            table, self._write(table, _prepare_for_write(df, table), _FULL, label)
        )
        return self.read(table)

    def replace_bucketed(
        self, table: Table, df: DataFrame, num_buckets: int
    ) -> DataFrame:
        """Like ``replace``, but hash each partition's rows into ``num_buckets`` buckets."""
        version = self._next_version(table, _FULL, f"{_BUCKETS}{num_buckets}")
        bucket_keys = [*table.bucketed_by]
        output_df = with_expressions(
            conform_to_schema(df, table),
            **table.bucketed_by,
            **_get_partition_exprs(table),
        )
        writer = (
            output_df.repartition(num_buckets, *bucket_keys)
            .write.format("parquet")
            .partitionBy(*_get_partition_exprs(table))
        )
        save_bucketed(
            self.spark,
            writer,
            self._folder.url(f"{table.name}/{version}"),
            num_buckets,
            bucket_keys,
        )
        self._commit(table, version)
        return self.read(table)

    def append(
        self, table: Table, df: DataFrame, label: str = "", gather: bool = True
    ) -> DataFrame:
        """Append ``df`` and read the new rows back. Empty input leaves the store unchanged.

        Rows are counted during the write, and an empty write is rolled back. The input is checked
        up front only if the store does not exist yet, to avoid creating it needlessly. If ``df``
        already has well-sized partitions, pass ``gather=False`` to skip the rebalance shuffle that
        prevents small files.
        """
        output_df = _prepare_for_write(df, table)
        observation = Observation()
        data_dirs = {}
        if table.order:
            output_df = output_df.repartition(table.order[0]).sortWithinPartitions(
                *table.order
            )
        elif gather and not table.partition:
            output_df = output_df.hint("rebalance")

        row_count = 0
        if self._folder.exists() or not df.isEmpty():
            observed_df = output_df.observe(observation, count("*").alias("rows"))
            version = self._write(table, observed_df, _APPEND, label)
            if row_count := observation.get["rows"]:
                self._commit(table, version)
                data_dirs = self._data_folders(table, version)
            else:
                self._folder.discard(f"{table.name}/{version}")
        log.info("%s: %d new rows", table.name, row_count)
        return self._scan(table, data_dirs)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[int], label: str = ""
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Those with no rows in ``df`` become empty."""
        if partitions:
            version = self._write(
                table, _prepare_for_write(df, table), _PARTITIONS, label
            )
            for empty_partition in set(partitions) - set(
                self._data_folders(table, version).values()
            ):
                self._folder.make(
                    f"{table.name}/{version}/{_get_partition_path(table, empty_partition)}"
                )
            self._commit(table, version)

    def exists(self, table: Table) -> bool:
        """Return whether ``table`` has a committed version or an export."""
        return self.has_written(table) or has_export(self.spark, self.input_dir, table)

    def owns(self, table: Table) -> bool:
        """Return whether ``table`` is read entirely from the store, without using an export."""
        return not table.export or _FULL in map(
            _get_version_type, self.current_writes(table)
        )

    def changed_since(self, table: Table, since_version: str) -> set[int] | None:
        """Return the partitions written after ``since_version``, or None if it is not active."""
        versions = self.current_writes(table)
        if since_version not in versions:
            return None
        newer_versions = versions[: versions.index(since_version)]
        return {
            part
            for version in newer_versions
            for part in self._data_folders(table, version).values()
        }

    def has_written(self, table: Table, label: str | None = None) -> bool:
        """Return whether ``table`` has a committed version, matching ``label`` if given."""
        return any(
            self._is_complete(table, version)
            for version in self._versions(table)
            if label is None or version.endswith(f"-{label}")
        )

    def table_names(self) -> list[str]:
        """List the names of the tables that have a directory in the store."""
        return [
            name for name in self._folder.names() if not name.startswith(("_", "."))
        ]

    def current_writes(self, table: Table) -> list[str]:
        """List the active versions: all commits, newest first, back to the last full snapshot."""
        active_versions = []
        for version in reversed(self._versions(table)):
            if self._is_complete(table, version):
                active_versions.append(version)
                if _get_version_type(version) == _FULL:
                    break
        return active_versions

    def unused_folders(self, table: Table) -> list[str]:
        """List the paths of superseded and abandoned versions for a retention policy to expire."""
        active_versions = self.current_writes(table)
        return [
            f"{self.path}/{table.name}/{version}"
            for version in self._versions(table)
            if active_versions
            and version < active_versions[0]
            and version not in active_versions
        ]

    def _write(self, table: Table, df: DataFrame, version_type: str, label: str) -> str:
        """Write a new, uncommitted version and return its name. Fail if its directory exists."""
        version = self._next_version(table, version_type, label)
        writer = df.write.format(table.file_format).options(**table.options)
        writer.partitionBy(*_get_partition_exprs(table)).save(
            f"{self.path}/{table.name}/{version}"
        )
        return version

    def _next_version(self, table: Table, version_type: str, label: str) -> str:
        version_numbers = (int(name.split("-")[0]) for name in self._versions(table))
        return f"{max(version_numbers, default=0) + 1:08d}-{version_type}" + (
            f"-{label}" if label else ""
        )

    def _commit(self, table: Table, version: str) -> None:
        self._folder.touch(f"{table.name}/{version}/{_MARKER}")
        log.info("%s: wrote %s", table.name, version)

    def _current_folders(self, table: Table) -> tuple[dict[str, int | None], set[int]]:
        """Return the partition of each active data directory, and the overwritten partitions."""
        partition_by_dir, overwritten = {}, set()
        for version in self.current_writes(table):
            data_dirs = self._data_folders(table, version)
            partition_by_dir |= {
                name: part
                for name, part in data_dirs.items()
                if part not in overwritten
            }
            if _get_version_type(version) == _PARTITIONS:
                overwritten.update(data_dirs.values())
        return partition_by_dir, overwritten

    def _versions(self, table: Table) -> list[str]:
        """List all version directories of ``table``, committed or not, oldest first."""
        return [name for name in self._folder.names(table.name) if name[0].isdigit()]

    def _data_folders(self, table: Table, version: str) -> dict[str, int | None]:
        """Map each data directory of ``version`` to its partition ID."""
        if not table.partition:
            return {version: None}
        partition_by_dir = self._numbered(table, version, _PART)
        if not table.subpartition:
            return partition_by_dir
        return {
            name: partition * SUBPARTITIONS + subpartition
            for partition_dir, partition in partition_by_dir.items()
            for name, subpartition in self._numbered(
                table, partition_dir, _SUBPART
            ).items()
        }

    def _numbered(
        self, table: Table, parent_dir: str, partition_col: str
    ) -> dict[str, int]:
        """Map ``<partition_col>=<value>`` subdirectories to their values; raise on other data."""
        names = [
            name
            for name in self._folder.names(f"{table.name}/{parent_dir}")
            if name[0].isalpha()
        ]
        if not all(name.startswith(f"{partition_col}=") for name in names):
            raise PartitionLayoutError(
                f"{table.name}/{parent_dir} has no {partition_col} folders; run init_store"
            )
        return {
            f"{parent_dir}/{name}": int(name.removeprefix(f"{partition_col}="))
            for name in names
        }

    def _is_complete(self, table: Table, version: str) -> bool:
        return self._folder.exists(f"{table.name}/{version}/{_MARKER}")

    def _scan(self, table: Table, data_dirs: Collection[str]) -> DataFrame:
        if not data_dirs:
            return empty(self.spark, table)
        reader = self.spark.read.format(table.file_format).options(**table.options)
        paths = [f"{self.path}/{table.name}/{name}" for name in data_dirs]
        return reader.schema(table.columns).load(paths)


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table`` that the optimizer can prune."""
    return spark.createDataFrame([], table.schema).limit(0)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of ``table``; a null in a non-nullable column fails the job."""
    select_exprs = []
    for column in table.schema:
        expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
        if not column.nullable:
            expr = f"coalesce({expr}, raise_error('{table.name}.{column.name} must not be null'))"
        select_exprs.append(f"{expr} AS {column.name}")
    return df.selectExpr(*select_exprs)


def collect_partitions(df: DataFrame, table: Table) -> list[int]:
    """Return the sorted, distinct partition IDs in ``df``, which are few enough to collect."""
    return sorted(
        row[0] for row in df.selectExpr(table.partition_id).distinct().collect()
    )


def build_partition_filter(table: Table, partitions: Collection[int]) -> str:
    """Build a SQL predicate matching rows in the given ``partitions`` of ``table``."""
    in_list = ", ".join(map(str, partitions))
    return f"({table.partition_id} IN ({in_list}))" if in_list else "false"


def _get_partition_exprs(table: Table) -> dict[str, str]:
    partition_exprs = {_PART: table.partition, _SUBPART: table.subpartition}
    return {name: expr for name, expr in partition_exprs.items() if expr}


def _prepare_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Conform ``df`` and rebalance by partition so tasks do not all write to every partition."""
    df = conform_to_schema(df, table)
    partition_exprs = _get_partition_exprs(table)
    return (
        with_expressions(df, **partition_exprs).hint("rebalance", *partition_exprs)
        if partition_exprs
        else df
    )


def _get_partition_path(table: Table, partition: int) -> str:
    values = divmod(partition, SUBPARTITIONS) if table.subpartition else [partition]
    return "/".join(
        f"{name}={value}" for name, value in zip(_get_partition_exprs(table), values)
    )


def _get_version_type(version: str) -> str:
    return version.split("-")[1]
