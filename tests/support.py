"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthledger.sources import tables
from hearthledger.sources.folders import Folder
from hearthledger.sources.tables import Table

INPUT_TABLES = {
    name: table
    for name, table in tables.get_tables_by_name().items()
    if table.export == name
}


def create_arrow_table(schema_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table with a DDL schema. Dates, timestamps and decimals may be strings."""
    schema = pa.schema(
        (f.name, to_arrow_type(f.dataType)) for f in StructType.fromDDL(schema_ddl)
    )
    typed_rows = [_coerce_value(row, pa.struct(schema)) for row in rows]
    return pa.Table.from_pylist(typed_rows, schema)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def append_input_file(
    input_dir: str, table_name: str, rows: Iterable[Sequence]
) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        create_arrow_table(INPUT_TABLES[table_name].columns, rows), part_path
    )


def write_inputs(input_dir: str, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to ``input_dir``, leaving unspecified tables empty."""
    for name in INPUT_TABLES.keys() | rows_by_table.keys():
        append_input_file(input_dir, name, rows_by_table.get(name, []))
    return input_dir


def make_ledger_rows(*entries: Sequence, household: int = 1, version: int = 1) -> list:
    """Build ledger rows with unique IDs from ``(date, account, amount[, note])`` entries."""
    return [
        (household, uuid4().hex, amount, account, *(note or [None]), day, version)
        for day, account, amount, *note in entries
    ]


def make_tab_cells(
    household: int, workbook_id: int, sheet: str, rows: Mapping[int, Sequence | Mapping]
) -> list:
    """Build worksheet cells. Each row lists values from column 1 or maps columns to values."""
    return [
        (household, workbook_id, sheet, row_no, col_no, text)
        for row_no, row in rows.items()
        for col_no, text in (
            row.items() if isinstance(row, Mapping) else enumerate(row, 1)
        )
    ]


def make_feed_document(
    fetch_id: int,
    feed: str,
    day: str,
    body: str | None,
    market: int | None = 1,
    fetched_at: str = "",
) -> tuple:
    """Build a ``feed_docs`` row. ``fetched_at`` defaults to noon on ``day``."""
    return (
        fetch_id,
        feed,
        market,
        f"{feed}/{fetch_id}",
        day,
        fetched_at or f"{day} 12:00",
        body,
    )


def make_html_page(*rows: Sequence[str]) -> str:
    """Build an HTML page with a single table containing the given rows."""
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<html><table><tbody>{body}</tbody></table></html>"


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(input_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted rows, optionally selecting ``columns``, with dates and decimals as strings."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    normalized_rows = [
        tuple(str(v) if isinstance(v, date | Decimal) else v for v in row)
        for row in rows
    ]
    return sorted(normalized_rows, key=_row_sort_key)


def collect_as_lines(df: DataFrame, *columns: str) -> list[str]:
    """Format each row from ``collect_sorted_rows`` as a line, rounding floats to six places."""
    return [
        " ".join(
            str(round(value, 6) if isinstance(value, float) else value) for value in row
        )
        for row in collect_sorted_rows(df, *columns)
    ]


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert rows match in any order: floats to nine significant digits, other values exactly."""
    found, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        if found_row != expected_row and not all(
            map(_values_match, found_row, expected_row)
        ):
            assert found_row == expected_row
    assert len(found) == len(expected)


def read_file_contents(root_dir: str) -> dict[Path, bytes]:
    """Recursively read all files under ``root_dir`` and return their contents by path."""
    return {
        path: path.read_bytes() for path in Path(root_dir).rglob("*") if path.is_file()
    }


def fail_before_commit(*target_tables: Table) -> AbstractContextManager:
    """Simulate a job failure after a target table's files are written but before the commit."""
    return _inject_commit_failure(target_tables, committed=False)


def fail_after_commit(*target_tables: Table) -> AbstractContextManager:
    """Simulate a job failure immediately after a target table is committed."""
    return _inject_commit_failure(target_tables, committed=True)


def _inject_commit_failure(
    target_tables: Sequence[Table], committed: bool
) -> AbstractContextManager:
    original_touch = Folder.touch

    def touch_with_failure(folder: Folder, name: str) -> None:
        should_fail = name.startswith(
            tuple(f"{table.name}/" for table in target_tables)
        )
        if committed or not should_fail:
            original_touch(folder, name)
        if should_fail:
            raise InterruptedError(name)

    return patch.object(Folder, "touch", touch_with_failure)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            f.name: _coerce_value(item, f.type)
            for f, item in zip(data_type, value, strict=True)
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot change the order."""
    exact_values = [
        None if isinstance(v, float) else repr(v) if isinstance(v, list) else v
        for v in row
    ]
    float_values = [v for v in row if isinstance(v, float)]
    return [(v is not None, v) for v in exact_values], float_values


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected
