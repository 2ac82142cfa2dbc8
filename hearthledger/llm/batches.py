"""Pass text to NumPy code in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthledger.llm.arrays import run_start_mask, slices_by_weight

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays are tens of times larger than the text; this size keeps them in the CPU cache.
_BATCH_BYTES = 1 << 18


def encode_utf8(text_col: str = "text") -> Column:
    """Encode a column as UTF-8 bytes aliased to ``text``, replacing nulls with empty bytes."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary").alias("text")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and UTF-8 encoded ``text`` of each document."""
    return docs.select(col("doc_id").cast("long"), encode_utf8())


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns in ``schema``, cast to their declared types."""
    arrays = [
        pa.array(values, field.type) if isinstance(values, list) else pa.array(values)
        for field in schema
        for values in [columns[field.name]]
    ]
    return pa.record_batch(arrays, names=schema.names).cast(schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has under ``batch_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(row_sizes, batch_bytes)
        )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    columns: str,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to small Arrow batches of ``df``, which must have a binary ``text`` column."""
    schema = arrow_schema(columns)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            yield to_record_batch(func(batch), schema)

    return df.mapInArrow(process_batches, columns)


def pack_by_group(
    groups: np.ndarray, **columns: np.ndarray | pa.Array
) -> dict[str, pa.Array]:
    """Return one row per ``group`` ID, with each column's values collected into a list.

    Packing avoids per-row shuffle overhead, which is several times the size of a tiny record.
    """
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    group_starts = np.flatnonzero(run_start_mask(groups[order]))
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values).take(order))
        for name, values in columns.items()
    }
    return {"group": pa.array(groups[order[group_starts]]), **list_columns}


def flat(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return np.asarray(pc.list_flatten(list_array))


def list_lengths(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column, or 0 for null."""
    return np.asarray(pc.list_value_length(list_array).fill_null(0))
