"""Remove byte spans from texts."""

import numpy as np
import pyarrow as pa

from hearthledger.llm.arrays import merge_spans, to_list_array, parent_indices
from hearthledger.llm.batches import Columns, list_lengths

CUT_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary"


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row index, ``start`` and ``end``."""
    structs = spans.flatten()
    starts, ends = (structs.field(name).to_numpy() for name in ("start", "end"))
    return parent_indices(list_lengths(spans)), starts, ends


def cut_spans(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Return ``CUT_SCHEMA`` columns: merged spans clipped to each text, and the remaining bytes."""
    text_bytes = texts.to_pylist()
    ends = np.minimum(ends, np.array([len(text) for text in text_bytes])[row_indices])
    is_nonempty = starts < ends
    row_indices, starts, ends = merge_spans(
        row_indices[is_nonempty], starts[is_nonempty], ends[is_nonempty]
    )

    segments: list[list[bytes]] = [[] for _ in text_bytes]
    cursors = [0] * len(text_bytes)
    for row, start, end in zip(row_indices.tolist(), starts.tolist(), ends.tolist()):
        segments[row].append(text_bytes[row][cursors[row] : start])
        cursors[row] = end
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "spans": to_list_array(spans, row_indices, len(text_bytes)),
        "kept": [
            b"".join([*row_segments, text[cursor:]])
            for row_segments, text, cursor in zip(segments, text_bytes, cursors)
        ],
    }
