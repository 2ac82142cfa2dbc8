"""Remove substrings of a minimum length that occur in an earlier document, using a suffix array.

A suffix array of the whole corpus would be many times its size, so it is built in independent
partitions, and only over text that may contain a duplicate:

1. Each window of the minimum length is keyed by its minimizer, its q-gram with the smallest hash.
   Equal windows have equal minimizers. Consecutive windows with one minimizer form a fragment.
2. Text whose minimizers occur in no other document cannot be a duplicate and is filtered out.
3. The remaining fragments are shuffled into buckets by minimizer. Bucket-pointer refinement sorts
   their suffixes to group equal windows, and only those of the earliest document are kept.

Hashes are used only for partitioning; duplicates are confirmed by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from hearthledger.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slices_by_weight,
)
from hearthledger.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batch,
    pack_by_group,
    flat,
    map_texts,
    select_text_bytes,
)
from hearthledger.llm.bucket_pointers import find_repeated_suffixes
from hearthledger.llm.cuts import CUT_SCHEMA, cut_spans, flatten_spans
from hearthledger.llm.hashing import (
    byte_window_hashes,
    mix_bits,
    substring_hashes,
    window_minimizers,
)
from hearthledger.llm.shared_seeds import (
    Seeds,
    concat_seeds,
    estimate_num_groups,
    with_shared_seeds,
)
from hearthledger.llm.sieve import left_hash_join
from hearthledger.llm.staging import stage
from hearthledger.operators.rows import aggregate

_WINDOW_BATCH_SIZE = _SORTED_AT_ONCE = 1 << 15
_REGION_BYTES_PER_GROUP = 2 << 20

_REGIONS_SCHEMA = "doc_id long, start int, crowded boolean, text binary"
_FRAGMENTS_SCHEMA = (
    "group int, tags array<int>, doc_ids array<long>, starts array<int>, lengths array<int>, "
    "settled array<boolean>, text binary"
)
_SPANS_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, q: int = 20, crowd_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes without normalization. Matches never cross document
    boundaries, and duplicates within a document are ignored. For each input row, the result has
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``) and the remaining
    bytes as ``kept``. Removing a span may split a multibyte character.

    ``q`` is the minimizer length. A minimizer whose fragments exceed ``crowd_bytes`` is a hot key,
    too large for a single task, so its windows are partitioned individually. Neither setting
    affects the result.

    Rows with a null id are excluded from matching and returned intact. Rows with the same id are
    one document: they do not match each other, and a span found in one is removed from all.
    """
    if not 0 < q <= length:
        raise ValueError("q must be from 1 to length")
    texts = select_text_bytes(docs)
    regions = with_shared_seeds(
        texts.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {length}"),
        partial(_find_fragments, length, q),
        partial(_merge_into_regions, length, crowd_bytes),
        _REGIONS_SCHEMA,
    )
    regions = stage(regions, "shared-regions")

    partition_batch = partial(
        _partition_fragments,
        length,
        q,
        estimate_num_groups(regions, _REGION_BYTES_PER_GROUP),
    )
    buckets = map_texts(
        regions, partition_batch, _FRAGMENTS_SCHEMA, _REGION_BYTES_PER_GROUP
    ).groupBy("group")
    schema = arrow_schema(_SPANS_SCHEMA)
    spans = buckets.applyInArrow(
        lambda packed: _find_duplicate_spans(length, schema, packed), _SPANS_SCHEMA
    )
    spans = aggregate(
        stage(spans, "repeats"), ["doc_id"], spans="collect_list(struct(start, end))"
    )
    texts_with_spans = left_hash_join(
        texts, stage(spans, "repeats-by-document"), "doc_id"
    )
    texts_with_spans = texts_with_spans.withColumn("n_bytes", octet_length("text"))
    return map_texts(
        texts_with_spans, _remove_spans, f"doc_id long, n_bytes long, {CUT_SCHEMA}"
    )


def _find_fragments(length: int, q: int, batch: pa.RecordBatch) -> Seeds:
    """Return runs of consecutive windows that share a minimizer, keyed by that minimizer."""
    texts = batch["text"].to_pylist()
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    parts = []
    for chunk_start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        qgram_hashes = byte_window_hashes(
            data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + length - 1], q
        )
        minimizers = qgram_hashes[window_minimizers(qgram_hashes, length - q + 1)]
        is_run_start = run_start_mask(minimizers)
        # Also split runs where windows start or stop crossing a text boundary.
        boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.diff(run_starts, append=len(is_run_start)) + length - 1
        rows = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        keys = mix_bits(minimizers[run_starts]).view(np.int64)
        runs = Seeds(keys, rows, chunk_start + run_starts - offsets[rows], sizes)
        parts.append(runs.take(chunk_start + run_starts + sizes <= offsets[rows + 1]))
    return concat_seeds(parts)


def _pieces(
    texts: list[bytes], rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return pa.array([texts[row][start:end] for row, start, end in spans], pa.binary())


def _merge_into_regions(
    length: int,
    crowd_bytes: int,
    shard: pa.RecordBatch,
    shared: Seeds,
    bulks: np.ndarray,
) -> Columns:
    """Merge consecutive shared fragments into regions, keeping hot-key fragments separate."""
    merge_keys, starts, ends = merge_spans(
        2 * shared.rows + (bulks > crowd_bytes),
        shared.starts,
        shared.starts + shared.lengths - length + 1,
    )
    rows, is_hot = np.divmod(merge_keys, 2)
    return {
        "doc_id": shard["doc_id"].take(rows),
        "start": starts,
        "crowded": is_hot == 1,
        "text": _pieces(shard["text"].to_pylist(), rows, starts, ends + length - 1),
    }


def _partition_fragments(
    length: int, q: int, groups: int, regions: pa.RecordBatch
) -> Columns:
    """Pack fragments by bucket group, omitting the bytes of known duplicates (``settled``)."""
    texts = regions["text"].to_pylist()
    doc_ids = regions["doc_id"].to_numpy()
    fragments = _find_fragments(length, q, regions)
    payloads, is_duplicate = _deduplicate_fragments(texts, doc_ids, fragments)
    needs_split = (
        regions["crowded"].to_numpy(zero_copy_only=False)[fragments.rows]
        & ~is_duplicate
    )
    windows = _explode_windows(texts, length, fragments.take(needs_split))
    window_payloads, is_duplicate_window = _deduplicate_fragments(
        texts, doc_ids, windows
    )

    emitted = concat_seeds([fragments.take(~needs_split), windows])
    is_duplicate = np.append(is_duplicate[~needs_split], is_duplicate_window)
    starts = regions["start"].to_numpy()[emitted.rows] + emitted.starts
    packed = pack_by_group(
        np.where(is_duplicate, doc_ids[emitted.rows], emitted.keys >> 32) % groups,
        tags=np.where(is_duplicate, 0, emitted.keys).astype(np.int32),
        doc_ids=doc_ids[emitted.rows],
        starts=starts,
        lengths=emitted.lengths,
        settled=is_duplicate,
        text=pa.concat_arrays([payloads.filter(~needs_split), window_payloads]),
    )
    return {**packed, "text": [b"".join(parts) for parts in packed["text"].to_pylist()]}


def _deduplicate_fragments(
    texts: list[bytes], doc_ids: np.ndarray, fragments: Seeds
) -> tuple[pa.Array, np.ndarray]:
    """Return each fragment's shuffle payload and whether it duplicates an earlier document's."""
    payloads = _pieces(
        texts, fragments.rows, fragments.starts, fragments.starts + fragments.lengths
    )
    encoded = payloads.dictionary_encode()
    fragment_doc_ids = doc_ids[fragments.rows]
    codes = encoded.indices.to_numpy()
    is_duplicate = _min_by_group(codes, fragment_doc_ids)[codes] < fragment_doc_ids
    dictionary = pa.concat_arrays([pa.array([b""]), encoded.dictionary])
    return dictionary.take(np.where(is_duplicate, 0, codes + 1)), is_duplicate


def _explode_windows(texts: list[bytes], length: int, fragments: Seeds) -> Seeds:
    """Explode fragments into individual windows, each keyed by a hash of all its bytes."""
    window_counts = fragments.lengths - length + 1
    rows = np.repeat(fragments.rows, window_counts)
    starts = concat_ranges(fragments.starts, window_counts)
    lengths = np.full(len(rows), length)
    offsets = lengths_to_offsets([len(text) for text in texts])
    keys = substring_hashes(b"".join(texts), offsets[rows] + starts, lengths)
    return Seeds(keys.view(np.int64), rows, starts, lengths)


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    min_values = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _find_duplicate_spans(length: int, schema: pa.Schema, packed: pa.Table) -> pa.Table:
    """Find the spans in a group's fragments that also occur in an earlier document."""
    tags, doc_ids, starts, lengths, is_resolved = (
        flat(packed[name])
        for name in ("tags", "doc_ids", "starts", "lengths", "settled")
    )
    unresolved = np.flatnonzero(~is_resolved)
    buffers = map(
        pa.py_buffer,
        [lengths_to_offsets(lengths[unresolved]), b"".join(packed["text"].to_pylist())],
    )
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(unresolved), [None, *buffers]
    )

    # Skip the suffix sort for exact duplicates and for fragments then left alone in their bucket.
    codes = payloads.dictionary_encode().indices.to_numpy()
    is_duplicate = (
        _min_by_group(codes, doc_ids[unresolved])[codes] < doc_ids[unresolved]
    )
    duplicates = np.append(np.flatnonzero(is_resolved), unresolved[is_duplicate])
    matches = [(duplicates, np.zeros(len(duplicates), np.int64), lengths[duplicates])]
    remaining = np.flatnonzero(~is_duplicate)
    remaining = remaining[np.argsort(tags[unresolved[remaining]])]
    is_bucket_start = run_start_mask(tags[unresolved[remaining]])
    remaining = remaining[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    bucket_starts = np.append(
        np.flatnonzero(run_start_mask(tags[unresolved[remaining]])), len(remaining)
    )
    bucket_bytes = np.diff(
        lengths_to_offsets(lengths[unresolved[remaining]])[bucket_starts]
    )
    for bucket_slice in slices_by_weight(bucket_bytes, _SORTED_AT_ONCE):
        indices = remaining[
            bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
        ]
        rows, span_starts, span_ends = _find_duplicate_windows(
            payloads.take(indices), doc_ids[unresolved[indices]], length
        )
        matches.append((unresolved[indices[rows]], span_starts, span_ends))

    rows, span_starts, span_ends = map(np.concatenate, zip(*matches))
    order = np.lexsort([starts[rows], doc_ids[rows]])
    rows = rows[order]
    span_starts = span_starts[order]
    span_ends = span_ends[order]
    spans = {
        "doc_id": doc_ids[rows],
        "start": starts[rows] + span_starts,
        "end": starts[rows] + span_ends,
    }
    return pa.table(to_record_batch(spans, schema))


def _find_duplicate_windows(
    payloads: pa.Array, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, start and end of each window run also in an earlier document."""
    texts = payloads.to_pylist()
    sizes = [len(text) for text in texts]
    offsets = lengths_to_offsets(sizes)
    fragment_indices = parent_indices(sizes)
    suffix_lengths = offsets[fragment_indices + 1] - np.arange(len(fragment_indices))
    suffixes, buckets = find_repeated_suffixes(b"".join(texts), suffix_lengths, length)
    suffix_doc_ids = doc_ids[fragment_indices[suffixes]]
    duplicates = suffixes[
        _min_by_group(buckets, suffix_doc_ids)[buckets] < suffix_doc_ids
    ]
    starts = duplicates - offsets[fragment_indices[duplicates]]
    return merge_spans(fragment_indices[duplicates], starts, starts + length)


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    cut_columns = cut_spans(batch["text"], *flatten_spans(batch["spans"]))
    return {"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], **cut_columns}
