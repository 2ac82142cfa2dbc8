"""Detect benchmark contamination in a corpus using a set containment join with prefix filtering.

Each benchmark item is split into windows, each represented as a set of word shingles with their
offsets. A document span of the same length matches a window if it contains enough of that set. Any
match must include at least one of the window's few rarest shingles, so only this prefix is joined
to the corpus. Candidates are pruned by length and position, then verified against the actual words.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from hearthledger.llm.arrays import merge_spans, to_list_array
from hearthledger.llm.batches import Columns, map_texts, select_text_bytes, encode_utf8
from hearthledger.llm.hashing import window_hashes
from hearthledger.llm.sieve import exclude_documents
from hearthledger.llm.staging import stage
from hearthledger.llm.words import ALPHANUMERIC, Words, lower_words, split_words
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import (
    aggregate,
    with_pushdown_barrier,
    with_expressions,
)

# The shingle bitmap is broadcast, so it is capped at 32 MB. Reaching the cap only lets more false
# positives into the join.
_BITMAP_WORDS_PER_SHINGLE = 32
_MAX_BITMAP_WORDS = 1 << 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` per row of ``docs``.

    ``benchmark`` has columns ``item_id`` and ``text``. A window is ``window`` consecutive words of
    an item, or the whole item if it is shorter. It matches a document span of the same length that
    has at least the fraction ``containment`` of its shingles at the same offsets: 1 requires an
    exact match, while lower values allow word substitutions. Words are runs of letters and digits,
    with A-Z lowercased.

    ``spans`` holds the matches as zero-based, half-open word ranges, ``n_hit`` counts the words
    they cover, and ``item_ids`` lists the distinct matching items as sorted strings.

    Rows are evaluated independently, so ids may be null or duplicated. Texts and items without
    words never match. Items sharing an id count as one, and a null id becomes the empty string.
    """
    if not (1 <= shingle <= window and 0 < containment <= 1):
        raise ValueError(
            "a shingle must fit a window, and containment be above 0 and at most 1"
        )
    item_windows = stage(_item_windows(benchmark, window), "item-windows")
    windows = with_expressions(
        item_windows.select("words").distinct(), width=f"least({shingle}, size(words))"
    )
    windows = with_expressions(windows, size="size(words) - width + 1")
    windows = with_expressions(
        windows, needed=f"greatest(1, ceil({containment}D * size - 1e-9))"
    )
    widths, num_windows = windows.selectExpr("collect_set(width)", "count(*)").first()

    # Maximum distance from any word in a match to the nearest matching shingle.
    slack = math.ceil((1 - containment) * window)
    bitmap = _build_shingle_bitmap(benchmark, shingle, num_windows)
    scanned_docs = map_texts(
        select_text_bytes(docs),
        partial(_extract_candidate_passages, bitmap, widths, slack),
        "doc_id long, n_words long, starts array<long>, passages array<binary>",
    )
    scanned_docs = stage(
        scanned_docs.withColumn("row", monotonically_increasing_id()),
        "suspect-passages",
    )

    shingles = _passage_shingles(scanned_docs, widths, window)
    matches = stage(
        _find_occurrences(shingles, _select_prefix_shingles(windows, shingles)),
        "occurrences",
    )
    spans = aggregate(
        matches,
        ["row"],
        spans="array_sort(collect_set(struct(start, start + size(words) AS end)))",
    )
    matched_items = lookup_join(
        matches.select("row", "words").distinct(), item_windows, ["words"]
    )
    matched_items = aggregate(
        matched_items, ["row"], item_ids="array_sort(collect_set(item_id))"
    )
    hit_positions_expr = (
        "array_distinct(flatten(transform(spans, s -> sequence(s.start, s.end - 1))))"
    )
    return scanned_docs.join(
        spans.join(matched_items, "row"), "row", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        f"bigint(coalesce(array_size({hit_positions_expr}), 0)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``. Rows with a null id are kept."""
    report = find_contamination(docs, benchmark, **options)
    return exclude_documents(
        docs, stage(report.filter("n_hit > 0").select("doc_id"), "contaminated")
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into sliding windows and return the distinct (``item_id``, ``words``) pairs."""
    items = benchmark.select(
        expr("coalesce(string(item_id), '') AS item_id"),
        lower_words(col("text").cast("string"), ALPHANUMERIC).alias("words"),
    ).filter("size(words) > 0")
    start_expr = (
        f"explode(sequence(1, greatest(1, size(words) - {window} + 1))) AS start"
    )
    windows = items.selectExpr("*", start_expr)
    return windows.selectExpr(
        "item_id", f"slice(words, start, {window}) AS words"
    ).distinct()


def _build_shingle_bitmap(
    benchmark: DataFrame, shingle: int, expected_count: int
) -> Broadcast:
    """Build and broadcast a bitmap with the bit for each benchmark shingle set."""
    num_slots = min(
        1 << (expected_count * _BITMAP_WORDS_PER_SHINGLE).bit_length(),
        _MAX_BITMAP_WORDS,
    )

    def compute_shingle_bits(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], ALPHANUMERIC, lower=True)
        word_hashes = words.hashes()
        shingle_hashes = [
            window_hashes(word_hashes, shingle)[words.windows(shingle)]
        ] + [
            window_hashes(word_hashes, width)[words.offsets[:-1][words.counts == width]]
            for width in range(1, shingle)
        ]
        slots, bits = _bit_addresses(np.concatenate(shingle_hashes), num_slots)
        return {"slot": slots, "bits": bits}

    shingle_bits = map_texts(
        benchmark.select(encode_utf8()), compute_shingle_bits, "slot long, bits long"
    )
    bits_by_slot = aggregate(shingle_bits, ["slot"], bits="bit_or(bits)").toArrow()
    bitmap = np.zeros(num_slots, np.int64)
    bitmap[bits_by_slot["slot"].to_numpy()] = bits_by_slot["bits"].to_numpy()
    return benchmark.sparkSession.sparkContext.broadcast(bitmap)


def _bit_addresses(hashes: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.int64)
    return (hashes >> 6) & (num_slots - 1), 1 << (hashes & 63)


def _extract_candidate_passages(
    bitmap: Broadcast, widths: Sequence[int], slack: int, batch: pa.RecordBatch
) -> Columns:
    """Extract the passages of each text around shingles that may occur in the benchmark."""
    words = split_words(batch["text"], ALPHANUMERIC, lower=True)
    row_indices, starts, ends = _find_candidate_spans(
        words, bitmap.value, widths, slack
    )
    byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
    passages = pa.array(
        [words.data[start:end] for start, end in byte_ranges], pa.binary()
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "starts": to_list_array(
            starts - words.offsets[row_indices], row_indices, len(batch)
        ),
        "passages": to_list_array(passages, row_indices, len(batch)),
    }


def _find_candidate_spans(
    words: Words, bitmap: np.ndarray, widths: Sequence[int], slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word_hashes = words.hashes()
    starts = ends = np.empty(0, np.int64)
    for width in widths:
        positions = words.windows(width)
        slots, bits = _bit_addresses(
            window_hashes(word_hashes, width)[positions], len(bitmap)
        )
        positions = positions[bitmap[slots] & bits != 0]
        starts = np.append(starts, positions)
        ends = np.append(ends, positions + width)
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    starts = np.maximum(starts - slack, words.offsets[row_indices])
    return merge_spans(
        row_indices, starts, np.minimum(ends + slack, words.offsets[row_indices + 1])
    )


def _passage_shingles(
    scanned_docs: DataFrame, widths: Sequence[int], window: int
) -> DataFrame:
    """Explode the candidate passages into one row per ``shingle``.

    ``context`` holds all the words that a window containing the shingle could cover, and ``place``
    is the shingle's offset within it.
    """
    passages = scanned_docs.selectExpr(
        "row", "inline(arrays_zip(starts, passages)) AS (start, text)"
    )
    passages = passages.withColumn(
        "text", lower_words(col("text").cast("string"), ALPHANUMERIC)
    )
    positions = (
        with_pushdown_barrier(passages, "text")
        .withColumn("width", explode(lit(list(widths)).cast("array<int>")))
        .filter("size(text) >= width")
        .selectExpr("*", "explode(sequence(0, size(text) - width)) AS position")
    )
    return with_expressions(
        positions, skipped=f"greatest(0, position + width - {window})"
    ).selectExpr(
        "row",
        "xxhash64(slice(text, position + 1, width)) AS shingle",
        f"slice(text, skipped + 1, position - skipped + {window}) AS context",
        "start + skipped AS context_start",
        "position - skipped AS place",
    )


def _select_prefix_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's k + 1 rarest shingles in the corpus, where a match may miss up to k."""
    window_shingles = windows.selectExpr(
        "*", "explode(sequence(0, size - 1)) AS offset"
    )
    window_shingles = with_expressions(
        window_shingles, shingle="xxhash64(slice(words, offset + 1, width))"
    )
    shingle_counts = aggregate(shingles, ["shingle"], uses="count(*)")
    with_counts = lookup_join(window_shingles, shingle_counts, ["shingle"], "left")
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("uses"), "offset"
    )
    ranked = with_counts.withColumn("rank", row_number().over(by_frequency))
    return ranked.filter("rank <= size - needed + 1 AND uses > 0").drop("rank", "uses")


def _find_occurrences(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return each match's ``row``, ``start`` offset and window ``words``."""
    candidates = with_expressions(
        lookup_join(shingles, prefixes, ["shingle"]), first="place - offset"
    )
    length_filter = "size(context) >= size(words)"
    position_filter = "first >= 0 AND first + size(words) <= size(context)"
    overlap_expr = """size(filter(
        sequence(1, size), i -> slice(context, first + i, width) = slice(words, i, width)
    ))"""
    matches = candidates.filter(
        f"IF({length_filter} AND {position_filter}, {overlap_expr} >= needed, false)"
    )
    return matches.selectExpr("row", "context_start + first AS start", "words")
