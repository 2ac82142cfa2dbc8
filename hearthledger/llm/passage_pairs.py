"""Pair regions of encoded documents with the earlier documents they may duplicate.

A candidate pair holds a span in each document and the ``anchors`` that matched, as a flattened list
of (start, source start, length) triples. Pairs do not include any text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    stable_argsort,
)
from hearthledger.llm.batches import Columns, map_texts
from hearthledger.llm.coded_texts import Shard, spans_to_mask
from hearthledger.llm.hashing import mix_bits
from hearthledger.llm.passage_rule import PassageConfig
from hearthledger.llm.seed_holders import Places, map_with_earlier_postings
from hearthledger.llm.staging import stage
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, first_per_key

SPAN_PAIR_SCHEMA = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int"
)
_ANCHORED_PAIR_SCHEMA = f"{SPAN_PAIR_SCHEMA}, anchors array<int>"


def find_exact_pairs(
    coded: DataFrame, rule: PassageConfig, num_groups: int
) -> DataFrame:
    """Pair each window of ``min_words`` words with its first occurrence, so n copies yield n - 1 pairs."""

    def emit_pairs(rows: pa.Table, postings: Places) -> Columns:
        shard = Shard.of(rows)
        positions, sources = _match_postings(rule, rule.min_words, shard, postings)
        return _build_pairs(
            rule, rule.min_words, shard, *_group_by_pair(shard, positions, sources)
        )

    def filter_docs_with_shared_window(rows: pa.RecordBatch) -> Columns:
        shard = Shard.of(rows)
        doc_ids, _ = shard.locate(shard.shared_windows(rule.min_words, rule.seed_words))
        rows = rows.filter(np.isin(rows["doc_id"], doc_ids[run_start_mask(doc_ids)]))
        return {"doc_id": rows["doc_id"], "text": rows["text"]}

    # Prefilter: in a large corpus most documents share some seeds by chance, but few share a full window.
    texts = map_texts(coded, filter_docs_with_shared_window, "doc_id long, text binary")
    postings_fn = partial(_build_postings, rule, rule.min_words)
    return stage(
        map_with_earlier_postings(
            texts, num_groups, 1, postings_fn, emit_pairs, _ANCHORED_PAIR_SCHEMA
        ),
        "verbatim-pairs",
    )


def find_seeded_pairs(
    coded: DataFrame, rule: PassageConfig, num_groups: int
) -> tuple[DataFrame, DataFrame]:
    """Pair uncovered seeds with all earlier occurrences if rare, or only with the first if frequent.

    Also returns the encoded documents reduced to the marked frequent seeds and the words within
    ``rule.reach`` of them. ``find_bridged_pairs`` and ``stock_passages`` handle the other
    occurrences of those seeds.
    """

    def emit_pairs(rows: pa.Table, postings: Places) -> Columns:
        shard = Shard.of(rows)
        positions, sources = _match_postings(rule, rule.seed_words, shard, postings)
        frequent_positions = positions[sources.common]
        regions = shard.regions(frequent_positions)
        context_starts = np.maximum(
            frequent_positions - rule.reach, shard.edges[regions]
        )
        context_ends = np.minimum(
            frequent_positions + rule.seed_words + rule.reach, shard.edges[regions + 1]
        )
        context_mask = spans_to_mask(len(shard.codes), context_starts, context_ends)
        positions, sources, pair_ids = _group_by_pair(shard, positions, sources)
        mask = np.isin(
            pair_ids, _filter_candidate_pairs(rule, positions, sources, pair_ids)
        )
        pairs = _build_pairs(
            rule,
            rule.seed_words,
            shard,
            positions[mask],
            sources.take(mask),
            pair_ids[mask],
        )
        tables = pa.table(pairs), pa.table(
            shard.marking(frequent_positions, rule.seed_words, context_mask)
        )
        combined = pa.concat_tables(tables, promote_options="default")
        return {name: combined[name].combine_chunks() for name in combined.column_names}

    postings_fn = partial(_build_postings, rule, rule.seed_words)
    schema = f"{_ANCHORED_PAIR_SCHEMA}, text binary"
    combined = map_with_earlier_postings(
        coded, num_groups, rule.few_holders, postings_fn, emit_pairs, schema
    )
    combined = stage(combined, "seeded-pairs")
    return (
        combined.filter("text IS NULL").drop("text"),
        combined.select("doc_id", "text").dropna(),
    )


def find_bridged_pairs(frequent_seed_docs: DataFrame, rule: PassageConfig) -> DataFrame:
    """Pair each bridge with the first document that contains it.

    A bridge is two uncovered frequent seeds a passage length apart. Although each seed is frequent,
    the combination is rare unless the text between them is also shared.
    """
    bridges = map_texts(
        frequent_seed_docs,
        partial(_bridge_keys, rule),
        "key long, doc_id long, start int",
    )
    bridges = stage(
        aggregate(bridges, ["key", "doc_id"], start="min(start)"), "bridges"
    )
    first_occurrences = first_per_key(bridges, ["key"], "doc_id")
    first_occurrences = first_occurrences.selectExpr(
        "key", "doc_id AS source_id", "start AS source_start"
    )
    pairs = aggregate(
        lookup_join(bridges, first_occurrences, ["key"]).filter("source_id < doc_id"),
        ["doc_id", "source_id"],
        start=f"greatest(min(start) - {rule.reach}, 0)",
        end=f"max(start) + {rule.span + rule.reach}",
        source_start=f"greatest(min(source_start) - {rule.reach}, 0)",
        source_end=f"max(source_start) + {rule.span + rule.reach}",
        anchors=f"array(min(start), min(source_start), {rule.seed_words})",
    )
    return stage(pairs, "bridged-pairs")


def _build_postings(rule: PassageConfig, width: int, rows: pa.Table) -> Places:
    """Return a posting for the first occurrence of each uncovered shared window in each region."""
    shard = Shard.of(rows)
    positions = shard.shared_windows(width, rule.seed_words)
    postings = Places(
        shard.hashes(positions, width),
        *shard.locate(positions),
        np.zeros(len(positions), bool),
    )
    order = stable_argsort(postings.keys)
    return postings.take(
        order[run_start_mask(postings.keys[order], shard.regions(positions)[order])]
    )


def _match_postings(
    rule: PassageConfig, width: int, shard: Shard, postings: Places
) -> tuple[np.ndarray, Places]:
    """Join uncovered shared windows to ``postings`` by hash; return sorted positions and their matches."""
    positions = shard.shared_windows(width, rule.seed_words)
    keys, (lows, highs) = shard.hashes(positions, width), np.empty(
        (2, len(positions)), np.int64
    )
    order = stable_argsort(keys)
    lows[order] = np.searchsorted(postings.keys, keys[order], "left")
    highs[order] = np.searchsorted(postings.keys, keys[order], "right")
    return np.repeat(positions, highs - lows), postings.take(
        concat_ranges(lows, highs - lows)
    )


def _group_by_pair(
    shard: Shard, positions: np.ndarray, sources: Places
) -> tuple[np.ndarray, Places, np.ndarray]:
    """Keep matches to earlier documents, group them by region and source, and assign pair ids."""
    regions = shard.regions(positions)
    order = np.flatnonzero(sources.doc_ids < shard.locate(positions)[0])
    order = order[stable_argsort(sources.doc_ids[order])]
    return (
        positions[order],
        sources.take(order),
        np.cumsum(run_start_mask(sources.doc_ids[order], regions[order])),
    )


def _filter_candidate_pairs(
    rule: PassageConfig, positions: np.ndarray, sources: Places, pair_ids: np.ndarray
) -> np.ndarray:
    """Return the ids of pairs with at least ``min_seeds`` seeds within ``reach`` words.

    The seeds must all be rare or span more than half of ``min_words``, so that short boilerplate
    lines do not produce pairs.
    """

    def find_clustered_pairs(keys: np.ndarray, min_extent: float) -> np.ndarray:
        last_idx = np.searchsorted(keys, keys + rule.reach) - 1
        has_min_seeds = last_idx - np.arange(len(keys)) + 1 >= rule.min_seeds
        return (
            keys[has_min_seeds & (keys[last_idx] + rule.seed_words - keys > min_extent)]
            >> 32
        )

    keys = pair_ids << 32 | positions
    rare_pair_ids = find_clustered_pairs(keys[~sources.common], 0)
    return np.append(rare_pair_ids, find_clustered_pairs(keys, rule.min_words / 2))


def _build_pairs(
    rule: PassageConfig,
    width: int,
    shard: Shard,
    positions: np.ndarray,
    sources: Places,
    pair_ids: np.ndarray,
) -> Columns:
    """Merge each pair's matches into runs and pad the source span so the whole region can align."""
    indices = np.arange(len(positions))
    run_starts = np.flatnonzero(
        run_start_mask(pair_ids, positions - indices, sources.starts - indices)
    )
    lengths = np.diff(run_starts, append=len(positions)) + width - 1
    positions = positions[run_starts]
    sources = sources.take(run_starts)
    is_first = run_start_mask(pair_ids[run_starts])
    (doc_ids, starts), first_idx = shard.locate(positions), np.flatnonzero(is_first)

    regions = shard.regions(positions[first_idx])
    before = positions[first_idx] - shard.edges[regions]
    after = shard.edges[regions + 1] - positions[first_idx]
    trailing = shard.edges[regions + 1] - np.maximum.reduceat(
        positions + lengths, first_idx
    )
    left_pad, right_pad = np.ceil(
        np.array([before, trailing]) / rule.min_identity
    ).astype(np.int64)
    anchors = np.column_stack([starts, sources.starts, lengths]).ravel()
    return {
        "doc_id": doc_ids[first_idx],
        "start": starts[first_idx] - before,
        "end": starts[first_idx] + after,
        "source_id": sources.doc_ids[first_idx],
        "source_start": np.maximum(
            np.minimum.reduceat(sources.starts, first_idx) - left_pad, 0
        ),
        "source_end": np.maximum.reduceat(sources.starts + lengths, first_idx)
        + right_pad,
        "anchors": to_list_array(
            anchors, np.repeat(np.cumsum(is_first) - 1, 3), len(first_idx)
        ),
    }


def _find_bridges(
    rule: PassageConfig, shard: Shard, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs into the sorted ``positions`` that bound a passage dense in frequent seeds."""
    lows = np.searchsorted(positions, positions + rule.min_words - rule.seed_words)
    counts = (
        np.searchsorted(positions, positions + rule.span - rule.seed_words, "right")
        - lows
    )
    first_idx = np.repeat(np.arange(len(positions)), counts)
    last_idx = concat_ranges(lows, counts)
    gaps = lengths_to_offsets(np.maximum(np.diff(positions) - rule.seed_words, 0))
    lengths = positions[last_idx] + rule.seed_words - positions[first_idx]
    regions = shard.regions(positions)
    is_dense = lengths - (gaps[last_idx] - gaps[first_idx]) >= rule.min_stock * lengths
    is_bridge = is_dense & (regions[first_idx] == regions[last_idx])
    return first_idx[is_bridge], last_idx[is_bridge]


def _bridge_keys(rule: PassageConfig, rows: pa.RecordBatch) -> Columns:
    shard = Shard.of(rows)
    positions = shard.shared_windows(rule.seed_words, rule.seed_words)
    first_idx, last_idx = _find_bridges(rule, shard, positions)
    hashes = shard.hashes(positions, rule.seed_words).view(np.uint64)
    doc_ids, starts = shard.locate(positions[first_idx])
    keys = mix_bits(hashes[first_idx]) + hashes[last_idx]
    return {"key": keys.view(np.int64), "doc_id": doc_ids, "start": starts}
