"""Find passages containing a stock (high-frequency) phrase by searching its earlier occurrences.

Each pair of occurrences is compared in one tile of bounded size, and a shared run of stock phrases
is compared only at its first phrase. Most occurrences are pruned from a tile before pairs are
generated. Bitmaps filter out nearly all remaining pairs, and the rest are verified by edit distance.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.llm.arrays import to_list_array, run_start_mask, stable_argsort
from hearthledger.llm.batches import Columns, arrow_schema, map_texts
from hearthledger.llm.chaining import Match, longest_through
from hearthledger.llm.coded_texts import (
    BLANK,
    CODE_BYTES,
    OTHER_BLANK,
    Shard,
    to_word_ids,
)
from hearthledger.llm.passage_pairs import SPAN_PAIR_SCHEMA
from hearthledger.llm.passage_rule import PassageConfig
from hearthledger.llm.passage_screens import (
    TwinIndex,
    has_passage_alignment,
    find_candidate_rows,
)
from hearthledger.llm.sieve import prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import (
    aggregate,
    with_expressions,
    first_per_key,
    union_all,
)
from hearthledger.operators.sizing import spread

# ``before`` is the preceding word if the occurrence continues a run of stock phrases, else BLANK.
_OCCURRENCES_SCHEMA = "key long, doc_id long, start int, before int, open boolean"
_TEXT_OCCURRENCES_SCHEMA = f"text binary, places array<struct<{_OCCURRENCES_SCHEMA}>>"
_MATCHES_SCHEMA = f"{SPAN_PAIR_SCHEMA}, identity double, seed int"
# Each block is searched for sources independently. Blocks are shuffled in bands, two per tile.
_BLOCK_HOLDERS = 2048
_BAND_BLOCKS = 4
# The context windows of this many occurrences are roughly the size of one shard of texts.
_OCCURRENCES_PER_SHARD = 8192
_PAIR_BATCH_SIZE = 2048


def stock_passages(stock: DataFrame, rule: PassageConfig, num_shards: int) -> DataFrame:
    """Find passages covering every open stock phrase that lies in a match with an earlier document.

    ``stock`` holds the encoded documents, with stock phrases marked, and their covered ``spans``.
    A phrase is open if its first or last word is not yet covered. Tiles are processed in enough
    passes to keep each shuffle roughly the size of the texts.
    """
    listed = stage(
        map_texts(stock, partial(_occurrences_by_text, rule), _TEXT_OCCURRENCES_SCHEMA),
        "stock-places",
    )
    phrases = _candidate_phrases(listed)
    rows_per_pass = num_shards * _OCCURRENCES_PER_SHARD
    contested = phrases.filter("contested")
    shuffle_rows_expr = "sum(places * greatest(bands - 1, 1))"
    (num_occurrences,) = contested.selectExpr("sum(places)").first()
    if not num_occurrences:
        return (
            stock.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
            .drop("seed")
            .limit(0)
        )

    # Each pass extracts context for only one bucket of phrases. A hot phrase takes several passes.
    num_buckets = math.ceil(num_occurrences / rows_per_pass)
    search = partial(_search_tiles, rule, arrow_schema(_MATCHES_SCHEMA))
    bucket_sizes = aggregate(
        with_expressions(contested, share=f"pmod(key, {num_buckets})"),
        ["share"],
        sent=shuffle_rows_expr,
    )
    matches = []
    for bucket, size in bucket_sizes.collect():
        bucket_df = with_expressions(
            listed,
            places=f"filter(places, each -> pmod(each.key, {num_buckets}) = {bucket})",
        )
        tiles = _build_tiles(bucket_df, phrases, rule)
        num_passes = max(round(size / rows_per_pass), 1)
        for pass_index in range(num_passes):
            pass_df = tiles.filter(
                f"pmod(xxhash64(key, tile), {num_passes}) = {pass_index}"
            )
            pass_df = spread(pass_df, "key", "tile")
            pass_df = pass_df.sortWithinPartitions("key", "tile", "doc_id", "start")
            matches.append(
                stage(pass_df.mapInArrow(search, _MATCHES_SCHEMA), "stock-passages")
            )
    order_by = "end DESC, start, source_id, source_start, source_end, identity DESC"
    return first_per_key(union_all(matches), ["doc_id", "seed"], order_by).drop("seed")


def _find_occurrences(rule: PassageConfig, rows: pa.RecordBatch) -> Columns:
    shard = Shard.of(rows)
    positions = np.flatnonzero(shard.codes & 1)
    is_open = ~(
        shard.covered[positions] & shard.covered[positions + rule.seed_words - 1]
    )
    continues_run = (np.diff(positions, prepend=-2) == 1) & (
        np.roll(is_open, 1) | ~is_open
    )
    doc_ids, starts = shard.locate(positions)
    return {
        "key": shard.hashes(positions, rule.seed_words),
        "doc_id": doc_ids,
        "start": starts,
        "before": np.where(continues_run, shard.codes[positions - 1] >> 1, BLANK),
        "open": is_open,
    }


def _occurrences_by_text(rule: PassageConfig, rows: pa.RecordBatch) -> Columns:
    """Return each text, padded with blanks on both sides, and its stock phrase occurrences."""
    rows, padding = rows.sort_by("doc_id"), bytes(CODE_BYTES * rule.reach)
    occurrences = _find_occurrences(rule, rows)
    row_indices = np.searchsorted(rows["doc_id"].to_numpy(), occurrences["doc_id"])
    return {
        "text": [padding + text + padding for text in rows["text"].to_pylist()],
        "places": to_list_array(
            pa.record_batch(occurrences).to_struct_array(), row_indices, len(rows)
        ),
    }


def _candidate_phrases(listed: DataFrame) -> DataFrame:
    """Return phrases that start a shared run (``contested``) or span multiple blocks."""
    phrases = aggregate(
        listed.selectExpr("inline(places)"),
        ["key"],
        places="count(*)",
        blocks=f"int(ceil(count(*) / {_BLOCK_HOLDERS}))",
        first_id="min(doc_id)",
        last_id="max(IF(open, doc_id, NULL))",
        begins_run=f"min(before) = {BLANK} OR min(before) < max(before)",
    )
    phrases = with_expressions(
        phrases,
        bands=f"int(ceil(blocks / {_BAND_BLOCKS}))",
        contested="begins_run AND first_id < last_id",
    )
    return stage(phrases.filter("contested OR blocks > 1"), "stock-phrases")


def _build_tiles(
    listed: DataFrame, phrases: DataFrame, rule: PassageConfig
) -> DataFrame:
    """Emit each occurrence's context window once per other band of its phrase, and at least once.

    Windows are extracted map-side. A few small, uncontested phrases pass the prefilter but produce
    no matches. Occurrences in the same band are compared in their ``home`` tile.
    """
    occurrences = prefilter_by_key(
        listed.selectExpr("text", "inline(places)"), phrases.filter("contested"), "key"
    )
    context_bytes = CODE_BYTES * (2 * rule.reach + rule.seed_words)
    contexts = with_expressions(
        occurrences, text=f"substr(text, {CODE_BYTES} * start + 1, {context_bytes})"
    )

    large_phrases = phrases.filter("blocks > 1").select(
        "key", "blocks", "bands", "contested", "last_id"
    )
    contexts = lookup_join(
        contexts, stage(large_phrases, "large-phrases"), ["key"], "left"
    )
    contexts = contexts.filter("blocks IS NULL OR contested AND doc_id <= last_id")
    contexts = with_expressions(
        contexts.fillna(1, ["blocks", "bands"]),
        block="int(pmod(xxhash64(doc_id, start), blocks))",
    )
    band = "block % bands"
    other_band = "(block + step) % bands"
    return contexts.selectExpr(
        "*", "explode(sequence(1, greatest(bands - 1, 1))) step"
    ).selectExpr(
        "* EXCEPT (blocks, bands, contested, last_id, step)",
        f"{band} AS band",
        "step = 1 AS home",
        f"bigint(least({band}, {other_band})) * bands + greatest({band}, {other_band}) AS tile",
    )


def _search_tiles(
    rule: PassageConfig, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(_pieces(batches), itemgetter(0)):
        tile = pa.Table.from_batches([chunk for _, chunk in chunks])
        if matches := [
            dict(zip(schema.names, values)) for values in _find_tile_matches(rule, tile)
        ]:
            yield pa.RecordBatch.from_pylist(matches, schema)


def _pieces(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at tile boundaries and yield each slice keyed by its phrase and tile."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        tiles = batch["tile"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(keys, tiles)).tolist(), len(batch)]
        ):
            yield (keys[start], tiles[start]), batch[start:end]


def _find_tile_matches(rule: PassageConfig, tile: pa.Table) -> Iterator[tuple]:
    """Yield matching passages for the pairs of a phrase's occurrences assigned to this tile."""
    words = to_word_ids(b"".join(tile["text"].to_pylist())).reshape(len(tile), -1)
    candidate_rows, twins = find_candidate_rows(rule, words, tile["doc_id"].to_numpy())
    if not candidate_rows.size:
        return

    tile, words = tile.drop_columns("text").take(candidate_rows), words[candidate_rows]
    doc_ids, starts, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "start", "block")
    )
    for pairs in _candidate_batches(tile, TwinIndex.of(rule, twins)):
        for row, source, match in _extend_seeds(rule, words, blocks, pairs):
            offset, source_offset = (starts[[row, source]] - rule.reach).tolist()
            span = int(doc_ids[row]), offset + match.start, offset + match.end
            source_span = (
                int(doc_ids[source]),
                source_offset + match.source_start,
                source_offset + match.source_end,
            )
            yield *span, *source_span, match.identity, int(starts[row])


def _candidate_batches(tile: pa.Table, index: TwinIndex) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs, never splitting a row's pairs across batches.

    Each open row's index is stacked on top of its ``TwinIndex.sources`` result.
    """
    doc_ids, prev_words, is_open, bands, is_home_tile = (
        tile[name].to_numpy() for name in ("doc_id", "before", "open", "band", "home")
    )
    query_rows = np.flatnonzero(is_open)
    buffer = []
    num_pairs = 0
    for row, num_earlier in zip(
        query_rows.tolist(), np.searchsorted(doc_ids, doc_ids[query_rows]).tolist()
    ):
        is_eligible = (prev_words[:num_earlier] != prev_words[row]) | (
            prev_words[row] == BLANK
        )
        if not is_home_tile[row]:
            is_eligible &= bands[:num_earlier] != bands[row]
        if is_eligible.any() and (sources := index.sources(row, is_eligible)).size:
            buffer.append(np.vstack([np.full_like(sources[0], row), sources]))
            if (num_pairs := num_pairs + sources.shape[1]) >= _PAIR_BATCH_SIZE:
                yield np.hstack(buffer)
                buffer, num_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)


def _extend_seeds(
    rule: PassageConfig, words: np.ndarray, blocks: np.ndarray, pairs: np.ndarray
) -> Iterator[tuple[int, int, Match]]:
    """Extend seeds into passages, skipping pairs whose exact-match run is already covered.

    Sources are tried in order from one queue per row and block. All queues advance together, and
    the number of sources taken from each doubles every iteration.
    """
    rows, sources, lower_bounds, upper_bounds = pairs[
        :, stable_argsort(pairs[0] << 32 | blocks[pairs[1]])
    ]
    seed_start = rule.reach
    queue_ids = np.cumsum(run_start_mask(rows, blocks[sources])) - 1
    query_words = np.maximum(words[rows], OTHER_BLANK)
    source_words = words[sources]
    is_equal = query_words == source_words
    starts = seed_start - np.logical_and.accumulate(
        is_equal[:, :seed_start][:, ::-1], axis=1
    ).sum(axis=1)
    ends = seed_start + np.logical_and.accumulate(is_equal[:, seed_start:], axis=1).sum(
        axis=1
    )
    bounds = np.array([lower_bounds, starts, ends, upper_bounds])

    pending = np.arange(len(rows))
    covered_ends = np.zeros(queue_ids[-1] + 1, np.int64)
    batch_size = 16
    while (pending := pending[ends[pending] > covered_ends[queue_ids[pending]]]).size:
        in_batch = (
            np.arange(len(pending))
            - np.searchsorted(queue_ids[pending], queue_ids[pending])
            < batch_size
        )
        batch = pending[in_batch]
        pending = pending[~in_batch]
        batch_size = 2 * batch_size
        if len(batch) > 2:
            batch = batch[
                has_passage_alignment(
                    rule, query_words[batch], source_words[batch], bounds[:, batch]
                )
            ]
        for pair, start, end in zip(
            batch.tolist(), starts[batch].tolist(), ends[batch].tolist()
        ):
            if end > covered_ends[queue_ids[pair]]:
                exact_match = Match(start, end, start, end)
                match = longest_through(
                    exact_match,
                    query_words[pair],
                    source_words[pair],
                    rule.min_identity,
                    rule.reach,
                )
                if match.end - match.start >= rule.min_words:
                    covered_ends[queue_ids[pair]] = match.end
                    yield int(rows[pair]), int(sources[pair]), match
