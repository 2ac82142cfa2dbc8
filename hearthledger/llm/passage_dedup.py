"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Candidate pairs are generated in stages, from the strongest evidence to the weakest: exact windows
of the minimum length, then word k-mers (seeds), then two frequent seeds a passage length apart.
Each pair's matches are chained, and the chains are aligned. Each stage processes only words not yet
covered by a passage, so a passage with a million copies costs one alignment per copy. Finally, each
frequent seed that is still uncovered is checked against all earlier documents that contain it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.llm.arrays import merge_spans
from hearthledger.llm.batches import (
    Columns,
    arrow_schema,
    map_texts,
    split_batches,
    select_text_bytes,
)
from hearthledger.llm.chaining import (
    Match,
    align_chain,
    build_collinear_chains,
    longest_through,
    find_shared_runs,
)
from hearthledger.llm.coded_texts import (
    CODE_BYTES,
    OTHER_BLANK,
    encode_texts,
    to_word_ids,
)
from hearthledger.llm.cuts import CUT_SCHEMA, cut_spans, flatten_spans
from hearthledger.llm.passage_pairs import (
    SPAN_PAIR_SCHEMA,
    find_bridged_pairs,
    find_seeded_pairs,
    find_exact_pairs,
)
from hearthledger.llm.passage_rule import PassageConfig
from hearthledger.llm.shared_seeds import estimate_num_groups
from hearthledger.llm.sieve import left_hash_join, prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.llm.stock_passages import stock_passages
from hearthledger.llm.words import NON_BLANK, split_words
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, with_expressions, union_all
from hearthledger.operators.sizing import spread

_PASSAGE_SCHEMA = "start int, end int, source_id long, source_start int, source_end int, identity double"
_BATCH_ROWS = 10_000


def find_passages(docs: DataFrame, rule: PassageConfig = PassageConfig()) -> DataFrame:
    """Return one row per passage that duplicates text in a document with a smaller id.

    The output columns are ``doc_id``, the word offsets ``start`` and ``end`` (zero-based, end
    exclusive), ``source_id``, ``source_start``, ``source_end`` and ``identity``. Passages from
    different sources may overlap. All exact duplicates are covered. Near duplicates are searched for
    in all earlier text that is not itself covered, and covered words are not matched to more sources.

    Duplicates within a document and rows with a null id are ignored. Rows with the same id are
    treated as one document, and the longest of their texts is used for alignment.
    """
    texts = select_text_bytes(docs).filter("doc_id IS NOT NULL")
    num_groups = estimate_num_groups(texts)
    coded = stage(encode_texts(texts, rule, num_groups), "coded-texts")

    passages = _aligned(rule, find_exact_pairs(coded, rule, num_groups), coded)
    pairs, frequent_seed_docs = find_seeded_pairs(
        _with_spans(coded, passages), rule, num_groups
    )
    passages = passages.unionByName(_aligned(rule, pairs, coded))
    # Resolve large duplicate clusters against first occurrences, so only the rest need a full search.
    uncovered = _with_spans(frequent_seed_docs, passages)
    pairs = find_bridged_pairs(uncovered, rule)
    if not pairs.isEmpty():
        passages = passages.unionByName(_aligned(rule, pairs, coded))
        uncovered = _with_spans(frequent_seed_docs, passages)
    return passages.unionByName(stock_passages(uncovered, rule, num_groups)).distinct()


def remove_repeated_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the passages found by ``find_passages`` from each text.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed`` (in words),
    ``passages``, the removed byte ``spans`` and the remaining text as ``kept``. Rows with a null id
    or no words keep their full text; rows with the same id have the same word positions removed.
    """
    fields = ", ".join(field.split()[0] for field in _PASSAGE_SCHEMA.split(", "))
    passages = aggregate(
        find_passages(docs, rule),
        ["doc_id"],
        passages=f"array_sort(collect_set(struct({fields})))",
    )
    joined = left_hash_join(
        select_text_bytes(docs), stage(passages, "passages"), "doc_id"
    )
    deduplicated = map_texts(
        joined.selectExpr("doc_id", "text", "coalesce(passages, array()) AS passages"),
        _cut_passages,
        f"doc_id long, n_words long, n_removed long, passages array<struct<{_PASSAGE_SCHEMA}>>, "
        + CUT_SCHEMA,
    )
    return deduplicated.withColumn("kept", deduplicated["kept"].cast("string"))


def _with_spans(coded: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the word ranges already covered by ``passages``."""
    spans = aggregate(passages, ["doc_id"], spans="collect_set(struct(start, end))")
    return left_hash_join(coded, stage(spans, "covered-spans"), "doc_id")


def _aligned(rule: PassageConfig, pairs: DataFrame, coded: DataFrame) -> DataFrame:
    """Align ``pairs`` into passages. Each task reads a document's words, then streams its pairs."""
    is_exact_match = "anchors = array(start, source_start, end - start)"
    is_exact_match += f" AND end - start >= {rule.min_words}"
    exact_matches = with_expressions(pairs.filter(is_exact_match), identity="1D").drop(
        "anchors"
    )
    pairs = pairs.filter(f"NOT ({is_exact_match})")

    sources = prefilter_by_key(
        coded.selectExpr("doc_id AS source_id", "text"), pairs, "source_id"
    )
    substr_args = (
        f"{CODE_BYTES} * source_start + 1, {CODE_BYTES} * (source_end - source_start)"
    )
    pairs_with_text = with_expressions(
        lookup_join(pairs, sources, ["source_id"]), text=f"substr(text, {substr_args})"
    )
    rows = spread(
        union_all([pairs_with_text, prefilter_by_key(coded, pairs, "doc_id")]), "doc_id"
    )
    output_schema = f"{SPAN_PAIR_SCHEMA}, identity double"
    aligned = rows.sortWithinPartitions("doc_id", "source_id", "start").mapInArrow(
        partial(_align_batches, rule, arrow_schema(output_schema)), output_schema
    )
    return stage(aligned, "aligned").unionByName(exact_matches)


def _align_batches(
    rule: PassageConfig, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    passages = (
        dict(zip(schema.names, (doc_id, *passage)))
        for doc_id, group in groupby(rows, itemgetter("doc_id"))
        for passage in _find_document_passages(rule, next(group)["text"], group)
    )
    while chunk := list(islice(passages, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _find_document_passages(
    rule: PassageConfig, text: bytes, pairs: Iterable[dict]
) -> Iterator[tuple]:
    """Yield one document's passages, skipping pairs whose anchors are covered by earlier sources."""
    words = np.maximum(to_word_ids(text), OTHER_BLANK)
    covered = np.zeros(len(words), bool)
    for pair in pairs:
        region = slice(pair["start"], pair["end"])
        source_offset = pair["source_start"]
        triples = np.reshape(pair["anchors"], (-1, 3)) - [
            region.start,
            source_offset,
            0,
        ]
        anchors = [
            Match(pos, pos + n, source_pos, source_pos + n)
            for pos, source_pos, n in triples.tolist()
        ]
        for match in _iter_alignments(
            rule, anchors, words[region], to_word_ids(pair["text"]), covered[region]
        ):
            start = region.start + match.start
            end = region.start + match.end
            if end - start >= rule.min_words and not covered[start:end].all():
                covered[start:end] = True
                source_span = (
                    pair["source_id"],
                    source_offset + match.source_start,
                    source_offset + match.source_end,
                )
                yield start, end, *source_span, match.identity


def _iter_alignments(
    rule: PassageConfig,
    anchors: list[Match],
    words: np.ndarray,
    source_words: np.ndarray,
    covered: np.ndarray,
) -> Iterator[Match]:
    """Yield local alignments, best chain first. The caller marks accepted ones in ``covered``."""

    def has_uncovered_words(match: Match) -> bool:
        return not covered[match.start : match.end].all()

    if not any(map(has_uncovered_words, anchors)):
        return
    runs = find_shared_runs(words, source_words, rule.seed_words, anchors)
    chains = [
        chain
        for chain in build_collinear_chains(runs, rule.gap_cost)
        if sum(match.end - match.start for match in chain) >= rule.min_anchored
    ]
    for chain in chains:
        if any(map(has_uncovered_words, chain)):
            yield from align_chain(
                chain, words.data, source_words.data, rule.min_identity
            )
    # Repetitive text has a window at every word, so check each only up to the start of the next.
    windows = [
        anchor for anchor in anchors if anchor.end - anchor.start >= rule.min_words
    ]
    for window, next_start in zip(
        windows, [*(next_window.start for next_window in windows[1:]), len(words)]
    ):
        if has_uncovered_words(window._replace(end=min(window.end, next_start))):
            yield window
    for run in filter(has_uncovered_words, (run for chain in chains for run in chain)):
        yield longest_through(run, words, source_words, rule.min_identity, rule.reach)


def _cut_passages(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], NON_BLANK)
    rows, starts, ends = flatten_spans(batch["passages"])
    ends = np.minimum(ends, words.counts[rows])
    non_empty = starts < ends
    rows, starts, ends = merge_spans(
        rows[non_empty], starts[non_empty], ends[non_empty]
    )
    word_offsets = words.offsets[rows]
    text_starts = words.text_starts[rows]
    byte_spans = (
        words.starts[word_offsets + starts] - text_starts,
        words.ends[word_offsets + ends - 1] - text_starts,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(rows, ends - starts, len(batch)).astype(np.int64),
        "passages": batch["passages"],
        **cut_spans(batch["text"], rows, *byte_spans),
    }
