"""Encode documents as one integer per word, masking words that cannot be in a duplicate passage.

Each code holds 31 bits of the word's hash, plus a low bit that flags whether the seed starting at
that word also occurs in another document. Words far from any cluster of shared seeds are set to 0.
This preserves positions, compresses well, and splits a text into regions that no passage crosses.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthledger.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    stable_argsort,
)
from hearthledger.llm.batches import Columns, arrow_schema, to_record_batch, map_texts
from hearthledger.llm.cuts import flatten_spans
from hearthledger.llm.hashing import window_hashes
from hearthledger.llm.passage_rule import PassageConfig
from hearthledger.llm.shared_seeds import group_by_shard
from hearthledger.llm.words import NON_BLANK, split_words

CODE_BYTES = 4
# Reserved word ids. Each side of an alignment uses a different one, so masked words never match.
BLANK, OTHER_BLANK = 0, 1

_ENCODED_SCHEMA = "doc_id long, text binary"
_TAGS_SCHEMA = "group int, sender int, tags binary"
# When a shard sorts its hashes, their low bits are replaced with the document's row index.
_ROW_BITS, _BITMAP_BITS = np.uint64(20), 21


def encode_texts(texts: DataFrame, config: PassageConfig, num_shards: int) -> DataFrame:
    """Return ``doc_id`` and encoded ``text`` for documents that have a candidate region.

    Duplicate ids keep the longest text. There is one seed per word, so only a 32-bit tag per seed
    is cheap enough to shuffle. Each shard emits a tag once, or twice if several of its documents
    contain it, and receives the repeated tags back.
    """
    shards = group_by_shard(
        map_texts(texts, _encode_batch, _ENCODED_SCHEMA), num_shards
    )
    schema = arrow_schema(_ENCODED_SCHEMA)
    seed_tags = shards.applyInArrow(
        lambda table: _emit_seed_tags(config.seed_words, num_shards, table),
        _TAGS_SCHEMA,
    )
    repeated_tags = (
        seed_tags.groupBy("group")
        .applyInArrow(_find_repeated_tags, _TAGS_SCHEMA)
        .groupBy("group")
    )
    return shards.cogroup(repeated_tags).applyInArrow(
        lambda table, tags: pa.table(
            to_record_batch(_mask_unshared_words(config, table, tags), schema)
        ),
        _ENCODED_SCHEMA,
    )


def to_word_ids(text: bytes) -> np.ndarray:
    """Return the word ids of an encoded text."""
    return np.frombuffer(text, np.uint32) >> 1


@dataclass(frozen=True)
class Shard:
    """Encoded documents, sorted by id and concatenated so that word positions are shard-wide."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    covered: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "Shard":
        """Build a shard from ``doc_id``, ``text`` and an optional column of covered ``spans``."""
        table = pa.table(table).sort_by("doc_id")
        offsets, codes = _concat_texts(table["text"])
        covered = np.zeros(len(codes), bool)
        if "spans" in table.column_names:
            row_indices, starts, ends = flatten_spans(table["spans"].combine_chunks())
            covered = spans_to_mask(
                len(codes), offsets[row_indices] + starts, offsets[row_indices] + ends
            )
        return cls(table["doc_id"].to_numpy(), offsets, codes, covered)

    def shared_windows(self, width: int, seed_words: int) -> np.ndarray:
        """Return starts of ``width``-word windows with only shared seeds, unless fully covered."""
        seed_starts = np.flatnonzero(self.codes & 1 == 1)
        last_seed_offset = width - seed_words
        starts = seed_starts[: max(len(seed_starts) - last_seed_offset, 0)]
        starts = starts[seed_starts[last_seed_offset:] - starts == last_seed_offset]
        return starts[~(self.covered[starts] & self.covered[starts + width - 1])]

    def hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the ``width``-word window at each position in ``starts``."""
        word_positions = np.flatnonzero(
            spans_to_mask(len(self.codes), starts, starts + width)
        )
        hashes = window_hashes(self.codes[word_positions] >> 1, width)
        return hashes[np.searchsorted(word_positions, starts)].view(np.int64)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to a document id and a word offset within that document."""
        row_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return self.doc_ids[row_indices], positions - self.offsets[row_indices]

    def regions(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's region index ``n``, spanning ``edges[n]`` to ``edges[n + 1]``."""
        return np.searchsorted(self.edges, positions, "right") - 1

    @cached_property
    def edges(self) -> np.ndarray:
        """Positions of all region and document boundaries."""
        return np.union1d(
            np.flatnonzero(run_start_mask(self.codes == BLANK)), self.offsets
        )

    def marking(
        self, seed_starts: np.ndarray, width: int, keep_mask: np.ndarray
    ) -> Columns:
        """Mask words outside ``keep_mask``, flag only intact seeds, and drop all-blank texts."""
        codes = self.codes & ~np.uint32(1)
        codes[seed_starts] |= np.all(
            [keep_mask[seed_starts + offset] for offset in range(width)], axis=0
        )
        codes *= keep_mask
        texts = np.split(codes, self.offsets[1:-1])
        row_indices = [row for row, text in enumerate(texts) if text.any()]
        return {
            "doc_id": self.doc_ids[row_indices],
            "text": [texts[row].tobytes() for row in row_indices],
        }


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    _, starts, ends = merge_spans(np.zeros_like(starts), starts, ends)
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _encode_batch(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], NON_BLANK, lower=True)
    word_ids = np.maximum(words.hashes() >> np.uint64(33), OTHER_BLANK + 1).astype(
        np.uint32
    )
    texts = np.split(word_ids << 1, words.offsets[1:-1])
    return {"doc_id": batch["doc_id"], "text": [text.tobytes() for text in texts]}


def _concat_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.asarray(pc.binary_length(texts)) // CODE_BYTES
    return lengths_to_offsets(lengths), np.frombuffer(
        b"".join(texts.to_pylist()), np.uint32
    )


def _hash_seeds(width: int, table: pa.Table) -> tuple[Shard, np.ndarray, np.ndarray]:
    """Return a shard of the longest text per id, its window hashes, and a mask of seed starts."""
    if pc.count_distinct(table["doc_id"]).as_py() < len(table):
        table = table.append_column("size", pc.binary_length(table["text"]))
        table = table.sort_by(
            [(name, "descending") for name in ("doc_id", "size", "text")]
        )
        table = table.filter(run_start_mask(table["doc_id"].to_numpy()))
    shard = Shard.of(table)
    starts = shard.offsets[:-1]
    ends = shard.offsets[1:] - width + 1
    hashes = window_hashes(shard.codes, width)
    return (
        shard,
        hashes,
        spans_to_mask(len(hashes), starts[starts < ends], ends[starts < ends]),
    )


def _hashes_to_tags(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _ROW_BITS).astype(np.uint32)


def _emit_seed_tags(width: int, num_shards: int, table: pa.Table) -> pa.Table:
    shard, hashes, is_seed = _hash_seeds(width, table)
    row_indices = parent_indices(np.diff(shard.offsets))[: len(hashes)].view(np.uint64)
    keys = np.sort((hashes >> _ROW_BITS << _ROW_BITS | row_indices)[is_seed])
    keys = keys[run_start_mask(keys)]
    keys = np.append(keys[:2], keys[2:][(keys[2:] ^ keys[:-2]) >> _ROW_BITS > 0])
    target_groups = (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    return _pack_tags(table, target_groups, _hashes_to_tags(keys))


def _find_repeated_tags(offers: pa.Table) -> pa.Table:
    offsets, tags = _concat_texts(offers["tags"])
    order = stable_argsort(tags.astype(np.int64))
    is_run_start = run_start_mask(tags[order])
    repeated_indices = np.sort(order[~(is_run_start & np.roll(is_run_start, -1))])
    senders = np.repeat(offers["sender"].to_numpy(), np.diff(offsets))
    return _pack_tags(offers, senders[repeated_indices], tags[repeated_indices])


def _pack_tags(
    source: pa.Table, target_groups: np.ndarray, tags: np.ndarray
) -> pa.Table:
    """Pack each run of tags with the same target group into one row."""
    run_starts = np.flatnonzero(run_start_mask(target_groups))
    payloads = pa.array(
        [chunk.tobytes() for chunk in np.split(tags, run_starts)[1:]], pa.binary()
    )
    sender = pa.repeat(source["group"][0], len(run_starts))
    return pa.table(
        {
            "group": target_groups[run_starts].astype(np.int32),
            "sender": sender,
            "tags": payloads,
        }
    )


def _mask_unshared_words(
    config: PassageConfig, table: pa.Table, repeated_tags: pa.Table
) -> Columns:
    """Keep only the windows of ``config.span`` words with enough shared seeds for a passage.

    Repeated tags are looked up in a bitmap, so a few shared seeds are false positives.
    """
    shard, hashes, is_seed = _hash_seeds(config.seed_words, table)
    shared_tags = _concat_texts(repeated_tags["tags"])[1]
    local_tags = _hashes_to_tags(hashes)
    bitmap = np.zeros(1 << _BITMAP_BITS, np.uint32)
    np.bitwise_or.at(
        bitmap, shared_tags >> 32 - _BITMAP_BITS, np.uint32(1) << (shared_tags & 31)
    )
    seed_starts = np.flatnonzero(
        is_seed
        & (bitmap[local_tags >> 32 - _BITMAP_BITS] >> (local_tags & 31) & 1 == 1)
    )

    ends = seed_starts[config.min_seeds - 1 :] + config.seed_words
    starts = seed_starts[: len(ends)]
    row_indices = np.searchsorted(shard.offsets, ends) - 1
    is_cluster = (ends - starts <= config.span) & (starts >= shard.offsets[row_indices])
    keep_starts = np.maximum(ends - config.span, shard.offsets[row_indices])[is_cluster]
    keep_ends = np.minimum(starts + config.span, shard.offsets[row_indices + 1])[
        is_cluster
    ]
    return shard.marking(
        seed_starts,
        config.seed_words,
        spans_to_mask(len(shard.codes), keep_starts, keep_ends),
    )
