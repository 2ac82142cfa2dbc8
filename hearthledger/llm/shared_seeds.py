"""Find the seeds that each document shares with other documents.

A seed is a short, content-defined substring of a text. Nearly all seeds are unique, and shuffling
each with its document and position would move several times the corpus size. Instead, documents
are hash-partitioned into shards. Each shard emits only a 32-bit tag per distinct seed and receives
the tags that another shard also emitted. A shard emits each seed once, regardless of its frequency.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthledger.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batch,
    pack_by_group,
    flat,
    list_lengths,
)

_SHARD_BYTES = 4 << 20
_VOLUME_UNIT = 256
_TAGS_SCHEMA = "group int, sender int, tags array<int>, bulks array<int>"


class Seeds(NamedTuple):
    """Seeds as parallel arrays: 64-bit hash, row index of the text, start offset and length."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, selector: np.ndarray) -> "Seeds":
        """Return the seeds selected by an index array or boolean mask."""
        return Seeds(*(column[selector] for column in self))


def concat_seeds(parts: list[Seeds]) -> Seeds:
    """Concatenate the seeds in ``parts``, which may be empty."""
    empty = Seeds(*np.empty((4, 0), np.int64))
    return Seeds(*map(np.concatenate, zip(empty, *parts)))


def estimate_num_groups(texts: DataFrame, group_bytes: int = _SHARD_BYTES) -> int:
    """Estimate how many groups of ``group_bytes`` hold the binary ``text``, at least one per core."""
    (total_bytes,) = texts.selectExpr(
        "coalesce(sum(octet_length(text) + 16), 0)"
    ).first()
    return max(
        math.ceil(total_bytes / group_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def group_by_shard(texts: DataFrame, num_shards: int) -> GroupedData:
    """Group rows into shards by ``doc_id`` hash, with one shuffle however often they are read."""
    shard_id = pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
    return texts.withColumn("group", shard_id).repartition("group").groupBy("group")


def with_shared_seeds(
    texts: DataFrame,
    find_seeds: Callable[[pa.RecordBatch], Seeds],
    emit: Callable[[pa.RecordBatch, Seeds, np.ndarray], Columns],
    output_ddl: str,
) -> DataFrame:
    """Apply ``emit`` to each shard of ``texts`` and its shared seeds, extracted by ``find_seeds``.

    The third argument to ``emit`` is each seed's volume: an upper bound on the total length of its
    occurrences in the corpus, or 0 if it occurs only in this shard. A few unshared seeds may be
    included as false positives, but no shared seed is missed.
    """
    num_shards = estimate_num_groups(texts)
    shards = group_by_shard(texts, num_shards)
    tags_schema = arrow_schema(_TAGS_SCHEMA)
    output_schema = arrow_schema(output_ddl)

    seed_tags = shards.applyInArrow(
        lambda shard: _emit_seed_tags(find_seeds, num_shards, tags_schema, shard),
        _TAGS_SCHEMA,
    )
    shared_tags = seed_tags.groupBy("group").applyInArrow(
        lambda tags: _find_shared_tags(tags_schema, tags), _TAGS_SCHEMA
    )
    return shards.cogroup(shared_tags.groupBy("group")).applyInArrow(
        lambda shard, tags: _process_shared_seeds(
            find_seeds, emit, num_shards, output_schema, shard, tags
        ),
        output_ddl,
    )


def _hash_addresses(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each key's owning group into the upper 32 bits and its tag into the lower 32 bits."""
    return (keys >> 32) % num_shards << 32 | keys & 0xFFFFFFFF


def _pack_tags(
    schema: pa.Schema,
    sender_table: pa.Table,
    groups: np.ndarray,
    tags: np.ndarray,
    volumes: np.ndarray,
) -> pa.Table:
    volumes = np.minimum(volumes, np.iinfo(np.int32).max).astype(np.int32)
    packed = pack_by_group(groups, tags=tags.astype(np.int32), bulks=volumes)
    sender = np.full(len(packed["group"]), sender_table["group"][0].as_py())
    return pa.table(to_record_batch({**packed, "sender": sender}, schema))


def _to_record_batch(shard: pa.Table) -> pa.RecordBatch:
    return shard.combine_chunks().to_batches()[0]


def _emit_seed_tags(
    find_seeds: Callable, num_shards: int, schema: pa.Schema, shard: pa.Table
) -> pa.Table:
    seeds = find_seeds(_to_record_batch(shard))
    encoded = pa.array(_hash_addresses(seeds.keys, num_shards)).dictionary_encode()
    addresses = encoded.dictionary.to_numpy()
    volumes = np.bincount(encoded.indices, seeds.lengths) // _VOLUME_UNIT
    return _pack_tags(schema, shard, addresses >> 32, addresses, volumes)


def _find_shared_tags(schema: pa.Schema, seed_tags: pa.Table) -> pa.Table:
    tags = flat(seed_tags["tags"])
    senders = np.repeat(seed_tags["sender"].to_numpy(), list_lengths(seed_tags["tags"]))
    codes = pa.array(tags).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    volumes = np.bincount(codes, flat(seed_tags["bulks"]) + 1)[codes]
    return _pack_tags(
        schema, seed_tags, senders[is_shared], tags[is_shared], volumes[is_shared]
    )


def _process_shared_seeds(
    find_seeds: Callable,
    emit: Callable,
    num_shards: int,
    schema: pa.Schema,
    shard: pa.Table,
    shared_tags: pa.Table,
) -> pa.Table:
    batch = _to_record_batch(shard)
    seeds = find_seeds(batch)
    senders = np.repeat(
        shared_tags["sender"].to_numpy(), list_lengths(shared_tags["tags"])
    )
    shared_addresses = senders.astype(np.int64) << 32 | flat(shared_tags["tags"]).view(
        np.uint32
    )
    encoded = pa.array(_hash_addresses(seeds.keys, num_shards)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    match_indices = (
        pc.index_in(encoded.dictionary, pa.array(shared_addresses))
        .fill_null(-1)
        .to_numpy()
    )
    volumes = np.append(flat(shared_tags["bulks"]), 0)[match_indices][codes]

    representative_rows = np.zeros(len(match_indices), np.int64)
    representative_rows[codes] = seeds.rows
    is_shared_in_shard = (
        np.bincount(codes, seeds.rows != representative_rows[codes])[codes] > 0
    )
    is_shared = is_shared_in_shard | (volumes > 0)
    return pa.table(
        to_record_batch(
            emit(batch, seeds.take(is_shared), volumes[is_shared] * _VOLUME_UNIT),
            schema,
        )
    )
