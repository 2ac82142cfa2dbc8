"""Look up earlier occurrences of the seeds in each shard of documents.

Each shard emits only the first few postings per seed, which bounds the input of the task handling
that seed however common it is. That is enough to return to every shard all earlier postings of a
rare seed, and the first posting of a common one.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthledger.llm.arrays import concat_ranges, run_start_mask, stable_argsort
from hearthledger.llm.batches import (
    Columns,
    arrow_schema,
    to_record_batch,
    pack_by_group,
    flat,
    list_lengths,
)
from hearthledger.llm.shared_seeds import group_by_shard

_POSTINGS_SCHEMA = """group int, sender int, keys array<long>, doc_ids array<long>, starts array<int>,
    common array<boolean>"""


class Places(NamedTuple):
    """Postings as parallel arrays: seed hash, document id, offset and a known-common flag."""

    keys: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    common: np.ndarray

    def take(self, selector: np.ndarray) -> "Places":
        """Return the postings selected by an index array or boolean mask."""
        return Places(*(column[selector] for column in self))


def map_with_earlier_postings(
    texts: DataFrame,
    num_shards: int,
    max_postings: int,
    extract_postings: Callable[[pa.Table], Places],
    process_shard: Callable[[pa.Table, Places], Columns],
    output_ddl: str,
) -> DataFrame:
    """Apply ``process_shard`` to each shard of ``texts`` and the earlier postings of its seeds.

    ``extract_postings`` must return a shard's postings sorted by key and document. A seed is common
    if it has more than ``max_postings`` postings across all shards. ``process_shard`` receives the
    postings sorted by key.
    """
    shards = group_by_shard(texts, num_shards)
    postings_schema = arrow_schema(_POSTINGS_SCHEMA)
    output_schema = arrow_schema(output_ddl)

    def build_requests(shard: pa.Table) -> pa.Table:
        postings = extract_postings(shard)
        postings = postings.take(
            np.arange(len(postings.keys)) - _first_indices(postings.keys)
            <= max_postings
        )
        return _pack_postings(
            postings_schema, shard, postings.keys % num_shards, postings
        )

    def process_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
        postings = _unpack_postings(responses)
        return pa.table(
            to_record_batch(
                process_shard(shard, postings.take(stable_argsort(postings.keys))),
                output_schema,
            )
        )

    requests = shards.applyInArrow(build_requests, _POSTINGS_SCHEMA).groupBy("group")
    responses = requests.applyInArrow(
        lambda group: _lookup_postings(max_postings, postings_schema, group),
        _POSTINGS_SCHEMA,
    )
    return shards.cogroup(responses.groupBy("group")).applyInArrow(
        process_responses, output_ddl
    )


def _lookup_postings(
    max_postings: int, schema: pa.Schema, requests: pa.Table
) -> pa.Table:
    postings = _unpack_postings(requests)
    order = stable_argsort(postings.doc_ids)
    order = order[stable_argsort(postings.keys[order])]
    postings = postings.take(order)
    senders = np.repeat(requests["sender"].to_numpy(), list_lengths(requests["keys"]))[
        order
    ]
    first_indices = _first_indices(postings.keys)
    is_common = np.bincount(first_indices)[first_indices] > max_postings

    # Only a sender's last posting per seed is needed: its predecessors include those of the others.
    seed_sender_keys = first_indices << 32 | senders
    last_indices = stable_argsort(seed_sender_keys)[::-1]
    last_indices = last_indices[run_start_mask(seed_sender_keys[last_indices])]
    counts = np.where(
        is_common[last_indices], 1, last_indices - first_indices[last_indices]
    )
    earlier_postings = postings._replace(common=is_common).take(
        concat_ranges(first_indices[last_indices], counts)
    )
    return _pack_postings(
        schema, requests, np.repeat(senders[last_indices], counts), earlier_postings
    )


def _first_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element of the sorted ``keys``."""
    return np.maximum.accumulate(np.arange(len(keys)) * run_start_mask(keys))


def _pack_postings(
    schema: pa.Schema, source: pa.Table, target_groups: np.ndarray, postings: Places
) -> pa.Table:
    # Sort by document so that the ids compress well in the shuffle.
    order = stable_argsort(postings.doc_ids)
    packed = pack_by_group(target_groups[order], **postings.take(order)._asdict())
    sender = np.full(len(packed["group"]), source["group"][0].as_py())
    return pa.table(to_record_batch({**packed, "sender": sender}, schema))


def _unpack_postings(packed: pa.Table) -> Places:
    return Places(*(flat(packed[name]) for name in Places._fields))
