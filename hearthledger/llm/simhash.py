"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from hearthledger.llm.batches import Columns, map_texts, select_text_bytes
from hearthledger.llm.pigeonhole import BITS, find_hamming_pairs
from hearthledger.llm.sieve import exclude_documents
from hearthledger.llm.staging import stage
from hearthledger.operators.components import connected_components
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Documents share an edge if their fingerprints (see ``simhash``) differ in at most ``distance``
    bits. ``component_id`` is the smallest id in the document's connected component.

    Texts without words have fingerprint 0 and so form one group. Rows with a null or duplicate id
    are matched like any other; a group whose ids are all null has a null ``component_id``.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle)
    fingerprints = map_texts(
        select_text_bytes(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )
    fingerprints = stage(fingerprints, "fingerprints")

    # Exact duplicates share a fingerprint, so the search treats them as a single vertex.
    vertices = stage(
        aggregate(fingerprints, ["fingerprint"], first_id="min(doc_id)"),
        "distinct-prints",
    )
    edges = stage(find_hamming_pairs(vertices, distance).distinct(), "links")
    components = connected_components(edges).withColumnRenamed("id", "fingerprint")
    vertices = vertices.join(components, "fingerprint", "left").selectExpr(
        "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
    )
    vertices = stage(vertices, "components")
    component_ids = aggregate(vertices, ["component"], component_id="min(first_id)")
    labeled = lookup_join(vertices, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, labeled, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Keep all rows with the smallest id in each near-duplicate group, and rows with a null id."""
    groups = group_near_duplicates(docs, shingle, distance)
    return exclude_documents(
        docs, stage(groups.filter("doc_id > component_id").select("doc_id"), "copies")
    )


def simhash(text: bytes, shingle: int) -> int:
    """Compute the signed 64-bit SimHash by a bitwise majority vote over the text's shingle hashes.

    Words are split on whitespace, with A-Z lowercased. A shingle is ``shingle`` consecutive words,
    or all words of a shorter text, joined by spaces and hashed with XXH64. Every occurrence counts.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _compute_fingerprints(shingle: int, batch: pa.RecordBatch) -> Columns:
    fingerprints = [simhash(text, shingle) for text in batch["text"].to_pylist()]
    return {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
