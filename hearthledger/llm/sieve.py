"""Bitmap-prefiltered joins that avoid shuffling wide rows when only a few of them match.

The right side's join keys, given as an integer SQL expression, are hashed into a bitmap of at most
``_SLOTS`` words, and only the bitmap is broadcast. A row whose bit is unset has no match. The rest
go through a regular join, so a saturated bitmap costs time but never changes the result. Both
inputs are read twice and should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, expr, lit, struct

_SLOTS = 1 << 21


def prefilter_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``left`` whose ``key`` occurs in ``right``, possibly with false positives."""
    return (
        _flag_possible_matches(left, right, key).filter("_possible").drop("_possible")
    )


def left_hash_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join ``left`` to ``right`` on ``key``, using a hash join to avoid sorting the texts."""
    flagged = _flag_possible_matches(left, right, key)
    joined = flagged.filter("_possible").join(right.hint("shuffle_hash"), key, "left")
    unmatched = flagged.filter("NOT _possible")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("_possible")


def anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Anti join ``left`` to ``right``. ``key`` must depend only on the join columns."""
    flagged = _flag_possible_matches(left, right, key)
    false_positives = flagged.filter("_possible").join(right, list(on), "left_anti")
    return false_positives.unionByName(flagged.filter("NOT _possible")).drop(
        "_possible"
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    packed = docs.select("doc_id", struct("*").alias("doc"))
    return anti_join(packed, excluded, ["doc_id"], "doc_id").select("doc.*")


def _flag_possible_matches(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    bitmap = right.groupBy(_slot_index(key).alias("_slot")).agg(
        bit_or(_bit_mask(key)).alias("_bits")
    )
    probed = left.join(broadcast(bitmap), _slot_index(key) == col("_slot"), "left")
    might_match = coalesce(col("_bits").bitwiseAND(_bit_mask(key)) != 0, lit(False))
    return probed.withColumn("_possible", might_match).drop("_slot", "_bits")


def _slot_index(key: str) -> Column:
    return expr(f"xxhash64(shiftright(bigint({key}), 6)) & {_SLOTS - 1}")


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(bigint({key}) & 63))")
