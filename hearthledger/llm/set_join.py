"""Exact Jaccard self-join that finds the sets that are near-duplicates of an earlier set.

Uses the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With tokens in a global order, rarest first, two similar sets share a
prefix token, and their sizes and that token's positions bound their remaining overlap.

Only DataFrame functions are used. Sets are identified and ordered by ``doc_id`` and ``line_no``.
"""

from pyspark.sql import DataFrame

from hearthledger.llm.sieve import prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import (
    aggregate,
    with_pushdown_barrier,
    with_expressions,
)

KEY_COLUMNS = ["doc_id", "line_no"]
# Single-integer key that keeps the lines of a document close together in the prefilter.
PREFILTER_KEY = "xxhash64(doc_id) ^ line_no"
# Hash of the whole set, which also distinguishes sets with a duplicate key.
_CONTENT_HASH = "xxhash64(doc_id, line_no, tokens)"

# Tokens in at most this many sets are treated as equally rare, and their sets are paired directly.
_SMALL_GROUP_SIZE = 4
# Prevents floating-point error from rounding a whole-number product up to the next integer.
EPSILON = 1e-9


def min_overlap(size: str, threshold: float) -> str:
    """Return SQL for the minimum number of tokens a set of ``size`` shares with a similar set."""
    return f"int(ceil({threshold}D * {size} - {EPSILON}))"


def prefix_length(size: str, threshold: float) -> str:
    """Return SQL for the prefix length: one more than the tokens a similar set may be missing."""
    return f"({size} - {min_overlap(size, threshold)} + 1)"


def find_near_duplicates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the keys of sets whose Jaccard similarity to an earlier set is at least ``threshold``.

    ``sets`` should be a materialised table with distinct integers in ``tokens``.

    A thousand variants of one line are all candidates for each other, but each needs only one
    match. For common tokens, the first pass therefore checks only the most likely candidate. The
    few sets left unmatched are then checked against all their candidates, so no match is lost.
    """
    common_counts, singleton_counts = _count_tokens(sets)
    # Singleton tokens come first, and a prefix of only singletons cannot overlap any other prefix.
    sets = with_expressions(sets, content=_CONTENT_HASH).join(
        singleton_counts.hint("shuffle_hash"), "content", "left"
    )
    sets = sets.filter(
        f"zeroifnull(n_own) < {prefix_length('size(tokens)', threshold)}"
    )
    sets = stage(sets.drop("content", "n_own"), "sharing-sets")

    postings = stage(
        _prefix_postings(sets, common_counts, threshold), "prefix-postings"
    )
    rare = postings.filter("is_rare")
    common = postings.filter("NOT is_rare")
    rare_pairs = rare.join(_alias_as_other(rare), "token").filter(
        _candidate_condition(threshold)
    )

    # The filters depend only on a posting's size and position, so apply them per equivalence class.
    classes = aggregate(
        _alias_as_other(common),
        ["token", "other_size", "other_place"],
        other="min(other)",
    )
    classes = stage(classes, "posting-classes")

    def find_candidate_classes(probes: DataFrame) -> DataFrame:
        return lookup_join(probes, classes, ["token"]).filter(
            _candidate_condition(threshold)
        )

    best_postings = aggregate(
        classes, ["token"], front="min(struct(other_place, other, other_size))"
    )
    likely_pairs = lookup_join(
        common, best_postings.selectExpr("token", "front.*"), ["token"]
    )
    likely_pairs = likely_pairs.filter(_candidate_condition(threshold))
    first_pass_pairs = rare_pairs.select(*KEY_COLUMNS, "other").union(
        likely_pairs.select(*KEY_COLUMNS, "other")
    )
    matched = stage(
        _verify_candidates(first_pass_pairs, sets, threshold), "settled-sets"
    )

    remaining_classes = find_candidate_classes(
        common.join(matched, KEY_COLUMNS, "left_anti")
    ).drop("other")
    remaining_pairs = lookup_join(
        remaining_classes,
        _alias_as_other(common),
        ["token", "other_size", "other_place"],
    )
    return matched.union(
        _verify_candidates(
            remaining_pairs.filter(_candidate_condition(threshold)), sets, threshold
        )
    )


def _count_tokens(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each common token's frequency (``uses``) and each set's singleton count (``n_own``)."""
    set_tokens = with_pushdown_barrier(
        with_expressions(sets, content=_CONTENT_HASH), "content"
    )
    set_tokens = set_tokens.selectExpr("content", "explode(tokens) AS token")
    counts = aggregate(set_tokens, ["token"], uses="count(*)", content="min(content)")
    # Compute both counts in one aggregation so that the tokens are shuffled only once.
    group_keys = [
        "IF(uses = 1, content, NULL) AS content",
        "IF(uses = 1, NULL, token) AS token",
    ]
    totals = aggregate(
        counts.filter(f"uses = 1 OR uses > {_SMALL_GROUP_SIZE}"),
        group_keys,
        total="sum(uses)",
    )
    totals = stage(totals, "token-counts")
    return (
        totals.filter("token IS NOT NULL").selectExpr("token", "total AS uses"),
        totals.filter("token IS NULL").selectExpr("content", "total AS n_own"),
    )


def _prefix_postings(
    sets: DataFrame, common_counts: DataFrame, threshold: float
) -> DataFrame:
    """Return a row per prefix ``token``, with its 0-based position (``place``) and set ``size``."""
    set_tokens = sets.selectExpr(*KEY_COLUMNS, "explode(tokens) AS token")
    common_tokens = aggregate(
        lookup_join(
            prefilter_by_key(set_tokens, common_counts, "token"),
            common_counts,
            ["token"],
        ),
        KEY_COLUMNS,
        common="sort_array(collect_list(struct(uses, token))).token",
    )
    # Sets with the same key share one list, so intersect it with each set's own tokens.
    rare_expr = "sort_array(array_except(tokens, common))"
    common_expr = "array_intersect(common, tokens)"
    ordered = sets.join(common_tokens, KEY_COLUMNS, "left").selectExpr(
        *KEY_COLUMNS,
        "size(tokens) AS size",
        f"size(tokens) - coalesce(array_size({common_expr}), 0) AS n_rare",
        f"IF(common IS NULL, sort_array(tokens), {rare_expr} || {common_expr}) AS tokens",
    )
    prefix_expr = f"posexplode(slice(tokens, 1, {prefix_length('size', threshold)})) AS (place, token)"
    return ordered.selectExpr("*", prefix_expr).selectExpr(
        "token", *KEY_COLUMNS, "size", "place", "place < n_rare AS is_rare"
    )


def _alias_as_other(postings: DataFrame) -> DataFrame:
    return postings.selectExpr(
        "token",
        "struct(doc_id, line_no) AS other",
        "size AS other_size",
        "place AS other_place",
    )


def _overlap_condition(overlap: str, threshold: float) -> str:
    return f"{overlap} * {1 + threshold}D >= {threshold}D * (size + other_size) - {EPSILON}"


def _candidate_condition(threshold: float) -> str:
    """Return SQL checking that ``other`` is earlier and passes the length and positional filters."""
    length_filter = f"least(size, other_size) >= {threshold}D * greatest(size, other_size) - {EPSILON}"
    positional_filter = _overlap_condition(
        "least(size - place, other_size - other_place)", threshold
    )
    return (
        f"other < struct(doc_id, line_no) AND {length_filter} AND {positional_filter}"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the keys of candidates whose similarity to ``other`` is at least ``threshold``."""
    candidates = stage(
        candidates.select(*KEY_COLUMNS, "other").distinct(), "candidate-pairs"
    )
    other_sets = prefilter_by_key(
        sets, candidates.select("other.*"), PREFILTER_KEY
    ).selectExpr(
        "struct(doc_id, line_no) AS other",
        "tokens AS other_tokens",
        "size(tokens) AS other_size",
    )
    probe_sets = prefilter_by_key(sets, candidates, PREFILTER_KEY).selectExpr(
        "*", "size(tokens) AS size"
    )
    pairs = lookup_join(
        lookup_join(candidates, other_sets, ["other"]), probe_sets, KEY_COLUMNS
    )
    matches = pairs.filter(
        _overlap_condition("size(array_intersect(tokens, other_tokens))", threshold)
    )
    return matches.select(*KEY_COLUMNS).distinct()
