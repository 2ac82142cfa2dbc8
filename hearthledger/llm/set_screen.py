"""Prune the many sets that cannot be similar to any other, with no false negatives.

Ordering tokens by frequency requires counting and shuffling all of them. The prefix filter holds
for any global order, though, and in hash order each set's prefix can be computed locally. Only
prefixes are shuffled here, and a set is pruned if its prefix overlaps too little with all others.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from hearthledger.llm.set_join import KEY_COLUMNS, EPSILON, min_overlap, prefix_length
from hearthledger.llm.staging import stage
from hearthledger.operators.rows import aggregate, with_expressions

# Prefixes are extended so that similar sets share this many prefix tokens instead of just one. A
# boilerplate phrase alone then rarely makes a set a candidate.
_SHARED_IN_PREFIX = 3

# Minimum sampled count of a hot token, and the maximum number of hot tokens to broadcast. Any token
# beyond that limit accounts for only a small fraction of one task's rows.
_HOT_FROM, _MOST_HOT_TOKENS = 16, 1 << 18


def hash_prefix(tokens: str, threshold: float) -> str:
    """Return SQL for the extended prefix of an array of distinct hashes."""
    length = f"{prefix_length(f'size({tokens})', threshold)} + {_SHARED_IN_PREFIX - 1}"
    return f"slice(sort_array({tokens}), 1, {length})"


def find_hot_tokens(sets: DataFrame) -> DataFrame:
    """Find each ``token`` that occurs in very many prefixes, by sampling one token per set."""
    sample_expr = (
        f"prefix[int(pmod(xxhash64({', '.join(KEY_COLUMNS)}), size(prefix)))] AS token"
    )
    frequent_tokens = aggregate(sets, [sample_expr], votes="count(*)").filter(
        f"votes >= {_HOT_FROM}"
    )
    hot_tokens = frequent_tokens.orderBy(desc("votes"), "token").limit(_MOST_HOT_TOKENS)
    return stage(hot_tokens.select("token"), "hot-tokens")


def build_postings(sets: DataFrame, all_sets: DataFrame) -> DataFrame:
    """Build a posting per set and prefix token, with the token's ``uses`` and min/max set size.

    ``sets`` is a subset of the materialised ``all_sets``, with each set's ``size`` and its
    ``hash_prefix`` as ``prefix``. Hot tokens are salted and flagged ``is_hot``. They always count
    as shared, so the choice of hot tokens reduces skew and never loses a match.
    """
    hot_tokens = find_hot_tokens(all_sets)
    postings = sets.selectExpr(*KEY_COLUMNS, "size", "explode(prefix) AS token")
    postings = postings.join(
        broadcast(with_expressions(hot_tokens, is_hot="true")), "token", "left"
    )
    postings = with_expressions(
        postings, token=f"IF(is_hot, xxhash64(token, {', '.join(KEY_COLUMNS)}), token)"
    )
    token_window = "OVER (PARTITION BY token)"
    return with_expressions(
        postings,
        uses=f"count(*) {token_window}",
        smallest=f"min(size) {token_window}",
        largest=f"max(size) {token_window}",
    )


def find_candidates(postings: DataFrame, threshold: float) -> DataFrame:
    """Return the keys of candidate sets from the output of ``build_postings``.

    The result includes every set that is similar to another, and may include false positives.
    """
    length_filter = f"smallest >= {min_overlap('largest', threshold)}"
    shared = postings.filter(f"is_hot OR uses > 2 OR uses = 2 AND {length_filter}")
    scores = aggregate(
        shared, KEY_COLUMNS, evidence=f"sum(1 / {_min_prefix_overlap(threshold)})"
    )
    return scores.filter(f"evidence >= {1 - EPSILON}D").select(*KEY_COLUMNS)


def _min_prefix_overlap(threshold: float) -> str:
    """Return SQL for a set's minimum prefix overlap with a similar set containing the token.

    Prefixes are long enough for the largest allowed size difference. Sets closer in size must
    overlap more, which raises their prefix overlap too. This surplus is lowest for either the
    smallest or the largest set containing the token.
    """
    overlap_ratio = threshold / (1 + threshold)
    surpluses = ", ".join(
        f"{overlap_ratio}D * (size + {other_size}) - {threshold}D * greatest(size, {other_size})"
        for other_size in ("smallest", "largest")
    )
    surplus = f"IF(is_hot, 0, greatest(floor(least({surpluses}) - {EPSILON}), 0))"
    return f"least({_SHARED_IN_PREFIX} + {surplus}, {min_overlap('size', threshold)})"
