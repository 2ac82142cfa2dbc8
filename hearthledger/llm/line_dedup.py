"""Remove lines that are exact or near duplicates of an earlier line.

Each line is tokenized into word shingles and removed if its Jaccard similarity to any earlier line
in the corpus reaches the threshold. Two cheap steps run before the set-similarity join. First,
exact duplicates are removed, keeping the first occurrence. Then ``set_screen`` prunes most of the
remaining lines, which overlap too little with any other line to match it.

Only DataFrame functions are used, so the executors do not need Python.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from hearthledger.llm import line_sets, set_screen
from hearthledger.llm.set_join import KEY_COLUMNS, PREFILTER_KEY, find_near_duplicates
from hearthledger.llm.sieve import left_hash_join, anti_join, prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import (
    aggregate,
    with_pushdown_barrier,
    with_expressions,
)

_WHITESPACE = r"' \t\u000B\u000C\r'"
_DIGEST_COLUMNS = ["digest", "second_digest"]


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from each document, keeping all columns.

    Blank lines are kept, a null text stays null, and rows with a null id are returned unchanged.
    A text becomes empty if all its lines are removed.
    """
    duplicates = find_repeated_lines(docs, threshold, shingle_size)
    duplicates = aggregate(duplicates, ["doc_id"], gone="collect_set(line_no)")
    packed = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))
    joined = left_hash_join(packed, stage(duplicates, "repeated-lines"), "doc_id")
    joined = joined.withColumn(
        "lines", expr(r"IF(gone IS NULL, NULL, split(doc.text, '\n'))")
    )
    retained_indices = "array_except(sequence(0, array_size(lines) - 1), gone)"
    text = expr(
        rf"coalesce(array_join(transform({retained_indices}, i -> lines[i]), '\n'), doc.text)"
    )
    cleaned = col("doc").withField("text", text).alias("doc")
    return with_pushdown_barrier(joined, "lines").select(cleaned).select("doc.*")


def find_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Return ``doc_id`` and 0-based ``line_no`` of each exact or near duplicate of an earlier line.

    Lines are split on line feeds and ordered by id and line number. An earlier line counts even if
    it is itself a duplicate or is in the same document. Words are lower-cased and split on
    whitespace. A token is the hash of ``shingle_size`` consecutive words, or of all the words in a
    shorter line.

    Blank lines and rows with a null id are ignored. Rows with the same id form one document: their
    lines with the same number never match each other, and are kept or removed together.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").dropna()

    # Compare 128 bits of hash, since 64 would collide in a corpus of billions of lines.
    lines = with_expressions(
        _split_lines(texts), digest="xxhash64(line)", second_digest="xxhash64(1, line)"
    )
    signatures = stage(
        line_sets.to_prefix_signatures(lines, shingle_size, threshold), "line-outlines"
    )
    exact_duplicates = stage(_find_exact_duplicates(signatures), "verbatim-lines")
    distinct_lines = anti_join(
        signatures.drop(*_DIGEST_COLUMNS), exact_duplicates, KEY_COLUMNS, PREFILTER_KEY
    )
    postings = set_screen.build_postings(distinct_lines, signatures)
    candidates = stage(set_screen.find_candidates(postings, threshold), "suspect-lines")

    lines = prefilter_by_key(
        _split_lines(prefilter_by_key(texts, candidates, "doc_id")),
        candidates,
        PREFILTER_KEY,
    )
    token_sets = line_sets.to_token_sets(
        lines.join(candidates.hint("shuffle_hash"), KEY_COLUMNS), shingle_size
    )
    return exact_duplicates.union(
        find_near_duplicates(stage(token_sets, "line-tokens"), threshold)
    )


def _split_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per non-blank ``line``, with surrounding whitespace trimmed."""
    lines = texts.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    return with_pushdown_barrier(
        with_expressions(lines, line=f"btrim(line, {_WHITESPACE})"), "line"
    ).filter("line <> ''")


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return the keys of lines whose digests match those of an earlier line."""
    duplicate_digests = aggregate(signatures, ["digest"], uses="count(*)").filter(
        "uses > 1"
    )
    lines = prefilter_by_key(
        signatures,
        stage(duplicate_digests.select("digest"), "repeated-digests"),
        "digest",
    )
    first_occurrences = aggregate(
        lines, _DIGEST_COLUMNS, first="min(struct(doc_id, line_no))"
    )
    return (
        lookup_join(lines, first_occurrences, _DIGEST_COLUMNS)
        .filter("first < struct(doc_id, line_no)")
        .select(*KEY_COLUMNS)
    )
