"""Convert lines to sets of hashed word shingles using only DataFrame functions."""

from pyspark.sql import DataFrame

from hearthledger.llm.set_screen import hash_prefix
from hearthledger.operators.rows import with_pushdown_barrier, with_expressions

_IRREGULAR_WHITESPACE = ("'  '", r"'\t'", r"'\u000B'", r"'\u000C'", r"'\r'")


def to_token_sets(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Replace each ``line`` with its distinct ``tokens``.

    Splitting on a space is three times as fast as splitting on a regex, so the regex is applied
    only to lines with irregular whitespace.
    """
    has_irregular_whitespace = " OR ".join(
        f"contains(line, {separator})" for separator in _IRREGULAR_WHITESPACE
    )
    normalized = (
        rf"IF({has_irregular_whitespace}, regexp_replace(line, r'\s+', ' '), line)"
    )
    shingles = _shingle_hashes(f"split(lower({normalized}), ' ')", shingle_size)
    return with_pushdown_barrier(
        with_expressions(lines, tokens=f"array_distinct({shingles})").drop("line"),
        "tokens",
    )


def to_prefix_signatures(
    lines: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Replace each ``line`` with the ``size`` and ``prefix`` of its token set."""
    token_sets = to_token_sets(lines, shingle_size)
    return with_expressions(
        token_sets, size="size(tokens)", prefix=hash_prefix("tokens", threshold)
    ).drop("tokens")


def _shingle_hashes(words: str, shingle_size: int) -> str:
    """Build SQL that hashes each shingle of an array. A shorter array yields a single hash.

    Spark interprets lambdas, and indexing inside one is slow. Instead, the array is zipped with a
    shifted copy of itself, and each pass doubles the number of words an element covers.
    """
    if shingle_size == 1:
        return f"transform({words}, word -> xxhash64(word))"
    ngrams, width = words, 1
    while step := min(width, shingle_size - width):
        width += step
        extended = f"zip_with(runs, slice(runs, {step + 1}, size(runs)), (a, b) -> xxhash64(a, b))"
        if width == shingle_size:
            extended = (
                f"slice({extended}, 1, greatest(size(runs) - {shingle_size - 1}, 1))"
            )
        # Bind the shorter n-grams to a lambda variable so they are evaluated only once.
        ngrams = f"transform(array({ngrams}), runs -> {extended})[0]"
    return ngrams
