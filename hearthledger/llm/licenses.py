"""Detect license names and notices by diagonal voting.

When a text contains a template, their matching word k-grams share a constant position offset, or
diagonal. A substituted word loses a few votes, and an insertion or deletion shifts the remaining
votes to an adjacent diagonal. Votes are therefore counted per diagonal, and nearby diagonals are
merged into bands. Each candidate span between two diagonals of a band is verified by edit distance
to the template. The best span is kept, so spurious votes near a true match cannot degrade it.
"""

import math
import re
from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count_if,
    expr,
    get,
    greatest,
    lag,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    split,
    transform,
)

from hearthledger.llm.batches import Columns, map_texts, select_text_bytes
from hearthledger.llm.license_templates import TEMPLATES, Template
from hearthledger.llm.sieve import prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.llm.words import ALPHANUMERIC, split_words
from hearthledger.operators.rows import aggregate, with_expressions

# Limited because the templates are broadcast and each distinct word is encoded as one character.
MAX_TEMPLATE_WORDS = 1_000_000
MAX_VOCABULARY = 50_000

_BASE, _MODULUS = 1_000_003, (1 << 42) - 11


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position) for each row of ``docs``.

    A match has the word positions ``start`` and ``end`` (0-based, end exclusive), the ``template``
    index, the template's ``label``, and a ``score``: 1 minus the word-level edit distance divided
    by the longer of the span and template lengths. Words are sequences of letters and digits, with
    A-Z lower-cased. Up to ``max_shift`` consecutive words may be inserted or deleted. Templates
    with ``min_score`` 1 are reported at every occurrence, including overlapping ones. For other
    templates, overlapping matches are resolved by highest score, then earliest position.

    Rows are scanned independently, so ids may be null or duplicated. A text with no words has no
    matches.
    """
    vocabulary, template_codes = _build_vocabulary(templates)
    templates_df = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "template": pa.array(range(len(templates)), pa.int32()),
                "label": [template.label for template in templates],
                "min_score": [float(template.min_score) for template in templates],
                "codes": pa.array(template_codes, pa.list_(pa.int32())),
            }
        )
    )
    encoded = map_texts(
        select_text_bytes(docs),
        partial(_encode_batch, vocabulary),
        "doc_id long, n_words long, codes array<int>",
    )
    encoded = stage(
        encoded.withColumn("row", monotonically_increasing_id()), "coded-texts"
    )

    widths = sorted({min(k, len(codes)) for codes in template_codes})
    template_ngrams = _hash_ngrams(templates_df, widths).filter(
        f"width = least({k}, size(codes))"
    )
    template_ngrams = template_ngrams.selectExpr(
        "width",
        "gram",
        "template",
        "min_score",
        "size(codes) AS length",
        "position AS offset",
    )
    votes = _hash_ngrams(encoded, widths).join(
        broadcast(template_ngrams), ["width", "gram"]
    )
    max_span_length = math.ceil(
        max(len(codes) / t.min_score for codes, t in zip(template_codes, templates))
    )
    spans = stage(
        _find_candidate_spans(_merge_diagonals(votes, max_shift), max_span_length),
        "license-spans",
    )

    matches = _resolve_overlaps(
        _verify_spans(spans, encoded, templates_df, len(vocabulary)), max_span_length
    )
    matches = aggregate(
        matches,
        ["row"],
        matches="array_sort(collect_list(struct(start, end, template, label, score)))",
    )
    return encoded.join(matches, "row", "left").selectExpr(
        "doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _build_vocabulary(
    templates: Sequence[Template],
) -> tuple[list[bytes], list[list[int]]]:
    """Return the templates' distinct words and each template encoded as 1-based word codes."""
    tokenized = [
        re.findall(ALPHANUMERIC.encode(), template.text.encode().lower())
        for template in templates
    ]
    vocabulary = sorted({word for words in tokenized for word in words})
    if not tokenized or not all(tokenized):
        raise ValueError("there must be templates, and each must have words")
    if not all(0 < template.min_score <= 1 for template in templates):
        raise ValueError("a template's least score must be above 0 and at most 1")
    if (
        len(vocabulary) > MAX_VOCABULARY
        or sum(map(len, tokenized)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            "the templates are too large for one scan; scan for them in parts"
        )
    codes = {word: code for code, word in enumerate(vocabulary, 1)}
    return vocabulary, [[codes[word] for word in words] for words in tokenized]


def _encode_batch(vocabulary: list[bytes], batch: pa.RecordBatch) -> Columns:
    """Encode each text as word codes. Out-of-vocabulary words map to 0, which compresses well."""
    words = split_words(batch["text"], ALPHANUMERIC, lower=True)
    indices = pc.index_in(words.strings(), pa.array(vocabulary, pa.large_binary()))
    codes = pa.ListArray.from_arrays(
        words.offsets, indices.fill_null(-1).to_numpy() + 1
    )
    return {"doc_id": batch["doc_id"], "n_words": words.counts, "codes": codes}


def _hash_ngrams(encoded: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute the polynomial hash of the n-gram at each ``position``, for each ``width``."""

    def build_hash_expr(width: int) -> str:
        step = f"({{}} * {_BASE} + get(codes, position + {{}})) % {_MODULUS}"
        return reduce(step.format, range(1, width), "bigint(code)")

    hashes = ", ".join(f"{width}, {build_hash_expr(width)}" for width in widths)
    words = encoded.selectExpr("*", "posexplode(codes) AS (position, code)").filter(
        "code > 0"
    )
    return words.selectExpr("*", f"stack({len(widths)}, {hashes}) AS (width, gram)")


def _merge_diagonals(votes: DataFrame, max_shift: int) -> DataFrame:
    """Aggregate votes into a word range per diagonal and group nearby diagonals into a ``band``."""
    group_keys = ["row", "template", "length", "min_score"]
    diagonals = aggregate(
        votes,
        [*group_keys, "position - offset AS diagonal"],
        start="min(position)",
        end="max(position + width)",
        unanimous="count(*) > length - min(width)",
    ).filter("unanimous OR min_score < 1")

    window = Window.partitionBy("row", "template").orderBy("diagonal")
    max_gap = expr(f"least({max_shift}, length * (1 - min_score))")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > max_gap
    banded = diagonals.withColumn("is_apart", is_new_band)
    return banded.withColumn("band", count_if("is_apart").over(window))


def _find_candidate_spans(banded: DataFrame, max_span_length: int) -> DataFrame:
    """Return the spans in each band whose length allows them to reach ``min_score``.

    A span starts at a diagonal's first vote or at the template's aligned start on that diagonal.
    Its end is chosen the same way, from the same diagonal or another.
    """
    over_clause = f"""OVER (PARTITION BY row, template, band ORDER BY diagonal
        RANGE BETWEEN {max_span_length} PRECEDING AND {max_span_length} FOLLOWING)"""
    ends = with_expressions(
        banded,
        ends=f"flatten(collect_list(array(end, diagonal + length)) {over_clause})",
    )
    spans = with_expressions(
        with_expressions(ends, start="explode(array(start, diagonal))"),
        end="explode(ends)",
    )
    length_filter = (
        "least(end - start, length) / greatest(end - start, length) >= min_score"
    )
    candidates = spans.filter(f"start >= 0 AND {length_filter}")
    return candidates.select("row", "template", "start", "end").distinct()


def _resolve_overlaps(matches: DataFrame, max_span_length: int) -> DataFrame:
    over_clause = f"""OVER (PARTITION BY row, template ORDER BY start
        RANGE BETWEEN {max_span_length} PRECEDING AND {max_span_length} FOLLOWING)"""
    ranked = with_expressions(
        matches, own="IF(min_score < 1, struct(-score AS loss, start, end), NULL)"
    )
    overlaps_better_match = "exists(rivals, rival -> rival < own AND rival.start < end AND start < rival.end)"
    return with_expressions(ranked, rivals=f"collect_list(own) {over_clause}").filter(
        f"NOT {overlaps_better_match}"
    )


def _verify_spans(
    spans: DataFrame, encoded: DataFrame, templates_df: DataFrame, vocab_size: int
) -> DataFrame:
    """Return the spans that reach their template's ``min_score``, with ``label`` and ``score``."""
    alphabet = split(
        lit("".join(chr(0x100 + code) for code in range(vocab_size + 1))), ""
    )

    def codes_to_string(codes: Column) -> Column:
        return array_join(transform(codes, lambda code: get(alphabet, code)), "")

    in_bounds = spans.join(prefilter_by_key(encoded, spans, "row"), "row").filter(
        "end <= size(codes)"
    )
    span_strings = in_bounds.select(
        *spans.columns,
        codes_to_string(expr("slice(codes, start + 1, end - start)")).alias("found"),
    )
    template_strings = templates_df.withColumn(
        "wanted", codes_to_string(col("codes"))
    ).drop("codes")
    max_length = greatest(length("found"), length("wanted"))
    scored = span_strings.join(broadcast(template_strings), "template").withColumn(
        "score", (max_length - levenshtein("found", "wanted")) / max_length
    )
    return scored.filter("score >= min_score")
