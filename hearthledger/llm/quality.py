"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail the rules is rejected entirely, since its other documents are
likely low-quality content that the rules missed. Raw failure rates would reject a small host for
two bad pages, so each rate is shrunk towards the mean across hosts, using a beta prior fitted to
the hosts themselves (empirical Bayes).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    size,
    when,
)

from hearthledger.llm.arrays import merge_spans
from hearthledger.llm.batches import Columns, map_texts, encode_utf8
from hearthledger.llm.sieve import exclude_documents
from hearthledger.llm.staging import stage
from hearthledger.llm.words import LINE, NON_BLANK, Words, split_words
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, with_expressions


class Rule(NamedTuple):
    """A SQL predicate over ``SIGNALS`` that is true when a document fails the rule.

    A rule that does not reject the document itself still counts towards its host's failure rate.
    """

    name: str
    fails_if: str
    rejects_document: bool = True


SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

TOO_SHORT = Rule("too_short", "n_words < 10")
REPETITIVE = Rule("repetitive", "100 * n_repeat_words > 20 * n_words")
SYMBOL_HEAVY = Rule("symbol_heavy", "100 * n_symbols > 30 * n_words")
REPEATED_LINES = Rule(
    "repeated_lines", "100 * n_dup_lines > 30 * n_lines", rejects_document=False
)
RULES = (TOO_SHORT, REPETITIVE, SYMBOL_HEAVY, REPEATED_LINES)

ANY_RULE = "any"

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WIDTH = 5

# Bounds on the prior's strength in pseudo-counts: at least that of a uniform prior, and finite.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2, 1000


def evaluate_quality(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Sequence[Rule] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return the signals, ``failed_rules``, host status and ``kept`` flag for each row of ``docs``.

    Words are runs of non-whitespace. The signals are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (those that duplicate an earlier one) and ``n_repeat_words`` (words covered by a
    repeated 5-gram). ``host_rate`` is the smoothed fraction of the host's documents that fail any
    rule, and ``host_rejected`` is true if it exceeds ``max_host_rate``. A document is kept unless a
    rule rejects it or its host is rejected.

    Every row is evaluated, so ids may be null or duplicated. All signals are 0 for a text without
    words. A document without a host has a null ``host_rate`` and is evaluated on the rules alone.
    """
    host_col = (
        (col(host) if isinstance(host, str) else host).cast("string").alias("host")
    )
    signals = map_texts(
        docs.select(col("doc_id").cast("long"), host_col, encode_utf8()),
        _compute_signals,
        "doc_id long, host string, " + ", ".join(f"{name} long" for name in SIGNALS),
    )
    failed_rules = array(*(when(expr(rule.fails_if), rule.name) for rule in rules))
    evaluated = stage(signals, "signals").withColumn(
        "failed_rules", array_compact(failed_rules)
    )

    host_rates = host_failure_rates(evaluated, [rule.name for rule in rules])
    host_rates = host_rates.filter(col("rule") == ANY_RULE).selectExpr(
        "host", "rate AS host_rate"
    )
    evaluated = lookup_join(evaluated, host_rates, ["host"], "left")
    host_rejected = coalesce(col("host_rate") > max_host_rate, lit(False))
    rejecting_rules = lit([rule.name for rule in rules if rule.rejects_document]).cast(
        "array<string>"
    )
    return evaluated.select(
        "doc_id",
        *SIGNALS,
        "failed_rules",
        "host",
        "host_rate",
        host_rejected.alias("host_rejected"),
        (~host_rejected & ~arrays_overlap("failed_rules", rejecting_rules)).alias(
            "kept"
        ),
    )


def filter_quality(docs: DataFrame, **settings: object) -> DataFrame:
    """Drop documents whose id ``evaluate_quality`` rejects in any row. Null ids are kept."""
    rejected_ids = (
        evaluate_quality(docs, **settings).filter("NOT kept").select("doc_id")
    )
    return exclude_documents(docs, stage(rejected_ids, "rejected"))


def host_failure_rates(evaluated: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Compute ``documents``, ``failures`` and ``rate`` per ``host`` and ``rule``.

    ``evaluated`` must have ``host`` and ``failed_rules`` columns. The result includes ``ANY_RULE``,
    and the rate is the mean of the beta posterior.
    """
    failures = {
        name: count_if(array_contains("failed_rules", name)) for name in rule_names
    }
    failures[ANY_RULE] = count_if(size("failed_rules") > 0)
    by_rule = map_from_arrays(lit(list(failures)), array(*failures.values()))
    hosts = evaluated.filter("host IS NOT NULL").groupBy("host")
    hosts = stage(
        hosts.agg(count("*").alias("documents"), by_rule.alias("by_rule")), "hosts"
    )
    counts = hosts.selectExpr(
        "host", "documents", "explode(by_rule) AS (rule, failures)"
    )
    return counts.join(broadcast(_fit_priors(counts)), "rule").selectExpr(
        *counts.columns, "(failures + strength * mean) / (documents + strength) AS rate"
    )


def _fit_priors(counts: DataFrame) -> DataFrame:
    """Fit each rule's prior ``mean`` and ``strength`` (alpha + beta) by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. The variance of
    their raw rates is ``mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))``, where
    ``noise`` is the mean of ``1 / documents``.
    """
    moments = aggregate(
        counts,
        ["rule"],
        mean="avg(failures / documents)",
        variance="var_samp(failures / documents)",
        noise="avg(1 / documents)",
    )
    moments = with_expressions(
        moments, excess="try_divide(variance, mean * (1 - mean)) - noise"
    )
    strength = (
        f"IF(excess > 0 AND noise < 1, (1 - noise) / excess - 1, {_STRONGEST_PRIOR})"
    )
    strength = f"least(greatest({strength}, {_WEAKEST_PRIOR}), {_STRONGEST_PRIOR})"
    return moments.selectExpr("rule", "mean", f"{strength} AS strength")


def _compute_signals(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], NON_BLANK)
    lines = split_words(batch["text"], LINE)
    texts = batch["text"].to_pylist()
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    doc_indices = lines.owners()[has_word]
    distinct_lines = np.unique(
        doc_indices << 32 | _factorize(lines.strings())[has_word]
    )
    n_lines = np.bincount(doc_indices, minlength=len(batch))
    return {
        "doc_id": batch["doc_id"],
        "host": batch["host"],
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(batch)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
    }


def _count_repeat_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each document.

    Each n-gram gets an exact code built from those of two shorter ones, avoiding hash collisions.
    """
    codes, width = _factorize(words.strings()), 1
    while step := min(width, _REPEAT_WIDTH - width):
        codes = _factorize(pa.array(codes[:-step] << 32 | codes[step:]))
        width += step
    starts = words.windows(width)
    doc_indices = words.owners()[starts]
    codes = _factorize(pa.array(doc_indices << 32 | codes[starts]))
    repeated = np.bincount(codes)[codes] > 1
    doc_indices, starts, ends = merge_spans(
        doc_indices[repeated], starts[repeated], starts[repeated] + width
    )
    return np.bincount(doc_indices, ends - starts, minlength=len(words.counts)).astype(
        np.int64
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
