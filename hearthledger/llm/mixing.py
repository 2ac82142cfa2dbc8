"""Mix sources according to target weights, with exact word counts.

Each source gets a word budget and contributes all of its documents for as many full epochs as fit
in that budget. For the remainder, documents are ordered by a seeded hash, and a prefix sum of their
sizes locates the document and word at which the budget is exhausted. This cutoff is one row per
source, so the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    create_map,
    expr,
    get,
    least,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from hearthledger.llm.prefix_sums import prefix_sums
from hearthledger.llm.staging import stage
from hearthledger.llm.words import NON_BLANK
from hearthledger.operators.joins import lookup_join
from hearthledger.operators.rows import aggregate, with_expressions

_WORD_END = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words each source contributes.

    ``weights`` is either a mapping from source to weight (unlisted sources contribute nothing) or a
    sequence that is cycled over the sources in code point order, nulls last. The total budget is
    ``volume`` times the corpus word count, split by weight. Each source is capped at ``max_epochs``
    times its own word count, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def allocate(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of words sampled from each row of ``docs``, summed over all epochs.

    The output columns are ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (per source),
    ``taken`` and ``source``. Within a source, ``taken`` sums to the target, rounded to a whole word.

    A null source is treated as a regular source, and null ids are allowed. Texts with no words
    contribute nothing. Duplicate rows are all counted and sampled together; if the cutoff falls on
    them, the remaining words are split evenly between them, rounded down.
    """
    sizes = _compute_sizes(docs, config)
    remainder_expr = (
        "IF(draw < cut_draw, size, IF(draw = cut_draw, least(size, cut_words), 0))"
    )
    return lookup_join(sizes, _compute_cutoffs(sizes, config), ["origin"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"epochs * size + {remainder_expr} AS taken",
        "origin.source",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the corpus described by ``allocate``, with one row per sampled document and ``epoch``.

    ``epoch`` is zero-based and overwrites any existing column of that name. The document at a
    source's cutoff has its ``text`` truncated in the last epoch.
    """
    non_empty_docs = docs.filter(col("text").rlike(NON_BLANK))
    non_empty_docs = non_empty_docs.select(
        struct("*").alias("doc"), _source_key(), _sampling_hash(config)
    )
    joined = lookup_join(
        non_empty_docs,
        _compute_cutoffs(_compute_sizes(docs, config), config),
        ["origin"],
    )
    repeats_expr = (
        "int(epochs + IF(draw < cut_draw OR draw = cut_draw AND cut_words > 0, 1, 0))"
    )
    exploded = joined.selectExpr(
        "*", f"posexplode(array_repeat(true, {repeats_expr})) AS (epoch, _)"
    )

    leading_words = F.slice(
        split("doc.text", _WORD_END), 1, col("cut_words").cast("int")
    )
    truncated_text = when(
        expr("epoch = epochs AND draw = cut_draw"), array_join(leading_words, "")
    )
    doc = col("doc").withField("text", truncated_text.otherwise(col("doc.text")))
    return exploded.select(doc.withField("epoch", col("epoch")).alias("doc")).select(
        "doc.*"
    )


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts null sources last."""
    return expr("struct(source IS NULL AS is_null, string(source) AS source) AS origin")


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "text").alias("draw")


def _compute_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = zeroifnull(regexp_count("text", lit(NON_BLANK))).cast("long").alias("size")
    return stage(
        docs.select("doc_id", _source_key(), _sampling_hash(config), size), "sizes"
    )


def _compute_cutoffs(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's full ``epochs`` and the ``cut_draw`` hash supplying its last ``cut_words``."""
    sources = _with_targets(
        aggregate(sizes, ["origin"], source_size="sum(size)"), config
    )
    budget_expr = (
        f"least(bigint(round(target)), floor({config.max_epochs}D * source_size))"
    )
    sources = with_expressions(
        sources,
        epochs=f"{budget_expr} DIV greatest(source_size, 1)",
        rest=f"{budget_expr} % greatest(source_size, 1)",
    )
    sizes_by_hash = aggregate(
        sizes, ["origin", "draw"], size="sum(size)", copies="count(*)"
    )
    sizes_by_hash = prefix_sums(sizes_by_hash, ["origin"], ["draw"], before="size")
    cutoffs = lookup_join(sizes_by_hash, sources, ["origin"]).filter(
        "before < rest AND rest <= before + size"
    )
    cutoffs = cutoffs.selectExpr(
        "origin", "draw AS cut_draw", "(rest - before) DIV copies AS cut_words"
    )
    return stage(sources.join(cutoffs, "origin", "left"), "cuts")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources are ordered by the level at which they reach their cap. Each yields a candidate level by
    assuming that only the preceding sources are capped. A wrong assumption overestimates the total
    contribution and so underestimates the level, which makes the largest candidate the true level.
    """
    sources = with_expressions(
        _with_weights(sources, config.weights),
        cap=f"{config.max_epochs}D * source_size",
    )
    sources = stage(sources, "sources")
    total_words, total_weight = sources.selectExpr(
        "sum(source_size)", "sum(weight)"
    ).first()
    cap_levels = with_expressions(sources.filter("weight > 0"), full_at="cap / weight")
    cap_levels = prefix_sums(
        cap_levels, [], ["full_at", "origin"], given="cap", settled="weight"
    )
    candidate = try_divide(
        config.volume * (total_words or 0) - col("given"), total_weight - col("settled")
    )
    (level,) = cap_levels.select(zeroifnull(F.max(candidate))).first()
    target = least("cap", col("weight") * level)
    return sources.select("origin", "source_size", target.alias("target"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(*map(lit, chain(*named_weights))).cast(
            "map<string, double>"
        )
        weight = when(col("origin.is_null"), float(weights.get(None, 0)))
        weight = weight.otherwise(
            zeroifnull(try_element_at(weight_map, col("origin.source")))
        )
        return sources.withColumn("weight", weight)
    ranked = prefix_sums(sources, [], ["origin"], rank="1")
    weight_cycle = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", get(weight_cycle, (col("rank") % len(weights)).cast("int"))
    )
