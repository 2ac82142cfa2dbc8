"""Mine hard negatives for training retrieval models.

A hard negative has a different label from the anchor and scores close to a positive, but no higher:
a row that outscores the positive is more likely mislabelled than hard. Vectors are quantized to
integers first, so scores and ties are exact on any machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hearthledger.llm.rtree import HIGHEST, LOWEST, ForestConfig, build_forest, search
from hearthledger.llm.staging import stage
from hearthledger.operators.rows import aggregate, first_per_key


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and 100 percent of its positive's score. Vector
    components are quantized by multiplying by ``scale`` and rounding down.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be positive, and the percentage 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    forest_config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Build training triplets for the anchors in rows of ``vec_id``, ``embedding`` and ``label``.

    The output has ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Positives are the other rows with the anchor's label
    that have the highest inner products. Ties go to the smaller id. A positive with no negatives,
    such as one that scores below zero, produces no rows.

    Rows are dropped if the id, label, vector or any component is null, if a component is not
    finite, or if the scaled vector's squared norm exceeds 2 ** 62. Short or empty vectors are
    zero-padded. Rows are deduplicated by id, preferring anchors and then the smallest label and
    vector. Other columns are only used to evaluate ``is_anchor``.
    """
    vectors = stage(_quantize(embeddings, is_anchor, config.scale), "integer-vectors")
    forest = build_forest(vectors.drop("is_anchor"), forest_config)
    anchors = vectors.filter("is_anchor").selectExpr(
        "vec_id AS query_id", "label", "vector"
    )

    unbounded_window = expr(f"array(struct({LOWEST}L AS low, {HIGHEST}L AS high))")
    positives = search(
        forest, anchors.withColumn("windows", unbounded_window), config.positives, True
    )
    min_score_expr = (
        f"bigint(ceil(CAST(score AS DECIMAL(19,0)) * {config.min_percent} / 100))"
    )
    window_expr = (
        f"struct(place, vec_id AS positive_id, {min_score_expr} AS low, score AS high)"
    )
    score_windows = aggregate(
        positives, ["query_id"], windows=f"sort_array(collect_list({window_expr}))"
    )
    queries = stage(anchors.join(score_windows, "query_id"), "score-windows")

    negatives = search(forest, queries, config.negatives, same_label=False)
    return negatives.join(queries.select("query_id", "windows"), "query_id").selectExpr(
        "query_id AS anchor_id",
        "windows[window].positive_id AS positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "windows[window].high AS positive_score",
        "score AS negative_score",
    )


def _quantize(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    typed_df = embeddings.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        col("embedding").cast("array<double>"),
        is_anchor.alias("is_anchor"),
    )
    # A null, infinite or NaN component propagates to the norm, which then fails the filter below.
    squared_norm_expr = (
        f"aggregate(embedding, 0D, (total, x) -> total + x * x) * {scale**2}"
    )
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm_expr} <= {2**62}"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * x)) AS vector"
    vectors = valid_df.selectExpr("vec_id", "label", vector_expr, "is_anchor")
    return first_per_key(vectors, ["vec_id"], "is_anchor DESC, label, vector")
