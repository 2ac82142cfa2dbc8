"""Score toxicity with a linear model on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (2012). A feature is 0 if the n-gram is absent.
Otherwise it is the sublinear term frequency, 1 + log(count), times the n-gram's log-count ratio.
With L2 regularization, logistic regression stays close to naive Bayes where labels are scarce and
corrects it where they are plentiful. Only n-grams associated with toxicity are used, and features
are not normalized by text length, so harmless padding cannot lower the score of an insult.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthledger.llm.arrays import to_list_array, parent_indices, run_start_mask
from hearthledger.llm.batches import (
    Columns,
    flat,
    list_lengths,
    map_texts,
    split_batches,
    select_text_bytes,
)
from hearthledger.llm.hashing import window_hashes
from hearthledger.llm.sieve import prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.operators.rows import aggregate, with_expressions, union_all

# Most n-grams are rare, and there are too many to shuffle. A first pass counts toxic texts per hash
# slot. A second pass counts individual n-grams across all texts, but only in the frequent slots.
_SLOTS, _SLOTS_PER_ROW = 1 << 22, 1 << 14
_MAX_PENDING_COUNTS = 1 << 20
# Near-duplicates of a long toxic text yield thousands of correlated features, slowing convergence.
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the sorted n-gram hashes ``grams``. Weights include the log-count ratio."""

    widths: Sequence[int]
    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def slots(self) -> np.ndarray:
        """Boolean mask of the hash slots that contain one of the model's n-grams."""
        return _slot_mask(self.grams)


@dataclass(frozen=True)
class FeatureRule:
    """Feature selection thresholds for lowercased n-grams of the given ``widths``.

    An n-gram must occur in at least a ``min_share`` fraction of toxic texts, be at least
    ``min_lift`` times as common there as in clean texts, and reach a G statistic of
    ``min_evidence``. The G-test alone is not enough: with many labels, even a weak association is
    significant, as is every n-gram of a text with a few near-duplicates. The defaults were chosen
    by cross-validation on the training set.
    """

    widths: Sequence[int] = (4, 5, 6)
    min_share: float = 0.002
    min_lift: float = 5.0
    min_evidence: float = 20.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rule: FeatureRule = FeatureRule(),
    l2_penalty: float = 10.0,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on the full text of the documents in ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    At most ``max_examples`` are sampled per class, by id hash. Toxic texts are weighted to balance
    the classes, and ``l2_penalty`` scales the regularization term relative to the summed log loss.

    Null labels and null ids are ignored, an id with both labels is treated as toxic, and texts are
    deduplicated per label. If there is only one class or no feature is selected, the model scores
    every text with the smoothed fraction of toxic examples, which is 0.5 if there are no labels.
    """
    widths = rule.widths
    labels = aggregate(
        labels.dropna(subset="toxic"), ["doc_id"], label="max(int(boolean(toxic)))"
    )
    labels = stage(_sample_per_class(labels, max_examples), "drawn-labels")
    examples = prefilter_by_key(select_text_bytes(docs), labels, "doc_id").join(
        labels, "doc_id"
    )
    examples = stage(examples.select("label", "text").distinct(), "labelled-texts")
    n_toxic, n_clean = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    prior = math.log((n_toxic + 1) / (n_clean + 1))
    baseline_model = ToxicityModel(widths, np.empty(0, np.int64), np.empty(0), prior)
    if not n_toxic or not n_clean:
        return baseline_model

    # A slot's toxic count is an upper bound for each of its n-grams. Its clean count could come
    # entirely from hash collisions, so assume zero.
    bounds = with_expressions(
        _count_by_slot(examples.where("label = 1"), widths), clean="0L"
    )
    slots = (
        _select_features(rule, n_toxic, n_clean, bounds)
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )
    selected = _select_features(
        rule, n_toxic, n_clean, _count_grams(examples, widths, _slot_mask(slots))
    )
    features = selected.toArrow().sort_by("key")
    if not len(features):
        return baseline_model

    grams = features["key"].to_numpy()
    extract_grams = partial(_grams_in_slots, widths, _slot_mask(grams))
    counts_df = map_texts(
        examples, extract_grams, "label int, grams array<long>, counts array<int>"
    )
    examples = stage(counts_df, "labelled-grams")
    ratios = log_count_ratios(
        features["toxic"].to_numpy(), features["clean"].to_numpy(), prior
    )
    class_weight = when(col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    fitted = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / (2 * n_clean),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(_scaled_vectors(examples, grams, ratios).withColumn("weight", class_weight))
    return ToxicityModel(
        widths, grams, fitted.coefficients.toArray() * ratios, fitted.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 (clean) to 1 (toxic) for each row of ``docs``.

    The score depends only on the text, so ids may be null or duplicated. A text with none of the
    model's n-grams, such as an empty one, is scored from the intercept alone.
    """
    return map_texts(
        select_text_bytes(docs),
        partial(_score_batch, model),
        "doc_id long, score double",
    )


def log_count_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Return each n-gram's log ratio of toxic to clean document frequency, with add-one smoothing.

    ``prior`` is the log ratio of toxic to clean texts, which normalizes for class size.
    """
    return np.log((toxic_counts + 1) / (clean_counts + 1)) - prior


def _sample_per_class(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` lowest-hash rows per class, prefiltering to keep the sort small."""
    hashed = with_expressions(
        labels, draw=f"shiftrightunsigned(xxhash64(doc_id), 11) / {2**53}"
    )
    class_sizes = labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    oversample_size = max_rows + 8 * math.sqrt(max_rows) + 32
    candidates = (
        hashed.where(f"label = {label} AND draw * {size} < {oversample_size}D")
        for label, size in enumerate(class_sizes)
    )
    return union_all(
        [df.orderBy("draw", "doc_id").limit(max_rows) for df in candidates]
    )


def _ngrams(
    texts: pa.Array, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and n-gram hashes per width, padding each text's ends with a space."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    text_idx = parent_indices([len(text) for text in padded])
    for width in widths:
        hashes = window_hashes(code_points, width).view(np.int64)
        within_text = text_idx[: len(hashes)] == text_idx[width - 1 :]
        yield text_idx[: len(hashes)][within_text], hashes[within_text]


def _slot_mask(grams: np.ndarray) -> np.ndarray:
    mask = np.zeros(_SLOTS, bool)
    mask[grams & (_SLOTS - 1)] = True
    return mask


def _distinct_grams(
    texts: pa.Array, widths: Sequence[int], slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, n-gram) pairs in the selected slots, with counts."""
    matches = [
        (text_idx[selected], hashes[selected])
        for text_idx, hashes in _ngrams(texts, widths)
        for selected in [np.flatnonzero(slots[hashes & (_SLOTS - 1)])]
    ]
    text_idx, hashes = map(np.concatenate, zip(*matches))
    unique_hashes, hash_idx = np.unique(hashes, return_inverse=True)
    pairs, counts = np.unique(text_idx << 32 | hash_idx, return_counts=True)
    return pairs >> 32, unique_hashes[pairs & 0xFFFFFFFF], counts


def _grams_in_slots(
    widths: Sequence[int], slots: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    text_idx, *flat_columns = _distinct_grams(batch["text"], widths, slots)
    grams, counts = (
        to_list_array(values, text_idx, len(batch)) for values in flat_columns
    )
    return {"label": batch["label"], "grams": grams, "counts": counts}


def _count_by_slot(examples: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Count the ``toxic`` examples that have an n-gram in each hash slot (``key``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.int32)
        for batch in split_batches(batches):
            pairs = [
                text_idx * _SLOTS + (hashes & (_SLOTS - 1))
                for text_idx, hashes in _ngrams(batch["text"], widths)
            ]
            pairs = np.sort(np.concatenate(pairs))
            np.add.at(counts, pairs[run_start_mask(pairs)] % _SLOTS, np.int32(1))
        for row_idx, row in enumerate(counts.reshape(-1, _SLOTS_PER_ROW)):
            if row.any():
                yield pa.record_batch(
                    {"first": [row_idx * _SLOTS_PER_ROW], "counts": [row]}
                )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            flat(batch["counts"]).reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        nonzero = np.flatnonzero(total)
        yield pa.record_batch(
            {"key": key[0].as_py() + nonzero, "toxic": total[nonzero]}
        )

    partial_counts = examples.mapInArrow(
        count_partition, "first long, counts array<int>"
    )
    return partial_counts.groupBy("first").applyInArrow(
        merge_counts, "key long, toxic long"
    )


def _count_grams(
    examples: DataFrame, widths: Sequence[int], slots: np.ndarray
) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts with each n-gram (``key``) in the selected slots."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
        return sums.select(["key", "toxic_sum", "clean_sum"]).rename_columns(
            tables[0].column_names
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for batch in split_batches(batches):
            text_idx, grams, _ = _distinct_grams(batch["text"], widths, slots)
            labels = batch["label"].to_numpy().astype(np.int64)[text_idx]
            tables.append(
                merge_counts(
                    [pa.table({"key": grams, "toxic": labels, "clean": 1 - labels})]
                )
            )
            if sum(map(len, tables[1:])) > _MAX_PENDING_COUNTS:
                tables = [merge_counts(tables)]
                if len(tables[0]) > _MAX_PENDING_COUNTS:
                    yield from tables.pop().to_batches()
        if tables:
            yield from merge_counts(tables).to_batches()

    partial_counts = examples.mapInArrow(
        count_partition, "key long, toxic long, clean long"
    )
    return aggregate(partial_counts, ["key"], toxic="sum(toxic)", clean="sum(clean)")


def _select_features(
    rule: FeatureRule, n_toxic: int, n_clean: int, counts: DataFrame
) -> DataFrame:
    """Filter ``counts`` by the share, lift and G statistic (``evidence``) thresholds of ``rule``."""

    def log_likelihood(positives: object, negatives: object) -> str:
        terms = [
            f"({n}) * ln(greatest({n}, 1))"
            for n in (positives, negatives, f"{positives} + {negatives}")
        ]
        return "({} + {} - {})".format(*terms)

    ll_present = log_likelihood("toxic", "clean")
    ll_absent = log_likelihood(f"{n_toxic}L - toxic", f"{n_clean}L - clean")
    ll_null = log_likelihood(f"{n_toxic}L", f"{n_clean}L")
    min_toxic_share = greatest(
        rule.min_lift * col("clean") / n_clean, lit(rule.min_share)
    )
    candidates = counts.where(col("toxic") / n_toxic >= min_toxic_share)
    scored = with_expressions(
        candidates, evidence=f"2 * ({ll_present} + {ll_absent} - {ll_null})"
    )
    return scored.where(col("evidence") >= rule.min_evidence)


def _extract_features(
    vocabulary: np.ndarray, text_idx: np.ndarray, grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature index and sublinear TF of each in-vocabulary n-gram."""
    feature_idx = np.searchsorted(vocabulary, grams)
    in_vocabulary = vocabulary.take(feature_idx, mode="clip") == grams
    return (
        text_idx[in_vocabulary],
        feature_idx[in_vocabulary],
        1 + np.log(counts[in_vocabulary]),
    )


def _scaled_vectors(
    examples: DataFrame, vocabulary: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features`` vector, scaled by ``ratios``."""
    fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows, grams = len(batch), batch["grams"]
            gram_counts = (
                parent_indices(list_lengths(grams)),
                flat(grams),
                flat(batch["counts"]),
            )
            text_idx, feature_idx, log_tf = _extract_features(vocabulary, *gram_counts)
            sparse = [
                np.zeros(n_rows, np.int8),
                np.full(n_rows, len(vocabulary), np.int32),
                to_list_array(feature_idx.astype(np.int32), text_idx, n_rows),
                to_list_array(log_tf * ratios[feature_idx], text_idx, n_rows),
            ]
            sparse = [
                pa.array(part).cast(field.type) for part, field in zip(sparse, fields)
            ]
            features = pa.StructArray.from_arrays(sparse, fields=fields)
            yield pa.record_batch({"label": batch["label"], "features": features})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    gram_counts = _distinct_grams(batch["text"], model.widths, model.slots)
    text_idx, feature_idx, log_tf = _extract_features(model.grams, *gram_counts)
    margins = model.intercept + np.bincount(
        text_idx, log_tf * model.weights[feature_idx], len(batch)
    )
    return {"doc_id": batch["doc_id"], "score": np.exp(-np.logaddexp(0, -margins))}
