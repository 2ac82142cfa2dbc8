"""Sample the documents most similar to a target corpus.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
corpus and the target are each modelled as a histogram of hashed word n-grams. A document's weight
is its log-likelihood ratio between the two. Adding Gumbel noise to the weights and taking the top k
samples without replacement in proportion to the likelihood ratios.

Tokenization costs more than all other steps combined, so it runs once. Each text's bucket indices
are staged and reused for both the histogram and the weights.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from hearthledger.llm.arrays import lengths_to_offsets
from hearthledger.llm.batches import (
    Columns,
    map_texts,
    split_batches,
    select_text_bytes,
    encode_utf8,
)
from hearthledger.llm.prefix_sums import prefix_sums
from hearthledger.llm.sieve import prefilter_by_key
from hearthledger.llm.staging import stage
from hearthledger.llm.words import ALPHANUMERIC
from hearthledger.operators.rows import aggregate, with_expressions, union_all

# The pre-tokenizer's time and memory per word grow with input length, so texts are chunked.
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,512}}(?:{ALPHANUMERIC})?")
_ASCII_TRANSLATION = bytes(range(128)) + b"x" * 128
_SIZES_SCHEMA = "doc_id long, n_words long, n_features long"
# Each task holds a histogram and the gains in memory.
_MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for hashing space-joined n-grams of up to ``longest_run`` words into ``buckets``.

    Words are sequences of digits, letters (with A-Z lower-cased) and non-ASCII characters.
    """

    longest_run: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest_run < 1 or not 1 <= self.buckets <= _MAX_BUCKETS:
            raise ValueError(
                "a run needs a word, and there must be 1 to 2 ** 20 buckets"
            )

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold a bucket index."""
        return np.min_scalar_type(self.buckets - 1)


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row of ``docs``.

    The weight is the sum of the row's feature gains, or 0 if it has no features. A bucket's gain is
    the log ratio of its relative frequency in ``target`` to that in ``docs``, both with add-one
    smoothing, scaled by 1000 and rounded down. An empty target therefore acts as a uniform
    distribution. Duplicate rows and rows with a null id are counted like any other.
    """
    hashed = stage(_hash_features(select_text_bytes(docs), features), "hashed-features")
    return _compute_weights(
        hashed,
        features,
        _compute_gains(hashed, _hash_features_without_ids(target, features), features),
    )


def fit_gains(
    docs: DataFrame, target: DataFrame, features: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return a table of ``bucket``, ``gain`` and ``longest_run`` for reuse with ``apply_gains``.

    Both inputs need only a ``text`` column. Gains are defined as in ``compute_importance_weights``.
    """
    gains = _compute_gains(
        _hash_features_without_ids(docs, features),
        _hash_features_without_ids(target, features),
        features,
    )
    table = pa.table(
        {"bucket": np.arange(features.buckets, dtype=np.int32), "gain": gains}
    )
    return with_expressions(
        docs.sparkSession.createDataFrame(table), longest_run=str(features.longest_run)
    )


def apply_gains(docs: DataFrame, gains: DataFrame) -> DataFrame:
    """Compute weights like ``compute_importance_weights``, using earlier ``fit_gains`` output.

    Runs in a single pass with no shuffle or staging, and keeps weights comparable across ingestion
    batches. Raises ``ValueError`` unless ``gains`` lists each bucket exactly once, starting at 0.
    """
    table = gains.orderBy("bucket").limit(_MAX_BUCKETS + 1).toArrow()
    if not len(table) or table["bucket"].to_pylist() != list(range(len(table))):
        raise ValueError("the gains must list each bucket once")
    features = FeatureConfig(table["longest_run"][0].as_py(), len(table))
    return _compute_weights(
        _hash_features(select_text_bytes(docs), features),
        features,
        table["gain"].to_numpy(),
    )


def sample_by_weight(
    weighted_docs: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a ``score`` to ``compute_importance_weights`` rows, and a 1-based ``rank`` if sampled.

    Samples ``percent`` of the rows that have an id and at least ``min_words`` words, rounded down.
    The noise depends only on the seed and id, so the sample is deterministic. Ties go to the
    smaller id, duplicate rows get consecutive ranks, and rows with a null id get a null score.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the percentage must be between 0 and 100")
    id_hash = f"conv(left(sha2('{seed}:' || doc_id, 256), 8), 16, 10)"
    noise = f"floor(-1000 * ln(-ln((double({id_hash}) + 0.5D) / {2**32}D)))"
    scored = stage(
        with_expressions(weighted_docs, score=f"weight + {noise}"), "importance-scores"
    )

    is_eligible = f"doc_id IS NOT NULL AND n_words >= {min_words}"
    eligible = with_expressions(scored.filter(is_eligible), deficit="-score")
    sample_size = eligible.count() * percent // 100
    ranked = prefix_sums(eligible, [], ["deficit", "doc_id"], ahead="1")
    ranked = ranked.selectExpr(
        *scored.columns, f"IF(ahead < {sample_size}, ahead + 1, NULL) AS rank"
    )
    return union_all([ranked, scored.filter(f"NOT ({is_eligible})")])


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return all columns of the documents whose id is sampled. Only those rows are shuffled."""
    ranked = sample_by_weight(
        compute_importance_weights(docs, target, features), percent, min_words, seed
    )
    sampled_ids = stage(ranked.filter("rank IS NOT NULL").select("doc_id"), "drawn-ids")
    packed = prefilter_by_key(
        docs.select("doc_id", struct("*").alias("doc")), sampled_ids, "doc_id"
    )
    return packed.join(sampled_ids, "doc_id", "left_semi").select("doc.*")


def _hash_features(texts: DataFrame, features: FeatureConfig) -> DataFrame:
    """Replace each ``text`` with the bucket indices of its features, packed as binary."""
    return map_texts(
        texts, partial(_hash_batch, features), f"{_SIZES_SCHEMA}, text binary"
    )


def _hash_features_without_ids(df: DataFrame, features: FeatureConfig) -> DataFrame:
    """Apply ``_hash_features`` without requiring a ``doc_id`` column."""
    return _hash_features(
        df.select(lit(0).cast("long").alias("doc_id"), encode_utf8()), features
    )


def _compute_weights(
    hashed: DataFrame, features: FeatureConfig, gains: np.ndarray
) -> DataFrame:
    return map_texts(
        hashed,
        partial(_compute_batch_weights, features, gains),
        f"{_SIZES_SCHEMA}, weight long",
    )


def _hash_batch(features: FeatureConfig, batch: pa.RecordBatch) -> Columns:
    splitter = Split(Regex(ALPHANUMERIC), behavior="removed", invert=True)
    columns = {"doc_id": batch["doc_id"], "n_words": [], "n_features": [], "text": []}
    for text in batch["text"].to_pylist():
        lowered = text.lower()
        offsets = _word_offsets(splitter, lowered)
        buckets = _ngram_buckets(features, lowered, offsets)
        columns["n_words"].append(len(offsets))
        columns["n_features"].append(len(buckets))
        columns["text"].append(buckets.tobytes())
    return columns


def _word_offsets(splitter: Split, text: bytes) -> np.ndarray:
    """Return the start and end byte offsets of each word, one row per word.

    Non-ASCII bytes always belong to a word, so each is replaced with a letter before splitting.
    """
    chunk_offsets = [np.empty(0, np.int64)]
    for chunk in _CHUNK_PATTERN.finditer(text.translate(_ASCII_TRANSLATION).decode()):
        splitter.pre_tokenize(words := PreTokenizedString(chunk[0]))
        pairs = map(itemgetter(1), words.get_splits(offset_type="byte"))
        chunk_offsets.append(
            np.fromiter(chain.from_iterable(pairs), np.int64) + chunk.start()
        )
    return np.concatenate(chunk_offsets).reshape(-1, 2)


def _ngram_buckets(
    features: FeatureConfig, text: bytes, offsets: np.ndarray
) -> np.ndarray:
    """Return each word n-gram's bucket, computing its CRC32 incrementally from the (n-1)-gram's."""
    words = [text[start:end] for start, end in zip(*offsets.T.tolist())]
    space_prefixed = [b" " + word for word in words]
    ngram_hashes = [list(map(zlib.crc32, words))]
    for shift in range(1, features.longest_run):
        ngram_hashes.append(
            list(map(zlib.crc32, space_prefixed[shift:], ngram_hashes[-1]))
        )
    checksums = np.fromiter(chain.from_iterable(ngram_hashes), np.int64)
    return (checksums % features.buckets).astype(features.dtype)


def _compute_gains(
    corpus: DataFrame, target: DataFrame, features: FeatureConfig
) -> np.ndarray:
    """Compute each bucket's gain. Each task emits one histogram, regardless of its input size."""
    histograms = [
        hashed.select("text").mapInArrow(
            partial(_build_histogram, features), f"bucket int, {name} long"
        )
        for name, hashed in {"in_corpus": corpus, "in_target": target}.items()
    ]
    smoothed = {
        name: f"double(zeroifnull(sum({name})) + 1)"
        for name in ("in_corpus", "in_target")
    }
    counts = aggregate(union_all(histograms), ["bucket"], **smoothed).toArrow()
    corpus_counts, target_counts = np.ones((2, features.buckets))
    corpus_counts[counts["bucket"]], target_counts[counts["bucket"]] = (
        counts["in_corpus"],
        counts["in_target"],
    )
    return np.floor(
        1000
        * np.log(
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
    ).astype(np.int64)


def _build_histogram(
    features: FeatureConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in split_batches(batches):
        counts += np.bincount(
            _decode_buckets(features, batch), minlength=features.buckets
        )
    nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def _compute_batch_weights(
    features: FeatureConfig, gains: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    cumulative_gains = lengths_to_offsets(gains[_decode_buckets(features, batch)])
    weights = np.diff(
        cumulative_gains[lengths_to_offsets(batch["n_features"].to_numpy())]
    )
    return {**dict(zip(batch.column_names, batch.columns)), "weight": weights}


def _decode_buckets(features: FeatureConfig, batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["text"].to_pylist()), features.dtype)
