"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from cartlake.llm.arrays import gram_hashes, run_start_mask
from cartlake.llm.expressions import text_or_empty
from cartlake.llm.tasks import BATCH_BYTES, encode_texts, split_by_size
from cartlake.llm.words import WHITESPACE, Words, build_word_translation
from cartlake.sources.scratch import materialize

WORD_TRANSLATION = build_word_translation(WHITESPACE)

# Word shapes collapse each run of lowercase, uppercase or digits to one byte, and keep symbols.
LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
SHAPE_TRANSLATION = bytes.maketrans(
    LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)

# Training labels use a broadcast join up to this row count, and a shuffle join above it.
MAX_BROADCAST_EXAMPLES = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_examples`` labelled rows are sampled by id hash; None uses all rows. They are
    partitioned into shards of about ``shard_examples`` rows, which are trained in parallel and then
    averaged. The model has ``2 ** feature_bits`` feature weights regardless of corpus size.
    """

    max_examples: int | None = 50_000
    shard_examples: int = 2_000
    feature_bits: int = 20
    ngram: int = 2
    epochs: int = 5
    alpha: float = 1.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.001


@dataclass(frozen=True)
class QualityModel:
    """Weights for hashed n-grams of up to ``ngram`` words. The last weight is the bias."""

    weights: np.ndarray
    ngram: int


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a binary classifier for ``label_col``, joining labels to documents on ``doc_id``.

    Features come from the text only. Labels that are null, are not 0 or 1, or have no matching
    document are ignored. Multiple labels for a document are averaged, and duplicate rows count
    once. With no training examples, every score is 0.5. The model is independent of partitioning
    and row order.
    """
    targets = labels.select("doc_id", col(label_col).cast("double").alias("target"))
    targets = targets.filter(col("target").isin(0, 1)).groupBy("doc_id")
    targets = targets.agg(avg("target").alias("target"))
    targets = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
    if training.max_examples is not None:
        targets = targets.orderBy(xxhash64("doc_id")).limit(training.max_examples)
    targets = materialize(targets)
    n_examples = targets.count()
    if n_examples <= MAX_BROADCAST_EXAMPLES:
        targets = broadcast(targets)

    n_shards = max(math.ceil(n_examples / training.shard_examples), 1)
    examples = encode_texts(docs).join(targets, "doc_id").distinct()
    examples = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
    examples = examples.withColumn("order", xxhash64("doc_id", "text"))

    def fit(shard: pa.Table) -> pa.Table:
        weights = _fit_shard(shard.sort_by("order"), training)
        features = np.flatnonzero(weights)
        return pa.table({"feature": features, "weight": weights[features] * len(shard)})

    weight_sums = (
        examples.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum(col("weight").cast("decimal(28,12)")).cast("double").alias("weight"))
        .toArrow()
    )
    weights = np.zeros((1 << training.feature_bits) + 1, np.float32)
    weights[weight_sums["feature"].to_numpy()] = weight_sums["weight"].to_numpy() / max(
        n_examples, 1
    )
    return QualityModel(weights, training.ngram)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the predicted probability that its label is 1.

    The full text is scored; null or empty text is scored on the bias alone. Every input row yields
    one output row, even with a duplicate or null ``doc_id``. Identical texts get identical scores.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    ngram = model.ngram

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = broadcast_weights.value
        margins = np.zeros(len(texts))
        for start, end in split_by_size(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            offsets, features, values = _vectorize_texts(
                texts[start:end], ngram, len(weights) - 1
            )
            margins[start:end] = np.add.reduceat(
                weights[features] * values, offsets[:-1], 0, float
            )
        return pa.array(_sigmoid(margins))

    return score(text_or_empty().cast("binary"))


def _vectorize_texts(
    texts: pa.Array, ngram: int, n_features: int
) -> tuple[np.ndarray, ...]:
    """Return sparse feature vectors in CSR form: row offsets, feature indices and values.

    Features are hashed n-grams of words and of word shapes, which generalize to words unseen in
    training. A word that repeats the previous word gets a reserved shape. Each value is the square
    root of the n-gram's relative frequency, which normalizes for text length.
    """
    words = Words.split(texts, WORD_TRANSLATION)
    word_hashes = words.hashes()
    shape_bytes = np.frombuffer(
        words.data.tobytes().translate(SHAPE_TRANSLATION), np.uint8
    )
    shape_hashes = ~Words.of_spaced(
        shape_bytes[run_start_mask(shape_bytes)], words.firsts
    ).hashes()
    bigram_ends = words.windows(2)[0] + 1
    shape_hashes[
        bigram_ends[word_hashes[bigram_ends] == word_hashes[bigram_ends - 1]]
    ] = 1

    keys = [np.arange(len(texts)) << 32 | n_features]
    for length in range(1, ngram + 1):
        starts, doc_indices = words.windows(length)
        for hashes in (word_hashes, shape_hashes):
            features = (
                gram_hashes(hashes, length)[starts].view(np.int64) & n_features - 1
            )
            keys.append(doc_indices << 32 | features)
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    doc_indices = keys[run_starts] >> 32
    features = keys[run_starts].astype(np.int32)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    frequencies = (
        np.diff(run_starts, append=len(keys)) / np.maximum(words.counts, 1)[doc_indices]
    )
    frequencies[offsets[1:] - 1] = 1
    return offsets, features, np.sqrt(frequencies, dtype=np.float32)


def _fit_shard(shard: pa.Table, training: TrainingConfig) -> np.ndarray:
    """Run FTRL-Proximal on one shard's examples and return the weights."""
    n_features = 1 << training.feature_bits
    texts = shard["text"].combine_chunks()
    targets = shard["target"].to_numpy()
    vectors = []
    for start, end in split_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
        offsets, features, values = _vectorize_texts(
            texts[start:end], training.ngram, n_features
        )
        vectors += zip(
            np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
        )

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = grad_sum - np.clip(grad_sum, -training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + grad_norm) / training.alpha + training.l2
        )

    # Per-feature state: adjusted gradient sum (z in the paper) and gradient L2 norm (sqrt(n)).
    grad_sums = np.zeros(n_features + 1)
    grad_norms = np.zeros(n_features + 1)
    for epoch in range(training.epochs):
        for example_index in np.random.default_rng(epoch).permutation(len(vectors)):
            features, values = vectors[example_index]
            grad_sum, grad_norm = grad_sums.take(features), grad_norms.take(features)
            weights = compute_weights(grad_sum, grad_norm)
            grad = (
                _sigmoid((weights * values).sum()) - targets[example_index]
            ) * values
            new_norm = np.sqrt(grad_norm * grad_norm + grad * grad)
            grad_sums[features] = (
                grad_sum + grad - (new_norm - grad_norm) / training.alpha * weights
            )
            grad_norms[features] = new_norm
    return compute_weights(grad_sums, grad_norms)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -700, 700)))
