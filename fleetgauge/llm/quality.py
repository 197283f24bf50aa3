"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each text is represented as a sparse vector of unigrams and bigrams of words and *word shapes*
(case, length, trailing symbol, whether the word repeats the previous one). Shapes generalise to
unseen words. The score is the logistic function of a sparse dot product. It uses the full text and
no other input, and null text is treated as empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    TokenizedTexts,
    chain,
    hash_strings,
    splitmix64,
    find_run_offsets,
    offsets_to_run_ids,
    sliced_udf,
    iter_slices,
)
from fleetgauge.llm.frames import deduplicate_by_id, text_or_empty
from fleetgauge.sources.workspace import staged

# Feature hashing fixes the model size at 8 MiB, regardless of training set size.
_FEATURE_BITS = 20
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_WORD_SHAPE_LENGTH = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Learning rates and regularisation follow McMahan et al. (2013).

    ``max_examples`` caps the sample of labelled documents. The sample is partitioned into shards of
    about ``examples_per_shard``. A separate task fits a model to each shard, and the models are
    averaged.
    """

    max_examples: int = 20_000
    examples_per_shard: int = 2_500
    epochs: int = 6
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    @classmethod
    def from_frame(cls, df: DataFrame) -> QualityModel:
        """Build a model by summing ``weight`` per ``feature``."""
        summed = df.groupBy("feature").agg(F.sum("weight").alias("weight")).toArrow()
        weights = np.zeros(_NUM_FEATURES)
        weights[summed["feature"].to_numpy()] = summed["weight"].to_numpy()
        return cls(weights)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the non-zero weights as a DataFrame for storage."""
        return spark.createDataFrame(_to_sparse_table(self.weights))

    def score(self, text: str | Column) -> Column:
        """Return the predicted probability that the text has label 1."""
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            offsets, features, values = _vectorize_texts(texts)
            margins = np.add.reduceat(weights.value[features] * values, offsets[:-1])
            return pa.array(_logistic(margins))

        return sliced_udf(score_batch, "double")(text_or_empty(text))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns."""
        return docs.filter(self.score("text") >= threshold)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the ``text`` of the documents whose ``doc_id`` has a label of 0 or 1.

    Null labels and IDs are ignored. For duplicate IDs, labels are averaged and the text that sorts
    last is used. With no training examples, every text scores 0.5.
    """
    sample = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("target"))
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot", "doc_id")
        .limit(training.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    with staged(texts.join(F.broadcast(sample), "doc_id")) as examples:
        examples = deduplicate_by_id(examples)
        num_examples = max(examples.count(), 1)

        def fit_shard(shard: pa.Table) -> pa.Table:
            return _to_sparse_table(
                _fit_ftrl(shard.sort_by("lot"), training) * len(shard) / num_examples
            )

        shard_id = F.pmod(
            "lot", F.lit(math.ceil(num_examples / training.examples_per_shard))
        )
        shards = examples.withColumn("shard", shard_id).groupBy("shard")
        return QualityModel.from_frame(
            shards.applyInArrow(fit_shard, "feature bigint, weight double")
        )


def _fit_ftrl(examples: pa.Table, training: TrainingConfig) -> np.ndarray:
    """Run per-coordinate FTRL-Proximal for the configured epochs and return the weights."""
    texts = examples["text"].combine_chunks()
    targets = examples["target"].to_numpy()
    vectors = []
    for row_slice in iter_slices(texts):
        offsets, features, values = _vectorize_texts(texts[row_slice])
        vectors += zip(
            np.split(features, offsets[1:-1]), np.split(values, offsets[1:-1])
        )

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -training.l1, training.l1)
        return -thresholded / ((training.beta + sqrt_n) / training.alpha + training.l2)

    z = np.zeros(_NUM_FEATURES)
    sqrt_n = np.zeros(_NUM_FEATURES)
    rng = np.random.default_rng(0)
    for _ in range(training.epochs):
        for example_idx in rng.permutation(len(vectors)):
            features, values = vectors[example_idx]
            old_sqrt_n = sqrt_n[features]
            weights = compute_weights(z[features], old_sqrt_n)
            gradient = (
                _logistic((weights * values).sum()) - targets[example_idx]
            ) * values
            sqrt_n[features] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[features] += (
                gradient - (new_sqrt_n - old_sqrt_n) / training.alpha * weights
            )
    return compute_weights(z, sqrt_n)


def _vectorize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR row offsets, feature indices and values (square roots of relative frequencies)."""
    words = TokenizedTexts.of(texts)
    word_rows = offsets_to_run_ids(words.bounds)
    lengths = np.diff(words.bounds)
    is_same_row = word_rows[1:] == word_rows[:-1]
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = _hash_word_shapes(words.vocabulary)[words.codes]
    shape_hashes[1:] += is_same_row & (word_hashes[1:] == word_hashes[:-1])

    def make_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        # Feature 0 is reserved for the intercept, which every text has.
        features = np.maximum(splitmix64(hashes) >> (64 - _FEATURE_BITS), 1)
        return (rows << _FEATURE_BITS) | features.view(np.int64)

    key_arrays = [np.arange(len(texts)) << _FEATURE_BITS]
    for unigrams in (word_hashes, shape_hashes):
        bigrams = chain(unigrams[:-1], unigrams[1:])
        key_arrays += [
            make_keys(word_rows, unigrams),
            make_keys(word_rows[1:], bigrams)[is_same_row],
        ]
    unique_keys, counts = np.unique_counts(np.concatenate(key_arrays))
    rows = unique_keys >> _FEATURE_BITS
    features = unique_keys & (_NUM_FEATURES - 1)
    values = np.where(features == 0, 1, np.sqrt(counts / np.maximum(lengths, 1)[rows]))
    return find_run_offsets(rows), features, values


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's trailing symbol, capped length, case and whether it is alphabetic."""
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    symbols = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shape_hashes = hash_strings(symbols.dictionary)[symbols.indices.to_numpy()]
    for feature in (
        pc.min_element_wise(pc.utf8_length(vocabulary), _MAX_WORD_SHAPE_LENGTH),
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_alpha(vocabulary),
    ):
        shape_hashes = chain(
            shape_hashes, feature.to_numpy(zero_copy_only=False).astype(np.uint64)
        )
    return splitmix64(shape_hashes)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _to_sparse_table(weights: np.ndarray) -> pa.Table:
    features = np.flatnonzero(weights)
    return pa.table({"feature": features, "weight": weights[features]})
