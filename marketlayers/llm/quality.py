"""A quality classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is
represented by their mean and classified by a softmax layer (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). Case and punctuation are preserved because they help identify
low-quality text.

Stochastic gradient descent runs in parallel on shards of a bounded sample, and the weights are
averaged after every pass. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from marketlayers.llm import frames
from marketlayers.llm.averaging import (
    WEIGHT_BLOCKS_SCHEMA,
    average_weights,
    to_weight_blocks,
)
from marketlayers.llm.features import FEATURE_CHUNK_BYTES, HashedFeatures
from marketlayers.llm.words import WHITE_SPACE, iter_chunks, lengths_to_offsets

SUBWORDS = HashedFeatures(
    WHITE_SPACE, lower=False, lengths=(3, 4), bits=18, word_pairs=True
)

_NUM_CLASSES = 2
_SHARD_EXAMPLES = 2500
_UPDATES_PER_PASS = 4000


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass
class QualityModel:
    """Classifier whose flat `weights` hold the bucket embeddings, class vectors and biases, in order."""

    features: HashedFeatures
    dimensions: int
    weights: np.ndarray

    def matrices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.weights[:-_NUM_CLASSES].reshape(-1, self.dimensions)
        return (
            vectors[:-_NUM_CLASSES],
            vectors[-_NUM_CLASSES:],
            self.weights[-_NUM_CLASSES:],
        )

    def _shares(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's feature buckets and their relative frequencies."""
        rows, buckets, counts = self.features.count(texts)
        frequencies = (counts / np.bincount(rows, counts)[rows]).astype(np.float32)
        split_indices = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))[
            1:-1
        ]
        return list(
            zip(np.split(buckets, split_indices), np.split(frequencies, split_indices))
        )

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        embeddings, output, bias = self.matrices()
        means = [
            frequencies @ embeddings.take(buckets, axis=0)
            for buckets, frequencies in self._shares(texts)
        ]
        return _softmax(np.array(means, float) @ output.T + bias)[:, 1]

    def descend(
        self,
        texts: list[bytes],
        labels: np.ndarray,
        indices: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one in-place SGD step for each example in `indices`, in order."""
        embeddings, output, bias = self.matrices()
        examples = self._shares(texts)
        for index in indices:
            buckets, frequencies = examples[index]
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            error = _softmax(output @ mean + bias)
            error[labels[index]] -= 1
            # Scale the step so that the update to the mean embedding is independent of text length.
            step_sizes = (
                learning_rate * frequencies / (frequencies @ frequencies + 1e-4)
            )
            embeddings[buckets] = vectors - np.outer(step_sizes, error @ output)
            output -= 0.1 * learning_rate * np.outer(error, mean) / (1 + mean @ mean)
            bias -= 0.1 * learning_rate * error


def _train_round(
    model: QualityModel, shards: DataFrame, learning_rate: float, seed: int
) -> np.ndarray:
    broadcast_model = frames.broadcast_by_value(shards.sparkSession, model)

    def train_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        rng = np.random.default_rng(seed)
        local_model = replace(
            broadcast_model.value, weights=broadcast_model.value.weights.copy()
        )
        labels = table["label"].to_numpy()
        repeats = math.ceil(_UPDATES_PER_PASS / len(table))
        for chunk_slice, texts in iter_chunks(table["text"].combine_chunks()):
            indices = rng.permutation(repeats * len(texts)) % len(texts)
            local_model.descend(texts, labels[chunk_slice], indices, learning_rate)
        return pa.table(to_weight_blocks(local_model.weights, len(table)))

    return average_weights(
        shards.groupBy("shard").applyInArrow(train_shard, WEIGHT_BLOCKS_SCHEMA),
        model.weights,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 20_000,
    features: HashedFeatures = SUBWORDS,
    dimensions: int = 8,
    passes: int = 3,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train on at most `max_rows` texts drawn by `frames.sample_labelled_texts`.

    `label_col` must contain 0 or 1. With no training examples, the model scores every text 0.5.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(
        (2**features.bits + _NUM_CLASSES) * dimensions + _NUM_CLASSES, np.float32
    )
    model = QualityModel(features, dimensions, weights)
    model.matrices()[1][:] = rng.normal(0, dimensions**-0.5, (_NUM_CLASSES, dimensions))

    sample = frames.sample_labelled_texts(docs, labels, [label_col], max_rows)
    text_hash = xxhash64("text")
    shards = sample.select(
        "text",
        (col("labels")[0] > 0).cast("int").alias("label"),
        text_hash.alias("order"),
        pmod(text_hash, lit(sample.count() // _SHARD_EXAMPLES + 1)).alias("shard"),
    )
    for round_index in range(passes):
        weights = _train_round(
            model,
            shards,
            learning_rate * (1 - round_index / passes),
            seed + round_index,
        )
        model = replace(model, weights=weights)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `score` (probability of label 1) and `predicted` (1 if score >= 0.5) per row.

    Scores depend only on the text, so null ids and duplicate rows are scored normally. A text with
    no words is scored from the class biases alone.
    """
    broadcast_model = frames.broadcast_by_value(docs.sparkSession, model)
    score = frames.map_texts(
        lambda texts: pa.array(broadcast_model.value.predict(texts)),
        "double",
        FEATURE_CHUNK_BYTES,
    )
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
