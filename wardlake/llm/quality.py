"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Follow-the-regularised-leader (FTRL-Proximal; McMahan et al., 2013) keeps two accumulators per
feature, from which each weight is computed in closed form, with a per-feature learning rate and
exact zeros. Shards of the examples update the accumulators in parallel, and Spark averages their
deltas after each pass (iterative parameter mixing).

The features include n-grams of both words and word shapes: case, punctuation, and whether the word
repeats earlier text. Shape features generalise to words not seen in training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import mix64, parent_indices, slice_by_bytes
from wardlake.llm.corpus import (
    group_by_bucket,
    checkpoint_step,
    sample_labelled_documents,
    count_rows_and_bytes,
    text_or_empty,
)
from wardlake.llm.linear import SparseRows, sigmoid
from wardlake.llm.words import ISOLATE_PUNCTUATION, Words

SHARD_BYTES = 4 << 20

# A shard stops training once an epoch improves its mean loss by less than this.
CONVERGENCE_TOLERANCE = 0.01

# Maps each byte to a class: lowercase, uppercase, digit or non-ASCII. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with learning rate ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> float:
        """Update ``z`` and ``n`` in place from one example and return its pre-update log loss."""
        old_z, old_n = z[columns], n[columns]
        weights = self.weights(old_z, old_n)
        logit = (weights * values).sum()
        gradient = (sigmoid(logit) - label) * values
        n[columns] = new_n = old_n + gradient**2
        z[columns] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        return np.logaddexp(0, -logit if label else logit)


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket, followed by the bias."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            logits = np.zeros(len(texts))
            for chunk in slice_by_bytes(texts):
                logits[chunk] = _extract_features(
                    texts[chunk], len(self.weights) - 1
                ).dot(self.weights)
            return pa.array(sigmoid(logits))

        return score_udf(F.make_valid_utf8(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    hash_bits: int = 18,
    passes: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` labelled documents are used, without truncation. Only the accumulators
    of the ``2 ** hash_bits`` buckets are collected or broadcast. Null labels are ignored, and
    identical texts are deduplicated. Without labels, every score is 0.5.
    """
    sample = checkpoint_step(sample_labelled_documents(docs, labels, max_examples))
    num_rows, text_bytes = count_rows_and_bytes(sample)
    num_shards = max(1, min(num_rows, math.ceil(text_bytes / SHARD_BYTES)))
    by_shard = group_by_bucket(
        sample.withColumn("shard", F.pmod("draw", F.lit(num_shards))),
        "shard",
        num_shards,
    )
    state = np.zeros((2, (1 << hash_bits) + 1))
    for _ in range(passes):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        deltas = (
            by_shard.applyInArrow(
                _make_shard_trainer(optimizer, broadcast_state),
                "bucket int, z float, n float",
            )
            .groupBy("bucket")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        broadcast_state.unpersist()
        state = state.copy()
        state[:, deltas["bucket"].to_numpy()] += (
            np.array([deltas["z"], deltas["n"]]) / num_shards
        )
    return QualityModel(optimizer.weights(*state).astype(np.float32))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Each row's full ``text`` is scored independently, so duplicate rows get identical scores and
    other columns are passed through. Null and empty texts are scored using only the bias.
    """
    scored = docs.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _make_shard_trainer(optimizer: Ftrl, broadcast_state: Broadcast):
    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = state = broadcast_state.value.copy()
        shard = shard.sort_by([("draw", "ascending"), ("text", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        batches = [
            (_extract_features(texts[chunk], len(z) - 1), labels[chunk])
            for chunk in slice_by_bytes(texts)
        ]
        examples = [
            (features.columns[start:end], features.values[start:end], label)
            for features, batch_labels in batches
            for (start, end), label in zip(pairwise(features.bounds), batch_labels)
        ]
        loss = improvement = math.inf
        while improvement >= CONVERGENCE_TOLERANCE:
            previous_loss = loss
            loss = np.mean([optimizer.update(z, n, *example) for example in examples])
            improvement = previous_loss - loss
        delta = (state - broadcast_state.value).astype(np.float32)
        updated_buckets = np.flatnonzero(delta.any(axis=0)).astype(np.int32)
        return pa.table(
            {
                "bucket": updated_buckets,
                "z": delta[0, updated_buckets],
                "n": delta[1, updated_buckets],
            }
        )

    return train_shard


def _extract_features(texts: pa.Array, num_buckets: int) -> SparseRows:
    """Return square roots of n-gram frequencies, which keeps long and short texts on one scale."""
    words = Words.of(texts, ISOLATE_PUNCTUATION)
    text_indices = parent_indices(words.bounds)
    shapes = _compute_word_shapes(words, text_indices)
    ngrams = [
        words.hashes,
        words.ngrams(2),
        words.ngrams(1, shapes),
        words.ngrams(2, shapes),
    ]
    counts = SparseRows.counting(
        np.concatenate([*[text_indices] * len(ngrams), np.arange(len(texts))]),
        np.append(
            np.concatenate(ngrams).view(np.int64) & num_buckets - 1,
            [num_buckets] * len(texts),
        ),
        len(texts),
    )
    lengths = np.maximum(np.diff(words.bounds), 1)
    values = np.sqrt(counts.values / np.repeat(lengths, np.diff(counts.bounds)))
    values[counts.bounds[1:] - 1] = 1
    return replace(counts, values=values)


def _compute_word_shapes(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Encode each word as its first two byte classes, or a sentinel if it or its 4-gram repeats."""
    salt = mix64(text_indices)
    shapes = _BYTE_CLASSES[words.heads.view(np.uint8)[::8]] << 8
    shapes |= _BYTE_CLASSES[words.heads.view(np.uint8)[1::8]]

    ngram_hashes = words.ngrams(4) + salt
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    shapes[order[duplicates]] = shapes[order[duplicates + 1]] = 1 << 16
    shapes[1:][np.diff(words.hashes + salt) == 0] = 2 << 16
    return shapes
