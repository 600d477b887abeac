"""A calibrated logistic regression over hashed word and character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from jointstats.llm.arrays import ROW_BYTES, to_byte_buffer, iter_text_slices
from jointstats.llm.corpus import valid_utf8_text
from jointstats.llm.words import Words, split_words, stable_hashes

FEATURE_BITS = 18
WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (3, 4)

# Limit the chunk size so that a text's index and a feature index can be packed into 32 bits.
CHUNK_BYTES = ROW_BYTES * 2 ** (32 - FEATURE_BITS) // 2

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EPOCHS = 6
_LEARNING_RATE = 4.0
_HELD_OUT_FOLDS = 4


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in COO format, sorted by text index (`owners`)."""

    owners: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class QualityModel(NamedTuple):
    """Logistic regression weights (1 MB) giving the calibrated probability that a text is good."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return the predicted probability for each text in a chunk."""
        text_indices, columns, values = extract_features(texts, words)
        margins = np.bincount(
            text_indices, self.weights.take(columns) * values, len(texts)
        )
        return _sigmoid(margins + self.intercept)


def extract_features(texts: pa.Array, words: Words) -> SparseFeatures:
    """Return the square roots of each text's relative n-gram frequencies (unit L2 norm)."""
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << np.uint32(FEATURE_BITS)
    code_points = np.frombuffer(
        to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    word_hashes = stable_hashes(words.distinct).astype(np.uint32)[words.codes]
    ngram_keys = [
        *_hash_ngrams(word_hashes, text_prefixes[words.owners], WORD_NGRAM_SIZES),
        *_hash_ngrams(
            code_points,
            np.repeat(text_prefixes, pc.utf8_length(texts).to_numpy()),
            CHAR_NGRAM_SIZES,
        ),
    ]
    unique_keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    text_indices = (unique_keys >> np.uint32(FEATURE_BITS)).astype(np.intp)
    frequencies = (
        counts.astype(np.float32)
        / np.bincount(text_indices, counts).astype(np.float32)[text_indices]
    )
    return SparseFeatures(
        text_indices, unique_keys & np.uint32(2**FEATURE_BITS - 1), np.sqrt(frequencies)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect a random sample of full `text` and `good` label, within the row and byte limits."""
    votes = labels.groupBy("doc_id").agg(
        avg((col("quality") > 0).cast("int")).alias("share")
    )
    majority_labels = votes.where(col("share") != 0.5).select(
        "doc_id", col("share") > 0.5
    )
    random_key = xxhash64(lit(seed), "doc_id")
    matched_labels = majority_labels.toDF("doc_id", "good").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(random_key, "doc_id").limit(max_examples)
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    sort_keys = (random_key, "doc_id", "text")
    # The unpartitioned window and the broadcast both hold at most `max_examples` rows.
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .where(octet_length("text") <= max_bytes // 16)
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
        .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
        .where(col("bytes") <= max_bytes)
        .select("text", "good")
        .toArrow()
    )


def fit(texts: pa.Array, is_good: np.ndarray, seed: int) -> QualityModel:
    """Fit the weights on three quarters of the examples and calibrate them on the rest.

    Duplicate texts always land in the same split. If either split is missing a class, the model
    predicts the smoothed fraction of good examples for every text, which is 0.5 with no examples.
    """
    held_out = stable_hashes(texts) % np.uint64(_HELD_OUT_FOLDS) == 0
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    intercept = 0.0
    if any(len(np.unique(is_good[split])) < 2 for split in (held_out, ~held_out)):
        return QualityModel(
            weights, math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
        )

    examples = []
    for chunk in iter_text_slices(texts, CHUNK_BYTES):
        text_indices, columns, values = extract_features(chunk, split_words(chunk))
        boundaries = np.searchsorted(text_indices, np.arange(1, len(chunk)))
        examples += zip(np.split(columns, boundaries), np.split(values, boundaries))

    rng = np.random.default_rng(seed)
    for epoch in range(_EPOCHS):
        learning_rate = _LEARNING_RATE * (1 - epoch / _EPOCHS)
        for row in rng.permutation(np.flatnonzero(~held_out)):
            columns, values = examples[row]
            active_weights = weights.take(columns)
            step = learning_rate * (
                is_good[row] - float(_sigmoid(active_weights @ values + intercept))
            )
            weights.put(columns, active_weights + np.float32(step) * values)
            intercept += step / 16

    calibration_set = [examples[row] for row in np.flatnonzero(held_out)]
    margins = np.array(
        [weights.take(columns) @ values for columns, values in calibration_set], float
    )
    slope, offset = _platt_scaling(margins + intercept, is_good[held_out])
    return QualityModel(weights * np.float32(slope), intercept * slope + offset)


def _hash_ngrams(
    symbols: np.ndarray, text_prefixes: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield packed (text index, feature index) keys per size, skipping n-grams that span texts."""
    hashes = np.zeros(len(symbols) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = (hashes[:-1] ^ symbols[size - 1 :]) * _HASH_MULTIPLIER
        if size in sizes:
            end_prefixes = text_prefixes[size - 1 :]
            yield (hashes >> np.uint32(32 - FEATURE_BITS) | end_prefixes)[
                end_prefixes == text_prefixes[: len(end_prefixes)]
            ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset mapping margins to log-odds (Platt, 1999) by damped Newton steps."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - fitted)) / 2
    return float(coefficients[0]), float(coefficients[1])
