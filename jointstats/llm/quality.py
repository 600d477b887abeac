"""Shuffle-free text quality scoring using heuristic rules and a supervised classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from jointstats.llm.arrays import sizes_to_offsets, to_byte_buffer, iter_text_slices
from jointstats.llm.corpus import unique_column_name, valid_utf8_text
from jointstats.llm.quality_model import (
    CHUNK_BYTES,
    QualityModel,
    fit,
    sample_labelled_texts,
)
from jointstats.llm.words import Words, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
SYMBOLS = b"#*$%&|<>"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 12 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on `labels` (`doc_id`, `quality` 0 or 1) to catch what the rules miss.

    The training set is a random sample of labelled texts, capped at `max_examples` rows and
    `max_bytes` in total, with no text longer than `max_bytes // 16`. Sampled texts that fail the
    rules are dropped. Each id is labelled by majority vote; null labels, null ids, ties and ids
    without a document are ignored. If a class has too few examples, the model predicts a constant
    probability, which is 0.5 when there are no examples at all.
    """
    sample = sample_labelled_texts(docs, labels, max_examples, max_bytes, seed)
    texts = sample["text"].combine_chunks()
    failed = [
        _fails_base_rules(_compute_metrics(chunk, split_words(chunk)))
        for chunk in iter_text_slices(texts, CHUNK_BYTES)
    ]
    passed = ~np.concatenate([np.empty(0, bool), *failed])
    return fit(texts.filter(passed), sample["good"].to_numpy()[passed], seed)


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add the `QUALITY_METRICS` of each full text, `base_failed`, `quality_probability` and `kept`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` counts
    occurrences of `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words in trigrams that occur more than once in the text. A text
    fails the rules if it has fewer than `MIN_WORDS` words (including null and empty texts) or if
    more than `MAX_REPEAT_PERCENT` percent of its words are repeated. A text that passes is kept if
    its probability is at least `min_probability`.
    """
    fields = {**dict.fromkeys(QUALITY_METRICS, "long"), "base_failed": "boolean"}
    fields["quality_probability"] = "double"

    @arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in fields.items()))
    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_text_slices(texts, CHUNK_BYTES):
            words = split_words(chunk)
            metrics = _compute_metrics(chunk, words)
            columns = [
                *metrics.values(),
                _fails_base_rules(metrics),
                model.probabilities(chunk, words),
            ]
            results.append(pa.StructArray.from_arrays(columns, list(fields)))
        return pa.concat_arrays(results)

    result_col = unique_column_name(docs, "verdict")
    meets_threshold = col("quality_probability") >= min_probability
    return (
        docs.withColumn(result_col, score_texts(valid_utf8_text()))
        .withColumns({name: col(result_col)[name] for name in fields})
        .withColumn("kept", ~col("base_failed") & meets_threshold)
        .drop(result_col)
    )


def _fails_base_rules(metrics: dict[str, np.ndarray]) -> np.ndarray:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _compute_metrics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(words.distinct)
    symbol_counts = np.diff(sizes_to_offsets(np.isin(data, list(SYMBOLS)))[offsets])
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    metric_inputs = (
        (words.owners, None),
        (words.owners, word_lengths[words.codes]),
        (words.owners, symbol_counts[words.codes]),
        (_duplicate_line_text_indices(texts), None),
        (words.owners[_in_repeated_trigram(words)], None),
    )
    sums = (
        np.bincount(text_indices, weights, len(texts)).astype(np.int64)
        for text_indices, weights in metric_inputs
    )
    return dict(zip(QUALITY_METRICS, sums))


def _duplicate_line_text_indices(texts: pa.Array) -> np.ndarray:
    """Return the text index of each non-blank line that duplicates an earlier line of its text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = pc.list_parent_indices(line_lists).to_numpy()
    is_duplicate = pd.Index(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    is_non_blank = (
        pc.binary_length(
            pc.ascii_trim_whitespace(lines.filter(is_duplicate))
        ).to_numpy()
        > 0
    )
    return text_indices[is_duplicate][is_non_blank]


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words in a trigram that occurs more than once in the same text."""
    codes = words.codes
    text_indices = words.owners
    vocab_size = len(words.distinct)
    bigram_ids, _ = pd.factorize(
        (text_indices[:-2] * vocab_size + codes[:-2]) * vocab_size + codes[1:-1]
    )
    starts = np.flatnonzero(
        (np.bincount(bigram_ids)[bigram_ids] > 1)
        & (text_indices[:-2] == text_indices[2:])
    )
    starts = starts[
        pd.Index(bigram_ids[starts] * vocab_size + codes[starts + 2]).duplicated(
            keep=False
        )
    ]
    mask = np.zeros(len(codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
