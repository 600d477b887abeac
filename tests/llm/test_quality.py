"""Test quality rules against a Python reference and the classifier on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from jointstats.llm.quality import QUALITY_METRICS, score_quality, train_quality_model
from jointstats.llm.queries import quality_verdicts
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    make_random_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        repeated_words,
        len(words) < 50 or 100 * repeated_words > 50 * len(words),
    )


def measures(row):
    return row.doc_id, *(row[name] for name in QUALITY_METRICS), row.base_failed


def test_metrics_match_reference_and_rules_apply_without_labels(documents, frame):
    fragments = (
        "a",
        "b",
        "é#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
        "\x1c",
        "\xa0",
    )
    rows = [
        (n, "".join(random.Random(n).choices(fragments, k=n))) for n in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(1, make_random_text(1, 49)), (2, make_random_text(1, 50))]
    rows += [
        (
            n,
            f"{make_random_text(2, n)} {make_random_text(2, n)} {make_random_text(3, 50)}",
        )
        for n in (25, 26)
    ]
    docs_df = documents(rows)
    result = score_quality(
        docs_df, train_quality_model(docs_df, frame(LABELS_SCHEMA))
    ).collect()
    assert_rows(
        map(measures, result),
        [(doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows],
    )
    assert all(
        row.kept != row.base_failed and row.quality_probability == 0.5 for row in result
    )
    assert_extra_columns_intact(result)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "ab")]])
def test_handles_input_without_ngrams(documents, frame, rows):
    docs_df = documents(rows)
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, frame(LABELS_SCHEMA, (1, 1)))
    )
    assert_rows(
        scored_df.select("doc_id", "kept"), [(doc_id, False) for doc_id, _ in rows]
    )


def test_ignores_null_tied_and_unmatched_labels(documents, frame, clashing):
    docs_df = documents(
        [(n, make_random_text(n, 60)) for n in (1, 1, 2, 3)]
        + [(None, make_random_text(4, 60))]
    )
    labels = [(1, 1), (1, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 0), (99, 0)]
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, clashing(frame(LABELS_SCHEMA, *labels)))
    )
    assert_rows(scored_df.select("quality_probability"), [(2 / 3,)] * 5)


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    model = train_quality_model(docs_df, labelled_df.where("pmod(hash(text), 2) = 0"))
    holdout_df = score_quality(labelled_df, model).where(
        "pmod(hash(text), 2) = 1 AND NOT base_failed"
    )
    y_true, y_pred, y_prob = np.array(
        holdout_df["quality", "kept", "quality_probability"].collect()
    ).T
    assert y_pred[y_true == 1].mean() > 0.99
    assert y_pred[y_true == 0].mean() < 0.1
    assert np.mean((y_prob - y_true) ** 2) < 0.01
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.015)


def test_quality_verdicts_computes_metrics_for_every_document(
    spark, sample_dir, sample_texts
):
    result = quality_verdicts(spark, sample_dir).collect()
    assert_rows(
        map(measures, result),
        [(n, *brute_force_quality_metrics(t)) for n, t in sample_texts.items()],
    )
    assert {(row.base_failed, row.kept) for row in result} == {(0, 0), (0, 1), (1, 0)}
