"""Test incremental token counts against fully re-encoding the edited text."""

import random

import pytest
from pyspark.sql.functions import col

from jointstats.llm.queries import redacted_token_counts
from jointstats.llm.secrets import redact_secrets
from jointstats.llm.token_counts import apply_edits, index_tokens
from jointstats.runtime import materialize
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    make_random_text,
    make_edge_case_text,
)

EDITS_TYPE = "array<struct<start long, end long, replacement string>>"


def generate_random_edits(text, seed):
    """Return random non-overlapping edits and the text that results from applying them."""
    rng = random.Random(seed)
    offsets = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 3)))
    edits = [
        (
            start,
            min(end, start + rng.choice([0, 1, 2, 99])),
            make_edge_case_text(rng.random(), size),
        )
        for start, end, size in zip(
            offsets[::2], offsets[1::2], rng.choices([0, 1, 1, 2, 30], k=3)
        )
    ]
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return edits, text


def test_counts_tokens_in_edge_case_rows(documents, vocabulary, tiktoken_ids):
    rows = index_tokens(documents(EDGE_CASE_ROWS), vocabulary).collect()
    expected = [(doc_id, len(tiktoken_ids(text))) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows([(row.doc_id, row.n_tokens) for row in rows], expected)
    assert_extra_columns_intact(rows)


@pytest.mark.parametrize("leaf_pretokens", [1, 3])
def test_counts_are_exact_after_multiple_edit_rounds(
    frame, vocabulary, tiktoken_ids, leaf_pretokens
):
    rows, expected = [], []
    for seed in range(1500):
        text = original_text = make_edge_case_text(seed, seed % 50)
        history = []
        for round_index in range(3):
            edits, text = generate_random_edits(text, f"{seed} {round_index}")
            history.append(edits)
        rows.append((original_text, history))
        expected.append((text, len(tiktoken_ids(text)), len(text)))

    docs_df = frame(f"text string, history array<{EDITS_TYPE}>", *rows).coalesce(2)
    docs_df = index_tokens(docs_df, vocabulary, leaf_pretokens)
    for round_index in range(3):
        docs_df = docs_df.withColumn("edits", col("history")[round_index])
        docs_df = materialize(apply_edits(docs_df, vocabulary, leaf_pretokens))
    assert_rows(
        docs_df.select("text", "n_tokens", col("token_tree.chars")[1]), expected
    )


def test_edit_retokenizes_only_surrounding_text(
    frame, clashing, vocabulary, tiktoken_ids
):
    text = make_random_text(1, 30_000)
    docs_df = clashing(
        frame(
            f"text string, edits {EDITS_TYPE}", (text, [(90_000, 90_004, " it's new ")])
        )
    )
    (row,) = apply_edits(index_tokens(docs_df, vocabulary), vocabulary).collect()
    assert row.text == text[:90_000] + " it's new " + text[90_004:]
    assert row.n_tokens == len(tiktoken_ids(row.text))
    assert 0 < row.recounted_chars < 700
    assert_extra_columns_intact([row])


def test_handles_null_invalid_and_overlapping_edits(frame, vocabulary, tiktoken_ids):
    cases = [
        ("abc", None, "abc"),
        ("abc", [], "abc"),
        (None, None, ""),
        (None, [(0, 0, "new")], "new"),
        ("abc", [None, (None, 1, "x"), (2, 1, "x")], "abc"),
        ("abc", [(-5, 1, "x"), (9, 12, "y")], "xbcy"),
        ("abcdef", [(2, 5, "y"), (1, 3, "x")], "axdef"),
        ("abc", [(1, 1, "y"), (1, 1, "x")], "ayxbc"),
        ("abc", [(0, 3, None)], ""),
    ]
    docs_df = frame(f"text string, edits {EDITS_TYPE}, wanted string", *cases)
    edited_df = apply_edits(index_tokens(docs_df, vocabulary), vocabulary)
    expected = [
        (expected_text, expected_text, len(tiktoken_ids(expected_text)))
        for *_, expected_text in cases
    ]
    assert_rows(edited_df.select("text", "wanted", "n_tokens"), expected)
    assert (
        apply_edits(index_tokens(docs_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_reports_token_counts_before_and_after_redaction(
    spark, sample_dir, sample_texts, tiktoken_ids
):
    redacted_rows = redact_secrets(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).collect()
    expected = [
        (
            row.doc_id,
            len(tiktoken_ids(sample_texts[row.doc_id])),
            len(tiktoken_ids(row.text)),
        )
        for row in redacted_rows
    ]
    counts_df = redacted_token_counts(spark, sample_dir)
    assert_rows(counts_df.select("doc_id", "n_tokens", "n_tokens_edited"), expected)
    assert any(before != after for _, before, after in expected)
