"""Test repeated substring removal against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from jointstats.llm import repeats
from jointstats.llm.queries import repeated_passages
from jointstats.llm.repeats import remove_repeated_substrings
from jointstats.llm.suffix_sort import multikey_quicksort
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_intact,
    make_random_text,
)


def brute_force_remove_repeats(rows, min_length):
    """Yield the document ID, removed byte spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + min_length])
        for t in texts
        for i in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if window_counts[hash(text[i : i + min_length])] > 1:
                removal_mask[i : i + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def check(docs_df, rows, min_length, **options):
    result = remove_repeated_substrings(docs_df, min_length, **options).collect()
    actual = [
        (row.doc_id, [*map(tuple, row.removed)], row.kept_bytes) for row in result
    ]
    assert_rows(actual, brute_force_remove_repeats(rows, min_length))
    assert_extra_columns_intact(result)


@pytest.mark.parametrize("rows", [0, 1, 2000])
def test_multikey_quicksort_orders_rows(rows):
    keys = np.random.default_rng(0).integers(3, size=(rows, 6)).astype(
        np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize("length", [1, 13, 17])
def test_matches_reference_on_binary_alphabet(documents, length):
    rows = [(n, "".join(random.Random(n).choices("a\0", k=3 * n))) for n in range(60)]
    check(documents(rows), rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")], EDGE_CASE_ROWS])
def test_handles_edge_case_rows(documents, rows):
    check(documents(rows), rows, 200)


def test_handles_periodic_text_and_length_document_and_chunk_boundaries(documents):
    passage = make_random_text("passage", 200).encode().hex()
    long_text = make_random_text("pieces", 12_000)
    texts = [
        *(f"<{passage[:199]}>", f"[{passage[:199]}]"),
        *(f"<{passage[300:500]}>", passage[300:500]),
        *(passage[600:750], passage[750:900], passage[600:900]),
        *(
            "a" * 200,
            "b" * 201,
            "x" + "cd " * 30_000 + "y",
            "é" * 150,
            "漢" + make_random_text(2, 20) * 5,
        ),
        *(
            long_text,
            long_text[30_000:33_000],
            passage[1000:1250] + "|" + passage[1000:1250],
        ),
    ]
    rows = list(enumerate(texts))
    check(documents(rows), rows, 200)


@pytest.mark.parametrize(
    ("max_ranges", "bucket_suffixes"), [(8192, 40), (5, 40), (1, 100)]
)
def test_detects_repeats_across_buckets_with_skewed_input(
    documents, monkeypatch, max_ranges, bucket_suffixes
):
    monkeypatch.setattr(repeats, "_MAX_RANGES", max_ranges)
    rng = random.Random(1)

    def make_padding():
        return "".join(rng.choices("abc", k=7))

    rows = [
        (n, make_padding() + "a passage that all texts have" + make_padding())
        for n in range(500)
    ]
    check(documents(rows), rows, 36, bucket_suffixes=bucket_suffixes)


def test_repeated_passages_reports_removal_stats(spark, sample_dir, sample_texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_texts.items()}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, spans, kept_bytes in brute_force_remove_repeats(
            list(sample_texts.items()), 200
        )
    ]
    assert_rows(repeated_passages(spark, sample_dir), expected)
