"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import struct

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jointstats.llm import bpe
from jointstats.llm.bpe import decode, encode
from jointstats.llm.queries import bpe_round_trip
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SPLIT_PATTERN,
    EDGE_CASE_FRAGMENTS,
    make_random_text,
    make_edge_case_text,
)

TEXTS = st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
ASSIGNED_CHARACTERS = st.characters(exclude_categories=("Cn", "Cs"))


@settings(deadline=None, max_examples=300)
@given(TEXTS | st.lists(st.text(ASSIGNED_CHARACTERS)))
def test_pre_tokenization_matches_split_pattern(vocabulary, texts):
    pre_tokens, counts = vocabulary.split(pa.array(texts, pa.string()))
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert pre_tokens.cast(pa.string()).to_pylist() == sum(expected, [])
    assert counts.tolist() == [len(matches) for matches in expected]


def test_character_classes_match_tiktoken_for_all_code_points(vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, prefix in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")):
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        _, counts = vocabulary.split(pa.array([prefix + char for char in characters]))
        class_chars = "".join(
            char for char, count in zip(characters, counts) if count == 1
        )
        assert class_chars == encoding.decode(
            encoding.encode_ordinary("".join(characters))
        )


def test_merges_match_tiktoken_across_word_lengths(vocabulary, tiktoken_ids):
    letters = make_random_text(1, 3000).replace(" ", "")
    words = [letters[size : 2 * size] for size in (*range(1, 120), 5000)]
    words += [char * size for char in "a.漢 " for size in (2, 3, 7, 48, 49, 1001)]
    actual = vocabulary.encode(pa.array(words).cast(pa.binary())).to_pylist()
    assert actual == [tiktoken_ids(word) for word in words]


@pytest.mark.parametrize("block_bytes", [100, 2**24])
def test_edge_case_rows_round_trip(documents, vocabulary, tiktoken_ids, block_bytes):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|>"),
        *((n, make_edge_case_text(n, 40)) for n in range(2, 20)),
    ]
    encoded = encode(documents(rows), vocabulary, block_bytes)
    result = encoded.withColumn("bytes", decode(col("token_ids"), vocabulary))
    assert_rows(
        result, [(n, tiktoken_ids(text), (text or "").encode()) for n, text in rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, ""), (None, None)]])
def test_encode_handles_empty_table_and_empty_or_null_text(documents, vocabulary, rows):
    assert_rows(
        encode(documents(rows), vocabulary), [(doc_id, []) for doc_id, _ in rows]
    )


def test_invalid_utf8_becomes_replacement_character(frame, vocabulary, tiktoken_ids):
    # The corrupt input is synthetic.
    corrupt_df = frame("doc_id long, text binary", (1, b"ab\xffcd"))
    encoded = encode(
        corrupt_df.withColumn("text", col("text").cast("string")), vocabulary
    )
    assert_rows(encoded, [(1, tiktoken_ids("ab\ufffdcd"))])


def test_encode_recovers_from_lost_shuffle_output(
    spark, documents, vocabulary, tiktoken_ids
):
    rows = [(n, make_random_text(n, 30)) for n in range(200)]
    encoded = encode(documents(rows).repartition(5), vocabulary, block_bytes=4000)
    encoded.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(encoded, [(doc_id, tiktoken_ids(text)) for doc_id, text in rows])


def test_word_cache_eviction_does_not_change_encoding(
    documents, vocabulary, tiktoken_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_WORDS_PER_STEP", 20)
    monkeypatch.setattr(bpe, "_WORDS_REMEMBERED", 50)
    rows = [(n, make_random_text(n % 30, 50)) for n in range(90)]
    encoded = encode(documents(rows), vocabulary, block_bytes=1000)
    assert_rows(encoded, [(doc_id, tiktoken_ids(text)) for doc_id, text in rows])


def test_decode_skips_null_and_unknown_ids(frame, vocabulary, tiktoken_ids):
    (known_id,) = tiktoken_ids("the")
    ids_df = frame(
        "ids array<int>", (None,), ([],), ([-1, known_id, None, 10**6, known_id],)
    )
    assert_rows(
        ids_df.select(decode(col("ids"), vocabulary)), [(b"",), (b"",), (b"thethe",)]
    )


def test_job_returns_digests_of_token_ids_and_text(
    spark, sample_dir, sample_texts, tiktoken_ids
):
    def get_count_and_digests(text):
        ids = tiktoken_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, *get_count_and_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert_rows(bpe_round_trip(spark, sample_dir), expected)
