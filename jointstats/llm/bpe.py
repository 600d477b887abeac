"""Byte-level BPE encoding and decoding. Encoding uses a global shuffle of distinct words.

1. Texts are split into pre-tokens (words), one block of texts at a time. Each block is
   dictionary-encoded: it stores its distinct words and a word index for every position.
2. The words are hash-partitioned, so each distinct word in the corpus is encoded once, by a single
   task. Even the most frequent word is sent only once per block, which avoids hot keys.
3. The token ids are joined back to the blocks and reassembled by position.

Words and ids are shuffled as one compressed row per block and bucket. The intermediate blocks are
materialized, so a retried task sees the same blocks regardless of input order, and bucketed, so the
positions are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline, monotonically_increasing_id

from jointstats.llm.arrays import (
    binary_array,
    chunks,
    compress,
    decompress,
    list_array,
    sizes_to_offsets,
    compress_numbers,
    group_indices_by_label,
    to_byte_buffer,
    iter_text_chunks,
    unpack,
)
from jointstats.llm.corpus import valid_utf8_text
from jointstats.llm.vocabulary import Vocabulary
from jointstats.llm.words import stable_hashes
from jointstats.runtime import materialize, get_shuffle_partitions

BLOCK_BYTES = 16 * 2**20

_TEXTS_PER_BATCH = 256
_WORDS_PER_STEP = 250_000
# A bucket's cache is cleared when it exceeds this many distinct words, so some may be re-encoded.
_WORDS_REMEMBERED = 2_000_000

_REQUEST_SCHEMA = "bucket int, count int, words binary, lengths binary"
_REQUEST_FIELDS = {
    "bucket": pa.int32(),
    "count": pa.int32(),
    "words": pa.binary(),
    "lengths": pa.binary(),
}
_RESPONSE_SCHEMA = "block bigint, bucket int, ids binary, lengths binary"


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row and return its `doc_id` and `token_ids`, without special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows with null
    or duplicate ids are encoded normally, and other columns are ignored. A text longer than
    `block_bytes` is not split and becomes the last text in its block.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", valid_utf8_text().alias("text")).mapInArrow(
        partial(
            _build_encode_requests,
            vocabulary,
            block_bytes,
            get_shuffle_partitions(docs.sparkSession),
        ),
        f"doc_ids array<{id_type}>, sizes binary, positions binary, buckets binary, "
        f"requests array<struct<{_REQUEST_SCHEMA}>>",
    )
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "block"
    )
    responses = (
        blocks.select("block", inline("requests"))
        .repartitionById(get_shuffle_partitions(docs.sparkSession), "bucket")
        .mapInArrow(partial(_encode_bucket, vocabulary), _RESPONSE_SCHEMA)
    )
    return (
        blocks.drop("requests")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(_reassemble_token_ids, f"doc_id {id_type}, token_ids array<int>")
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes.

    Each task looks up ids in its own copy of the token-to-bytes table, which preserves token order
    without a shuffle. Null and unknown ids are skipped, and a null array decodes to empty bytes.
    """
    token_bytes = vocabulary.token_bytes

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _join_token_bytes(id_lists, token_bytes)

    return decode_udf(token_ids)


def round_trip_digests(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Compute digests to verify the output of `encode` without transferring the decoded bytes.

    `ids_sha256` is the hash of the ids as little-endian 32-bit integers, and `decoded_sha256` is
    the hash of the output of `decode`.
    """
    token_bytes = vocabulary.token_bytes

    @arrow_udf("ids_sha256 string, decoded_sha256 string")
    def digests_udf(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<u4").view(np.uint8)
        id_bytes = binary_array(data, 4 * sizes_to_offsets(_list_lengths(id_lists)))
        columns = [
            pa.array(
                [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]
            )
            for values in (id_bytes, _join_token_bytes(id_lists, token_bytes))
        ]
        return pa.StructArray.from_arrays(columns, ["ids_sha256", "decoded_sha256"])

    return digests_udf(token_ids)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _join_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    data, offsets = to_byte_buffer(token_bytes.take(valid_ids))
    return binary_array(data, offsets[sizes_to_offsets(_list_lengths(id_lists))])


def _build_encode_requests(
    vocabulary: Vocabulary,
    block_bytes: int,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_chunks(batches, block_bytes):
        words, positions, sizes = vocabulary.split_to_codes(block["text"])
        words, positions = _reindex_by_frequency(words, positions)
        bucket_ids = stable_hashes(words) % np.uint64(buckets)
        requests = []
        for bucket, indices in group_indices_by_label(bucket_ids):
            data, offsets = to_byte_buffer(words.take(indices))
            requests.append(
                (
                    bucket,
                    len(indices),
                    compress(data),
                    compress_numbers(np.diff(offsets)),
                )
            )
        yield pa.record_batch(
            {
                "doc_ids": list_array(block["doc_id"], [len(block)]),
                "sizes": [compress_numbers(sizes)],
                "positions": [compress_numbers(positions)],
                "buckets": [compress_numbers(bucket_ids)],
                "requests": pa.array([requests], pa.list_(pa.struct(_REQUEST_FIELDS))),
            }
        )


def _reindex_by_frequency(
    words: pa.Array, codes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Sort words by descending frequency and remap their codes to improve compression."""
    word_counts = pa.table({"uses": np.bincount(codes), "word": words})
    order = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return words.take(order), ranks[codes]


def _encode_bucket(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a stream of requests, caching only the bucket's distinct words and their token ids."""
    cached_words = pa.array([], pa.binary())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for requests in chunks(
        batches, lambda rows: rows["count"].to_numpy(), _WORDS_PER_STEP
    ):
        data = np.concatenate(
            [decompress(blob) for blob in requests["words"].to_pylist()]
        )
        lengths = np.concatenate(
            [unpack(blob) for blob in requests["lengths"].to_pylist()]
        )
        requested_words = binary_array(data, sizes_to_offsets(lengths))
        dict_array = pa.concat_arrays(
            [cached_words, requested_words]
        ).dictionary_encode()
        cached_ids = pa.concat_arrays(
            [cached_ids, vocabulary.encode(dict_array.dictionary[len(cached_words) :])]
        )
        ids = cached_ids.take(dict_array.indices[len(cached_words) :])
        cached_words = dict_array.dictionary
        if len(cached_words) > _WORDS_REMEMBERED:
            cached_words = cached_words[:0]
            cached_ids = cached_ids[:0]

        splits = sizes_to_offsets(requests["count"].to_numpy())[1:-1]
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        yield pa.record_batch(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "ids": [
                    compress_numbers(part) for part in np.split(values, offsets[splits])
                ],
                "lengths": [
                    compress_numbers(part)
                    for part in np.split(np.diff(offsets), splits)
                ],
            }
        )


def _reassemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    ids, lengths = (
        np.concatenate([np.empty(0, np.int32), *map(unpack, answers[name].to_pylist())])
        for name in ("ids", "lengths")
    )
    sizes, positions, bucket_ids = (
        unpack(block[name][0].as_py()) for name in ("sizes", "positions", "buckets")
    )
    ids_by_word = list_array(ids, lengths).take(
        np.argsort(np.argsort(bucket_ids, kind="stable"))
    )
    doc_offsets = sizes_to_offsets(sizes)
    id_lists = []
    for start in range(0, len(sizes), _TEXTS_PER_BATCH):
        batch_offsets = doc_offsets[start : start + _TEXTS_PER_BATCH + 1]
        ids_by_position = ids_by_word.take(
            positions[batch_offsets[0] : batch_offsets[-1]]
        )
        offsets = ids_by_position.offsets.take(batch_offsets - batch_offsets[0])
        id_lists.append(pa.ListArray.from_arrays(offsets, ids_by_position.values))
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "token_ids": pa.chunked_array(id_lists)}
    )
