"""TF-IDF weighted word shingles, with document frequencies computed over the whole corpus.

Texts are stored as blocks of dictionary-encoded words. Each block pre-aggregates its shingle counts
and shuffles them into buckets by hash range. Each bucket sums the counts and returns the totals in
input order, so hashes need not be sent back and even the most frequent shingle is shuffled only
once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, zeroifnull

from jointstats.llm.arrays import (
    GOLDEN_RATIO_64,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    compress_numbers,
    ragged_range,
    iter_text_chunks,
    unpack,
)
from jointstats.llm.corpus import text_digest, valid_utf8_text
from jointstats.llm.words import split_words, stable_hashes
from jointstats.runtime import MaterializeFn, scratch_tables, get_shuffle_partitions

# Relative tolerance for comparing sums of weights.
ROUNDING_TOLERANCE = 1e-9

_BLOCK_BYTES = 6 * 2**20
_SHINGLES_PER_BUCKET = 1_500_000

_BLOCK_SCHEMA = "keys array<binary>, count int, words long, sizes binary, codes binary, hashes binary"
_COUNTS_SCHEMA = "block long, bucket int, gaps binary, counts binary"
_VECTOR_SCHEMA = "key binary, total double, shingles array<long>, weights array<float>"


@dataclass(frozen=True)
class ShingleWeighting:
    """Configuration for shingling and TF-IDF weighting.

    A shingle is `words` consecutive lowercased words; a shorter text forms a single shingle. Its
    weight is `(1 + ln tf) * idf`. The IDF decreases with `ln df`, from 1 for a shingle in a single
    document to about `idf_floor` for one in every document. Without the floor, the text shared by a
    large cluster of near-duplicates would get almost no weight and the cluster would go undetected.
    """

    words: int = 5
    idf_floor: float = 0.5

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, num_docs: int
    ) -> np.ndarray:
        """Compute TF-IDF weights from the shingles' term and document frequencies."""
        idf = 1 - (1 - self.idf_floor) * np.log(doc_freqs) / math.log(num_docs + 1)
        return ((1 + np.log(term_freqs)) * idf).astype(np.float32)


def build_candidate_vectors(
    docs: DataFrame,
    weighting: ShingleWeighting,
    min_shared_ratio: float,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Build TF-IDF vectors for the distinct texts that are near-duplicate candidates.

    A candidate has at least `min_shared_ratio` of its weight in shingles that also occur in other
    documents; no other text can reach that similarity. Each row has the text digest as `key`, a
    unique `node` ID, the `total` weight, and the hashes and weights of its shared `shingles`.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize_temp:
        texts = docs.select(text_digest().alias("key"), valid_utf8_text().alias("text"))
        blocks = texts.mapInArrow(_build_word_blocks, _BLOCK_SCHEMA)
        blocks = materialize_temp(
            blocks.withColumn("block", monotonically_increasing_id()), "block"
        )
        num_docs, num_words = blocks.agg(
            F.sum("count"), zeroifnull(F.sum("words"))
        ).first()
        buckets = max(
            get_shuffle_partitions(spark), math.ceil(num_words / _SHINGLES_PER_BUCKET)
        )
        doc_freqs = materialize_temp(
            blocks.drop("keys")
            .mapInArrow(
                partial(_count_block_shingles, weighting.words, buckets), _COUNTS_SCHEMA
            )
            .repartitionById(buckets, "bucket")
            .mapInArrow(_sum_bucket_counts, "block long, bucket int, counts binary")
        )

        def vectorize_block(block: pa.Table, bucket_counts: pa.Table) -> pa.Table:
            return _build_tfidf_vectors(
                block, bucket_counts, weighting, num_docs, min_shared_ratio
            )

        cogrouped = blocks.groupBy("block").cogroup(doc_freqs.groupBy("block"))
        vectors = cogrouped.applyInArrow(
            vectorize_block, _VECTOR_SCHEMA
        ).dropDuplicates(["key"])
        return materialize_fn(vectors.withColumn("node", monotonically_increasing_id()))


def _build_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_chunks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        yield pa.record_batch(
            {
                "keys": list_array(block["key"], [len(block)]),
                "count": pa.array([len(block)], pa.int32()),
                "words": [len(words.codes)],
                "sizes": [
                    compress_numbers(np.bincount(words.owners, minlength=len(block)))
                ],
                "codes": [compress_numbers(words.codes)],
                "hashes": [stable_hashes(pc.utf8_lower(words.distinct)).tobytes()],
            }
        )


def _hash_shingles(
    block: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, ...]:
    """Return a block's sorted unique hashes and (doc index, hash index, term frequency) arrays."""
    sizes, codes = (unpack(block[name][0].as_py()) for name in ("sizes", "codes"))
    shingle_counts = np.maximum(sizes - width + 1, 1)
    offsets = sizes_to_offsets(shingle_counts + width - 1)
    word_hashes = np.zeros(offsets[-1], np.uint64)
    vocab_hashes = np.frombuffer(block["hashes"][0].as_py(), np.uint64)
    word_hashes[ragged_range(offsets[:-1], sizes)] = vocab_hashes[codes]
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    unique_hashes, hash_indices = np.unique(
        hashes[ragged_range(offsets[:-1], shingle_counts)], return_inverse=True
    )
    pairs, term_freqs = np.unique(
        sizes_to_segment_ids(shingle_counts) << 32 | hash_indices, return_counts=True
    )
    return unique_hashes, pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


def _count_block_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        unique_hashes, _, hash_indices, _ = _hash_shingles(block, width)
        bucket_ids = (unique_hashes >> np.uint64(32)).astype(np.int64) * buckets >> 32
        splits = np.flatnonzero(np.diff(bucket_ids)) + 1
        deltas = (
            np.diff(part, prepend=np.uint64(0))
            for part in np.split(unique_hashes, splits)
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(splits) + 1),
                "bucket": bucket_ids[np.append(0, splits)].astype(np.int32),
                "gaps": [compress_numbers(part, np.uint64) for part in deltas],
                "counts": [
                    compress_numbers(part)
                    for part in np.split(np.bincount(hash_indices), splits)
                ],
            }
        )


def _sum_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, hashes, counts = [], [], []
    for batch in batches:
        records += batch.select(["block", "bucket"]).to_pylist()
        hashes += (np.cumsum(unpack(blob.as_py(), np.uint64)) for blob in batch["gaps"])
        counts += (unpack(blob.as_py()) for blob in batch["counts"])
    if not records:
        return
    _, hash_indices = np.unique(np.concatenate(hashes), return_inverse=True)
    doc_freqs = np.bincount(hash_indices, np.concatenate(counts))[hash_indices]
    for record, part in zip(
        records, np.split(doc_freqs, np.cumsum([*map(len, counts)]))
    ):
        record["counts"] = compress_numbers(part, np.int64)
    schema = pa.schema(
        {"block": pa.int64(), "bucket": pa.int32(), "counts": pa.binary()}
    )
    yield pa.RecordBatch.from_pylist(records, schema)


def _build_tfidf_vectors(
    block: pa.Table,
    bucket_counts: pa.Table,
    weighting: ShingleWeighting,
    num_docs: int,
    min_shared_ratio: float,
) -> pa.Table:
    unique_hashes, doc_indices, hash_indices, term_freqs = _hash_shingles(
        block, weighting.words
    )
    bucket_freqs = [
        unpack(blob.as_py(), np.int64)
        for blob in bucket_counts.sort_by("bucket")["counts"]
    ]
    doc_freqs = np.concatenate(bucket_freqs)[hash_indices]
    weights = weighting.weights(term_freqs, doc_freqs, num_docs)
    total_weight = np.bincount(doc_indices, weights)
    shared_weight = np.bincount(doc_indices, weights * (doc_freqs > 1))
    is_candidate = shared_weight >= min_shared_ratio * total_weight * (
        1 - ROUNDING_TOLERANCE
    )
    shingle_mask = is_candidate[doc_indices] & (doc_freqs > 1)
    sizes = np.bincount(doc_indices[shingle_mask], minlength=len(total_weight))[
        is_candidate
    ]
    return pa.table(
        {
            "key": block["keys"][0].values.filter(is_candidate),
            "total": total_weight[is_candidate],
            "shingles": list_array(
                unique_hashes[hash_indices[shingle_mask]].view(np.int64), sizes
            ),
            "weights": list_array(weights[shingle_mask], sizes),
        }
    )
