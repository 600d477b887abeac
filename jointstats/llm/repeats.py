"""Exact substring deduplication using a distributed sparse suffix array.

Suffixes are range-partitioned by prefix, using splitters (range boundaries) chosen from a sample.
Each bucket is sorted with multikey quicksort to find its duplicate windows (see `suffix_sort`).
Suffixes with the same prefix share a bucket unless that prefix is a hot key, such as a passage that
appears in a third of the texts. Hot prefixes are salted across several buckets, each of which emits
one copy of every distinct window for a cross-bucket comparison. The result never depends on the
splitters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    sequence,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from jointstats.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    chunks,
    compress,
    decompress,
    list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    compress_numbers,
    group_indices_by_label,
    to_byte_buffer,
    iter_text_chunks,
    unpack,
)
from jointstats.llm.corpus import (
    join_lookup_column,
    document_key,
    short_lived_shuffles,
    unique_column_name,
    text_or_empty,
)
from jointstats.llm.suffix_sort import (
    POSITION_BITS,
    WindowLayout,
    Suffixes,
    find_duplicate_windows,
    concat_suffixes,
    get_leading_bytes,
    sample_suffixes,
    select_rows,
    compute_window_layout,
)
from jointstats.runtime import materialize, scratch_tables, get_shuffle_partitions

MIN_REPEAT_BYTES = 200
SUFFIXES_PER_BUCKET = 50_000

_CHUNK_BYTES = 2**POSITION_BITS // 8
_SAMPLING_BYTES = 5 * _CHUNK_BYTES
_SUFFIXES_PER_FLUSH = 80_000
_SAMPLES_PER_RANGE = 64
# Caps the sample size and splitter count. If more buckets are needed, ranges are hash-partitioned.
_MAX_RANGES = 8192
# Buckets larger than this multiple of the target size are sorted in chunks.
_BUCKET_OVERFLOW_FACTOR = 3

_FINDING_SCHEMA = pa.schema(
    {
        "id_hash": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "context": pa.binary(),
        "columns": pa.list_(pa.int32()),
    }
)
_FINDING_DDL = "id_hash long, text_hash long, start long, end long, context binary, columns array<int>"


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Add `removed`, the maximal spans of repeated bytes, and `kept_bytes`, the remaining text.

    A UTF-8 byte is removed if it is part of a `length`-byte substring that also occurs at another
    position, in the same text or a different one. Every occurrence is removed, including the first.
    Each span has a `start` and an exclusive `end`, and may split a multi-byte character. Duplicate
    rows count as repeats of each other. Texts shorter than `length` are left intact, and null texts
    are treated as empty.
    """
    if not 1 <= length <= _CHUNK_BYTES:
        raise ValueError(f"length must be from 1 to {_CHUNK_BYTES}")
    spark = docs.sparkSession
    shape = compute_window_layout(length)
    text_chunks = _split_into_chunks(docs, length)
    with scratch_tables(spark) as materialize_temp, short_lived_shuffles(spark):
        num_chunks, total_bytes = text_chunks.agg(
            F.count("*"), zeroifnull(F.sum(F.length("text")))
        ).first()
        expected_suffixes = total_bytes * 2 / (shape.offsets + 1)
        num_buckets = max(
            get_shuffle_partitions(spark),
            math.ceil(expected_suffixes / bucket_suffixes),
        )
        splitters = _sample_range_boundaries(
            text_chunks, num_chunks, min(num_buckets, _MAX_RANGES), shape
        )
        buckets_per_range = math.ceil(num_buckets / _MAX_RANGES)
        findings = materialize_temp(
            text_chunks.mapInArrow(
                partial(_partition_suffixes, shape, splitters, buckets_per_range),
                "bucket int, spread boolean, count int, contexts binary, places binary",
            )
            .repartitionById((len(splitters) + 1) * buckets_per_range, "bucket")
            .mapInArrow(
                partial(
                    _find_bucket_repeats,
                    shape,
                    _BUCKET_OVERFLOW_FACTOR * bucket_suffixes,
                ),
                _FINDING_DDL,
            )
        )
        findings = findings.withColumn("key", struct("id_hash", "text_hash"))
        in_bucket_repeats = findings.where(isnotnull("end")).select(
            "key", "start", "end"
        )
        # The set is bounded: a text has fewer distinct spans than bytes, even with duplicate rows.
        spans = materialize(
            in_bucket_repeats.unionByName(_find_cross_bucket_repeats(findings, length))
            .groupBy("key")
            .agg(collect_set(shiftleft("start", 32) + col("end")).alias("removed"))
        )
    joined = join_lookup_column(docs, document_key(), spans, "removed")
    result_col = unique_column_name(joined, "cut")
    return (
        joined.withColumn(
            result_col,
            _remove_spans(text_or_empty().cast("binary"), sort_array("removed")),
        )
        .withColumns(
            {name: col(result_col)[name] for name in ("removed", "kept_bytes")}
        )
        .drop(result_col)
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded-size chunks that overlap so each window is in exactly one chunk."""
    starts = sequence(lit(0), F.length("text") - length, lit(_CHUNK_BYTES))
    chunk = substring("text", col("start") + 1, _CHUNK_BYTES + length - 1)
    return (
        docs.select(
            document_key().alias("key"), text_or_empty().cast("binary").alias("text")
        )
        .where(F.length("text") >= length)
        .select("*", explode(starts).alias("start"))
        .select("start", "key.*", chunk.alias("text"))
    )


def _extract_suffixes(text_chunks: pa.RecordBatch, shape: WindowLayout) -> Suffixes:
    parts = []
    for batch in iter_text_chunks([text_chunks], _SAMPLING_BYTES):
        origins = [batch[name].to_numpy() for name in ("start", "id_hash", "text_hash")]
        parts.append(sample_suffixes(*to_byte_buffer(batch["text"]), origins, shape))
    return concat_suffixes(parts)


def _suffix_random_values(suffixes: Suffixes) -> np.ndarray:
    """Return a pseudorandom 31-bit value per suffix, unrelated to its bytes and stable on retry."""
    partition_id = TaskContext.get().partitionId()
    location_keys = (
        suffixes.id_hashes
        ^ suffixes.text_hashes
        ^ (suffixes.anchors + (partition_id << 32))
    )
    return (location_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(33)).astype(
        np.int64
    )


def _sample_range_boundaries(
    text_chunks: DataFrame, count: int, num_ranges: int, shape: WindowLayout
) -> np.ndarray:
    """Return the prefixes that split a random sample of suffixes into equal-sized ranges."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, _SAMPLING_BYTES):
            suffixes = _extract_suffixes(batch, shape)
            prefixes = pa.array(
                get_leading_bytes(suffixes, shape).tolist(), pa.binary()
            )
            yield pa.record_batch(
                {"lead": prefixes, "draw": _suffix_random_values(suffixes)}
            )

    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sampled_chunks = text_chunks.sample(min(1.0, sample_size / max(count, 1)), seed=0)
    sampled_prefixes = (
        sampled_chunks.mapInArrow(extract_prefixes, "lead binary, draw long")
        .orderBy("draw")
        .limit(sample_size)
    )
    sorted_prefixes = np.sort(
        np.array(sampled_prefixes.toArrow()["lead"].to_pylist(), f"S{shape.lead}")
    )
    return (
        sorted_prefixes[np.arange(1, num_ranges) * len(sorted_prefixes) // num_ranges]
        if len(sorted_prefixes)
        else sorted_prefixes
    )


def _partition_suffixes(
    shape: WindowLayout,
    splitters: np.ndarray,
    lanes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign suffixes to buckets, yielding one compressed row per bucket per flush.

    `lanes` is the number of buckets per range.
    """
    for text_chunks in iter_text_chunks(
        batches, _SUFFIXES_PER_FLUSH * min(shape.offsets, 200) // 2
    ):
        suffixes = _extract_suffixes(text_chunks, shape)
        prefixes = get_leading_bytes(suffixes, shape)
        low, high = (
            np.searchsorted(splitters, prefixes, side) for side in ("left", "right")
        )
        hash_weights = np.cumprod(np.full(shape.lead, GOLDEN_RATIO_64))
        hashes = prefixes.view(np.uint8).reshape(
            -1, shape.lead
        ) @ hash_weights >> np.uint64(33)
        # Equal splitters indicate a hot prefix. The ranges between them are reserved for it.
        num_salts = np.maximum(high - low - 1, 0) * lanes
        buckets = np.where(
            num_salts > 0,
            (low + 1) * lanes
            + _suffix_random_values(suffixes) % np.maximum(num_salts, 1),
            high * lanes + hashes.astype(np.int64) % lanes,
        )
        metadata = np.stack(suffixes[1:])
        bucket_ids, bucket_rows = zip(*group_indices_by_label(buckets))
        yield pa.record_batch(
            {
                "bucket": pa.array(bucket_ids, pa.int32()),
                "spread": [num_salts[rows[0]] > 1 for rows in bucket_rows],
                "count": pa.array(map(len, bucket_rows), pa.int32()),
                "contexts": [compress(suffixes.contexts[rows]) for rows in bucket_rows],
                "places": [
                    compress_numbers(metadata[:, rows], np.int64)
                    for rows in bucket_rows
                ],
            }
        )


def _find_bucket_repeats(
    shape: WindowLayout, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans, plus its distinct windows if they may also occur elsewhere.

    The bucket is processed in chunks of about `most` suffixes.
    """
    needs_cross_check = False
    for packed_batch in chunks(batches, lambda rows: rows["count"].to_numpy(), most):
        contexts = np.concatenate(
            [decompress(blob.as_py()) for blob in packed_batch["contexts"]]
        )
        metadata = [unpack(blob.as_py(), np.int64) for blob in packed_batch["places"]]
        metadata = np.hstack(
            [part.reshape(len(Suffixes._fields) - 1, -1) for part in metadata]
        )
        suffixes = Suffixes(contexts.reshape(metadata.shape[1], -1), *metadata)
        needs_cross_check |= (
            packed_batch["spread"].true_count > 0 or metadata.shape[1] >= most
        )

        periodic = select_rows(suffixes, suffixes.echoes > 0)
        starts = periodic.anchors - periodic.reaches
        ends = starts + periodic.windows * (periodic.echoes + 1) - 1 + shape.length
        yield _build_findings_batch(periodic, slice(None), start=starts, end=ends)

        suffixes, is_repeated, is_first = find_duplicate_windows(
            suffixes, shape, needs_cross_check
        )
        rows, run_bounds = np.nonzero(
            np.diff(is_repeated, axis=0, prepend=False, append=False).T
        )
        rows, min_offsets, max_offsets = (
            rows[::2],
            run_bounds[::2],
            run_bounds[1::2] - 1,
        )
        anchors = suffixes.anchors[rows]
        yield _build_findings_batch(
            suffixes,
            rows,
            start=anchors - max_offsets,
            end=anchors - min_offsets + shape.length,
        )

        if needs_cross_check:
            rows = np.flatnonzero(is_first.any(axis=0))
            width = suffixes.contexts.shape[1]
            window_starts = shape.left - np.nonzero(is_first.T)[1].astype(np.int32)
            yield _build_findings_batch(
                suffixes,
                rows,
                start=suffixes.anchors[rows] - shape.left,
                context=binary_array(
                    suffixes.contexts[rows], np.arange(len(rows) + 1) * width
                ),
                columns=list_array(window_starts, is_first.sum(axis=0)[rows]),
            )


def _build_findings_batch(
    suffixes: Suffixes, rows: np.ndarray | slice, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch whose rows hold either a repeated span or a context and its window offsets."""
    columns |= {
        "id_hash": suffixes.id_hashes[rows],
        "text_hash": suffixes.text_hashes[rows],
    }
    null_columns = {
        field.name: pa.nulls(len(columns["start"]), field.type)
        for field in _FINDING_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _FINDING_SCHEMA)


def _find_cross_bucket_repeats(findings: DataFrame, length: int) -> DataFrame:
    """Find windows that occur in several buckets. Each emits a window once, so no key is hot."""
    start = col("start") + col("column")
    digest = unhex(sha2(substring("context", col("column") + 1, length), 256))
    return (
        findings.select("key", "start", "context", explode("columns").alias("column"))
        .select("key", start.alias("start"), digest.alias("digest"))
        .withColumn("holders", F.count("*").over(Window.partitionBy("digest")))
        .where(col("holders") > 1)
        .select("key", "start", (col("start") + length).alias("end"))
    )


def _remove_spans(text: Column, sorted_spans: Column) -> Column:
    @arrow_udf("struct<removed array<struct<start long, end long>>, kept_bytes binary>")
    def merge_and_remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        text_indices = sizes_to_segment_ids(
            spans.value_lengths().fill_null(0).to_numpy()
        )
        # Pack the row index into the high bits so that spans from different rows never merge.
        starts, ends = (
            positions + (text_indices << 32)
            for positions in divmod(spans.flatten().to_numpy(), 2**32)
        )
        running_max_end = np.maximum.accumulate(np.append(-1, ends))
        first_span_indices = np.flatnonzero(starts > running_max_end[:-1])
        text_indices, starts = divmod(starts[first_span_indices], 2**32)
        ends = running_max_end[np.append(first_span_indices, len(ends))[1:]] % 2**32

        boundaries = np.column_stack([starts, ends]) + offsets[text_indices, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        kept_data = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_counts = np.bincount(text_indices, minlength=len(texts))
        removed = list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_counts
        )
        kept_bytes = binary_array(
            kept_data,
            offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(span_counts)],
        )
        return pa.StructArray.from_arrays(
            [removed, kept_bytes], ["removed", "kept_bytes"]
        )

    return merge_and_remove_spans(text, sorted_spans)
