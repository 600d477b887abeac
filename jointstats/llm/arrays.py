"""Executor-side NumPy and Arrow helpers for ragged arrays, chunking and compression."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

# Per-row overhead added to each text's size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

# 2^64 divided by the golden ratio: an odd multiplier that mixes every bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a `(label, indices)` pair for each distinct label, in ascending label order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def chunks(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks, ending each at the row where its total size reaches `limit`."""
    buffered, threshold = [], limit
    for batch in filter(len, batches):
        cumulative_sizes = np.cumsum(size_fn(batch), dtype=np.int64)
        start = 0
        while (stop := int(np.searchsorted(cumulative_sizes, threshold)) + 1) <= len(
            batch
        ):
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered = []
            start = stop
            threshold = cumulative_sizes[stop - 1] + limit
        if start < len(batch):
            buffered.append(batch[start:])
        threshold -= cumulative_sizes[-1]
    if buffered:
        yield pa.concat_batches(buffered)
    # Python workers are reused across tasks, so release the memory Arrow would otherwise retain.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with about `size` bytes in the `text` column."""
    return chunks(
        batches,
        lambda rows: pc.binary_length(rows["text"]).to_numpy() + ROW_BYTES,
        size,
    )


def iter_text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` bytes, without splitting individual texts."""
    return (
        chunk["text"]
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], size)
    )


def compress(data: np.ndarray) -> bytes:
    """Compress an array with zstd, adding the entropy coding Spark's default shuffle codec lacks."""
    return zstandard.compress(data.tobytes(), 1)


def decompress(blob: bytes) -> np.ndarray:
    """Decompress the output of `compress` into a byte array."""
    return np.frombuffer(zstandard.decompress(blob), np.uint8)


def compress_numbers(numbers: np.ndarray, dtype: DTypeLike = np.int32) -> bytes:
    """Compress numbers, grouping bytes by significance so that small values compress well."""
    flat = np.ascontiguousarray(numbers, dtype).ravel()
    return compress(flat.view(np.uint8).reshape(-1, flat.itemsize).T)


def unpack(blob: bytes, dtype: DTypeLike = np.int32) -> np.ndarray:
    """Decompress the output of `compress_numbers` into a 1-D array."""
    byte_planes = decompress(blob).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(byte_planes, axis=1).view(dtype).ravel()
