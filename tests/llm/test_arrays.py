"""Chunking and packing inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from jointstats.llm.arrays import (
    binary_array,
    chunks,
    compress_numbers,
    to_byte_buffer,
    unpack,
)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 30))), st.integers(1, 40))
def test_chunks_keep_all_rows_and_end_as_soon_as_they_are_full(weights, limit):
    batches = [pa.record_batch({"n": pa.array(some, pa.int64())}) for some in weights]
    found = [
        one["n"].to_pylist()
        for one in chunks(batches, lambda b: b["n"].to_numpy(), limit)
    ]
    assert sum(found, []) == sum(weights, [])
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in found)
    assert all(sum(chunk) >= limit for chunk in found[:-1])


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_packed_numbers_come_back(numbers):
    assert (
        unpack(
            compress_numbers(np.array(numbers, np.int64), np.int64), np.int64
        ).tolist()
        == numbers
    )


@settings(deadline=None)
@given(st.lists(st.binary()))
def test_the_bytes_of_a_slice_make_the_slice_again(values):
    assert (
        binary_array(*to_byte_buffer(pa.array([b"x", *values])[1:])).to_pylist()
        == values
    )
