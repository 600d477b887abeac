"""Sample and sort suffixes within a single task.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position
whose k-gram has the lowest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal windows
have their anchors at the same offset, so sorting only the suffixes at anchors, about one position
in ninety, misses no duplicates. Each sampled suffix stores the bytes of all windows it anchors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jointstats.llm.arrays import GOLDEN_RATIO_64, sizes_to_segment_ids, ragged_range

# A hash and a position are packed into 32 bits, which limits how many bytes can be sampled at once.
POSITION_BITS = 18


class WindowLayout(NamedTuple):
    """Sizes derived from the window length."""

    length: int
    lead: int  # Number of bytes, starting at the anchor, covered by all of its windows.
    offsets: int  # Number of possible anchor offsets within a window.
    left: int  # Context columns before the anchor, padded to whole 8-byte keys.
    right: int  # Context columns starting at the anchor, padded to whole 8-byte keys.


class Suffixes(NamedTuple):
    """Sampled suffixes as parallel arrays, with one row per suffix."""

    contexts: (
        np.ndarray
    )  # Bytes of the suffix's windows, aligned at the anchor and zero-padded.
    anchors: np.ndarray  # Start offset of the suffix in its text.
    reaches: np.ndarray  # Distance from the start of the first window to the anchor.
    windows: np.ndarray  # Number of consecutive windows that share the anchor.
    echoes: (
        np.ndarray
    )  # Number of exact copies that immediately follow, as in periodic text.
    id_hashes: np.ndarray
    text_hashes: np.ndarray


def compute_window_layout(length: int) -> WindowLayout:
    """Compute the layout for windows of `length` bytes."""
    lead = max(1, length // 8)
    return WindowLayout(
        length,
        lead,
        length - lead + 1,
        (length - lead) // 8 * 8 + 8,
        -(-length // 8) * 8,
    )


def select_rows(suffixes: Suffixes, rows: np.ndarray) -> Suffixes:
    """Return the suffixes selected by `rows`."""
    return Suffixes(*(column[rows] for column in suffixes))


def concat_suffixes(batches: Sequence[Suffixes]) -> Suffixes:
    """Concatenate batches of suffixes."""
    return Suffixes(*map(np.concatenate, zip(*batches)))


def get_leading_bytes(suffixes: Suffixes, layout: WindowLayout) -> np.ndarray:
    """Return the leading bytes of each suffix as comparable fixed-width byte strings."""
    prefixes = np.ascontiguousarray(
        suffixes.contexts[:, layout.left : layout.left + layout.lead]
    )
    return prefixes.view(f"S{layout.lead}").ravel()


def sample_suffixes(
    data: np.ndarray,
    bounds: np.ndarray,
    segment_metadata: Sequence[np.ndarray],
    layout: WindowLayout,
) -> Suffixes:
    """Sample the suffixes at the window anchors of text segments, each at least one window long.

    `segment_metadata` holds each segment's start offset in its text and the two hashes that
    identify that text.
    """
    padded = np.pad(data, (layout.left, layout.right))
    kgrams = np.ndarray(len(data), "<u8", padded, layout.left, (1,))
    kgram_hashes = kgrams * (GOLDEN_RATIO_64 << np.uint64(64 - 8 * min(8, layout.lead)))
    minimizers = kgram_hashes.view("<u4")[1::2] & np.uint32(2**32 - 2**POSITION_BITS)
    minimizers |= np.arange(len(data), dtype=np.uint32)
    span = 1
    while step := min(span, layout.offsets - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span += step

    stops = bounds[1:] - layout.length + 1
    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    run_bounds = np.sort(np.concatenate([change_points, bounds[:-1], stops]))
    run_starts = run_bounds[:-1]
    window_counts = np.diff(run_bounds)
    segment_ids = np.searchsorted(bounds[:-1], run_starts, "right") - 1
    is_valid = (run_starts < stops[segment_ids]) & (window_counts > 0)
    run_starts, window_counts, segment_ids = (
        run_starts[is_valid],
        window_counts[is_valid],
        segment_ids[is_valid],
    )
    anchors = (minimizers[run_starts] % 2**POSITION_BITS).astype(np.int64)
    anchor_offsets = anchors - run_starts

    width = layout.left + layout.right
    contexts = sliding_window_view(padded, width)[anchors]
    masks = sliding_window_view(
        np.repeat(np.array([0, 255, 0], np.uint8), width), width
    )
    contexts &= masks[width - (layout.left - anchor_offsets)]
    contexts &= masks[
        2 * width - (layout.left - anchor_offsets + window_counts - 1 + layout.length)
    ]

    is_repeat = (
        (np.diff(segment_ids) == 0)
        & (np.diff(anchor_offsets) == 0)
        & (np.diff(window_counts) == 0)
    )
    is_repeat[is_repeat] = (contexts[1:][is_repeat] == contexts[:-1][is_repeat]).all(
        axis=1
    )
    first_rows = np.flatnonzero(np.append(True, ~is_repeat))
    segment_starts, id_hashes, text_hashes = (
        column[segment_ids[first_rows]] for column in segment_metadata
    )
    return Suffixes(
        contexts[first_rows],
        anchors[first_rows] - bounds[segment_ids[first_rows]] + segment_starts,
        anchor_offsets[first_rows],
        window_counts[first_rows],
        np.diff(first_rows, append=len(anchors)) - 1,
        id_hashes,
        text_hashes,
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each iteration splits every unsorted partition three ways around a pivot in its current column.
    The partition equal to the pivot advances to the next column.
    """
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    flat_keys, width = keys.ravel(), keys.shape[1]
    rng = np.random.default_rng(0)
    while (unsorted := (sizes > 1) & (depths < width)).any():
        starts, sizes, depths = starts[unsorted], sizes[unsorted], depths[unsorted]
        rows = order[ragged_range(starts, sizes)]
        values = flat_keys[rows * width + np.repeat(depths, sizes)]
        pivots = np.repeat(
            flat_keys[order[starts + rng.integers(sizes)] * width + depths], sizes
        )
        splits = [
            np.flatnonzero(compare(values, pivots))
            for compare in (np.less, np.equal, np.greater)
        ]
        partition_ids = sizes_to_segment_ids(sizes)
        counts = [
            np.bincount(partition_ids[split], minlength=len(sizes)) for split in splits
        ]
        split_starts = [starts, starts + counts[0], starts + sizes - counts[2]]
        starts, sizes = np.concatenate(split_starts), np.concatenate(counts)
        depths = np.concatenate([depths, depths + 1, depths])
        order[ragged_range(starts, sizes)] = rows[np.concatenate(splits)]
    return order


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of a byte matrix's rows and their longest common prefix (LCP) array."""
    order = multikey_quicksort(
        np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    )
    sorted_strings = strings[order]
    mismatches = sorted_strings[1:] != sorted_strings[:-1]
    lcp = np.zeros(len(order), np.int32)
    lcp[1:] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
    )
    return order, lcp


def find_duplicate_windows(
    suffixes: Suffixes, layout: WindowLayout, keep_all: bool
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Return the suffixes with masks of their locally duplicated windows and first occurrences.

    Both masks have one row per anchor offset and one column per suffix. Unless `keep_all` is set,
    suffixes whose leading bytes are unique are dropped.

    Two windows are equal if their contexts match far enough to the right and left of the anchor.
    Each condition holds within contiguous runs once the suffixes are sorted in that direction.
    """
    order, right_lcp = sort_strings(suffixes.contexts[:, layout.left :])
    shares_prefix = right_lcp >= layout.lead
    keep_mask = shares_prefix | np.append(shares_prefix[1:], False) | keep_all
    suffixes = select_rows(suffixes, order[keep_mask])
    right_lcp = right_lcp[keep_mask]
    order, left_lcp = sort_strings(suffixes.contexts[:, layout.left - 1 :: -1])
    left_ranks = np.argsort(order)

    is_duplicate, is_first = np.zeros((2, layout.offsets, len(order)), bool)
    upper_bounds = suffixes.reaches
    lower_bounds = suffixes.reaches - suffixes.windows
    for offset in range(layout.offsets):
        rows = np.flatnonzero((lower_bounds < offset) & (offset <= upper_bounds))
        right_runs = np.cumsum(right_lcp < layout.length - offset)[rows]
        left_runs = np.cumsum(left_lcp < offset)[left_ranks[rows]]
        group_ids = right_runs << 32 | left_runs
        group_order = np.argsort(group_ids, kind="stable")
        rows = rows[group_order]
        equals_prev = np.diff(group_ids[group_order], prepend=-1, append=-1) == 0
        is_duplicate[offset, rows] = equals_prev[:-1] | equals_prev[1:]
        is_first[offset, rows] = ~equals_prev[:-1]
    return suffixes, is_duplicate, is_first
