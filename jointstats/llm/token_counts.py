"""Update token counts incrementally after edits, without re-encoding entire texts.

Each text has a segment tree whose leaves are short runs of pre-tokens. Every node stores the
character and token counts of its subtree, so the root holds the totals. The tree is a regular
column: two arrays in heap order, with the root at 1 and the children of `n` at `2n` and `2n + 1`.

The character counts locate the leaves affected by an edit, including the context that pre-token
boundaries depend on. Only those leaves are re-encoded, and their ancestors' sums are updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when, zeroifnull

from jointstats.llm.arrays import (
    list_array,
    sizes_to_offsets,
    ragged_range,
    iter_text_slices,
)
from jointstats.llm.corpus import unique_column_name, valid_utf8_text
from jointstats.llm.vocabulary import BOUNDARY_CONTEXT, Vocabulary

PRETOKENS_PER_LEAF = 32

_CHUNK_BYTES = 8 * 2**20
_TREE_SCHEMA = "struct<chars array<int>, tokens array<int>>"
_EDITS_SCHEMA = "array<struct<start bigint, end bigint, replacement string>>"
_CHARS_ROW = 0


class _EditRegion(NamedTuple):
    """An inclusive range of leaves, as heap indices, and their text after the edits."""

    first: int
    last: int
    text: str


def index_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pretokens_per_leaf: int = PRETOKENS_PER_LEAF,
) -> DataFrame:
    """Add `token_tree` and `n_tokens` columns. Null or empty text has zero tokens."""

    @arrow_udf(_TREE_SCHEMA)
    def token_tree(texts: pa.Array) -> pa.Array:
        return _trees_to_arrow(
            [
                _build_segment_tree(leaves)
                for leaves in _compute_leaf_counts(
                    vocabulary, texts, pretokens_per_leaf
                )
            ]
        )

    indexed_docs = docs.withColumn("token_tree", token_tree(valid_utf8_text()))
    return indexed_docs.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


def apply_edits(
    indexed_docs: DataFrame,
    vocabulary: Vocabulary,
    pretokens_per_leaf: int = PRETOKENS_PER_LEAF,
) -> DataFrame:
    """Apply each row's `edits` and update its `text`, `token_tree` and `n_tokens`.

    `edits` is an array of (start, end, replacement), with code point offsets into the original text
    and an exclusive end. Edits are applied in (start, end) order, with ties kept in input order.
    Offsets are clamped to the text, and a null replacement deletes the span. An edit is skipped if
    it is null, has a null offset, ends before it starts or overlaps an applied edit. Null text is
    edited as an empty string. The added `recounted_chars` column is the number of characters of the
    new text that were re-encoded. The result can be persisted and edited again.
    """

    @arrow_udf(
        f"struct<text string, token_tree {_TREE_SCHEMA}, recounted_chars bigint>"
    )
    def edit(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        return _apply_edits_to_batch(
            vocabulary, pretokens_per_leaf, texts, trees, edits
        )

    edits = col("edits").cast(_EDITS_SCHEMA)
    # Pass nulls for rows without edits to avoid serializing their text and tree to Python.
    udf_args = (
        when(size(edits) > 0, column)
        for column in (valid_utf8_text(), col("token_tree"))
    )
    result_col = unique_column_name(indexed_docs, "edited")
    tree = coalesce(col(result_col).token_tree, "token_tree")
    updates = {
        "text": coalesce(col(result_col).text, valid_utf8_text()),
        "token_tree": tree,
        "n_tokens": tree.tokens[1].cast("long"),
        "recounted_chars": zeroifnull(col(result_col).recounted_chars),
    }
    return (
        indexed_docs.withColumn(result_col, edit(*udf_args, edits))
        .withColumns(updates)
        .drop(result_col)
    )


def _compute_leaf_counts(
    vocabulary: Vocabulary, texts: pa.Array, pretokens_per_leaf: int
) -> list[np.ndarray]:
    """Return the per-leaf character counts (row 0) and token counts (row 1) of each text."""
    leaves = []
    for chunk in iter_text_slices(texts, _CHUNK_BYTES):
        words, codes, sizes = vocabulary.split_to_codes(chunk)
        offsets = sizes_to_offsets(sizes)

        num_leaves = -(-sizes // pretokens_per_leaf)
        relative_starts = (
            ragged_range(np.zeros_like(num_leaves), num_leaves) * pretokens_per_leaf
        )
        # Whitespace splits depend on what follows, so only a text's last leaf may end in it.
        safe_starts = np.append(True, ~vocabulary.ends_in_blank(words)[codes])
        safe_starts[offsets] = True
        safe_starts = np.flatnonzero(safe_starts)
        starts = np.unique(
            safe_starts[
                np.searchsorted(
                    safe_starts, np.repeat(offsets[:-1], num_leaves) + relative_starts
                )
            ]
        )
        starts = starts[starts < len(codes)]

        char_counts = pc.utf8_length(words.cast(pa.string())).to_numpy()
        token_counts = vocabulary.encode(words).value_lengths().to_numpy()
        sums = np.stack(
            [
                np.add.reduceat(counts[codes], starts)
                for counts in (char_counts, token_counts)
            ]
        )
        leaves += np.split(sums, np.searchsorted(starts, offsets[1:-1]), axis=1)
    return leaves


def _build_segment_tree(leaves: np.ndarray) -> np.ndarray:
    num_leaves = leaves.shape[1]
    capacity = 1 << max(num_leaves - 1, 0).bit_length()
    tree = np.zeros((2, 2 * capacity), np.int32)
    tree[:, capacity : capacity + num_leaves] = leaves
    _update_ancestor_sums(tree, capacity, 2 * capacity - 1)
    return tree


def _update_ancestor_sums(tree: np.ndarray, first: int, last: int) -> None:
    """Recompute, in place, the sums of all ancestors of nodes `first` through `last`."""
    while first > 1:
        first, last = first // 2, last // 2
        children = tree[:, 2 * first : 2 * last + 2]
        np.add(children[:, ::2], children[:, 1::2], out=tree[:, first : last + 1])


def _trees_to_arrow(trees: Sequence[np.ndarray]) -> pa.Array:
    sizes = np.array([tree.shape[1] for tree in trees], np.int64)
    sums = np.hstack([np.empty((2, 0), np.int32), *trees])
    return pa.StructArray.from_arrays(
        [list_array(row, sizes) for row in sums], ["chars", "tokens"]
    )


def _find_leaf(char_counts: np.ndarray, position: int) -> tuple[int, int]:
    """Return the index and start offset of the leaf containing `position`, clamped to the text."""
    position = max(0, min(position, char_counts[1] - 1))
    node, start = 1, 0
    while 2 * node < len(char_counts):
        node *= 2
        if position >= start + char_counts[node]:
            node, start = node + 1, start + int(char_counts[node])
    return node, start


def _filter_applicable_edits(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    clamped = [
        (
            *(max(0, min(edit[field], text_length)) for field in ("start", "end")),
            edit["replacement"] or "",
        )
        for edit in edits
        if edit
        and None not in (edit["start"], edit["end"])
        and edit["start"] <= edit["end"]
    ]
    valid_edits = []
    for edit in sorted(clamped, key=lambda edit: edit[:2]):
        if not valid_edits or edit[0] >= valid_edits[-1][1]:
            valid_edits.append(edit)
    return valid_edits


def _splice(
    text: str, start: int, end: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    segments = []
    for edit_start, edit_end, replacement in edits:
        segments += (text[start:edit_start], replacement)
        start = edit_end
    return "".join([*segments, text[start:end]])


def _find_affected_regions(
    text: str, char_counts: np.ndarray, edits: Sequence[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Return the regions around the edits, extended to leaf boundaries the edits cannot affect."""
    first_leaves = [
        _find_leaf(char_counts, start - BOUNDARY_CONTEXT) for start, _, _ in edits
    ]
    last_leaves = [
        _find_leaf(char_counts, end + BOUNDARY_CONTEXT) for _, end, _ in edits
    ]
    group_starts = [
        i for i in range(len(edits)) if i == 0 or first_leaves[i] > last_leaves[i - 1]
    ]
    regions = []
    for group_start, group_end in zip(group_starts, [*group_starts[1:], len(edits)]):
        (first, start), (last, last_start) = (
            first_leaves[group_start],
            last_leaves[group_end - 1],
        )
        edited_text = _splice(
            text, start, last_start + char_counts[last], edits[group_start:group_end]
        )
        regions.append(_EditRegion(first, last, edited_text))
    return regions


def _replace_leaves(
    tree: np.ndarray, changes: Sequence[tuple[_EditRegion, np.ndarray]]
) -> np.ndarray:
    """Replace each region's leaves in place, or rebuild the tree if a region needs more leaves."""
    if all(leaves.shape[1] <= last - first + 1 for (first, last, _), leaves in changes):
        for (first, last, _), leaves in changes:
            tree[:, first : last + 1] = 0
            tree[:, first : first + leaves.shape[1]] = leaves
            _update_ancestor_sums(tree, first, last)
        return tree
    segments, unchanged_start = [], tree.shape[1] // 2
    for (first, last, _), leaves in changes:
        segments += (tree[:, unchanged_start:first], leaves)
        unchanged_start = last + 1
    leaves = np.hstack([*segments, tree[:, unchanged_start:]])
    return _build_segment_tree(leaves[:, leaves[_CHARS_ROW] > 0])


def _apply_edits_to_batch(
    vocabulary: Vocabulary,
    pretokens_per_leaf: int,
    texts: pa.Array,
    trees: pa.Array,
    edits: pa.Array,
) -> pa.Array:
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    new_texts, old_trees, regions = [], [], []
    for row in np.flatnonzero(is_valid):
        text = texts[row].as_py()
        tree = np.stack([sums.values.to_numpy() for sums in trees[row].values()])
        valid_edits = _filter_applicable_edits(edits[row].as_py(), len(text))
        new_texts.append(_splice(text, 0, len(text), valid_edits))
        old_trees.append(tree)
        regions.append(_find_affected_regions(text, tree[_CHARS_ROW], valid_edits))

    # Leaves may grow to twice their initial size before they are split.
    region_texts = pa.array(
        [region.text for row_regions in regions for region in row_regions], pa.string()
    )
    leaves = iter(
        _compute_leaf_counts(vocabulary, region_texts, 2 * pretokens_per_leaf)
    )
    changes = [
        [(region, next(leaves)) for region in row_regions] for row_regions in regions
    ]
    new_trees = list(map(_replace_leaves, old_trees, changes))
    recounted_chars = [
        sum(len(region.text) for region in row_regions) for row_regions in regions
    ]
    results = pa.StructArray.from_arrays(
        [
            pa.array(new_texts, pa.string()),
            _trees_to_arrow(new_trees),
            pa.array(recounted_chars, pa.int64()),
        ],
        ["text", "token_tree", "recounted_chars"],
    )
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
