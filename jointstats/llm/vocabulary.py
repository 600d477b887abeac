r"""A byte-level BPE vocabulary that splits texts into pre-tokens and encodes them as token ids.

Pre-tokens are the matches of the regex that these vocabularies were trained with:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on nearby characters, so a whole batch of texts
can be split with a few vectorised operations.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from jointstats.llm.arrays import (
    binary_array,
    list_array,
    to_byte_buffer,
    iter_text_slices,
)
from jointstats.sources.storage import Folder

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# A boundary between pre-tokens depends on at most this many characters on either side.
BOUNDARY_CONTEXT = 4

# Contraction suffixes that the regex matches after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_LETTER, _NUMBER, _BLANK = 1, 2, 3

# Vectorised merging is quadratic in word length, so longer words use a heap instead.
_SHORT_WORD_BYTES = 48
_WORD_BATCH_SIZE = 2**15
_SPLIT_BYTES = 2**19
_NO_MERGE = np.iinfo(np.int32).max


def load_vocabulary(
    spark: SparkSession, name: str = MULTILINGUAL_RANKS_FILE, folder: str | None = None
) -> Vocabulary:
    """Load a file of `<base64 token> <rank>` lines from `folder` (default: `$TOKENIZER_DIR`)."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    entries = [
        line.split()
        for line in Folder(spark, folder).read_text(name).splitlines()
        if line
    ]
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


class Vocabulary:
    """A BPE vocabulary in which a token's rank is both its id and its merge priority.

    Instances are a few MB in size and are shipped to Spark tasks.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)
        self._kinds = _build_char_class_table()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens of all texts and the pre-token count per text."""
        data, offsets = to_byte_buffer(texts)
        num_bytes = len(data)
        char_classes = self._byte_kinds(data)
        is_text_start = np.zeros(num_bytes + 3, bool)
        is_text_start[offsets] = True
        is_boundary = is_text_start.copy()
        class_changes = char_classes[1:] != char_classes[:-1]
        is_boundary[1:num_bytes] |= class_changes & (data[:-1] != ord(" "))

        # Split the last whitespace character before a word from its run. It spans up to three bytes.
        whitespace_starts = np.flatnonzero(
            class_changes & (char_classes[:-1] == _BLANK) & ~is_text_start[1:num_bytes]
        )
        for _ in range(2):
            whitespace_starts -= data[whitespace_starts] & 0xC0 == 0x80
        is_boundary[whitespace_starts] = True

        apostrophes = np.flatnonzero(is_boundary[:num_bytes] & (data == ord("'")))
        lookahead = np.pad(data, (0, 3))
        lookahead[offsets] = 0
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[lookahead[matches + i] == byte]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.diff(
            np.searchsorted(boundaries, offsets)
        )

    def split_to_codes(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Run `split` in batches and dictionary-encode the output to limit memory use.

        Returns the distinct pre-tokens, the code of each occurrence and the count per text.
        """
        encoded_batches, counts = [], []
        for batch in iter_text_slices(texts, _SPLIT_BYTES):
            pre_tokens, batch_counts = self.split(batch)
            encoded_batches.append(pre_tokens.dictionary_encode())
            counts.append(batch_counts)
        unified_chunks = pa.chunked_array(encoded_batches).unify_dictionaries().chunks
        codes = np.concatenate([chunk.indices.to_numpy() for chunk in unified_chunks])
        return unified_chunks[0].dictionary, codes, np.concatenate(counts)

    def ends_in_blank(self, words: pa.Array) -> np.ndarray:
        """Return whether each pre-token ends in whitespace."""
        data, offsets = to_byte_buffer(words)
        return self._byte_kinds(data)[offsets[1:] - 1] == _BLANK

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each pre-token as token ids, merging the leftmost lowest-rank pair first."""
        data, offsets = to_byte_buffer(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        whole_word_ids = pc.index_in(words, self.token_bytes).fill_null(-1).to_numpy()
        # The buffer has one slot per byte, and each word's token ids fill its leading slots.
        token_ids = np.full(len(data), -1, np.int32)
        token_ids[starts] = whole_word_ids
        token_counts = np.ones(len(words), np.int64)

        short_rows = np.flatnonzero(
            (whole_word_ids < 0) & (lengths <= _SHORT_WORD_BYTES)
        )
        for batch in np.split(
            short_rows, range(_WORD_BATCH_SIZE, len(short_rows), _WORD_BATCH_SIZE)
        ):
            max_length = lengths[batch].max(initial=0)
            active_rows = batch[:0]
            symbols = np.empty((0, max_length), np.int64)
            # Each iteration merges one pair per word, shortening the word by one symbol.
            for width in range(max_length, 1, -1):
                new_rows = batch[lengths[batch] == width]
                byte_ids = self._byte_ids[
                    data[starts[new_rows, None] + np.arange(width)]
                ]
                active_rows = np.append(active_rows, new_rows)
                symbols = np.vstack([symbols, byte_ids])
                is_done, merged_symbols = self._merge_once(symbols)
                token_ids[starts[active_rows[is_done], None] + np.arange(width)] = (
                    symbols[is_done]
                )
                token_counts[active_rows[is_done]] = width
                active_rows = active_rows[~is_done]
                symbols = merged_symbols

        for row in np.flatnonzero((whole_word_ids < 0) & (lengths > _SHORT_WORD_BYTES)):
            merged_ids = self._merge_all(
                self._byte_ids[data[offsets[row] : offsets[row + 1]]].tolist()
            )
            token_ids[starts[row] : starts[row] + len(merged_ids)] = merged_ids
            token_counts[row] = len(merged_ids)
        return list_array(token_ids[token_ids >= 0], token_counts)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of its character. `data` must be valid UTF-8."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data > 0x7F)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_classes[non_ascii] = np.repeat(
            self._kinds[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return char_classes

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of rows with no mergeable pair, and the other rows after one merge."""
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )
        rows = np.arange(len(symbols))
        merge_pos = ranks.argmin(axis=1)
        merged_symbols = np.where(
            np.arange(pairs.shape[1]) < merge_pos[:, None],
            symbols[:, :-1],
            symbols[:, 1:],
        )
        merged_symbols[rows, merge_pos] = merged_ids = ranks[rows, merge_pos]
        return merged_ids == _NO_MERGE, merged_symbols[merged_ids != _NO_MERGE]

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _merge_all(self, symbols: list[int]) -> list[int]:
        """Apply all merges to one word using a min-heap and a doubly linked list.

        The sentinel -1 marks both ends of the list and any removed nodes.
        """
        symbols = [-1, *symbols, -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._merges.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(symbols) - 1)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = rank, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol >= 0]


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = binary_array(data, offsets).cast(pa.string())
    char_classes = np.zeros(len(code_points), np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _BLANK: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        char_classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four ASCII information separators as whitespace, but the regex does not.
    char_classes[0x1C:0x20] = 0
    return char_classes
