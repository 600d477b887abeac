"""ASCII whitespace tokenisation, with dictionary encoding and hashing of words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    distinct: pa.Array
    codes: np.ndarray  # Index of each word in `distinct`.
    owners: np.ndarray  # Index of each word's source text.


def split_words(texts: pa.Array) -> Words:
    """Split texts on spaces, tabs and ASCII line breaks, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return Words(
        encoded.dictionary,
        codes[non_empty],
        pc.list_parent_indices(tokens).to_numpy()[non_empty],
    )


def stable_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
