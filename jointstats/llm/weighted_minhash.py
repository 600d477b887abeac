"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), with LSH banding.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity. A shingle's random variates are looked up in seeded tables, indexed by different bit
ranges of its hash, so every task uses the same values without regenerating them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from jointstats.llm.arrays import GOLDEN_RATIO_64, list_array

_TABLE_BITS = 12
_SHINGLE_BATCH_SIZE = 512


class ConsistentSampler:
    """Draws `bands * rows` independent samples from a weighted set."""

    def __init__(self, bands: int, rows: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (2**_TABLE_BITS, bands * rows)
        self._bands = bands
        self._steps = rng.gamma(2.0, size=shape).astype(np.float32)
        self._phases = rng.random(shape, np.float32)
        # The sum of two exponential variates is Gamma(2, 1). Combining two tables gives finer
        # resolution in the tail than a single table would.
        self._halves = rng.exponential(size=(2, *shape)).astype(np.float32)
        self._mixers = rng.integers(
            2**64, size=bands * rows, dtype=np.uint64
        ) | np.uint64(1)

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: per sample, a hash of the chosen shingle and its quantised weight."""
        columns = np.arange(len(self._mixers))
        min_scores = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.int64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch_slice = slice(start, start + _SHINGLE_BATCH_SIZE)
            table_rows = (
                shingles[batch_slice] >> np.array([[16], [32], [48]])
                & 2**_TABLE_BITS - 1
            )
            steps = self._steps[table_rows[0]]
            phases = self._phases[table_rows[0]]
            levels = np.floor(np.log(weights[batch_slice, None]) / steps + phases)
            scores = np.log(
                self._halves[0][table_rows[1]] + self._halves[1][table_rows[2]]
            )
            scores -= steps * (levels - phases + 1)
            min_rows = scores.argmin(axis=0)
            batch_signature = shingles[batch_slice][min_rows] + levels[
                min_rows, columns
            ].astype(np.int64)
            signature = np.where(
                scores[min_rows, columns] < min_scores, batch_signature, signature
            )
            min_scores = np.minimum(min_scores, scores[min_rows, columns])
        return signature

    def band_hashes(self, shingles: pa.Array, weights: pa.Array) -> pa.Array:
        """Return one LSH hash per band for each set, using a different hash function per band."""
        weighted_sets = zip(shingles, weights)
        signatures = np.stack(
            [
                self.samples(s.values.to_numpy(), w.values.to_numpy())
                for s, w in weighted_sets
            ]
        )
        mixed = signatures.view(np.uint64) * GOLDEN_RATIO_64
        mixed = (mixed ^ mixed >> np.uint64(32)) * self._mixers
        hashes = (
            mixed.reshape(len(signatures) * self._bands, -1).sum(axis=1).view(np.int64)
        )
        return list_array(hashes, np.full(len(signatures), self._bands))
