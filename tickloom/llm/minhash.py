"""Circulant MinHash (Li and Li, 2022), which computes a full signature from two permutations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.words import mix64

_ELEMENT_BATCH_SIZE = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash LSH scheme. The default false negative rate is about 3e-7 at similarity 0.8."""

    n_bands: int = 64
    band_rows: int = 7
    universe_bits: int = 20
    seed: int = 0

    def miss_chance(self, similarity: float) -> float:
        return (1 - similarity**self.band_rows) ** self.n_bands

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature: entry k is the minimum ``second[(first[x] + k) % size]`` over x.

        An element's values for all shifts are contiguous in memory, so they cost one short copy
        rather than one hash each.
        """
        first, shifted = permutations(self)
        indices = first[hashes >> (64 - self.universe_bits)]
        minima = np.full(shifted.shape[1], len(first), dtype=shifted.dtype)
        for start in range(0, len(indices), _ELEMENT_BATCH_SIZE):
            np.minimum(
                minima,
                shifted[indices[start : start + _ELEMENT_BATCH_SIZE]].min(0),
                out=minima,
            )
        return minima

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per signature and band, hashed from the band's index and values."""
        bands = signatures.reshape(len(signatures), self.n_bands, self.band_rows)
        keys = mix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + bands[:, :, row])
        return keys.view(np.int64)


@cache
def permutations(scheme: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second with one column per circular shift."""
    rng = np.random.default_rng(scheme.seed)
    size = 1 << scheme.universe_bits
    first, second = (rng.permutation(size).astype(np.uint32) for _ in range(2))
    length = scheme.n_bands * scheme.band_rows
    return first, sliding_window_view(np.resize(second, size + length - 1), length)
