"""Binary vector quantization and multi-index hashing for Hamming radius search.

The codes come from iterative quantization (Gong and Lazebnik, 2011). The index follows Norouzi
et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from claimloom.llm.texts import lengths_to_offsets

_MAX_BITS = 64
_ROTATION_STEPS = 30


class Quantizer(NamedTuple):
    """Binary quantizer with one bit per direction: the sign of the centred vector's projection."""

    centre: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> "Quantizer":
        """Compute the principal components and rotate them to minimize quantization error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        centred /= np.abs(centred).max() or 1
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_BITS:]
        projected = centred @ components
        bits = components.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits))).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = u @ vh
        return cls(centre, components @ rotation)

    @property
    def bits(self) -> int:
        """The code length: 64, or the number of dimensions if that is smaller."""
        return self.directions.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each row as an unsigned integer."""
        signs = (vectors - self.centre) @ self.directions > 0
        return signs @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))


class MultiIndex:
    """Index with one hash table per code substring, sized to average a few codes per bucket."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self._codes = codes
        num_tables = -(-bits // max(4, len(codes).bit_length() - 3))
        self._tables = []
        for start, end in pairwise(
            bits * n // num_tables for n in range(num_tables + 1)
        ):
            width = end - start
            keys = (codes >> np.uint64(start)).astype(np.int64) & (1 << width) - 1
            bounds = lengths_to_offsets(np.bincount(keys, minlength=1 << width))
            self._tables.append((start, width, bounds, np.argsort(keys)))

    def within(self, code: int, radius: int) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``.

        ``radius + 1`` is split into per-substring limits. By the pigeonhole principle, a match has
        a distance below the limit in at least one substring, so only those buckets are probed.
        """
        matches = []
        for table_index, (start, width, bounds, indices) in enumerate(self._tables):
            limit = (radius + 1 + table_index) // len(self._tables)
            buckets = _bit_flip_masks(width, limit) ^ (code >> start & (1 << width) - 1)
            starts = bounds[buckets]
            sizes = bounds[buckets + 1] - starts
            offsets = lengths_to_offsets(sizes)
            candidates = indices[
                np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
            ]
            distances = np.bitwise_count(self._codes[candidates] ^ np.uint64(code))
            matches.append(candidates[distances <= radius])
        sorted_matches = np.sort(np.concatenate(matches))
        return sorted_matches[np.diff(sorted_matches, prepend=-1) > 0]


@cache
def _bit_flip_masks(width: int, limit: int) -> np.ndarray:
    """Return all ``width``-bit masks with fewer than ``limit`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) < limit)
