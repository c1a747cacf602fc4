"""b-bit MinHash signatures of word shingles (Li and König, 2010), for one batch of texts."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.words import (
    TokenizedTexts,
    from_flat_bytes,
    lengths_to_offsets,
    splitmix64,
)

SKETCH_DDL = "n_shingles bigint, digest binary, bands array<bigint>, signature binary"


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A candidate pair matches on all ``band_rows`` min-hashes in at least one of the ``bands``. With
    the defaults, a pair exactly at the threshold shares no band with probability 2e-6, and a pair
    at 0.8 with probability 5e-9. Signatures keep the low ``bits`` of each of the ``minima``
    min-hashes; their false negative rate at the threshold is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    minima: int = 256
    bits: int = 4
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.minima % 64 or self.bands * self.band_rows > self.minima:
            raise ValueError(
                "minima must be a multiple of 64, and enough for all bands"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

        ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields a single
        shingle of all its words.
        """
        words = TokenizedTexts(texts, lower=True)
        starts = np.flatnonzero(
            words.starts_window(self.shingle_words) | (words.positions == 0)
        )
        widths = np.minimum(words.counts, self.shingle_words)[words.owners[starts]]
        hashes = splitmix64(words.run_hashes(starts, widths))
        bounds = np.searchsorted(starts, words.bounds)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return hashes[is_first[:-1]], lengths_to_offsets(is_first)[bounds]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest, band keys and packed signature."""
        shingles, offsets = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        banded = min_hashes[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, -1
        )
        band_keys = banded.sum(axis=2).view(np.int64)
        bit_planes = [
            ((min_hashes >> bit) & 1).astype(np.uint8) for bit in range(self.bits)
        ]
        signatures = np.packbits(np.hstack(bit_planes), axis=1)
        row_offsets = np.arange(len(texts) + 1)
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "bands": pa.ListArray.from_arrays(
                row_offsets * self.bands, band_keys.ravel()
            ),
            "signature": from_flat_bytes(
                signatures.ravel(), row_offsets * signatures.shape[1]
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of min-hashes per text, rehashed so their low bits are independent."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.minima), np.uint64)
        for i, (multiplier, increment) in enumerate(self._permutations):
            np.add(
                np.multiply(values, multiplier, out=permuted), increment, out=permuted
            )
            min_hashes[non_empty, i] = np.minimum.reduceat(permuted, starts)
        return splitmix64(min_hashes | np.arange(self.minima, dtype=np.uint64) << 32)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd (multiplier, increment) pairs that define affine permutations of 32-bit integers."""
        counter = np.arange(1, 2 * self.minima + 1) + 2 * self.minima * self.seed
        return (splitmix64(counter) | 1).astype(np.uint32).reshape(-1, 2)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of every (left, right) pair of signatures.

        Each signature is a row of bytes holding one bit plane per retained bit, so two min-hashes
        differ if they differ in any plane.
        """
        shape = (-1, self.bits, self.minima // 64)
        left, right = (
            side.view(np.uint64).reshape(shape).T.copy() for side in (left, right)
        )
        n_mismatches = np.zeros((left.shape[2], right.shape[2]), np.uint16)
        for left_planes, right_planes in zip(left, right):
            mismatch_mask = left_planes[0][:, None] ^ right_planes[0]
            for left_plane, right_plane in zip(left_planes[1:], right_planes[1:]):
                mismatch_mask |= left_plane[:, None] ^ right_plane
            n_mismatches += np.bitwise_count(mismatch_mask)
        return self._corrected(self.minima - n_mismatches)

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Convert a match count to a Jaccard estimate, correcting for low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)

    @cached_property
    def min_estimate(self) -> float:
        """The cutoff that a pair at the threshold falls below with probability <= ``miss_rate``."""
        n, collision_prob = self.minima, 0.5**self.bits
        p = collision_prob + (1 - collision_prob) * self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return self._corrected(sum(prob <= self.miss_rate for prob in cdf))
