"""MinHash signatures, LSH banding and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014) flips one bit of a bitmap per MinHash sample. Samples shared by two documents
cancel in the XOR of their sketches, so its popcount estimates how many samples differ. For similar
documents, a 64-byte sketch is nearly as accurate as the 1,280-byte signature it is built from.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, greatest, lit, log, zip_with

from kerbstone.llm.words import RaggedArray, mix64


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH buckets and odd sketches for a Jaccard similarity threshold of ``percent``.

    For a pair exactly at the threshold, the probabilities of sharing no band and of exceeding
    ``distance_limit`` are each at most ``miss_rate``. The false negative rate is much lower for
    more similar pairs.
    """

    percent: int = 80
    samples: int = 320
    bits: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100:
            raise ValueError("percent must be between 10 and 100")
        if self.bits <= 0 or self.bits % 64:
            raise ValueError("bits must be a positive multiple of 64")
        if self._bands_needed(1) > self.samples:
            raise ValueError("too few samples for this miss rate")

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The number of bands and rows per band, using as many rows as the miss rate allows."""
        shapes = ((self._bands_needed(rows), rows) for rows in range(32, 0, -1))
        return next(shape for shape in shapes if math.prod(shape) <= self.samples)

    @cached_property
    def distance_limit(self) -> int:
        """The maximum Hamming distance between sketches for a pair to remain a candidate."""
        set_bit_fraction = np.arange(self.bits + 1) / self.bits

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        # Each sample either matches or flips one random bit in each document's sketch.
        match_prob, pmf = self.percent / 100, np.eye(1, self.bits + 1)[0]
        for _ in range(self.samples):
            pmf = match_prob * pmf + (1 - match_prob) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss_rate))

    def sign(self, sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's LSH bucket keys (one per band) and odd sketch (as 64-bit words)."""
        num_sets = len(sets.lengths)
        sample_salts = np.arange(self.samples, dtype=np.uint64) << 32
        samples = mix64(self._minima(sets).astype(np.uint64, order="C") | sample_salts)
        bands, rows = self.band_shape
        buckets = samples[:, : bands * rows].reshape(num_sets, bands, rows).sum(axis=2)
        bit_indices = (samples % self.bits).astype(np.int64) + self.bits * np.arange(
            num_sets
        )[:, None]
        parity = np.bincount(bit_indices.ravel(), minlength=num_sets * self.bits) & 1
        return buckets.view(np.int64), np.packbits(parity).view(np.int64).reshape(
            num_sets, -1
        )

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two sketches; 0 if they are no closer than random."""
        popcounts = zip_with(left, right, lambda a, b: bit_count(a.bitwiseXOR(b)))
        distance = aggregate(popcounts, lit(0), lambda acc, x: acc + x)
        similarity = 1 + self.bits / (4 * self.samples) * log(
            1 - 2 * distance / self.bits
        )
        return greatest(similarity, lit(0.0))

    def _bands_needed(self, rows: int) -> int:
        collision_prob = (self.percent / 100) ** rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def _minima(self, sets: RaggedArray) -> np.ndarray:
        """Return each set's MinHash values. Each permutation multiplies by an odd constant."""
        multipliers = (
            mix64(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes = (sets.values >> 32).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets()[non_empty]
        permuted = np.empty_like(hashes)
        minhashes = np.zeros((self.samples, len(sets.lengths)), np.uint32)
        for minhash_row, multiplier in zip(minhashes, multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            minhash_row[non_empty] = np.minimum.reduceat(permuted, starts)
        return minhashes.T


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the ``left`` and ``right`` sketches."""
    differing_bits = (left[:, None, :] ^ right[None, :, :]).view(np.uint64)
    return np.bitwise_count(differing_bits).sum(axis=2, dtype=np.int32)
