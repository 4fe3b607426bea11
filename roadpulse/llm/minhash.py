"""Compute shingle sets and min-max hash signatures for texts (Ji et al., ICDM 2013)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from roadpulse.llm.banding import bands_needed
from roadpulse.llm.words import (
    LOWERCASE_TABLE,
    Words,
    absorb,
    list_array,
    offsets_of,
    apply_text_udf,
    mix64,
    struct_array,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct shingles per text and their 64-bit hashes, concatenated in text order."""
    words = Words.split(texts, LOWERCASE_TABLE)
    word_hashes = np.pad(words.hashes(), (0, width))
    remaining = words.remaining()
    shingles = np.zeros(len(words), np.uint64)
    for offset in range(width):
        absorb(
            shingles, word_hashes[offset : offset + len(words)] * (remaining > offset)
        )

    # A text with fewer words than the shingle width yields a single zero-padded shingle.
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    distinct_mask = np.zeros(len(words), bool)
    for start, count in zip(
        words.bounds[:-1][counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        text_shingles = shingles[start : start + count]
        text_shingles.sort()
        distinct_mask[start] = True
        distinct_mask[start + 1 : start + count] = (
            text_shingles[1:] != text_shingles[:-1]
        )
    return words.total(distinct_mask), shingles[distinct_mask]


def shingle_set(text_col: str, width: int) -> Column:
    """Return an array column of each text's distinct shingle hashes."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sizes, shingles = shingle_sets(texts, width)
        return list_array(sizes, shingles.view(np.int64))

    return apply_text_udf(hash_shingles, "array<long>", text_col)


@dataclass(frozen=True)
class MinMaxHash:
    """An LSH scheme with ``bands`` bands, each holding the minimum and maximum hash under its own permutations.

    The minima of two sets collide with probability equal to their Jaccard similarity, as do the maxima, so each
    permutation yields two values. These are sampled without replacement, which reduces the variance.
    """

    bands: int
    permutations_per_band: int
    seed: int = 0

    @classmethod
    def reaching(
        cls, similarity: float, miss_rate: float, permutations_per_band: int
    ) -> "MinMaxHash":
        """Create a scheme with a false negative probability of about ``miss_rate`` at the given similarity."""
        return cls(
            bands_needed(similarity ** (2 * permutations_per_band), miss_rate),
            permutations_per_band,
        )

    def signatures(self, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute the signatures of non-empty sets, indexed by (band, position in band, set)."""
        n_permutations = self.bands * self.permutations_per_band
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=n_permutations, dtype=np.uint32
            )
            | 1
        )
        hashes = (mix64(shingles) >> 32).astype(np.uint32)
        offsets = offsets_of(sizes)[:-1]
        permuted = np.empty_like(hashes)
        extrema = np.empty((n_permutations, 2, len(sizes)), np.uint32)
        for multiplier, (min_hashes, max_hashes) in zip(multipliers, extrema):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, offsets, out=min_hashes)
            np.maximum.reduceat(permuted, offsets, out=max_hashes)
        return extrema.reshape(self.bands, 2 * self.permutations_per_band, len(sizes))

    def buckets(self, sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute a bucket key for each non-empty set and band by hashing the band's index and values."""
        signatures = self.signatures(sizes, shingles)
        keys = np.repeat(
            mix64(np.arange(self.bands, dtype=np.uint64))[:, None], len(sizes), axis=1
        )
        for i in range(signatures.shape[1]):
            absorb(keys, signatures[:, i])
        return keys.T

    def sketch(self, text_col: str, width: int) -> Column:
        """Return a struct column of ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and LSH ``buckets``.

        A text without words has a null fingerprint and no buckets.
        """

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sizes, shingles = shingle_sets(texts, width)
            non_empty = sizes > 0
            sums = np.zeros((len(sizes), 2), np.uint64)
            sums[non_empty] = np.add.reduceat(
                [shingles, mix64(shingles)], offsets_of(sizes[non_empty])[:-1], axis=1
            ).T
            return struct_array(
                n_shingles=sizes,
                fingerprint=pa.array(
                    [pair.tobytes() for pair in sums], pa.binary(), mask=~non_empty
                ),
                buckets=list_array(
                    non_empty * self.bands,
                    self.buckets(sizes[non_empty], shingles).ravel().view(np.int64),
                ),
            )

        return apply_text_udf(
            compute_sketches,
            "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>",
            text_col,
        )
