"""MinHash signatures over word shingles, with a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures are compared in batches, and a pair is
pruned as soon as its posterior probability of meeting the threshold falls below the allowed false negative rate.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wardlight.llm.arrays import pack_rows, splitmix64, struct_column, count_values
from wardlight.llm.words import (
    WHITE_SPACE,
    Words,
    build_normalization_table,
    shingle_hashes,
)

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
# Signatures store one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near-duplicate detection, with a configurable similarity threshold and false negative rate.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document becomes a set of 64-bit hashes of its
    shingles of ``shingle_words`` words; a shorter document has a single shingle. Documents match if the Jaccard
    similarity of their sets is at least ``percent``. Banding and pruning each miss a pair at the threshold at a rate
    of about ``miss_probability``, and more similar pairs far less often. Pairs below the threshold never match.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_hashes: int = 6
    batch_hashes: int = 32
    seed: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_probability < 1
            and 1 <= self.band_hashes <= 8
        ):
            raise ValueError(
                "percent must be in 1..100, miss_probability between 0 and 1, band_hashes in 1..8"
            )

    @cached_property
    def bands(self) -> int:
        """Number of LSH bands needed to miss a pair at the threshold with probability at most ``miss_probability``."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_hashes
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def least_agreements(self) -> dict[int, int]:
        """Minimum matching hashes needed to avoid pruning, keyed by the total hashes compared after each batch.

        Assumes a uniform prior on similarity and splits ``miss_probability`` evenly across the batches.
        """
        n_hashes = self.bands * self.band_hashes
        batch_ends = [*range(self.batch_hashes, n_hashes, self.batch_hashes), n_hashes]
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        meets_threshold = similarity >= min(self.percent / 100, similarity[-1])
        min_matches = {}
        for n_compared in batch_ends:
            n_matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = n_matches * np.log(match_prob) + (
                n_compared - n_matches
            ) * np.log1p(-match_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, meets_threshold].sum(axis=1) / density.sum(axis=1)
            min_matches[n_compared] = int(
                np.argmax(posterior >= self.miss_probability / len(batch_ends))
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.split(texts, _NORMALIZATION_TABLE)
        n_pad = self.shingle_words - 1
        # Zero-pad each text so that a short text still produces one full shingle.
        shingles = shingle_hashes(
            np.insert(words.hashes(), np.repeat(words.offsets[1:], n_pad), 0),
            self.shingle_words,
        )
        starts = words.offsets[:-1] + n_pad * np.arange(len(texts))
        stops = starts + np.maximum(words.counts - n_pad, words.counts > 0)
        return [
            count_values(shingles[start:stop])[0]
            for start, stop in zip(starts, stops, strict=True)
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a `SKETCH_SCHEMA` struct for each text.

        Identical shingle sets have the same 128-bit fingerprint. The fingerprint of an empty set is null.
        """
        sets = self.shingle_sets(texts)
        n_hashes = self.bands * self.band_hashes
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.full((len(sets), n_hashes), 2**32 - 1, np.uint32)
        for shingles, row in zip(sets, min_hashes, strict=True):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (odd_hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(
                        axis=0
                    ),
                    out=row,
                )
        return struct_column(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            ),
            signature=pack_rows(
                splitmix64(min_hashes.astype(np.uint64)).astype(np.uint8)
            ),
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into a uint64 bucket key, returning one row per band."""
        padded = np.zeros((self.bands, len(signatures), 8), np.uint8)
        padded[:, :, : self.band_hashes] = signatures.reshape(
            -1, self.bands, self.band_hashes
        ).swapaxes(0, 1)
        return padded.view(np.uint64)[:, :, 0]

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass the sequential test, as row indices into ``signatures``."""
        n_matches = np.zeros(len(left), np.int32)
        for start, stop in pairwise([0, *self.least_agreements]):
            if not len(left):
                break
            batch = signatures[:, start:stop]
            n_matches += (batch[left] == batch[right]).sum(axis=1, dtype=np.int32)
            keep_mask = n_matches >= self.least_agreements[stop]
            left = left[keep_mask]
            right = right[keep_mask]
            n_matches = n_matches[keep_mask]
        return left, right

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, given its intersection and summed sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )
