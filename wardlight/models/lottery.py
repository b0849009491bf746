"""Deterministic bottom-k sampling of training windows for each tree of a forest.

Each window's key is hashed with each tree id, and a tree samples the windows with the lowest hashes. Samples are
therefore uniform over all windows, independent of each other, and unaffected by partitioning. Rows whose hash is far
above the expected cutoff are filtered out before the shuffle, and tasks rank the remaining candidates.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from wardlight.schema import WINDOW_KEY

# The XXH64 primes and the seed used by Spark's xxhash64.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_SEED = np.array([42], np.uint64)


def window_sampling_hash(seed: int) -> Column:
    """Return a seeded hash of the window key, from which the per-tree hashes are derived."""
    return xxhash64(lit(seed), *WINDOW_KEY)


def is_sample_candidate(
    tree_id: Column, num_windows: Column | int, sample_size: int
) -> Column:
    """Return whether the per-tree hash of a row's ``draw`` may be in the lowest ``sample_size`` of ``num_windows``.

    The oversampling margin keeps the probability of a tree getting too few rows below 1e-18.
    """
    tree_hash = shiftrightunsigned(xxhash64(tree_id.cast("long"), "draw"), 1)
    return (
        tree_hash / 2.0**63 * num_windows
        <= sample_size + 9 * math.sqrt(sample_size) + 40
    )


def select_sample_indices(
    window_hashes: np.ndarray, tree_ids: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return each tree's sample as indices into ``window_hashes``."""
    if len(window_hashes) <= sample_size:
        return np.tile(np.arange(len(window_hashes)), (len(tree_ids), 1))
    # Copy each sample immediately, since a view would keep the tree's full argpartition result in memory.
    samples = np.empty((len(tree_ids), sample_size), np.intp)
    for sample, seed in zip(
        samples, _xxhash64(tree_ids, _SPARK_SEED)[:, None], strict=True
    ):
        sample[:] = np.argpartition(_xxhash64(window_hashes, seed), sample_size)[
            :sample_size
        ]
    return samples


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of each long. Recomputing hashes in a task is cheaper than shuffling them."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> (64 - shift)

    lane = (
        rotate_left(values.astype(np.int64).view(np.uint64) * _XXHASH_PRIMES[1], 31)
        * _XXHASH_PRIMES[0]
    )
    state = (
        rotate_left((seed + _XXHASH_PRIMES[4] + 8) ^ lane, 27) * _XXHASH_PRIMES[0]
        + _XXHASH_PRIMES[3]
    )
    state = (state ^ state >> 33) * _XXHASH_PRIMES[1]
    state = (state ^ state >> 29) * _XXHASH_PRIMES[2]
    return state ^ state >> 32
