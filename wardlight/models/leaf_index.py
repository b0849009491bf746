"""Bitmap index for finding a row's leaf in every tree of a forest without tree traversal.

Each leaf covers one range per feature. The forest's splits divide each feature into intervals, and each interval has a
bitmap with one bit per leaf, set if the interval lies in that leaf's range. A row's leaves are the bitwise AND of its
intervals' bitmaps, which takes one lookup per feature (based on Lucchese et al., QuickScorer, SIGIR 2015).
"""

from dataclasses import dataclass

import numpy as np

# Index size is quadratic in the number of leaves.
MAX_INDEX_BYTES = 32 * 2**20

_WORD_BITS = 64
# Lookup batch size, small enough for the bitmaps to fit in the CPU cache.
_ROWS_PER_LOOKUP = 128


@dataclass(frozen=True)
class LeafIndex:
    """Per-feature split points (``cuts``) and interval bitmaps (``bits``), plus each bit's leaf value (``values``)."""

    cuts: list[np.ndarray]
    bits: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(
        cls,
        tree_ids: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        value: np.ndarray,
    ) -> "LeafIndex | None":
        """Build an index from each leaf's tree id and feature bounds, or return ``None`` if it would be too large."""
        order = np.argsort(tree_ids)
        tree_ids = tree_ids[order]
        lower_bounds = lower_bounds[order]
        upper_bounds = upper_bounds[order]
        value = value[order]
        # Align each tree to a word boundary so a row has at most one bit set per word.
        bit_positions = (
            np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
        ) % _WORD_BITS
        word_indices = np.cumsum(bit_positions == 0) - 1
        bit_masks = np.uint64(1) << bit_positions.astype(np.uint64)
        num_words = word_indices[-1] + 1
        if num_words * bit_masks.nbytes > MAX_INDEX_BYTES:
            return None
        index = cls([], [], np.zeros((num_words, _WORD_BITS + 1), np.int64))
        index.values[word_indices, bit_positions] = value
        for lower, upper in zip(lower_bounds.T, upper_bounds.T, strict=True):
            split_points = np.unique([lower, upper])
            bit_flips = np.zeros((len(split_points) + 1, num_words), np.uint64)
            for bound in (lower, upper):
                np.bitwise_xor.at(
                    bit_flips,
                    (np.searchsorted(split_points, bound, "right"), word_indices),
                    bit_masks,
                )
            index.cuts.append(split_points)
            index.bits.append(np.bitwise_xor.accumulate(bit_flips, axis=0))
        return index

    def totals(self, points: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each row. All features must be finite."""
        intervals = [
            np.searchsorted(split_points, points[:, feature])
            for feature, split_points in enumerate(self.cuts)
        ]
        word_offsets = np.arange(0, self.values.size, _WORD_BITS + 1)
        sums = np.empty(len(points), np.int64)
        for start in range(0, len(points), _ROWS_PER_LOOKUP):
            batch = slice(start, start + _ROWS_PER_LOOKUP)
            leaf_masks = self.bits[0].take(intervals[0][batch], axis=0)
            for bitmaps, feature_intervals in zip(
                self.bits[1:], intervals[1:], strict=True
            ):
                leaf_masks &= bitmaps.take(feature_intervals[batch], axis=0)
            # Count trailing zeros to locate each word's set bit. A zero word maps to the last slot, which holds 0.
            sums[batch] = self.values.take(
                np.bitwise_count(leaf_masks - np.uint64(1)) + word_offsets
            ).sum(axis=1)
        return sums
