"""Build and traverse isolation trees within a single task (Liu, Ting and Zhou, ICDM 2008).

All trees in a forest share one binary heap layout: with ``count`` trees, tree ``t`` has its root at ``count + t``,
and node ``i`` has children ``2i`` and ``2i + 1``. One vectorised NumPy step thus advances every tree by a level.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardlight.models.leaf_index import LeafIndex

LEAF = -1

# Path lengths are summed in this fixed-point unit, so scores do not depend on summation order.
_PATH_LENGTH_UNIT = 2.0**-32

# Traversal batch size, small enough for the rows' positions in all trees to fit in the CPU cache.
_ROWS_PER_TRAVERSAL = 256
# Row count at which the leaf index saves more time than it takes to build.
_MIN_ROWS_FOR_INDEX = 4096


def _reduce_precision(points: np.ndarray) -> np.ndarray:
    """Round ``points`` to 40 significant bits, so means that differ only by summation order compare equal."""
    mantissa, exponent = np.frexp(points)
    return np.nan_to_num(np.ldexp(np.rint(np.ldexp(mantissa, 40)), exponent - 40))


def _expected_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected path length, in fixed-point units, of an unbuilt subtree with ``size`` rows."""
    row_count = np.maximum(size, 2)
    length = np.where(
        size > 2,
        2 * (np.log(row_count - 1) + np.euler_gamma) - 2 * (row_count - 1) / row_count,
        size == 2,
    )
    return np.rint(length / _PATH_LENGTH_UNIT).astype(np.int64)


@dataclass(frozen=True)
class Trees:
    """Isolation trees stored as per-node arrays: ``feature`` index, ``split`` threshold and training sample ``size``."""

    count: int
    sample_size: int
    feature: np.ndarray
    split: np.ndarray
    size: np.ndarray

    @classmethod
    def empty(cls, count: int, sample_size: int) -> "Trees":
        """Allocate a heap for ``count`` trees with a maximum depth of ``ceil(log2(sample_size))``."""
        capacity = count << ((sample_size - 1).bit_length() + 1)
        return cls(
            count,
            sample_size,
            np.full(capacity, LEAF, np.int8),
            np.full(capacity, np.inf),
            np.zeros(capacity, np.int32),
        )

    @classmethod
    def grow(
        cls,
        rows: np.ndarray,
        sample_indices: np.ndarray,
        tree_ids: np.ndarray,
        count: int,
        seed: int,
    ) -> "Trees":
        """Fit a subset of a forest's ``count`` trees, each on the ``rows`` selected by its row of ``sample_indices``.

        Each node picks a non-constant feature and draws a threshold uniformly between its min and max. Random
        draws are indexed by node position, so a tree does not depend on which other trees are fitted with it.
        """
        rng = np.random.default_rng(seed)
        trees = cls.empty(count, sample_indices.shape[1])
        row_indices = sample_indices.ravel()
        rows = _reduce_precision(rows)
        position = np.repeat(count + tree_ids, trees.sample_size)
        feature_draw, split_draw = rng.random((2, len(trees.size) // 2))
        trees.size[count + tree_ids] = trees.sample_size

        for _ in range(trees.max_depth):
            active = np.flatnonzero(trees.size[position] > 1)
            active = active[np.argsort(position[active])]
            position = position[active]
            row_indices = row_indices[active]
            offsets = np.flatnonzero(np.diff(position, prepend=0))
            points = rows.take(row_indices, axis=0)
            low = np.minimum.reduceat(points, offsets)
            high = np.maximum.reduceat(points, offsets)
            candidate_counts = np.cumsum(high > low, axis=1)
            splittable = np.flatnonzero(candidate_counts[:, -1])
            nodes = position[offsets[splittable]]
            candidate_counts = candidate_counts[splittable]
            feature = np.argmax(
                candidate_counts
                > (feature_draw[nodes] * candidate_counts[:, -1])[:, None],
                axis=1,
            )
            low = low[splittable, feature]
            high = high[splittable, feature]
            weight = split_draw[nodes]
            trees.feature[nodes] = feature
            trees.split[nodes] = np.clip(
                low * (1 - weight) + high * weight, low, np.nextafter(high, low)
            )

            is_internal = trees.feature[position] != LEAF
            position = position[is_internal]
            row_indices = row_indices[is_internal]
            position = 2 * position + (
                rows[row_indices, trees.feature[position]] > trees.split[position]
            )
            np.add.at(trees.size, position, np.int32(1))
        return trees

    @property
    def max_depth(self) -> int:
        """The maximum tree depth; roots have depth 0."""
        return (self.sample_size - 1).bit_length()

    def depth_of(self, position: np.ndarray) -> np.ndarray:
        """Return the depth of the nodes at the given heap positions."""
        return np.log2(position // self.count).astype(np.int32)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score, in [-1, 0). Shorter isolation paths give lower scores."""
        points = _reduce_precision(points)
        index = self._index if len(points) >= _MIN_ROWS_FOR_INDEX else None
        total_lengths = index.totals(points) if index else self._walk(points)
        return -np.exp2(
            -total_lengths
            / (self.count * _expected_path_length(np.array(self.sample_size)))
        )

    def _leaves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, depth and path length of every leaf."""
        leaves = np.flatnonzero((self.size > 0) & (self.feature == LEAF))
        depth = self.depth_of(leaves)
        return (
            leaves,
            depth,
            (
                depth / _PATH_LENGTH_UNIT + _expected_path_length(self.size[leaves])
            ).astype(np.int64),
        )

    @cached_property
    def _index(self) -> LeafIndex | None:
        leaves, depth, lengths = self._leaves()
        upper_bounds = np.full(
            (len(leaves), max(int(self.feature.max()), 0) + 1), np.inf
        )
        lower_bounds = -upper_bounds
        for levels_up in range(self.max_depth):
            leaf_indices = np.flatnonzero(depth > levels_up)
            parent, is_right = np.divmod(leaves[leaf_indices] >> levels_up, 2)
            bound_indices = (leaf_indices, self.feature[parent])
            split = self.split[parent]
            lower_bounds[bound_indices] = np.maximum(
                lower_bounds[bound_indices], np.where(is_right, split, -np.inf)
            )
            upper_bounds[bound_indices] = np.minimum(
                upper_bounds[bound_indices], np.where(is_right, np.inf, split)
            )
        return LeafIndex.of(leaves >> depth, lower_bounds, upper_bounds, lengths)

    def _walk(self, points: np.ndarray) -> np.ndarray:
        """Traverse all trees and return each row's total path length."""
        # Leaves have an infinite threshold, so their rows keep going left until the last level.
        leaves, depth, lengths = self._leaves()
        length_by_node = np.zeros(len(self.size), np.int64)
        length_by_node[leaves << (self.max_depth - depth)] = lengths

        feature = np.maximum(self.feature, 0).astype(np.intp)
        total_lengths = np.empty(len(points), np.int64)
        for start in range(0, len(points), _ROWS_PER_TRAVERSAL):
            batch = points[start : start + _ROWS_PER_TRAVERSAL]
            values = batch.ravel()
            row_offsets = np.arange(0, batch.size, batch.shape[1])
            position = np.arange(self.count, 2 * self.count)[:, None]
            for _ in range(self.max_depth):
                goes_right = values.take(
                    feature.take(position) + row_offsets
                ) > self.split.take(position)
                position = position + position + goes_right
            total_lengths[start : start + len(batch)] = length_by_node.take(
                position
            ).sum(axis=0)
        return total_lengths
