"""One-bit quantization of randomly rotated vectors, with error bounds (RaBitQ: Gao and Long, 2024).

A unit vector x is randomly rotated and stored as its sign vector s, scaled to unit length, and the correction factor
f = <s, x>. For another rotated unit vector q, <s, q> / f is an unbiased estimate of their cosine c. Its error is
below sqrt(1 - c^2) * sqrt(1 - f^2) / f * z / sqrt(D - 1), except with probability exp(-z^2 / 2). For use as the query
q, each vector is also quantized to one byte per dimension, with stochastic rounding to keep the estimate unbiased.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import pack_rows, struct_column, unpack_rows

CODE_SCHEMA = "signs binary, factor float, levels binary, step float, keys binary"

# Vectors are zero-padded to a multiple of this, since the error bound is too loose in low dimensions.
_PADDING = 64


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast each vector to float64 and scale it exactly by a power of two so that its norm cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm. Vectors must be finite and non-zero."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class RotatedCodes:
    """A RaBitQ quantizer for finding pairs with a cosine similarity of at least ``threshold``.

    Each vector also gets a random-hyperplane LSH key of ``key_bits`` bits for each of the `tables`. For a pair at the
    threshold, ``miss_probability`` bounds both the chance of sharing no key and that of exceeding either error bound.
    """

    threshold: float
    key_bits: int
    miss_probability: float
    seed: int
    _drawn: dict[int, tuple[np.ndarray, ...]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def tables(self) -> int:
        """The number of LSH tables needed to meet ``miss_probability`` for a pair at the threshold."""
        table_miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** self.key_bits
        return (
            math.ceil(math.log(self.miss_probability, table_miss_prob))
            if table_miss_prob
            else 1
        )

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each row of a matrix of finite, non-zero vectors as a `CODE_SCHEMA` struct."""
        rotation, dither, hyperplanes = self._random_parts(vectors.shape[1])
        vectors = normalize_vectors(vectors)
        rotated = vectors @ rotation
        step = np.abs(rotated).max(axis=1) / 126
        hash_bits = (vectors @ hyperplanes > 0).reshape(
            len(vectors), self.tables, self.key_bits
        )
        return struct_column(
            signs=pack_rows(np.packbits(rotated > 0, axis=1)),
            factor=(np.abs(rotated).sum(axis=1) / math.sqrt(len(dither))).astype(
                np.float32
            ),
            levels=pack_rows(
                np.floor(rotated / step[:, None] + dither).astype(np.int8)
            ),
            step=step.astype(np.float32),
            keys=pack_rows(
                (hash_bits @ 2 ** np.arange(self.key_bits)).astype(np.uint32)
            ),
        )

    def estimates(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated pairwise cosines between two batches of codes, and an error margin per left row.

        A pair can be pruned if its estimate falls below the threshold by more than the margin.
        """
        signs = (
            np.unpackbits(unpack_rows(left["signs"], np.uint8), axis=1).astype(
                np.float32
            )
            * 2
            - 1
        )
        factor = left["factor"].to_numpy()[:, None]
        step = right["step"].to_numpy()[:, None]
        padded_dims = signs.shape[1]
        cosines = (
            signs
            / (factor * math.sqrt(padded_dims))
            @ (unpack_rows(right["levels"], np.int8) * step).T
        )
        sign_error = np.sqrt(
            (1 - self.threshold**2) * np.maximum(1 - factor**2, 0) / (padded_dims - 1)
        )
        return (
            cosines,
            math.sqrt(-2 * math.log(self.miss_probability))
            * (sign_error + step.max() / 2)
            / factor,
        )

    def _random_parts(self, dimensions: int) -> tuple[np.ndarray, ...]:
        if dimensions not in self._drawn:
            rng = np.random.default_rng([self.seed, dimensions])
            padded_dims = -(-dimensions // _PADDING) * _PADDING
            q, r = np.linalg.qr(rng.standard_normal((padded_dims, dimensions)))
            hyperplanes = rng.standard_normal((dimensions, self.tables * self.key_bits))
            self._drawn[dimensions] = (
                (q * np.sign(np.diag(r))).T,
                rng.random(padded_dims),
                hyperplanes,
            )
        return self._drawn[dimensions]
