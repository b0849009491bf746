"""Vectorized word splitting, word hashing and shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import (
    binary_column,
    sliding_uint64,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_normalization_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. Text ``i`` spans word indices ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, normalization_table: bytes) -> "Words":
        """Split ``texts`` into words using a table from `build_normalization_table`. Null texts produce no words."""
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.frombuffer(data.tobytes().translate(normalization_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        hashes = splitmix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(tail_chunks + byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        lengths = self.lengths[indices]
        return binary_column(
            self.data[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        ).cast(pa.string())


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash every run of ``shingle_size`` consecutive words, including runs that cross text boundaries."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = np.full(num_shingles, shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_shingles]
    return splitmix64(hashes)
