"""Conversions between Arrow columns and flat NumPy arrays, so tasks avoid Python loops over bytes or words."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed overhead added to each row's size when slicing a batch, which caps the number of rows per slice.
_ROW_BYTES = 256


def bounded_slices(column: pa.Array, target_size: int) -> Iterator[slice]:
    """Split ``column`` into slices of about ``target_size`` bytes or list elements. Values are never split."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // target_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(column)])
    )


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column. Nulls are treated as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_objects(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list. This is 20x faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of ``matrix`` into a binary value, which Spark transfers much faster than an array."""
    return binary_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(column: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a column produced by `pack_rows` into a matrix. The column must have at least one row."""
    return flatten_bytes(column)[0].view(dtype).reshape(len(column), -1)


def list_column(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_column(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct column from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``values`` in ascending order and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
