"""Token shard file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token IDs are mapped to codes in descending frequency order, and codes are split into one-byte chunks. Level 0 stores
every token's lowest byte, level 1 the next byte of tokens that have one, and so on. Each level except the last has
a continuation bitmap and a rank directory, which map a position in that level to its position in the next.
Any token can therefore be retrieved with a few small reads, without decoding the surrounding tokens.

File layout (little-endian): magic bytes, a four-byte header length, a JSON header that maps each section name
to its NumPy dtype, offset and length, and then the section data.
"""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa

_MAGIC = b"WLDAC\x00\x00\x01"
# Number of bitmap bits per rank directory entry.
_RANK_STEP = 512


def write_shard(
    sink: pa.NativeFile, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write a token shard to ``sink``. ``offsets`` marks the document boundaries in ``token_ids``."""
    frequency = np.bincount(token_ids)
    code_to_id = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    id_to_code = np.zeros(len(frequency), np.min_scalar_type(len(code_to_id)))
    id_to_code[code_to_id] = np.arange(len(code_to_id))
    sections = {
        "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8"),
        "unnamed": doc_ids.is_null().to_numpy(zero_copy_only=False),
        "offsets": offsets.astype("<i8"),
        "id_of_code": code_to_id.astype("<i4"),
    }
    codes, level = id_to_code[token_ids], 0
    while True:
        sections[f"chunks{level}"] = codes.astype(np.uint8)
        has_next_chunk = codes > 0xFF
        if not has_next_chunk.any():
            break
        bitmap = sections[f"bitmap{level}"] = np.packbits(
            has_next_chunk, bitorder="little"
        )
        popcounts = np.add.reduceat(
            np.bitwise_count(bitmap),
            np.arange(0, len(bitmap), _RANK_STEP // 8),
            dtype=np.int64,
        )
        sections[f"ranks{level}"] = (np.cumsum(popcounts) - popcounts).astype("<u4")
        codes = codes[has_next_chunk] >> 8
        level = level + 1

    layout, byte_offset = {}, 0
    for name, values in sections.items():
        layout[name] = [values.dtype.str, byte_offset, len(values)]
        byte_offset += values.nbytes
    header = json.dumps(layout).encode()
    sink.write(_MAGIC + len(header).to_bytes(4, "little") + header)
    for values in sections.values():
        sink.write(values.tobytes())


class ShardReader:
    """Random-access reader for token shards written by `write_shard`."""

    def __init__(self, source: pa.NativeFile) -> None:
        preamble = source.read_at(len(_MAGIC) + 4, 0)
        if not preamble.startswith(_MAGIC):
            raise ValueError("not a token shard")
        header_size = int.from_bytes(preamble[-4:], "little")
        self._source = source
        self._layout = json.loads(source.read_at(header_size, len(preamble)))
        self._body = len(preamble) + header_size

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document IDs and the token offsets of the document boundaries."""
        return pa.array(self._read("doc_ids"), mask=self._read("unnamed")), self._read(
            "offsets"
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``."""
        return self._id_of_code[self._codes(0, start, stop - start)]

    @cached_property
    def _id_of_code(self) -> np.ndarray:
        return self._read("id_of_code")

    def _codes(self, level: int, start: int, count: int) -> np.ndarray:
        codes = self._read(f"chunks{level}", start, count).astype(np.uint32)
        if count and f"bitmap{level}" in self._layout:
            block_idx, bit_offset = divmod(start, _RANK_STEP)
            bitmap = self._read(
                f"bitmap{level}",
                block_idx * _RANK_STEP // 8,
                (bit_offset + count + 7) // 8,
            )
            bits = np.unpackbits(
                bitmap, count=bit_offset + count, bitorder="little"
            ).view(bool)
            rank = int(self._read(f"ranks{level}", block_idx, 1)[0]) + int(
                bits[:bit_offset].sum()
            )
            continuation_indices = np.flatnonzero(bits[bit_offset:])
            codes[continuation_indices] |= (
                self._codes(level + 1, rank, len(continuation_indices)) << 8
            )
        return codes

    def _read(
        self, section: str, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        dtype, offset, length = self._layout[section]
        itemsize = np.dtype(dtype).itemsize
        count = length if count is None else count
        return np.frombuffer(
            self._source.read_at(
                count * itemsize, self._body + offset + start * itemsize
            ),
            dtype,
            count,
        )
