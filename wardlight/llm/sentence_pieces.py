"""SentencePiece encoding and decoding for unigram and BPE models.

The ``sentencepiece`` library supplies only the vocabulary and its normalisation rules. `PieceLattice` segments the
words. Encoding and decoding are narrow transformations: there is no shuffle, and a failed task is simply retried.
"""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.llm.arrays import (
    to_python_objects,
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)
from wardlight.llm.piece_lattice import PieceLattice
from wardlight.llm.tasks import (
    broadcast_model,
    sliced_udf,
    iter_text_slices,
    use_small_batches,
)
from wardlight.llm.tokenizing import ENCODER_SLICE_BYTES, Encoder

# The character that represents a space in a piece.
_SPACE_MARK = "▁"
# Protobuf field numbers and enum values used in the model file.
_PIECE, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5
# Score per byte, excluding the first, of a user-defined unigram piece. Learned pieces have negative scores.
_USER_BONUS = 0.1
# Matches the surrogates that the "surrogateescape" error handler emits for invalid UTF-8 bytes.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec(Encoder):
    """Encoder and decoder for a SentencePiece model. BPE models must not contain pieces marked as unused.

    When unigram segmentations have equal scores, such as the same pieces in a different order, floating-point
    rounding breaks the tie. The result may differ from the library's.
    """

    def __init__(self, model_file: bytes) -> None:
        super().__init__()
        model_type, piece_types = _read_model_and_piece_types(model_file)
        model = self._model = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        self._unknown = model.unk_id()
        self._piece_ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        inner_forms, initial_forms = [], []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            initial_form = inner_form = model.decode([piece_id]).encode()
            if model.is_byte(piece_id):
                initial_form = inner_form = bytes.fromhex(piece[3:5])
                self._byte_ids[initial_form[0]] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                inner_form = piece.encode()
                if piece_types[piece_id] != _UNUSED:
                    self._piece_ids[piece] = piece_id
            initial_forms.append(initial_form)
            inner_forms.append(inner_form)
        # Decoded bytes by id: the mid-text forms, then the start-of-text forms, which omit the dummy prefix space.
        self._spellings = pa.array(inner_forms + initial_forms, pa.large_binary())
        self._is_written = np.array([bool(form) for form in inner_forms])
        self._lattice = self._build_lattice(model_type, piece_types)
        self._within_piece = np.zeros((256, 256), bool)
        for piece in map(str.encode, self._piece_ids):
            self._within_piece[list(piece[:-1]), list(piece[1:])] = True
        if not self._byte_ids:
            # Consecutive unknown characters encode as a single token.
            self._within_piece[
                :, [byte for byte in range(128) if chr(byte) not in self._piece_ids]
            ] = True

    def _build_lattice(
        self, model_type: int, piece_types: list[int | None]
    ) -> PieceLattice:
        learned_scores, user_defined_scores = {}, {}
        for piece, piece_id in self._piece_ids.items():
            if piece_types[piece_id] == _USER_DEFINED:
                user_defined_scores[piece] = _USER_BONUS * (
                    len(self._model.id_to_piece(piece_id).encode()) - 1
                )
            else:
                learned_scores[piece] = self._model.get_score(piece_id)
        if model_type == _BPE:
            return PieceLattice(
                learned_scores, merging=True, reserved=user_defined_scores
            )
        return PieceLattice(learned_scores | user_defined_scores, merging=False)

    def safe_cuts(self, data: np.ndarray, split_offsets: np.ndarray) -> np.ndarray:
        return ~self._within_piece[data[split_offsets - 1], data[split_offsets]]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._model.normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return super().encode(pa.array(normalized, pa.large_string()))

    def encode_parts(self, parts: pa.Array) -> pa.ListArray:
        ids = []
        offsets = [0]
        sort_indices = pc.sort_indices(parts).to_numpy()
        for pieces in self._lattice.divide(to_python_objects(parts.take(sort_indices))):
            for piece in pieces:
                if piece in self._piece_ids:
                    ids.append(self._piece_ids[piece])
                elif self._byte_ids:
                    ids += [self._byte_ids[byte] for byte in piece.encode()]
                elif len(ids) == offsets[-1] or ids[-1] != self._unknown:
                    ids.append(self._unknown)
            offsets.append(len(ids))
        return list_column(np.array(ids, np.int32), offsets).take(
            np.argsort(sort_indices)
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._is_written)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        offsets = lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        nonempty_positions = np.flatnonzero(self._is_written[ids])
        first_nonempty = np.unique(np.searchsorted(nonempty_positions, offsets))
        ids[nonempty_positions[first_nonempty[:-1]]] += vocab_size
        data, byte_offsets = flatten_bytes(self._spellings.take(ids))
        return pa.array(
            map(_decode_utf8, binary_column(data, byte_offsets[offsets]).to_pylist()),
            pa.string(),
        )


def load_piece_tokenizer(
    spark: SparkSession, path: str | Path
) -> Callable[[], PieceCodec]:
    """Load a SentencePiece model file and broadcast the tokenizer. Executors do not need a copy of the file."""
    return broadcast_model(spark, PieceCodec, Path(path).read_bytes())


def encode_pieces(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when the model's normalisation is
    lossy, for example on a literal U+2581. Null text is treated as empty and produces no tokens. Null document ids
    and duplicate rows are preserved.
    """
    use_small_batches(docs.sparkSession)
    get_codec = load_piece_tokenizer(docs.sparkSession, model_path)

    # Token ids take more memory than the text, so yield them one slice at a time.
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, ENCODER_SLICE_BYTES):
            ids = get_codec().encode(batch["text"])
            n_tokens = pc.list_value_length(ids).cast(pa.int64())
            round_trip = pc.equal(get_codec().decode(ids), batch["text"].fill_null(""))
            yield pa.record_batch(
                dict(
                    doc_id=batch["doc_id"],
                    ids=ids,
                    n_tokens=n_tokens,
                    round_trip=round_trip,
                )
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null and empty lists decode to an empty string. Control ids produce no output, null and out-of-vocabulary ids
    decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    use_small_batches(encoded.sparkSession)
    get_codec = load_piece_tokenizer(encoded.sparkSession, model_path)
    decode_udf = sliced_udf(lambda ids: get_codec().decode(ids), "string")
    return encoded.select("doc_id", decode_udf("ids").alias("text"))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _read_model_and_piece_types(model_file: bytes) -> tuple[int, list[int | None]]:
    """Parse the model type and piece types, which the library does not expose. Reject unsupported models."""
    model_type = dict(
        _iter_protobuf_fields(
            dict(_iter_protobuf_fields(model_file)).get(_TRAINER, b"")
        )
    ).get(_TYPE, _UNIGRAM)
    piece_types = [
        dict(_iter_protobuf_fields(value)).get(_TYPE)
        for field_number, value in _iter_protobuf_fields(model_file)
        if field_number == _PIECE
    ]
    if model_type != _UNIGRAM and (model_type != _BPE or _UNUSED in piece_types):
        raise ValueError(
            "only unigram models, and BPE models without unused pieces, are supported"
        )
    return model_type, piece_types


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
