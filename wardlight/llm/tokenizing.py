"""Text encoders that cache token ids so each distinct word is tokenized only once."""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from wardlight.llm.arrays import (
    to_python_objects,
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)
from wardlight.llm.tasks import broadcast_model

# Larger slices contain more duplicate words, so encoders use a larger slice size than other kernels.
ENCODER_SLICE_BYTES = 2**21
_MAX_CACHE_CHUNKS = 256

# Pre-tokenizer pattern for vocabularies with end-of-word markers. It drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that produce the same words whether or not the text is first split on whitespace.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Byte lookup table: True if the byte cannot start a UTF-8 whitespace character.
_IS_NON_WHITESPACE_START = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_SPACE_OR_NEWLINE = np.array([byte in b" \n" for byte in range(256)])
_IS_DELIMITER = bytes(byte in b" \n.,;:!?" for byte in range(256))


class Encoder(ABC):
    """Base encoder that splits texts at safe token boundaries and caches up to ``MEMO_BYTES`` of encoded segments."""

    MEMO_BYTES = 24 * 2**20

    def __init__(self) -> None:
        # An Arrow table uses a quarter of the memory per entry that a dict would.
        self._memo = pa.schema({"part": pa.binary(), "ids": pa.binary()}).empty_table()

    @abstractmethod
    def safe_cuts(self, data: np.ndarray, delimiters: np.ndarray) -> np.ndarray:
        """Return a mask of the ``delimiters`` at which a segment can safely start.

        ``delimiters`` holds the interior positions of whitespace and punctuation in the UTF-8 ``data``.
        """

    @abstractmethod
    def encode_parts(self, segments: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each segment."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        delimiters = (
            np.flatnonzero(
                np.frombuffer(data[1:-1].tobytes().translate(_IS_DELIMITER), bool)
            )
            + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[delimiters[self.safe_cuts(data, delimiters)]] = True
        # The byte after a text's last byte belongs to the next text, so it cannot be used to validate a split.
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_column(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._packed_ids(segments.dictionary).take(segments.indices)
        )
        return list_column(
            ids.view(np.int32), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``segments``, packed into one binary value per segment."""
        match_indices = pc.index_in(self._memo["part"], value_set=segments)
        cached_ids = self._memo["ids"].filter(match_indices.is_valid())
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        encoded = self.encode_parts(segments.take(misses).cast(pa.string()))
        new_ids = binary_column(encoded.values.to_numpy(), encoded.offsets.to_numpy())
        self._remember(pa.table({"part": segments.take(misses), "ids": new_ids}))
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).cast(pa.large_binary())
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, entries: pa.Table) -> None:
        self._memo = pa.concat_tables([self._memo, entries])
        # Evict the newer half, since frequent words tend to be cached first.
        while self._memo.nbytes > self.MEMO_BYTES:
            self._memo = self._memo[: len(self._memo) // 2]
        if self._memo["part"].num_chunks > _MAX_CACHE_CHUNKS:
            self._memo = self._memo.combine_chunks()


# Called inside a task to get the worker's encoder instance.
Tokenizer = Callable[[], Encoder]


class JsonEncoder(Encoder):
    """Encoder backed by the ``tokenizers`` library. Splits texts only if the tokenizer is known to work per word."""

    _WORDS_PER_CALL = 256

    def __init__(self, config_json: str) -> None:
        super().__init__()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(config_json) | dict.fromkeys(
            ["truncation", "padding", "post_processor"]
        )
        self._tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        self._starts_word = _IS_NON_WHITESPACE_START & _supports_word_splitting(config)
        self._ends_word = _IS_LETTER & _supports_word_splitting(config)
        # Whitespace before a special token is a single token, whereas a regular word includes the preceding space.
        self._starts_word[
            [token["content"].encode()[0] for token in config.get("added_tokens", [])]
        ] = False

    def safe_cuts(self, data: np.ndarray, delimiters: np.ndarray) -> np.ndarray:
        return np.where(
            _IS_SPACE_OR_NEWLINE[data[delimiters]],
            self._starts_word[data[delimiters + 1]],
            self._ends_word[data[delimiters - 1]],
        )

    def encode_parts(self, segments: pa.Array) -> pa.ListArray:
        # Call overhead matches the cost of encoding a word. Words with leading whitespace can safely follow any
        # text, so they are concatenated and encoded in batches.
        data, offsets = flatten_bytes(segments)
        starts = offsets[:-1]
        is_multibyte = np.diff(offsets) > 1
        is_word = (
            is_multibyte
            & _IS_SPACE_OR_NEWLINE[data[starts]]
            & self._starts_word[data[starts + is_multibyte]]
        )
        words = to_python_objects(segments.filter(is_word))
        non_words = to_python_objects(segments.filter(~is_word))
        non_word_ids = (
            self._tokenizer.encode_batch_fast([segment], add_special_tokens=False)[
                0
            ].ids
            for segment in non_words
        )
        word_batches = (
            words[start : start + self._WORDS_PER_CALL]
            for start in range(0, len(words), self._WORDS_PER_CALL)
        )
        encoded = pa.concat_arrays(
            [
                pa.array(non_word_ids, pa.list_(pa.int32())),
                *map(self._encode_together, word_batches),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets],
            lengths_to_offsets(list(map(len, words))),
        )
        return list_column(np.array(encoding.ids, np.int32), token_offsets)


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(directory, filename)


def load_json_tokenizer(spark: SparkSession, path: str | Path) -> Tokenizer:
    """Load and broadcast a ``tokenizers`` JSON file. Executors do not need a copy of the file."""
    return broadcast_model(spark, JsonEncoder, Path(path).read_text("utf-8"))


def _supports_word_splitting(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            config[stage].get(steps_key, [config[stage]]) if config.get(stage) else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = config.get("added_tokens", [])
    if not pre_tokenizers or any(map(_can_span_delimiters, added_tokens)):
        return False
    if any(
        step["type"] != "ByteLevel" or step["add_prefix_space"]
        for step in pre_tokenizers
        if step != _WORD_SPLIT
    ):
        return False
    if pre_tokenizers[0] == _WORD_SPLIT:
        return all(step in _WORD_LEVEL_NORMALIZERS for step in normalizers)
    return pre_tokenizers[0].get("use_regex", True) and not normalizers


def _can_span_delimiters(token: dict) -> bool:
    return (
        token["lstrip"]
        or token["rstrip"]
        or any(token["content"].encode().translate(_IS_DELIMITER))
    )
