"""Document quality classification using similarity-weighted k-nearest neighbours (k-NN).

Documents are compared in a latent semantic space spanned by the top singular vectors of the training examples'
TF-IDF matrix. The training sample is bounded in size so that it can be broadcast, and each document is scored
without a shuffle by its exact cosine similarity to every example.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, shiftrightunsigned, xxhash64

from wardlight.llm.arrays import flatten_bytes, pack_rows, splitmix64, unpack_rows
from wardlight.llm.saved_arrays import load_arrays, save_arrays
from wardlight.llm.tasks import broadcast_model, sliced_udf, use_small_batches
from wardlight.llm.words import (
    WHITE_SPACE,
    Words,
    build_normalization_table,
    shingle_hashes,
)

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.5

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
# Character classes. Remaining ASCII characters form one extra class, and non-ASCII bytes count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:'\"-()",
    "!?",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES)
                if chr(byte) in chars
            ),
            7,
        )
        for byte in range(128)
    ]
    + [0] * 128,
    np.int16,
)
_WORD_TERMS = 512
_SHAPE_TERMS = 8**3
_SIZE_TERMS = 16
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 3 * _SIZE_TERMS
# Number of cosine similarities held in memory at a time.
_BLOCK_PRODUCTS = 2**20


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. ``max_examples`` caps the training sample, which bounds the data collected and broadcast."""

    max_examples: int = 10_000
    dimensions: int = 48
    neighbours: int = 7


class QualityModel(NamedTuple):
    """A fitted k-NN model: the latent-space ``projection``, the projected ``examples`` and their ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Train on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

        Examples are sampled by lowest id hash. Null ids, null labels and texts without words are ignored. Multiple
        labels for an id are averaged, and only one text per id is used.
        """
        use_small_batches(docs.sparkSession)
        terms_udf = sliced_udf(
            lambda texts: pack_rows(term_frequencies(texts).astype(np.float16)),
            "binary",
        )
        sample = (
            docs.select("doc_id", "text")
            .join(
                broadcast(_sample_labels(docs, labels, settings.max_examples)), "doc_id"
            )
            .groupBy("doc_id", "quality")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "quality", terms_udf("text").alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
        matrix = (
            unpack_rows(sample["terms"].combine_chunks(), np.float16)
            if len(sample)
            else np.zeros((0, _NUM_TERMS))
        )
        has_words = matrix.any(axis=1)
        matrix = matrix[has_words].astype(np.float32)

        idf = 1 + np.log((1 + len(matrix)) / (1 + np.count_nonzero(matrix, axis=0)))
        eigenvalues, eigenvectors = np.linalg.eigh(
            (matrix.T @ matrix) * np.outer(idf, idf)
        )
        top_components = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[
            -settings.dimensions :
        ]
        projection = idf[:, None] * eigenvectors[:, top_components]
        examples = _normalize_rows(
            (matrix @ projection.astype(np.float32)).astype(np.float64)
        )
        return cls(
            projection,
            examples,
            sample["quality"].to_numpy()[has_words],
            settings.neighbours,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written to ``path`` by `save`."""
        arrays = load_arrays(spark, path)
        return cls(
            arrays["projection"],
            arrays["examples"],
            arrays["labels"],
            int(arrays["neighbours"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that other corpora can be scored consistently without labels."""
        save_arrays(spark, path, **self._asdict())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, the ``score`` of its full text from 0 to 1, and the ``predicted`` label.

        All examples tied with the k-th neighbour are included in the vote. A text that is null or has no words
        scores 0. A text with no similar example gets the mean training label, or 0.5 if the model has no examples.
        Null ids and duplicate rows are preserved.
        """
        scored = docs.select(
            "doc_id", self._score_of_text(docs.sparkSession).alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows for which `score` predicts 1, with all their columns."""
        return docs.filter(self._score_of_text(docs.sparkSession) >= QUALITY_THRESHOLD)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score each text by a similarity-weighted vote of its nearest neighbours."""
        features = term_frequencies(texts)
        scores = np.full(
            len(texts), self.labels.mean() if len(self.labels) else QUALITY_THRESHOLD
        )
        if num_examples := len(self.labels):
            vectors = _normalize_rows(features @ self.projection)
            block_size = max(_BLOCK_PRODUCTS // num_examples, 1)
            kth = num_examples - min(self.neighbours, num_examples)
            for start in range(0, len(texts), block_size):
                cosines = vectors[start : start + block_size] @ self.examples.T
                cutoff = np.maximum(
                    np.partition(cosines, kth, axis=1)[:, [kth]] - 1e-9, 1e-9
                )
                text_idx, example_idx = np.divmod(
                    np.flatnonzero(cosines >= cutoff), num_examples
                )
                weights = cosines[text_idx, example_idx]
                positive_weight = np.bincount(
                    text_idx, weights * self.labels[example_idx], len(cosines)
                )
                total_weight = np.bincount(text_idx, weights, len(cosines))
                np.divide(
                    positive_weight,
                    total_weight,
                    out=scores[start : start + block_size],
                    where=total_weight > 0,
                )
        # Round away floating-point noise that depends on how the rows were batched.
        return np.round(scores, 9) * features.any(axis=1)

    def _score_of_text(self, spark: SparkSession) -> Column:
        use_small_batches(spark)
        get_model = broadcast_model(spark, QualityModel, *self)
        return sliced_udf(lambda texts: pa.array(get_model().vote(texts)), "double")(
            "text"
        )


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its relative term frequencies within each feature group.

    The groups cover both topic and style: hashed words, character-class trigrams, word lengths, and the distances
    to the previous occurrence of each word and each word trigram. Texts without words get an all-zero row.
    """

    def sqrt_frequencies(
        text_idx: np.ndarray, term_idx: np.ndarray, num_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_idx * num_terms + term_idx, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    data, offsets = flatten_bytes(texts)
    char_classes = _CHAR_CLASS_BY_BYTE[data]
    byte_text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    shape_mask = byte_text_idx[:-2] == byte_text_idx[2:]
    shapes = char_classes[:-2] * 64 + char_classes[1:-1] * 8 + char_classes[2:]

    words = Words.split(texts, _NORMALIZATION_TABLE)
    hashes = words.hashes()
    word_text_idx = np.repeat(np.arange(len(texts)), words.counts)
    trigram_mask = word_text_idx[:-2] == word_text_idx[2:]
    trigrams = shingle_hashes(hashes, 3)[trigram_mask]
    trigram_text_idx = word_text_idx[:-2][trigram_mask]
    feature_groups = [
        sqrt_frequencies(
            word_text_idx, (hashes % _WORD_TERMS).view(np.int64), _WORD_TERMS
        ),
        sqrt_frequencies(
            byte_text_idx[:-2][shape_mask], shapes[shape_mask], _SHAPE_TERMS
        ),
        sqrt_frequencies(
            word_text_idx, np.minimum(words.lengths, _SIZE_TERMS) - 1, _SIZE_TERMS
        ),
        sqrt_frequencies(
            word_text_idx, _log_repeat_distances(hashes, word_text_idx), _SIZE_TERMS
        ),
        sqrt_frequencies(
            trigram_text_idx,
            _log_repeat_distances(trigrams, trigram_text_idx),
            _SIZE_TERMS,
        ),
    ]
    return np.hstack(feature_groups) * (words.counts > 0)[:, None]


def _log_repeat_distances(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each hash's previous occurrence in the same text, or 0 if none."""
    position_bits = max(len(hashes).bit_length(), 24)
    keys = splitmix64(hashes + text_idx.view(np.uint64)) >> position_bits
    sorted_keys = np.sort(
        keys << position_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    repeat_idx = np.flatnonzero(
        sorted_keys[1:] >> position_bits == sorted_keys[:-1] >> position_bits
    )
    distances = np.zeros(len(hashes))
    distances[sorted_keys[repeat_idx + 1] & 2**position_bits - 1] = (
        sorted_keys[repeat_idx + 1] - sorted_keys[repeat_idx]
    )
    return np.minimum(np.frexp(distances)[1], _SIZE_TERMS - 1)


def _sample_labels(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the mean ``quality`` of each of the ``sample_size`` labelled documents with the lowest id hashes."""
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    # Pre-filter by hash so that tasks don't each send a full top-N. This still leaves far more rows than needed.
    hash_fraction = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        valid_labels.filter(
            hash_fraction * valid_labels.count() <= 2 * sample_size + 100
        )
        .orderBy(hash_fraction, "doc_id")
        .limit(sample_size)
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
