"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams, and all filters use the same hash functions. Each slot
stores one bit per language, so the bitwise AND of an n-gram's slots is a bitmask of the languages that contain it.
A text is scored by counting n-gram hits per language and subtracting each filter's expected false positives.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from wardlight.llm.arrays import (
    sliding_uint64,
    flatten_bytes,
    list_column,
    splitmix64,
    struct_column,
    count_values,
)
from wardlight.llm.saved_arrays import load_arrays, save_arrays
from wardlight.llm.tasks import (
    broadcast_model,
    sliced_udf,
    iter_text_slices,
    use_small_batches,
)
from wardlight.llm.words import SPACE, build_normalization_table
from wardlight.workspace import scratch

UNDETERMINED = "und"
# Caps the model size at 64 MB.
MAX_LANGUAGES = 512

# N-gram lengths in bytes. Text is lowercased first, and runs of non-letter ASCII collapse to a single space.
_NGRAM_ORDERS = (3, 5)
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(byte for byte in range(128) if chr(byte) not in string.ascii_letters)
)
_SLOT_BITS, _HASHES = 20, 3
_COUNTED_BYTES, _COUNTS_IN_MEMORY = 2**21, 2**21
# Lookup table from a byte value to its bits, least significant first.
_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages``, most common first, and their Bloom ``filters``, bit-packed eight languages per row."""

    languages: list[str]
    filters: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, capacity: int = 100_000, min_freq_ratio: float = 0.25
    ) -> "LanguageModel":
        """Train a model on the rows with non-null ``text`` and a known ``lang``.

        An n-gram is added to a language's filter if its relative frequency there is at least 1 / ``capacity``, which
        bounds the fill ratio, and at least ``min_freq_ratio`` times that in any other language. The second condition
        excludes foreign-language quotations and boilerplate. The driver collects filter slots, never n-grams.
        """
        use_small_batches(docs.sparkSession)
        labelled_docs = (
            docs.select("lang", "text").dropna().filter(col("lang") != UNDETERMINED)
        )
        with scratch(docs.sparkSession) as checkpoint:
            partial_counts = labelled_docs.mapInArrow(
                _count_ngrams, "lang string, ngram long, count long"
            )
            counts = checkpoint(
                partial_counts.groupBy("lang", "ngram").agg(
                    F.sum("count").alias("count")
                )
            )
            totals = checkpoint(
                counts.groupBy("lang").agg(F.sum("count").alias("total"))
            )
            top_languages = totals.orderBy(desc("total"), "lang").take(
                MAX_LANGUAGES + 1
            )
            if len(top_languages) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} languages")
            languages = [row.lang for row in top_languages]

            lang_index = (
                array_position(lit(languages).cast("array<string>"), col("lang")).cast(
                    "int"
                )
                - 1
            )
            frequency = col("count") / col("total")
            slots = arrow_udf(_hash_to_slot_lists, "array<int>")("ngram")
            slot_masks = (
                counts.join(broadcast(totals), "lang")
                .filter(frequency >= 1 / capacity)
                .withColumn(
                    "highest", F.max(frequency).over(Window.partitionBy("ngram"))
                )
                .filter(frequency >= min_freq_ratio * col("highest"))
                .select(lang_index.alias("number"), explode(slots).alias("slot"))
                .groupBy(shiftright("number", 3).alias("row"), "slot")
                .agg(expr("bit_or(shiftleft(1, number % 8))").alias("mask"))
                .toArrow()
            )
        filters = np.zeros((-(-len(languages) // 8), 2**_SLOT_BITS), np.uint8)
        filters[slot_masks["row"].to_numpy(), slot_masks["slot"].to_numpy()] = (
            slot_masks["mask"].to_numpy()
        )
        return cls(languages, filters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model that `save` wrote to ``path``."""
        arrays = load_arrays(spark, path)
        return cls(arrays["languages"].tolist(), arrays["filters"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later corpora can be classified consistently without labels."""
        save_arrays(spark, path, languages=self.languages, filters=self.filters)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each document's language from all its n-grams, returning ``doc_id``, ``lang_pred`` and ``score``.

        The score is the predicted language's fraction of all corrected hit counts. Ties go to the more common language,
        so text with no known n-gram gets the most common one with score 0. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model is empty. Null ids and duplicate rows are preserved.
        """
        use_small_batches(docs.sparkSession)
        get_predictor = broadcast_model(
            docs.sparkSession, _LanguagePredictor, self.languages, self.filters
        )
        predict_udf = sliced_udf(
            lambda texts: get_predictor().decide(texts),
            "lang_pred string, score double",
        )
        return docs.select("doc_id", predict_udf("text").alias("verdict")).select(
            "doc_id", "verdict.*"
        )


class _LanguagePredictor:
    def __init__(self, languages: list[str], filters: np.ndarray) -> None:
        self._names = pa.array([*languages, UNDETERMINED])
        self._filters = filters
        set_bits = np.array(
            [np.bincount(row, minlength=256) @ _BITS for row in filters]
        ).ravel()[: len(languages)]
        self._false_positive_rates = (set_bits / 2**_SLOT_BITS) ** _HASHES

    def decide(self, texts: pa.Array) -> pa.Array:
        fp_rates = self._false_positive_rates
        hits = np.zeros((len(texts), len(self._filters), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, doc_idx in _extract_ngrams(texts):
            slots = _hash_to_slots(ngrams)
            totals[:, 0] += np.bincount(doc_idx, minlength=len(texts))
            for i, row in enumerate(self._filters):
                masks = np.bitwise_and.reduce(row[slots])
                hits[:, i] += (
                    np.bincount(
                        doc_idx * 256 + masks, minlength=len(texts) * 256
                    ).reshape(-1, 256)
                    @ _BITS
                )
        # Correct for false positives: with t true matches among n n-grams, expect t + (n - t) * fp_rate hits.
        hits = hits.reshape(len(texts), -1)[:, : len(fp_rates)]
        corrected_hits = np.maximum(hits - totals * fp_rates, 0) / np.maximum(
            1 - fp_rates, 1e-9
        )

        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted_idx = np.where(
            has_letter,
            corrected_hits.argmax(axis=1) if len(fp_rates) else 0,
            len(fp_rates),
        )
        scores = corrected_hits.max(axis=1, initial=0) / np.maximum(
            corrected_hits.sum(axis=1), 1e-9
        )
        return struct_column(
            lang_pred=self._names.take(predicted_idx), score=scores * has_letter
        )


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the integer-encoded n-grams and the indices of their source texts."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    doc_idx = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    keep_mask = data != SPACE
    keep_mask[1:] |= keep_mask[:-1] | (doc_idx[1:] != doc_idx[:-1])
    keep_mask[:1] = True
    windows = sliding_uint64(data[keep_mask])
    doc_idx = doc_idx[keep_mask]
    for order in _NGRAM_ORDERS:
        count = max(len(doc_idx) - order + 1, 0)
        within_doc = doc_idx[:count] == doc_idx[order - 1 :]
        yield (windows[:count] & np.uint64(2 ** (8 * order) - 1))[within_doc], doc_idx[
            :count
        ][within_doc]


def _hash_to_slots(ngrams: np.ndarray) -> np.ndarray:
    """Return the Bloom filter slots of the n-grams, with one row per hash function."""
    hashes = splitmix64(ngrams).view(np.int64)
    return np.stack(
        [hashes >> i * _SLOT_BITS & 2**_SLOT_BITS - 1 for i in range(_HASHES)]
    )


def _hash_to_slot_lists(ngrams: pa.Array) -> pa.Array:
    slots = _hash_to_slots(ngrams.to_numpy().view(np.uint64)).T.astype(np.int32)
    return list_column(slots.ravel(), np.arange(len(ngrams) + 1) * _HASHES)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and n-gram, pre-aggregated across slices on the worker."""
    buffer = []
    for batch in iter_text_slices(batches, _COUNTED_BYTES):
        for lang in batch["lang"].unique():
            for ngrams, _ in _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                unique, counts = count_values(ngrams.view(np.int64))
                buffer.append(
                    pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "ngram": unique,
                            "count": counts,
                        }
                    )
                )
        if sum(map(len, buffer)) > _COUNTS_IN_MEMORY:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = (
        pa.Table.from_batches(counts)
        .group_by(["lang", "ngram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return sums.rename_columns({"count_sum": "count"}).to_batches()
