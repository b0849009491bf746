"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document span that matches enough of
them must contain one of the window's rarest shingles (its prefix), so only prefix shingles are joined:

1. The first corpus scan counts occurrences of benchmark shingles, to rank each window's shingles by frequency.
2. The second scan emits the position and surrounding words of each prefix shingle occurrence.
3. These candidates are joined with the prefixes. Length and position filters prune candidates whose window would
   not fit in the document, and the rest are verified by comparing the actual words.

Both scans use a bounded-size Bloom filter, whose false positives only add candidates. The corpus is never shuffled,
and the benchmark may be of any size.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlight.llm.arrays import (
    list_column,
    lengths_to_offsets,
    concat_ranges,
    struct_column,
    count_values,
)
from wardlight.llm.frames import row_key, unique_column_name
from wardlight.llm.tasks import sliced_udf, iter_text_slices, use_small_batches
from wardlight.llm.words import Words, build_normalization_table, shingle_hashes
from wardlight.operators.keyed import with_join_hint
from wardlight.workspace import Materializer, materialize, scratch

_NORMALIZATION_TABLE = build_normalization_table(
    bytes(
        byte
        for byte in range(128)
        if chr(byte) not in string.digits + string.ascii_lowercase
    )
)
_PROBES_SCHEMA = "n_words long, probes array<struct<shingle: long, position: long, lead: long, context: array<string>>>"
# The Bloom filter has one 64-bit block per shingle, up to 32 MB. Each shift of the hash selects one bit in the block.
_MAX_FILTER_BITS = 22
_BIT_SHIFTS = (40, 46, 52, 58)

# Takes shingle hashes and returns the indices of those that may be in the set.
ShingleFilter = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class OverlapSettings:
    """Thresholds for matching benchmark items and flagging contaminated documents.

    Words consist of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. It matches a document span of equal
    length that has at least ``containment_percent`` of its shingles at the same offsets. A value of 100 requires an
    exact match; lower values allow word substitutions. A document is contaminated if matches cover at least
    ``contaminated_percent`` of its words, and at least one word.
    """

    window_words: int = 13
    shingle_words: int = 4
    containment_percent: int = 100
    contaminated_percent: int = 5

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.containment_percent <= 100
        ):
            raise ValueError(
                "shingles must fit a window, and containment_percent must be in 1..100"
            )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), the sorted matching ``item_ids``, the
    matched ``spans`` (zero-based ``start`` and ``stop`` word offsets) and the ``contaminated`` flag.

    Null text is treated as empty in both inputs. Items with the same ID count as one. Items with a null ID match
    words but are omitted from ``item_ids``. Every document produces one row, including duplicates and null IDs.
    """
    with scratch(docs.sparkSession) as materializer:
        overlap_df = _compute_overlap_by_row(docs, benchmark, settings, materializer)
        return materialize(
            overlap_df.select(
                col("key.id").alias("doc_id"), *overlap_df.drop("key").columns
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the documents that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    with scratch(docs.sparkSession) as materializer:
        overlap_df = _compute_overlap_by_row(docs, benchmark, settings, materializer)
        contaminated_keys = materialize(
            overlap_df.filter("contaminated")
            .select(col("key").alias(key_col))
            .distinct()
        )
    return docs.join(
        with_join_hint(contaminated_keys), row_key() == col(key_col), "anti"
    )


def _compute_overlap_by_row(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings,
    materializer: Materializer,
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    windows = materializer(_build_item_windows(benchmark, settings))
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    prefixes = materializer(
        _select_prefix_shingles(
            windows,
            materializer(_count_corpus_shingles(docs, windows, widths)),
            settings,
        )
    )

    prefix_filter = _build_bloom_filter(prefixes)
    probe_udf = sliced_udf(
        lambda texts: _build_probes(texts, prefix_filter, widths, settings),
        _PROBES_SCHEMA,
    )
    probed_docs = docs.select(row_key().alias("key"), probe_udf("text").alias("probed"))
    doc_probes = materializer(
        probed_docs.select(
            "key", monotonically_increasing_id().alias("row"), "probed.*"
        )
    )

    hits = _aggregate_hits_by_row(_find_occurrences(doc_probes, prefixes, settings))
    n_hit = coalesce("n_hit", lit(0))
    return doc_probes.join(hits, "row", "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        (
            (n_hit > 0)
            & (100 * n_hit >= settings.contaminated_percent * col("n_words"))
        ).alias("contaminated"),
    )


def _build_item_windows(benchmark: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Build each item's distinct windows: the ``phrase``, its ``length`` in words and its ``width``-word ``shingles``."""

    def tokenize_items(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, _NORMALIZATION_TABLE)
        hashes_by_item = np.split(words.hashes(), words.offsets[1:-1])
        shingles = [
            shingle_hashes(hashes, min(len(hashes), settings.shingle_words)).view(
                np.int64
            )
            for hashes in hashes_by_item
        ]
        return struct_column(
            words=list_column(
                words.strings(np.arange(len(words.starts))), words.offsets
            ),
            shingles=pa.array(shingles, pa.list_(pa.int64())),
        )

    tokenize_udf = sliced_udf(
        tokenize_items, "words array<string>, shingles array<long>"
    )
    n_words = size("item.words")
    length = least(n_words, lit(settings.window_words))
    width = least(n_words, lit(settings.shingle_words))
    windows = transform(
        sequence(lit(1), n_words - length + 1),
        lambda start: struct(
            array_join(F.slice("item.words", start, length), " ").alias("phrase"),
            length.alias("length"),
            width.alias("width"),
            F.slice("item.shingles", start, length - width + 1).alias("shingles"),
        ),
    )
    items = benchmark.select("item_id", tokenize_udf("text").alias("item"))
    return items.select("item_id", inline(windows)).filter("length > 0").distinct()


def _count_corpus_shingles(
    docs: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute the corpus ``frequency`` of each ``shingle`` that passes the benchmark's Bloom filter."""
    benchmark_filter = _build_bloom_filter(
        windows.select(explode("shingles").alias("shingle"))
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, counts = count_values(
                _find_matching_shingles(
                    Words.split(batch["text"], _NORMALIZATION_TABLE),
                    benchmark_filter,
                    widths,
                )[0]
            )
            yield pa.record_batch({"shingle": shingles, "count": counts})

    counts = docs.select("text").mapInArrow(count_shingles, "shingle long, count long")
    return counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Select each window's k + 1 rarest shingles with their ``offset``, where a match may miss up to k shingles."""
    frequency_window = Window.partitionBy("item_id", "phrase").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        windows.select(
            "item_id",
            "phrase",
            "length",
            "width",
            posexplode("shingles").alias("offset", "shingle"),
        )
        .join(frequencies, "shingle", "left")
        .withColumn("rarity", row_number().over(frequency_window))
        .filter(
            (col("rarity") <= _max_missing_shingles(settings) + 1)
            & col("frequency").isNotNull()
        )
        .drop("rarity", "frequency")
    )


def _find_occurrences(
    doc_probes: DataFrame, prefixes: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return the ``row``, ``item_id``, ``start`` and ``stop`` of every verified window match."""
    length = col("length")
    width = col("width")
    offset = col("offset")
    candidate = col("found")
    start = col("position") - offset
    expected = split("phrase", " ")
    mismatches = F.filter(
        sequence(lit(1), length - width + 1),
        lambda pos: F.slice(candidate, pos, width) != F.slice(expected, pos, width),
    )
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    return (
        doc_probes.select("row", "n_words", inline("probes"))
        .join(with_join_hint(prefixes), "shingle")
        .filter(in_bounds)
        .withColumn(
            "found",
            F.slice(
                "context",
                greatest(col("lead") - offset, lit(0)).cast("int") + 1,
                length,
            ),
        )
        .filter(
            (candidate == expected)
            | (
                (_max_missing_shingles(settings) > 0)
                & (size(mismatches) <= _max_missing_shingles(settings))
            )
        )
        .select("row", "item_id", start.alias("start"), (start + length).alias("stop"))
    )


def _aggregate_hits_by_row(occurrences: DataFrame) -> DataFrame:
    start, stop = col("start"), col("stop")
    position_window = Window.partitionBy("row").orderBy(start, stop)
    prev_max_stop = F.max(stop).over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", when(prev_max_stop.isNull() | (prev_max_stop < start), start)
        )
        .withColumn("span", F.max("opens").over(position_window))
        .groupBy("row", "span")
        .agg(
            F.min(start).alias("start"),
            F.max(stop).alias("stop"),
            collect_set("item_id").alias("item_ids"),
        )
        .groupBy("row")
        .agg(
            F.sum(stop - start).alias("n_hit"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
            sort_array(collect_list(struct(start, stop))).alias("spans"),
        )
    )


def _max_missing_shingles(settings: OverlapSettings) -> Column:
    """Return the maximum number of a window's shingles that a match may miss."""
    return floor(
        (col("length") - col("width") + 1) * (100 - settings.containment_percent) / 100
    )


def _build_bloom_filter(df: DataFrame) -> ShingleFilter:
    """Aggregate the ``shingle`` column into a blocked Bloom filter and broadcast it."""
    num_blocks = 2 ** min(df.count().bit_length() + 1, _MAX_FILTER_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    block_masks = (
        df.groupBy(pmod("shingle", lit(num_blocks)).alias("cell"))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    broadcast_blocks = df.sparkSession.sparkContext.broadcast(blocks)

    def find_candidates(shingles: np.ndarray) -> np.ndarray:
        shingle_blocks = broadcast_blocks.value[shingles & (num_blocks - 1)]
        indices = np.flatnonzero(shingle_blocks)
        for shift in _BIT_SHIFTS:
            indices = indices[
                shingle_blocks[indices] >> (shingles[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    return find_candidates


def _find_matching_shingles(
    words: Words, shingle_filter: ShingleFilter, widths: Sequence[int]
) -> np.ndarray:
    """Return the hashes, start positions, widths and document indices of matching shingles, sorted by position."""
    hashes = words.hashes()
    matches = [np.empty((4, 0), np.int64)]
    for width in widths:
        shingles = shingle_hashes(hashes, width).view(np.int64)
        word_idx = shingle_filter(shingles)
        doc_idx = np.searchsorted(words.offsets, word_idx, side="right") - 1
        within_doc = word_idx + width <= words.offsets[doc_idx + 1]
        matches.append(
            np.stack(
                [shingles[word_idx], word_idx, np.full(len(word_idx), width), doc_idx]
            )[:, within_doc]
        )
    matches = np.hstack(matches)
    return matches[:, np.argsort(matches[1], kind="stable")]


def _build_probes(
    texts: pa.Array,
    prefix_filter: ShingleFilter,
    widths: Sequence[int],
    settings: OverlapSettings,
) -> pa.Array:
    """Build one `_PROBES_SCHEMA` struct per document.

    ``context`` covers every window containing the shingle, and ``lead`` counts the context words before the shingle.
    """
    words = Words.split(texts, _NORMALIZATION_TABLE)
    shingle, word_idx, width, doc_idx = _find_matching_shingles(
        words, prefix_filter, widths
    )
    # A shingle shorter than shingle_words is an entire item, so it needs no surrounding context.
    margin = np.where(width == settings.shingle_words, settings.window_words - width, 0)
    context_start = np.maximum(word_idx - margin, words.offsets[doc_idx])
    context_lengths = (
        np.minimum(word_idx + width + margin, words.offsets[doc_idx + 1])
        - context_start
    )
    probes = struct_column(
        shingle=shingle,
        position=word_idx - words.offsets[doc_idx],
        lead=word_idx - context_start,
        context=list_column(
            words.strings(concat_ranges(context_start, context_lengths)),
            lengths_to_offsets(context_lengths),
        ),
    )
    probe_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    return struct_column(
        n_words=words.counts, probes=list_column(probes, probe_offsets)
    )
