"""Deduplicates repeated runs of lines across a corpus, using only built-in DataFrame functions.

Text is split on line feeds, lines are trimmed before comparison, and blank lines are ignored. A run of consecutive
lines is eligible for deletion if it has at least ``min_lines`` lines or ``min_chars`` characters. It is deleted if
the same run starts earlier in the corpus, in the same document or another. Documents are ordered by ``doc_id``
(nulls last), with ties broken by a hash of the text. The first occurrence of every distinct line is therefore
preserved.

Rows with the same id and text are treated as one document and get the same result. Null and empty texts have no
lines. Until the last step, only hashes and positions are shuffled, never text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lag,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlight.llm.frames import row_key, unique_column_name
from wardlight.llm.suffix_array import sort_suffixes, with_lcp
from wardlight.operators.keyed import choose_join_strategy
from wardlight.operators.ordering import with_increasing_id, with_running_totals
from wardlight.workspace import Materializer, materialize, scratch

_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size at which a repeated run is deleted. Character counts include one newline per line.

    The defaults match any passage of over 50 words, but preserve short recurring headings and greetings.
    ``min_lines=1`` deletes every duplicate line.
    """

    min_lines: int = 3
    min_chars: int = 100

    def __post_init__(self) -> None:
        if self.min_lines < 1:
            raise ValueError("min_lines must be at least 1")


def find_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return the maximal duplicate ranges as the document's `row_key` and 0-based ``first_line`` and ``last_line``."""
    with scratch(docs.sparkSession) as checkpoint:
        lines = _find_duplicate_lines(docs, thresholds, checkpoint)
        symbols = lines.drop("key", "line")
        suffixes = checkpoint(
            with_lcp(sort_suffixes(symbols, checkpoint), symbols, checkpoint)
        )

        sequence_window = Window.partitionBy("start").orderBy("position")
        return materialize(
            lines.join(
                _find_duplicate_run_spans(suffixes, thresholds, checkpoint),
                "position",
                "left",
            )
            .withColumn("reach", F.max("reach").over(sequence_window))
            .filter(col("reach") > col("position"))
            .withColumn("stretch", col("position") - row_number().over(sequence_window))
            .groupBy("start", "stretch", "key")
            .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
            .drop("start", "stretch")
        )


def delete_repeated_runs(
    docs: DataFrame,
    thresholds: RunThresholds = RunThresholds(),
    drop_emptied: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the ranges found by `find_repeated_runs` from ``text``, including any blank lines inside them.

    All other columns are preserved. If ``drop_emptied`` is set, documents left blank by the removal are dropped.
    ``count_as`` names an optional output column for the number of deleted lines.
    """
    runs = find_repeated_runs(docs, thresholds)
    join_key = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "cuts")
    spans_by_doc = runs.groupBy(col("key").alias(join_key)).agg(
        sort_array(collect_list(struct("first_line", "last_line"))).alias(spans_col)
    )
    is_unchanged = col(spans_col).isNull()
    deduped = docs.join(
        spans_by_doc.hint(choose_join_strategy(runs)),
        row_key() == col(join_key),
        "left",
    ).withColumn(
        "text",
        when(is_unchanged, col("text")).otherwise(
            _remove_line_ranges(col("text"), col(spans_col))
        ),
    )
    if drop_emptied:
        deduped = deduped.filter(is_unchanged | col("text").rlike(r"\S"))
    if count_as:
        n_deleted = aggregate(
            spans_col,
            lit(0),
            lambda acc, span: acc + span.last_line - span.first_line + 1,
        )
        deduped = deduped.withColumn(count_as, coalesce(n_deleted, lit(0)).cast("long"))
    return deduped.drop(join_key, spans_col)


def _find_duplicate_lines(
    docs: DataFrame, thresholds: RunThresholds, checkpoint: Materializer
) -> DataFrame:
    """Build the suffix array input, with each line's ``key``, ``line`` number and minimum run length (``needs``).

    Unique lines cannot be part of a repeated run, so they delimit sequences. Sequences below both thresholds are
    filtered out.
    """
    trimmed_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            index.alias("line"), btrim(line, lit(_WHITE_SPACE)).alias("content")
        ),
    )
    line_hashes = checkpoint(
        docs.select(row_key().alias("key"), "text")
        .select(
            "key",
            posexplode(F.filter(trimmed_lines, lambda line: line.content != "")).alias(
                "index", "visible"
            ),
        )
        .select(
            "key",
            "index",
            "visible.line",
            (length("visible.content") + 1).alias("chars"),
            xxhash64("visible.content").alias("high"),
            xxhash64(lit("low"), "visible.content").alias("low"),
        )
    )
    line_ids = checkpoint(
        line_hashes.groupBy("high", "low")
        .count()
        .filter("count > 1")
        .select("high", "low", monotonically_increasing_id().alias("symbol"))
    )
    duplicate_lines = checkpoint(
        line_hashes.join(line_ids, ["high", "low"]).drop("high", "low").distinct()
    )
    indexed_lines = checkpoint(
        with_increasing_id(duplicate_lines, "position", ["key"], ["index"])
    )

    position = col("position")
    chars = col("chars")
    # Gaps and islands: within a document, position - index changes wherever a line was filtered out.
    sequence_window = Window.partitionBy(position - col("index"), "key").orderBy(
        position
    )
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    qualifying_lengths, run_chars = [], lit(0)
    for n_lines in range(1, thresholds.min_lines):
        run_chars += lead(chars, n_lines - 1).over(sequence_window)
        qualifying_lengths.append(when(run_chars >= thresholds.min_chars, n_lines))
    return checkpoint(
        indexed_lines.select(
            "key",
            "line",
            position,
            "symbol",
            lag("symbol").over(sequence_window).alias("before"),
            F.min(position).over(unbounded_window).alias("start"),
            (F.max(position).over(unbounded_window) + 1).alias("stop"),
            coalesce(*qualifying_lengths, lit(thresholds.min_lines)).alias("needs"),
            F.sum(chars).over(unbounded_window).alias("all_chars"),
        )
        .filter(
            (col("stop") - col("start") >= thresholds.min_lines)
            | (col("all_chars") >= thresholds.min_chars)
        )
        .drop("all_chars")
    )


def _find_duplicate_run_spans(
    suffixes: DataFrame, thresholds: RunThresholds, checkpoint: Materializer
) -> DataFrame:
    """Return the start (``position``) and exclusive end (``reach``) of each repeat after a run's first occurrence.

    Splitting the suffix array wherever ``lcp`` is below a given depth yields intervals with a common prefix.
    An interval's minimum inner ``lcp`` is that prefix's length, and its minimum position is the first occurrence.
    Depths beyond ``min_lines`` would add no lines, because each part of a longer run has its own interval.
    """
    position = col("position")
    lcp = col("lcp")
    depth = col("depth")
    boundary_flags = {
        f"cuts{n_lines}": (lcp < n_lines).cast("int")
        for n_lines in range(1, thresholds.min_lines + 1)
    }
    interval_members = checkpoint(
        with_running_totals(
            suffixes.select("block", "place", position, "stop", "needs", lcp),
            "place",
            boundary_flags,
        )
        .select("*", posexplode(array(*boundary_flags)).alias("depth", "interval"))
        .withColumn("depth", depth + 1)
        .filter(depth.between(col("needs"), col("stop") - position))
        .select(depth, "interval", position, when(lcp >= depth, lcp).alias("inner_lcp"))
    )
    intervals = checkpoint(
        interval_members.groupBy(depth, "interval")
        .agg(F.min(position).alias("first_copy"), F.min("inner_lcp").alias("run_lines"))
        .filter(col("run_lines").isNotNull())
    )
    return (
        interval_members.join(intervals, ["depth", "interval"])
        .filter(position > col("first_copy"))
        .groupBy(position)
        .agg((position + F.max("run_lines")).alias("reach"))
    )


def _remove_line_ranges(text: Column, spans: Column) -> Column:
    """Remove the line ranges in ``spans`` from ``text``. The ranges must be sorted and non-overlapping."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = concat(
            array(lit(0)), transform(spans, lambda span: span.last_line + 1)
        )
        stops = concat(spans.first_line, array(size(lines)))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Bind the split text to a lambda argument so that it is evaluated once rather than once per range.
    return array_join(transform(array(split(text, "\n")), get_remaining_lines)[0], "\n")
