"""Generalized suffix array and longest common prefix (LCP) array, using only built-in DataFrame functions.

The input has one row per element: its ``position``, its non-negative ``symbol``, the symbol ``before`` it (null for
the first), and the ``start`` and ``stop`` of its sequence, whose positions are consecutive. Suffixes do not cross
sequence boundaries. Grouping by symbol always uses partial aggregation, so frequent symbols do not cause skew.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from wardlight.operators.ordering import with_row_index, with_increasing_id
from wardlight.workspace import Materializer

# Rank assigned to positions past the end of a sequence.
_END_SENTINEL = -1


def sort_suffixes(symbols: DataFrame, materializer: Materializer) -> DataFrame:
    """Sort suffixes by prefix doubling, adding ``ranks``, ``place`` and ``block`` (see `with_row_index`).

    ``ranks[k]`` orders suffixes by their first 2**k symbols and is computed from a pair of ranks from the previous
    pass. A sequence drops out once the prefix length covers it, so one long sequence adds no work for the others.
    """
    length = col("stop") - col("start")
    rank = element_at("ranks", -1)
    sequence_window = Window.partitionBy("start").orderBy("position")
    max_length = symbols.agg(F.max(length)).first()[0] or 0
    pending = symbols.withColumn("ranks", array("symbol")).drop("symbol")
    completed = []
    prefix_length = 1
    while prefix_length < max_length:
        rank_pairs = materializer(
            pending.withColumns(
                {
                    "rank": rank,
                    "ahead": lead(rank, prefix_length, _END_SENTINEL).over(
                        sequence_window
                    ),
                }
            )
        )
        completed.append(
            rank_pairs.filter(length <= prefix_length).drop("rank", "ahead")
        )
        remaining = rank_pairs.filter(length > prefix_length)
        new_ranks = with_increasing_id(
            remaining.select("rank", "ahead").distinct(), "doubled", ["rank", "ahead"]
        )
        pending = (
            remaining.join(new_ranks, ["rank", "ahead"])
            .withColumn("ranks", concat("ranks", array("doubled")))
            .drop("rank", "ahead", "doubled")
        )
        prefix_length *= 2
    return with_row_index(
        reduce(DataFrame.unionByName, completed, materializer(pending)),
        ["ranks", "position"],
        materializer,
    )


def with_lcp(
    suffixes: DataFrame, symbols: DataFrame, materializer: Materializer
) -> DataFrame:
    """Replace ``ranks`` with ``lcp``, the length of the prefix shared with the previous suffix in sort order.

    The ranks bound the LCP between two powers of two. If both suffixes are preceded by the same symbol, the LCP is
    one less than at the previous position. Only the remaining ranges are scanned, and they total O(n log n) symbols
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    position = col("position")
    lower_bound = col("at_least")
    upper_bound = col("at_most")
    previous_suffixes = suffixes.select(
        (col("place") + 1).alias("place"),
        struct("position", "stop", "before", "ranks").alias("other"),
    )
    n_equal_ranks = size(
        F.filter(
            zip_with("ranks", "other.ranks", lambda a, b: a == b),
            lambda is_equal: is_equal,
        )
    )
    mismatch_bound = coalesce(F.pow(2, n_equal_ranks).cast("long"), lit(1))
    min_suffix_length = least(
        col("stop") - position, col("other.stop") - col("other.position")
    )
    bound_columns = {
        "at_least": least(min_suffix_length, shiftright(mismatch_bound, 1)),
        "at_most": least(min_suffix_length, greatest(mismatch_bound - 1, lit(0))),
        "follows": coalesce(col("before") == col("other.before"), lit(False)),
        "other": col("other.position"),
    }
    lcp_bounds = materializer(
        suffixes.join(previous_suffixes, "place", "left")
        .withColumns(bound_columns)
        .drop("ranks")
    )

    offset = col("offset")
    mismatches = (
        lcp_bounds.filter((lower_bound < upper_bound) & ~col("follows"))
        .select(
            position,
            "other",
            explode(sequence(lower_bound, upper_bound - 1)).alias("offset"),
        )
        .select(
            position,
            offset,
            explode(array(position + offset, col("other") + offset)).alias("probe"),
        )
        .join(symbols.select(position.alias("probe"), "symbol"), "probe")
        .groupBy(position, offset)
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy(position)
        .agg(F.min(offset).alias("mismatch"))
    )
    known_match_end = when(
        (lower_bound == upper_bound) | ~col("follows"),
        position + coalesce("mismatch", upper_bound),
    )
    running_window = (
        Window.partitionBy("start")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lcp_bounds.join(mismatches, "position", "left")
        .withColumn(
            "lcp",
            last(known_match_end, ignorenulls=True).over(running_window) - position,
        )
        .drop(*bound_columns, "mismatch")
    )
