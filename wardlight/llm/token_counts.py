"""Exact token statistics for a corpus, computed from a histogram of document lengths in tokens.

Texts are tokenized once, map-side, and only counts are shuffled. A corpus of T tokens has at most sqrt(2T) + 1
distinct lengths, so the histogram stays small and downstream queries do not need to rescan the corpus.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftright, when

from wardlight.llm.tasks import sliced_udf, use_small_batches
from wardlight.llm.tokenizing import ENCODER_SLICE_BYTES, Tokenizer
from wardlight.operators.ordering import with_running_totals
from wardlight.workspace import materialize

# Lengths are below 2**31, so this bounds both the size and the number of blocks used for the suffix sums.
_BLOCK_BITS = 14


def compute_length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with:

    - ``n_docs``: the number of documents of that length
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least that length
    - ``total_docs``, ``total_tokens``: document and token counts for the whole corpus
    - ``quantile``: the fraction of documents of at most that length
    - ``truncated_tokens``: the number of tokens remaining if every document is truncated to that length

    Null and empty texts have length 0, duplicate rows are counted separately, and empty input produces no rows.
    """
    use_small_batches(docs.sparkSession)
    count_tokens = sliced_udf(
        lambda texts: pc.list_value_length(tokenizer().encode(texts)),
        "int",
        ENCODER_SLICE_BYTES,
    )
    lengths = docs.select(count_tokens("text").cast("long").alias("n_tokens"))
    counts = materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))

    n_tokens = col("n_tokens")
    n_docs = col("n_docs")
    docs_at_least = col("docs_at_least")
    measures = {"docs_at_least": n_docs, "tokens_at_least": n_docs * n_tokens}
    totals = counts.agg(*map(F.sum, measures.values())).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    blocked_counts = counts.withColumn("block", -shiftright(n_tokens, _BLOCK_BITS))
    return with_running_totals(blocked_counts, n_tokens.desc(), measures).select(
        n_tokens,
        n_docs,
        *measures,
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - docs_at_least + n_docs) / total_docs).alias("quantile"),
        (total_tokens - col("tokens_at_least") + n_tokens * docs_at_least).alias(
            "truncated_tokens"
        ),
    )


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """For each ``context_limit``, count the documents that exceed it and the tokens kept and lost by truncation."""
    limit = col("context_limit")
    # Suffix sums decrease with length, so the maximum above the limit is the sum at the first length above it.
    docs_over, tokens_over = (
        F.max(when(col("n_tokens") > limit, col(name)).otherwise(0))
        for name in ("docs_at_least", "tokens_at_least")
    )
    tokens_lost = tokens_over - limit * docs_over
    tokens_kept = F.max("total_tokens") - tokens_lost
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            docs_over.alias("docs_cut"),
            tokens_kept.alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """For each ``fraction``, return the smallest ``n_tokens`` whose cumulative share of documents reaches it."""
    return (
        histogram.withColumn(
            "fraction", explode(lit(list(fractions)).cast("array<double>"))
        )
        .filter(col("quantile") >= col("fraction"))
        .groupBy("fraction")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
