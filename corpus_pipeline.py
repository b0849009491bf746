"""Convert raw documents to training token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one, and all but the last preserve their input schema.
The first stage drops null and empty texts, but every stage accepts them, along with null ids, duplicate rows, extra
columns and empty input. See the operators' docstrings for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlight.llm.decontamination import drop_contaminated
from wardlight.llm.line_runs import delete_repeated_runs
from wardlight.llm.near_copies import drop_near_duplicates
from wardlight.llm.sentence_pieces import encode_pieces
from wardlight.llm.tables import PIECE_MODEL, fit_quality_model, read_corpus_table
from wardlight.llm.tokenizing import resolve_vocabulary_path
from wardlight.workspace import materialize, scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return fit_quality_model(spark, sf_dir).accepted(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop emptied documents and recompute ``n_chars``."""
    return delete_repeated_runs(docs, drop_emptied=True).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match passages from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    return encode_pieces(docs, resolve_vocabulary_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory. Only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize_temp:
        for _, stage in STAGES[:-1]:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
