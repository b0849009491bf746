"""Corpus tables, stored as ``<table>.parquet`` in a data directory, and the models trained on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardlight.llm.quality import QualityModel

# Vocabulary file names, resolved with `resolve_vocabulary_path`.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_language_holdout() -> Column:
    """Return whether a document is in the holdout set for language identification (one of four folds)."""
    return _assign_fold(4).eqNullSafe(2)


def is_quality_holdout() -> Column:
    """Return whether a document is in the holdout set for the quality classifier (one of three folds)."""
    return _assign_fold(3).eqNullSafe(1)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_quality_holdout()
    )
    return QualityModel.fit(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
