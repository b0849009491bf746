"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from wardlight.llm import tables
from wardlight.llm.decontamination import compute_benchmark_overlap
from wardlight.llm.html_text import extract_page_texts
from wardlight.llm.language import LanguageModel
from wardlight.llm.line_runs import delete_repeated_runs
from wardlight.llm.minhash import MinHash
from wardlight.llm.near_copies import find_near_duplicate_groups
from wardlight.llm.near_vectors import find_similar_vector_groups
from wardlight.llm.sentence_pieces import encode_pieces
from wardlight.llm.tables import read_corpus_table
from wardlight.llm.token_counts import compute_length_histogram
from wardlight.llm.token_store import TokenStore
from wardlight.llm.tokenizing import load_json_tokenizer, resolve_vocabulary_path
from wardlight.workspace import new_scratch_path

# End-of-document token id used in the token store.
END_ID = 1


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to the original text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(tables.PIECE_MODEL),
    )


def token_store_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    tokenizer = load_json_tokenizer(
        spark, resolve_vocabulary_path(tables.WORD_VOCABULARY)
    )
    store.write(read_corpus_table(spark, data_dir, "documents"), tokenizer, END_ID)
    return store.documents(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def visible_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    return extract_page_texts(read_corpus_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict every document's language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = tables.is_language_holdout()
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels, and score all documents."""
    scored = tables.fit_quality_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", tables.is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, and mark one per group to keep."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and mark one per group to keep."""
    return find_similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark, with a count and hash of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the amount retained at each context limit."""
    tokenizer = load_json_tokenizer(
        spark, resolve_vocabulary_path(tables.BYTE_VOCABULARY)
    )
    return compute_length_histogram(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines in all documents, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return delete_repeated_runs(docs, count_as="n_lines_deleted")
