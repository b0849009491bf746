"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, make_docs_df, records
from wardlight.llm import queries
from wardlight.llm.tables import PIECE_MODEL, read_corpus_table
from wardlight.llm.tokenizing import resolve_vocabulary_path

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
]


def test_pipeline_applies_all_stages(spark, corpus_dir):
    accepted_ids = {
        row.doc_id
        for row in queries.document_quality(spark, corpus_dir).collect()
        if row.predicted
    }
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in records(corpus_dir, "documents")
        if row["doc_id"] in accepted_ids
    )
    docs = [
        (doc_id, text)
        for doc_id, text, _ in plain.remove_repeated_runs(docs)
        if text.strip()
    ]
    docs = [
        doc
        for doc, (*_, is_canonical) in zip(
            docs, plain.expected_near_duplicate_groups(docs, 80), strict=True
        )
        if is_canonical
    ]
    items = [(row["item_id"], row["text"]) for row in records(corpus_dir, "benchmark")]
    hits = {doc_id: plain.find_benchmark_hits(text, items) for doc_id, text in docs}
    clean_ids = {
        doc_id
        for doc_id, (n_words, hit_positions, _) in hits.items()
        if not hit_positions or 20 * len(hit_positions) < n_words
    }
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(PIECE_MODEL))
    )

    encoded = {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }
    assert encoded == {
        doc_id: tokenizer.encode(text) for doc_id, text in docs if doc_id in clean_ids
    }
    assert (
        0.6 * read_corpus_table(spark, corpus_dir, "documents").count()
        < len(encoded)
        < len(accepted_ids)
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["none", "odd"])
@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_empty_and_edge_case_input(spark, corpus_dir, name, stage, rows):
    empty_df = read_corpus_table(spark, corpus_dir, "documents").limit(0)
    docs = empty_df.unionByName(make_docs_df(spark, rows), allowMissingColumns=True)
    result = stage(spark, docs, corpus_dir)

    assert to_multiset(row[:1] for row in result.collect()) <= to_multiset(
        row[:1] for row in rows
    )
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
