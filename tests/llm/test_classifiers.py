"""Tests for language identification and the quality classifier: held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_docs_df,
    records,
)
from wardlight.llm import queries
from wardlight.llm.language import LanguageModel
from wardlight.llm.quality import QualityModel, QualitySettings, term_frequencies
from wardlight.llm.tables import fit_quality_model, read_corpus_table

LABELS_SCHEMA = "doc_id long, quality int"


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def make_synthetic_text(lang_id: int, seed: int, n_words: int) -> str:
    """Generate text in a synthetic language. Languages share an alphabet, but each has its own syllables."""
    lang_rng = random.Random(lang_id)
    text_rng = random.Random(seed)
    syllables = [
        "".join(lang_rng.choices("abcdefghijklmnopqrstuvwxyzäñ", k=3))
        for _ in range(30)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def twelve_languages(spark):
    rows = [
        (f"l{lang_id}", make_synthetic_text(lang_id, 0, 2000 - 100 * lang_id))
        for lang_id in range(12)
    ]
    edge_case_rows = [
        (None, "unlabelled words"),
        ("l1", None),
        ("silent", ""),
        ("und", "unknown words"),
        rows[11],
    ]
    return LanguageModel.fit(
        spark.createDataFrame(rows + edge_case_rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def quality_model(spark, data_root):
    return fit_quality_model(spark, str(data_root / "sf0.01"))


def test_language_accuracy_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["lang"] for row in records(data_root / "sf0.01", "documents")
    }
    rows = queries.document_languages(spark, str(data_root / "sf0.01")).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_bitmask_supports_more_than_eight_languages(spark, twelve_languages):
    docs = make_docs_df(
        spark,
        [
            (lang_id, make_synthetic_text(lang_id, 1, 15).upper())
            for lang_id in range(12)
        ],
    )

    assert to_multiset(
        twelve_languages.predict(docs).select("doc_id", "lang_pred")
    ) == to_multiset((n, f"l{n}") for n in range(12))


def test_language_prediction_uses_full_text(spark, twelve_languages):
    text = make_synthetic_text(2, 1, 60_000) + " " + make_synthetic_text(9, 1, 140_000)
    mixed, monolingual = twelve_languages.predict(
        make_docs_df(spark, [(1, text), (2, text[-5000:])])
    ).collect()

    assert mixed.lang_pred == monolingual.lang_pred == "l9"
    assert mixed.score == pytest.approx(0.7 * monolingual.score, abs=0.05)


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(
    spark, twelve_languages
):
    filters = twelve_languages.filters.copy()
    filters[0] |= np.random.default_rng(0).random(filters.shape[1]) < 0.9
    mostly_unknown_text = (
        make_synthetic_text(5, 1, 1000) + " " + make_synthetic_text(77, 1, 1500)
    )
    model = LanguageModel(twelve_languages.languages, filters)

    assert (
        model.predict(make_docs_df(spark, [(1, mostly_unknown_text)])).first().lang_pred
        == "l5"
    )


def test_language_model_handles_edge_case_rows(spark, twelve_languages):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "12 + 3 🙂 ½"),
        (None, "語"),
        (51, "語"),
        (51, "語"),
    ]
    predictions = twelve_languages.predict(make_docs_df(spark, rows)).collect()

    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [row.lang_pred == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert predictions[-1][1:] == ("l0", 0.0)
    assert "silent" not in twelve_languages.languages
    assert twelve_languages.predict(make_docs_df(spark, [])).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    model = LanguageModel.fit(make_docs_df(spark, []).withColumn("lang", lit("en")))

    assert to_multiset(
        model.predict(make_docs_df(spark, [(1, "words")]))
    ) == to_multiset([(1, "und", 0.0)])


def test_quality_accuracy_on_held_out_documents(spark, data_root):
    true_labels = {
        row["doc_id"]: row["quality"] for row in records(data_root / "sf0.01", "labels")
    }
    rows = queries.document_quality(spark, str(data_root / "sf0.01")).collect()
    held_out = {
        doc_id: assign_fold(doc_id, 3) == 1
        for doc_id, _ in documents(data_root / "sf0.01")
    }

    assert {row.doc_id: row.held_out for row in rows} == held_out
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        eval_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) >= 0.9


def test_training_excludes_held_out_fold(data_root, quality_model):
    train_rows = [
        row
        for row in records(data_root / "sf0.01", "labels")
        if assign_fold(row["doc_id"], 3) != 1
    ]

    assert quality_model.labels.tolist() == [
        row["quality"] for row in sorted(train_rows, key=lambda row: row["doc_id"])
    ]


def test_batched_knn_votes_match_per_text_votes(data_root, quality_model):
    texts = [text for _, text in documents(data_root / "sf0.001")]
    expected = []
    for text in texts:
        vector = term_frequencies(pa.array([text]))[0] @ quality_model.projection
        similarities = quality_model.examples @ vector / np.linalg.norm(vector)
        neighbour_mask = (
            similarities >= sorted(similarities)[-quality_model.neighbours] - 1e-9
        )
        expected.append(
            np.average(
                quality_model.labels[neighbour_mask],
                weights=similarities[neighbour_mask],
            )
        )

    assert quality_model.vote(pa.array(texts * 25)) == pytest.approx(
        expected * 25, abs=1e-6
    )


def test_quality_model_handles_edge_case_rows(spark, quality_model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "BUY!! NOW!! " * 300_000),
        (51, "twice"),
        (51, "twice"),
    ]
    docs = make_docs_df(spark, rows)
    scored = quality_model.score(docs).collect()

    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert [row.score for row in scored[:5]] == [0.0] * 5
    assert scored[-3].predicted == 0 and scored[-2] == scored[-1]
    assert quality_model.accepted(docs).columns == docs.columns
    assert to_multiset(quality_model.accepted(docs).select("doc_id")) == to_multiset(
        (row.doc_id,) for row in scored if row.predicted
    )
    assert quality_model.score(make_docs_df(spark, [])).collect() == []


def test_knn_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "the same"),
            (1, "the same"),
            (2, "the same"),
            (3, "the same"),
            (4, None),
            (5, "other"),
        ],
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 1),
        (5, None),
        (None, 1),
        (99, 1),
    ]
    model = QualityModel.fit(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        QualitySettings(neighbours=1),
    )

    assert model.labels.tolist() == [1, 0, 0.5]
    assert model.score(docs).first()[1:] == (0.5, 1)


def test_saved_models_preserve_predictions_and_are_not_overwritten(
    spark, tmp_path, twelve_languages, quality_model
):
    docs = make_docs_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(make_synthetic_text(lang_id, 1, 50) for lang_id in range(12)),
            ]
        ),
    )
    twelve_languages.save(spark, f"{tmp_path}/languages")
    quality_model.save(spark, f"{tmp_path}/quality")

    assert to_multiset(
        LanguageModel.load(spark, f"{tmp_path}/languages").predict(docs)
    ) == to_multiset(twelve_languages.predict(docs))
    assert to_multiset(
        QualityModel.load(spark, f"{tmp_path}/quality").score(docs)
    ) == to_multiset(quality_model.score(docs))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        quality_model.save(spark, f"{tmp_path}/languages")


def test_training_set_is_capped_and_may_be_empty(spark, corpus_dir):
    docs, labels = (
        read_corpus_table(spark, corpus_dir, table_name)
        for table_name in ("documents", "labels")
    )
    empty_model = QualityModel.fit(docs, labels.limit(0))

    assert (
        len(
            QualityModel.fit(
                docs.dropna(), labels, QualitySettings(max_examples=20)
            ).labels
        )
        == 20
    )
    assert empty_model.vote(pa.array(["words", None])).tolist() == [0.5, 0.0]
