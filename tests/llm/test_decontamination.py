"""Tests for benchmark overlap, checked against a brute-force search for every window in every document."""

import hashlib
import random

import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_docs_df,
    random_words,
    records,
)
from wardlight.llm import queries
from wardlight.llm.decontamination import (
    OverlapSettings,
    compute_benchmark_overlap,
    drop_contaminated,
)


def assert_overlap(spark, docs, items, percent=100):
    overlap_df = compute_benchmark_overlap(
        make_docs_df(spark, docs),
        make_docs_df(spark, items, "item_id"),
        OverlapSettings(containment_percent=percent),
    )
    expected = []
    for doc_id, text in docs:
        n_words, hit_positions, item_ids = plain.find_benchmark_hits(
            text, items, percent
        )
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                tuple(sorted(item_ids)),
                tuple(sorted(hit_positions)),
                contaminated,
            )
        )

    assert to_multiset(expected) == to_multiset(
        (
            *row[:3],
            tuple(row.item_ids),
            tuple(pos for span in row.spans for pos in range(*span)),
            row.contaminated,
        )
        for row in overlap_df.collect()
    )
    return expected


def test_query_matches_reference_for_all_documents(spark, corpus_dir):
    items = [(row["item_id"], row["text"]) for row in records(corpus_dir, "benchmark")]
    expected = []
    for doc_id, text in documents(corpus_dir):
        n_words, hit_positions, item_ids = plain.find_benchmark_hits(text, items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= n_words,
            )
        )

    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, corpus_dir)
    ) == to_multiset(expected)


def test_item_ids_are_hashed_in_lexicographic_order(spark, tmp_path):
    make_docs_df(spark, [(1, "one two")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_docs_df(spark, [(9, "one"), (10, "two")], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = queries.benchmark_contamination(spark, str(tmp_path)).first()

    assert result.items_sha256 == hashlib.sha256(b"10,9").hexdigest()


@pytest.mark.parametrize("percent", [100, 60])
def test_overlap_with_varying_item_lengths_and_small_vocabulary(
    spark, scattered, percent
):
    rng = random.Random(percent)
    items = [
        (length, " ".join(rng.choices("abc" if length < 8 else "ab", k=length)))
        for length in range(2, 25)
    ]
    docs = [
        (doc_id, " ".join(rng.choices("ab" * 9 + "c", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    docs += [
        (100 + item_id, f"{docs[item_id][1]} {text}") for item_id, text in items[1::2]
    ]

    expected = assert_overlap(spark, docs, items, percent)
    assert len({item_id for row in expected for item_id in row[3]}) > 12


def test_handles_edge_case_documents_and_items(spark):
    rng = random.Random(0)
    passage = random_words(rng, 20)
    filler = random_words(rng, 300_000)
    items = [
        (1, " ".join(passage)),
        (1, "Second-Text"),
        (2, None),
        (3, "?!"),
        (None, "nameless"),
    ]
    items += [(4, "漢字かな")] * 2
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(passage[:12])),
        (51, " ".join(passage[12:])),
        (52, "_,\n".join(passage[3:16]).upper()),
        (53, " ".join(passage[:13] + filler[:247])),
        (54, " ".join(filler[:248] + passage[7:])),
        (55, " ".join(filler + passage)),
        (None, "a nameless second text"),
        *[(56, "second text")] * 2,
    ]

    expected = assert_overlap(spark, docs, items)
    clean_df = drop_contaminated(
        make_docs_df(spark, docs), make_docs_df(spark, items, "item_id")
    )
    assert [row[-1] for row in expected[-9:-3]] == [
        False,
        False,
        True,
        True,
        False,
        False,
    ]
    assert clean_df.columns == make_docs_df(spark, docs).columns
    assert to_multiset(clean_df.select("doc_id")) == to_multiset(
        row[:1] for row in expected if not row[-1]
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    assert_overlap(spark, [(1, "some words")], [])
    assert_overlap(spark, [], [(1, "some words")])
