"""Tests for the suffix array and line deduplication against brute-force reference implementations."""

import os
import random
from pathlib import Path

import pytest

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, make_docs_df
from wardlight.llm import queries
from wardlight.llm.line_runs import RunThresholds, delete_repeated_runs
from wardlight.llm.suffix_array import sort_suffixes, with_lcp
from wardlight.workspace import materialize, get_checkpoint_dir

LONG_LINE = " ".join(["a"] * 51)


def run_line_dedup(spark, rows, thresholds=RunThresholds()):
    return to_multiset(
        delete_repeated_runs(
            make_docs_df(spark, rows), thresholds, count_as="deleted"
        ).select("doc_id", "text", "deleted")
    )


def test_suffix_order_and_lcp_match_brute_force(spark, scattered):
    rng = random.Random(0)
    shared = rng.choices(range(3), k=27)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(25)]
    sequences += [
        shared,
        shared,
        [*shared[:22], 7],
        [5, *shared[3:14], 6],
        [1] * 20,
        [0, 1] * 9 + [2],
        [1] * 4,
    ]
    rows, suffix_by_position = [], {}
    for sequence in sequences:
        start = len(rows)
        for offset, symbol in enumerate(sequence):
            rows.append(
                (
                    start + offset,
                    symbol,
                    sequence[offset - 1] if offset else None,
                    start,
                    start + len(sequence),
                )
            )
            suffix_by_position[start + offset] = sequence[offset:]
    symbols_df = materialize(
        spark.createDataFrame(
            rows, "position long, symbol long, before long, start long, stop long"
        )
    )

    actual = (
        with_lcp(sort_suffixes(symbols_df, materialize), symbols_df, materialize)
        .orderBy("place")
        .collect()
    )
    suffixes = [suffix_by_position[row.position] for row in actual]
    assert [row.place for row in actual] == list(range(len(rows)))
    assert suffixes == sorted(suffix_by_position.values())
    assert [row.lcp for row in actual] == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_query_removes_repeated_runs_after_first_occurrence(spark, corpus_dir):
    expected = plain.remove_repeated_runs(sorted(documents(corpus_dir)))

    assert any(deleted for *_, deleted in expected)
    assert to_multiset(
        queries.documents_without_repeated_lines(spark, corpus_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "size",
    [
        RunThresholds(),
        RunThresholds(min_lines=1),
        RunThresholds(min_lines=6, min_chars=150),
    ],
    ids=str,
)
def test_overlapping_runs_match_reference(spark, scattered, size):
    rng = random.Random(size.min_lines)
    lines = ["a", "b", " b\r", "c", "", "\t", "d" * 60, "e" * 38, LONG_LINE]
    docs = [
        (
            doc_id,
            "\n".join(
                rng.choice([*lines, f"only {doc_id} {line_index}"])
                for line_index in range(rng.randint(0, 16))
            ),
        )
        for doc_id in range(70)
    ]
    expected = plain.remove_repeated_runs(docs, size.min_lines, size.min_chars)

    assert run_line_dedup(spark, docs[::-1], size) == to_multiset(expected)


def test_line_dedup_handles_known_examples_and_edge_cases(spark):
    cases = [
        (
            20,
            f"Title\none\ntwo\nthree\n{LONG_LINE}\nend",
            f"Title\none\ntwo\nthree\n{LONG_LINE}\nend",
            0,
        ),
        (21, "Title\nnew\none\n\n  two\nthree\n\nlast", "Title\nnew\n\nlast", 4),
        (22, f"own\n{LONG_LINE}\nother", "own\nother", 1),
        *[(23, f"{LONG_LINE}\nend", "", 2)] * 2,
        *[(24, "p\nq\nr", "p\nq\nr", 0)] * 2,
        (24, "same id", "same id", 0),
        (None, "p\nq\nr\ns", "s", 3),
        *((doc_id, text, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    ]

    assert run_line_dedup(spark, [case[:2] for case in cases]) == to_multiset(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_long_periodic_document_keeps_one_period(spark):
    assert run_line_dedup(spark, [(1, "tick\ntock\n" * 8000 + "end")]) == to_multiset(
        [(1, "tick\ntock\nend", 15_998)]
    )


def test_drops_emptied_documents_and_cleans_up_intermediate_checkpoints(spark):
    docs_df = make_docs_df(
        spark, [(1, LONG_LINE), (2, f"\n{LONG_LINE}\n"), (3, ""), (4, None)]
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    deduplicated_df = delete_repeated_runs(docs_df, drop_emptied=True)

    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (3,), (4,)]
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(spark, [])
