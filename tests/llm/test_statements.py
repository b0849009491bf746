"""Tests for the corpus queries against their reference SQL, on a dataset extended with synthetic edge cases."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_TEXTS
from wardlight.llm import queries, statements

TABLES = ("documents", "benchmark", "embeddings")
FIRST_ADDED_ID = 10**9


def make_edge_case_vectors(dimensions: int) -> list[list[float | None] | None]:
    """Return a chain in which only adjacent vectors match, a duplicate of its first vector, and degenerate vectors."""
    chain = [
        [np.cos(angle), np.sin(angle), *[0.0] * (dimensions - 2)]
        for angle in (0.0, 0.3, 0.6, 0.9, 0.0)
    ]
    return [
        *chain,
        None,
        [],
        [0.0] * dimensions,
        [np.nan] * dimensions,
        [None, *[1.0] * (dimensions - 1)],
        [1.0],
    ]


@pytest.fixture(scope="module")
def awkward_dir(corpus_dir: str, tmp_path_factory: pytest.TempPathFactory) -> Path:
    output_dir = tmp_path_factory.mktemp("corpus")
    source_tables = {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet") for name in TABLES
    }
    item = source_tables["benchmark"].to_pylist()[0]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        item["text"].upper(),
        "A short, short item",
    ]
    vectors = make_edge_case_vectors(
        len(source_tables["embeddings"]["embedding"].drop_null()[0])
    )
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(texts, FIRST_ADDED_ID)
        ],
        "benchmark": [
            item,
            item | {"text": "short item"},
            item | {"text": None},
            item | {"text": "?!"},
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": vector}
            for vec_id, vector in enumerate(vectors, FIRST_ADDED_ID)
        ],
    }
    for name, table in source_tables.items():
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return output_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, statements.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, statements.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (
            queries.documents_without_repeated_lines,
            statements.DOCUMENTS_WITHOUT_REPEATED_LINES,
        ),
    ],
    ids=["documents", "embeddings", "contamination", "lines"],
)
def test_query_matches_reference_sql(spark, awkward_dir, query, statement):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{awkward_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table()
    result_df = query(spark, str(awkward_dir))

    assert result_df.columns == expected.column_names
    assert rows(result_df) == rows(expected)
