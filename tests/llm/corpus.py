"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n ",
    "x",
    "  two  spaces   and\ttabs\r\nand lines \n",
    "Ünïcödé e\u0301 \u0301 ΣΑΣ İ 漢字かな 🙂🙂 \u00a0 a\u00a0 b \u2003c\u3000 \u0085d",
    "nul\x00inside \x00 and \x1c controls\x0b\x0c",
    "it's they'll 'd 1234.5 ... !!!",
    "a  <|endoftext|> b<|endoftext|>\n<s> </s> <unk> <0x41>",
    "y" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "KEY_",
    "cuts",
    "row",
    "node",
    "score",
    "kept",
    "count",
    "position",
    "line",
    "ids",
    "a.b",
)


def make_docs_df(
    spark: SparkSession,
    rows: Iterable[Doc],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with extra columns to expose name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({id_col: ids, text_col: texts})).coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def records(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def documents(data_dir: str | Path) -> list[Doc]:
    return [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 11)))
        for _ in range(count)
    ]
