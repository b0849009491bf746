"""Tests for per-word encoding, the token store and the length histogram against full-text ``tokenizers`` output."""

import json
import random
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_docs_df,
    random_words,
)
from wardlight.llm import queries
from wardlight.llm.direct_codes import ShardReader, write_shard
from wardlight.llm.tables import BYTE_VOCABULARY, WORD_VOCABULARY
from wardlight.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from wardlight.llm.token_store import TokenStore
from wardlight.llm.tokenizing import (
    JsonEncoder,
    load_json_tokenizer,
    resolve_vocabulary_path,
)

FRAGMENTS = [
    *"  \n\t\u00a0\u2003\x1c\u0301aéİ7.,;=\u0338\u0344",
    "The",
    "'s",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(name)))


@cache
def encoder(name: str) -> JsonEncoder:
    return JsonEncoder(resolve_vocabulary_path(name).read_text())


def ids_of(text: str | None, name: str = WORD_VOCABULARY) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


class CountingReader:
    def __init__(self, data: pa.Buffer) -> None:
        self._data, self.bytes_read = data.to_pybytes(), 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self._data[offset : offset + size]


def write_shard_to_buffer(ids: np.ndarray) -> pa.Buffer:
    sink = pa.BufferOutputStream()
    write_shard(sink, pa.array([7]), np.array([0, len(ids)]), ids)
    return sink.getvalue()


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        ids_of(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_texts_in_large_batch_are_encoded_independently(name):
    rng = random.Random(0)
    texts = [
        "a\n\n",
        "b",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(5000)),
    ]

    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        ids_of(text, name) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(resolve_vocabulary_path(BYTE_VOCABULARY).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one\ntwo three"
    reference = Tokenizer.from_str(json.dumps(config))

    assert JsonEncoder(json.dumps(config)).encode(pa.array([text])).to_pylist() == [
        reference.encode(text).ids
    ]


def test_full_cache_does_not_change_results():
    small_cache_encoder = JsonEncoder(
        resolve_vocabulary_path(WORD_VOCABULARY).read_text()
    )
    small_cache_encoder.MEMO_BYTES = 2000
    texts = [" ".join(random_words(random.Random(seed % 3), 100)) for seed in range(6)]

    assert [
        small_cache_encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == list(map(ids_of, texts))


@pytest.mark.parametrize("vocabulary", [1, 256, 257, 65536, 70000])
def test_shard_range_reads_return_written_tokens(vocabulary):
    rng = np.random.default_rng(vocabulary)
    ids = rng.permutation(
        np.concatenate([np.arange(vocabulary), rng.zipf(1.3, 5000) % vocabulary])
    )
    shard = ShardReader(pa.BufferReader(write_shard_to_buffer(ids)))

    assert np.array_equal(shard.tokens(0, len(ids)), ids)
    for start in [
        0,
        511,
        512,
        513,
        len(ids) - 1,
        *rng.integers(len(ids), size=300).tolist(),
    ]:
        stop = min(start + int(rng.integers(0, 700)), len(ids))
        assert np.array_equal(shard.tokens(start, stop), ids[start:stop])


def test_shard_compresses_frequent_tokens_and_point_lookups_read_few_bytes():
    ids = np.random.default_rng(0).zipf(1.3, 400_000) % 50_000
    source = CountingReader(data := write_shard_to_buffer(ids))
    shard = ShardReader(source)
    shard.tokens(0, 1)

    assert data.size < 2 * len(ids)
    for position in range(399_000, 399_200):
        source.bytes_read = 0
        assert shard.tokens(position, position + 1) == ids[position]
        assert source.bytes_read <= 2 + 64 + 4


def test_digest_query_returns_offset_length_and_checksum_per_document(
    spark, corpus_dir, scattered
):
    docs = sorted(documents(corpus_dir))
    encoded = [[*ids_of(text), 1] for _, text in docs]
    expected = [
        (doc_id, stop - len(ids), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for (doc_id, _), ids, stop in zip(
            docs, encoded, accumulate(map(len, encoded)), strict=True
        )
    ]

    assert to_multiset(queries.token_store_digests(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_token_store_round_trips_edge_case_rows(spark, tmp_path, scattered):
    rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (90, "twice"),
        (90, "twice"),
        (91, "a b, " * 400_000),
        (None, "last"),
    ]
    store = TokenStore(spark, str(tmp_path / "a store"))
    tokenizer = load_json_tokenizer(spark, resolve_vocabulary_path(WORD_VOCABULARY))
    store.write(make_docs_df(spark, rows[::-1]), tokenizer, end_id=1, shard_tokens=20)
    token_stream = [token for _, text in rows for token in [*ids_of(text), 1]]
    valid_positions = [*range(150), 3, len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, None, -1, len(token_stream)]],
        "position long",
    )

    stored_docs = store.documents().orderBy("start").toArrow().to_pylist()
    assert [(row["doc_id"], row["ids"]) for row in stored_docs] == [
        (doc_id, [*ids_of(text), 1]) for doc_id, text in rows
    ]
    assert to_multiset(store.tokens_at(positions_df)) == to_multiset(
        (pos, token_stream[pos]) for pos in valid_positions
    )
    assert store.manifest().count() > 3
    with pytest.raises(FileExistsError):
        store.write(make_docs_df(spark, []), tokenizer, end_id=1)


def test_ignores_shards_from_failed_task_attempts(spark, tmp_path, scattered):
    tokenizer_factory = load_json_tokenizer(
        spark, resolve_vocabulary_path(WORD_VOCABULARY)
    )

    class FailOnceEncoder:
        calls = 0

        def encode(self, texts):
            self.calls += 1
            if self.calls == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            return tokenizer_factory().encode(texts)

    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_docs_df(spark, [(doc_id, "the end") for doc_id in range(300)]),
        FailOnceEncoder,
        end_id=1,
        shard_tokens=30,
    )

    assert len(list((tmp_path / "shards").iterdir())) > store.manifest().count()
    assert to_multiset(store.documents().select("doc_id", "start")) == to_multiset(
        (doc_id, 3 * doc_id) for doc_id in range(300)
    )


def test_empty_input_produces_empty_store_and_histogram(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    tokenizer = load_json_tokenizer(spark, resolve_vocabulary_path(WORD_VOCABULARY))
    store.write(make_docs_df(spark, []), tokenizer, end_id=1)

    assert store.documents().collect() == []
    assert compute_length_histogram(make_docs_df(spark, []), tokenizer).collect() == []


def expected_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            len(lengths),
            sum(lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in set(lengths)
    ]


def test_histogram_query_counts_all_documents(spark, corpus_dir):
    lengths = [len(ids_of(text, BYTE_VOCABULARY)) for _, text in documents(corpus_dir)]

    assert to_multiset(
        queries.token_length_histogram(spark, corpus_dir)
    ) == to_multiset(expected_histogram(lengths))


def test_computes_truncation_totals_and_quantiles_from_histogram(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b"),
        (90, "a b"),
        (90, "a b"),
        (91, " a" * 20_000),
        (92, " a" * 70_000),
    ]
    lengths = sorted(len(ids_of(text, BYTE_VOCABULARY)) for _, text in rows)
    histogram_df = compute_length_histogram(
        make_docs_df(spark, rows),
        load_json_tokenizer(spark, resolve_vocabulary_path(BYTE_VOCABULARY)),
    )
    limits = [0, 1, 2, 5, 20_000, 32_768, 10**6]
    fractions = [0.0, 0.3, 0.5, 0.9, 1.0]

    assert to_multiset(histogram_df) == to_multiset(expected_histogram(lengths))
    assert to_multiset(compute_truncation_totals(histogram_df, limits)) == to_multiset(
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens := sum(min(n, limit) for n in lengths),
            sum(lengths) - retained_tokens,
        )
        for limit in limits
    )
    assert to_multiset(
        compute_length_quantiles(histogram_df, fractions)
    ) == to_multiset(
        (fraction, np.quantile(lengths, fraction, method="inverted_cdf"))
        for fraction in fractions
    )
