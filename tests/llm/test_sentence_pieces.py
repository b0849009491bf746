"""Tests for SentencePiece encoding and decoding against the ``sentencepiece`` library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, documents, make_docs_df
from wardlight.llm import queries
from wardlight.llm.piece_lattice import PieceAutomaton, PieceLattice
from wardlight.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from wardlight.llm.tables import PIECE_MODEL
from wardlight.llm.tokenizing import resolve_vocabulary_path

UNIGRAM, BPE, CHARACTERS = 1, 2, 4
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(resolve_vocabulary_path(PIECE_MODEL).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_vocabulary_path(PIECE_MODEL)))


def make_model_bytes(
    scores: dict[str, float], model_type: int, piece_types: dict[str, int] | None = None
) -> bytes:
    """Serialize a model protobuf with the given pieces. Pieces not in ``piece_types`` default to ``NORMAL``."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = b"".join(
        serialize_piece(text, score, (piece_types or {}).get(text, NORMAL))
        for text, score in scores.items()
    )
    return (
        serialize_piece("<unk>", 0, 2)
        + pieces
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_output_links_report_all_pieces_ending_at_position():
    automaton = PieceAutomaton(dict.fromkeys(["he", "she", "e", "hers", "ashes"], 0.0))
    state = 0
    matches = []
    for character in "ashe":
        state = automaton.step(state, character)
    while state := automaton.output[state]:
        matches.append(automaton.piece[state])

    assert matches == ["she", "he", "e"]


def test_bpe_segmentation_differs_from_unigram():
    scores = {"a": -9, "b": -9, "c": -9, "d": -9, "bc": -1, "ab": -2, "cd": -3}

    assert next(PieceLattice(scores, merging=False).divide(["abcd"])) == ["ab", "cd"]
    assert next(PieceLattice(scores, merging=True).divide(["abcd"])) == ["a", "bc", "d"]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text(" \n\r\t▁;{}theingTH0.é=-"), max_size=5))
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    sequences=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31999) | st.just(28705)),
        max_size=4,
    )
)
def test_decode_matches_library_for_arbitrary_ids(codec, library, sequences):
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))

    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE], ids=["unigram", "bpe"])
def test_encode_matches_library_for_synthetic_models_without_byte_fallback(model_type):
    rng = random.Random(model_type)
    pieces = sorted(
        {"".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(150)}
        | set("abc▁")
    )
    model = make_model_bytes(
        {piece: -rng.uniform(1, 9) for piece in pieces}, model_type
    )
    texts = [
        "".join(rng.choices("aabbcc  xy\n", k=rng.randint(0, 30))) for _ in range(500)
    ]
    library = SentencePieceProcessor(model_proto=model)
    actual = PieceCodec(model).encode(pa.array(texts)).to_pylist()

    assert actual == [library.encode(text) for text in texts]


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE], ids=["unigram", "bpe"])
def test_user_defined_and_unused_pieces_match_library(model_type):
    rng = random.Random(model_type)
    learned = sorted(
        {"".join(rng.choices("abc<▁", k=rng.randint(1, 3))) for _ in range(150)}
        | set("abc<▁")
    )
    user_defined = [
        "<sep>",
        "<sep><sep>",
        "<é.1>",
        "\n",
        "\n\n\n",
        "▁▁▁▁",
        "abca",
        "cab▁c",
    ]
    unused = learned[::7] if model_type == UNIGRAM else []
    scores = {piece: -rng.uniform(1, 9) for piece in learned} | dict.fromkeys(
        user_defined, 0.0
    )
    model = make_model_bytes(
        scores,
        model_type,
        dict.fromkeys(user_defined, USER_DEFINED) | dict.fromkeys(unused, UNUSED),
    )
    fragments = [*"aabbcc  x<", *(piece.replace("▁", " ") for piece in user_defined)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1000)]
    library = SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    encoded = codec.encode(pa.array(texts))
    expected = [library.encode(text) for text in texts]

    for text, ids, expected_ids in zip(
        texts, encoded.to_pylist(), expected, strict=True
    ):
        # These runs split into a short and a long piece with the same total score in either order.
        may_tie = model_type == UNIGRAM and ("<sep>" * 3 in text or "\n" * 4 in text)
        assert sorted(ids) == sorted(expected_ids) if may_tie else ids == expected_ids
    assert codec.decode(encoded).to_pylist() == [
        library.decode(ids) if ids else "" for ids in expected
    ]


@pytest.mark.parametrize(
    "model",
    [
        make_model_bytes({"a": -1.0}, CHARACTERS),
        make_model_bytes({"a": 0.0}, BPE, {"a": UNUSED}),
    ],
    ids=["characters", "unused merges"],
)
def test_rejects_unsupported_models(model):
    with pytest.raises(ValueError, match="supported"):
        PieceCodec(model)


def test_query_encodes_all_documents(spark, corpus_dir, library):
    rows = queries.sentence_piece_ids(spark, corpus_dir).collect()
    expected = {
        doc_id: library.encode(text or "") for doc_id, text in documents(corpus_dir)
    }

    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_edge_case_rows_round_trip(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (90, "twice"),
        (90, "twice"),
        (91, "many words, " * 500_000),
    ]
    model_path = resolve_vocabulary_path(PIECE_MODEL)

    assert to_multiset(
        decode_pieces(encode_pieces(make_docs_df(spark, rows), model_path), model_path)
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert (
        encode_pieces(make_docs_df(spark, [(1, "a▁b")]), model_path).first().round_trip
        is False
    )
    assert encode_pieces(make_docs_df(spark, []), model_path).collect() == []


def test_invalid_ids_decode_as_unknown_token(codec):
    sequences = pa.array([None, [], [None], [-1], [32000]], pa.list_(pa.int32()))

    assert codec.decode(sequences).to_pylist() == ["", "", " ⁇ ", " ⁇ ", " ⁇ "]
