"""Test the transducer and token counts against the sentencepiece and tokenizers libraries."""

from __future__ import annotations

import json
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from changeweir.frames import create_dataframe
from changeweir.llm import piece_model as kinds
from changeweir.llm.piece_model import PieceModel, tokenizer_path
from changeweir.llm.piece_transducer import Decoder, Encoder
from changeweir.llm.pieces import with_decoded_text, with_piece_ids
from changeweir.llm.queries import PIECE_MODEL
from changeweir.llm.token_counts import TokenCounter, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan

FRAGMENTS = [
    "a",
    "the",
    "in",
    " ",
    " ",
    "   ",
    "▁",
    "\n",
    ";\r",
    "é",
    "日本",
    "\U0001f9ff",
    "=",
    "0",
]


def make_random_texts(fragments: list[str], count: int = 3000) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encode(model_path) -> Encoder:
    return Encoder(PieceModel.load(model_path))


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_model(
    path,
    algorithm: int,
    scores: dict[str, float],
    normalizer_proto: bytes = b"",
    user_defined_pieces: tuple = (),
) -> str:
    """Write a synthetic SentencePiece model without byte fallback and return its path."""
    pieces = [
        ("<unk>", 0, kinds.UNKNOWN),
        *[(p, s, kinds.NORMAL) for p, s in scores.items()],
    ]
    pieces += [(piece, 0, kinds.USER_DEFINED) for piece in user_defined_pieces]
    entries = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    ]
    path.write_bytes(
        b"".join(entries)
        + encode_protobuf_field(2, bytes([0x18, algorithm]))
        + normalizer_proto
    )
    return str(path)


def test_shortest_path_encoding_matches_bpe_merges(encode, library, model_path):
    texts = make_random_texts(FRAGMENTS) + make_random_texts(
        PieceModel.load(model_path).pieces, 10_000
    )
    assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_words_exceeding_lattice_size(encode, library):
    texts = [
        "a" * 300_001,
        " " * 70_000,
        "".join(make_random_texts([*"ACGT", "日\U0001f9ff"], 30_000)),
    ]
    assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


@given(st.lists(st.text(), min_size=1, max_size=5))
def test_encoding_matches_sentencepiece_for_arbitrary_text(encode, library, texts):
    assert encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("algorithm", [kinds.UNIGRAM, kinds.BPE])
@pytest.mark.parametrize("rules", ["identity", "nmt_nfkc_cf"])
@pytest.mark.parametrize(
    "reserved", [(), ("<A>", "<A", "A><", "\t", "\t\t", "e", "?▁?")]
)
def test_matches_sentencepiece_across_algorithms_and_normalizers(
    tmp_path, algorithm, rules, reserved
):
    rng = Random(algorithm)
    pieces = {*"abf▁", *["".join(rng.choices("abf▁", k=2 + n % 3)) for n in range(60)]}
    normalizer = SentencePieceNormalizer(
        rule_name=rules,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    scores = {piece: -rng.randrange(1, 1 << 14) / 1024 for piece in sorted(pieces)}
    normalizer_proto = normalizer.serialized_model_proto()
    path = write_model(tmp_path / "m", algorithm, scores, normalizer_proto, reserved)
    model = PieceModel.load(path)
    processor = SentencePieceProcessor(model_file=path)
    texts = make_random_texts(
        ["a", "b", "A", " ", " ", "\t", "ﬀ", "ａ", "e\u0301", "?", "\u200b", *reserved]
    )
    ids = Encoder(model)(pa.array(texts))
    mismatches = [
        pair
        for pair in zip(ids.to_pylist(), processor.encode(texts))
        if pair[0] != pair[1]
    ]
    # Only the score bonus for user-defined pieces is inexact, so rounding may break ties
    # between paths differently.
    assert len(mismatches) <= (
        len(texts) / 100 if reserved and algorithm == kinds.UNIGRAM else 0
    )
    assert all(
        sorted(filter(None, a)) == sorted(filter(None, b)) for a, b in mismatches
    )
    assert Decoder(model)(ids).to_pylist() == [
        processor.decode(row) for row in ids.to_pylist()
    ]


def test_user_defined_pieces_are_encoded_and_counted_as_single_tokens(
    tmp_path, model_path
):
    # These chat markers are synthetic.
    markers = ["<turn>", "<turn>>", "end▁of▁turn", "\n\n"]
    type_field = bytes([0x18, kinds.USER_DEFINED])
    marker_entries = b"".join(
        encode_protobuf_field(1, encode_protobuf_field(1, marker.encode()) + type_field)
        for marker in markers
    )
    path = tmp_path / "chat.model"
    path.write_bytes(Path(model_path).read_bytes() + marker_entries)
    texts = make_random_texts([*FRAGMENTS, *markers, "end of turn", "<turn", ">"])
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert Encoder(PieceModel.load(path))(pa.array(texts)).to_pylist() == expected
    assert TokenCounter(str(path))(pa.array(texts))[0].tolist() == list(
        map(len, expected)
    )


def test_round_trip_preserves_text_without_shuffle(spark, library, model_path):
    texts = [*EDGE_CASE_TEXTS, "  padded  ", prose(1), prose(1), prose("long", 100_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    decoded = with_decoded_text(
        with_piece_ids(docs, model_path), model_path, text_col="decoded"
    )
    rows = collect_by_id(decoded)
    for n, text in enumerate(texts):
        assert rows[n].token_ids == library.encode(text or "")
        assert rows[n].decoded == (text or "").replace("▁", " ")
    assert "hashpartitioning" not in get_query_plan(decoded)


def test_decodes_null_special_and_invalid_token_ids(spark, library, model_path):
    lead_byte_id = library.piece_to_id("<0xE6>")
    word_id = library.piece_to_id("▁the")
    expected = [
        (None, ""),
        ([], ""),
        ([1, word_id, 2], "the"),
        ([word_id, lead_byte_id], "the\ufffd"),
    ]
    expected += [([-1], " ⁇ "), ([None], " ⁇ "), ([10**6], " ⁇ ")]
    ids_df = create_dataframe(
        spark, [row[:1] for row in expected], "token_ids array<int>"
    ).coalesce(1)
    assert to_multiset(with_decoded_text(ids_df, model_path)) == to_multiset(expected)


@pytest.mark.parametrize(
    "name", [PIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_match_reference_tokenizer(spark, library, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_random_texts(FRAGMENTS, 500),
        prose(1),
        prose(1),
        prose(2, 50_000),
        "of the",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collect_by_id(with_token_counts(docs, tokenizer_path(name)))
    if name == PIECE_MODEL:
        encodings = library.encode([text or "" for text in texts])
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        encodings = [
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        ]
    assert [rows[n].n_tokens for n in range(len(texts))] == list(map(len, encodings))
    assert rows[len(texts) - 1].n_whole_tokens == 2


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(tmp_path):
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    model = {"type": "BPE", "vocab": vocabulary, "merges": ["b c", "a b", "ab c"]}
    (tmp_path / "made-up.json").write_text(json.dumps({"model": model}))
    counter = TokenCounter(str(tmp_path / "made-up.json"))
    assert sorted(counter.whole.to_pylist()) == ["a", "ab", "b", "bc", "c"]
    assert counter(pa.array(["abc", "ab"]))[0].tolist() == [2, 1]


def test_empty_input_returns_no_rows(spark, model_path):
    encoded = with_piece_ids(
        with_token_counts(documents(spark, []), model_path), model_path
    )
    assert with_decoded_text(encoded, model_path).collect() == []
