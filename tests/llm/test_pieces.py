"""Tests for streaming Viterbi segmentation against exhaustive search, and for token IDs against SentencePiece."""

import random
import struct
from collections import Counter
from functools import cache
from itertools import cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_rows_by,
    create_corpus_df,
    generate_text,
)
from wardbook.llm import segments
from wardbook.llm.piece_model import PieceModel
from wardbook.llm.pieces import with_decoded_text, with_piece_ids
from wardbook.llm.queries import PIECE_MODEL
from wardbook.llm.segments import resolve_tokenizer_path
from wardbook.llm.viterbi import Segmenter
from wardbook.operators.sizing import create_small_dataframe


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(PIECE_MODEL).read_bytes())


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("abc", max_size=40),
)
def test_segmenter_finds_optimal_segmentation(scores, text):
    def score_piece(_previous, piece):
        return scores.get(piece, -20)

    @cache
    def compute_best_score(suffix):
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if size == 1 or suffix[:size] in scores
        ]
        return max(
            (
                score_piece("", prefix) + compute_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    pieces = list(Segmenter(scores, score_piece)(text))
    assert "".join(pieces) == text and sum(
        score_piece("", piece) for piece in pieces
    ) == compute_best_score(text)


def test_stream_emits_ids_incrementally_for_unbounded_text_without_spaces(
    model, library
):
    consumed = []
    characters = (
        consumed.append(character) or character for character in cycle("thestation")
    )
    ids = list(islice(model.stream(characters), 1000))
    assert len(consumed) - len(library.decode(ids)) < 64


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \nae=-.té▁"), min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def build_unigram_model(scores):
    """Return the serialized protobuf of a synthetic unigram model with the given piece scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    return b"".join(
        [
            encode_piece("<unk>", 0, 2),
            *(encode_piece(text, score, 1) for text, score in scores.items()),
        ]
    )


def test_unigram_model_ids_match_sentencepiece():
    rng = random.Random(7)
    text = generate_text(7, 300)
    escaped_text = "▁" + text.replace(" ", "▁")
    pieces = {
        escaped_text[i : i + size]
        for i in range(len(escaped_text))
        for size in (1, rng.randint(2, 6))
    }
    model_proto = build_unigram_model(
        {piece: -rng.uniform(1, 9) for piece in sorted(pieces)}
    )
    texts = [text, generate_text(8, 40), "  ba   de?", "", "日本語 ba??de 😀😀", "!!"]
    expected = [
        SentencePieceProcessor(model_proto=model_proto).encode(text) for text in texts
    ]
    assert PieceModel(model_proto).encode(pa.array(texts)).to_pylist() == expected


def test_segment_cache_eviction_does_not_change_ids(model, library, monkeypatch):
    monkeypatch.setattr(segments, "REMEMBERED_SEGMENTS", 20)
    for text in (generate_text(seed % 2, 100) for seed in range(4)):
        assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_edge_case_rows_round_trip(spark, library):
    rows = [*EDGE_CASE_ROWS, (1, "<s> </s> <unk> <0x41>")]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    decoded_df = with_decoded_text(
        with_piece_ids(
            create_corpus_df(spark, rows, "token_ids", "decoded"), model_path
        ),
        model_path,
    )
    expected = Counter(
        (doc_id, tuple(library.encode(text or "")), text or "") for doc_id, text in rows
    )
    assert count_rows_by(decoded_df, "doc_id", "token_ids", "decoded") == expected
    assert not count_rows_by(
        with_decoded_text(
            with_piece_ids(create_corpus_df(spark, []), model_path), model_path
        ),
        "decoded",
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    ids_df = create_small_dataframe(
        spark,
        [(None,), ([],), ([1, 2],), ([258],), ([68, None, -1, 10**6],)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded
        for row in with_decoded_text(
            ids_df, resolve_tokenizer_path(PIECE_MODEL)
        ).collect()
    ]
    assert decoded == [None, "", "", "�", "A" + " ⁇ " * 3]
