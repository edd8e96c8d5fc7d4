"""Tests that token counts match reference unigram tokenizers with the same pieces and scores."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers.models import Unigram

from tests.llm.corpus import create_docs_df, make_edge_case_rows, read_table_rows
from tests.support import assert_same_rows, collect_sorted_tuples
from trilane.llm.inputs import get_tokenizer_path
from trilane.llm.queries import PIECE_MODEL, document_token_counts
from trilane.llm.token_counts import PieceCounter, count_tokens

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def build_reference_unigram(scores, byte_fallback):
    fallback_pieces = ["<unk>", *BYTE_PIECES * byte_fallback]
    min_score = min(scores.values())
    return Unigram(
        [*((piece, min_score) for piece in fallback_pieces), *scores.items()],
        0,
        byte_fallback,
    )


@pytest.fixture(scope="module")
def expected_count():
    model = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    normal_piece_ids = range(3 + len(BYTE_PIECES), len(model))
    unigram = build_reference_unigram(
        {model.id_to_piece(i): model.get_score(i) for i in normal_piece_ids}, True
    )
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abéx😀", max_size=14),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference(scores, word, byte_fallback):
    expected = build_reference_unigram(scores, byte_fallback).tokenize(word)
    assert PieceCounter(scores, byte_fallback).count(word) == len(expected)


def test_tie_break_prefers_longer_last_piece_even_with_more_pieces():
    scores = {"abcd": -3.0, "e": -1.0, "a": -1.0, "b": -1.0, "cde": -2.0}
    assert PieceCounter(scores, False).count("abcde") == 3


@pytest.mark.parametrize(
    "more", [{}, {"a▁b": -1.0}], ids=["words", "piece across words"]
)
def test_unigram_model_file_counts_match_sentencepiece(spark, tmp_path, more):
    # Build a synthetic unigram model.
    scores = {
        "▁": -2.0,
        "a": -2.5,
        "b": -2.5,
        "▁a": -3.0,
        "ab": -3.5,
        "ba": -3.5,
        "▁aba": -7.25,
    }
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in (scores | more).items():
        model.pieces.add(piece=piece, score=score)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    rows = list(enumerate(["aba  abab ba", "a b a b", "xyz ab xx", "", " bbb aaa "]))
    tokenizer = SentencePieceProcessor(model_file=str(path))
    expected = [(doc_id, len(tokenizer.encode(text))) for doc_id, text in rows]
    assert (
        collect_sorted_tuples(count_tokens(create_docs_df(spark, rows), str(path)))
        == expected
    )


def test_handles_edge_case_rows(spark, expected_count):
    counts_df = count_tokens(
        create_docs_df(spark, make_edge_case_rows()), get_tokenizer_path(PIECE_MODEL)
    )
    assert_same_rows(
        collect_sorted_tuples(counts_df),
        [(i, expected_count(text)) for i, text in make_edge_case_rows()],
    )


def test_document_token_counts_query_matches_reference(spark, data_dir, expected_count):
    input_dir = data_dir("sf0.001")
    expected = [
        (doc_id, expected_count(text)) for doc_id, text in read_table_rows(input_dir)
    ]
    assert_same_rows(
        collect_sorted_tuples(document_token_counts(spark, input_dir)), expected
    )
