from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from larder.llm.piece_codec import SegmentedBatch, decode, decode_ids, encode_nbest
from larder.llm.piece_lattice import PieceVocabulary
from larder.llm.queries import PIECE_MODEL
from larder.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)


@cache
def vocabulary():
    return PieceVocabulary.load(get_vocabulary_path(PIECE_MODEL))


@cache
def get_piece_scores():
    fallback_ids = set(vocabulary().byte_ids)
    pieces = enumerate(zip(vocabulary().spellings.to_pylist(), vocabulary().scores))
    return {
        piece.decode(): score
        for i, (piece, score) in pieces
        if piece and i not in fallback_ids
    }


def compute_n_best_scores(text, n):
    """Compute the n best segmentation scores using naive dynamic programming over the full text."""
    text, best_scores = f" {text}" if text else "", [[0.0]]
    byte_score = vocabulary().scores[vocabulary().byte_ids[0]]
    for end in range(1, len(text) + 1):
        edge_scores = {
            start: get_piece_scores().get(text[start:end])
            for start in range(max(end - 20, 0), end)
        }
        edge_scores[end - 1] = edge_scores[end - 1] or byte_score * len(
            text[end - 1].encode()
        )
        path_scores = (
            prefix_score + score
            for start, score in edge_scores.items()
            if score
            for prefix_score in best_scores[start]
        )
        best_scores.append(sorted(path_scores, reverse=True)[:n])
    return best_scores[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.text("the aning.é漢𝄞▁\n") | st.text() | st.just(generate_text(1, 80)),
        min_size=1,
    ),
    st.integers(1, 12),
)
def test_n_best_segmentations_match_reference_and_round_trip(texts, n):
    segmentations = list(
        SegmentedBatch(vocabulary(), pa.array(texts)).segmentations(0, len(texts), n)
    )
    for index, text in enumerate(texts):
        ranks, scores, paths = zip(
            *(row[1:] for row in segmentations if row[0] == index)
        )
        assert list(scores) == pytest.approx(compute_n_best_scores(text, n))
        assert list(scores) == pytest.approx(
            [vocabulary().scores[ids].sum() for ids in paths]
        )
        assert ranks == tuple(range(1, len({ids.tobytes() for ids in paths}) + 1))
        assert set(decode(vocabulary(), pa.array(paths)).to_pylist()) == {text.encode()}


def test_encoding_and_decoding_are_compatible_with_sentencepiece():
    processor = SentencePieceProcessor(model_file=get_vocabulary_path(PIECE_MODEL))
    text = "  Naïve  𝄞 text\n\tends. "
    assert decode(vocabulary(), pa.array([processor.encode(text)])).to_pylist() == [
        text.encode()
    ]
    for *_, ids in SegmentedBatch(vocabulary(), pa.array([text])).segmentations(
        0, 1, 5
    ):
        assert processor.decode(ids.tolist()) == text


def test_edge_case_rows_round_trip(spark):
    path = get_vocabulary_path(PIECE_MODEL)
    encoded_df = encode_nbest(
        create_documents_df(spark, make_edge_case_rows()), path, n_best=2
    )
    expected = [
        (doc_id, rank + 1, True, text or "")
        for doc_id, text in make_edge_case_rows()
        for rank in range(len(compute_n_best_scores(text, 2)))
    ]
    assert rows_equal(
        decode_ids(encoded_df, path, ["doc_id", "rank", "round_trip"]).collect(),
        expected,
    )


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    lead_byte_id = int(vocabulary().byte_ids[0xC3])
    rows = [(1, None), (2, [1, None, 262, -4, 99999, 2]), (3, [lead_byte_id])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert rows_equal(
        decode_ids(df, get_vocabulary_path(PIECE_MODEL)).collect(),
        [(1, ""), (2, "in"), (3, "�")],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_nbest(
            create_documents_df(spark, []), get_vocabulary_path(PIECE_MODEL)
        ).collect()
        == []
    )
