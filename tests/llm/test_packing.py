from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.packing import assemble_sequences, pack_documents
from larder.llm.packing_plan import full_combinations, plan_layouts, solve_repeats
from larder.llm.tokenizing import Encoder, get_vocabulary_path
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    " ",
    "a",
    "the",
    "'s",
    "'",
    ".",
    ",",
    "é",
    "×",
    "漢",
    "7",
]


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = get_vocabulary_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_combinations_are_integer_partitions_with_at_most_three_parts():
    assert full_combinations(5).tolist() == [
        [5, 0, 0],
        [4, 1, 0],
        [3, 1, 1],
        [3, 2, 0],
        [2, 2, 1],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_optimality_conditions(seed):
    combinations = full_combinations(48)
    histogram = np.append(
        0.0, np.random.default_rng(seed).integers(0, 10 ** (2 * seed + 1), 48)
    )
    repeats = solve_repeats(combinations, histogram)
    residual = histogram - np.bincount(combinations.ravel(), np.repeat(repeats, 3))
    residual[0] = 0
    neg_gradient = residual[combinations].sum(axis=1) / histogram.max()
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


def test_least_squares_finds_perfect_packing_where_greedy_fails():
    assert plan_layouts({7: 1000, 5: 1000, 4: 1000}, 16) == {(7, 5, 4): 1000}


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(st.integers(1, 257), st.integers(1, 10**12)),
    st.sampled_from([257, 300]),
)
def test_layouts_preserve_length_histogram(histogram, window):
    packed_counts = Counter()
    for layout, repeats in plan_layouts(histogram, window).items():
        assert 0 < sum(layout) <= window and repeats > 0
        for length in layout:
            packed_counts[length] += repeats
    assert packed_counts == histogram


@pytest.mark.parametrize("max_padding", [0.02, 1])
def test_packs_every_token_once_without_gaps(spark, max_padding):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
    tokenizer.encode_special_tokens = True
    rows = [
        *make_edge_case_rows(),
        *(
            (index, generate_text(index, index if index < 100 else 24))
            for index in range(300)
        ),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        get_vocabulary_path(BYTE_BPE_FILE),
        1,
        128,
        max_padding,
    )

    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u2").tolist()
        assert piece.offset == len(
            sequences[piece.sequence_id]
        ) and piece.length == len(ids)
        assert max_padding < 1 or piece.start % 128 == 0
        sequences[piece.sequence_id] += ids
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )

    lengths = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(lengths) <= 128 and min(lengths[:-1]) >= max(128 * (1 - max_padding), 1)
    assembled = {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df, 0, 128).collect()
    }
    assert assembled == {
        sequence_id: ids + [0] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_vocabulary_path(BYTE_BPE_FILE), 1
        ).collect()
        == []
    )
