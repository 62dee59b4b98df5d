import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.anchors import split_into_anchored_spans
from larder.llm.arrays import sizes_to_offsets, concat_ranges
from larder.llm.deep_shallow import sort_suffixes
from larder.llm.substring_dedup import deduplicate_passages, remove_duplicate_substrings
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)


def brute_force_dedup(rows, length):
    docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for doc_id, sort_key, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                duplicate_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def collect_results(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 12, b"a" * 20]), min_size=60
    ),
    st.integers(1, 60),
)
def test_suffixes_are_in_lexicographic_order_within_each_bucket(parts, depth):
    text = b"".join(parts)
    count = len(text) - depth + 1
    keys = [
        (start >= count // 3, text[start : start + depth]) for start in range(count)
    ]
    buckets = np.array([0, count // 3, count])
    order, ranks = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(count), buckets, depth
    )
    sorted_keys = sorted(keys)
    assert [keys[start] for start in order] == sorted_keys
    assert list(ranks[1:] == ranks[:-1]) == [
        left == right for left, right in zip(sorted_keys, sorted_keys[1:])
    ]


def test_each_window_has_one_anchor_shared_by_identical_windows():
    texts = [
        b"",
        generate_text(1, 9000).encode(),
        b"short",
        b"x" * 50,
        b"ab" * 200,
        generate_text(1, 9000).encode()[777:],
    ]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    spans = split_into_anchored_spans(np.frombuffer(data, np.uint8), offsets, 50)
    starts = concat_ranges(spans.starts, spans.windows)
    assert list(starts) == [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - 49)
    ]
    anchor_by_window = {}
    for start, anchor in zip(starts, np.repeat(spans.anchors, spans.windows)):
        assert anchor_by_window.setdefault(data[start : start + 50], anchor) == anchor


@pytest.mark.parametrize(
    "length, options",
    [(50, {}), (50, {"hot_count": 3, "block_bytes": 9000}), (9, {"hot_count": 20})],
)
def test_dedup_matches_brute_force(spark, length, options):
    rng = random.Random(1)
    shared_text = generate_text(0, 200) + "é漢😀" * 30
    slices = [
        (rng.randrange(len(shared_text)), rng.randrange(30, 120)) for _ in range(300)
    ]
    rows = [
        (index // 2, generate_text(index + 1, 9) + shared_text[start:][:size])
        for index, (start, size) in enumerate(slices)
    ]
    rows += [
        *make_edge_case_rows(),
        (1000, "a" * 49),
        (1001, "a" * 50),
        (1002, "b" + "a" * 300),
        (1003, shared_text),
        (1004, shared_text),
    ]
    assert rows_equal(
        collect_results(
            remove_duplicate_substrings(
                create_documents_df(spark, rows), length, **options
            )
        ),
        brute_force_dedup(rows, length),
    )


def test_dedup_matches_brute_force_on_sample_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert rows_equal(
        collect_results(remove_duplicate_substrings(docs_df)),
        brute_force_dedup(docs_df.select("doc_id", "text").collect(), 50),
    )


def test_duplicate_rows_exceeding_block_size_are_preserved(spark):
    rows = [
        (1, generate_text(1, 30)),
        *[(2, generate_text(1, 60))] * 200,
        (3, generate_text(1, 90)),
    ]
    assert rows_equal(
        collect_results(
            remove_duplicate_substrings(
                create_documents_df(spark, rows), block_bytes=9000
            )
        ),
        brute_force_dedup(rows, 50),
    )


def test_passage_dedup_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(1, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"own ©{passage}è words"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "tiny"),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = deduplicate_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(1, rows[0][1]), (2, "own ©è words"), (4, None), (5, ""), (6, "tiny")]
    assert rows_equal(
        result_df.filter("kept = 'extra'").select("doc_id", "text").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_text_is_shuffled_once(spark, data_dir):
    result_df = remove_duplicate_substrings(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet") == 1
    assert "Exchange hashpartitioning" not in plan
