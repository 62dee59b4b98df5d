from collections import defaultdict
from hashlib import sha256

import pytest

from larder.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)

TEXT = generate_text(1, 900)
ROWS = [
    *make_edge_case_rows(),
    *((index, TEXT) for index in range(30)),
    (30, TEXT + " "),
    (31, TEXT.upper()),
    (32, TEXT[:-1]),
    (33, "one.two."),
    (34, "two.one."),
    (35, "one.one.two."),
    (36, "é"),
    (37, "é"),
    *((100 + index, generate_text(index % 20, 3)) for index in range(50)),
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_sentences": 1, "digest_bits": 2}],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, options):
    assert rows_equal(
        find_exact_duplicates(create_documents_df(spark, ROWS), **options)
        .drop("row_key")
        .collect(),
        brute_force_dedup(ROWS),
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [TEXT, "A new opening. " + TEXT, "x" * 200_000]
    chunks = defaultdict(list)
    for row in (
        split_content_defined_chunks(create_documents_df(spark, enumerate(texts)))
        .orderBy("position")
        .collect()
    ):
        chunks[row.doc_id].append(row.chunk)
    assert ["".join(chunks[index]) for index in range(3)] == texts
    assert len(chunks[0]) > 3 and set(chunks[0][1:]) <= set(chunks[1])
    assert max(map(len, chunks[2])) == 65_536


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark, any_size):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(row[0], row[4], "extra") for row in brute_force_dedup(ROWS) if row[3]]
    assert rows_equal(
        deduped_df.selectExpr(
            "doc_id", "sha2(coalesce(text, ''), 256)", "row_key"
        ).collect(),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
