"""Check the built-in corpus queries against reference SQL or the tokenizer, using sample data plus edge cases."""

import struct
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from larder.crosscheck import build_expected_sql
from larder.llm import queries
from larder.llm.tokenizing import get_vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_rows


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs, pages = (
        pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "pages")
    )
    edge_case_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()
    ]
    edge_case_pages = [
        page | {"page_id": -page["page_id"]} for page in pages.to_pylist()[::3]
    ] + [{"page_id": 9000}, {}]
    for name, table, extra_rows in (
        ("documents", docs, edge_case_docs),
        ("pages", pages, edge_case_pages),
    ):
        pq.write_table(
            pa.Table.from_pylist(table.to_pylist() + extra_rows, table.schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def run_reference_query(corpus_dir, query_name, **tables) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            tables[table_name] = pq.read_table(f"{corpus_dir}/{table_name}.parquet")
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(build_expected_sql(query_name)).to_arrow_table()


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.exact_copies, "exact_copies"),
        (queries.archived_pages, "archived_pages"),
        (queries.report_repetition_checks, "repetition_counts"),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, name):
    expected = run_reference_query(folder, name)
    assert_same_rows(
        query(spark, folder).select(expected.column_names).toArrow(), expected
    )


def test_base_scores_match_unigram_sql(spark, folder):
    ids = pq.read_table(f"{folder}/documents.parquet")["doc_id"].drop_null().unique()
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [
                crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids.to_pylist()
            ],
        }
    )
    expected = run_reference_query(folder, "unigram_scores", folds=folds)
    actual = (
        queries.report_language_model_scores(spark, folder)
        .select(expected.column_names)
        .toArrow()
    )
    sort_keys = [
        ("doc_id", "ascending"),
        ("n_tokens", "ascending"),
        ("base_score", "ascending"),
    ]
    assert_same_rows(
        actual.drop_columns("base_score"), expected.drop_columns("base_score")
    )
    actual_scores, expected_scores = (
        table.sort_by(sort_keys)["base_score"].to_pylist()
        for table in (actual, expected)
    )
    assert actual_scores == pytest.approx(expected_scores)


def test_packed_pieces_have_correct_checksums_and_low_padding(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.01"
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.PACKING_VOCABULARY))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc in docs
    }
    pieces = queries.report_packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == crc32(struct.pack(f"<{piece.length}I", *expected_ids))
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_every_segmentation_round_trips(spark, folder):
    segmentations_df = queries.report_best_segmentations(spark, folder)
    doc_count = queries.read_table(spark, folder, "documents").count()
    assert tuple(
        segmentations_df.selectExpr("count_if(rank = 1)", "every(round_trip)").first()
    ) == (doc_count, True)
