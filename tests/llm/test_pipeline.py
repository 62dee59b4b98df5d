import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm.queries import END_ID, PACKING_VOCABULARY
from larder.llm.tokenizing import get_vocabulary_path
from larder.storage.scratch import materialize
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

CLEAN_ROWS = [(index, generate_text(index, 120)) for index in range(60)]
# Nonsense words stand in for toxic terms.
TOXIC_ROWS = [
    (index, generate_text(index, 80) + " zorp blegh") for index in range(100, 120)
]
DUPLICATE_PASSAGE = generate_text(3, 120)[:400]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[1][1]),
    (201, CLEAN_ROWS[2][1] + " one more"),
    (202, f"{generate_text(202, 90)}<{DUPLICATE_PASSAGE}>"),
]


def write_corpus(spark, corpus_dir, rows, labels):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the output rows of each pipeline stage, keyed by stage name."""
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_ROWS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS[:15]
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + make_edge_case_rows(),
        labels,
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, result_df.collect()
    return rows_by_stage


def ids(rows):
    return {row[0] for row in rows}


def test_each_filter_drops_only_expected_documents(after):
    assert ids(after["toxicity"]) == ids(
        CLEAN_ROWS + DUPLICATE_ROWS + make_edge_case_rows()
    )
    assert ids(after["toxicity"]) - ids(after["exact_dedup"]) == {1, -5}
    assert ids(after["exact_dedup"]) - ids(after["ngram_jaccard_join"]) == {201, 901}


def test_suffix_array_dedup_removes_only_duplicate_passage(after):
    (changed,) = set(after["suffix_array_dedup"]) - set(after["ngram_jaccard_join"])
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        202,
        f"{generate_text(202, 90)}<>",
        len(generate_text(202, 90)) + 2,
    )
    assert len(after["suffix_array_dedup"]) == len(after["ngram_jaccard_join"])


def test_packing_preserves_tokens_of_deduplicated_documents(after):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    tokenizer.encode_special_tokens = True
    deduped_rows = after["suffix_array_dedup"]
    expected = [
        token
        for row in deduped_rows
        for token in (*tokenizer.encode(row.text).ids, END_ID)
    ]
    assert sorted(
        token for row in after["packing"] for token in row.input_ids[: row.n_tokens]
    ) == sorted(expected)
    assert {doc_id for row in after["packing"] for doc_id in row.doc_ids} == ids(
        deduped_rows
    )
    assert {len(row.input_ids) for row in after["packing"]} == {2048}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
