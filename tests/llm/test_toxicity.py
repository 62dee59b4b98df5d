import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.arrays import sizes_to_offsets, parent_indices
from larder.llm.block_max import BlockMaxIndex
from larder.llm.queries import read_table, report_toxicity_scores
from larder.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)

# Made-up insults.
INSULTS = ["grumpkin", "snarfle", "blegh", "zorp"]


def generate_toxic_text(seed):
    return f"{generate_text(seed, 60)} {', '.join(random.Random(seed).sample(INSULTS, 2))}!"


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int").coalesce(1)


TRAINING_ROWS = [
    (index, generate_toxic_text(index) if index % 5 == 0 else generate_text(index, 60))
    for index in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(index, int(index % 5 == 0)) for index in range(300)]
    label_rows += [(None, 1), (1, None), (0, 0), (7777, 1), (-5, 0), (907, 0), (907, 0)]
    return fit_toxicity(
        create_documents_df(spark, TRAINING_ROWS + make_edge_case_rows()),
        labels(spark, label_rows),
        max_examples=200,
    )


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = BlockMaxIndex(
        vectors.nonzero()[1],
        vectors[vectors > 0],
        sizes_to_offsets((vectors > 0).sum(axis=1)),
        30,
        8,
    )
    for query in vectors[:60]:
        scores = vectors @ query
        expected_ids = sorted(
            np.flatnonzero(scores), key=lambda vector_id: -scores[vector_id]
        )[:k]
        actual_ids, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], k
        )
        assert list(actual_ids) == expected_ids and list(actual_scores) == list(
            scores[expected_ids]
        )


def test_fit_caps_sample_size_and_selects_only_discriminative_terms(model):
    assert model.labels.sum() == 60 and len(model.labels) <= 160
    assert set(model.space.terms.to_pylist()) == set(INSULTS)


def test_evidence_has_exact_cosine_similarity_to_nearest_neighbors(spark, model):
    text = "ZORP zorp, “Blegh” and more"
    text_by_id = dict(TRAINING_ROWS)
    terms, weights, offsets = model.space.vectors(
        pa.array([text, *(text_by_id.get(doc_id, "") for doc_id in model.doc_ids)])
    )
    dense = np.zeros((len(offsets) - 1, len(model.space.idf)))
    dense[parent_indices(offsets), terms] = weights
    similarities = dict(zip(model.doc_ids, dense[1:] @ dense[0]))
    evidence = (
        score_toxicity(create_documents_df(spark, [(1, text)]), model).first().evidence
    )
    assert np.linalg.norm(dense, axis=1) == pytest.approx(1)
    assert [example.similarity for example in evidence] == pytest.approx(
        sorted(similarities.values(), reverse=True)[:25]
    )
    assert all(
        example.toxic
        and example.similarity == pytest.approx(similarities[example.doc_id])
        for example in evidence
    )


def test_drops_only_toxic_rows_regardless_of_term_position(spark, model):
    toxic_rows = [
        (1, generate_toxic_text(5000)),
        (None, generate_text(1, 30_000) + " zorp blegh"),
        (3, "Grumpkin-snarfle"),
    ]
    docs_df = create_documents_df(spark, make_edge_case_rows() + toxic_rows)
    assert rows_equal(
        drop_toxic(docs_df, model).collect(),
        create_documents_df(spark, make_edge_case_rows()).collect(),
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    scores = score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, []))).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 and not row.evidence for row in scores
    )


def test_held_out_precision_recall_and_calibration_meet_thresholds(spark, data_dir):
    sample_dir = f"{data_dir}/sf0.1"
    held_out_df = (
        report_toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    metric_exprs = (
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1)",
    )
    precision, recall, bias = held_out_df.selectExpr(
        *metric_exprs, "avg(score - toxic)"
    ).first()
    # Label noise limits recall: about 1 in 15 toxic labels in the sample is on junk text with no toxic terms.
    assert precision > 0.95 and recall > 0.9 and abs(bias) < 0.01
