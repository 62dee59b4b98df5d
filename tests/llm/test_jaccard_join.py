import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from larder.llm.minhash import Banding, build_ngram_sets, compute_overlap_matrix
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)


def get_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
    return " ".join(words)


CHAIN_WORDS = generate_text(7, 400).split()
ROWS = [
    *make_edge_case_rows(),
    *(
        (index, apply_random_edits(generate_text(1, 200), index, index % 7))
        for index in range(90)
    ),
    *(
        (100 + index, generate_text(2, 150) + generate_text(100 + index, 5 + 2 * index))
        for index in range(40)
    ),
    *(
        (200 + index, " ".join(CHAIN_WORDS[8 * index : 8 * index + 100]))
        for index in range(30)
    ),
    *(
        (300 + size, " ".join(generate_text(3, 104).split()[:size]))
        for size in (83, 84, 104)
    ),
    (500, "two words"),
    (501, " two\nwords "),
    (502, "two words more"),
]


def brute_force_clusters(rows):
    shingles = [get_shingles(text) for _, text in rows]
    link_counts = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if 5 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), members, link_count in zip(rows, clusters, link_counts):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield doc_id, min(ids, default=None), len(members), link_count


def test_chooses_most_selective_banding_that_meets_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(23, 5).recall(0.8) < 0.9999 and Banding(21, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [generate_text(seed, 104).split() for seed in range(500)]
    texts = pa.array(
        [" ".join(words[:size]) for words in word_lists for size in (84, 104)]
    )
    hashes = Banding(24, 5).band_hashes(*build_ngram_sets(texts, 5))
    assert np.mean(hashes[::2] == hashes[1::2]) == pytest.approx(0.8**5, abs=0.02)


def test_overlaps_are_exact_for_rare_and_common_ngrams():
    texts = [
        apply_random_edits(generate_text(index % 2, 1500), index, 40)
        for index in range(50)
    ] + ["", "a b"]
    overlaps = compute_overlap_matrix(*build_ngram_sets(pa.array(texts), 5))
    shingles = list(map(get_shingles, texts))
    for i, j in combinations(range(len(texts)), 2):
        assert overlaps[i, j] == overlaps[j, i] == len(shingles[i] & shingles[j])


@pytest.mark.parametrize(
    "slice_load", [400_000, 4000], ids=["whole buckets", "crowded buckets"]
)
def test_clusters_and_link_counts_match_brute_force(spark, slice_load):
    joined_df = jaccard_join(
        create_documents_df(spark, ROWS), JoinSettings(slice_load=slice_load)
    )
    assert rows_equal(
        joined_df.select("doc_id", "class_id", "class_size", "n_links").collect(),
        brute_force_clusters(ROWS),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df, JoinSettings(slice_load=4000))
    assert deduped_df.dtypes == docs_df.dtypes
    clusters = {
        (cluster_id, size) for _, cluster_id, size, _ in brute_force_clusters(ROWS)
    }
    assert rows_equal(
        deduped_df.select("doc_id", "node").collect(),
        [(cluster_id, "extra") for cluster_id, _ in clusters],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
