"""Two exact, linear-time optimizations for MinHash buckets that are too large for pairwise comparison.

Oversized buckets have two causes. If unrelated documents share a passage, most of them have too many
unique n-grams to match anything and can be pruned. If one text has many near duplicates, most of them
are close to a central document and, since Jaccard distance is a metric, close to each other.
"""

from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from larder.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    parent_indices,
    run_offsets,
)
from larder.llm.minhash import build_ngram_sets
from larder.llm.texts import iter_text_batches
from larder.llm.tiles import Similarity
from larder.operators.joins import prepare_lookup

NGRAMS_PER_PARTITION = 1 << 20
MULTIPLE_NODES = -1


def prune_isolated_nodes(
    nodes: DataFrame, total_ngrams: int, similarity: Similarity
) -> DataFrame:
    """Return the rows (`node`, `size`, `text`) that share enough n-grams with other nodes to possibly have an edge."""
    n_partitions = 1 + total_ngrams // NGRAMS_PER_PARTITION

    def partition_ngrams(batches):
        for batch in iter_text_batches(batches, 8 << 20):
            ngrams, offsets = build_ngram_sets(batch["text"], similarity.n)
            ngrams, first_idx, counts = np.unique(
                ngrams, return_index=True, return_counts=True
            )
            owners = np.where(
                counts == 1,
                batch["node"].to_numpy()[parent_indices(offsets)[first_idx]],
                MULTIPLE_NODES,
            )
            partition_ids = ((ngrams >> 32) * np.uint64(n_partitions) >> 32).astype(
                np.int64
            )
            bounds = run_offsets(partition_ids)
            columns = [
                partition_ids[bounds[:-1]],
                ragged_to_binary(ngrams, bounds),
                ragged_to_binary(owners, bounds),
            ]
            yield pa.record_batch(columns, names=["part", "grams", "holders"])

    def count_unique_ngrams(partition):
        _, first_idx, counts = np.unique(
            binary_to_ragged(partition["grams"], np.uint64)[0],
            return_index=True,
            return_counts=True,
        )
        owners = binary_to_ragged(partition["holders"], np.int64)[0][
            first_idx[counts == 1]
        ]
        return pa.table(
            list(np.unique(owners[owners != MULTIPLE_NODES], return_counts=True)),
            names=["node", "own"],
        )

    partitioned = nodes.select("node", "text").mapInArrow(
        partition_ngrams, "part long, grams binary, holders binary"
    )
    unique_counts = (
        partitioned.groupBy("part")
        .applyInArrow(count_unique_ngrams, "node long, own long")
        .groupBy("node")
        .sum("own")
    )
    n_shared = col("size") - coalesce("sum(own)", lit(0))
    return (
        nodes.join(unique_counts, "node", "left")
        .filter(similarity.holds(n_shared, col("size")))
        .select(*nodes.columns)
    )


def find_cliques(
    members: DataFrame, nodes: DataFrame, similarity: Similarity, pairwise_linked: bool
) -> DataFrame:
    """Return `node` and `clique` for the nodes that are close to the most central node of their largest bucket.

    With `pairwise_linked`, a node must be within half the distance threshold of the centre, so every pair in a
    clique has an edge. Otherwise an edge to the centre is enough, which puts them in one connected component.
    """
    members = members.join(nodes.select("node"), "node")
    largest_buckets = members.groupBy("node").agg(
        expr("max(struct(load, bucket)).bucket AS home"),
        F.sum("load").alias("centrality"),
    )
    centres = largest_buckets.groupBy("home").agg(
        expr("max(struct(centrality, node)).node AS node")
    )
    centres = centres.join(nodes, "node").selectExpr(
        "home", "node AS clique", "text AS centre"
    )
    centre_similarity = (
        replace(similarity, threshold=(1 + similarity.threshold) / 2)
        if pairwise_linked
        else similarity
    )

    def filter_near_centre(batches):
        for batch in iter_text_batches(batches):
            centre_texts = batch["centre"].dictionary_encode()
            centre_sets = _split_ragged(
                *build_ngram_sets(centre_texts.dictionary, similarity.n)
            )
            is_near = []
            node_sets = _split_ragged(*build_ngram_sets(batch["text"], similarity.n))
            for ngrams, centre_idx in zip(node_sets, centre_texts.indices.to_numpy()):
                n_shared = len(
                    np.intersect1d(ngrams, centre_sets[centre_idx], assume_unique=True)
                )
                is_near.append(
                    centre_similarity.holds(
                        n_shared, len(ngrams) + len(centre_sets[centre_idx]) - n_shared
                    )
                )
            yield batch.select(["node", "clique"]).filter(is_near)

    pairs = (
        nodes.join(largest_buckets, "node")
        .join(prepare_lookup(centres), "home")
        .select("node", "clique", "centre", "text")
    )
    return pairs.mapInArrow(filter_near_centre, "node long, clique long")


def _split_ragged(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:end] for start, end in pairwise(offsets)]
