"""Jaccard similarity self-join on word n-grams, using MinHash LSH with exact verification.

1. Sketch each text once, and collapse texts with identical n-gram sets into one node.
2. Shuffle nodes by band hash. Most fall only into singleton buckets and need no comparison.
3. Prune oversized buckets with exact filters (see `crowds`), then split all buckets into bounded tiles.
4. Fetch the candidate texts for each tile and verify them on their full n-gram sets (see `tiles`).
   Each tile emits a link count and one edge per member, so no stage produces a row per pair.
5. Compute the connected components of those edges to get the duplicate clusters.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from larder.llm.arrays import ragged_to_lists
from larder.llm.crowds import find_cliques, prune_isolated_nodes
from larder.llm.minhash import Banding, build_ngram_sets
from larder.llm.rows import (
    materialize_lookup,
    filter_kept_rows,
    row_key,
    get_shuffle_partitions,
)
from larder.llm.texts import map_texts, text_or_empty
from larder.llm.tiles import (
    LINKS_SCHEMA,
    TILE_KEY,
    Similarity,
    filter_candidate_members,
    verify_links,
)
from larder.operators.components import connected_components
from larder.operators.joins import prepare_lookup, broadcast_if_small
from larder.storage.scratch import materialize, materialize_with_metric

# Fixed load per tile member, added to its n-gram count. This bounds the size of the tile's matrices.
MEMBER_OVERHEAD = 400


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose `n`-word n-gram sets have a Jaccard similarity of at least `threshold`.

    Bands and rows are chosen, within `max_hashes`, to find a link at the threshold with probability `recall`;
    recall is higher for more similar texts. There are no false positives. Each bucket slice holds about
    `slice_load` n-grams, which bounds task memory without affecting the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    slice_load: int = 400_000

    @property
    def similarity(self) -> Similarity:
        return Similarity(self.n, Fraction(self.threshold).limit_denominator(1_000_000))

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per input row: `doc_id`, `class_id`, `class_size`, `n_links`, `kept` and `row_key`.
    `n_links` counts the other rows a row is linked to, including exact duplicates. Each cluster is a connected
    component, and `class_id` is its smallest `doc_id` (nulls last); the row with that id is marked `kept`.

    Texts are split on ASCII whitespace without normalization. A text with fewer than `n` words is linked only to
    texts with the same words, so null, empty and blank texts form one cluster. Duplicate rows link to each
    other and get identical results. Other columns are ignored, and empty input returns no rows.
    """
    return _run_jaccard_join(docs, settings, count_links=True)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the one row that `jaccard_join` keeps for each cluster, with all columns unchanged."""
    return filter_kept_rows(docs, _run_jaccard_join(docs, settings, count_links=False))


def _run_jaccard_join(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Run the join. Without `count_links`, pairs known to share a cluster are skipped and `n_links` is undefined."""
    sketches = materialize(_compute_sketches(docs, settings))
    first_row = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    ).alias("first")
    nodes = sketches.groupBy("gram_set", "size", "bands").agg(
        count("*").alias("copies"), first_row
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    members, clique_members = _prune_bucket_members(
        *_find_candidate_buckets(nodes), nodes, docs, settings, count_links
    )
    links = _compute_tile_links(members, nodes, docs, settings)
    links = materialize(
        links
        if clique_members is None
        else links.union(_compute_clique_links(clique_members, nodes))
    )

    clustered_nodes = (
        nodes.join(connected_components(links, "node", "leader"), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "gram_set",
            "first",
            "copies",
            "coalesce(component, node) AS class",
            "coalesce(links, 0) AS links",
        )
    )
    clusters = clustered_nodes.groupBy("class").agg(
        F.min("first").alias("head"), F.sum("copies").alias("class_size")
    )
    return sketches.join(
        clustered_nodes.join(prepare_lookup(clusters), "class"), "gram_set"
    ).selectExpr(
        "doc_id",
        "head.doc_id AS class_id",
        "class_size",
        "links + copies - 1 AS n_links",
        "row_key = head.row_key AS kept",
        "row_key",
    )


def _compute_sketches(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    n, banding = settings.n, settings.banding

    def sketch_batch(texts):
        ngrams, offsets = build_ngram_sets(texts, n)
        digests = [
            xxhash.xxh3_128_digest(ngrams[start:end])
            for start, end in pairwise(offsets)
        ]
        bands = ragged_to_lists(
            banding.band_hashes(ngrams, offsets).ravel(),
            banding.bands * np.arange(len(offsets)),
        )
        return digests, np.diff(offsets), bands

    return map_texts(
        docs,
        sketch_batch,
        "gram_set binary, size long, bands array<long>",
        carry=["doc_id", row_key()],
    )


def _find_candidate_buckets(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of non-singleton buckets, each with its bucket's `load`, and the maximum load."""
    members = nodes.select("node", "size", posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("n"), expr(f"sum(size + {MEMBER_OVERHEAD}) AS load")
    )
    candidates = members.join(
        materialize_lookup(buckets.filter("n > 1").drop("n")), "bucket"
    )
    return materialize_with_metric(candidates, expr("coalesce(max(load), 0)"))


def _prune_bucket_members(
    members: DataFrame,
    max_load: int,
    nodes: DataFrame,
    docs: DataFrame,
    settings: JoinSettings,
    count_links: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members that may have a link, each with its `clique` (itself by default), and any cliques found."""
    if max_load <= settings.slice_load:
        return members.withColumn("clique", col("node")), None
    is_hot_bucket = col("load") > settings.slice_load
    hot_members = members.filter(is_hot_bucket)
    hot_nodes, ngram_count = materialize_with_metric(
        _fetch_node_texts(hot_members, nodes, docs), F.sum("size")
    )
    hot_nodes = materialize(
        prune_isolated_nodes(hot_nodes, ngram_count, settings.similarity)
    )
    clique_members, row_count = materialize_with_metric(
        find_cliques(hot_members, hot_nodes, settings.similarity, count_links),
        count("*"),
    )
    remaining = members.filter(~is_hot_bucket).unionByName(
        hot_members.join(hot_nodes, "node", "left_semi")
    )
    labelled = remaining.join(
        broadcast_if_small(clique_members, row_count), "node", "left"
    )
    return labelled.withColumn("clique", coalesce("clique", "node")), clique_members


def _fetch_node_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return `node`, `size` and `text` for each distinct node in `members`."""
    keys = materialize_lookup(
        nodes.join(members, "node", "left_semi").select("first.row_key", "node", "size")
    )
    return (
        docs.select(row_key(), text_or_empty().alias("text"))
        .join(keys, "row_key")
        .drop("row_key")
        .distinct()
    )


def _assign_tiles(members: DataFrame, slice_load: int) -> DataFrame:
    """Assign each member to a slice and replicate it to every tile that includes that slice.

    The largest clique in a bucket gets dedicated slices with negative ids. These are paired with the other
    slices but not with each other.
    """
    clique_loads = members.groupBy("bucket", "clique").agg(
        expr(f"sum(size + {MEMBER_OVERHEAD}) AS load")
    )
    bucket_loads = clique_loads.groupBy("bucket").agg(
        expr("max(struct(load, clique)) AS main"), expr("sum(load) AS total")
    )
    slice_counts = bucket_loads.filter("total > main.load").selectExpr(
        "bucket",
        "main.clique AS main_clique",
        f"if(total > {slice_load}, ceil(main.load / {slice_load}), 0) AS main_slices",
        f"ceil((total - main.load) / {slice_load}) AS slices",
    )
    in_main_clique = "main_slices > 0 AND clique = main_clique"
    hash_expr = "xxhash64(node, bucket)"
    return (
        members.join(materialize_lookup(slice_counts), "bucket")
        .withColumn(
            "slice",
            expr(
                f"if({in_main_clique}, -1 - pmod({hash_expr}, main_slices), pmod({hash_expr}, slices))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(if(slice < 0, 0, -main_slices), slices - 1))"),
        )
        .selectExpr(
            "node",
            "clique",
            "band",
            "bucket",
            "slice",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
        )
    )


def _compute_tile_links(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, settings: JoinSettings
) -> DataFrame:
    similarity = settings.similarity

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(
            get_shuffle_partitions(df), *TILE_KEY
        ).sortWithinPartitions(*TILE_KEY)

    tiled = _assign_tiles(members, settings.slice_load).join(
        nodes.select("node", "size", "copies", "bands"), "node"
    )
    candidates = materialize(
        partition_by_tile(tiled).mapInArrow(
            lambda batches: filter_candidate_members(batches, similarity), tiled.schema
        )
    )
    with_texts = candidates.join(
        _fetch_node_texts(candidates, nodes, docs).drop("size"), "node"
    )
    return partition_by_tile(with_texts).mapInArrow(
        lambda batches: verify_links(batches, similarity), LINKS_SCHEMA
    )


def _compute_clique_links(clique_members: DataFrame, nodes: DataFrame) -> DataFrame:
    weighted = clique_members.join(nodes.select("node", "copies"), "node")
    totals = weighted.groupBy("clique").agg(F.sum("copies").alias("total"))
    return weighted.join(prepare_lookup(totals), "clique").selectExpr(
        "node", "clique AS leader", "total - copies AS links"
    )
