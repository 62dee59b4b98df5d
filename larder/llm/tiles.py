"""Pairwise comparison of MinHash bucket members in size-bounded tiles, without materializing a list of pairs.

Each bucket is split into slices, and a tile consists of one or two slices. Each pair of members is compared
in exactly one tile: the tile for their slices in the first band where they collide.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from larder.llm.arrays import run_offsets
from larder.llm.minhash import build_ngram_sets, compute_overlap_matrix

TILE_KEY = ("bucket", "low", "high")
LINKS_SCHEMA = "node long, leader long, links long"


@dataclass(frozen=True)
class Similarity:
    """Match criterion: two texts are linked if their word `n`-gram sets have Jaccard similarity >= `threshold`."""

    n: int
    threshold: Fraction

    def holds(self, intersection, union):
        """Check `intersection / union >= threshold` using integer arithmetic. Accepts arrays or columns."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def filter_candidate_members(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Filter sorted tiles to rows in a candidate pair, so that only their texts need to be fetched."""
    for tiles in _iter_complete_tiles(batches):
        candidate_masks = [
            tiles.candidates(rows, similarity).any(axis=0) for rows in tiles.slices
        ]
        yield tiles.batch.filter(np.concatenate(candidate_masks))


def verify_links(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield each linked member of sorted tiles with its smallest connected node and its count of linked rows."""
    for tiles in _iter_complete_tiles(batches):
        nodes = tiles.batch["node"].to_numpy()
        copies = tiles.batch["copies"].to_numpy()
        leaders = nodes.copy()
        link_counts = np.zeros(len(nodes), np.int64)
        for rows in tiles.slices:
            sizes = tiles.sizes[rows]
            adjacency = tiles.candidates(rows, similarity)
            overlaps = compute_overlap_matrix(
                *build_ngram_sets(tiles.batch["text"][rows], similarity.n)
            )
            for member, size in enumerate(sizes):
                intersection = overlaps[member].astype(np.int64)
                adjacency[member] &= similarity.holds(
                    intersection, size + sizes - intersection
                )
                link_counts[rows.start + member] = copies[rows] @ adjacency[member]
            leaders[rows] = _min_connected_node(adjacency, nodes[rows])
        yield pa.record_batch(
            [nodes, leaders, link_counts], names=["node", "leader", "links"]
        ).filter(link_counts > 0)


class _TileBatch:
    """A batch of complete tiles; `slices` holds the row range of each tile."""

    def __init__(self, batch: pa.RecordBatch, offsets: np.ndarray):
        self.batch = batch
        self.slices = [slice(*bounds) for bounds in pairwise(offsets)]
        self.sizes, self.band, self.part, self.low, self.high = (
            batch[name].to_numpy() for name in ("size", "band", "slice", "low", "high")
        )
        self.clique = batch["clique"].to_numpy()
        self.bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)

    def candidates(self, rows: slice, similarity: Similarity) -> np.ndarray:
        """Return a boolean matrix of the candidate pairs to verify in this tile."""
        pairs = _pairwise_not_equal(self.clique[rows])
        if self.low[rows.start] != self.high[rows.start]:
            pairs &= _pairwise_not_equal(self.part[rows])
        for earlier_band in self.bands[rows, : self.band[rows.start]].T:
            pairs &= _pairwise_not_equal(earlier_band.copy())
            if not pairs.any():
                return pairs
        passes_size_filter = similarity.holds(self.sizes[rows, None], self.sizes[rows])
        return pairs & passes_size_filter & passes_size_filter.T


def _pairwise_not_equal(values: np.ndarray) -> np.ndarray:
    return values[:, None] != values


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileBatch]:
    pending_tile = None
    for batch in batches:
        batch = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        offsets = np.unique(
            np.concatenate([run_offsets(batch[name].to_numpy()) for name in TILE_KEY])
        )
        pending_tile = batch[offsets[-2] :]
        if len(offsets) > 2:
            yield _TileBatch(batch[: offsets[-2]], offsets[:-1])
    if pending_tile is not None:
        yield _TileBatch(pending_tile, np.array([0, len(pending_tile)]))


def _min_connected_node(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    min_nodes = nodes.copy()
    unvisited = adjacency.any(axis=0)
    for member in np.argsort(nodes):
        frontier = [member] if unvisited[member] else []
        while len(frontier):
            min_nodes[frontier], unvisited[frontier] = nodes[member], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_nodes
