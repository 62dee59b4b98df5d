"""Exact top-k search by dot product over a block-max inverted index (Ding and Suel, 2011).

Vectors get sequential ids and are split into blocks, and the index stores each term's maximum weight per
block. This gives an upper bound on each block's scores, so a search skips blocks that cannot reach the top k.
"""

import numpy as np

from larder.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

INITIAL_ROUND_SIZE = 4
# Allows for floating-point rounding differences between an upper bound and a score.
UPPER_BOUND_TOLERANCE = 1 + 1e-9


class BlockMaxIndex:
    """An index of sparse vectors with positive weights, given as a ragged array of terms and weights."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        self.block_size = block_size
        self.blocks = -(-(len(offsets) - 1) // block_size)
        vector_ids = parent_indices(offsets)
        cells = terms * self.blocks + vector_ids // block_size
        order = np.argsort(cells, kind="stable")
        self.places = (vector_ids % block_size)[order]
        self.weights = weights[order]
        self.cell_offsets = sizes_to_offsets(
            np.bincount(cells, minlength=n_terms * self.blocks)
        )
        self.block_max = np.zeros((n_terms, self.blocks))
        np.maximum.at(self.block_max.ravel(), cells, weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors sharing a term with the query. Lower ids win ties."""
        upper_bounds = weights @ self.block_max[terms] * UPPER_BOUND_TOLERANCE
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        round_size = INITIAL_ROUND_SIZE
        while len(pending):
            candidate_ids, candidate_scores = self._score(
                terms, weights, pending[:round_size]
            )
            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, candidate_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[round_size:]
            round_size = 2 * round_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (blocks[:, None] + terms * self.blocks).ravel()
        starts = self.cell_offsets[cells]
        sizes = self.cell_offsets[cells + 1] - starts
        postings = concat_ranges(starts, sizes)
        block, term = np.divmod(np.repeat(np.arange(len(cells)), sizes), len(terms))
        scores = np.bincount(
            block * self.block_size + self.places[postings],
            weights[term] * self.weights[postings],
        )
        hits = np.flatnonzero(scores)
        return (
            blocks[hits // self.block_size] * self.block_size + hits % self.block_size,
            scores[hits],
        )
