"""SentencePiece segmentation lattices over byte strings, with n-best path search.

A forward Viterbi pass computes the best path score to every node. A backward A* search uses those scores
as its heuristic; because they are exact, it finds complete paths in score order (Nagata, 1994).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from larder.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)

SPACE_MARK = "▁"
# Log-probability penalty (natural log) for a fallback byte, relative to the rarest piece.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceVocabulary:
    """Piece bytes (`spellings`) and `scores` indexed by token id, with a trie of the normal pieces.

    `steps[i]` is the transition into trie node i + 1, encoded as parent * 256 + byte. `node_ids[i]` is that
    node's token id, or -1. `inseparable` flags byte pairs that are adjacent within some piece or character.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    node_ids: np.ndarray
    inseparable: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a SentencePiece model, which must have byte fallback enabled.

        Unigram scores are log probabilities and are used unchanged. BPE scores are merge ranks, which
        are converted to log probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i for i in ids if not any(is_special(i) for is_special in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(i).replace(SPACE_MARK, " ").encode(): i
            for i in normal_ids
        }

        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.rint(scores)).all():
            zipf_weights = 1 / (
                1 + np.argsort(np.argsort(-scores[normal_ids], kind="stable"))
            )
            scores[normal_ids] = np.log(zipf_weights / zipf_weights.sum())
        scores[byte_ids] = scores[normal_ids].min() - FALLBACK_PENALTY

        prefixes = {
            piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = True
        for left_byte, right_byte in {
            prefix[-2:] for prefix in prefixes if len(prefix) > 1
        }:
            inseparable[left_byte, right_byte] = True
        id_to_piece = {i: piece for piece, i in piece_to_id.items()} | {
            i: bytes([byte]) for byte, i in enumerate(byte_ids)
        }
        return cls(
            pa.array([id_to_piece.get(i, b"") for i in ids]),
            scores,
            np.array(byte_ids, np.int32),
            np.array(
                [
                    prefix_to_node[prefix[:-1]] << 8 | prefix[-1]
                    for prefix in prefixes[1:]
                ]
            ),
            np.array(
                [piece_to_id.get(prefix, -1) for prefix in prefixes[1:]], np.int32
            ),
            inseparable,
        )

    def matches(
        self, data: np.ndarray, max_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece in `data` that ends at or before `max_ends[start]`.

        A character that is not itself a piece matches one fallback id per byte.
        """
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        char_indices = np.cumsum(is_char_start)
        starts = np.flatnonzero(is_char_start[:-1])
        ends = starts
        nodes = np.zeros_like(starts)
        piece_matches = []
        char_in_vocab = np.zeros(char_indices[-1], bool)
        while len(starts):
            transitions = nodes << 8 | data[ends]
            indices = np.minimum(
                np.searchsorted(self.steps, transitions), len(self.steps) - 1
            )
            in_trie = self.steps[indices] == transitions
            ids = self.node_ids[indices]
            ends = ends + 1
            matched = np.flatnonzero(in_trie & (ids >= 0))
            piece_matches.append((starts[matched], ends[matched], ids[matched]))
            first_chars = char_indices[starts[matched]]
            char_in_vocab[
                first_chars[char_indices[ends[matched]] == first_chars + 1]
            ] = True
            active = np.flatnonzero(in_trie & (ends < max_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = indices[active] + 1
        fallback = np.flatnonzero(~char_in_vocab[char_indices[:-1]])
        return tuple(
            map(
                np.concatenate,
                zip(
                    *piece_matches,
                    (fallback, fallback + 1, self.byte_ids[data[fallback]]),
                ),
            )
        )


class Lattice:
    """Concatenated lattices for a batch of segments. Segment i spans nodes `first[i]` to `last[i]`."""

    def __init__(self, vocabulary: PieceVocabulary, segments: pa.Array):
        data, offsets = binary_to_ragged(segments)
        segment_indices = parent_indices(offsets)
        starts, ends, ids = vocabulary.matches(data, offsets[1:][segment_indices])
        depths = starts - offsets[segment_indices[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        shifts = segment_indices[starts[order]]
        self.sources = starts[order] + shifts
        self.targets = ends[order] + shifts
        self.ids = ids[order]
        self.weights = vocabulary.scores[self.ids]
        self.first = offsets[:-1] + np.arange(len(segments))
        self.last = offsets[1:] + np.arange(len(segments))
        self._viterbi(len(data) + len(segments), run_offsets(depths[order]))

    def _viterbi(self, num_nodes: int, depth_offsets: np.ndarray) -> None:
        """Compute each node's top two scores (`best`, `second`) and its backpointer edge (`arrives`)."""
        self.best, self.second, self.arrives = (
            np.full(num_nodes, -np.inf),
            np.full(num_nodes, -np.inf),
            np.full(num_nodes, -1),
        )
        self.best[self.first] = 0
        for start, end in pairwise(depth_offsets):
            sources = self.sources[start:end]
            targets = self.targets[start:end]
            weights = self.weights[start:end]
            candidate = self.best[sources] + weights
            current = self.best[targets]
            second_best = np.maximum(
                self.second[targets], self.second[sources] + weights
            )
            self.second[targets] = np.maximum(
                second_best, np.minimum(candidate, current)
            )
            improved = np.flatnonzero(candidate > current)
            self.best[targets[improved]], self.arrives[targets[improved]] = (
                candidate[improved],
                start + improved,
            )

    def best_paths(self) -> pa.RecordBatch:
        """Return each segment's best path as packed `ids`, its `score` and its `margin` over the second best."""
        on_path = np.zeros(len(self.best), bool)
        nodes = self.last
        while len(nodes := nodes[self.arrives[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self.sources[self.arrives[nodes]]
        ids = ragged_to_binary(
            self.ids[self.arrives[on_path]],
            sizes_to_offsets(on_path)[np.append(0, self.last + 1)],
        )
        scores = self.best[self.last]
        return pa.record_batch(
            [ids, scores, scores - self.second[self.last]],
            names=["ids", "score", "margin"],
        )

    def paths(self, start: int, end: int) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield every path through the consecutive segments `[start, end)`, best first.

        Each result is the path's loss relative to the best path and its ids per segment. The A* priority is
        a partial path's loss: the best total score minus its own score and its node's forward score.
        """
        (edge_offsets, sources, losses, ids), tiebreaker = (
            self._edges_by_target,
            count(),
        )
        goal = int(self.first[start])
        queue = [(0.0, int(self.last[end - 1]), next(tiebreaker), None)]
        while queue:
            loss, node, _, tail = heappop(queue)
            edges = range(edge_offsets[node], edge_offsets[node + 1])
            for edge in edges:
                heappush(
                    queue,
                    (
                        loss + losses[edge],
                        sources[edge],
                        next(tiebreaker),
                        (ids[edge], tail),
                    ),
                )
            if node == goal:
                yield loss, _path_to_segments(tail)
            elif not edges:
                heappush(queue, (loss, node - 1, next(tiebreaker), (None, tail)))

    @cached_property
    def _edges_by_target(self) -> list[list]:
        order = np.argsort(self.targets, kind="stable")
        losses = self.best[self.targets] - (self.best[self.sources] + self.weights)
        edge_offsets = sizes_to_offsets(
            np.bincount(self.targets, minlength=len(self.best))
        )
        return [
            edge_offsets.tolist(),
            *(values[order].tolist() for values in (self.sources, losses, self.ids)),
        ]


def _path_to_segments(path: tuple | None) -> list[list[int]]:
    """Split a linked list of ids into one list per segment, using None as the delimiter."""
    segments = [[]]
    while path:
        piece_id, path = path
        if piece_id is None:
            segments.append([])
        else:
            segments[-1].append(piece_id)
    return segments
