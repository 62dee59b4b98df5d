"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

    P(word | history) = P(class | history) * P(leaf | class, history) * P(word | leaf)

There are `WIDTH` classes of `WIDTH` leaves. Each frequent word has its own leaf; rarer words with similar
suffixes share a leaf in proportion to their counts. Each of the two softmaxes adds one hashed row of weights
per n-gram and skip-gram feature of the history to the unigram log probabilities. With all weights
at zero, the model therefore reduces to the add-one unigram model.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import mix64, sizes_to_offsets, concat_ranges
from larder.llm.word_list import WordList

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
WIDTH = 32
# Lookback distances for each feature: the bigram and trigram histories, and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
# Tokens scored per chunk, sized so that their activations stay in the CPU cache.
CHUNK_SIZE = 1 << 12


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary `words` with their training `counts` and `leaves`. The last entries cover out-of-vocabulary words."""

    words: WordList
    counts: np.ndarray
    leaves: np.ndarray
    leaf_mass: np.ndarray

    @classmethod
    def of(cls, word_counts: pa.Table, total_mass: int) -> "Vocabulary":
        """Build a vocabulary by assigning (`word`, `count`) rows to leaves. A word's mass is its count plus one."""
        word_counts = word_counts.take(
            pc.sort_indices(pc.utf8_reverse(word_counts["word"]))
        )
        counts = word_counts["count"].to_numpy()
        mass, half_leaves = counts + 1, WIDTH * WIDTH // 2
        has_own_leaf = np.zeros(len(mass), bool)
        has_own_leaf[np.argsort(-mass, kind="stable")[:half_leaves]] = True
        pooled_mass = sizes_to_offsets(mass * ~has_own_leaf)
        pool_ids = pooled_mass[:-1] * (half_leaves - 1) // max(pooled_mass[-1], 1)
        # Number leaves by their first word, so that each class groups similar suffixes.
        _, first_indices, group_ids = np.unique(
            np.where(has_own_leaf, half_leaves + np.arange(len(mass)), pool_ids),
            True,
            True,
        )
        leaves = np.append(
            np.argsort(np.argsort(first_indices))[group_ids], WIDTH * WIDTH - 1
        )
        leaf_mass = np.bincount(
            leaves, np.append(mass, total_mass - mass.sum())
        ).reshape(WIDTH, WIDTH)
        return cls(
            WordList(word_counts["word"]), np.append(counts, 0), leaves, leaf_mass
        )


@dataclass(frozen=True)
class MaxentModel:
    """A maximum-entropy model whose `weights` hold one hashed table per softmax level and feature."""

    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, hash_bits: int) -> "MaxentModel":
        return cls(
            vocabulary,
            np.zeros((2, len(FEATURE_TEMPLATES), 1 << hash_bits, WIDTH), np.float32),
        )

    def gains(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 ratio of model probability to unigram probability for each token of a ragged array."""
        mass = self.vocabulary.leaf_mass
        log_ratios = -np.log10(
            mass.ravel()[self.vocabulary.leaves[token_ids]] / mass.sum()
        )
        for chunk, _, _, targets, exp_logits, normalizers in self._softmaxes(
            token_ids, offsets
        ):
            log_ratios[chunk] += np.log10(
                exp_logits[np.arange(len(exp_logits)), targets] / normalizers
            )
        return log_ratios

    def gradient_terms(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Return observed and expected counts for every weight. Their difference is the log-likelihood gradient."""
        terms = np.zeros((2, *self.weights.shape), np.float32)
        observed, expected = terms.reshape(2, 2, len(FEATURE_TEMPLATES), -1)
        # NumPy's scatter-add is fastest on a flat array, and a complex view updates two adjacent floats at once.
        pair_offsets = np.tile(np.arange(WIDTH // 2), CHUNK_SIZE)
        for _, level, rows, targets, exp_logits, normalizers in (
            softmax for batch in batches for softmax in self._softmaxes(*batch)
        ):
            probs = (
                np.einsum("ij,i->ij", exp_logits, 1 / normalizers)
                .view(np.complex64)
                .ravel()
            )
            for feature, active_rows in enumerate(rows):
                flat_indices = np.repeat(active_rows * (WIDTH // 2), WIDTH // 2)
                flat_indices += pair_offsets[: len(flat_indices)]
                np.add.at(
                    expected[level, feature].view(np.complex64), flat_indices, probs
                )
                np.add.at(
                    observed[level, feature],
                    active_rows * WIDTH + targets,
                    np.float32(1),
                )
        return terms

    def stepped(
        self, observed: np.ndarray, expected: np.ndarray, rate: float, prior: float
    ) -> "MaxentModel":
        """Return the model after one gradient step.

        Each weight's gradient is divided by its curvature, with `prior` added to keep the divisor away from zero.
        """
        update = (observed - expected) / ((observed + expected) / 2 + prior)
        # Clip the weights so that the exponentials neither overflow nor underflow.
        return replace(
            self,
            weights=np.clip(self.weights + rate * update, -8, 8).astype(np.float32),
        )

    def _softmaxes(self, token_ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (token slice, level, active rows, targets, exp(logits), normalizers) for each chunk and softmax."""
        leaves = self.vocabulary.leaves[token_ids]
        mass = self.vocabulary.leaf_mass
        classes, members = np.divmod(leaves, WIDTH)
        class_probs = (mass.sum(axis=1) / mass.sum()).astype(np.float32)
        member_probs = (mass / np.maximum(mass.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )
        histories = self._hashed_histories(leaves, offsets)
        class_hashes = self._hashes(0, WIDTH)

        for start in range(0, len(token_ids), CHUNK_SIZE):
            chunk = slice(start, start + CHUNK_SIZE)
            levels = [
                (histories[:, chunk], classes[chunk], class_probs),
                (
                    histories[:, chunk] ^ class_hashes[classes[chunk]],
                    members[chunk],
                    member_probs.take(classes[chunk], 0),
                ),
            ]
            for level, (rows, targets, unigram_probs) in enumerate(levels):
                exp_logits = reduce(
                    iadd,
                    (
                        table.take(active_rows, axis=0)
                        for table, active_rows in zip(self.weights[level], rows)
                    ),
                )
                np.exp(exp_logits, out=exp_logits)
                exp_logits *= unigram_probs
                yield chunk, level, rows, targets, exp_logits, np.einsum(
                    "ij->i", exp_logits
                )

    def _hashed_histories(self, leaves: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the weight row index for each feature and token, by tabulation hashing of the history's leaves."""
        rows = np.zeros((len(FEATURE_TEMPLATES), len(leaves)), np.int64)
        padding_leaf = WIDTH * WIDTH
        for distance in set().union(*FEATURE_TEMPLATES):
            lagged_leaves = np.roll(leaves, distance)
            lagged_leaves[
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), distance))
            ] = padding_leaf
            hashes = self._hashes(distance, padding_leaf + 1)[lagged_leaves]
            for feature_rows, distances in zip(rows, FEATURE_TEMPLATES):
                if distance in distances:
                    feature_rows ^= hashes
        return rows

    def _hashes(self, seed: int, count: int) -> np.ndarray:
        return (mix64(np.arange(count) + (seed << 32)) % self.weights.shape[2]).astype(
            np.int64
        )
