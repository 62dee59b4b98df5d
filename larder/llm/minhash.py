"""Word n-gram sets, MinHash LSH banding, and exact pairwise intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash

from larder.llm.arrays import (
    GOLDEN,
    segment_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    iter_batch_ranges,
    concat_ranges,
    run_offsets,
)
from larder.llm.texts import dictionary_encode, split_words

# N-grams hashed per chunk, sized to stay in the CPU cache across all hash functions.
CHUNK_SIZE = 1 << 16
# For n-grams in more sets than this, a matrix product is cheaper than enumerating pairs.
RARE_NGRAM_THRESHOLD = 16
MATRIX_COLUMNS = 1024


def build_ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams as a ragged array.

    A text with fewer than `n` words, including an empty one, is padded to form a single n-gram.
    """
    words, word_offsets = split_words(texts)
    distinct_words, word_indices = dictionary_encode(words)
    word_bytes = distinct_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[word_indices]

    padding = np.maximum(n - np.diff(word_offsets), 0)
    hashes = np.insert(hashes, np.repeat(word_offsets[1:], padding), 0)
    word_offsets = word_offsets + sizes_to_offsets(padding)
    ngrams = hashes
    for shift in range(1, n):
        ngrams = ngrams[:-1] * GOLDEN + hashes[shift:]
    sizes = np.diff(word_offsets) - n + 1
    ngrams = mix64(ngrams[concat_ranges(word_offsets[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)

    for start, end in pairwise(offsets):
        ngrams[start:end].sort()
    is_first_occurrence = np.ones(len(ngrams), bool)
    is_first_occurrence[1:] = ngrams[1:] != ngrams[:-1]
    is_first_occurrence[offsets[:-1]] = True
    return ngrams[is_first_occurrence], sizes_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets are candidates if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within `max_hashes` that achieves `recall` at similarity `threshold`."""
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                return cls(
                    (
                        1
                        if threshold == 1
                        else ceil(log(1 - recall) / log(1 - threshold**rows))
                    ),
                    rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of `bands` hashes per set. Hashes from different bands are independent."""
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for start, end in iter_batch_ranges(offsets, CHUNK_SIZE):
            values = ngrams[offsets[start] : offsets[end]].astype(np.uint32)
            set_starts = offsets[start:end] - offsets[start]
            for min_hashes, multiplier in zip(signatures, multipliers):
                min_hashes[start:end] = np.minimum.reduceat(
                    values * multiplier, set_starts
                )
        hashes = mix64(np.arange(self.bands))[:, None]
        for row in signatures.reshape(self.rows, self.bands, -1):
            hashes = mix64(hashes ^ row)
        return np.ascontiguousarray(hashes.T).view(np.int64)


def compute_overlap_matrix(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between n-gram sets. The diagonal is undefined."""
    n_sets = len(offsets) - 1
    order = np.argsort(ngrams)
    set_ids = parent_indices(offsets)[order]
    runs = run_offsets(ngrams[order])
    run_starts, frequencies = runs[:-1], np.diff(runs)
    overlaps = np.zeros((n_sets, n_sets), np.int32)

    is_rare = (frequencies > 1) & (frequencies <= RARE_NGRAM_THRESHOLD)
    left = concat_ranges(run_starts[is_rare], frequencies[is_rare] - 1)
    run_ends = np.repeat(runs[1:][is_rare], frequencies[is_rare] - 1)
    right = left + 1
    while len(left):
        np.add.at(
            overlaps.ravel(), set_ids[left] * n_sets + set_ids[right], np.int32(1)
        )
        has_next = right + 1 < run_ends
        left = left[has_next]
        right = right[has_next] + 1
        run_ends = run_ends[has_next]
    overlaps += overlaps.T

    frequent_runs = np.flatnonzero(frequencies > RARE_NGRAM_THRESHOLD)
    for start in range(0, len(frequent_runs), MATRIX_COLUMNS):
        chunk = frequent_runs[start : start + MATRIX_COLUMNS]
        incidence = np.zeros((n_sets, len(chunk)), np.float32)
        incidence[
            set_ids[concat_ranges(run_starts[chunk], frequencies[chunk])],
            parent_indices(sizes_to_offsets(frequencies[chunk])),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
