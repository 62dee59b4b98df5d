"""Content-defined anchors for fixed-length byte windows.

The anchor is the window's minimiser (Roberts et al., 2004): the minimum hash over its substrings of about
half its length. Identical windows have the same anchor, and adjacent windows usually share one, so a
whole span of windows can be partitioned or pruned by a single key.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import GOLDEN, MIX_A, mix64, concat_ranges

# Limits a span so that a mask with one bit per window fits in 32 bits.
MAX_WINDOWS = 32
# Number of windows hashed at a time, small enough for the arrays to stay in the CPU cache.
CHUNK_SIZE = 1 << 15


class Stretches(NamedTuple):
    """Spans of consecutive windows, each with an anchor, a start offset and a window count."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray) -> "Stretches":
        return Stretches(*(field[selection] for field in self))


def split_into_anchored_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Group the `window_size`-byte windows of a ragged text array into spans. Windows never cross text boundaries."""
    is_valid_start = np.ones(len(data), bool)
    tail_sizes = np.minimum(np.diff(offsets), window_size - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False

    # Minimisers are odd, so 0 is a safe sentinel for positions where no window starts.
    values = [np.zeros(1, np.uint64)]
    starts = [np.zeros(1, np.int64)]
    n_windows = max(len(data) - window_size + 1, 0)
    previous = values[0]
    for chunk_start in range(0, n_windows, CHUNK_SIZE):
        minimisers = _compute_minimisers(
            data[chunk_start : chunk_start + CHUNK_SIZE + window_size - 1], window_size
        )
        minimisers *= is_valid_start[chunk_start : chunk_start + len(minimisers)]
        boundaries = np.flatnonzero(
            minimisers != np.concatenate([previous, minimisers[:-1]])
        )
        values.append(minimisers[boundaries])
        starts.append(chunk_start + boundaries)
        previous = minimisers[-1:]
    values = np.concatenate(values)
    starts = np.concatenate(starts)
    spans = Stretches(mix64(values), starts, np.diff(starts, append=n_windows)).take(
        values != 0
    )
    return _split_long_spans(spans, MAX_WINDOWS)


def split_into_single_windows(
    spans: Stretches, data: np.ndarray, window_size: int
) -> Stretches:
    """Split spans into single windows, each anchored by a hash of all its bytes."""
    single_windows = _split_long_spans(spans, 1)
    hashes = single_windows.anchors
    if len(hashes):
        words = sliding_window_view(data, 8).view("<u8")[:, 0]
        for shift in (*range(0, window_size - 8, 8), window_size - 8):
            hashes = mix64(hashes ^ words[single_windows.starts + shift])
    return single_windows._replace(anchors=hashes)


def _split_long_spans(spans: Stretches, max_windows: int) -> Stretches:
    n_parts = -(-spans.windows // max_windows)
    anchors, starts, window_counts = (np.repeat(field, n_parts) for field in spans)
    part_offsets = max_windows * concat_ranges(np.zeros_like(n_parts), n_parts)
    return Stretches(
        anchors,
        starts + part_offsets,
        np.minimum(window_counts - part_offsets, max_windows),
    )


def _compute_minimisers(data: np.ndarray, window_size: int) -> np.ndarray:
    words = sliding_window_view(data, 8).view("<u8")[:, 0] * MIX_A
    words ^= words >> 32
    seed_bytes = 8 * max(window_size // 16, 1)
    hashes = words
    for shift in range(8, seed_bytes, 8):
        hashes = hashes[:-8] * GOLDEN + words[shift:]

    n_covered = 1
    n_seeds = window_size - seed_bytes + 1
    while n_covered < n_seeds:
        shift = min(n_covered, n_seeds - n_covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        n_covered += shift
    return hashes | 1
