"""Plan sequence packing from a histogram of chunk lengths using non-negative least squares (NNLS).

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Plan size
and planning cost depend on the sequence length, not on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many bins to keep the NNLS matrix small.
MAX_BINS = 256

Layout = tuple[int, ...]


class Slot(NamedTuple):
    """Placement of `pieces` equal-length chunks, starting at rank `first_rank` among chunks of that length.

    Positions are token offsets into the concatenation of all sequences. The first `copies` chunks are
    contiguous from `position`, and each subsequent group of `copies` starts `stride` tokens later.
    """

    length: int
    first_rank: int
    pieces: int
    position: int
    copies: int
    stride: int


def plan_slots(
    histogram: Mapping[int, int], seq_len: int, max_padding: int
) -> list[Slot]:
    """Assign every chunk to a slot. Chunks in layouts that exceed `max_padding` are concatenated instead."""
    slots, assigned, position = [], Counter(), 0
    for layout, repeats in sorted(
        plan_layouts(histogram, seq_len).items(), reverse=True
    ):
        if seq_len - sum(layout) > max_padding:
            continue
        offset = 0
        for length, run in groupby(layout):
            copies = len(list(run))
            slots.append(
                Slot(
                    length,
                    assigned[length],
                    copies * repeats,
                    position + offset,
                    copies,
                    seq_len,
                )
            )
            assigned[length] += copies * repeats
            offset += copies * length
        position += repeats * seq_len
    for length, num_chunks in sorted(
        (Counter(histogram) - assigned).items(), reverse=True
    ):
        slots.append(Slot(length, assigned[length], num_chunks, position, 1, length))
        position += num_chunks * length
    return slots


def plan_layouts(histogram: Mapping[int, int], seq_len: int) -> Counter[Layout]:
    """Return the sequence count for each combination of lengths. The result covers the histogram exactly."""
    num_bins = max(count for count in range(1, MAX_BINS + 1) if seq_len % count == 0)
    bin_width = seq_len // num_bins
    bin_counts = np.zeros(num_bins + 1)
    for length, count in histogram.items():
        bin_counts[-(-length // bin_width)] += count
    combinations = full_combinations(num_bins)
    repeats = np.rint(solve_repeats(combinations, bin_counts)).astype(np.int64)

    remaining, layouts = Counter(histogram), Counter()
    for index in np.flatnonzero(repeats):
        length_ranges = [
            range(bin_width * size, bin_width * (size - 1), -1)
            for size in combinations[index]
            if size
        ]
        for layout, count in _fill_sequences(
            length_ranges, int(repeats[index]), remaining
        ):
            layouts[layout] += count
    return _pack_best_fit(layouts, +remaining, seq_len)


def full_combinations(seq_len: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to `seq_len`, longest first and zero-padded."""
    first, second = np.mgrid[seq_len:0:-1, : seq_len + 1].reshape(2, -1)
    third = seq_len - first - second
    return np.stack([first, second, third], axis=1)[
        (first >= second) & (second >= third) & (third >= 0)
    ]


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for each combination's repeat count by fitting `histogram[1:]` with NNLS.

    Uses the Lawson-Hanson active-set method. The solution has no more non-zero counts than there are
    lengths, so the rounding error is small.
    """
    matrix = np.zeros((len(combinations), len(histogram)))
    np.add.at(matrix, (np.arange(len(combinations))[:, None], combinations), 1)
    matrix[:, 0] = 0
    repeats = np.zeros(len(combinations))
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * max(histogram.max(), 1)
    for _ in range(10 * len(histogram)):
        neg_gradient = (histogram - repeats[passive_set] @ matrix[passive_set])[
            combinations
        ].sum(axis=1)
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= 100 * tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            submatrix = matrix[passive_set]
            current = repeats[passive_set]
            optimum = np.linalg.solve(submatrix @ submatrix.T, submatrix @ histogram)
            is_negative = optimum < 0
            # Step towards the unconstrained optimum, stopping when the first count reaches zero.
            step_size = np.min(
                current[is_negative] / (current - optimum)[is_negative], initial=1
            )
            updated = current + step_size * (optimum - current)
            repeats[passive_set] = np.where(updated > tolerance, updated, 0)
            passive_set = passive_set[updated > tolerance]
            if not is_negative.any():
                break
    return repeats


def _fill_sequences(
    length_ranges: list[range], repeats: int, remaining: Counter
) -> Iterator[tuple[Layout, int]]:
    """Fill up to `repeats` sequences with one chunk per length range, decrementing `remaining` in place."""
    while repeats:
        layout = []
        for lengths in length_ranges:
            length = next(
                (
                    length
                    for length in lengths
                    if remaining[length] > layout.count(length)
                ),
                None,
            )
            if length is None:
                return
            layout.append(length)
        count = min(
            repeats, *(remaining[length] // layout.count(length) for length in layout)
        )
        for length in layout:
            remaining[length] -= count
        repeats -= count
        yield tuple(layout), count


def _pack_best_fit(
    layouts: Counter[Layout], residuals: Counter, seq_len: int
) -> Counter[Layout]:
    """Pack residual chunks with best-fit decreasing: longest first, into the fullest sequences that fit them."""
    by_capacity = defaultdict(list, {seq_len: [((), residuals.total())]})
    for layout, count in layouts.items():
        by_capacity[seq_len - sum(layout)].append((layout, count))
    for length, num_chunks in sorted(residuals.items(), reverse=True):
        while num_chunks:
            capacity = next(
                capacity
                for capacity in range(length, seq_len + 1)
                if by_capacity.get(capacity)
            )
            layout, count = by_capacity[capacity].pop()
            copies = min(capacity // length, num_chunks)
            num_filled = min(count, num_chunks // copies)
            by_capacity[capacity - copies * length].append(
                (layout + (length,) * copies, num_filled)
            )
            if count > num_filled:
                by_capacity[capacity].append((layout, count - num_filled))
            num_chunks -= num_filled * copies
    packed = Counter()
    for layout, count in (
        entry for entries in by_capacity.values() for entry in entries if entry[0]
    ):
        packed[layout] += count
    return packed
