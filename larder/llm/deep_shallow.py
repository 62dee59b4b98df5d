"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), for many buckets of suffixes at once.

Multikey quicksort orders suffixes by their first `SHALLOW_BYTES`, which resolves most of them. Each group
that is still tied goes into a blind trie, which finds a suffix's position with one string comparison
regardless of common prefix length. Each step is vectorized with NumPy across all buckets and tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import sizes_to_offsets, parent_indices

SHALLOW_BYTES = 16
LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` within each bucket by their first `depth` bytes. No suffix may be shorter.

    Returns the sort order, such that `starts[order]` concatenates the buckets' suffix arrays, and the rank at
    each sorted position. Suffixes have equal ranks if and only if they share a bucket and a `depth`-byte prefix.
    """
    keys = np.zeros((len(starts), max(depth, SHALLOW_BYTES)), np.uint8)
    keys[:, :depth] = sliding_window_view(text, depth)[starts]
    symbols = (
        np.ascontiguousarray(keys[:, :SHALLOW_BYTES]).view(">u8").astype(np.uint64)
    )
    # Randomize pivot selection and trie insertion order to avoid worst-case performance on sorted input.
    shuffled = np.random.default_rng(0).permutation(len(starts))

    ranks = _multikey_quicksort(
        symbols, bucket_offsets[parent_indices(bucket_offsets)], shuffled
    )
    tied = shuffled[np.bincount(ranks)[ranks[shuffled]] > 1]
    if depth > SHALLOW_BYTES and len(tied):
        groups = np.unique(ranks[tied], return_inverse=True)[1]
        ranks[tied] += BlindTries(keys[tied, SHALLOW_BYTES:], groups).ranks()
    order = np.argsort(ranks)
    return order, ranks[order]


def _multikey_quicksort(
    symbols: np.ndarray, ranks: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Refine `ranks`, the start offset of each string's partition, until each partition holds only equal strings.

    Each step splits every partition three ways around a pivot symbol; the equal part advances to its next symbol.
    """
    n_strings, width = symbols.shape
    column = np.zeros(n_strings, np.int64)
    pivots = np.empty(n_strings, np.uint64)
    while len(active):
        partition = ranks[active]
        symbol = symbols[active, column]
        pivots[partition] = symbol
        pivot = pivots[partition]
        less, greater = symbol < pivot, symbol > pivot
        equal = ~(less | greater)
        n_less = np.bincount(partition[less], minlength=n_strings)[partition]
        n_equal = np.bincount(partition[equal], minlength=n_strings)[partition]
        partition += n_less * ~less + n_equal * greater
        ranks[active] = partition
        column += equal
        still_active = (np.bincount(partition)[partition] > 1) & (column < width)
        active = active[still_active]
        column = column[still_active]
    return ranks


class BlindTries:
    """One binary blind trie per group of keys. A node stores no text, only the bit at which its subtrees differ.

    `links` holds the root of each trie followed by two children per node. A link is either an internal node,
    identified by the index of the key that created it, or the bitwise complement of a leaf's key index.
    """

    def __init__(self, keys: np.ndarray, groups: np.ndarray):
        self.keys = keys
        self.groups = groups
        self.tries = groups.max() + 1
        self.links = np.empty(self.tries + 2 * len(keys), np.int64)
        self.branch_bit = np.zeros(len(keys), np.int64)
        self.leaf_of = np.arange(len(keys))
        self.links[groups] = ~self.leaf_of
        pending = np.flatnonzero(self.links[groups] != ~self.leaf_of)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each key's zero-based dense rank within its group, using a left-to-right traversal."""
        frontier = self.links[: self.tries]
        while (is_internal := frontier >= 0).any():
            left = self.tries + 2 * frontier[is_internal]
            positions = sizes_to_offsets(1 + is_internal)[:-1][is_internal]
            frontier = np.repeat(frontier, 1 + is_internal)
            frontier[positions], frontier[positions + 1] = (
                self.links[left],
                self.links[left + 1],
            )
        leaves = ~frontier
        leaf_positions = np.empty(len(self.keys), np.int64)
        leaf_positions[leaves] = np.arange(len(leaves))
        return (
            leaf_positions[self.leaf_of]
            - sizes_to_offsets(np.bincount(self.groups[leaves]))[self.groups]
        )

    def _insert(self, key_ids: np.ndarray) -> np.ndarray:
        """Insert at most one key per edge and return the keys that must be retried."""
        leaves = ~self.links[
            self._descend(key_ids, np.full(len(key_ids), 8 * self.keys.shape[1]))
        ]
        diff = self.keys[key_ids] ^ self.keys[leaves]
        first_diff_byte = (diff != 0).argmax(axis=1)
        diff_bits = diff[np.arange(len(key_ids)), first_diff_byte]
        is_duplicate = diff_bits == 0
        self.leaf_of[key_ids[is_duplicate]] = leaves[is_duplicate]
        key_ids = key_ids[~is_duplicate]
        self.branch_bit[key_ids] = (8 * first_diff_byte + LEADING_ZEROS[diff_bits])[
            ~is_duplicate
        ]

        edges = self._descend(key_ids, self.branch_bit[key_ids])
        subtrees = self.links[edges]
        self.links[edges] = key_ids
        is_inserted = self.links[edges] == key_ids
        nodes = key_ids[is_inserted]
        side = self._bit(nodes, self.branch_bit[nodes])
        self.links[self.tries + 2 * nodes + side] = ~nodes
        self.links[self.tries + 2 * nodes + 1 - side] = subtrees[is_inserted]
        return key_ids[~is_inserted]

    def _descend(self, key_ids: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Follow each key down to the link of a leaf, or of a node that branches at or after its `stop_bit`."""
        edges = self.groups[key_ids]
        active = np.arange(len(key_ids))
        while len(active):
            nodes = self.links[edges[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < stop_bit[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = (
                self.tries
                + 2 * nodes
                + self._bit(key_ids[active], self.branch_bit[nodes])
            )
        return edges

    def _bit(self, key_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.keys[key_ids, positions >> 3] >> (7 - (positions & 7)) & 1
