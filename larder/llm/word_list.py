"""Exact token lookup in a fixed vocabulary of short words, without allocating a string per token."""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from larder.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

# The longest word that can be packed, along with its length, into two 64-bit integers.
MAX_WORD_BYTES = 15
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Tokens stored as byte ranges of `data`, grouped by text in a ragged array."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize on ASCII whitespace, lowercasing A-Z and appending an empty token to each text."""
        data, text_offsets = binary_to_ragged(
            pc.ascii_lower(pc.binary_join_element_wise(texts, "", " "))
        )
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        offsets = np.searchsorted(starts, text_offsets)
        starts, sizes = (
            np.insert(values, offsets[1:], 0) for values in (starts, ends - starts)
        )
        return cls(data, starts, sizes, offsets + np.arange(len(offsets)))

    def strings(self, selection: np.ndarray) -> pa.Array:
        starts = self.starts[selection]
        sizes = self.sizes[selection]
        return ragged_to_binary(
            self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        ).view(pa.string())

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each token into two integers. Tokens of up to `MAX_WORD_BYTES` never collide, even with longer ones."""
        words = sliding_window_view(np.pad(self.data, (0, 16)), 8).view("<u8")[:, 0]
        sizes = np.minimum(self.sizes, MAX_WORD_BYTES + 1)
        lengths = np.arange(MAX_WORD_BYTES + 2)
        head = words[self.starts] & _MASKS[np.minimum(lengths, 8)][sizes]
        tail = words[self.starts + 8] & _MASKS[np.clip(lengths - 8, 0, 7)][sizes]
        return head, tail | sizes.view(np.uint64) << 56


class WordList:
    """A vocabulary of distinct words, each at most `MAX_WORD_BYTES` long."""

    def __init__(self, words: pa.Array):
        data, offsets = binary_to_ragged(words)
        self.heads, self.tails = Tokens(
            data, offsets[:-1], np.diff(offsets), offsets
        ).keys()

    def __len__(self) -> int:
        return len(self.heads)

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return each token's vocabulary index, or `len(self)` for out-of-vocabulary tokens."""
        heads, tails = tokens.keys()
        index, vocab_heads = self._index
        vocab_ids = index.get_indexer(mix64(heads) ^ tails)
        # Matching hashes and heads imply matching tails, so the tails need no separate check.
        return np.where(
            (vocab_ids >= 0) & (vocab_heads[vocab_ids] == heads), vocab_ids, len(self)
        )

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(mix64(self.heads) ^ self.tails), np.pad(self.heads, (0, 1))
