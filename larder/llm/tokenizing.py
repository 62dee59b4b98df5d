"""Tokenize documents with a `tokenizers` vocabulary and split them into pieces that fit a training window."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from larder.llm.arrays import (
    ragged_to_binary,
    binary_to_ragged,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from larder.llm.texts import (
    broadcast_model,
    dictionary_encode,
    iter_text_batches,
    text_or_empty,
)

# Larger batches benefit more from word deduplication, but need fresh memory allocations at every step.
BATCH_BYTES = 2 << 20

# The byte-level pre-tokenization pattern, and the bytes that byte-level vocabularies map to themselves.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def get_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], file_name))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of `window` tokens; the last may be shorter.

    Returns `doc_id`, `doc_tokens`, `start`, `length` and `ids` (see `unpack_ids`). Null or empty text
    produces only `end_id`, and special-token strings in the input are encoded as ordinary text.
    """
    get_encoder = broadcast_model(
        docs.sparkSession, Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    piece_fields = StructType.fromDDL(
        "doc_tokens long, start long, length long, ids binary"
    )
    schema = StructType([docs.schema["doc_id"], *piece_fields])

    def tokenize_batches(batches):
        for batch in iter_text_batches(batches, BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // window)
            rows = parent_indices(sizes_to_offsets(piece_counts))
            starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(token_counts[rows] - starts, window)
            columns = [
                batch["doc_id"].take(rows),
                token_counts[rows],
                starts,
                lengths,
                ragged_to_binary(ids, sizes_to_offsets(lengths)),
            ]
            yield pa.record_batch(columns, names=schema.names)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


def unpack_ids(packed: pa.Array, lengths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary token ids into a ragged array, given the token count of each row.

    Ids are stored as binary because Spark transfers it much faster than arrays. They are little-endian
    unsigned integers of the smallest width that fits the vocabulary.
    """
    data = binary_to_ragged(packed)[0]
    offsets = sizes_to_offsets(lengths.to_numpy())
    return data.view(f"<u{len(data) // offsets[-1]}"), offsets


class Encoder:
    """Batch encoder that produces the same ids as a `tokenizers` definition, without special tokens.

    Plain byte-level BPE encodes each word independently and applies merges in id order. For these vocabularies,
    only the distinct words in a batch are encoded, using `tiktoken`; the combination is many times faster.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.ranks = _byte_level_ranks(json.loads(definition))
        self.id_type = np.min_scalar_type(
            Tokenizer.from_str(definition).get_vocab_size()
        ).newbyteorder("<")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        if not self.ranks:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, self.id_type) for encoding in encodings]
            return np.concatenate(ids), sizes_to_offsets(
                [len(token_ids) for token_ids in ids]
            )
        data, offsets = binary_to_ragged(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        distinct_words, word_indices = dictionary_encode(
            ragged_to_binary(data, boundaries)
        )
        ids, word_offsets = binary_to_ragged(
            self._encode_words(distinct_words).take(word_indices), self.id_type
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Adjacent words are encoded in one call where `WORD_PATTERN` splits them."""
        data, offsets = binary_to_ragged(words)
        runs = ragged_to_binary(
            data, offsets[~_find_word_boundaries(data)[offsets]]
        ).view(pa.string()).to_pylist() or [""]
        ids = np.concatenate(
            [self._merger.encode_to_numpy(run) for run in runs]
        ).astype(self.id_type)
        return ragged_to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=WORD_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount([*self.ranks.values()], [*map(len, self.ranks)]).astype(
            np.int32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_level_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if the definition is plain byte-level BPE with merges in id order, else return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == ("BPE", "ByteLevel", True)
        and not (definition["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        return None
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - PRINTABLE_BYTES), start=256)
    )
    special_tokens = {token["content"] for token in definition["added_tokens"]}
    tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in tokens
    }


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where `WORD_PATTERN` always ends a word, regardless of the wider context."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Two-byte characters from U+00C0 up are never whitespace.
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    return is_boundary
