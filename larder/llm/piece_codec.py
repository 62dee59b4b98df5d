"""Encode texts as their n-best SentencePiece segmentations and decode token ids back into text.

Each text's lattice is split into short segments wherever no piece can span two adjacent bytes. The best path
concatenates the per-segment best paths, so Viterbi runs once per distinct segment in a batch. The next n - 1
paths can differ from it only in the n - 1 segments with the smallest margins between best and second-best
score, so A* searches only those. The result is exact for the whole text, and neither operation shuffles.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from larder.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    binary_to_ragged,
    lists_to_ragged,
    sizes_to_offsets,
    iter_batch_ranges,
)
from larder.llm.piece_lattice import Lattice, PieceVocabulary
from larder.llm.texts import (
    BATCH_BYTES,
    broadcast_model,
    dictionary_encode,
    iter_text_batches,
    text_or_empty,
)

# Larger batches deduplicate more segments, but each task needs ten times this much memory.
SEGMENTING_BATCH_BYTES = 8 << 20
LATTICE_BYTES = 1 << 16
SPACE = ord(" ")


def encode_nbest(docs: DataFrame, model_path: str, n_best: int = 3) -> DataFrame:
    """Return the `n_best` segmentations of each row as `doc_id`, 1-based `rank`, `score`, `ids` and `round_trip`.

    `score` is the sum of the pieces' log probabilities, and ties are ordered deterministically. A text with
    fewer segmentations yields fewer rows; a null or empty text yields one row with no ids. The standard leading
    space is added and no normalisation is applied, so decoding is lossless, which `round_trip` verifies.
    Null and duplicate `doc_id` values pass through, other columns are ignored, and empty input yields no rows.
    """
    get_vocabulary = broadcast_model(
        docs.sparkSession, PieceVocabulary.load(model_path)
    )
    result_fields = StructType.fromDDL(
        "rank long, score double, ids array<int>, round_trip boolean"
    )
    schema = StructType([docs.schema["doc_id"], *result_fields])

    def encode_batches(batches):
        for batch in iter_text_batches(batches, SEGMENTING_BATCH_BYTES):
            segmented = SegmentedBatch(get_vocabulary(), batch["text"])
            for start, end in iter_batch_ranges(
                binary_to_ragged(batch["text"])[1], BATCH_BYTES
            ):
                rows, ranks, scores, ids = map(
                    list, zip(*segmented.segmentations(start, end, n_best))
                )
                ids = ragged_to_lists(
                    np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))
                )
                round_trip = pc.equal(
                    decode(get_vocabulary(), ids),
                    batch["text"].take(rows).cast(pa.binary()),
                )
                yield pa.record_batch(
                    [batch["doc_id"].take(rows), ranks, scores, ids, round_trip],
                    names=schema.names,
                )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode_batches, schema
    )


def decode_ids(
    encoded_df: DataFrame,
    model_path: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Decode each row's `ids`, returning `passthrough_cols` and the decoded `text`.

    Null, control and unknown ids are skipped, and a null list is treated as empty. Invalid UTF-8 becomes U+FFFD.
    """
    get_vocabulary = broadcast_model(
        encoded_df.sparkSession, PieceVocabulary.load(model_path)
    )
    input_df = encoded_df.select(struct(*passthrough_cols).alias("carried"), "ids")

    def decode_batches(batches):
        for batch in batches:
            yield batch.drop_columns("ids").append_column(
                "bytes", decode(get_vocabulary(), batch["ids"])
            )

    decoded_df = input_df.mapInArrow(
        decode_batches, StructType([input_df.schema["carried"]]).add("bytes", "binary")
    )
    return decoded_df.selectExpr(
        "carried.*", "make_valid_utf8(CAST(bytes AS string)) AS text"
    )


def decode(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes and strip the leading space."""
    ids, offsets = lists_to_ragged(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    data, piece_offsets = binary_to_ragged(vocabulary.spellings.take(ids[~is_unknown]))
    decoded = ragged_to_binary(
        data,
        piece_offsets[offsets - np.searchsorted(np.flatnonzero(is_unknown), offsets)],
    )
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )


class SegmentedBatch:
    """A batch of texts split into segments, with the Viterbi path of each distinct segment."""

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array):
        data, offsets = binary_to_ragged(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + sizes_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.inseparable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        self.vocabulary = vocabulary
        self.offsets = np.searchsorted(boundaries, offsets)
        self.distinct, self.segment_of = dictionary_encode(
            ragged_to_binary(data, boundaries)
        )
        ranges = list(
            iter_batch_ranges(binary_to_ragged(self.distinct)[1], LATTICE_BYTES)
        ) or [(0, 0)]
        best = pa.concat_batches(
            [
                Lattice(vocabulary, self.distinct[start:end]).best_paths()
                for start, end in ranges
            ]
        )
        self.ids = best["ids"]
        self.scores = best["score"].to_numpy()
        self.margins = best["margin"].to_numpy()

    def segmentations(
        self, start: int, end: int, n_best: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (text index, rank, score, ids) for the `n_best` paths of each text in `[start, end)`."""
        text_segments = [
            self.segment_of[lo:hi] for lo, hi in pairwise(self.offsets[start : end + 1])
        ]
        search_indices = [
            _smallest_k_indices(self.margins[segments], max(n_best - 1, 1))
            for segments in text_segments
        ]
        search_segments = np.concatenate(
            [
                segments[indices]
                for segments, indices in zip(text_segments, search_indices)
            ]
        )
        lattice = Lattice(self.vocabulary, self.distinct.take(search_segments))
        spans = pairwise(sizes_to_offsets(list(map(len, search_indices))))

        for text_index, (segments, indices, span) in enumerate(
            zip(text_segments, search_indices, spans), start
        ):
            (ids, id_offsets), score = (
                binary_to_ragged(self.ids.take(segments), np.int32),
                self.scores[segments].sum(),
            )
            id_slices = np.split(
                ids,
                np.stack(
                    [id_offsets[indices], id_offsets[indices + 1]], axis=1
                ).ravel(),
            )
            paths = lattice.paths(*span) if len(segments) else [(0.0, [])]
            for rank, (loss, path_ids) in enumerate(islice(paths, n_best), 1):
                id_slices[1::2] = path_ids
                yield text_index, rank, score - loss, np.concatenate(
                    id_slices, dtype=np.int32
                )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the `k` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    indices = np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return np.sort(indices[np.argsort(values[indices], kind="stable")[:k]])
