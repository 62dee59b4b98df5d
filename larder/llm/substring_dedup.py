"""Substring deduplication across documents using distributed suffix arrays.

Documents are hash-partitioned into blocks of a few megabytes. Suffixes are partitioned by anchor (see
`anchors`) into the same number of buckets, so suffixes with the same first `min_bytes` are always co-located.
Blocks send two rounds of requests, packed into one row per block and bucket; responses keep request order:

1. Count the occurrences of each anchor. Most anchors are unique, so their suffixes cannot be duplicates.
2. Find the suffixes of each anchored span that occur in an earlier document. The bucket builds a suffix
   array over the spans it receives (see `deep_shallow`) and compares adjacent entries.

Hashes are only used for partitioning; matches are verified on the bytes. Each block deduplicates its spans
before sending them, and the suffixes of hot anchors are spread over all buckets to avoid skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StructType

from larder.llm.anchors import (
    MAX_WINDOWS,
    Stretches,
    split_into_anchored_spans,
    split_into_single_windows,
)
from larder.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    binary_to_ragged,
    segment_sums,
    merge_ranges,
    sizes_to_offsets,
    iter_batch_ranges,
    concat_ranges,
    run_offsets,
)
from larder.llm.deep_shallow import sort_suffixes
from larder.llm.rows import get_shuffle_partitions, row_struct
from larder.llm.texts import dictionary_encode, text_or_empty

UNIQUE, SHARED, HOT = 0, 1, 2
BLOCKS_PER_TASK = 4
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 16
SUFFIXES_PER_SORT = 1 << 16
MAX_DOC_ID = np.iinfo(np.int64).max
RESPONSE_SCHEMA = "block int, bucket int, question int, answer binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carry: Sequence[str | Column] = ("doc_id",),
    block_bytes: int = 4 << 20,
    hot_count: int = 1 << 15,
) -> DataFrame:
    """Remove every `min_bytes`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: the `carry` columns, `n_bytes`, `spans` (the maximal removed byte ranges, as
    `start` and exclusive `end`) and `kept` (the remaining UTF-8 bytes). Matches are computed on the original
    text and never cross document boundaries. Null text is treated as empty. Rows with the same `doc_id`, such
    as duplicate rows, are not deduplicated against each other, and null ids sort last. Empty input returns no rows.

    With `whole_characters`, partially matched characters are preserved so that `kept` is valid UTF-8.
    A task needs about 50x `block_bytes` of memory, and each shuffle has one row per pair of blocks, so use
    blocks of 64 MiB or more for tens of terabytes. Anchors with at least `hot_count` occurrences are spread
    across buckets. Neither `block_bytes` nor `hot_count` affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    rows = docs.select(
        struct(*carry).alias("carried"),
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    rows, total_bytes = _with_duplicate_counts(rows, block_bytes)
    min_blocks = max(ceil(total_bytes / block_bytes), 1)
    num_tasks = max(get_shuffle_partitions(docs), ceil(min_blocks / BLOCKS_PER_TASK))
    search = _DuplicateSubstringSearch(
        min_bytes, num_tasks * ceil(min_blocks / num_tasks), hot_count, whole_characters
    )

    def group_by(key: str, df: DataFrame):
        return df.repartitionById(num_tasks, key).toDF(*df.columns).groupBy(key)

    # All three uses of `blocks` reuse the same shuffle.
    blocks = rows.withColumn("block", pmod("draw", lit(search.parts)).cast("int"))
    count_requests = group_by("block", blocks).applyInArrow(
        lambda block: search.ask_counts(block),
        "block int, bucket int, anchors binary, counts binary",
    )
    states = group_by("bucket", count_requests).applyInArrow(
        lambda requests: search.answer_counts(requests), RESPONSE_SCHEMA
    )
    match_requests = (
        group_by("block", blocks)
        .cogroup(group_by("block", states))
        .applyInArrow(
            lambda block, responses: search.ask_repeats(block, responses),
            "block int, bucket int, anchors binary, windows binary, first_ids binary, texts binary",
        )
    )
    matches = group_by("bucket", match_requests).applyInArrow(
        lambda requests: search.answer_repeats(requests), RESPONSE_SCHEMA
    )
    result_fields = StructType.fromDDL(
        "copies long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    return (
        group_by("block", blocks)
        .cogroup(
            group_by("block", states.repartitionById(num_tasks, "block").union(matches))
        )
        .applyInArrow(
            lambda block, responses: search.cut(block, responses),
            StructType([rows.schema["carried"], *result_fields]),
        )
        .withColumn("copies", expr("explode(sequence(1, copies))"))
        .select("carried.*", "n_bytes", "spans", "kept")
    )


def deduplicate_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove duplicate passages from `text` and drop rows that become empty as a result.

    Texts without duplicates, including nulls, and all other columns are unchanged.
    """
    without_text = (
        row_struct().withField("text", when(col("text").isNotNull(), "")).alias("row")
    )
    deduplicated = remove_duplicate_substrings(
        docs, min_bytes, whole_characters=True, carry=[without_text]
    )
    restored = col("row").withField(
        "text", concat("row.text", col("kept").cast("string"))
    )
    return (
        deduplicated.filter("n_bytes = 0 OR length(kept) > 0")
        .select(restored.alias("row"))
        .select("row.*")
    )


def _with_duplicate_counts(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a partitioning hash (`draw`) and a row count (`copies`), plus their total size in bytes.

    Exact duplicates hash to the same block, so they are collapsed if any row's extra copies exceed `block_bytes`.
    """
    rows = rows.selectExpr("*", "to_json(carried) AS others").selectExpr(
        "*", "xxhash64(doc_id, text, others) AS draw"
    )
    row_size = octet_length("text") + ROW_BYTES
    sizes_by_hash = rows.groupBy("draw").agg(
        F.sum(row_size).alias("total"), F.max(row_size).alias("once")
    )
    total_bytes, distinct_bytes, max_duplicate_bytes = (
        sizes_by_hash.selectExpr("sum(total)", "sum(once)", "max(total - once)")
        .fillna(0)
        .first()
    )
    if max_duplicate_bytes <= block_bytes:
        return rows.drop("others").withColumn("copies", expr("1L")), total_bytes
    grouped = rows.groupBy("doc_id", "text", "others", "draw")
    return (
        grouped.agg(first("carried").alias("carried"), count("*").alias("copies")).drop(
            "others"
        ),
        distinct_bytes,
    )


class _Block:
    """The documents of one block, sorted so that their order is independent of the shuffle."""

    def __init__(self, rows: pa.Table, min_bytes: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.min_bytes = min_bytes
        self.data, self.offsets = binary_to_ragged(self.rows["text"])
        self.stretches = split_into_anchored_spans(self.data, self.offsets, min_bytes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def texts_of(self, spans: Stretches) -> pa.Array:
        width = self.min_bytes + MAX_WINDOWS - 1
        sizes = self.min_bytes + spans.windows - 1
        padded = sliding_window_view(np.pad(self.data, (0, width)), width)[spans.starts]
        return ragged_to_binary(
            padded[np.arange(width) < sizes[:, None]], sizes_to_offsets(sizes)
        )


class _CandidateSpans:
    """A block's spans with non-unique anchors, sorted by anchor, and their distinct texts."""

    def __init__(self, block: _Block, anchor_states: np.ndarray):
        states = anchor_states[
            np.unique(block.stretches.anchors, return_inverse=True)[1]
        ]
        hot_windows = split_into_single_windows(
            block.stretches.take(states == HOT), block.data, block.min_bytes
        )
        spans = Stretches(
            *map(
                np.concatenate, zip(block.stretches.take(states == SHARED), hot_windows)
            )
        )
        self.stretches = spans.take(np.argsort(spans.anchors, kind="stable"))
        self.doc_ids = block.rows["doc_id"].to_numpy()[
            block.row_at(self.stretches.starts)
        ]

        self.texts, self.text_of = dictionary_encode(block.texts_of(self.stretches))
        self.distinct = self.stretches.take(
            np.unique(self.text_of, return_index=True)[1]
        )
        self.first_ids = _min_per_group(self.doc_ids, self.text_of, len(self.texts))


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """The five stages of the search, alternating between blocks and buckets."""

    min_bytes: int
    parts: int
    hot_count: int
    whole_characters: bool

    def ask_counts(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows, self.min_bytes)
        anchors, counts = np.unique(block.stretches.anchors, return_counts=True)
        requests, request_offsets = self._questions(block, anchors)
        return requests.append_column(
            "counts",
            ragged_to_binary(
                np.minimum(counts, 0xFFFF).astype(np.uint16), request_offsets
            ),
        )

    def answer_counts(self, requests: pa.Table) -> pa.Table:
        anchors, request_offsets = binary_to_ragged(requests["anchors"], np.uint32)
        anchor_indices = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(
            anchor_indices, binary_to_ragged(requests["counts"], np.uint16)[0]
        )
        states = np.select(
            [totals == 1, totals < self.hot_count], [UNIQUE, SHARED], HOT
        ).astype(np.uint8)
        return _build_responses(
            requests, 1, ragged_to_binary(states[anchor_indices], request_offsets)
        )

    def ask_repeats(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, self.min_bytes)
        candidates = _CandidateSpans(block, _extract_responses(1, responses, np.uint8))
        requests, request_offsets = self._questions(block, candidates.distinct.anchors)
        data, offsets = binary_to_ragged(candidates.texts)
        return (
            requests.append_column(
                "windows",
                ragged_to_binary(
                    candidates.distinct.windows.astype(np.uint8), request_offsets
                ),
            )
            .append_column(
                "first_ids", ragged_to_binary(candidates.first_ids, request_offsets)
            )
            .append_column("texts", ragged_to_binary(data, offsets[request_offsets]))
        )

    def answer_repeats(self, requests: pa.Table) -> pa.Table:
        """Return a bitmask per span, marking suffixes that also occur in a document before the span's first."""
        anchors, request_offsets = binary_to_ragged(requests["anchors"], np.uint32)
        sizes = (
            binary_to_ragged(requests["windows"])[0].astype(np.int64)
            + self.min_bytes
            - 1
        )
        texts = ragged_to_binary(
            binary_to_ragged(requests["texts"])[0], sizes_to_offsets(sizes)
        )
        first_ids = binary_to_ragged(requests["first_ids"], np.int64)[0]

        order = np.argsort(anchors)
        group_offsets = run_offsets(anchors[order])
        masks = np.empty(len(order), "<u4")
        for start, end in iter_batch_ranges(
            sizes_to_offsets(sizes[order] - self.min_bytes + 1)[group_offsets],
            SUFFIXES_PER_SORT,
        ):
            indices = order[group_offsets[start] : group_offsets[end]]
            masks[indices] = self._repeat_masks(
                texts.take(indices),
                first_ids[indices],
                group_offsets[start:end] - group_offsets[start],
            )
        return _build_responses(requests, 2, ragged_to_binary(masks, request_offsets))

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, self.min_bytes)
        candidates = _CandidateSpans(block, _extract_responses(1, responses, np.uint8))
        masks = _extract_responses(2, responses, "<u4")[candidates.text_of].astype(
            np.int64
        )
        is_later_copy = candidates.doc_ids > candidates.first_ids[candidates.text_of]
        masks[is_later_copy] = (1 << candidates.stretches.windows[is_later_copy]) - 1
        starts, ends = self._spans(block, candidates.stretches.starts, masks)

        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], axis=1).ravel(), [len(block.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(starts, block.offsets)
        doc_starts = block.offsets[block.row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "carried": block.rows["carried"],
                "copies": block.rows["copies"],
                "n_bytes": np.diff(block.offsets),
                "spans": ragged_to_lists(spans, span_offsets),
                "kept": ragged_to_binary(
                    block.data[keep_mask],
                    block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _questions(
        self, block: _Block, sorted_anchors: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        """Return one request row per bucket and the offsets of each row's anchors.

        An anchor's high 32 bits select the bucket; only the low 32 bits are sent.
        """
        buckets = ((sorted_anchors >> 32) * np.uint64(self.parts) >> 32).astype(
            np.int32
        )
        request_offsets = run_offsets(buckets)
        columns = {
            "block": np.full(len(request_offsets) - 1, block.number, np.int32),
            "bucket": buckets[request_offsets[:-1]],
            "anchors": ragged_to_binary(
                sorted_anchors.astype(np.uint32), request_offsets
            ),
        }
        return pa.table(columns), request_offsets

    def _repeat_masks(
        self, texts: pa.Array, first_ids: np.ndarray, anchor_starts: np.ndarray
    ) -> np.ndarray:
        distinct_texts, text_indices = dictionary_encode(texts)
        data, offsets = binary_to_ragged(distinct_texts)
        window_counts = np.diff(offsets) - self.min_bytes + 1
        suffix_offsets = sizes_to_offsets(window_counts)
        bucket_offsets = np.append(
            suffix_offsets[text_indices[anchor_starts]], suffix_offsets[-1]
        )
        order, ranks = sort_suffixes(
            data,
            concat_ranges(offsets[:-1], window_counts),
            bucket_offsets,
            self.min_bytes,
        )

        match_offsets = run_offsets(ranks)
        min_doc_ids = np.repeat(
            _min_per_group(first_ids, text_indices, len(distinct_texts)), window_counts
        )
        min_doc_ids[order] = np.repeat(
            np.minimum.reduceat(min_doc_ids[order], match_offsets[:-1]),
            np.diff(match_offsets),
        )

        windows_per_span = window_counts[text_indices]
        is_duplicate = min_doc_ids[
            concat_ranges(suffix_offsets[text_indices], windows_per_span)
        ] < np.repeat(first_ids, windows_per_span)
        return segment_sums(
            is_duplicate
            << concat_ranges(np.zeros_like(windows_per_span), windows_per_span),
            sizes_to_offsets(windows_per_span),
        )

    def _spans(
        self, block: _Block, span_starts: np.ndarray, masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge flagged windows into maximal byte ranges of the block, without crossing document boundaries."""
        starts = _flagged_window_starts(span_starts, masks & ~(masks << 1))
        ends = (
            _flagged_window_starts(span_starts, masks & ~(masks >> 1)) + self.min_bytes
        )
        # Offset each document by its row index so that ranges in adjacent documents are not merged.
        rows = block.row_at(starts)
        starts, ends = merge_ranges(starts + rows, ends + rows)
        rows = (
            np.searchsorted(
                block.offsets + np.arange(len(block.offsets)), starts, "right"
            )
            - 1
        )
        starts, ends = starts - rows, ends - rows
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]
        return starts, ends


def _flagged_window_starts(span_starts: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return the sorted start offsets of the windows whose mask bit is set."""
    set_bits = np.flatnonzero(
        np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little").view(bool)
    )
    return np.sort(span_starts[set_bits // MAX_WINDOWS] + set_bits % MAX_WINDOWS)


def _min_per_group(
    ids: np.ndarray, group_indices: np.ndarray, num_groups: int
) -> np.ndarray:
    min_ids = np.full(num_groups, MAX_DOC_ID)
    np.minimum.at(min_ids, group_indices, ids)
    return min_ids


def _build_responses(
    requests: pa.Table, request_type: int, payloads: pa.Array
) -> pa.Table:
    type_column = pa.array(np.full(len(payloads), request_type, np.int32))
    return (
        requests.select(["block", "bucket"])
        .append_column("question", type_column)
        .append_column("answer", payloads)
    )


def _extract_responses(request_type: int, responses: pa.Table, dtype) -> np.ndarray:
    return binary_to_ragged(
        responses.filter(responses["question"].to_numpy() == request_type).sort_by(
            "bucket"
        )["answer"],
        dtype,
    )[0]
