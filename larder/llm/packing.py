"""Pack tokenized documents into fixed-length training sequences with little padding.

Spark computes a histogram of piece lengths, `packing_plan` turns it into slots, and each piece is assigned a
slot by its rank among pieces of the same length. Each length is spread across tasks to avoid skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from larder.llm.arrays import ragged_to_lists
from larder.llm.packing_plan import Slot, plan_slots
from larder.llm.rows import get_shuffle_partitions
from larder.llm.texts import iter_text_batches
from larder.llm.tokenizing import tokenize_into_pieces, unpack_ids
from larder.operators.joins import broadcast_if_small
from larder.storage.scratch import materialize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    seq_len: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack all tokens into sequences of length `seq_len`.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`, the packed
    `ids`, and the assigned `sequence_id` and `offset`. Sequences are numbered from 0 and filled contiguously
    from offset 0.

    Documents longer than `seq_len` are split. Pieces are split further only to keep each sequence's padding
    fraction within `max_padding`, which only the last sequence may exceed; a value of 1 disables these splits.
    A null or empty text yields just `eos_id`. Duplicate rows and null ids are packed like any others, other
    columns are ignored, and empty input returns no rows.
    """
    pieces = materialize(
        tokenize_into_pieces(docs, tokenizer_path, seq_len, eos_id), compression="zstd"
    )
    return place_pieces(pieces, seq_len, max_padding)


def place_pieces(
    pieces: DataFrame, seq_len: int, max_padding: float = 0.01
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to pieces of 1 to `seq_len` tokens in the `tokenize_into_pieces` schema."""
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = np.array(
        plan_slots(histogram, seq_len, int(max_padding * seq_len)), np.int64
    ).reshape(-1, len(Slot._fields))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=Slot._fields)
    )

    rank_in_slot = "(rank - first_rank)"
    positioned = (
        _rank_within_length(pieces)
        .join(broadcast_if_small(slots, len(plan)), "length")
        .filter(f"{rank_in_slot} BETWEEN 0 AND pieces - 1")
        .withColumn(
            "position",
            expr(
                f"position + {rank_in_slot} DIV copies * stride + {rank_in_slot} % copies * length"
            ),
        )
        .withColumn("fits", expr(f"least(length, {seq_len} - position % {seq_len})"))
    )
    split_pieces = positioned.selectExpr(
        "*", "stack(2, 0L, fits, fits, length - fits) AS (skip, size)"
    ).filter("size > 0")
    return split_pieces.selectExpr(
        "doc_id",
        "start + skip AS start",
        "size AS length",
        "substring(ids, octet_length(ids) DIV length * skip + 1, octet_length(ids) DIV length * size) AS ids",
        "doc_tokens",
        f"(position + skip) DIV {seq_len} AS sequence_id",
        f"(position + skip) % {seq_len} AS offset",
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, seq_len: int = 2048
) -> DataFrame:
    """Return one row per sequence: `n_tokens`, per-piece `doc_ids` and `offsets`, and `input_ids` padded to `seq_len`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    sequences = sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) AS ids",
    )
    schema = StructType(
        [*sequences.drop("ids").schema, *StructType.fromDDL("input_ids array<int>")]
    )

    def unpack_and_pad(batches):
        for batch in iter_text_batches(batches):
            ids, offsets = unpack_ids(batch["ids"], batch["n_tokens"])
            padded = np.full((len(batch), seq_len), pad_id, np.int32)
            padded[np.arange(seq_len) < np.diff(offsets)[:, None]] = ids
            input_ids = ragged_to_lists(
                padded.ravel(), seq_len * np.arange(len(batch) + 1)
            )
            yield batch.drop_columns("ids").append_column("input_ids", input_ids)

    return sequences.mapInArrow(unpack_and_pad, schema)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0 in hash order, salting to avoid skew from common lengths."""
    salted = pieces.withColumn(
        "draw", xxhash64("doc_id", "start", "doc_tokens")
    ).withColumn("salt", pmod("draw", lit(get_shuffle_partitions(pieces))))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    rank_in_salt = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("draw", "ids"))
        - 1
    )
    return (
        salted.withColumn("within", rank_in_salt)
        .join(salt_offsets, ["length", "salt"])
        .select(*pieces.columns, expr("before + within AS rank"))
    )
