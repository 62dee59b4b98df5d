"""Helpers for applying NumPy and Arrow functions to corpus text in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import binary_to_ragged, lists_to_ragged, iter_batch_ranges

BATCH_BYTES = 1 << 20


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def broadcast_model[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size along with its code, and return a loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    cache = []

    def load() -> Model:
        if not cache:
            cache.append(pickle.loads(broadcast.value))
        return cache[0]

    return load


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `batch_bytes` in the last column. An oversized text gets its own batch, unsplit."""
    for batch in batches:
        for start, end in iter_batch_ranges(
            binary_to_ragged(batch.columns[-1])[1], batch_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    carry: Sequence[str | Column] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of texts without a shuffle.

    Returns one row per input row: the `carry` columns, then the outputs of `func` as declared in `result_ddl`.
    """
    schema = StructType([*docs.select(*carry).schema, *StructType.fromDDL(result_ddl)])
    result_schema = to_arrow_schema(StructType.fromDDL(result_ddl))

    def process_batches(batches):
        for batch in iter_text_batches(batches, batch_bytes):
            *passthrough, texts = batch.columns
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), result_schema.types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *results], names=schema.names)

    inputs = docs.select(*carry, text_or_empty())
    return inputs.toDF(
        *(f"input{index}" for index in range(len(inputs.columns)))
    ).mapInArrow(process_batches, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the non-empty words as a ragged array."""
    parts, offsets = lists_to_ragged(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
