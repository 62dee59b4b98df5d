"""Helpers for keying corpus rows and applying keep/drop decisions without shuffling document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    struct,
    substring,
    unhex,
)

from larder.llm.texts import text_or_empty
from larder.operators.joins import broadcast_if_small
from larder.storage.scratch import materialize_with_metric

BROADCAST_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 48


def row_key() -> Column:
    """Return a 16-byte hash key of `doc_id` and text, since `doc_id` alone may be null or duplicated."""
    content = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), text_or_empty()
    )
    return unhex(substring(sha2(content, 256), 1, 32)).alias("row_key")


def row_struct() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_lookup(narrow_df: DataFrame) -> DataFrame:
    """Materialize one side of a join. It is broadcast if its row count is small, and shuffled otherwise."""
    return broadcast_if_small(*materialize_with_metric(narrow_df, count("*")))


def materialize_text_lookup(df: DataFrame, text_bytes: Column) -> DataFrame:
    """Like `materialize_lookup`, but broadcast based on size in bytes, since texts can be any length."""
    df, total_bytes = materialize_with_metric(
        df, F.sum(coalesce(text_bytes, lit(0)) + ROW_OVERHEAD_BYTES)
    )
    return broadcast(df) if (total_bytes or 0) <= BROADCAST_BYTES else df


def filter_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the kept rows, deduplicated by `row_key`. `decisions_df` must have `row_key` and `kept` for every row."""
    dropped_or_dup_keys = materialize_lookup(
        decisions_df.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    keyed_df = docs.select(row_key(), row_struct())
    unique_df = keyed_df.join(dropped_or_dup_keys, "row_key", "left_anti")
    deduped_df = keyed_df.join(
        dropped_or_dup_keys.filter("kept"), "row_key", "left_semi"
    ).dropDuplicates(["row_key"])
    return unique_df.union(deduped_df).select("row.*")
