"""Bloom filter prefiltering to avoid shuffling rows unnecessarily.

The Bloom filter is a DataFrame of 64-bit words, small enough to broadcast regardless of the number of
keys. It has a few false positives but no false negatives. Candidate rows always go through an exact
check afterwards, so a saturated filter costs time but never changes a result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64

from larder.operators import joins
from larder.storage.scratch import materialize_compact_with_metric

# Bloom filter size. With five million keys, the false positive rate is about 1 in 15.
SIEVE_WORDS = 2**19
# Below this row count, shuffling is faster than building a Bloom filter.
SIEVE_FROM_ROWS = 20_000


def should_prefilter(row_count: int) -> bool:
    return row_count >= SIEVE_FROM_ROWS


def has_multiple_partitions(rows: DataFrame) -> bool:
    """Return whether `rows` has multiple partitions. If not, parallelizing downstream work requires a shuffle."""
    return rows.rdd.getNumPartitions() > 1


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on all columns of `keys_df`."""
    cast_keys = (
        col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns
    )
    return _split_by_key_hashes(
        rows, keys_df.columns, keys_df.select(xxhash64(*cast_keys).alias("key_hash"))
    )


def prefilter_duplicate_keys(
    rows: DataFrame, key: Sequence[str], *other_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates and rows whose key is definitely unique across `rows` and `other_dfs`.

    Only key hashes are shuffled. All rows with the same key end up in the same output.
    """
    key_hashes = joins.union_all(
        df.select(
            xxhash64(
                *(col(name).try_cast(rows.schema[name].dataType) for name in key)
            ).alias("key_hash")
        )
        for df in (rows, *other_dfs)
    )
    return _split_by_key_hashes(
        rows, key, key_hashes.groupBy("key_hash").count().filter("count > 1")
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` on all columns of `keys_df`. Most non-matching rows skip the shuffle."""
    candidates, _ = prefilter_by_keys(rows, keys_df)
    return candidates.join(keys_df.distinct(), keys_df.columns, "left_semi")


def sparse_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    lookup_count: int,
    key: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Run `join_fn`, a left or anti join on `key` with few matches. Most non-matching rows skip the shuffle."""
    if lookup_count <= joins.BROADCAST_ROWS:
        return join_fn(rows, broadcast(lookup_df))
    candidates, unmatched_df = prefilter_by_keys(rows, lookup_df.select(*key))
    return join_fn(candidates, lookup_df).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def flag_sparse_matches(
    rows: DataFrame, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true for rows that match `keys_df`, otherwise null.

    Intended for cases where few rows match. `keys_df` must be distinct.
    """
    key = keys_df.columns
    flagged_keys, key_count = materialize_compact_with_metric(
        keys_df.withColumn(flag_column, lit(True)), count("*")
    )
    flagged_df = sparse_join(
        rows,
        flagged_keys,
        key_count,
        key,
        lambda left, right: left.join(right, key, "left"),
    )
    return flagged_df.select(*rows.columns, flag_column)


def flag_dense_matches(
    rows: DataFrame, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true for rows that match on all columns of `keys_df`, otherwise null.

    Intended for cases where most rows match. Only the keys are shuffled, to find the missing ones.
    `rows` is read more than once, so it should be stored.
    """
    key = keys_df.columns
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key)
    missing_keys = joins.find_missing_keys(rows, keys_df)
    return flag_sparse_matches(rows, missing_keys, flag_column).withColumn(
        flag_column, expr(f"if({key_not_null} AND {flag_column} IS NULL, true, NULL)")
    )


def semi_join_wide(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join stored rows that are much wider than their keys, shuffling only the keys."""
    candidates, _ = prefilter_by_keys(rows, keys_df)
    return (
        flag_dense_matches(candidates, keys_df.distinct(), "is_wanted")
        .filter("is_wanted")
        .drop("is_wanted")
    )


def _split_by_key_hashes(
    rows: DataFrame, key: Sequence[str], key_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def bit_positions_sql(key_hash: str) -> list[str]:
        return [
            f"CAST(shiftright({key_hash}, {shift}) & 63 AS int)"
            for shift in (40, 46, 52)
        ]

    mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_positions_sql("key_hash"))
    bloom_filter = key_hashes.groupBy(
        expr(f"pmod(key_hash, {SIEVE_WORDS}) AS word_no")
    ).agg(expr(f"bit_or({mask}) AS word"))
    probe_hash = f"xxhash64({', '.join(f'probe.{name}' for name in key)})"
    conditions = [
        f"sieve.word_no = pmod({probe_hash}, {SIEVE_WORDS})",
        *(f"bit_get(sieve.word, {bit}) > 0" for bit in bit_positions_sql(probe_hash)),
    ]
    candidates, unmatched_df = (
        rows.alias("probe").join(
            broadcast(bloom_filter.alias("sieve")), expr(" AND ".join(conditions)), how
        )
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched_df
