"""Deduplication to one row per key.

These operators use aggregations rather than windows: partial aggregation reduces each task to one row
per key before the shuffle, so a key with millions of rows does not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from larder.operators.sieve import prefilter_by_keys, prefilter_duplicate_keys


def last_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key by the `order` expressions. Tied rows must be identical."""
    return _select_one_per_key(rows, key, "max_by", order)


def first_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the first row per key by the `order` expressions. Tied rows must be identical."""
    return _select_one_per_key(rows, key, "min_by", order)


def prefilter_latest_versions(
    rows: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Return all stored rows with their key's latest `version`, plus a few older false positives.

    Only the key and version columns are shuffled.
    """
    duplicate_candidates, unique_df = prefilter_duplicate_keys(rows, key)
    latest_candidates, _ = prefilter_by_keys(
        duplicate_candidates,
        duplicate_candidates.groupBy(*key).agg(F.max(version).alias(version)),
    )
    return latest_candidates.unionByName(unique_df)


def deduplicate_repeated_keys(
    rows: DataFrame, dedupe_fn: Callable[..., DataFrame], key: Sequence[str], order: str
) -> DataFrame:
    """Deduplicate stored rows with `dedupe_fn` by a non-null `order`. Most rows with unique keys skip the shuffle."""
    duplicate_candidates, unique_df = prefilter_duplicate_keys(rows, key)
    return dedupe_fn(duplicate_candidates, key, order).unionByName(unique_df)


def _select_one_per_key(
    rows: DataFrame, key: Sequence[str], agg_name: str, order: Sequence[str]
) -> DataFrame:
    value_columns = ", ".join(name for name in rows.columns if name not in key)
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    deduplicated = rows.groupBy(*key).agg(
        expr(f"{agg_name}(struct({value_columns}), {sort_key}) AS chosen")
    )
    return deduplicated.selectExpr(*key, "chosen.*")
