"""Operators for merging a batch into a keyed table.

Parquet has no MERGE, so each operator takes the target table and a source batch with one row per key,
and returns a change set: rows labelled with an `action`. `StoredTable` writes change sets, and
`apply_changes` returns the merged table without writing it. Keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from larder.operators.joins import join_condition_sql
from larder.operators.sieve import prefilter_by_keys

ACTIONS = (
    "inserted",
    "updated",
    "closed",  # an SCD2 version was end-dated
    "confirmed",  # a newer record matched the stored values
    "deleted",
    "unchanged",
)


def columns_differ_sql(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> str:
    """Build a null-safe SQL condition that is true if two rows differ in any of `columns`."""
    return (
        "NOT ("
        + " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in columns
        )
        + ")"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    compare: Sequence[str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return the changes that insert new keys and update changed rows. Never deletes.

    Args:
        update: columns the source may overwrite; defaults to all non-key columns.
        compare: columns used for change detection; defaults to `update`.
        version: a column that increases with each change. Source rows no newer than the target row
            are ignored, so batches can arrive out of order.
    """
    value_columns = [name for name in source.columns if name not in key]
    update = value_columns if update is None else update
    is_new = f"old.{key[0]} IS NULL"
    is_outdated = f"new.{version} <= old.{version}" if version else "false"
    action_sql = f"""CASE
        WHEN {is_new} THEN 'inserted'
        WHEN {is_outdated} THEN 'unchanged'
        WHEN {columns_differ_sql('new', 'old', compare or update)} THEN 'updated'
        ELSE '{'confirmed' if version else 'unchanged'}' END AS action"""
    merged_columns = [
        (
            f"new.{name}"
            if name in (*key, *update)
            else f"if({is_new}, new.{name}, old.{name}) AS {name}"
        )
        for name in source.columns
    ]
    joined = source.alias("new").join(
        target.alias("old"), expr(join_condition_sql("new", "old", key)), "left"
    )
    return joined.selectExpr(*merged_columns, action_sql)


def insert_absent(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return inserts for keys missing from the target. Existing rows are never updated."""
    return with_action(source.join(target, list(key), "left_anti"), "inserted")


def merge_mostly_new(
    merge_fn: Callable[..., DataFrame],
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    **options,
) -> DataFrame:
    """Run `upsert` or `insert_absent`, prefiltering so most new rows skip the shuffle. Reads both sides twice."""
    candidates, new_rows = prefilter_by_keys(source, target.select(*key))
    return merge_fn(target, candidates, key, **options).unionByName(
        with_action(new_rows, "inserted")
    )


def synchronize(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that make `target` match `source`."""
    source = source.selectExpr(*target.columns)
    deletes = with_action(target.join(source, list(key), "left_anti"), "deleted")
    return upsert(target, source, key).unionByName(deletes)


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Add a constant `action` column to turn `df` into a change set."""
    return df.withColumn("action", lit(action))


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the full merged table, with each row labelled by its merge action."""
    effective_changes = changes.filter("action <> 'unchanged'")
    unchanged_df = with_action(
        target.join(effective_changes, list(key), "left_anti"), "unchanged"
    )
    return effective_changes.filter("action <> 'deleted'").unionByName(
        unchanged_df.select(*changes.columns)
    )
