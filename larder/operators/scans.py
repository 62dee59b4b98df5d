"""Skew-tolerant window functions.

A standard window sorts each group in a single task. `scan_in_slices` instead range-partitions the rows
into slices, runs the window within each, and propagates one summary row per slice to the others. That
costs two extra passes, so `by_group_size` counts rows per key first and slices only the hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, spark_partition_id, xxhash64

from larder.operators.joins import broadcast_if_small
from larder.storage.scratch import stash, materialize_compact_with_metric

# Keys with more rows than this are treated as hot, regardless of total input size.
HOT_ROWS = 100_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Scan:
    """SQL templates for a window function that can be computed per slice and then combined.

    Attributes:
        value: the input expression.
        window: the window expression, applied to rows and again to slice summaries.
        summary: the aggregate that summarizes a slice.
        combine: the expression that merges a slice's local result with the carry-over from other slices.
    """

    value: str
    window: str
    summary: str
    combine: str


def lag_scan(value: str) -> Scan:
    """Build a scan for the previous row's `value`, which must be non-null. Yields null for a group's first row."""
    return Scan(
        value,
        "lag({value}) OVER ({over})",
        "max_by({value}, {order})",
        "coalesce({}, {})",
    )


def lead_scan(value: str) -> Scan:
    """Build a scan for the next row's `value`, which must be non-null. Yields null for a group's last row."""
    return Scan(
        value,
        "lead({value}) OVER ({over})",
        "min_by({value}, {order})",
        "coalesce({}, {})",
    )


def max_before(value: str) -> Scan:
    """Build a scan for the maximum `value` over the preceding rows in the group."""
    return Scan(
        value,
        f"max({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME})",
        "max({value})",
        "greatest({}, {})",
    )


def count_before(condition: str = "true") -> Scan:
    """Build a scan counting the group's preceding rows that match `condition`; by default, the zero-based index."""
    window = f"coalesce(sum({{value}}) OVER ({{over}} {_PRECEDING_ROWS_FRAME}), 0)"
    return Scan(f"if({condition}, 1L, 0L)", window, "sum({value})", "{} + {}")


Scanner = Callable[..., DataFrame]


def scan_whole_groups(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan using a window partitioned by `key`. `order` must be unique within a key."""
    window_spec = _window_spec_sql(key, order)
    window_exprs = [
        f"{scan.window.format(value=scan.value, over=window_spec)} AS {name}"
        for name, scan in scans.items()
    ]
    return rows.selectExpr("*", *window_exprs)


def scan_in_slices(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Compute the same result as `scan_whole_groups` with at most one slice per task. `key` may be empty."""
    # Range boundaries are sampled, so write the slices once to give both passes the same partitioning.
    range_partitioned = rows.repartitionByRange(*key, *order)
    sliced = stash(range_partitioned.withColumn("slice_no", spark_partition_id()))
    slice_key = [*key, "slice_no"]

    sort_key = f"struct({', '.join(order)})"
    summary_exprs = [
        expr(f"{scan.summary.format(value=scan.value, order=sort_key)} AS total_{name}")
        for name, scan in scans.items()
    ]
    # This window has one row per slice, so it stays small even without a partition key.
    cross_slice_spec = _window_spec_sql(key, ["slice_no"])
    carry_over = (
        sliced.groupBy(*slice_key)
        .agg(*summary_exprs)
        .selectExpr(
            *slice_key,
            *(
                f"{scan.window.format(value=f'total_{name}', over=cross_slice_spec)} AS {name}"
                for name, scan in scans.items()
            ),
        )
    )

    local_results = scan_whole_groups(sliced, slice_key, order, **scans)
    join_condition = " AND ".join(
        f"here.{name} <=> carried.{name}" for name in slice_key
    )
    combined_exprs = [
        f"{scan.combine.format(f'here.{name}', f'carried.{name}')} AS {name}"
        for name, scan in scans.items()
    ]
    joined = local_results.alias("here").join(
        carry_over.alias("carried"), expr(join_condition)
    )
    return joined.selectExpr(
        *(f"here.{name}" for name in rows.columns), *combined_exprs
    )


def by_group_size(
    rows: DataFrame,
    key: Sequence[str],
    transform_fn: Callable[[DataFrame, Scanner], DataFrame],
) -> DataFrame:
    """Run `transform_fn(rows, scanner)` with `scan_in_slices` for hot keys and `scan_whole_groups` for the rest.

    Every row is processed; the per-key count only selects the plan. Counting reads `rows` an extra time, so
    they should be stored or materialized. Rows with regular keys are repartitioned by key so that all steps
    of `transform_fn` share one shuffle.
    """
    hashed = rows.withColumn("key_hash", xxhash64(*key))
    hot_keys, hot_key_count = materialize_compact_with_metric(
        hashed.groupBy("key_hash").count().filter(f"count > {HOT_ROWS}"), count("*")
    )
    if not hot_key_count:
        return transform_fn(rows.repartition(*key), scan_whole_groups)
    regular_df, skewed_df = (
        hashed.join(broadcast_if_small(hot_keys, hot_key_count), "key_hash", how).drop(
            "key_hash"
        )
        for how in ("anti", "semi")
    )
    return transform_fn(regular_df.repartition(*key), scan_whole_groups).unionByName(
        transform_fn(skewed_df, scan_in_slices)
    )


def _window_spec_sql(key: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(key)} " if key else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"
