"""Split a backlog into size-limited batches using keyset pagination.

A timestamp-only cursor either skips rows or stalls when a batch ends among tied timestamps, so cursors
here are composite, with one value per column of a unique sort order, such as timestamp and key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from larder.operators.scans import count_before, scan_in_slices


def is_after_cursor(cursor: Mapping[str, Column]) -> Column:
    """Build a filter for rows that sort after `cursor`, in a form that supports predicate pushdown."""
    (col_name, value), *rest = cursor.items()
    is_greater = col(col_name) > value
    return (
        is_greater | ((col(col_name) == value) & is_after_cursor(dict(rest)))
        if rest
        else is_greater
    )


def take_oldest_rows(
    df: DataFrame, order_cols: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Return the first `batch_size` rows in cursor order, or all rows if `batch_size` is None."""
    return df if batch_size is None else df.orderBy(*order_cols).limit(batch_size)


def plan_batches(
    backlog: DataFrame, order_cols: Sequence[str], batch_size: int
) -> DataFrame:
    """Return `batch_no`, `row_count` and the `first` and `last` cursor of each batch needed to drain `backlog`."""
    numbered = scan_in_slices(
        backlog.select(*order_cols).distinct(), [], order_cols, position=count_before()
    )
    cursor_sql = f"struct({', '.join(order_cols)})"
    return numbered.groupBy(
        expr(f"CAST(position DIV {batch_size} + 1 AS int) AS batch_no")
    ).agg(
        expr("CAST(count(*) AS int) AS row_count"),
        expr(f"min({cursor_sql}) AS first"),
        expr(f"max({cursor_sql}) AS last"),
    )
