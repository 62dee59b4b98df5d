"""Partition pruning helpers that build filters for the days or months affected by a batch."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, when

from larder.functions.times import month_start
from larder.operators.measures import compute_aggregate
from larder.storage.schema import ForeignKey
from larder.storage.scratch import materialize_compact_with_metric
from larder.warehouse.tables import DM_TIMESTAMPS, year_out_of_range

FALLBACK_PARTITION_MONTH = date(1970, 1, 1)


def get_partition_month(timestamp_col: str) -> Column:
    """Return a staged row's partition month. Unparseable and out-of-range timestamps use `FALLBACK_PARTITION_MONTH`."""
    return when(
        ~expr(year_out_of_range(timestamp_col)), month_start(timestamp_col)
    ).otherwise(lit(FALLBACK_PARTITION_MONTH))


def build_period_filter(period_sql: str, dates: Iterable[date] | None) -> str:
    """Build a SQL IN predicate for `dates`; None matches all rows. Distinct dates are few enough to inline."""
    if dates is None:
        return "true"
    literals = ", ".join(f"DATE '{day}'" for day in sorted(set(dates)))
    return f"{period_sql} IN ({literals})" if literals else "false"


def collect_distinct_periods(df: DataFrame, period: Column) -> list[date]:
    """Collect the distinct days or months in `df` to the driver. This is safe because dates have low cardinality."""
    return [
        date.fromisoformat(day)
        for day in compute_aggregate(df, collect_set(period.cast("string")))
    ]


def build_order_month_filter(df: DataFrame) -> str:
    """Build a SQL predicate matching the `order_month` values in `df`."""
    return build_period_filter(
        "order_month", collect_distinct_periods(df, col("order_month"))
    )


def build_calendar_month_filter(df: DataFrame, timestamp_col: str) -> str:
    """Build a SQL predicate that limits the time dimension to the months of `timestamp_col` in `df`."""
    return build_period_filter(
        "make_date(year, month, 1)",
        collect_distinct_periods(df, get_partition_month(timestamp_col)),
    )


def build_parent_partition_filter(child_df: DataFrame, foreign_key: ForeignKey) -> str:
    """Build a SQL predicate for the partitions expected to contain the parent rows of `child_df`."""
    if foreign_key.parent is DM_TIMESTAMPS:
        return build_calendar_month_filter(child_df, *foreign_key.columns)
    if (
        "order_month" in foreign_key.parent.partition_by
        and "order_month" in child_df.columns
    ):
        return build_order_month_filter(child_df)
    return "true"


def materialize_with_month_filter(df: DataFrame) -> tuple[DataFrame, str]:
    """Materialize `df` and return it with a SQL predicate matching its `order_month` values."""
    df, months = materialize_compact_with_metric(
        df, collect_set(col("order_month").cast("string"))
    )
    return df, build_period_filter("order_month", months)
