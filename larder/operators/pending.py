"""Helpers for separating fully resolved rows from rows waiting on late-arriving dimensions."""

from pyspark.sql import DataFrame


def with_missing_lookups(df: DataFrame, **lookups: str) -> DataFrame:
    """Add a `missing` array naming the lookups whose column is null after a left join."""
    missing_arrays = ", ".join(
        f"if({column} IS NULL, array('{name}'), array())"
        for name, column in lookups.items()
    )
    return df.selectExpr("*", f"concat({missing_arrays}) AS missing")


def filter_ready_rows(df: DataFrame) -> DataFrame:
    """Return rows whose lookups all resolved, without the `missing` column."""
    return df.filter("size(missing) = 0").drop("missing")


def filter_pending_rows(df: DataFrame) -> DataFrame:
    """Return rows with at least one unresolved lookup."""
    return df.filter("size(missing) > 0")
