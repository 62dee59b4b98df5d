"""Helpers for DataFrame joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

# Maximum number of rows to broadcast: a few tens of megabytes of IDs and numbers.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is within the limit; larger ones use a shuffle join."""
    return broadcast(rows) if row_count <= BROADCAST_ROWS else rows


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Count stored rows and apply `broadcast_if_small`, as file sizes overestimate a lookup of a few columns."""
    return broadcast_if_small(rows, rows.count())


def prepare_lookup(aggregated_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Prepare an aggregate for a join with possibly skewed rows. `row_count` is an upper bound on its size, if known.

    Spark splits skewed partitions only if it shuffles both sides for that join. An aggregate not known
    to be small is therefore rebalanced so that its existing partitioning is not reused.
    """
    if row_count is not None and row_count <= BROADCAST_ROWS:
        return broadcast(aggregated_df)
    return aggregated_df.hint("rebalance")


def join_condition_sql(left_alias: str, right_alias: str, key: Sequence[str]) -> str:
    """Build the SQL equi-join condition on `key` for two aliased DataFrames."""
    return " AND ".join(
        f"{left_alias}.{column} = {right_alias}.{column}" for column in key
    )


def find_missing_keys(rows: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the distinct keys in `rows` that are missing from `known_keys`.

    The key consists of all columns of `known_keys`. Keys containing a null are excluded.
    """
    key = known_keys.columns
    # Spark would push an anti join below `distinct` and shuffle each key once per row, so use a left join.
    joined = (
        rows.select(*key)
        .dropna()
        .distinct()
        .join(known_keys.withColumn("is_known", lit(True)), key, "left")
    )
    return joined.filter("is_known IS NULL").select(*key)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
