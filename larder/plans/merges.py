"""Four merge strategies (upsert, insert-only, SCD Type 1 and SCD Type 2), applied without writing to a table.

Each splits a source at a cutoff: earlier rows form the target table and the rest form the incoming batch.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.operators import merge
from larder.operators.constraints import filter_valid_rows
from larder.operators.dedupe import first_per_key, last_per_key
from larder.operators.history import HISTORY_COLUMNS, extend_history
from larder.plans.next_batch import CUTOFF
from larder.sources.records import parse_delivery_records, get_latest_orders
from larder.sources.tables import Sources
from larder.storage.schema import create_empty_df
from larder.storage.scratch import materialize
from larder.threads import run_in_parallel
from larder.warehouse.dimensions import USER_RULES


def split_source_at_cutoff(
    spark: SparkSession,
    source_dir: str,
    source: str,
    cutoff: datetime,
    transform: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Split a source into rows before `cutoff` and the rest, then transform and materialize each part."""
    sources = Sources.from_folder(spark, source_dir)
    return run_in_parallel(
        spark,
        lambda: materialize(transform(sources.before(cutoff)[source])),
        lambda: materialize(transform(sources.since(cutoff)[source])),
    )


def upsert(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert orders, updating only the status. Existing orders keep their original restaurant."""

    def get_order_headers(documents: DataFrame) -> DataFrame:
        return get_latest_orders(documents, "restaurant_id", "order_status").drop(
            "update_ts"
        )

    existing, batch = split_source_at_cutoff(
        spark, source_dir, "order_docs", cutoff, get_order_headers
    )
    changes = merge.upsert(existing, batch, ["order_key"], update=["order_status"])
    return merge.apply_changes(existing, changes, ["order_key"])


def insert_if_absent(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Insert the order and courier from each delivery's first record, ignoring later records."""

    def get_first_records(feed: DataFrame) -> DataFrame:
        parsed = parse_delivery_records(feed, "order_id", "courier_id").filter(
            "delivery_id IS NOT NULL"
        )
        records = parsed.select("delivery_id", "feed_seq", "order_id", "courier_id")
        return first_per_key(records, ["delivery_id"], "feed_seq")

    existing, batch = split_source_at_cutoff(
        spark, source_dir, "delivery_feed", cutoff, get_first_records
    )
    return merge.apply_changes(
        existing, merge.insert_absent(existing, batch, ["delivery_id"]), ["delivery_id"]
    )


def scd1_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge restaurants as an SCD Type 1 dimension, overwriting the name and menu size on change."""

    def get_latest_restaurants(documents: DataFrame) -> DataFrame:
        versions = documents.selectExpr(
            "_id AS restaurant_id",
            "name AS restaurant_name",
            "array_size(menu) AS menu_count",
            "update_ts",
        )
        return last_per_key(versions, ["restaurant_id"], "update_ts").drop("update_ts")

    existing, batch = split_source_at_cutoff(
        spark, source_dir, "restaurant_docs", cutoff, get_latest_restaurants
    )
    return merge.apply_changes(
        existing, merge.upsert(existing, batch, ["restaurant_id"]), ["restaurant_id"]
    )


def scd2_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge users as an SCD Type 2 dimension, tracking each name and login with its validity period."""
    key_columns = ["user_id"]
    tracked_columns = ["user_name", "user_login"]

    def get_user_observations(documents: DataFrame) -> DataFrame:
        return filter_valid_rows(documents, USER_RULES).selectExpr(
            "_id AS user_id",
            "name AS user_name",
            "login AS user_login",
            "update_ts AS observed_at",
        )

    initial_batch, incremental_batch = split_source_at_cutoff(
        spark, source_dir, "user_docs", cutoff, get_user_observations
    )
    empty_history = create_empty_df(
        spark, dict.fromkeys(key_columns + tracked_columns, "string") | HISTORY_COLUMNS
    )
    existing = materialize(
        extend_history(empty_history, initial_batch, key_columns, tracked_columns)
    )
    return extend_history(existing, incremental_batch, key_columns, tracked_columns)
