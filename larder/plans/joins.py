"""Join patterns used by the loads, each as a standalone query."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from larder.functions.times import timestamp_literal, timestamp_literal_sql
from larder.operators.temporal import NO_TIME, join_version_at, pad_history
from larder.plans.next_batch import CUTOFF
from larder.sources.records import (
    parse_bonus_transactions,
    get_latest_orders,
    explode_payment_lines,
)
from larder.sources.tables import Sources, read_source
from larder.storage.scratch import materialize, stash
from larder.warehouse import dimensions, facts, tables
from larder.warehouse.star import DerivedStar


def join_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that have a matching user, replacing the source user id with the surrogate key."""
    orders, users = DerivedStar.from_folder(spark, source_dir).read_all(
        tables.ORDER_RECORDS, tables.DM_USERS
    )
    return orders.join(tables.DM_USERS.conform(users), "user_id").select(
        "order_key", "user_sk", "user_login"
    )


def join_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich delivery facts with the courier, restaurant, user and date, joining on surrogate keys only."""
    input_tables = (
        tables.FCT_DELIVERIES,
        tables.DM_DELIVERIES,
        tables.DM_COURIERS,
        tables.DM_TIMESTAMPS,
        tables.DM_ORDERS,
        tables.DM_RESTAURANTS,
        tables.DM_USERS,
    )
    input_dfs = DerivedStar.from_folder(spark, source_dir).read_all(*input_tables)
    delivery_facts, deliveries, couriers, timestamps, orders, restaurants, users = (
        table.conform(df) for table, df in zip(input_tables, input_dfs)
    )
    return (
        delivery_facts.select("delivery_sk", "order_sk", "rate", "tip_sum")
        .join(
            deliveries.select(
                "delivery_sk", "delivery_key", "courier_sk", "timestamp_sk"
            ),
            "delivery_sk",
        )
        .join(couriers.select("courier_sk", "courier_name"), "courier_sk")
        .join(
            timestamps.selectExpr("timestamp_sk", "date AS delivered_on"),
            "timestamp_sk",
        )
        .join(
            orders.select("order_sk", "order_key", "restaurant_sk", "user_sk"),
            "order_sk",
        )
        .join(restaurants.select("restaurant_sk", "restaurant_name"), "restaurant_sk")
        .join(users.select("user_sk", "user_name"), "user_sk")
        .drop(
            "delivery_sk",
            "courier_sk",
            "timestamp_sk",
            "order_sk",
            "restaurant_sk",
            "user_sk",
        )
    )


def join_left_existing(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return users updated at or after `cutoff`, with their previous name and login, if any."""
    sources = Sources.from_folder(spark, source_dir)
    existing = dimensions.get_current_users(sources.before(cutoff)["user_docs"])
    batch = dimensions.get_current_users(sources.since(cutoff)["user_docs"])
    return batch.join(
        existing.toDF("user_id", "stored_name", "stored_login"), "user_id", "left"
    )


def join_anti_new(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the latest version of each order that first appeared at or after `cutoff`."""
    sources = Sources.from_folder(spark, source_dir)
    existing_keys = (
        sources.before(cutoff)["order_docs"].selectExpr("_id AS order_key").distinct()
    )
    return get_latest_orders(sources.since(cutoff)["order_docs"], "order_status").join(
        existing_keys, "order_key", "left_anti"
    )


def join_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each staged delivery record to the courier name in effect at delivery time."""
    records, couriers = DerivedStar.from_folder(spark, source_dir).read_all(
        tables.DELIVERY_RECORDS, tables.DM_COURIERS
    )
    joined = join_version_at(
        records.select("delivery_id", "order_ts", "delivery_ts", "courier_id"),
        couriers,
        ["courier_id"],
        "delivery_ts",
        courier_version="version_no",
        courier_name="courier_name",
    )
    return joined.filter("courier_version IS NOT NULL")


def join_version_as_of(
    spark: SparkSession, source_dir: str, as_of: datetime = CUTOFF
) -> DataFrame:
    """Return every order with its restaurant's name at order time and at the reporting time `as_of`."""
    star = DerivedStar.from_folder(spark, source_dir)
    orders, restaurants = star.read_all(tables.ORDER_RECORDS, tables.DM_RESTAURANTS)
    as_of_sql = timestamp_literal_sql(as_of)
    as_of_versions = restaurants.filter(
        f"active_from <= {as_of_sql} AND {as_of_sql} < active_to"
    ).selectExpr(
        "restaurant_id", "version_no AS version_as_of", "restaurant_name AS name_as_of"
    )
    versions = restaurants.selectExpr(
        "*", "version_no AS version_at_order", "restaurant_name AS name_at_order"
    )
    # Join orders only once: a second join on restaurant_id would prevent Spark from splitting skewed partitions.
    lookup = materialize(
        pad_history(versions, ["restaurant_id"]).join(
            as_of_versions, "restaurant_id", "left"
        )
    )
    order_times = orders.select("order_key", "restaurant_id", "order_ts")
    order_times = order_times.withColumn(
        "ts", coalesce("order_ts", timestamp_literal(NO_TIME))
    )
    lookup_columns = {
        name: name
        for name in ("version_at_order", "name_at_order", "version_as_of", "name_as_of")
    }
    return join_version_at(
        order_times, lookup, ["restaurant_id"], "ts", **lookup_columns
    ).drop("ts")


def join_lateral_unnest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the outbox's bonus transactions into one typed row per payment line."""
    return explode_payment_lines(
        parse_bonus_transactions(read_source(spark, source_dir, "bonus_outbox"))
    )


def join_nested_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match order items to their bonus payments, without any dimension lookups."""
    sources = Sources.from_folder(spark, source_dir)
    orders = get_latest_orders(
        sources["order_docs"], "order_date", "order_ts", "restaurant_id", "order_items"
    )
    matched_lines = facts.match_lines(
        orders, stash(parse_bonus_transactions(sources["bonus_outbox"]))
    )
    return matched_lines.select(
        "order_key",
        "product_id",
        "item_no",
        "event_id",
        "payment_no",
        *tables.SALE_MEASURES,
    )


def join_correlated_min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each restaurant's earliest update timestamp and its first order timestamp, if any."""
    sources = Sources.from_folder(spark, source_dir)
    versions = sources["restaurant_docs"].withColumnRenamed("_id", "restaurant_id")
    restaurants = versions.groupBy("restaurant_id").agg(
        expr("min(update_ts) AS first_written")
    )
    first_orders = dimensions.get_first_order_times(
        get_latest_orders(sources["order_docs"], "restaurant_id", "order_ts")
    )
    return restaurants.join(
        first_orders.withColumnRenamed("first_used_at", "first_order_ts"),
        "restaurant_id",
        "left",
    )
