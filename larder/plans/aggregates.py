"""Aggregates computed directly from the sources for reconciliation with the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder.functions.numbers import TOTAL_TYPE
from larder.functions.times import month_start
from larder.operators.constraints import filter_valid_rows
from larder.sources.records import (
    parse_bonus_transactions,
    parse_delivery_records,
    get_latest_deliveries,
    get_latest_orders,
    explode_order_lines,
    explode_payment_lines,
)
from larder.sources.tables import Sources, read_source
from larder.storage.scratch import materialize
from larder.warehouse import dimensions, marts


def read_rated_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the latest record of each delivery, keeping those with a courier, an order time and a rating."""
    delivery_feed = read_source(spark, source_dir, "delivery_feed")
    deliveries = get_latest_deliveries(
        delivery_feed, "order_id", "courier_id", "order_ts", "rate", "tip_sum"
    )
    rated_deliveries = deliveries.filter(
        "courier_id IS NOT NULL AND order_ts IS NOT NULL AND rate IS NOT NULL"
    )
    return rated_deliveries.withColumn("order_month", month_start("order_ts"))


def agg_grouped_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the outbox's bonus payments and grants per order, including redelivered events."""
    payment_lines = explode_payment_lines(
        parse_bonus_transactions(read_source(spark, source_dir, "bonus_outbox"))
    )
    return payment_lines.groupBy("order_key").agg(
        expr("count(*) AS line_count"),
        expr("sum(bonus_payment) AS bonus_payment"),
        expr("sum(bonus_grant) AS bonus_grant"),
        expr("sum(bonus_grant - bonus_payment) AS balance_change"),
    )


def agg_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distinct order count, line count and total quantity per restaurant and product."""
    order_lines = explode_order_lines(
        get_latest_orders(
            read_source(spark, source_dir, "order_docs"), "restaurant_id", "order_items"
        )
    )
    return (
        order_lines.filter("restaurant_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy(*dimensions.PRODUCT_KEY)
        .agg(
            expr("count(DISTINCT order_key) AS order_count"),
            expr("count(*) AS line_count"),
            expr("sum(quantity) AS quantity"),
        )
    )


def agg_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find when each product's name and price combinations were first seen, across all order versions."""
    order_versions = read_source(spark, source_dir, "order_docs").selectExpr(
        "restaurant.id AS restaurant_id", "update_ts", "order_items"
    )
    order_lines = filter_valid_rows(
        explode_order_lines(order_versions), dimensions.PRODUCT_RULES
    ).filter("restaurant_id IS NOT NULL")
    return order_lines.groupBy(*dimensions.PRODUCT_KEY, "product_name", "price").agg(
        expr("min(update_ts) AS first_seen")
    )


def agg_conditional_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate deliveries and tips per courier and month, split by whether the rating is below 4."""
    return (
        read_rated_deliveries(spark, source_dir)
        .groupBy("courier_id", "order_month")
        .agg(
            expr("count(*) AS delivery_count"),
            expr("count_if(rate < 4) AS low_count"),
            expr(
                f"CAST(sum(if(rate < 4, greatest(tip_sum, 0), 0)) AS {TOTAL_TYPE}) AS low_tips"
            ),
            expr(
                f"CAST(sum(if(rate < 4, 0, greatest(tip_sum, 0))) AS {TOTAL_TYPE}) AS other_tips"
            ),
        )
    )


def agg_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the outbox's row count and high-water marks as a single row, even if the outbox is empty."""
    return read_source(spark, source_dir, "bonus_outbox").selectExpr(
        "count(*) AS row_count", "max(id) AS last_id", "max(event_ts) AS last_event_ts"
    )


def window_partition_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the courier's monthly average to each rating, using a join so that no task must hold a whole group."""
    group_key = ["courier_id", "order_month"]
    ratings = materialize(
        read_rated_deliveries(spark, source_dir).select(
            "delivery_id", *group_key, "rate"
        )
    )
    monthly_averages = materialize(
        ratings.groupBy(*group_key).agg(marts.compute_mean_rating().alias("rate_avg"))
    )
    return ratings.join(monthly_averages, group_key).select(
        "delivery_id", *group_key, "rate", "rate_avg"
    )


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct union of finished orders' placement timestamps and reported delivery timestamps."""
    sources = Sources.from_folder(spark, source_dir)
    orders = get_latest_orders(sources["order_docs"], "order_status", "order_ts")
    event_times = dimensions.extract_event_times(
        orders, parse_delivery_records(sources["delivery_feed"], "delivery_ts")
    )
    return event_times.filter("ts IS NOT NULL").select("ts").distinct()
