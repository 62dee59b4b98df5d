"""Approximate aggregations computed directly from the sources, using bounded-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from larder.functions.times import minutes_between, month_start
from larder.sources.records import get_latest_deliveries, get_latest_orders

# 2^14 HyperLogLog registers give a standard error below 1%.
BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_monthly_buyers(order_docs: DataFrame) -> DataFrame:
    """Count closed orders and estimate distinct buyers per restaurant and month, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain, then merged for the totals.
    """
    orders = get_latest_orders(
        order_docs, "order_status", "order_ts", "restaurant_id", "user_id"
    ).filter(
        "order_status = 'CLOSED' AND order_ts IS NOT NULL AND restaurant_id IS NOT NULL AND user_id IS NOT NULL"
    )
    # Hash the user ID first because the sketch ignores empty strings.
    monthly_sketches = orders.groupBy(
        "restaurant_id", expr("left(CAST(order_ts AS string), 7) AS order_month")
    ).agg(
        expr("count(*) AS orders"),
        expr(f"hll_sketch_agg(xxhash64(user_id), {BUYER_SKETCH_BITS}) AS sketch"),
    )
    sketches_by_level = monthly_sketches.selectExpr(
        "orders",
        "sketch",
        """stack(4,
            'restaurant_month', restaurant_id, order_month,
            'restaurant', restaurant_id, '',
            'month', '', order_month,
            'all', '', '') AS (level, restaurant_id, order_month)""",
    )
    return sketches_by_level.groupBy("level", "restaurant_id", "order_month").agg(
        expr("sum(orders) AS order_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
    )


def estimate_delivery_time_percentiles(delivery_feed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order-to-delivery time in minutes, per courier and month."""
    deliveries = get_latest_deliveries(
        delivery_feed, "courier_id", "order_ts", "delivery_ts"
    )
    valid_deliveries = deliveries.filter(
        "courier_id IS NOT NULL AND delivery_ts > order_ts"
    )
    quantiles = percentile_approx(
        minutes_between("order_ts", "delivery_ts"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    monthly_stats = valid_deliveries.groupBy(
        "courier_id", month_start("order_ts").alias("order_month")
    ).agg(expr("count(*) AS delivery_count"), quantiles.alias("minutes"))
    return monthly_stats.selectExpr(
        "* EXCEPT (minutes)",
        "minutes[0] AS p50",
        "minutes[1] AS p90",
        "minutes[2] AS p99",
    )
