"""Reconcile the source systems with each other and with the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from larder.functions.numbers import TOTAL_TYPE, items_total
from larder.operators.components import connected_components
from larder.operators.constraints import filter_valid_rows
from larder.sources.records import (
    parse_bonus_transactions,
    parse_delivery_records,
    get_latest_orders,
)
from larder.storage.scratch import materialize
from larder.warehouse import marts, tables
from larder.warehouse.settings import Tariff
from larder.warehouse.star import StarSchema

SETTLEMENT_DIFF_COLUMNS = {
    "orders_diff": "orders_count",
    "total_diff": "orders_total_sum",
    "bonus_payment_diff": "orders_bonus_payment_sum",
    "bonus_granted_diff": "orders_bonus_granted_sum",
    "fee_diff": "order_processing_fee",
    "reward_diff": "restaurant_reward_sum",
}


def trace_orders_to_settlement(
    star: StarSchema, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return each staged order's outcome: settled, or the first pipeline step that excluded it."""
    valid_settlements = filter_valid_rows(
        star.settlement(tariff), marts.build_mart_rules(tables.SETTLEMENT)
    )
    staged_orders, transactions, headers = star.read_all(
        tables.ORDER_RECORDS, tables.BONUS_TRANSACTIONS, tables.DM_ORDERS
    )
    join_keys = ["restaurant_id", "settlement_date"]
    order_dates = headers.selectExpr(
        "order_key", "restaurant_id", "CAST(order_ts AS date) AS settlement_date"
    )
    settlement_status = order_dates.join(
        materialize(valid_settlements.selectExpr(*join_keys, "true AS day_settled")),
        join_keys,
        "left",
    )
    joined = (
        staged_orders.select(
            "order_key", "order_status", items_total("order_items").alias("ordered_sum")
        )
        .join(settlement_status, "order_key", "left")
        .join(
            transactions.groupBy("order_key").agg(expr("count(*) AS events")),
            "order_key",
            "left",
        )
        .join(star.order_totals, "order_key", "left")
    )
    outcome_sql = """CASE
        WHEN NOT order_status <=> 'CLOSED' THEN 'not_closed'
        WHEN settlement_date IS NULL THEN 'no_header'
        WHEN events IS NULL THEN 'no_event'
        WHEN total IS NULL THEN 'no_lines'
        WHEN day_settled IS NULL THEN 'day_rejected'
        ELSE 'settled' END AS outcome"""
    return joined.selectExpr(
        "order_key",
        outcome_sql,
        "ordered_sum",
        f"CAST(coalesce(total, 0) AS {TOTAL_TYPE}) AS fact_sum",
    )


def find_settlement_differences(
    stored: DataFrame, star: StarSchema, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return restaurant-days where the `stored` settlement and one rebuilt from `star` differ, as rebuilt minus stored."""
    mart = tables.SETTLEMENT
    rebuilt = filter_valid_rows(
        star.settlement(tariff), marts.build_mart_rules(mart)
    ).withColumn("is_stale", lit(False))
    joined = stored.alias("kept").join(
        mart.conform(rebuilt).alias("rebuilt"), list(mart.key), "full"
    )
    differences = joined.selectExpr(
        *mart.key,
        """CASE WHEN rebuilt.orders_count IS NULL THEN 'only_kept'
                WHEN kept.orders_count IS NULL THEN 'only_rebuilt'
                ELSE 'changed' END AS drift""",
        "kept.restaurant_reward_sum AS kept_reward",
        "rebuilt.restaurant_reward_sum AS rebuilt_reward",
        *(
            f"CAST(coalesce(rebuilt.{column}, 0) - coalesce(kept.{column}, 0) AS {mart.columns[column]}) AS {name}"
            for name, column in SETTLEMENT_DIFF_COLUMNS.items()
        ),
    )
    return differences.filter(
        " OR ".join(f"{name} <> 0" for name in SETTLEMENT_DIFF_COLUMNS)
    )


def find_bonus_line_mismatches(
    order_docs: DataFrame, bonus_outbox: DataFrame
) -> DataFrame:
    """Return products in closed orders whose order items and bonus payment lines do not match one-to-one."""
    latest_orders = get_latest_orders(
        order_docs, "order_status", "order_date", "order_items.id AS product_ids"
    )
    closed_orders = materialize(
        latest_orders.filter("order_status = 'CLOSED'").select(
            "order_key", "order_date", "product_ids"
        )
    )
    items = closed_orders.selectExpr(
        "order_key",
        "explode(product_ids) AS product_id",
        "true AS is_item",
        "false AS is_dated",
    )
    transactions = parse_bonus_transactions(bonus_outbox, with_amounts=False)
    matched_transactions = transactions.join(
        closed_orders.selectExpr("order_key", "order_date AS placed"), "order_key"
    )
    payments = matched_transactions.selectExpr(
        "order_key", "explode(payments.product_id)", "false", "order_date = placed"
    )
    line_counts = (
        items.union(payments)
        .filter("product_id IS NOT NULL")
        .groupBy("order_key", "product_id")
        .agg(
            expr("count_if(is_item) AS item_lines"),
            expr("count_if(NOT is_item) AS payment_lines"),
            expr("count_if(is_dated) AS dated_lines"),
        )
    )
    problem_sql = """CASE
        WHEN payment_lines = 0 THEN 'no_payment'
        WHEN item_lines = 0 THEN 'no_item'
        WHEN dated_lines = 0 THEN 'date_mismatch'
        WHEN item_lines > 1 OR payment_lines > 1 THEN 'repeated' END AS problem"""
    return line_counts.selectExpr("*", problem_sql).filter("problem IS NOT NULL")


def _get_delivery_order_links(delivery_feed: DataFrame, *columns: str) -> DataFrame:
    records = parse_delivery_records(
        delivery_feed, "order_id", *columns
    ).withColumnRenamed("order_id", "order_key")
    return records.filter("delivery_id IS NOT NULL AND order_key IS NOT NULL")


def find_order_delivery_mismatches(
    order_docs: DataFrame, delivery_feed: DataFrame
) -> DataFrame:
    """Return closed orders with zero or multiple deliveries, and delivered orders that are unknown or not closed."""
    delivery_counts = (
        _get_delivery_order_links(delivery_feed, "courier_id")
        .groupBy("order_key")
        .agg(
            expr("count(DISTINCT delivery_id) AS deliveries"),
            expr("count(DISTINCT courier_id) AS couriers"),
        )
    )
    problem_sql = """CASE
        WHEN update_ts IS NULL THEN 'unknown_order'
        WHEN deliveries IS NULL THEN if(order_status = 'CLOSED', 'not_delivered', NULL)
        WHEN NOT order_status <=> 'CLOSED' THEN 'not_closed'
        WHEN deliveries > 1 THEN 'several_deliveries' END AS problem"""
    joined = get_latest_orders(order_docs, "order_status").join(
        delivery_counts, "order_key", "full"
    )
    return joined.selectExpr(
        "order_key",
        "order_status",
        "coalesce(deliveries, 0) AS delivery_count",
        "coalesce(couriers, 0) AS courier_count",
        problem_sql,
    ).filter("problem IS NOT NULL")


def find_connected_order_groups(delivery_feed: DataFrame) -> DataFrame:
    """Group orders into connected components, where two orders are connected if they share a delivery.

    A group with more links than orders contains an order that was delivered, and paid for, more than once.
    """
    links = materialize(
        _get_delivery_order_links(delivery_feed)
        .select("delivery_id", "order_key")
        .distinct()
    )
    # Connect each order to the minimum order key in its delivery to avoid generating all pairs.
    delivery_stats = links.groupBy("delivery_id").agg(
        expr("min(order_key) AS least_order"), expr("count(*) AS orders")
    )
    edges = links.join(
        materialize(delivery_stats.filter("orders > 1")), "delivery_id", "left"
    )
    components = connected_components(edges, "order_key", "least_order").selectExpr(
        "node AS order_key", "component"
    )

    order_stats = edges.groupBy("order_key").agg(
        expr("count(*) AS links"),
        expr("count_if(coalesce(least_order = order_key, true)) AS deliveries"),
    )
    group_members = materialize(
        order_stats.join(components, "order_key", "left").selectExpr(
            "*", "coalesce(component, order_key) AS group_key"
        )
    )
    group_sizes = group_members.groupBy("group_key").agg(
        expr("count(*) AS order_count"),
        expr("sum(deliveries) AS delivery_count"),
        expr("sum(links) AS link_count"),
    )
    return group_members.join(materialize(group_sizes), "group_key").select(
        "order_key", "group_key", "order_count", "delivery_count", "link_count"
    )
