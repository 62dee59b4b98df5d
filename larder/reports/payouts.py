"""Payout reports: courier pay per order, monthly restaurant statements and platform margin."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from larder.functions.numbers import TOTAL_TYPE
from larder.functions.times import month_start
from larder.operators.constraints import filter_valid_rows
from larder.operators.joins import broadcast_if_small
from larder.storage.scratch import stash, materialize_compact_with_metric
from larder.warehouse import marts, tables
from larder.warehouse.settings import Tariff
from larder.warehouse.star import StarSchema

UNROUNDED_MONEY_TYPE = "decimal(28,4)"


def with_order_pay(orders: DataFrame, tariff: Tariff) -> DataFrame:
    """Add `tier`, `order_pay` and `minimum_applied` to rated orders, using each courier's monthly pay tier.

    Tiers are aggregated and joined back to avoid skew: a window would put a busy courier's whole month in one task.
    """
    group_keys = ["courier_id", "order_month"]
    orders = stash(orders)
    tiers, row_count = materialize_compact_with_metric(
        orders.groupBy(*group_keys).agg(marts.compute_pay_tier(tariff).alias("tier")),
        count("*"),
    )
    tier_pay_sql = ", ".join(
        f"CAST({marts.order_pay(tier)} AS {UNROUNDED_MONEY_TYPE})"
        for tier in tariff.tiers
    )
    below_minimum_sql = ", ".join(
        f"order_total * {tier.share:f} < {tier.minimum:f}" for tier in tariff.tiers
    )
    return orders.join(broadcast_if_small(tiers, row_count), group_keys).selectExpr(
        "*",
        f"element_at(array({tier_pay_sql}), tier) AS order_pay",
        f"element_at(array({below_minimum_sql}), tier) AS minimum_applied",
    )


def compute_courier_order_pay(star: StarSchema, tariff: Tariff = Tariff()) -> DataFrame:
    """Break down the courier ledger by delivered order, with the pay, tier and courier's share of the tip."""
    return with_order_pay(star.delivered_orders(), tariff).selectExpr(
        "delivery_key",
        "order_key",
        "courier_id",
        "order_month",
        f"CAST(order_total AS {TOTAL_TYPE}) AS order_total",
        "tier",
        "order_pay",
        "minimum_applied",
        f"CAST(tip_sum * {tariff.tip_share:f} AS {UNROUNDED_MONEY_TYPE}) AS tip_share",
    )


def compute_courier_double_pay(
    star: StarSchema, tariff: Tariff = Tariff()
) -> DataFrame:
    """Compute monthly courier pay for orders with multiple deliveries, and the extra pay beyond each first delivery."""
    delivery_times = star.read(tables.DM_DELIVERIES).select(
        "delivery_key", "delivery_ts"
    )
    delivery_pay = with_order_pay(star.delivered_orders(), tariff).join(
        delivery_times, "delivery_key"
    )
    pay_per_order = delivery_pay.groupBy("order_month", "order_key").agg(
        expr("count(*) AS deliveries"),
        expr(f"CAST(sum(order_pay) AS {UNROUNDED_MONEY_TYPE}) AS pay"),
        expr("min_by(order_pay, struct(delivery_ts, delivery_key)) AS first_pay"),
    )
    multi_delivery_filter = "FILTER (WHERE deliveries > 1)"
    monthly_totals = pay_per_order.groupBy("order_month").agg(
        expr(f"count(*) {multi_delivery_filter} AS order_count"),
        expr(f"sum(deliveries) {multi_delivery_filter} AS delivery_count"),
        expr(f"CAST(sum(pay) {multi_delivery_filter} AS {TOTAL_TYPE}) AS pay_sum"),
        expr(
            f"CAST(sum(pay - first_pay) {multi_delivery_filter} AS {TOTAL_TYPE}) AS extra_pay"
        ),
        expr(f"CAST(sum(pay) AS {TOTAL_TYPE}) AS month_pay"),
    )
    return monthly_totals.filter("order_count > 0")


def build_restaurant_monthly_statement(
    star: StarSchema, tariff: Tariff = Tariff()
) -> DataFrame:
    """Aggregate valid daily settlements by restaurant and month, with year-to-date and previous-month rewards."""
    valid_settlements = filter_valid_rows(
        star.settlement(tariff), marts.build_mart_rules(tables.SETTLEMENT)
    )
    monthly_totals = valid_settlements.groupBy(
        "restaurant_id", month_start("settlement_date").alias("period")
    ).agg(
        expr("max_by(restaurant_name, settlement_date) AS restaurant_name"),
        expr("CAST(count(*) AS int) AS day_count"),
        expr("sum(orders_count) AS orders_count"),
        expr(f"CAST(sum(orders_total_sum) AS {TOTAL_TYPE}) AS total_sum"),
        expr(f"CAST(sum(order_processing_fee) AS {TOTAL_TYPE}) AS fee_sum"),
        expr(f"CAST(sum(restaurant_reward_sum) AS {TOTAL_TYPE}) AS reward_sum"),
    )
    # In both windows, each partition has one row per month.
    ytd_window = "(PARTITION BY restaurant_id, year(period) ORDER BY period)"
    restaurant_window = "(PARTITION BY restaurant_id ORDER BY period)"
    is_consecutive_month_sql = (
        f"lag(period) OVER {restaurant_window} = add_months(period, -1)"
    )
    with_previous_reward = monthly_totals.selectExpr(
        "*",
        f"CASE WHEN {is_consecutive_month_sql} THEN lag(reward_sum) OVER {restaurant_window} END AS previous_reward",
    )
    return with_previous_reward.selectExpr(
        "* EXCEPT (previous_reward)",
        f"CAST(sum(reward_sum) OVER {ytd_window} AS {TOTAL_TYPE}) AS reward_year_to_date",
        "previous_reward",
    )


def compute_monthly_platform_margin(
    star: StarSchema, tariff: Tariff = Tariff()
) -> DataFrame:
    """Compute the margin per restaurant and month: fees on closed orders minus courier pay for orders of any status."""
    rated_orders = star.delivered_orders().select(
        "order_key", "courier_id", "order_month", "rate", "order_total"
    )
    courier_pay = with_order_pay(rated_orders, tariff).select("order_key", "order_pay")
    amounts = star.order_totals.select("order_key", "total").unionByName(
        courier_pay, allowMissingColumns=True
    )
    amounts_per_order = amounts.groupBy("order_key").agg(
        expr("sum(total) AS total"), expr("sum(order_pay) AS pay")
    )
    orders = star.read(tables.DM_ORDERS)

    def sum_if_sql(column: str, condition: str) -> str:
        return f"CAST(coalesce(sum({column}) FILTER (WHERE {condition}), 0) AS {UNROUNDED_MONEY_TYPE})"

    is_closed_sql = "order_status = 'CLOSED'"
    monthly_totals = (
        amounts_per_order.join(orders, "order_key")
        .groupBy("restaurant_id", "order_month")
        .agg(
            expr(f"count_if({is_closed_sql}) AS closed_orders"),
            expr(f"{sum_if_sql('total', is_closed_sql)} * {tariff.fee_share:f} AS fee"),
            expr(f"{sum_if_sql('pay', 'true')} AS pay"),
            expr(f"{sum_if_sql('pay', f'NOT {is_closed_sql}')} AS unearned"),
        )
    )
    return monthly_totals.selectExpr(
        "restaurant_id",
        "order_month",
        "closed_orders",
        f"CAST(fee AS {TOTAL_TYPE}) AS fee_sum",
        f"CAST(pay AS {TOTAL_TYPE}) AS courier_pay",
        f"CAST(unearned AS {TOTAL_TYPE}) AS unearned_pay",
        f"CAST(fee - pay AS {TOTAL_TYPE}) AS margin",
    )
