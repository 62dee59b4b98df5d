"""Row-level source transformations: JSON handling, type casts, date parts and monetary calculations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from larder.functions.numbers import TOTAL_TYPE, items_total, parse_decimal
from larder.functions.times import timestamp_literal, timestamp_literal_sql
from larder.operators.dedupe import last_per_key
from larder.operators.joins import prepare_lookup
from larder.operators.payloads import with_parsed_record
from larder.plans.aggregates import read_rated_deliveries
from larder.plans.joins import join_correlated_min
from larder.reports.payouts import with_order_pay
from larder.sources.records import (
    parse_courier_records,
    get_latest_orders,
    explode_order_lines,
    flatten_orders,
)
from larder.sources.tables import read_source
from larder.warehouse import dimensions, staging
from larder.warehouse.settings import Tariff
from larder.warehouse.tables import MIN_TIMESTAMP


def project_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line items of each order's latest version, with exact line totals."""
    lines = explode_order_lines(
        get_latest_orders(read_source(spark, source_dir, "order_docs"), "order_items")
    )
    return lines.selectExpr(
        "order_key",
        "item_no",
        "product_id",
        "price",
        "quantity",
        "quantity * price AS line_total",
    )


def filter_status(
    spark: SparkSession,
    source_dir: str,
    statuses: tuple[str, ...] = ("CLOSED", "CANCELLED"),
) -> DataFrame:
    """Return the distinct order versions whose status exactly matches one of `statuses`."""
    versions = read_source(spark, source_dir, "order_docs").filter(
        col("final_status").isin(*statuses)
    )
    return versions.selectExpr(
        "_id AS order_key", "update_ts", "final_status AS order_status"
    ).distinct()


def json_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the account, order and first product ids from each outbox event. Missing ids are null."""
    schema = "struct<user_id: string, order_id: string, product_payments: array<struct<product_id: string>>>"
    id_fields = ["user_id", "order_id", "product_payments.product_id"]
    return with_parsed_record(
        read_source(spark, source_dir, "bonus_outbox"), "event_value", schema, id_fields
    ).selectExpr(
        "id",
        "record IS NULL AS is_broken",
        "record.user_id AS account_id",
        "record.order_id",
        "get(record.product_payments, 0).product_id AS first_product_id",
    )


def json_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a JSON cursor per event date that resumes a load after that day's outbox events."""
    events_by_date = read_source(spark, source_dir, "bonus_outbox").groupBy(
        expr("CAST(event_ts AS date) AS event_date")
    )
    return events_by_date.agg(
        expr("to_json(struct(max(id) AS last_loaded_id)) AS workflow_settings")
    )


def cast_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse outbox coupon events into typed columns. Non-numeric or overflowing values become null."""
    field_types = {
        "user_id": "decimal(18,0)",
        "amount": "decimal(14,2)",
        "valid_days": "decimal(4,0)",
    }
    coupons = read_source(spark, source_dir, "bonus_outbox").filter(
        "event_type = 'coupon_issued'"
    )
    records = with_parsed_record(
        coupons,
        "event_value",
        "struct<user_id: string, amount: string, valid_days: string>",
    )
    numeric_columns = (
        parse_decimal(f"record.{name}", dtype).alias(name)
        for name, dtype in field_types.items()
    )
    return records.select("id", "event_ts", *numeric_columns).selectExpr(
        "id",
        "CAST(user_id AS bigint) AS account_id",
        "amount",
        "CAST(valid_days AS int) AS valid_days",
        "CAST(event_ts AS date) AS issued_on",
    )


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every valid order timestamp into date and time parts, regardless of order status."""
    versions = flatten_orders(read_source(spark, source_dir, "order_docs"))
    return dimensions.split_date_and_time(
        dimensions.get_valid_timestamps(versions.selectExpr("order_ts AS ts"))
    )


def decimal_money(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Split each order total into the platform fee and the net amount, each rounded once from exact values."""
    orders = get_latest_orders(
        read_source(spark, source_dir, "order_docs"), "order_items"
    )
    fee_sql = f"order_total * {tariff.fee_share:f}"
    return orders.select(
        "order_key", items_total("order_items").alias("order_total")
    ).selectExpr(
        "*",
        f"CAST({fee_sql} AS {TOTAL_TYPE}) AS fee",
        f"CAST(order_total - {fee_sql} AS {TOTAL_TYPE}) AS after_fee",
    )


def tiered_payout(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Calculate the payout for each rated delivery from its order total, independently of bonus events."""
    orders = get_latest_orders(
        read_source(spark, source_dir, "order_docs"), "order_items"
    )
    totals = orders.select(
        expr("order_key AS order_id"), items_total("order_items").alias("order_total")
    )
    payouts = with_order_pay(
        read_rated_deliveries(spark, source_dir).join(
            prepare_lookup(totals), "order_id"
        ),
        tariff,
    )
    return payouts.select(
        "delivery_id",
        "courier_id",
        "order_total",
        "tier",
        "order_pay",
        "minimum_applied",
    )


def null_aware_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each restaurant's earliest document or order timestamp and its reporting and trading start times."""
    known_from_sql = "least(first_written, first_order_ts)"
    return join_correlated_min(spark, source_dir).selectExpr(
        "restaurant_id",
        f"{known_from_sql} AS known_from",
        f"greatest({known_from_sql}, {timestamp_literal_sql(MIN_TIMESTAMP)}) AS reported_from",
        "coalesce(first_order_ts, first_written) AS trading_from",
    )


def stamp_load_time(
    spark: SparkSession, source_dir: str, as_of: datetime = datetime(2024, 4, 22)
) -> DataFrame:
    """Return each courier's latest record with a load timestamp, passed in to keep reruns deterministic."""
    records = parse_courier_records(
        read_source(spark, source_dir, "courier_feed")
    ).filter(staging.COURIERS.accepts())
    latest = last_per_key(
        records.select("courier_id", "courier_name", "feed_seq"),
        ["courier_id"],
        "feed_seq",
    )
    return latest.select(
        "courier_id", "courier_name", timestamp_literal(as_of).alias("loaded_at")
    )
