"""Entry points for running data quality checks, reconciliation and profiling on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.quality import checks, profile, reconcile
from larder.sources.tables import Sources, read_source
from larder.warehouse.star import DerivedStar


def check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rule violations for users, restaurants, couriers and bonus ranks."""
    return checks.find_master_data_violations(Sources.from_folder(spark, source_dir))


def check_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rule violations for the latest version of each order and its items."""
    return checks.find_order_violations(read_source(spark, source_dir, "order_docs"))


def check_delivery_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rule violations for received delivery records."""
    return checks.find_delivery_violations(
        read_source(spark, source_dir, "delivery_feed")
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate keys in the source data."""
    return checks.repeated_keys(Sources.from_folder(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return foreign key violations across the source systems."""
    return checks.find_foreign_key_violations(Sources.from_folder(spark, source_dir))


def check_mart_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payouts withheld because of mart constraint violations."""
    return checks.find_rejected_mart_rows(DerivedStar.from_folder(spark, source_dir))


def reconcile_orders_to_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's outcome: settled, or the first pipeline step that excluded it."""
    return reconcile.trace_orders_to_settlement(
        DerivedStar.from_folder(spark, source_dir)
    )


def reconcile_bonus_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mismatches between order items and bonus payment lines."""
    sources = Sources.from_folder(spark, source_dir)
    return reconcile.find_bonus_line_mismatches(
        sources["order_docs"], sources["bonus_outbox"]
    )


def reconcile_order_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mismatches between the order system and the delivery service."""
    sources = Sources.from_folder(spark, source_dir)
    return reconcile.find_order_delivery_mismatches(
        sources["order_docs"], sources["delivery_feed"]
    )


def delivery_order_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of orders connected through split and pooled deliveries."""
    return reconcile.find_connected_order_groups(
        read_source(spark, source_dir, "delivery_feed")
    )


def profile_payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fields and types observed in the JSON payloads."""
    return profile.profile_json_fields(Sources.from_folder(spark, source_dir))


def detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes between consecutive versions of each order."""
    return profile.detect_order_changes(read_source(spark, source_dir, "order_docs"))


def delivery_cursor_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily metrics on late-arriving delivery records."""
    return profile.compute_delivery_lag(read_source(spark, source_dir, "delivery_feed"))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the restaurant, user and courier keys that cause data skew."""
    sources = Sources.from_folder(spark, source_dir)
    return profile.find_hot_keys(sources["order_docs"], sources["delivery_feed"])
