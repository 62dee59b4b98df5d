"""Entry points for running the reports on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from larder.reports import customers, estimates, payouts, sales
from larder.sources.tables import read_source
from larder.storage.scratch import create_scratch_folder
from larder.warehouse.settings import Tariff
from larder.warehouse.star import DerivedStar


def courier_order_pay(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return each courier's pay per order."""
    return payouts.compute_courier_order_pay(
        DerivedStar.from_folder(spark, source_dir), tariff
    )


def courier_double_pay(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return monthly courier pay for orders delivered more than once."""
    return payouts.compute_courier_double_pay(
        DerivedStar.from_folder(spark, source_dir), tariff
    )


def restaurant_monthly_statement(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Roll up daily settlements into monthly statements."""
    return payouts.build_restaurant_monthly_statement(
        DerivedStar.from_folder(spark, source_dir), tariff
    )


def platform_margin_monthly(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return fees earned minus courier pay, per restaurant and month."""
    return payouts.compute_monthly_platform_margin(
        DerivedStar.from_folder(spark, source_dir), tariff
    )


def sales_wide_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the denormalized sales fact table, partitioned by month, and read it back."""
    return sales.export_wide_sales(
        DerivedStar.from_folder(spark, source_dir),
        create_scratch_folder(spark, "export"),
    )


def top_products_monthly(
    spark: SparkSession, source_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` products by revenue per restaurant and month."""
    return sales.get_monthly_top_products(
        DerivedStar.from_folder(spark, source_dir), top_n
    )


def price_version_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product versions with sales whose price differs from the version's price."""
    return sales.find_price_version_mismatches(
        DerivedStar.from_folder(spark, source_dir)
    )


def bonus_rank_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rank that each bonus account has earned."""
    return customers.assign_bonus_ranks(DerivedStar.from_folder(spark, source_dir))


def bonus_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's daily bonus balance."""
    return customers.compute_bonus_balance_history(
        DerivedStar.from_folder(spark, source_dir)
    )


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return user retention by monthly cohort."""
    return customers.compute_user_cohort_retention(
        DerivedStar.from_folder(spark, source_dir)
    )


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers per restaurant and month, with totals."""
    return estimates.estimate_monthly_buyers(
        read_source(spark, source_dir, "order_docs")
    )


def approx_delivery_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per courier and month."""
    return estimates.estimate_delivery_time_percentiles(
        read_source(spark, source_dir, "delivery_feed")
    )
