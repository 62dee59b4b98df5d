"""Entry points that run the models on a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.models import deliveries, demand, ratings
from larder.sources.tables import Sources, read_source

TRAINING_CUTOFF = datetime(2024, 3, 1)


def report_adjusted_courier_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each courier's rating, adjusted for rater bias."""
    sources = Sources.from_folder(spark, source_dir)
    return ratings.compute_adjusted_ratings(
        ratings.extract_valid_ratings(sources["delivery_feed"], sources["order_docs"])
    )


def backtest_delivery_minutes(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on deliveries ordered before `cutoff` and predict durations for the rest."""
    sources = Sources.from_folder(spark, source_dir)
    return deliveries.predicted_minutes(
        sources["delivery_feed"], sources["order_docs"], cutoff
    )


def backtest_low_rating_risk(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on deliveries ordered before `cutoff` and predict the risk of a low rating for the rest."""
    return deliveries.predict_low_rating_risk(
        read_source(spark, source_dir, "delivery_feed"), cutoff
    )


def forecast_restaurant_orders(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 3, 17),
    horizon: int = 14,
) -> DataFrame:
    """Forecast each restaurant's daily orders for `horizon` days, using history from `first_day` to `last_day`."""
    return demand.forecast_orders(
        read_source(spark, source_dir, "order_docs"), first_day, last_day, horizon
    )
