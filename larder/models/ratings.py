"""Courier ratings adjusted for rater bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from larder.operators.joins import prepare_lookup
from larder.sources.records import get_latest_deliveries, get_latest_orders
from larder.storage.scratch import materialize


def extract_valid_ratings(delivery_feed: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Return `courier_id`, `user_id` and `rate` for each delivery rated from 1 to 5."""
    deliveries = get_latest_deliveries(
        delivery_feed, "courier_id", "order_id", "exact_rate"
    )
    rated_deliveries = deliveries.filter(
        "courier_id IS NOT NULL AND exact_rate BETWEEN 1 AND 5"
    ).selectExpr(
        "order_id AS order_key", "courier_id", "CAST(exact_rate AS double) AS rate"
    )
    order_users = get_latest_orders(order_docs, "user_id").filter("user_id IS NOT NULL")
    return rated_deliveries.join(prepare_lookup(order_users), "order_key").select(
        "courier_id", "user_id", "rate"
    )


def compute_adjusted_ratings(
    ratings: DataFrame, num_iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return each courier's raw mean and adjusted rating under the model `rate = mean + courier + user`.

    The effects are fitted by alternating least squares. `shrinkage` adds that many pseudo-observations at the
    global mean, which regularizes the effects of couriers and users with few ratings.
    """
    pair_stats = materialize(
        ratings.groupBy("courier_id", "user_id").agg(
            expr("count(*) AS ratings"), expr("sum(rate) AS total")
        )
    )
    global_mean, courier_count = pair_stats.selectExpr(
        "coalesce(sum(total) / sum(ratings), 0)", "count(DISTINCT courier_id)"
    ).first()

    def fit_effects(key_col: str, pairs_with_other_effect: DataFrame) -> DataFrame:
        residual = f"sum(total - ratings * ({global_mean!r}D + effect))"
        effect = expr(f"{residual} / (sum(ratings) + {shrinkage}) AS effect")
        return pairs_with_other_effect.groupBy(key_col).agg(effect)

    with_user_effect = pair_stats.withColumn("effect", lit(0.0))
    for _ in range(num_iterations - 1):
        courier_effects = prepare_lookup(
            fit_effects("courier_id", with_user_effect), courier_count
        )
        user_effects = materialize(
            fit_effects("user_id", pair_stats.join(courier_effects, "courier_id"))
        )
        with_user_effect = pair_stats.join(user_effects, "user_id")

    raw_stats = pair_stats.groupBy("courier_id").agg(
        expr("sum(ratings) AS rating_count"),
        expr("sum(total) / sum(ratings) AS raw_mean"),
    )
    return raw_stats.join(
        fit_effects("courier_id", with_user_effect), "courier_id"
    ).selectExpr(
        "courier_id",
        "rating_count",
        "raw_mean",
        f"{global_mean!r}D + effect AS adjusted_rating",
    )
