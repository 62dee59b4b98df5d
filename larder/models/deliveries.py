"""Predict delivery duration and the risk of a low rating.

Both models are additive, with one target-encoded effect per feature: the difference between the training
mean for a category, such as one courier, and the global mean. Fitting the effects takes a single aggregation
regardless of the number of couriers, restaurants or addresses, and unseen categories have zero effect.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import timestamp_literal_sql, minutes_between
from larder.operators.joins import prepare_lookup
from larder.sources.records import get_latest_deliveries, get_latest_orders
from larder.storage.scratch import materialize, materialize_with_metric

EXAMPLE_COLUMNS = ("delivery_id", "order_ts", "minutes", "target")
LONGEST_MINUTES = 240
LOW_RATING = 4

# Number of pseudo-observations used to shrink each category mean towards the global mean.
SHRINKAGE = 5

# Priors, which determine the predictions when there is no training data.
PRIOR_MINUTES = 40
PRIOR_RISK = 0.5


def predict_with_additive_effects(
    examples: DataFrame,
    features: Mapping[str, str],
    cutoff: datetime,
    prior: str,
    link: str = "{0}",
) -> DataFrame:
    """Fit `target` on examples with `order_ts` before `cutoff` and return the rest with a `score`.

    Args:
        features: mapping of categorical feature names to SQL expressions.
        prior: SQL for the target of one pseudo-observation, which keeps the global mean defined.
        link: SQL template for the link function; effects and `score` are on the link scale.
    """
    is_train = f"order_ts < {timestamp_literal_sql(cutoff)}"
    feature_exprs = (
        f"CAST({expr} AS string) AS {name}" for name, expr in features.items()
    )
    features_df = examples.selectExpr(*EXAMPLE_COLUMNS, *feature_exprs)
    mean_expr = F.expr(
        f"(coalesce(sum(if({is_train}, target, 0)), 0) + {prior}) / (count_if({is_train}) + 1)"
    )
    features_df, global_mean = materialize_with_metric(features_df, mean_expr)

    stack_args = ", ".join(f"'{name}', {name}" for name in features)
    unpivoted = features_df.filter(is_train).selectExpr(
        "target", f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    baseline = link.format(f"{global_mean!r}D")
    smoothed_mean = link.format(
        f"((sum(target) + {SHRINKAGE} * {global_mean!r}D) / (count(*) + {SHRINKAGE}))"
    )
    effects = materialize(
        unpivoted.groupBy("feature", "value").agg(
            F.expr(f"{smoothed_mean} - {baseline} AS effect")
        )
    )

    scored = features_df.filter(f"NOT {is_train}")
    for name in features:
        feature_effects = effects.filter(f"feature = '{name}'").selectExpr(
            f"value AS {name}", f"effect AS {name}_effect"
        )
        scored = scored.join(feature_effects, name, "left")
    total_effect = " + ".join(f"coalesce({name}_effect, 0)" for name in features)
    return scored.selectExpr(*EXAMPLE_COLUMNS, f"{baseline} + {total_effect} AS score")


def predicted_minutes(
    delivery_feed: DataFrame, order_docs: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return actual and predicted minutes for deliveries ordered at or after `cutoff`.

    Uses only features available at order time. The target is log-transformed, so effects are multiplicative.
    """
    deliveries = get_latest_deliveries(
        delivery_feed, "courier_id", "order_id", "order_ts", "delivery_ts"
    )
    with_duration = deliveries.withColumn(
        "minutes", minutes_between("order_ts", "delivery_ts")
    )
    orders = get_latest_orders(
        order_docs, "restaurant_id", "array_size(order_items) AS item_count"
    )
    valid_deliveries = with_duration.filter(
        f"minutes > 0 AND minutes <= {LONGEST_MINUTES}"
    ).selectExpr("*", "ln(minutes) AS target")
    examples = valid_deliveries.join(
        prepare_lookup(orders), F.expr("order_id = order_key"), "left"
    )
    features = {
        "courier": "courier_id",
        "restaurant": "restaurant_id",
        "hour": "hour(order_ts)",
        "basket": "if(item_count > 8, 8, item_count)",
    }
    scored = predict_with_additive_effects(
        examples, features, cutoff, f"ln({PRIOR_MINUTES})"
    )
    return scored.selectExpr(
        "delivery_id AS delivery_key",
        "minutes AS actual_minutes",
        "exp(score) AS predicted_minutes",
    )


def predict_low_rating_risk(delivery_feed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the low-rating label and predicted risk for deliveries ordered at or after `cutoff`."""
    deliveries = get_latest_deliveries(
        delivery_feed, "courier_id", "address", "order_ts", "delivery_ts", "exact_rate"
    )
    with_duration = deliveries.withColumn(
        "minutes", minutes_between("order_ts", "delivery_ts")
    )
    examples = with_duration.filter(
        "minutes IS NOT NULL AND exact_rate BETWEEN 1 AND 5"
    ).selectExpr("*", f"if(exact_rate < {LOW_RATING}, 1D, 0D) AS target")
    features = {
        "courier": "courier_id",
        "destination": "address",
        "wait": "floor(least(greatest(minutes, -1), 130) / 10)",
    }
    scored = predict_with_additive_effects(
        examples, features, cutoff, f"{PRIOR_RISK}D", link="ln({0} / (1 - {0}))"
    )
    return scored.selectExpr(
        "delivery_id AS delivery_key",
        "target = 1 AS is_low",
        "1 / (1 + exp(-score)) AS risk",
    )
