"""Forecast daily closed orders per restaurant.

Most restaurants have too few orders to model individually, so the forecast is top-down: weekly seasonality
and trend are fitted on platform-wide daily totals, then allocated by each restaurant's share of orders.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larder.sources.records import get_latest_orders
from larder.storage.scratch import materialize

# Half-life of the exponential decay applied to orders when computing a restaurant's share.
SHARE_HALF_LIFE_DAYS = 56


def count_daily_orders(order_docs: DataFrame) -> DataFrame:
    """Count closed `orders` per `restaurant_id` and `day`."""
    closed_orders = get_latest_orders(
        order_docs, "order_status", "restaurant_id", "CAST(order_ts AS date) AS day"
    ).filter(
        "order_status = 'CLOSED' AND restaurant_id IS NOT NULL AND day IS NOT NULL"
    )
    return closed_orders.groupBy("restaurant_id", "day").agg(expr("count(*) AS orders"))


def extrapolate_daily_totals(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily totals as weekday factors times a linear trend, given at least a week of history.

    Both are estimated with medians so that outliers such as holidays and promotions do not skew the forecast.
    """
    days = np.arange(len(totals) + horizon)
    history_days = days[: len(totals)]
    forecast_days = days[len(totals) :]
    weekday_medians = np.array([np.median(totals[weekday::7]) for weekday in range(7)])
    if not weekday_medians.all():
        return np.array([totals[weekday::7].mean() for weekday in range(7)])[
            forecast_days % 7
        ]

    deseasonalized = totals / weekday_medians[history_days % 7]
    lag = len(totals) // 2
    slope = np.median(deseasonalized[lag:] - deseasonalized[:-lag]) / lag
    intercept = np.median(deseasonalized - slope * history_days)
    return (
        np.maximum(intercept + slope * forecast_days, 0)
        * weekday_medians[forecast_days % 7]
    )


def forecast_orders(
    order_docs: DataFrame, first_day: date, last_day: date, horizon: int
) -> DataFrame:
    """Fit on `first_day` through `last_day` and return predicted and actual orders for the next `horizon` days."""
    num_days = (last_day - first_day).days + 1
    if num_days < 7:
        raise ValueError("A forecast needs at least a week of history")
    in_date_range = col("day").between(first_day, last_day + timedelta(days=horizon))
    daily_counts = materialize(count_daily_orders(order_docs).filter(in_date_range))
    history = daily_counts.selectExpr(
        "*", f"datediff(DATE '{last_day}', day) AS age"
    ).filter("age >= 0")

    # Collects only one row per day of history to the driver.
    orders_by_age = dict(history.groupBy("age").sum("orders").collect())
    totals = np.array(
        [orders_by_age.get(age, 0) for age in reversed(range(num_days))], dtype=float
    )
    total_weight = (
        sum(
            orders * 0.5 ** (age / SHARE_HALF_LIFE_DAYS)
            for age, orders in orders_by_age.items()
        )
        or 1
    )
    factors_sql = ", ".join(
        f"{float(total / total_weight)!r}D"
        for total in extrapolate_daily_totals(totals, horizon)
    )

    weights = history.groupBy("restaurant_id").agg(
        expr(f"sum(orders * pow(0.5, age / {SHARE_HALF_LIFE_DAYS})) AS weight")
    )
    forecast = weights.selectExpr(
        "*", f"posexplode(array({factors_sql})) AS (step, factor)"
    ).selectExpr(
        "restaurant_id",
        f"date_add(DATE '{last_day}', step + 1) AS day",
        "weight * factor AS predicted_orders",
    )
    return forecast.join(daily_counts, ["restaurant_id", "day"], "left").selectExpr(
        "restaurant_id",
        "day AS forecast_date",
        "coalesce(orders, 0) AS actual_orders",
        "predicted_orders",
    )
