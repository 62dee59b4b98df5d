"""Test sketches against exact results, and models against brute-force implementations or held-out data."""

from collections import defaultdict
from datetime import date, timedelta
from math import ceil, floor

import numpy as np
import pytest

from larder.crosscheck import build_expected_sql, build_standalone_query
from larder.models import deliveries, demand, queries
from larder.reports.queries import approx_delivery_minutes, approx_monthly_buyers
from tests.compare import run_sql
from tests.rows import parse_ts, make_delivery, make_order, source, values


@pytest.fixture(params=["mixed", "sf0.1"])
def source_dir(request, mixed_dir, data_dir):
    return mixed_dir if request.param == "mixed" else str(data_dir / request.param)


@pytest.fixture
def training_dir(data_dir):
    return str(data_dir / "sf0.01")


def query_rows(source_dir, sql):
    return [tuple(row.values()) for row in run_sql(source_dir, sql).to_pylist()]


def test_approx_buyer_counts_are_within_tolerance(spark, source_dir):
    exact = sorted(query_rows(source_dir, build_expected_sql("exact_monthly_buyers")))
    estimated = values(approx_monthly_buyers(spark, source_dir))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03
    )


def test_delivery_quantile_rank_error_is_within_one_percent(spark, source_dir):
    durations_sql = """
        SELECT courier_id, order_month, list(minutes ORDER BY minutes) FROM last_delivery_payloads
        WHERE courier_id IS NOT NULL AND minutes > 0 GROUP BY ALL"""
    exact = sorted(query_rows(source_dir, build_standalone_query(durations_sql)))
    estimated = values(approx_delivery_minutes(spark, source_dir))
    assert [row[:3] for row in estimated] == [
        (courier_id, month, len(minutes)) for courier_id, month, minutes in exact
    ]
    for (_, _, n, *estimates), (_, _, minutes) in zip(estimated, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.01) * n), 1)
            max_rank = min(ceil((quantile + 0.01) * n), n)
            assert (
                minutes[min_rank - 1] - 1e-6 <= estimate <= minutes[max_rank - 1] + 1e-6
            )


def test_adjusted_ratings_match_reference_implementation(spark, mixed_dir):
    ratings_sql = """
        SELECT courier_id, user_id, exact_rate::DOUBLE FROM last_delivery_payloads d
        JOIN current_orders o ON o.order_key = d.order_id
        WHERE courier_id IS NOT NULL AND user_id IS NOT NULL AND exact_rate BETWEEN 1 AND 5"""
    ratings = query_rows(mixed_dir, build_standalone_query(ratings_sql))
    global_mean = np.mean([rating for _, _, rating in ratings])
    effects = [defaultdict(float), defaultdict(float)]
    for factor in [0, 1] * 10:
        residuals = defaultdict(list)
        for row in ratings:
            residuals[row[factor]].append(
                row[2] - global_mean - effects[1 - factor][row[1 - factor]]
            )
        effects[factor] = {
            key: sum(errors) / (len(errors) + 5) for key, errors in residuals.items()
        }

    adjusted = values(queries.report_adjusted_courier_ratings(spark, mixed_dir))
    assert [row[0] for row in adjusted] == sorted(effects[0])
    for key, *actual in adjusted:
        courier_ratings = [
            rating for courier_id, _, rating in ratings if courier_id == key
        ]
        assert actual == pytest.approx(
            [
                len(courier_ratings),
                np.mean(courier_ratings),
                global_mean + effects[0][key],
            ],
            abs=1e-9,
        )


def test_predicted_minutes_beat_training_median_baseline(spark, training_dir):
    baseline_sql = """
        SELECT median(minutes) FILTER (order_ts < '2024-03-01'), count(*) FILTER (order_ts >= '2024-03-01')
        FROM last_delivery_payloads WHERE minutes > 0 AND minutes <= 240"""
    [(baseline, held_out_count)] = query_rows(
        training_dir, build_standalone_query(baseline_sql)
    )
    predictions = queries.backtest_delivery_minutes(spark, training_dir).toPandas()
    assert len(predictions) == held_out_count
    mae = (predictions.actual_minutes - predictions.predicted_minutes).abs().mean()
    assert mae < 0.6 * (predictions.actual_minutes - baseline).abs().mean()


def test_low_rating_risk_auc_exceeds_threshold(spark, training_dir):
    predictions = queries.backtest_low_rating_risk(spark, training_dir).toPandas()
    positive_scores = predictions.risk[predictions.is_low].to_numpy()
    negative_scores = predictions.risk[~predictions.is_low].to_numpy()
    assert predictions.risk.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85


def test_predictions_avoid_target_leakage_and_use_priors_without_history(spark):
    past_delivery = make_delivery(
        1,
        "past",
        "o1",
        order_ts="2024-02-01 12:00:00",
        delivery_ts="2024-02-01 12:30:00",
    )
    orders_df = source(spark, "order_docs", [make_order("o1")])
    split_ts = parse_ts("2024-03-01")

    def create_feed(*history, **outcome):
        return source(
            spark,
            "delivery_feed",
            [*history, make_delivery(2, "new", None, courier_id=None, **outcome)],
        )

    def predict_minutes(feed_df):
        return (
            deliveries.predicted_minutes(feed_df, orders_df, split_ts)
            .first()
            .predicted_minutes
        )

    def predict_risk(feed_df):
        return deliveries.predict_low_rating_risk(feed_df, split_ts).first().risk

    assert predict_minutes(create_feed(past_delivery)) == predict_minutes(
        create_feed(past_delivery, delivery_ts="2024-03-01 15:00:00")
    )
    assert predict_risk(create_feed(past_delivery)) == predict_risk(
        create_feed(past_delivery, rate=1, tip_sum=9)
    )
    assert (
        predict_minutes(create_feed()),
        predict_risk(create_feed()),
    ) == pytest.approx((deliveries.PRIOR_MINUTES, deliveries.PRIOR_RISK))


def test_forecast_beats_seasonal_naive_baseline(spark, training_dir):
    daily_counts_sql = """
        SELECT restaurant_id, order_ts::DATE, count(*) FROM current_orders
        WHERE final_status = 'CLOSED' GROUP BY ALL"""
    counts = defaultdict(
        int,
        {
            (key, day): n
            for key, day, n in query_rows(
                training_dir, build_standalone_query(daily_counts_sql)
            )
        },
    )
    forecast = values(queries.forecast_restaurant_orders(spark, training_dir))
    active_restaurants = {
        key
        for key, day in counts
        if key and day and date(2023, 12, 1) <= day <= date(2024, 3, 17)
    }
    assert len(forecast) == 14 * len(active_restaurants)
    assert all(
        actual == counts[key, day] and predicted >= 0
        for key, day, actual, predicted in forecast
    )

    forecast_sse = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    baseline_sse = sum(
        (n - counts[key, date(2024, 3, 11) + timedelta(day.weekday())]) ** 2
        for key, day, n, _ in forecast
    )
    assert forecast_sse < 0.5 * baseline_sse


def test_extrapolation_follows_weekly_seasonality_and_trend_but_ignores_outlier():
    days = np.arange(84)
    true_totals = (100 + days) * np.array([1, 1, 1, 1, 2, 3, 2])[days % 7]
    observed_totals = true_totals[:70].astype(float)
    observed_totals[68] *= 5
    assert demand.extrapolate_daily_totals(observed_totals, 14) == pytest.approx(
        true_totals[70:], rel=0.05
    )
    assert demand.extrapolate_daily_totals(np.zeros(10), 3).tolist() == [0, 0, 0]
