"""Tests for physical plan properties that determine job performance at scale."""

import pytest
from pyspark.sql import functions as F

from larder.operators.joins import prepare_lookup
from larder.plans import joins
from larder.quality import queries as quality
from larder.reports import queries as reports
from larder.sources.tables import read_source
from larder.warehouse import staging
from larder.warehouse.settings import Settings
from tests.rows import make_order, make_restaurant, write_sources


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "load, cursor, pushed",
    [
        (staging.EVENTS, {"last_loaded_id": 7}, "GreaterThan(id,7)"),
        (
            staging.ORDERS,
            {"last_loaded_ts": "2024-01-01 00:00:00", "last_loaded_key": "a"},
            "GreaterThan(update_ts",
        ),
        (
            staging.DELIVERIES,
            {"last_read_ts": "2024-01-01 00:00:00"},
            "GreaterThanOrEqual(fetched_at",
        ),
    ],
    ids=["id", "time and key", "poll"],
)
def test_cursor_filters_are_pushed_down(
    spark, mixed_dir, plan_of, load, cursor, pushed
):
    batch_df = load.unread(
        read_source(spark, mixed_dir, load.source), cursor, Settings()
    )
    assert pushed in plan_of(batch_df, "formatted")


def test_payload_is_parsed_once_for_all_rules(spark, mixed_dir, plan_of):
    plan = plan_of(quality.check_delivery_rows(spark, mixed_dir))
    assert (plan.count("parseJson(concat"), plan.count("Exchange")) == (1, 0)


def test_order_change_detection_shuffles_once_and_prunes_columns(
    spark, mixed_dir, plan_of
):
    changes_df = quality.detect_changes(spark, mixed_dir)
    assert plan_of(changes_df).count("Exchange") == 1
    assert "statuses" not in plan_of(changes_df, "formatted")


def test_sales_join_partially_aggregates_both_sides_before_shuffle(
    spark, mixed_dir, plan_of
):
    plan = plan_of(joins.join_nested_items(spark, mixed_dir))
    assert plan.count("partial_min_by") == 2
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, mixed_dir, plan_of
):
    plan = plan_of(reports.top_products_monthly(spark, mixed_dir))
    assert "row_number(), 5, Partial" in plan
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


@pytest.fixture
def session(spark, as_if_large):
    """Return a session with a 1 KB skew threshold, no auto-broadcast and no forced skew join optimization."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_as_of_join_splits_skewed_restaurant_partition(session, plan_of, tmp_path):
    orders = [
        make_order(f"o{i}", restaurant="busy" if i % 20 else f"r{i}")
        for i in range(5000)
    ]
    source_dir = write_sources(
        tmp_path, order_docs=orders, restaurant_docs=[make_restaurant("busy", "Oven")]
    )
    joined_df = joins.join_version_as_of(session, source_dir)
    assert len(joined_df.collect()) == 5000
    final_plan = plan_of(joined_df).partition("Initial Plan")[0]
    assert final_plan.count("SortMergeJoin") == final_plan.count("skew=true") == 1


def test_lookup_join_splits_skewed_partition(session, plan_of):
    df = session.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 20 = 0, id, 1) AS key"
    )
    joined_df = df.join(
        prepare_lookup(df.groupBy("key").agg(F.min("id").alias("first"))), "key"
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)
