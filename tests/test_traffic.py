"""Tests for the shuffle and write volume of the loads. All test data is synthetic."""

from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.operators import history, joins
from larder.operators.merge import with_action
from larder.operators.pending import filter_pending_rows
from larder.reports import payouts
from larder.reports.sales import build_wide_sales
from larder.storage.schema import Table
from larder.storage.scratch import materialize
from larder.warehouse import (
    backfill,
    commit,
    dimensions,
    facts,
    headers,
    load,
    marts,
    parsing,
    staging,
    tables,
)
from larder.warehouse.load import RunContext
from larder.warehouse.settings import Settings
from larder.warehouse.star import StoredStarSchema
from tests.shuffles import measure_max_shuffle_bytes, get_shuffled_columns

pytestmark = pytest.mark.usefixtures("unbroadcast")

ROW_COUNT = 2000
NOTES = Table("stg", "notes", {"id": "bigint", "body": "string"}, key=("id",))
KILOBYTE_TEXT_SQL = "repeat(md5(CAST(id AS string)), 32)"
DEFAULT_SQL_BY_TYPE = {
    "string": "CAST(id AS string)",
    "bigint": "id",
    "date": "'2024-02-01'",
    tables.TIMESTAMP_TYPE: "'2024-02-01 12:00:00'",
    tables.ORDER_ITEMS_TYPE: "array(struct(id, 'Soup', 5, 1))",
    tables.BONUS_TRANSACTIONS.columns["payments"]: "array(struct(id, 0, 0))",
}


def generate_table_df(spark, table, size=ROW_COUNT, **overrides):
    """Generate `size` rows for `table`. String columns default to the row's `id`; `overrides` maps columns to SQL."""
    columns = (
        f"CAST({overrides.get(name, DEFAULT_SQL_BY_TYPE.get(dtype, 1))} AS {dtype}) AS {name}"
        for name, dtype in table.columns.items()
    )
    return materialize(spark.range(size, numPartitions=2).selectExpr(*columns))


def store(warehouse, table, size=ROW_COUNT, action="inserted", **overrides):
    stored_table = warehouse.open(table)
    stored_table.publish(
        stored_table.draft(
            with_action(
                generate_table_df(warehouse.spark, table, size, **overrides), action
            )
        )
    )
    return stored_table


def spy_on(monkeypatch, module, name):
    """Wrap a function with a pass-through spy and return the list that records each call's arguments."""
    calls, original_func = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original_func(*args)
    )
    return calls


def test_surrogate_key_compresses_to_just_over_16_bytes(warehouse):
    files = Path(store(warehouse, tables.DM_USERS).path).rglob("*.parquet")
    size = sum(
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size
        for file in files
    )
    assert 16 * ROW_COUNT < size < 20 * ROW_COUNT


def test_timeline_observations_are_clustered_by_key(spark, monkeypatch):
    calls = spy_on(monkeypatch, history, "by_group_size")
    observations = spark.range(100, numPartitions=1).selectExpr(
        "CAST(id % 10 AS string) AS restaurant_id",
        "'Oven' AS restaurant_name",
        "make_timestamp_ntz(2024, 1, 1, 0, id DIV 10, 0) AS observed_at",
    )
    history.extend_history(
        tables.DM_RESTAURANTS.empty(spark),
        observations,
        ["restaurant_id"],
        ["restaurant_name"],
    )
    keys = [row.restaurant_id for row in calls[0][0].collect()]
    assert len(keys) == 100 and keys == sorted(keys)


def test_user_and_timestamp_lookups_shuffle_only_join_keys(spark):
    orders = generate_table_df(spark, tables.ORDER_RECORDS)
    users = generate_table_df(spark, tables.DM_USERS, ROW_COUNT - 1)
    restaurants = generate_table_df(spark, tables.DM_RESTAURANTS, active_to="'2099'")
    resolved_df = headers.resolve_orders(
        orders, users, generate_table_df(spark, tables.DM_TIMESTAMPS, 1), restaurants
    )
    # One shuffle joins orders to restaurants; the other contains only the order with no matching user.
    assert (
        sum("order_status" in columns for columns in get_shuffled_columns(resolved_df))
        == 2
    )
    assert filter_pending_rows(resolved_df).select(
        "order_key", "missing"
    ).collect() == [(str(ROW_COUNT - 1), ["user"])]


def test_build_delivery_headers_does_not_shuffle_unique_deliveries(spark):
    resolved_df = generate_table_df(
        spark, tables.DELIVERY_RECORDS, courier_id=KILOBYTE_TEXT_SQL
    )
    headers_df = headers.build_delivery_headers(
        resolved_df.selectExpr("*", "1 AS courier_version", "array() AS missing")
    )
    assert measure_max_shuffle_bytes(headers_df) < 100 * ROW_COUNT
    assert headers_df.count() == ROW_COUNT


def test_quarantine_shuffles_only_rows_matching_invalid_lines(spark):
    orders = generate_table_df(
        spark,
        tables.ORDER_RECORDS,
        order_items="array(struct(id, 'Soup', 5, if(id = 7, -1, 1)))",
    )
    item_rejects, _ = facts.get_line_rejects(
        orders, generate_table_df(spark, tables.BONUS_TRANSACTIONS)
    )
    rejected_df = item_rejects.for_quarantine()
    assert measure_max_shuffle_bytes(rejected_df) < ROW_COUNT
    assert sorted(row.rule for row in rejected_df.collect()) == [
        "count_negative",
        "total_sum_negative",
    ]


def test_match_lines_output_is_clustered_by_product(spark):
    orders = generate_table_df(
        spark, tables.ORDER_RECORDS, order_items="array(struct(id % 3, 'Soup', 5, 1))"
    )
    transactions = generate_table_df(
        spark, tables.BONUS_TRANSACTIONS, payments="array(struct(id % 3, 0, 0))"
    )
    product_ids = [
        row.product_id for row in facts.match_lines(orders, transactions).collect()
    ]
    assert len(product_ids) == ROW_COUNT
    assert len(list(groupby(product_ids))) <= 3 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_wide_sales_are_not_shuffled_after_denormalization(warehouse):
    for table in (
        tables.FCT_SALES,
        tables.DM_ORDERS,
        tables.DM_USERS,
        tables.DM_RESTAURANTS,
        tables.DM_PRODUCTS,
    ):
        store(warehouse, table, 5)
    wide_sales = build_wide_sales(StoredStarSchema(warehouse))
    assert (
        sum("total_sum" in columns for columns in get_shuffled_columns(wide_sales)) == 2
    )
    assert wide_sales.count() == 5


def test_documents_without_key_conflicts_are_staged_without_shuffle(
    spark, warehouse, monkeypatch
):
    calls = spy_on(monkeypatch, staging, "commit")
    for size, day in ((10, 1), (ROW_COUNT, 2)):
        update_ts_sql = f"TIMESTAMP_NTZ '2024-02-0{day} 12:00:00' AS update_ts"
        batch_df = spark.range(size).selectExpr(
            "CAST(id AS string) AS _id", update_ts_sql, f"{KILOBYTE_TEXT_SQL} AS note"
        )
        report = staging.ORDERS.stage(warehouse, materialize(batch_df))
    assert (report.inserted, report.updated) == (ROW_COUNT - 10, 10)
    assert measure_max_shuffle_bytes(calls[-1][3].changes) < 100 * ROW_COUNT


def test_foreign_key_check_does_not_shuffle_surrogate_keys(
    spark, warehouse, monkeypatch
):
    calls = spy_on(monkeypatch, commit, "_count_by_rule")
    store(warehouse, tables.DM_RESTAURANTS)
    load_output = commit.LoadOutput(
        with_action(generate_table_df(spark, tables.DM_PRODUCTS), "inserted")
    )
    assert (
        commit.commit(
            warehouse, "products", warehouse.open(tables.DM_PRODUCTS), load_output
        ).inserted
        == ROW_COUNT
    )
    shuffled_columns = set().union(
        *(columns for check in calls[0][0] for columns in get_shuffled_columns(check))
    )
    assert (
        "restaurant_id" in shuffled_columns and "restaurant_sk" not in shuffled_columns
    )


def test_lookup_shuffles_only_matched_rows(spark, warehouse):
    matched_df = store(warehouse, NOTES, body=KILOBYTE_TEXT_SQL).matching(
        spark.range(ROW_COUNT - 10, ROW_COUNT + 10), "id"
    )
    assert measure_max_shuffle_bytes(matched_df) < 100 * ROW_COUNT
    assert sorted(row.id for row in matched_df.collect()) == list(
        range(ROW_COUNT - 10, ROW_COUNT)
    )


def test_read_drops_superseded_rows_without_full_table_shuffle(warehouse):
    store(warehouse, NOTES, body=KILOBYTE_TEXT_SQL)
    store(warehouse, NOTES, 20, "updated", body="'new'")
    current_df = store(warehouse, NOTES, 5, "deleted").read()
    assert measure_max_shuffle_bytes(current_df) < 100 * ROW_COUNT
    assert (current_df.count(), current_df.filter("body = 'new'").count()) == (
        ROW_COUNT - 5,
        15,
    )


def test_change_detection_does_not_shuffle_new_order_records(spark, warehouse):
    store(warehouse, tables.ORDER_RECORDS, 10)
    store(
        warehouse,
        tables.STG_ORDERS,
        object_value=f"to_json(named_struct('final_status', {KILOBYTE_TEXT_SQL}))",
    )
    changes = parsing.parse_orders(
        RunContext(warehouse, parsing.ORDERS, Settings())
    ).changes
    assert measure_max_shuffle_bytes(changes) < 100 * ROW_COUNT
    assert dict(changes.groupBy("action").count().collect()) == {
        "inserted": ROW_COUNT - 10,
        "updated": 10,
    }


def test_only_backdated_observations_are_compared_with_closed_versions(spark):
    closed_versions = generate_table_df(
        spark,
        tables.DM_PRODUCTS,
        5,
        is_current="false",
        active_from="'2022'",
        active_to="'2024'",
    )
    orders = generate_table_df(
        spark, tables.ORDER_RECORDS, update_ts="if(id = 3, '2023', '2024')"
    )
    late_df = dimensions.get_late_observation_rejects(
        closed_versions, orders.selectExpr("*", "1 AS restaurant_version")
    ).rows
    assert measure_max_shuffle_bytes(late_df) < ROW_COUNT
    assert late_df.select("order_key", "update_ts").collect() == [
        ("3", datetime(2023, 1, 1))
    ]


def test_ledger_refresh_excludes_surrogate_keys(warehouse, monkeypatch):
    for table in (tables.FCT_SALES, tables.FCT_DELIVERIES, tables.DM_COURIERS):
        store(warehouse, table, 5)
    marts.COURIER_LEDGER.run(warehouse)
    store(warehouse, tables.FCT_DELIVERIES, 1, delivery_key="'again'")
    calls = spy_on(monkeypatch, marts, "delivered_orders")
    assert marts.COURIER_LEDGER.run(warehouse).updated == 1
    assert not set(tables.FCT_DELIVERIES.generated) & set(calls[0][0].columns)


def test_restatement_does_not_compare_surrogate_keys(warehouse, monkeypatch):
    calls = spy_on(monkeypatch, backfill, "synchronize")
    store(warehouse, tables.DM_TIMESTAMPS, 1)
    for table in (tables.DM_USERS, tables.DM_RESTAURANTS, tables.DM_ORDERS):
        store(warehouse, table, 5)
    backfill.restate(warehouse, date(2024, 2, 1), date(2024, 3, 1))
    assert warehouse.read(tables.DM_ORDERS).isEmpty()
    assert not [
        name
        for existing_df, *_ in calls
        for name in existing_df.columns
        if name.endswith("_sk")
    ]


def test_incremental_batch_fetches_records_without_shuffling_them(
    spark, warehouse, monkeypatch
):
    calls = spy_on(monkeypatch, load, "stash")
    store(warehouse, tables.ORDER_RECORDS, user_id=KILOBYTE_TEXT_SQL)
    warehouse.save_cursor(facts.SALES.name, {tables.ORDER_RECORDS.name: 1})
    batch_df = spark.range(ROW_COUNT // 2, ROW_COUNT + 10).selectExpr(
        "CAST(id AS string) AS order_key"
    )
    fetched_df = RunContext(warehouse, facts.SALES, Settings()).fetch(
        tables.ORDER_RECORDS, batch_df.union(batch_df), "order_key"
    )
    assert measure_max_shuffle_bytes(calls[0][0]) < 100 * ROW_COUNT
    assert sorted(int(row.order_key) for row in fetched_df.collect()) == list(
        range(ROW_COUNT // 2, ROW_COUNT)
    )


def test_match_lines_shuffles_order_level_columns_once_per_order(spark):
    items, payments = (
        f"transform(sequence(1, 10), n -> struct(n, {fields}))"
        for fields in ("'Soup', 5, 1", "0, 0")
    )
    orders = generate_table_df(
        spark,
        tables.ORDER_RECORDS,
        100,
        restaurant_id=KILOBYTE_TEXT_SQL,
        order_items=items,
    )
    matched_df = facts.match_lines(
        orders,
        generate_table_df(spark, tables.BONUS_TRANSACTIONS, 100, payments=payments),
    )
    assert measure_max_shuffle_bytes(matched_df) < 100 * 2048
    assert matched_df.count() == 1000


def test_match_lines_uses_first_valid_lines_with_or_without_resent_events(spark):
    items = "struct('a', '', -1, 1), struct(NULL, '', 1, 1), struct('b', '', 2, 1), struct('a', '', 3, 2)"
    original_payments = (
        "struct('b', -1, 0), struct('a', 1, 0), struct(NULL, 0, 0), struct('a', 2, 0)"
    )
    payments = f"if(id < 2, array({original_payments}), array(struct('a', 3, 0), struct('b', 4, 0)))"
    orders = generate_table_df(
        spark,
        tables.ORDER_RECORDS,
        2,
        order_items=f"array({items}, struct('a', '', 9, 9))",
    )
    transactions = generate_table_df(
        spark,
        tables.BONUS_TRANSACTIONS,
        3,
        order_key="id % 2",
        order_date="id % 2",
        payments=payments,
    )
    matched_df = facts.match_lines(orders.union(orders), transactions).select(
        "order_key",
        "product_id",
        "item_no",
        "total_sum",
        "event_id",
        "payment_no",
        "bonus_payment",
    )
    assert sorted(matched_df.collect()) == [
        ("0", "a", 4, 6, 0, 2, 1),
        ("0", "b", 3, 2, 2, 2, 4),
        ("1", "a", 4, 6, 1, 2, 1),
    ]


def test_current_version_join_shuffles_only_backdated_observations(spark, monkeypatch):
    calls = spy_on(monkeypatch, history, "stash")
    existing_df = generate_table_df(
        spark,
        tables.DM_RESTAURANTS,
        2,
        version_no=3,
        active_from="if(id = 0, '2022', '2024')",
    )
    observations = spark.range(ROW_COUNT).selectExpr(
        "CAST(id % 2 AS string) AS restaurant_id",
        "if(id < 2, 'Oven', 'Grill') AS restaurant_name",
        "make_timestamp_ntz(if(id < 2, 2023, 2025), 1, 1, 0, 0, 0) AS observed_at",
    )
    versions = history.extend_history(
        existing_df, observations, ["restaurant_id"], ["restaurant_name"]
    )
    assert measure_max_shuffle_bytes(calls[0][0]) < ROW_COUNT
    inserted_df = versions.filter("action = 'inserted'").select(
        "restaurant_id", "version_no", "restaurant_name"
    )
    assert sorted(inserted_df.collect()) == [
        ("0", 4, "Oven"),
        ("0", 5, "Grill"),
        ("1", 4, "Grill"),
    ]


def test_new_events_are_staged_without_shuffle(spark, warehouse, monkeypatch):
    calls = spy_on(monkeypatch, staging, "commit")
    store(
        warehouse,
        tables.STG_EVENTS,
        10,
        event_value=f"if(id < 4, 'old', {KILOBYTE_TEXT_SQL})",
    )
    report = staging.EVENTS.stage(
        warehouse,
        generate_table_df(spark, tables.STG_EVENTS, event_value=KILOBYTE_TEXT_SQL),
    )
    assert (report.inserted, report.updated, report.unchanged) == (ROW_COUNT - 10, 4, 6)
    assert measure_max_shuffle_bytes(calls[0][3].changes) < 100 * ROW_COUNT


def test_observations_include_order_key_only_as_tiebreaker(spark, monkeypatch):
    calls = spy_on(monkeypatch, history, "by_group_size")
    update_ts_sql = "make_timestamp_ntz(2024, 1, 1, 0, greatest(id, 2), 0)"
    items = "array(struct(1, 'Soup', id, 1))"
    orders = generate_table_df(
        spark,
        tables.ORDER_RECORDS,
        6,
        restaurant_id=1,
        update_ts=update_ts_sql,
        order_items=items,
    )
    resolved_df = orders.selectExpr("*", "1 AS restaurant_version")
    versions = dimensions.merge_product_history(
        tables.DM_PRODUCTS.empty(spark), resolved_df
    )
    assert sorted(row.precedence.order_key for row in calls[0][0].collect()) == [
        "",
        "",
        "",
        "0",
        "1",
        "2",
    ]
    assert sorted(versions.select("version_no", "product_price").collect()) == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]


def test_pending_orders_are_found_without_shuffle_for_small_restaurant_dimension(
    warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    store(warehouse, tables.DM_RESTAURANTS, 9, active_to="'2099'")
    store(warehouse, tables.ORDER_RECORDS, 100, restaurant_id="id % 10")
    warehouse.save_cursor(dimensions.RESTAURANTS.name, {tables.ORDER_RECORDS.name: 1})
    (pending_df,) = dimensions.load_products(
        RunContext(warehouse, dimensions.PRODUCTS, Settings())
    ).also.values()
    assert not get_shuffled_columns(pending_df)
    assert pending_df.groupBy("restaurant_id").count().collect() == [("9", 10)]


def test_change_detection_does_not_shuffle_new_delivery_facts(warehouse):
    store(warehouse, tables.FCT_DELIVERIES, 10)
    store(warehouse, tables.DELIVERY_RECORDS)
    store(warehouse, tables.DM_ORDERS)
    store(warehouse, tables.DM_DELIVERIES, courier_id=KILOBYTE_TEXT_SQL)
    changes = facts.load_order_deliveries(
        RunContext(warehouse, facts.ORDER_DELIVERIES, Settings())
    ).changes
    assert measure_max_shuffle_bytes(changes) < 100 * ROW_COUNT
    assert sorted(int(row.delivery_key) for row in changes.collect()) == list(
        range(10, ROW_COUNT)
    )


def test_headers_join_small_restaurant_and_courier_dimensions_without_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    orders, deliveries, users = (
        generate_table_df(spark, table, 20)
        for table in (tables.ORDER_RECORDS, tables.DELIVERY_RECORDS, tables.DM_USERS)
    )
    restaurants, couriers = (
        generate_table_df(spark, table, 10, active_to="'2099'")
        for table in (tables.DM_RESTAURANTS, tables.DM_COURIERS)
    )
    timestamps = generate_table_df(spark, tables.DM_TIMESTAMPS, 1)
    for resolved_df in (
        headers.resolve_orders(orders, users, timestamps, restaurants),
        headers.resolve_deliveries(deliveries, timestamps, couriers),
    ):
        assert not get_shuffled_columns(resolved_df)
        assert filter_pending_rows(resolved_df).count() == 10


def test_unique_user_versions_are_stored_without_shuffle(spark, warehouse, monkeypatch):
    calls = spy_on(monkeypatch, staging, "commit")
    users = (
        spark.range(ROW_COUNT)
        .union(spark.range(10))
        .selectExpr(
            "CAST(id AS string) AS _id",
            "TIMESTAMP_NTZ '2024-02-01 12:00:00' AS update_ts",
            f"{KILOBYTE_TEXT_SQL} AS name",
        )
    )
    staging.USERS.stage(warehouse, materialize(users))
    assert (
        measure_max_shuffle_bytes(calls[0][3].first[tables.USER_VERSIONS])
        < 100 * ROW_COUNT
    )
    assert warehouse.read(tables.USER_VERSIONS).count() == ROW_COUNT


def test_platform_margin_prunes_delivery_columns_and_avoids_shuffle_by_courier(
    warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    calls = spy_on(monkeypatch, payouts, "stash")
    for table in (tables.FCT_SALES, tables.FCT_DELIVERIES, tables.DM_ORDERS):
        store(warehouse, table, 5)
    margins = payouts.compute_monthly_platform_margin(StoredStarSchema(warehouse))
    assert "delivery_key" not in calls[0][0].columns
    assert not any("courier_id" in columns for columns in get_shuffled_columns(margins))
    assert margins.count() == 5
