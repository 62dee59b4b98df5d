"""Tests for order header and product version lookups on sales. All test data is synthetic."""

import pytest

from larder.operators import temporal
from larder.warehouse import facts, marts, tables
from larder.warehouse.star import DerivedStar
from tests.rows import (
    parse_ts,
    create_df,
    make_item,
    make_order,
    make_restaurant,
    create_sources,
    make_transaction,
    make_user,
    values,
)
from tests.shuffles import measure_max_shuffle_bytes, get_shuffled_columns
from tests.test_traffic import KILOBYTE_TEXT_SQL, ROW_COUNT, generate_table_df

pytestmark = pytest.mark.usefixtures("unbroadcast")

HISTORY_SCHEMA = (
    "key string, version_no int, active_from timestamp_ntz, active_to timestamp_ntz"
)


def test_order_totals_aggregates_matched_lines_without_extra_shuffle(spark):
    sources = create_sources(
        spark,
        user_docs=[make_user("u1")],
        restaurant_docs=[make_restaurant("r1", "Oven")],
        order_docs=[make_order("o1", [make_item("p1", 5, 2), make_item("p2", 7)])],
        bonus_outbox=[make_transaction(1, "o1", ("p1", 1, 2), ("p2", 3, 4))],
    )
    totals = marts.order_totals(DerivedStar(spark, sources).read(tables.FCT_SALES))
    shuffles = get_shuffled_columns(totals)
    assert sum("total_sum" in columns for columns in shuffles) == 1
    assert not any("sum" in columns for columns in shuffles)
    assert values(totals) == [("o1", 17, 4, 6)]


def test_find_outside_first_version_returns_each_row_with_its_version(spark):
    start = parse_ts("2024-01-10")
    changed_at = parse_ts("2024-03-15")
    end = parse_ts("2024-06-20")
    history = create_df(
        spark,
        HISTORY_SCHEMA,
        [("a", 1, start, changed_at), ("a", 2, changed_at, end), ("b", 1, start, end)],
    )
    first_version_rows = [
        ("a", start),
        ("a", parse_ts("2024-02-01")),
        ("a", parse_ts("2024-03-14 23:59:59")),
        ("b", changed_at),
    ]
    later_version_rows = [("a", changed_at), ("a", parse_ts("2024-06-19"))]
    unmatched_rows = [
        ("a", parse_ts("2024-01-09")),
        ("a", end),
        ("b", end),
        ("b", None),
        ("c", changed_at),
        (None, changed_at),
    ]
    df = create_df(
        spark,
        "key string, ts timestamp_ntz",
        first_version_rows + later_version_rows + later_version_rows + unmatched_rows,
    )
    expected = [(*row, 2) for row in later_version_rows + later_version_rows] + [
        (*row, None) for row in unmatched_rows
    ]
    actual = values(temporal.find_outside_first_version(df, history, ["key"], "ts"))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_months_within_first_version_resolve_without_shuffling_rows(spark):
    interval = {
        "active_from": "if(id = 0, '2022', '2024')",
        "active_to": "if(id = 0, '2024', '2099')",
    }
    restaurants = generate_table_df(
        spark,
        tables.DM_RESTAURANTS,
        2,
        restaurant_id=1,
        version_no="id + 1",
        **interval,
    )
    order_ts_sql = "if(id = 7, '2024', '2023')"
    orders = generate_table_df(
        spark,
        tables.ORDER_RECORDS,
        restaurant_id=1,
        user_id=KILOBYTE_TEXT_SQL,
        order_ts=order_ts_sql,
    )
    result_df = temporal.find_outside_first_version(
        orders, restaurants, ["restaurant_id"], "order_ts"
    )
    assert measure_max_shuffle_bytes(result_df) < ROW_COUNT
    assert values(result_df, "order_key", "version_no") == [("7", 2)]


def test_resolves_product_version_per_line_and_requires_matching_header_timestamp(
    spark,
):
    items, payments = (
        f"transform(sequence(0, 2), n -> struct(n, {fields}))"
        for fields in ("'Soup', 5, 1", "0, 0")
    )
    orders = generate_table_df(
        spark, tables.ORDER_RECORDS, 4, restaurant_id=1, order_items=items
    )
    transactions = generate_table_df(
        spark,
        tables.BONUS_TRANSACTIONS,
        4,
        order_date="least(id, 2)",
        payments=payments,
    )
    headers = generate_table_df(
        spark,
        tables.DM_ORDERS,
        2,
        order_ts="if(id = 0, '2024-02-01 12:00:00', '2024-02-02')",
    )
    products = generate_table_df(
        spark,
        tables.DM_PRODUCTS,
        3,
        restaurant_id=1,
        product_id="least(id, 1)",
        version_no="greatest(id, 1)",
        active_from="if(id = 2, '2024', '2022')",
        active_to="if(id = 1, '2024', '2099')",
    )
    resolved_df = facts.resolve_sales(
        facts.match_with_headers(orders, transactions, headers, products)
    )
    assert values(
        resolved_df, "order_key", "product_id", "product_version", "missing"
    ) == [
        (key, product, version, missing_header + missing_product)
        for key, missing_header in (("0", []), ("1", ["order"]), ("2", ["order"]))
        for product, version, missing_product in (
            ("0", 1, []),
            ("1", 2, []),
            ("2", None, ["product"]),
        )
    ]
