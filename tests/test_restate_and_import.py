"""Tests for restating a period and importing a legacy warehouse with serial IDs."""

from datetime import date

import pytest

from larder import cli
from larder.operators.constraints import ConstraintViolationError
from larder.warehouse import tables
from larder.warehouse.backfill import restate
from larder.warehouse.jobs import ALL_LOADS, run_loads
from larder.warehouse.takeover import DEPENDENCY_LEVELS, import_warehouse
from tests.rows import (
    make_courier,
    make_delivery,
    make_item,
    make_order,
    make_restaurant,
    create_sources,
    make_transaction,
    make_user,
    values,
)

JANUARY = "2024-01-05 12:00:00"
APRIL = "2024-04-05 12:00:00"
LATER = "2024-05-01"
MASTER_DATA = {
    "user_docs": [make_user("u1")],
    "restaurant_docs": [make_restaurant("r1", "Oven")],
    "courier_feed": [make_courier(1, "c1", "Cy")],
}


def get_last_batches(warehouse, table_specs):
    return [warehouse.open(table).last_batch for table in table_specs]


def versions(*rows):
    """Format SCD2 versions as SQL VALUES rows, appending each version's start and end timestamps."""
    return ", ".join(
        f"({fields}, TIMESTAMP_NTZ '{start}', TIMESTAMP_NTZ '{end}')"
        for fields, start, end in rows
    )


OPEN = "2099-12-31"
LEGACY_TABLES = {
    "dm_users(id, user_id, user_name, user_login)": "(4, 'u1', 'Ann', 'ann'), (5, 'gone', 'Bo', 'bo')",
    "dm_restaurants(id, restaurant_id, restaurant_name, active_from, active_to)": versions(
        ("30, 'r1', 'Oven'", "2024-01-01", OPEN),
        ("8, 'r1', 'Forgotten'", "2023-01-01", "2024-01-01"),
    ),
    "dm_couriers(id, courier_id, courier_name, active_from, active_to)": versions(
        ("2, 'c1', 'Cy'", "2022-01-01", OPEN)
    ),
    "dm_timestamps(id, ts, year, month, day, date, time)": ", ".join(
        f"({minute}, TIMESTAMP_NTZ '2024-03-01 12:{minute}', 2024, 3, 1, DATE '2024-03-01', '12:{minute}:00.000000')"
        for minute in ("00", "40")
    ),
    "dm_products(id, restaurant_id, product_id, product_name, product_price, active_from, active_to)": versions(
        ("1, 8, 'p', 'Soup', 90", "2022-01-01", "2024-02-01"),
        ("6, 30, 'p', 'Soup', 100", "2024-02-01", OPEN),
    ),
    "dm_orders(id, order_key, order_status, user_id, restaurant_id, timestamp_id)": "(3, 'o1', 'CLOSED', 4, 30, 0)",
    "dm_deliveries(id, delivery_key, courier_id, timestamp_id)": "(7, 'd1', 2, 40)",
    "fct_product_sales(id, order_id, product_id, count, price, total_sum)": "(1, 3, 6, 1, 100, 100)",
    "fct_order_deliveries(id, order_id, delivery_id, tip_sum, rate)": "(1, 3, 7, 0, 5)",
}


def write_legacy_tables(spark, base_dir, **overrides):
    for header, rows in LEGACY_TABLES.items():
        table_name = header.partition("(")[0]
        spark.sql(
            f"SELECT * FROM VALUES {overrides.get(table_name, rows)} AS {header}"
        ).write.parquet(f"{base_dir}/old/{table_name}")
    return f"{base_dir}/old"


def test_import_assigns_version_numbers_and_loads_resume_from_imported_history(
    warehouse, tmp_path
):
    cli.main(
        [
            "import",
            "--old",
            write_legacy_tables(warehouse.spark, tmp_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    restaurant_versions = values(
        warehouse.read(tables.DM_RESTAURANTS),
        "version_no",
        "restaurant_name",
        "is_current",
    )
    assert restaurant_versions == [(1, "Forgotten", False), (2, "Oven", True)]
    assert values(
        warehouse.read(tables.FCT_SALES), "order_key", "seller_id", "product_version"
    ) == [("o1", "r1", 2)]

    current_data = {
        "order_docs": [make_order("o1", [make_item("p", 100)])],
        "bonus_outbox": [make_transaction(1, "o1", ("p", 0, 0))],
        "delivery_feed": [make_delivery(1, "d1", "o1")],
    }
    run_loads(
        warehouse,
        ALL_LOADS,
        create_sources(warehouse.spark, **MASTER_DATA, **current_data),
    )
    assert (
        get_last_batches(
            warehouse, [table for level in DEPENDENCY_LEVELS for table in level]
        )
        == [1] * 9
    )
    assert values(
        warehouse.read(tables.SETTLEMENT), "restaurant_name", "restaurant_reward_sum"
    ) == [("Oven", 75)]


@pytest.mark.parametrize(
    "damage, rule",
    [
        ({"dm_users": "(4, 'u1', 'A', 'a'), (4, 'u2', 'B', 'b')"}, "unique_id"),
        ({"dm_users": "(9, 'u1', 'A', 'a')"}, "user_id_null"),
    ],
)
def test_import_rejects_warehouse_with_constraint_violations(
    warehouse, tmp_path, damage, rule
):
    with pytest.raises(ConstraintViolationError, match=rule):
        import_warehouse(
            write_legacy_tables(warehouse.spark, tmp_path, **damage), warehouse
        )
    assert warehouse.open(tables.DM_ORDERS).row_count == 0
