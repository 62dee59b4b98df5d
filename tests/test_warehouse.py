"""End-to-end warehouse tests on a small dataset loaded in two batches, with hand-calculated expected results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from larder import cli
from larder.plans.recovery import run_with_simulated_failure
from larder.reports.sales import export_wide_sales
from larder.warehouse import headers, jobs, marts, tables
from larder.warehouse.jobs import ALL_LOADS, run_loads
from larder.warehouse.settings import Settings, Tariff
from larder.warehouse.star import StoredStarSchema
from larder.warehouse.store import Warehouse
from tests.rows import (
    DEFAULT_TIMESTAMP,
    parse_ts,
    make_courier,
    make_delivery,
    create_df,
    make_item,
    make_order,
    make_restaurant,
    create_sources,
    make_transaction,
    make_user,
    values,
)

RENAMED_AT = "2024-03-20 12:00:00"
DAY_2, DAY_3, DAY_4, DAY_5 = (f"2024-03-0{day} 12:00:00" for day in (2, 3, 4, 5))
OLD_TIMESTAMP = "2023-06-01 12:00:00"
SECOND_BATCH_DATE = "2024-03-21"

FIRST_BATCH = {
    "user_docs": [make_user("u1")],
    "restaurant_docs": [make_restaurant("r1", "Old Oven")],
    "courier_feed": [make_courier(1, "c1", "Cy")],
    "order_docs": [
        make_order("o1", [make_item("p1", "100.01", 2), make_item("p2", "50.02")]),
        make_order("o2", [make_item("p1", "100.01", 30), make_item("p1", "100.01", 7)]),
        make_order("o3", [make_item("p2", "50.02", 2)], status="CANCELLED"),
        make_order("no event", [make_item("p1", "100.01")]),
        make_order("open at noon", status="OPEN"),
        make_order("open alone", date="2024-03-01 13:00:00", status="OPEN"),
        make_order("before its user", [make_item("p2", "50.02")], DAY_2, user="u2"),
        make_order("before its event", [make_item("p2", "50.02")], DAY_3),
        make_order("paid in bonuses", [make_item("p3", 100)], DAY_4),
        make_order("cancelled later", [make_item("p3", 100)], DAY_5),
        make_order(
            "before its restaurant", [make_item("p9", 40)], DAY_5, restaurant="r2"
        ),
    ],
    "bonus_outbox": [
        make_transaction(1, "o1", ("p1", 10.005, 5.004), ("p2", 0.005, 2.5)),
        make_transaction(2, "o2", ("p1", 0, 150)),
        make_transaction(3, "o2", ("p1", 99, 99)),
        make_transaction(4, "o3", ("p2", 0, 0)),
        make_transaction(
            5, "no event", ("p1", 0, 0), date=DEFAULT_TIMESTAMP.replace(" ", "T")
        ),
        make_transaction(6, "before its user", ("p2", 0, 0), date=DAY_2),
        make_transaction(7, "paid in bonuses", ("p3", 80, 0), date=DAY_4),
        make_transaction(8, "cancelled later", ("p3", 0, 0), date=DAY_5),
        make_transaction(9, "before its restaurant", ("p9", 0, 0), date=DAY_5),
        make_transaction(10, "at the rename", ("p1", 0, 0), date=RENAMED_AT),
    ],
    "delivery_feed": [
        make_delivery(1, "d1", "o1", rate=5, tip_sum=10.1),
        make_delivery(2, "d2", "o2", rate=4),
        make_delivery(3, "d3", "o3", rate=5, tip_sum=20),
        make_delivery(4, "d4", "no event", rate=1, tip_sum=99),
    ],
}
SECOND_BATCH = {
    "user_docs": [make_user("u2", written=SECOND_BATCH_DATE)],
    "restaurant_docs": [
        make_restaurant("r1", "New Oven", RENAMED_AT),
        make_restaurant("r2", "Late Larder", SECOND_BATCH_DATE),
    ],
    "courier_feed": [make_courier(2, "c1", "Cyril", "2024-03-15")],
    "order_docs": [
        make_order(
            "at the rename", [make_item("p1", 120)], RENAMED_AT, SECOND_BATCH_DATE
        ),
        make_order("long ago", date=OLD_TIMESTAMP, written=SECOND_BATCH_DATE),
        make_order(
            "cancelled later",
            [make_item("p3", 100)],
            DAY_5,
            SECOND_BATCH_DATE,
            "CANCELLED",
            user="u2",
        ),
    ],
    "bonus_outbox": [
        make_transaction(11, "before its event", ("p2", 0, 0), date=DAY_3)
    ],
    "delivery_feed": [
        make_delivery(5, "d1", "o1", SECOND_BATCH_DATE, rate=1, tip_sum=500),
        make_delivery(
            6,
            "d5",
            "at the rename",
            SECOND_BATCH_DATE,
            order_ts=RENAMED_AT,
            delivery_ts="2024-03-20 12:30:00",
            rate=1,
        ),
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load both batches, snapshotting the tables after the first and retrying the second after a simulated failure."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    run_loads(warehouse, ALL_LOADS, create_sources(spark, **FIRST_BATCH))
    first_batch_snapshots = {
        table: warehouse.read(table) for table in jobs.get_all_tables()
    }
    run_with_simulated_failure(
        warehouse,
        ALL_LOADS,
        create_sources(spark, **SECOND_BATCH),
        before_cursor_of=headers.ORDERS,
    )
    run_loads(warehouse, ALL_LOADS, create_sources(spark, **SECOND_BATCH))
    return SimpleNamespace(
        warehouse=warehouse, first=first_batch_snapshots, read=warehouse.read
    )


def to_decimals(*strings):
    return tuple(map(Decimal, strings))


def test_settlement_rounds_each_line_then_rounds_fee_once(loaded):
    settlement_df = loaded.first[tables.SETTLEMENT].filter(
        "settlement_date = '2024-03-01'"
    )
    expected_measures = to_decimals("3250.34", "10.02", "157.50", "812.59", "2427.74")
    assert values(settlement_df) == [
        ("r1", date(2024, 3, 1), "Old Oven", 2, *expected_measures, False)
    ]


def test_ledger_includes_cancelled_orders_and_excludes_orders_without_event(loaded):
    expected_measures = to_decimals(
        "3350.38", "4.67", "837.60", "590.02", "30.10", "618.62"
    )
    assert values(loaded.first[tables.COURIER_LEDGER]) == [
        ("c1", 2024, 3, "Cy", 3, *expected_measures, False)
    ]


def test_ledger_recomputes_month_with_latest_name_on_late_rating_and_ignores_correction(
    loaded,
):
    ledger = loaded.read(tables.COURIER_LEDGER)
    monthly_rows = values(
        ledger, "courier_name", "rate_avg", "courier_order_sum", "courier_tips_sum"
    )
    assert monthly_rows == [("Cyril", *to_decimals("3.75", "450.02", "30.10"))]


def test_pending_orders_load_when_late_dimension_arrives(loaded):
    assert values(loaded.first[headers.PENDING_ORDERS], "order_key", "missing") == [
        ("before its restaurant", ["restaurant"]),
        ("before its user", ["user"]),
        ("open alone", ["time"]),
    ]
    assert values(loaded.read(headers.PENDING_ORDERS), "order_key") == [("open alone",)]


def test_sales_load_regardless_of_input_arrival_order(loaded):
    new_sales = loaded.read(tables.FCT_SALES).exceptAll(loaded.first[tables.FCT_SALES])
    assert values(new_sales, "order_key", "product_version", "price") == [
        ("at the rename", 1, 120),
        ("before its event", 1, Decimal("50.02")),
        ("before its restaurant", 1, 40),
        ("before its user", 1, Decimal("50.02")),
    ]


def test_older_order_backdates_first_version_and_preserves_surrogate_key(loaded):
    [(first_version_sk,)] = values(loaded.first[tables.DM_RESTAURANTS], "restaurant_sk")
    version_df = loaded.read(tables.DM_RESTAURANTS).filter(
        f"restaurant_sk = '{first_version_sk}'"
    )
    assert values(version_df, "version_no", "active_from", "active_to") == [
        (1, parse_ts(OLD_TIMESTAMP), parse_ts(RENAMED_AT))
    ]


def test_headers_use_point_in_time_version_and_update_only_status(loaded):
    headers_by_key = {
        key: fields
        for key, *fields in values(
            loaded.read(tables.DM_ORDERS), *tables.DM_ORDERS.columns
        )
    }
    assert headers_by_key["at the rename"][:3] == ["u1", "r1", 2]
    assert headers_by_key["long ago"][:3] == ["u1", "r1", 1]
    assert headers_by_key["open at noon"][4] == "OPEN"
    assert headers_by_key["cancelled later"][:5] == [
        "u1",
        "r1",
        1,
        parse_ts(DAY_5),
        "CANCELLED",
    ]


def test_daily_settlement_keeps_values_and_is_marked_stale_when_only_order_is_cancelled(
    loaded,
):
    stale_df = loaded.read(tables.SETTLEMENT).filter("is_stale")
    assert values(
        stale_df, "restaurant_id", "settlement_date", "restaurant_reward_sum"
    ) == [("r1", date(2024, 3, 5), 75)]


def test_rerun_and_full_refresh_write_no_new_batches_after_compaction(loaded):
    def get_last_batches():
        return [
            loaded.warehouse.open(table).last_batch for table in jobs.get_all_tables()
        ]

    batches_before = get_last_batches()
    cli.main(["compact", "--warehouse", loaded.warehouse.root])
    run_loads(
        loaded.warehouse,
        ALL_LOADS,
        create_sources(loaded.warehouse.spark, **SECOND_BATCH),
    )
    run_loads(loaded.warehouse, marts.LOADS, settings=Settings(full_refresh=True))
    assert get_last_batches() == batches_before


def test_export_overwrites_previous_export(loaded, tmp_path):
    exports = [
        export_wide_sales(StoredStarSchema(loaded.warehouse), str(tmp_path))
        for _ in range(2)
    ]
    assert exports[1].count() == loaded.read(tables.FCT_SALES).count()
    assert all("order_month=2024-03-01" in path for path in exports[1].inputFiles())


def test_cli_reports_from_stored_warehouse(loaded, tmp_path, capsys):
    warehouse_args = ["--warehouse", loaded.warehouse.root]
    cli.main(
        ["report", "order-outcomes", "--output", str(tmp_path / "out"), *warehouse_args]
    )
    outcomes = dict(
        values(
            loaded.warehouse.spark.read.parquet(str(tmp_path / "out")),
            "order_key",
            "outcome",
        )
    )
    expected = {
        "o1": "settled",
        "o3": "not_closed",
        "no event": "no_lines",
        "paid in bonuses": "day_rejected",
    }
    assert expected.items() <= outcomes.items()
    cli.main(["status", "payables", *warehouse_args])
    assert "dm_courier_ledger" in capsys.readouterr().out


def test_payout_tiers_use_unrounded_average_rating_and_configured_tariff(spark):
    ratings = {
        "a": ["3.99"],
        "b": ["4"],
        "c": ["4", "5"],
        "d": ["4.89", "4.9"],
        "e": ["4.9"],
    }
    totals = to_decimals("1000", "5000")
    rows = [
        (key, Decimal(rating), total)
        for key in ratings
        for rating, total in zip(ratings[key] * 2, totals)
    ]
    deliveries = create_df(
        spark, "courier_id string, rate decimal(4,2), order_total decimal(24,2)", rows
    ).selectExpr(
        "*",
        "DATE '2024-03-01' AS order_month",
        "1 AS courier_version",
        "10.00 AS tip_sum",
    )
    courier_rows = [(key, 1, key) for key in ratings]
    couriers = create_df(
        spark, "courier_id string, version_no int, courier_name string", courier_rows
    )

    def compute_payouts(tariff):
        return values(
            marts.courier_ledger(deliveries, couriers, tariff),
            "rate_avg",
            "courier_reward_sum",
        )

    expected_default_payouts = [
        ("3.99", "369"),
        ("4", "519"),
        ("4.5", "594"),
        ("4.9", "594"),
        ("4.9", "719"),
    ]
    assert compute_payouts(Tariff()) == [
        to_decimals(*row) for row in expected_default_payouts
    ]
    flat_tariff = replace(Tariff(), tip_share=Decimal(1), tiers=Tariff().tiers[:1])
    assert {reward for _, reward in compute_payouts(flat_tariff)} == {370}
