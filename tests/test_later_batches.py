"""Tests for incremental batch reads and writes, including out-of-order load execution."""

import re
from types import SimpleNamespace

import pytest

from larder.warehouse import dimensions, facts, headers, marts, parsing, staging, tables
from larder.warehouse.jobs import ALL_LOADS, run_loads, with_upstream
from larder.warehouse.load import RunContext
from larder.warehouse.settings import Settings
from larder.warehouse.store import Warehouse
from larder.warehouse.tables import build_quarantine_table
from tests.rows import (
    make_courier,
    make_delivery,
    make_item,
    make_order,
    make_restaurant,
    source,
    create_sources,
    make_transaction,
    make_user,
    values,
)

JANUARY, FEBRUARY, MARCH = (f"2024-0{month}-05 12:00:00" for month in (1, 2, 3))
SECOND_BATCH_DATE = "2024-04-01"

# The restaurant's first version postdates its first order, which is the only order with the old price.
FIRST_BATCH = {
    "user_docs": [make_user("u1")],
    "restaurant_docs": [make_restaurant("r1", "Oven", "2024-01-20")],
    "courier_feed": [make_courier(1, "c1", "Cy"), make_courier(2, "c2", "Di")],
    "order_docs": [
        make_order("o1", [make_item("p1", 1000)], JANUARY),
        make_order("o2", [make_item("p1", 2000)], FEBRUARY),
        make_order("o3", [make_item("p1", 2000)], MARCH),
        make_order(
            "o4", [make_item("p1", 2000), make_item("p2", 5, quantity=-1)], MARCH
        ),
    ],
    "bonus_outbox": [
        make_transaction(
            event_id, f"o{event_id}", ("p1", 0, 0), ("stray", -1, 0), date=date
        )
        for event_id, date in enumerate((JANUARY, FEBRUARY, MARCH), start=1)
    ],
    "delivery_feed": [
        make_delivery(1, "d1", "o1"),
        make_delivery(2, "d2", "o3"),
        make_delivery(3, "d3", "o3", courier_id="c2"),
        make_delivery(4, "d4", "unknown", tip_sum=-1),
    ],
}
SECOND_BATCH = {
    "bonus_outbox": [make_transaction(4, "o4", ("p1", 0, 0), ("p2", 0, 0), date=MARCH)],
    "delivery_feed": [
        make_delivery(5, "d5", "o4", SECOND_BATCH_DATE, courier_id="c2", rate=1)
    ],
}
COMPARED_TABLES = (
    tables.DM_PRODUCTS,
    tables.FCT_SALES,
    tables.FCT_DELIVERIES,
    tables.SETTLEMENT,
    tables.COURIER_LEDGER,
)


@pytest.fixture(scope="module")
def ordered(spark, tmp_path_factory):
    """Load two batches, capturing the rows after the strict first run and the run contexts before the second fact load."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    run_loads(
        warehouse,
        ALL_LOADS,
        create_sources(spark, **FIRST_BATCH),
        Settings(strict=True),
    )
    first_run_rows = [values(warehouse.read(table)) for table in COMPARED_TABLES]
    upstream_loads = [
        load for load in ALL_LOADS if load not in facts.LOADS + marts.LOADS
    ]
    run_loads(warehouse, upstream_loads, create_sources(spark, **SECOND_BATCH))
    contexts = {
        load.name: RunContext(warehouse, load, Settings()) for load in facts.LOADS
    }
    reports = {
        report.load_name: report
        for report in run_loads(warehouse, facts.LOADS + marts.LOADS)
    }
    return SimpleNamespace(
        first=first_run_rows, runs=contexts, reports=reports, warehouse=warehouse
    )


def test_out_of_order_loads_match_ordered_run(ordered, warehouse):
    sources = create_sources(warehouse.spark, **FIRST_BATCH)
    run_loads(warehouse, staging.LOADS, sources)
    restaurants = dimensions.RESTAURANTS
    products = dimensions.PRODUCTS
    for load in (
        restaurants,
        parsing.ORDERS,
        parsing.TRANSACTIONS,
        products,
        facts.SALES,
        restaurants,
        products,
    ):
        load.run(warehouse)
    run_loads(warehouse, [load for load in ALL_LOADS if load not in staging.LOADS])
    assert values(warehouse.read(tables.DM_PRODUCTS), "product_price") == [
        (5,),
        (1000,),
        (2000,),
    ]
    assert [values(warehouse.read(table)) for table in COMPARED_TABLES] == ordered.first


def test_late_arriving_price_change_is_quarantined(warehouse):
    run_loads(
        warehouse,
        with_upstream(dimensions.PRODUCTS),
        create_sources(warehouse.spark, **FIRST_BATCH),
    )
    late_orders = [
        make_order("agrees", [make_item("p1", 1000)], "2024-01-10 12:00:00"),
        make_order("differs", [make_item("p1", 1)], "2024-01-11 12:00:00"),
    ]
    staging.ORDERS.stage(warehouse, source(warehouse.spark, "order_docs", late_orders))
    run_loads(warehouse, [parsing.ORDERS, dimensions.RESTAURANTS, dimensions.PRODUCTS])
    quarantine_df = warehouse.read(build_quarantine_table(tables.DM_PRODUCTS))
    assert values(quarantine_df, "rule", "get_json_object(record, '$.order_key')") == [
        ("too_late", "differs")
    ]


def test_invalid_item_is_quarantined_only_after_its_event_arrives(ordered):
    quarantine_df = ordered.warehouse.read(build_quarantine_table(tables.FCT_SALES))
    assert values(quarantine_df, "rule", "get_json_object(record, '$.product_id')") == [
        ("count_negative", "p2"),
        ("total_sum_negative", "p2"),
    ]


def test_late_rating_recomputes_only_affected_courier_month(ordered):
    report = ordered.reports[marts.COURIER_LEDGER.name]
    assert (report.updated, report.unchanged, report.rows_stored) == (1, 0, 3)


def test_late_sale_or_cancellation_recomputes_only_affected_restaurant_day(warehouse):
    loads = with_upstream(marts.SETTLEMENT)
    names = ("untouched", "cancelled", "late")
    first_batch = create_sources(
        warehouse.spark,
        user_docs=[make_user("u1")],
        restaurant_docs=[make_restaurant(name, "Oven") for name in names],
        order_docs=[
            make_order(name, [make_item("p1", 1000)], MARCH, restaurant=name)
            for name in names
        ],
        bonus_outbox=[
            make_transaction(i, names[i], ("p1", 0, 0), date=MARCH) for i in (0, 1)
        ],
    )
    second_batch = create_sources(
        warehouse.spark,
        order_docs=[
            make_order(
                "cancelled",
                [make_item("p1", 1000)],
                MARCH,
                SECOND_BATCH_DATE,
                "CANCELLED",
                restaurant="cancelled",
            )
        ],
        bonus_outbox=[make_transaction(2, "late", ("p1", 0, 0), date=MARCH)],
    )
    run_loads(warehouse, loads, first_batch)
    report = run_loads(warehouse, loads, second_batch)[-1]
    assert (report.inserted, report.updated, report.unchanged) == (1, 1, 0)
    stored_rows = values(warehouse.read(tables.SETTLEMENT), "restaurant_id", "is_stale")
    assert stored_rows == [("cancelled", True), ("late", False), ("untouched", False)]


def test_timestamp_lookup_prunes_partitions_to_batch_months(ordered, capsys):
    batch_df = ordered.warehouse.read(tables.ORDER_RECORDS).filter("order_key = 'o2'")
    timestamps_df = dimensions.read_stored_timestamps(
        RunContext(ordered.warehouse, headers.ORDERS, Settings()), batch_df, "order_ts"
    )
    assert values(timestamps_df, "CAST(ts AS string)") == [(FEBRUARY,)]
    timestamps_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*make_date\(year.* = 2024-02-01", capsys.readouterr().out
    )


@pytest.mark.parametrize("load", facts.LOADS, ids=lambda load: load.name)
def test_fact_lookups_prune_partitions_to_batch_months(
    ordered, load, monkeypatch, capsys
):
    context, lookups = ordered.runs[load.name], {}

    def spy_lookup(table, *args, **kwargs):
        lookups[table] = RunContext.lookup(context, table, *args, **kwargs)
        return lookups[table]

    monkeypatch.setattr(context, "lookup", spy_lookup)
    load.build(context)
    partitioned_tables = [
        table
        for table in lookups
        if table.partition_by and table is not tables.DM_ORDERS
    ]
    assert load.target in partitioned_tables
    for table in partitioned_tables:
        lookups[table].explain("formatted")
        assert re.search(
            r"PartitionFilters: \[.*order_month#\d+ = 2024-03-01",
            capsys.readouterr().out,
        )
