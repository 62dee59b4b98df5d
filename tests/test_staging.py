"""Tests for cursors, quarantine and strict mode in the staging loads."""

import json
from datetime import timedelta

import pytest

from larder.operators.constraints import ConstraintViolationError
from larder.warehouse import dimensions, parsing, staging, tables
from larder.warehouse.jobs import run_loads
from larder.warehouse.settings import Settings
from larder.warehouse.tables import build_quarantine_table
from tests.rows import (
    make_courier,
    make_delivery,
    make_event,
    make_order,
    record,
    source,
    create_sources,
    make_user,
    values,
)


def run(warehouse, load, rows, **settings):
    return load.run(
        warehouse, source(warehouse.spark, load.source, rows), Settings(**settings)
    )


def test_capped_load_paginates_through_rows_with_same_timestamp(warehouse):
    orders = [
        make_order(key, written="2024-03-01 12:00:00.000001")
        for key in ("", "a", "b'", "c", "d")
    ]
    assert [
        run(warehouse, staging.ORDERS, orders, batch_cap=2).inserted for _ in range(4)
    ] == [2, 2, 1, 0]


def test_load_compacts_target_table_when_configured(warehouse):
    for event_id in range(3):
        run(warehouse, staging.EVENTS, [make_event(event_id, "{}")], compact_after=2)
    stored_table = warehouse.open(tables.STG_EVENTS)
    assert (len(stored_table.batches), values(stored_table.read(after=1), "id")) == (
        1,
        [(1,), (2,)],
    )


def test_empty_run_leaves_table_and_cursor_unchanged(warehouse):
    events = [make_event(event_id, "{}") for event_id in (-1, 0, 7)]
    assert [run(warehouse, staging.EVENTS, events).rows_read for _ in range(2)] == [
        2,
        0,
    ]
    assert warehouse.open(tables.STG_EVENTS).last_batch == 1
    assert values(warehouse.cursors()) == [
        ("stg_bonus_events", '{"last_loaded_id": 7}')
    ]
    assert values(warehouse.audit(), "run_no", "inserted", "rows_stored") == [
        (1, 2, 2),
        (2, 0, 2),
    ]


@pytest.mark.parametrize("batch_cap", [None, 1])
def test_quarantined_document_does_not_advance_cursor(warehouse, batch_cap):
    invalid_orders = [
        make_order("x" * 101, written=update_ts)
        for update_ts in ("2024-02-01", "2099-01-01")
    ]
    orders = [make_order("o1", written="2024-01-01"), *invalid_orders]
    run(warehouse, staging.ORDERS, orders, batch_cap=batch_cap)
    assert (
        staging.ORDERS.cursor(warehouse)["last_loaded_ts"]
        == "2024-01-01 00:00:00.000000"
    )
    run(
        warehouse,
        staging.ORDERS,
        [*orders, make_order("o2", written="2024-03-01")],
        batch_cap=batch_cap,
    )
    assert values(warehouse.read(tables.STG_ORDERS), "object_id") == [("o1",), ("o2",)]
    assert warehouse.open(build_quarantine_table(tables.STG_ORDERS)).row_count == 2


def test_audit_counts_only_new_rows_after_compaction(warehouse):
    run(
        warehouse,
        staging.EVENTS,
        [make_event(event_id, "{}") for event_id in range(100)],
    )
    assert parsing.TRANSACTIONS.run(warehouse).rows_read == 100
    run(warehouse, staging.EVENTS, [make_event(100, "{}")], compact_after=1)
    assert parsing.TRANSACTIONS.run(warehouse).rows_read == 1


def test_quarantine_stores_row_and_violated_rule_once_across_reruns(warehouse):
    # The second payload is intentionally truncated.
    feed = [
        make_courier(1, "c1", "Cy"),
        record(2, '{"_id": "c'),
        make_courier(3, None, "Di"),
    ]
    for _ in range(2):
        run(warehouse, staging.COURIERS, feed)
    quarantined_rows = values(
        warehouse.read(build_quarantine_table(tables.STG_COURIERS)), "rule", "record"
    )
    assert [(rule, json.loads(row)["payload"]) for rule, row in quarantined_rows] == [
        ("broken_json", feed[1]["payload"]),
        ("courier_id_null", feed[2]["payload"]),
    ]


def test_staging_handles_out_of_order_feed_records(warehouse, any_size):
    for seq, name in [(1, "A"), (3, "A"), (2, "B")]:
        staging.COURIERS.stage(
            warehouse,
            source(warehouse.spark, "courier_feed", [make_courier(seq, "c1", name)]),
        )
    assert values(warehouse.read(tables.STG_COURIERS)) == [
        ("c1", '{"_id": "c1", "name": "A"}', 3)
    ]


def test_lookback_skips_only_orders_before_window_and_never_rewinds_cursor(warehouse):
    initial_feed = [make_delivery(1, "newest", "o", order_ts="2024-03-10 02:30:00")]
    late_feed = [
        make_delivery(2, "in time", "o", "2024-03-20", order_ts="2024-03-09 02:30:00"),
        make_delivery(
            3, "too late", "o", "2024-03-20", order_ts="2024-03-09 02:29:59.999999"
        ),
    ]
    for feed in (initial_feed, late_feed):
        run(warehouse, staging.DELIVERIES, feed, lookback=timedelta(days=1))
    assert values(warehouse.read(tables.STG_DELIVERIES), "object_id") == [
        ("in time",),
        ("newest",),
    ]
    assert (
        staging.DELIVERIES.cursor(warehouse)["last_loaded_ts"]
        == "2024-03-10 02:30:00.000000"
    )


def test_strict_mode_failure_writes_nothing_and_blocks_only_downstream_loads(warehouse):
    sources = create_sources(
        warehouse.spark,
        courier_feed=[make_courier(1, "c1", "Cy"), make_courier(2, None, "Di")],
        user_docs=[make_user("u1"), make_user("u2", name=None)],
    )
    loads = [staging.COURIERS, staging.USERS, dimensions.COURIERS, dimensions.USERS]
    with pytest.raises(
        ExceptionGroup, match="stg_couriers, dim_couriers, dim_users"
    ) as exc_info:
        run_loads(warehouse, loads, sources, Settings(strict=True))
    assert [(type(error), error.broken) for error in exc_info.value.exceptions] == [
        (ConstraintViolationError, {"courier_id_null": 1}),
        (ConstraintViolationError, {"name_null": 1}),
    ]
    assert [warehouse.open(load.target).row_count for load in loads] == [0, 2, 0, 0]
    assert values(warehouse.cursors(), "workflow_key") == [("stg_users",)]
