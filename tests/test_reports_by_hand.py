"""Tests for reports and data quality checks against hand-calculated results for a few orders."""

from decimal import Decimal

import pytest

from larder.quality import checks, profile, reconcile
from larder.reports import customers, payouts, sales
from larder.sources import pages
from larder.sources.delivery_service import read_courier_snapshots
from larder.sources.records import summarize_order_versions
from larder.storage.schema import to_ddl
from larder.warehouse import tables
from larder.warehouse.star import DerivedStar
from tests.rows import (
    DEFAULT_TIMESTAMP,
    parse_ts,
    make_courier,
    make_delivery,
    create_df,
    make_item,
    make_order,
    make_restaurant,
    source,
    create_sources,
    make_transaction,
    make_user,
    values,
)
from tests.test_connectors import write_pages

DECEMBER = "2023-12-05 12:00:00"
JANUARY = "2024-01-05 12:00:00"
NEXT_DAY = "2024-01-06 12:00:00"


def format_rows(df) -> list[str]:
    """Format each row as space-separated values, stripping trailing zeros from decimals."""
    return [
        " ".join(
            f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)
            for value in row
        )
        for row in values(df)
    ]


@pytest.fixture(scope="module")
def star(spark):
    """Build a small star schema in which `o2` has two deliveries.

    The soup's dimension price stays at 1000 until `o5` is written, the day after it was sold at 1200.
    """
    sources = create_sources(
        spark,
        user_docs=[make_user("u1"), make_user("u2")],
        restaurant_docs=[
            make_restaurant("r1", "Oven", "2023-01-01"),
            make_restaurant("r1", "Hearth", NEXT_DAY),
        ],
        courier_feed=[make_courier(1, "c1", "Cy"), make_courier(2, "c2", "Di")],
        order_docs=[
            make_order("o1", [make_item("soup", 1000)], DECEMBER),
            make_order(
                "o2",
                [make_item("soup", 1000, 2), make_item("pie", 500, 4, "Pie")],
                JANUARY,
            ),
            make_order(
                "o3", [make_item("tea", "0.02", name="Tea")], NEXT_DAY, user="u2"
            ),
            make_order("o4", [make_item("soup", 1000)], NEXT_DAY, status="CANCELLED"),
            make_order(
                "o5", [make_item("soup", 1200, 3)], DEFAULT_TIMESTAMP, "2024-03-02"
            ),
        ],
        bonus_outbox=[
            make_transaction(1, "o1", ("soup", 0, 50), date=DECEMBER),
            make_transaction(2, "o2", ("soup", 80, 0), ("pie", 0, 10), date=JANUARY),
            make_transaction(3, "o3", ("tea", 0, 0), date=NEXT_DAY),
            make_transaction(4, "o4", ("soup", 9, 9), date=NEXT_DAY),
            make_transaction(5, "o5", ("soup", 0, 30)),
        ],
        delivery_feed=[
            make_delivery(1, "d1", "o2", rate=5, tip_sum=10.1),
            make_delivery(2, "d2", "o2", rate=3, courier_id="c2", delivery_ts=JANUARY),
            make_delivery(3, "d3", "o4", rate=4),
        ],
    )
    return DerivedStar(spark, sources)


def test_courier_order_pay(star):
    assert format_rows(payouts.compute_courier_order_pay(star)) == [
        "d1 o2 c1 2024-01-01 4000 3 320 False 9.595",
        "d2 o2 c2 2024-01-01 4000 1 200 False 0",
        "d3 o4 c1 2024-01-01 1000 3 175 True 0",
    ]


def test_double_pay_counts_later_delivery_as_overpayment(star):
    assert format_rows(payouts.compute_courier_double_pay(star)) == [
        "2024-01-01 1 2 520 320 695"
    ]


def test_margin_deducts_courier_pay_for_duplicate_deliveries_and_cancelled_orders(star):
    assert format_rows(payouts.compute_monthly_platform_margin(star)) == [
        "r1 2023-12-01 1 250 0 0 250",
        "r1 2024-01-01 2 1000.01 695 175 305.01",
        "r1 2024-03-01 1 900 0 0 900",
    ]


def test_statements_include_previous_month_across_year_boundary_but_not_gaps(star):
    assert format_rows(payouts.build_restaurant_monthly_statement(star)) == [
        "r1 2023-12-01 Oven 1 1 1000 250 750 750 None",
        "r1 2024-01-01 Hearth 2 2 4000.02 1000.01 2920.02 2920.02 750",
        "r1 2024-03-01 Hearth 1 1 3600 900 2700 5620.02 None",
    ]


def test_top_products_break_ties_by_id(star):
    assert format_rows(sales.get_monthly_top_products(star, places=2)) == [
        "r1 2023-12-01 1 soup Soup 1000 1 1",
        "r1 2024-01-01 1 pie Pie 2000 4 1",
        "r1 2024-01-01 2 soup Soup 2000 2 1",
        "r1 2024-03-01 1 soup Soup 3600 3 1",
    ]


def test_order_introducing_new_price_joins_to_previous_version(star):
    assert format_rows(sales.find_price_version_mismatches(star)) == [
        "r1 soup 1 1000 4 1 600"
    ]


def test_bonus_balances_can_be_negative(star):
    assert format_rows(customers.compute_bonus_balance_history(star)) == [
        "u1 2023-12-05 50 0 50 50",
        "u1 2024-01-05 10 80 -20 -20",
        "u1 2024-03-01 30 0 10 -20",
        "u2 2024-01-06 0 0 0 0",
    ]


def test_cohort_retention_uses_calendar_months(star):
    assert format_rows(customers.compute_user_cohort_retention(star)) == [
        "2023-12-01 0 1 1 1 1.0",
        "2023-12-01 1 1 1 1 1.0",
        "2023-12-01 3 1 1 1 1.0",
        "2024-01-01 0 1 1 1 1.0",
    ]


def test_settlement_differences_are_rebuilt_minus_stored(star):
    amounts_by_day = {
        "2023-12-05": (1000, 0, 50, 250, 750),
        "2023-12-06": (4, 0, 0, 1, 3),
        "2024-01-05": (2000, 80, 0, 500, 1420),
        "2024-03-01": (3600, 0, 30, 900, 2700),
    }
    stored_rows = [
        ("r1", parse_ts(day).date(), "any name", 1, *map(Decimal, amounts), False)
        for day, amounts in amounts_by_day.items()
    ]
    assert format_rows(
        reconcile.find_settlement_differences(
            create_df(star.spark, to_ddl(tables.SETTLEMENT.columns), stored_rows), star
        )
    ) == [
        "r1 2023-12-06 only_kept 3 None -1 -4 0 0 -1 -3",
        "r1 2024-01-05 changed 1420 2920 0 2000 0 10 500 1500",
        "r1 2024-01-06 only_rebuilt None 0.02 1 0.02 0 0 0.01 0.02",
    ]


def test_delivery_lag_is_measured_against_earlier_polls_only(spark):
    deliveries = [
        make_delivery(1, "first", "o", "2024-03-10", order_ts="2024-03-09 12:00:00"),
        make_delivery(
            2, "same poll", "o", "2024-03-10", order_ts="2024-03-01 12:00:00"
        ),
        make_delivery(
            3, "same poll", "o", "2024-03-11", order_ts="2024-03-01 12:00:00"
        ),
        make_delivery(4, "an hour", "o", "2024-03-11", order_ts="2024-03-09 11:00:00"),
        make_delivery(
            5, "two days", "o", "2024-03-11", order_ts="2024-03-07 11:59:59.5"
        ),
        make_delivery(6, "on time", "o", "2024-03-11", order_ts="2024-03-09 12:00:00"),
    ]
    lag_df = profile.compute_delivery_lag(source(spark, "delivery_feed", deliveries))
    assert format_rows(lag_df) == [
        "2024-03-10 2 0 0 0 0 0",
        "2024-03-11 3 2 1 1 0 172800",
    ]


def test_change_detection_ignores_duplicates_and_notes_but_distinguishes_null_from_empty_array(
    spark,
):
    versions = [
        make_order("o", [], written="2024-03-01", status="OPEN"),
        make_order("o", [], written="2024-03-02", status="OPEN", note="ring twice"),
        *[make_order("o", None, written="2024-03-03")] * 2,
        make_order("o", None, written="2024-03-04", user=None),
    ]
    assert format_rows(
        profile.detect_order_changes(source(spark, "order_docs", versions))
    ) == [
        "o 2024-03-03 00:00:00 2024-03-02 00:00:00 OPEN CLOSED True False False False True",
        "o 2024-03-04 00:00:00 2024-03-03 00:00:00 CLOSED CLOSED False False True False False",
    ]


def test_order_rules_apply_to_latest_version_after_rounding(spark):
    orders = [
        make_order("mended", status=None, written="2024-01-01"),
        make_order("mended", [make_item("", "-0.004", "-0.4")]),
        make_order(
            "bad",
            [make_item("p", "-0.005", "-0.5"), make_item(None, 1)],
            "2021-12-31 23:59:59",
            DEFAULT_TIMESTAMP,
            restaurant=None,
        ),
    ]
    assert format_rows(
        checks.find_order_violations(source(spark, "order_docs", orders))
    ) == [
        "bad 0 restaurant_null",
        "bad 0 year_range",
        "bad 1 count_negative",
        "bad 1 price_negative",
        "bad 2 product_id_null",
    ]


def test_bonus_line_reconciliation_reports_first_mismatch_per_product(spark):
    items = [
        make_item(product_id, 1)
        for product_id in ("fine", "unpaid", "twice", "twice", "misdated", None)
    ]
    events = [
        make_transaction(1, "o", ("fine", 0, 0), ("twice", 0, 0), ("extra", 0, 0)),
        make_transaction(
            2, "o", ("misdated", 0, 0), date=DEFAULT_TIMESTAMP.replace(" ", "T")
        ),
    ]
    orders_df = source(
        spark,
        "order_docs",
        [make_order("o", items), make_order("open", items, status="OPEN")],
    )
    assert format_rows(
        reconcile.find_bonus_line_mismatches(
            orders_df, source(spark, "bonus_outbox", events)
        )
    ) == [
        "o extra 0 1 1 no_item",
        "o misdated 1 1 0 date_mismatch",
        "o twice 2 1 1 repeated",
        "o unpaid 1 0 0 no_payment",
    ]


def test_deliveries_are_reconciled_by_distinct_ids(spark):
    orders = [
        *map(make_order, ("fine", "forgotten", "twice")),
        make_order("open", status=None),
        make_order("idle", status="OPEN"),
    ]
    delivery_order_pairs = [
        ("d1", "fine"),
        ("d1", "fine"),
        ("d2", "twice"),
        ("d3", "twice"),
        ("d4", "open"),
        ("d5", "ghost"),
    ]
    feed_df = source(
        spark,
        "delivery_feed",
        [make_delivery(seq, *pair) for seq, pair in enumerate(delivery_order_pairs)],
    )
    assert format_rows(
        reconcile.find_order_delivery_mismatches(
            source(spark, "order_docs", orders), feed_df
        )
    ) == [
        "forgotten CLOSED 0 0 not_delivered",
        "ghost None 1 1 unknown_order",
        "open None 1 1 not_closed",
        "twice CLOSED 2 1 several_deliveries",
    ]


def test_order_summaries_have_one_row_per_distinct_version(spark):
    versions = [
        *[make_order("a", [make_item("p", 2), None, make_item("q", 7)])] * 2,
        make_order("b", None),
    ]
    summaries_df = summarize_order_versions(source(spark, "order_docs", versions))
    assert values(summaries_df, "order_key", "item_count", "max_price") == [
        ("a", 3, 7),
        ("b", None, None),
    ]


def test_reads_all_saved_courier_snapshots(spark, tmp_path):
    fetcher = pages.FilePageFetcher(str(tmp_path))
    payloads = ['{"_id": "c1", "name": "Cy"}', '{"_id": "c2"}']
    for poll_ts, records in ((JANUARY, payloads), (DEFAULT_TIMESTAMP, payloads[1:])):
        write_pages(
            fetcher, {"sort_field": "id", "snapshot": poll_ts}, records, page_size=1
        )
    polls_df = create_df(
        spark,
        "fetched_at timestamp_ntz",
        zip(map(parse_ts, (JANUARY, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP))),
    )
    assert format_rows(
        read_courier_snapshots(polls_df, fetcher, page_size=1, readers=2)
    ) == [
        f"{JANUARY} 0 0 c1 Cy",
        f"{JANUARY} 1 1 c2 None",
        f"{DEFAULT_TIMESTAMP} 0 0 c2 None",
    ]
