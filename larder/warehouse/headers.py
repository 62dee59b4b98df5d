"""Order and delivery headers: the dimensions that link a fact to its user, restaurant, courier and timestamp.

Records with late-arriving dimensions are kept in a pending table, with the unresolved lookups listed
in `missing`. They are retried as soon as one of those dimensions receives a matching row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.times import month_start
from larder.operators.constraints import filter_valid_rows
from larder.operators.dedupe import first_per_key, deduplicate_repeated_keys
from larder.operators.joins import broadcast_if_few_rows
from larder.operators.merge import insert_absent, merge_mostly_new, upsert
from larder.operators.pending import (
    filter_pending_rows,
    filter_ready_rows,
    with_missing_lookups,
)
from larder.operators.sieve import flag_dense_matches
from larder.operators.temporal import join_version_at
from larder.storage.schema import ForeignKey
from larder.storage.scratch import stash
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput, Rejects
from larder.warehouse.dimensions import read_stored_timestamps
from larder.warehouse.load import Load, RunContext, PendingPolicy
from larder.warehouse.tables import build_pending_table

ORDER_RULES = {"status_null": "order_status IS NULL"}
PENDING_ORDERS = build_pending_table(
    tables.DM_ORDERS,
    tables.ORDER_RECORDS,
    "user_id",
    "restaurant_id",
    "order_ts",
    "order_status",
)
PENDING_DELIVERIES = build_pending_table(
    tables.DM_DELIVERIES, tables.DELIVERY_RECORDS, "courier_id", "delivery_ts"
)


def resolve_orders(
    orders: DataFrame, users: DataFrame, timestamps: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Look up each valid order's user, timestamp, and restaurant version at order time.

    Only finished orders and deliveries populate the time dimension, so an unfinished order normally stays pending.
    """
    with_user = flag_dense_matches(
        filter_valid_rows(orders, ORDER_RULES), users.select("user_id"), "user_found"
    )
    with_time = flag_dense_matches(
        with_user, timestamps.selectExpr("ts AS order_ts"), "time_found"
    )
    restaurants = broadcast_if_few_rows(restaurants)
    joined = join_version_at(
        with_time,
        restaurants,
        ["restaurant_id"],
        "order_ts",
        restaurant_version="version_no",
    )
    resolved = with_missing_lookups(
        joined, user="user_found", time="time_found", restaurant="restaurant_version"
    )
    return resolved.select(
        *PENDING_ORDERS.columns,
        "restaurant_version",
        month_start("order_ts").alias("order_month")
    )


def get_order_rejects(orders: DataFrame) -> Rejects:
    return Rejects(orders, ORDER_RULES, ["order_key", "update_ts"])


def load_orders(run: RunContext) -> LoadOutput:
    new_orders = run.new(tables.ORDER_RECORDS)
    batch = run.with_woken(new_orders)
    resolved = stash(
        resolve_orders(
            batch,
            run.lookup(tables.DM_USERS, batch, "user_id"),
            read_stored_timestamps(run, batch, "order_ts"),
            run.all(tables.DM_RESTAURANTS),
        )
    )
    stored = run.lookup(tables.DM_ORDERS, filter_ready_rows(resolved), "order_key")
    return LoadOutput(
        merge_mostly_new(
            upsert,
            stored,
            filter_ready_rows(resolved),
            ["order_key"],
            update=["order_status"],
        ),
        [get_order_rejects(new_orders)],
        also=run.hold(filter_pending_rows(resolved), tried=batch),
    )


ORDERS = Load(
    "dim_orders",
    tables.DM_ORDERS,
    load_orders,
    reads=(tables.ORDER_RECORDS,),
    looks_up=(tables.DM_USERS, tables.DM_TIMESTAMPS, tables.DM_RESTAURANTS),
    waiting=PendingPolicy(
        PENDING_ORDERS,
        {
            "user": ForeignKey(tables.DM_USERS, ("user_id",)),
            "time": ForeignKey(tables.DM_TIMESTAMPS, ("order_ts",)),
            "restaurant": ForeignKey(tables.DM_RESTAURANTS, ("restaurant_id",)),
        },
    ),
)


def resolve_deliveries(
    records: DataFrame, timestamps: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Look up each delivery record's timestamp and its courier version at delivery time."""
    with_time = flag_dense_matches(
        records, timestamps.selectExpr("ts AS delivery_ts"), "time_found"
    )
    couriers = broadcast_if_few_rows(couriers)
    joined = join_version_at(
        with_time, couriers, ["courier_id"], "delivery_ts", courier_version="version_no"
    )
    resolved = with_missing_lookups(
        joined, time="time_found", courier="courier_version"
    )
    return resolved.selectExpr(*PENDING_DELIVERIES.columns, "courier_version")


def build_delivery_headers(resolved: DataFrame) -> DataFrame:
    """Build one header per delivery from the resolved record with the earliest order time."""
    deduplicated = deduplicate_repeated_keys(
        filter_ready_rows(resolved), first_per_key, ["delivery_id"], "order_ts"
    )
    return deduplicated.select(
        expr("delivery_id AS delivery_key"),
        "courier_id",
        "courier_version",
        "delivery_ts",
    )


def load_deliveries(run: RunContext) -> LoadOutput:
    batch = run.with_woken(run.new(tables.DELIVERY_RECORDS))
    timestamps = read_stored_timestamps(run, batch, "delivery_ts")
    resolved = stash(resolve_deliveries(batch, timestamps, run.all(tables.DM_COURIERS)))
    stored = run.lookup(
        tables.DM_DELIVERIES, filter_ready_rows(resolved), "delivery_id AS delivery_key"
    )
    return LoadOutput(
        merge_mostly_new(
            insert_absent, stored, build_delivery_headers(resolved), ["delivery_key"]
        ),
        also=run.hold(filter_pending_rows(resolved), tried=batch),
    )


DELIVERIES = Load(
    "dim_deliveries",
    tables.DM_DELIVERIES,
    load_deliveries,
    reads=(tables.DELIVERY_RECORDS,),
    looks_up=(tables.DM_TIMESTAMPS, tables.DM_COURIERS),
    waiting=PendingPolicy(
        PENDING_DELIVERIES,
        {
            "time": ForeignKey(tables.DM_TIMESTAMPS, ("delivery_ts",)),
            "courier": ForeignKey(tables.DM_COURIERS, ("courier_id",)),
        },
    ),
)

LOADS = (ORDERS, DELIVERIES)
