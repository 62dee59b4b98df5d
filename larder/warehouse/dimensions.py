"""Loads for the user, restaurant, courier, time and product dimensions.

Each dimension has a DataFrame transformation that implements its business rules, and a load that applies
the transformation to new staging rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, substring_index

from larder.functions.numbers import MONEY_TYPE
from larder.functions.times import timestamp_literal, format_timestamp
from larder.operators.constraints import filter_valid_rows
from larder.operators.dedupe import last_per_key
from larder.operators.history import backdate_first_versions, extend_history
from larder.operators.joins import broadcast_if_few_rows
from larder.operators.merge import insert_absent, upsert
from larder.operators.sieve import prefilter_duplicate_keys, flag_dense_matches
from larder.operators.temporal import join_version_at
from larder.sources.records import parse_courier_records, explode_order_lines
from larder.storage.schema import ForeignKey
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput, Rejects
from larder.warehouse.load import Load, RunContext, PendingPolicy
from larder.warehouse.parsing import parse_staged_documents
from larder.warehouse.periods import build_calendar_month_filter
from larder.warehouse.tables import (
    MIN_TIMESTAMP,
    year_out_of_range,
    build_pending_table,
)

# Users

USER_RULES = {"name_null": "name IS NULL", "login_null": "login IS NULL"}


def get_current_users(versions: DataFrame) -> DataFrame:
    """Return each user's latest valid name and login. Invalid versions never replace earlier ones."""
    valid = filter_valid_rows(versions, USER_RULES).selectExpr(
        "_id AS user_id", "name AS user_name", "login AS user_login", "update_ts"
    )
    return last_per_key(valid, ["user_id"], "update_ts").drop("update_ts")


def load_users(ctx: RunContext) -> LoadOutput:
    batch = ctx.new(tables.USER_VERSIONS)
    # Read all versions of the affected users so that a late-arriving version cannot overwrite a newer one.
    user_history = ctx.fetch(tables.USER_VERSIONS, batch, "object_id")
    new_versions, versions = (
        parse_staged_documents(df, "user_docs", "name", "login")
        for df in (batch, user_history)
    )
    existing = ctx.lookup(tables.DM_USERS, batch, "object_id AS user_id")
    return LoadOutput(
        upsert(existing, get_current_users(versions), ["user_id"]),
        [Rejects(new_versions, USER_RULES, ["_id", "update_ts"], ["object_value"])],
    )


USERS = Load("dim_users", tables.DM_USERS, load_users, reads=(tables.USER_VERSIONS,))

# Restaurants

RESTAURANT_RULES = {"name_null": "name IS NULL"}
PENDING_RESTAURANT_ORDERS = build_pending_table(
    tables.DM_RESTAURANTS, tables.ORDER_RECORDS, "restaurant_id", "order_ts"
)


def extract_restaurant_observations(versions: DataFrame) -> DataFrame:
    """Extract the restaurant name and observation timestamp from each valid document."""
    return filter_valid_rows(versions, RESTAURANT_RULES).selectExpr(
        "_id AS restaurant_id", "name AS restaurant_name", "update_ts AS observed_at"
    )


def get_first_order_times(orders: DataFrame) -> DataFrame:
    """Return the earliest order timestamp for each restaurant."""
    return orders.groupBy("restaurant_id").agg(expr("min(order_ts) AS first_used_at"))


def merge_restaurant_history(existing: DataFrame, versions: DataFrame) -> DataFrame:
    """Merge restaurant documents into the SCD Type 2 name history."""
    return extend_history(
        existing,
        extract_restaurant_observations(versions),
        ["restaurant_id"],
        ["restaurant_name"],
    )


def backdate_history_for_orders(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Backdate each restaurant's first version as needed to cover its earliest order."""
    return backdate_first_versions(
        history, get_first_order_times(orders), ["restaurant_id"]
    )


def load_restaurants(ctx: RunContext) -> LoadOutput:
    versions = parse_staged_documents(
        ctx.new(tables.RESTAURANT_VERSIONS), "restaurant_docs", "name"
    )
    batch = ctx.with_woken(ctx.new(tables.ORDER_RECORDS))
    orders = batch.filter("restaurant_id IS NOT NULL AND order_ts IS NOT NULL")
    existing = ctx.all(tables.DM_RESTAURANTS)
    known_ids = existing.select("restaurant_id").union(
        extract_restaurant_observations(versions).select("restaurant_id")
    )
    unmatched = flag_dense_matches(orders, known_ids, "found").filter("found IS NULL")
    pending = unmatched.selectExpr("* EXCEPT (found)", "array('restaurant') AS missing")
    return LoadOutput(
        backdate_history_for_orders(
            merge_restaurant_history(existing, versions), orders
        ),
        [Rejects(versions, RESTAURANT_RULES, ["_id", "update_ts"], ["object_value"])],
        also=ctx.hold(pending, tried=batch),
    )


RESTAURANTS = Load(
    "dim_restaurants",
    tables.DM_RESTAURANTS,
    load_restaurants,
    reads=(tables.RESTAURANT_VERSIONS, tables.ORDER_RECORDS),
    waiting=PendingPolicy(
        PENDING_RESTAURANT_ORDERS,
        {"restaurant": ForeignKey(tables.RESTAURANT_VERSIONS, ("restaurant_id",))},
    ),
)

# Couriers

COURIER_RULES = {"name_null": "courier_name IS NULL"}


def merge_courier_history(existing: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge courier records into the SCD Type 2 name history. They have no event time, so `observed_at` is load time."""
    return extend_history(
        existing,
        filter_valid_rows(observations, COURIER_RULES),
        ["courier_id"],
        ["courier_name"],
        tie_break=["feed_seq"],
        first_from=MIN_TIMESTAMP,
    )


def _merge_couriers(ctx: RunContext, staged: DataFrame) -> LoadOutput:
    observations = parse_courier_records(staged, "object_value")
    return LoadOutput(
        merge_courier_history(ctx.all(tables.DM_COURIERS), observations),
        [Rejects(observations, COURIER_RULES, ["feed_seq"], ["object_value"])],
    )


def load_couriers(ctx: RunContext) -> LoadOutput:
    return _merge_couriers(
        ctx,
        ctx.new(tables.COURIER_VERSIONS).withColumnRenamed("update_ts", "observed_at"),
    )


COURIERS = Load(
    "dim_couriers", tables.DM_COURIERS, load_couriers, reads=(tables.COURIER_VERSIONS,)
)


def build_courier_catch_up_load(as_of: datetime) -> Load:
    """Build a load that bypasses the snapshots and merges the current staged names, with changes effective `as_of`."""

    def load_current_couriers(ctx: RunContext) -> LoadOutput:
        return _merge_couriers(
            ctx,
            ctx.all(tables.STG_COURIERS).withColumn(
                "observed_at", timestamp_literal(as_of)
            ),
        )

    return Load(
        "dim_couriers_catch_up",
        tables.DM_COURIERS,
        load_current_couriers,
        reads=(tables.STG_COURIERS,),
    )


# Timestamps

TIME_RULES = {"time_unreadable": "ts IS NULL", "year_range": year_out_of_range("ts")}


def extract_event_times(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the order timestamps of closed or cancelled orders, along with all delivery timestamps."""
    finalized_orders = orders.filter("order_status IN ('CLOSED', 'CANCELLED')")
    return finalized_orders.selectExpr(
        "'order' AS kind", "order_key AS id", "order_ts AS ts"
    ).union(deliveries.selectExpr("'delivery'", "delivery_id", "delivery_ts"))


def get_valid_timestamps(event_times: DataFrame) -> DataFrame:
    """Return the distinct `ts` values that pass the time dimension's validation rules."""
    return filter_valid_rows(event_times, TIME_RULES).select("ts").distinct()


def split_date_and_time(timestamps: DataFrame) -> DataFrame:
    """Derive the year, month, day, date and time-of-day columns from `ts`."""
    date_parts = timestamps.selectExpr(
        "ts",
        "year(ts) AS year",
        "month(ts) AS month",
        "day(ts) AS day",
        "CAST(ts AS date) AS date",
    )
    return date_parts.withColumn(
        "time", substring_index(format_timestamp("ts"), " ", -1)
    )


def read_stored_timestamps(ctx: RunContext, batch: DataFrame, ts_col: str) -> DataFrame:
    """Look up the time dimension rows for the batch's `ts_col` values, pruning the read to their months."""
    month_filter = (
        "true" if ctx.is_first else build_calendar_month_filter(batch, ts_col)
    )
    return ctx.lookup(
        tables.DM_TIMESTAMPS, batch, f"{ts_col} AS ts", within=month_filter
    )


def load_timestamps(ctx: RunContext) -> LoadOutput:
    event_times = extract_event_times(
        ctx.new(tables.ORDER_RECORDS), ctx.new(tables.DELIVERY_RECORDS)
    )
    existing = read_stored_timestamps(ctx, event_times, "ts")
    return LoadOutput(
        insert_absent(
            existing, split_date_and_time(get_valid_timestamps(event_times)), ["ts"]
        ),
        [Rejects(event_times, TIME_RULES, ["kind", "id", "ts"])],
    )


TIMESTAMPS = Load(
    "dim_timestamps",
    tables.DM_TIMESTAMPS,
    load_timestamps,
    reads=(tables.ORDER_RECORDS, tables.DELIVERY_RECORDS),
)

# Products

PRODUCT_KEY = ["restaurant_id", "product_id"]
ORDER_PRODUCT_KEY_EXPRS = ("restaurant_id", "explode(order_items.id) AS product_id")
ORDER_LINE_KEY = ("order_key", "update_ts", "item_no")
OBSERVATION_TIEBREAKERS = ("order_key", "-item_no")
PRODUCT_RULES = {
    "product_id_null": "product_id IS NULL",
    "product_name_null": "product_name IS NULL",
    "price_null": "price IS NULL",
    "price_negative": "round(price, 2) < 0",
    "price_overflow": f"price IS NOT NULL AND try_cast(price AS {MONEY_TYPE}) IS NULL",
}
PENDING_PRODUCT_ORDERS = build_pending_table(
    tables.DM_PRODUCTS,
    tables.ORDER_RECORDS,
    "update_ts",
    "restaurant_id",
    "order_items",
)


def with_restaurant_version_at_update(
    orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Add the `restaurant_version` that was valid when each order version was written, if any."""
    restaurants = broadcast_if_few_rows(restaurants)
    return join_version_at(
        orders,
        restaurants,
        ["restaurant_id"],
        "update_ts",
        restaurant_version="version_no",
    )


def extract_product_observations(orders: DataFrame) -> DataFrame:
    """The name and price shown by each valid item of the orders that have a `restaurant_version`."""
    order_lines = explode_order_lines(orders.filter("restaurant_version IS NOT NULL"))
    return filter_valid_rows(order_lines, PRODUCT_RULES).selectExpr(
        "*",
        f"try_cast(price AS {MONEY_TYPE}) AS product_price",
        "update_ts AS observed_at",
    )


def merge_product_history(existing: DataFrame, orders: DataFrame) -> DataFrame:
    """Merge the output of `extract_product_observations` into the SCD Type 2 name and price history."""
    # The order key accounts for most of an observation's compressed size and only breaks ties between orders with
    # the same `update_ts`, so blank it where no tie is possible.
    tie_candidates, unique_orders = prefilter_duplicate_keys(
        orders, ["restaurant_id", "update_ts"]
    )
    return extend_history(
        existing,
        extract_product_observations(
            tie_candidates.unionByName(unique_orders.withColumn("order_key", lit("")))
        ),
        PRODUCT_KEY,
        ["product_name", "product_price"],
        carried=["restaurant_version"],
        tie_break=OBSERVATION_TIEBREAKERS,
        first_from=MIN_TIMESTAMP,
    )


def get_late_observation_rejects(existing: DataFrame, orders: DataFrame) -> Rejects:
    """Reject late-arriving observations that conflict with a closed version. Facts reference it, so it cannot change."""
    closed_versions = existing.filter("NOT is_current").selectExpr(
        *PRODUCT_KEY,
        "version_no",
        "active_from",
        "active_to",
        "struct(product_name, product_price) AS shown",
    )
    max_active_to = broadcast(closed_versions.selectExpr("max(active_to) AS last_end"))
    late_candidates = orders.join(
        max_active_to, expr("update_ts < last_end"), "left_semi"
    )
    joined = join_version_at(
        extract_product_observations(late_candidates),
        closed_versions,
        PRODUCT_KEY,
        "observed_at",
        shown="shown",
    )
    deduplicated = last_per_key(
        joined.filter("shown IS NOT NULL"),
        [*PRODUCT_KEY, "observed_at"],
        *OBSERVATION_TIEBREAKERS,
    )
    return Rejects(
        deduplicated,
        {"too_late": "shown <> struct(product_name, product_price)"},
        ORDER_LINE_KEY,
    )


def load_products(ctx: RunContext) -> LoadOutput:
    batch = ctx.with_woken(ctx.new(tables.ORDER_RECORDS))
    orders = with_restaurant_version_at_update(batch, ctx.all(tables.DM_RESTAURANTS))
    existing = ctx.fetch(tables.DM_PRODUCTS, batch, *ORDER_PRODUCT_KEY_EXPRS)
    pending = orders.filter("restaurant_version IS NULL").selectExpr(
        "*", "array('restaurant') AS missing"
    )
    invalid = Rejects(
        explode_order_lines(orders.filter("restaurant_version IS NOT NULL")),
        PRODUCT_RULES,
        ORDER_LINE_KEY,
    )
    return LoadOutput(
        merge_product_history(existing.filter("is_current"), orders),
        [invalid, get_late_observation_rejects(existing, orders)],
        also=ctx.hold(pending, tried=batch),
    )


PRODUCTS = Load(
    "dim_products",
    tables.DM_PRODUCTS,
    load_products,
    reads=(tables.ORDER_RECORDS,),
    looks_up=(tables.DM_RESTAURANTS,),
    waiting=PendingPolicy(
        PENDING_PRODUCT_ORDERS,
        {"restaurant": ForeignKey(tables.DM_RESTAURANTS, ("restaurant_id",))},
    ),
    # An order that predates its restaurant's history has no version until the restaurant load has read it.
    # Without this dependency, later orders would be processed ahead of it.
    follows=RESTAURANTS,
)

LOADS = (USERS, RESTAURANTS, COURIERS, TIMESTAMPS, PRODUCTS)
