"""Warehouse table definitions, grouped by layer.

Dimensions and facts store each parent's business key alongside its surrogate key (`*_sk`), so most
queries need fewer joins than they would in a pure snowflake schema.
"""

from datetime import datetime

from larder.functions.numbers import BONUS_TYPE, MONEY_TYPE, RATING_TYPE
from larder.operators.history import HISTORY_COLUMNS
from larder.storage.schema import ForeignKey, Table

# Lower bound for loaded data, and the start of validity for the first version of each product and courier.
MIN_TIMESTAMP = datetime(2022, 1, 1)
FIRST_YEAR, LAST_YEAR = 2022, 2499
MAX_TEXT_LENGTH = 100

TIMESTAMP_TYPE = "timestamp_ntz"


def exceeds_max_length(column: str) -> str:
    return f"length({column}) > {MAX_TEXT_LENGTH}"


def year_out_of_range(column: str) -> str:
    return f"year({column}) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"


def build_non_negative_checks(*columns: str) -> dict[str, str]:
    return {f"{column}_negative": f"{column} < 0" for column in columns}


# Staging: raw source data.

STG_EVENTS = Table(
    "stg",
    "bonussystem_events",
    {
        "id": "bigint",
        "event_ts": TIMESTAMP_TYPE,
        "event_type": "string",
        "event_value": "string",
    },
    key=("id",),
)
STG_RANKS = Table(
    "stg",
    "bonussystem_ranks",
    {
        "id": "bigint",
        "name": "string",
        "bonus_percent": BONUS_TYPE,
        "min_payment_threshold": BONUS_TYPE,
    },
    key=("id",),
    checks=build_non_negative_checks("bonus_percent", "min_payment_threshold"),
)
STG_ACCOUNTS = Table(
    "stg", "bonussystem_users", {"id": "bigint", "order_user_id": "string"}, key=("id",)
)

_DOCUMENT_COLUMNS = {
    "object_id": "string",
    "update_ts": TIMESTAMP_TYPE,
    "object_value": "string",
}
_ID_LENGTH_CHECK = {"object_id_length": exceeds_max_length("object_id")}

STG_ORDERS = Table(
    "stg",
    "ordersystem_orders",
    _DOCUMENT_COLUMNS,
    key=("object_id",),
    checks=_ID_LENGTH_CHECK,
)
STG_RESTAURANTS = Table(
    "stg", "ordersystem_restaurants", _DOCUMENT_COLUMNS, key=("object_id",)
)
STG_USERS = Table(
    "stg",
    "ordersystem_users",
    _DOCUMENT_COLUMNS,
    key=("object_id",),
    checks=_ID_LENGTH_CHECK,
)
STG_COURIERS = Table(
    "stg",
    "deliverysystem_couriers",
    {"object_id": "string", "object_value": "string", "feed_seq": "bigint"},
    key=("object_id",),
    checks=_ID_LENGTH_CHECK,
)
# `update_ts` is the time the order was placed.
STG_DELIVERIES = Table(
    "stg",
    "deliverysystem_deliveries",
    _DOCUMENT_COLUMNS | {"feed_seq": "bigint", "order_month": "date"},
    key=("object_id", "update_ts"),
    checks=_ID_LENGTH_CHECK,
    partition_by=("order_month",),
)

# Full history of staged versions, so a dimension misses no changes however far it lags behind staging.

USER_VERSIONS = Table(
    "stg", "user_versions", _DOCUMENT_COLUMNS, key=("object_id", "update_ts")
)
RESTAURANT_VERSIONS = Table(
    "stg", "restaurant_versions", _DOCUMENT_COLUMNS, key=("object_id", "update_ts")
)
COURIER_VERSIONS = Table(
    "stg",
    "courier_versions",
    _DOCUMENT_COLUMNS | {"feed_seq": "bigint"},
    key=("feed_seq",),
)

# Large staged payloads, parsed once and shared by downstream loads.

ORDER_ITEMS_TYPE = "array<struct<id: string, name: string, price: decimal(19,5), quantity: decimal(14,5)>>"
ORDER_RECORDS = Table(
    "stg",
    "order_records",
    {
        "order_key": "string",
        "update_ts": TIMESTAMP_TYPE,
        "order_date": "string",
        "order_ts": TIMESTAMP_TYPE,
        "order_status": "string",
        "user_id": "string",
        "restaurant_id": "string",
        "order_items": ORDER_ITEMS_TYPE,
        "order_month": "date",
    },
    key=("order_key",),
    nullable=(
        "order_date",
        "order_ts",
        "order_status",
        "user_id",
        "restaurant_id",
        "order_items",
    ),
    partition_by=("order_month",),
)
DELIVERY_RECORDS = Table(
    "stg",
    "delivery_records",
    {
        "delivery_id": "string",
        "order_ts": TIMESTAMP_TYPE,
        "order_id": "string",
        "courier_id": "string",
        "delivery_ts": TIMESTAMP_TYPE,
        "rate": RATING_TYPE,
        "tip_sum": MONEY_TYPE,
        "order_month": "date",
    },
    key=("delivery_id", "order_ts"),
    nullable=("order_id", "courier_id", "delivery_ts", "rate", "tip_sum"),
    partition_by=("order_month",),
)
BONUS_TRANSACTIONS = Table(
    "stg",
    "bonus_transactions",
    {
        "event_id": "bigint",
        "order_key": "string",
        "order_date": "string",
        "payments": f"array<struct<product_id: string, bonus_payment: {BONUS_TYPE}, bonus_grant: {BONUS_TYPE}>>",
        "order_month": "date",
    },
    key=("event_id",),
    nullable=("order_date", "payments"),
    partition_by=("order_month",),
)

# Dimensions.

DM_USERS = Table(
    "dds",
    "dm_users",
    {"user_id": "string", "user_name": "string", "user_login": "string"},
    key=("user_id",),
    surrogate="user_sk",
)
DM_RESTAURANTS = Table(
    "dds",
    "dm_restaurants",
    {"restaurant_id": "string", "restaurant_name": "string"} | HISTORY_COLUMNS,
    key=("restaurant_id", "version_no"),
    surrogate="restaurant_sk",
)
DM_COURIERS = Table(
    "dds",
    "dm_couriers",
    {"courier_id": "string", "courier_name": "string"} | HISTORY_COLUMNS,
    key=("courier_id", "version_no"),
    surrogate="courier_sk",
)
DM_TIMESTAMPS = Table(
    "dds",
    "dm_timestamps",
    {
        "ts": TIMESTAMP_TYPE,
        "year": "int",
        "month": "int",
        "day": "int",
        "date": "date",
        "time": "string",
    },
    key=("ts",),
    surrogate="timestamp_sk",
    checks={"year_range": year_out_of_range("ts")},
    partition_by=("year", "month"),
)
DM_PRODUCTS = Table(
    "dds",
    "dm_products",
    {
        "restaurant_id": "string",
        "product_id": "string",
        "restaurant_version": "int",
        "product_name": "string",
        "product_price": MONEY_TYPE,
    }
    | HISTORY_COLUMNS,
    key=("restaurant_id", "product_id", "version_no"),
    surrogate="product_sk",
    foreign_keys=(ForeignKey(DM_RESTAURANTS, ("restaurant_id", "restaurant_version")),),
    checks=build_non_negative_checks("product_price"),
    measures=("product_price",),
)
DM_ORDERS = Table(
    "dds",
    "dm_orders",
    {
        "order_key": "string",
        "user_id": "string",
        "restaurant_id": "string",
        "restaurant_version": "int",
        "order_ts": TIMESTAMP_TYPE,
        "order_status": "string",
        "order_month": "date",
    },
    key=("order_key",),
    surrogate="order_sk",
    foreign_keys=(
        ForeignKey(DM_USERS, ("user_id",)),
        ForeignKey(DM_RESTAURANTS, ("restaurant_id", "restaurant_version")),
        ForeignKey(DM_TIMESTAMPS, ("order_ts",)),
    ),
    partition_by=("order_month",),
)
DM_DELIVERIES = Table(
    "dds",
    "dm_deliveries",
    {
        "delivery_key": "string",
        "courier_id": "string",
        "courier_version": "int",
        "delivery_ts": TIMESTAMP_TYPE,
    },
    key=("delivery_key",),
    surrogate="delivery_sk",
    foreign_keys=(
        ForeignKey(DM_COURIERS, ("courier_id", "courier_version")),
        ForeignKey(DM_TIMESTAMPS, ("delivery_ts",)),
    ),
)

# Facts. Immutable header columns needed by the marts are denormalized into these tables.

SALE_MEASURES = ("count", "price", "total_sum", "bonus_payment", "bonus_grant")

# `seller_id` is the product's restaurant. It differs from the header's restaurant only if the order was
# reassigned to another restaurant after its header was stored.
FCT_SALES = Table(
    "dds",
    "fct_product_sales",
    {
        "order_key": "string",
        "product_id": "string",
        "product_version": "int",
        "seller_id": "string",
        "count": "int",
        "price": MONEY_TYPE,
        "total_sum": MONEY_TYPE,
        "bonus_payment": MONEY_TYPE,
        "bonus_grant": MONEY_TYPE,
        "order_ts": TIMESTAMP_TYPE,
        "order_month": "date",
    },
    key=("order_key", "product_id"),
    foreign_keys=(
        ForeignKey(DM_ORDERS, ("order_key",)),
        ForeignKey(DM_PRODUCTS, ("seller_id", "product_id", "product_version")),
    ),
    checks=build_non_negative_checks(*SALE_MEASURES),
    measures=SALE_MEASURES,
    partition_by=("order_month",),
)
FCT_DELIVERIES = Table(
    "dds",
    "fct_order_deliveries",
    {
        "delivery_key": "string",
        "order_key": "string",
        "tip_sum": MONEY_TYPE,
        "rate": RATING_TYPE,
        "courier_id": "string",
        "courier_version": "int",
        "order_month": "date",
    },
    key=("delivery_key", "order_key"),
    foreign_keys=(
        ForeignKey(DM_DELIVERIES, ("delivery_key",)),
        ForeignKey(DM_ORDERS, ("order_key",)),
    ),
    checks=build_non_negative_checks("tip_sum"),
    measures=("tip_sum", "rate"),
    partition_by=("order_month",),
)

# Marts. Rows no longer backed by facts are soft-deleted with `is_stale`, never removed.

SETTLEMENT = Table(
    "cdm",
    "dm_settlement_report",
    {
        "restaurant_id": "string",
        "settlement_date": "date",
        "restaurant_name": "string",
        "orders_count": "int",
        "orders_total_sum": MONEY_TYPE,
        "orders_bonus_payment_sum": MONEY_TYPE,
        "orders_bonus_granted_sum": MONEY_TYPE,
        "order_processing_fee": MONEY_TYPE,
        "restaurant_reward_sum": MONEY_TYPE,
        "is_stale": "boolean",
    },
    key=("restaurant_id", "settlement_date"),
    checks={
        "reward_negative": "restaurant_reward_sum < 0",
        "id_length": exceeds_max_length("restaurant_id"),
        "name_length": exceeds_max_length("restaurant_name"),
    },
)
COURIER_LEDGER = Table(
    "cdm",
    "dm_courier_ledger",
    {
        "courier_id": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "courier_name": "string",
        "orders_count": "int",
        "orders_total_sum": MONEY_TYPE,
        "rate_avg": RATING_TYPE,
        "order_processing_fee": MONEY_TYPE,
        "courier_order_sum": MONEY_TYPE,
        "courier_tips_sum": MONEY_TYPE,
        "courier_reward_sum": MONEY_TYPE,
        "is_stale": "boolean",
    },
    key=("courier_id", "settlement_year", "settlement_month"),
    checks={
        "reward_negative": "courier_reward_sum < 0",
        "id_length": exceeds_max_length("courier_id"),
        "name_length": exceeds_max_length("courier_name"),
    },
)


def build_quarantine_table(table: Table) -> Table:
    """Define the quarantine table that stores rows rejected by `table` as JSON, with the violated rule."""
    columns = {"record_key": "string", "rule": "string", "record": "string"}
    return Table("quarantine", table.name, columns, key=("record_key", "rule"))


def build_pending_table(table: Table, source_table: Table, *columns: str) -> Table:
    """Define the table that holds the key and `columns` of `source_table` rows not yet ready to load into `table`."""
    selected_columns = {
        name: source_table.columns[name] for name in (*source_table.key, *columns)
    }
    return Table(
        "pending",
        table.name,
        selected_columns | {"missing": "array<string>"},
        source_table.key,
        nullable=columns,
    )
