"""Pre-load validation of source data against the warehouse constraints."""

from pyspark.sql import DataFrame

from larder.functions.times import format_timestamp
from larder.operators.constraints import (
    find_duplicate_keys,
    find_orphans,
    find_violations,
)
from larder.operators.joins import union_all
from larder.sources.records import (
    parse_bonus_transactions,
    parse_courier_records,
    parse_delivery_records,
    get_latest_orders,
)
from larder.sources.tables import Sources
from larder.storage.schema import Table
from larder.warehouse import dimensions, marts, staging, tables
from larder.warehouse.settings import Tariff
from larder.warehouse.star import StarSchema
from larder.warehouse.tables import year_out_of_range, exceeds_max_length

ORDER_RULES = {
    "status_null": "order_status IS NULL",
    "user_null": "user_id IS NULL",
    "restaurant_null": "restaurant_id IS NULL",
    "date_unreadable": "order_ts IS NULL",
    "year_range": year_out_of_range("order_ts"),
}
ITEM_RULES = {
    "product_id_null": "item.id IS NULL",
    "product_name_null": "item.name IS NULL",
    "price_null": "item.price IS NULL",
    "quantity_null": "item.quantity IS NULL",
    "price_negative": "round(item.price, 2) < 0",
    "count_negative": "round(item.quantity) < 0",
}
DELIVERY_RULES = {
    "delivery_id_null": "delivery_id IS NULL",
    "order_id_null": "order_id IS NULL",
    "courier_id_null": "courier_id IS NULL",
    "delivery_id_length": exceeds_max_length("delivery_id"),
    "order_ts_unreadable": "order_ts IS NULL",
    "delivery_ts_unreadable": "delivery_ts IS NULL",
    "year_range": year_out_of_range("delivery_ts"),
    "rate_null": "rate_digits IS NULL",
    "tip_null": "tip_digits IS NULL",
    "rate_overflow": "rate_digits IS NOT NULL AND rate IS NULL",
    "tip_negative": "coalesce(tip_sum < 0, startswith(tip_digits, '-'))",
}


def _apply_precondition(condition: str, rules: dict[str, str]) -> dict[str, str]:
    return {name: f"{condition} AND ({predicate})" for name, predicate in rules.items()}


def find_order_violations(order_docs: DataFrame) -> DataFrame:
    """Return rule violations for the latest orders and their items. Order-level violations have `item_no` 0."""
    orders = get_latest_orders(
        order_docs,
        "order_status",
        "user_id",
        "restaurant_id",
        "order_ts",
        "order_items",
    )
    # Prepend a NULL item to represent the order itself, so orders and items are validated in one pass.
    exploded_items = orders.selectExpr(
        "* EXCEPT (order_items)",
        "posexplode(concat(array(NULL), coalesce(order_items, array()))) AS (item_no, item)",
    )
    rules = _apply_precondition("item_no = 0", ORDER_RULES) | _apply_precondition(
        "item_no > 0", ITEM_RULES
    )
    return find_violations(exploded_items, rules).select("order_key", "item_no", "rule")


def find_delivery_violations(delivery_feed: DataFrame) -> DataFrame:
    """Return rule violations for each received delivery record. Malformed JSON is reported only as `broken_json`."""
    rules = {"broken_json": "is_broken"} | _apply_precondition(
        "NOT is_broken", DELIVERY_RULES
    )
    fields = (
        "order_id",
        "courier_id",
        "order_ts",
        "delivery_ts",
        "rate",
        "rate_digits",
        "tip_sum",
        "tip_digits",
    )
    return find_violations(
        parse_delivery_records(delivery_feed, *fields), rules
    ).select("feed_seq", "rule", "delivery_id")


def find_master_data_violations(sources: Sources) -> DataFrame:
    """Return rule violations for bonus ranks and for every user, restaurant and courier version."""
    version_key_sql = "concat(_id, ' ', CAST(update_ts AS string))"
    checks = (
        (staging.USERS, dimensions.USER_RULES, version_key_sql),
        (staging.RESTAURANTS, dimensions.RESTAURANT_RULES, version_key_sql),
        (
            staging.COURIERS,
            _apply_precondition("NOT is_broken", dimensions.COURIER_RULES),
            "feed_seq",
        ),
        (staging.RANKS, {}, "id"),
    )
    return union_all(
        find_violations(
            load.describe(sources[load.source]), {**load.rules, **rules}
        ).selectExpr(
            f"'{load.source}' AS source_table",
            f"CAST({key} AS string) AS record_key",
            "rule",
        )
        for load, rules, key in checks
    ).distinct()


def repeated_keys(sources: Sources) -> DataFrame:
    """Return duplicate source keys that would violate a unique constraint if the loads did not deduplicate them."""
    sale_lines = get_latest_orders(
        sources["order_docs"], "order_items.id AS product_ids"
    ).selectExpr(
        "'sale_line' AS check_name",
        "order_key AS key_1",
        "explode(product_ids) AS key_2",
    )
    deliveries = parse_delivery_records(
        sources["delivery_feed"], "order_id"
    ).selectExpr(
        "stack(2, 'delivery', delivery_id, '', 'delivery_order', delivery_id, order_id) AS (check_name, key_1, key_2)"
    )
    snapshots = parse_courier_records(sources["courier_feed"]).withColumn(
        "key_2", format_timestamp("fetched_at")
    )
    couriers = snapshots.selectExpr(
        "'courier_snapshot' AS check_name", "courier_id AS key_1", "key_2"
    )
    return find_duplicate_keys(
        union_all([sale_lines, deliveries, couriers]), ["check_name", "key_1", "key_2"]
    )


def find_foreign_key_violations(sources: Sources) -> DataFrame:
    """Return foreign keys in the sources that reference a user, restaurant, order or courier that never existed.

    All foreign keys are checked in a single join, so each source is read and parsed once.
    """

    def unpivot_foreign_keys(
        df: DataFrame, child: str, child_key: str, **foreign_keys: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{child}_{parent}', '{parent}', {column}"
            for parent, column in foreign_keys.items()
        )
        return df.selectExpr(
            f"CAST({child_key} AS string) AS child_key",
            f"stack({len(foreign_keys)}, {stack_args}) AS (relation, kind, missing_key)",
        )

    orders = get_latest_orders(sources["order_docs"], "user_id", "restaurant_id")
    deliveries = parse_delivery_records(
        sources["delivery_feed"], "order_id", "courier_id"
    )
    transactions = parse_bonus_transactions(sources["bonus_outbox"], with_amounts=False)
    children = [
        unpivot_foreign_keys(
            orders, "order", "order_key", user="user_id", restaurant="restaurant_id"
        ),
        unpivot_foreign_keys(
            deliveries, "delivery", "feed_seq", order="order_id", courier="courier_id"
        ),
        unpivot_foreign_keys(transactions, "event", "event_id", order="order_key"),
        unpivot_foreign_keys(
            sources["bonus_users"], "account", "id", user="order_user_id"
        ),
    ]
    parents = [
        sources["user_docs"].selectExpr("'user' AS kind", "_id"),
        sources["restaurant_docs"].selectExpr("'restaurant' AS kind", "_id"),
        sources["order_docs"].selectExpr("'order' AS kind", "_id"),
        parse_courier_records(sources["courier_feed"]).selectExpr(
            "'courier' AS kind", "courier_id AS _id"
        ),
    ]
    parent_keys = union_all(parents).distinct().selectExpr("kind || ':' || _id AS id")
    references = union_all(children).selectExpr(
        "*", "kind || ':' || missing_key AS parent"
    )
    return find_orphans(references, "parent", parent_keys, "id").select(
        "relation", "child_key", "missing_key"
    )


def find_rejected_mart_rows(star: StarSchema, tariff: Tariff = Tariff()) -> DataFrame:
    """Return the restaurant-day and courier-month rows that violate mart constraints, with the withheld payouts."""

    def find_mart_violations(
        label: str, mart: Table, df: DataFrame, period_sql: str, reward_column: str
    ) -> DataFrame:
        return find_violations(df, marts.build_mart_rules(mart)).selectExpr(
            f"'{label}' AS mart",
            f"{mart.key[0]} AS payee_id",
            f"{period_sql} AS period",
            "rule",
            "orders_count",
            f"{reward_column} AS reward_sum",
        )

    month_sql = "make_date(settlement_year, settlement_month, 1)"
    ledger_violations = find_mart_violations(
        "ledger",
        tables.COURIER_LEDGER,
        star.courier_ledger(tariff),
        month_sql,
        "courier_reward_sum",
    )
    settlement = star.settlement(tariff)
    return find_mart_violations(
        "settlement",
        tables.SETTLEMENT,
        settlement,
        "settlement_date",
        "restaurant_reward_sum",
    ).union(ledger_violations)
