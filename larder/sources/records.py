"""Parse source documents and JSON payloads into typed columns. No validation is applied here."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, transform

from larder.functions.numbers import (
    BONUS_TYPE,
    MONEY_TYPE,
    RATING_TYPE,
    numeric_text_or_null,
    parse_decimal,
)
from larder.functions.times import parse_timestamp
from larder.operators.dedupe import last_per_key
from larder.operators.payloads import pushdown_barrier, with_parsed_record

_COURIER_SCHEMA = "struct<_id: string, name: string>"

# Maps each column available from a delivery payload to its JSON field and parser.
# `rate` and `tip_sum` are rounded to two decimal places and become null if the result overflows their type.
DELIVERY_COLUMNS = {
    "delivery_id": ("delivery_id", col),
    "order_id": ("order_id", col),
    "courier_id": ("courier_id", col),
    "address": ("address", col),
    "order_ts": ("order_ts", parse_timestamp),
    "delivery_ts": ("delivery_ts", parse_timestamp),
    "rate": ("rate", partial(parse_decimal, kind=RATING_TYPE)),
    "exact_rate": ("rate", partial(parse_decimal, kind="decimal(38,30)")),
    "rate_digits": ("rate", numeric_text_or_null),
    "tip_sum": ("tip_sum", partial(parse_decimal, kind=MONEY_TYPE)),
    "tip_digits": ("tip_sum", numeric_text_or_null),
}
PAYMENT_AMOUNT_FIELDS = ("bonus_payment", "bonus_grant")


def flatten_orders(documents_df: DataFrame) -> DataFrame:
    """Flatten order documents and parse the `order_date` string into the `order_ts` timestamp."""
    flattened_df = documents_df.selectExpr(
        "_id AS order_key",
        "update_ts",
        "order_date",
        "final_status AS order_status",
        "order_user.id AS user_id",
        "restaurant.id AS restaurant_id",
        "order_items",
    )
    return flattened_df.withColumn("order_ts", parse_timestamp("order_date"))


def get_latest_orders(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest version with `order_key`, `update_ts` and the given `flatten_orders` columns."""
    versions_df = flatten_orders(documents_df).selectExpr(
        "order_key", "update_ts", *columns
    )
    return last_per_key(versions_df, ["order_key"], "update_ts")


def summarize_order_versions(documents_df: DataFrame) -> DataFrame:
    """Return one flattened row per distinct order version, with its item count and maximum item price."""
    return documents_df.selectExpr(
        "_id AS order_key",
        "update_ts",
        "order_date",
        "final_status",
        "order_user.id AS user_id",
        "restaurant.id AS restaurant_id",
        "array_size(order_items) AS item_count",
        "array_max(order_items.price) AS max_price",
        "note",
    ).distinct()


def explode_order_lines(orders_df: DataFrame) -> DataFrame:
    """Explode `order_items` into one row per item, numbered from 1. Orders without items are dropped."""
    exploded_df = orders_df.selectExpr(
        "* EXCEPT (order_items)", "posexplode(order_items) AS (position, item)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (position, item)",
        "position + 1 AS item_no",
        "item.id AS product_id",
        "item.name AS product_name",
        "item.price",
        "item.quantity",
    )


def parse_courier_records(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add `courier_id`, `courier_name` and `is_broken` from a courier payload."""
    return with_parsed_record(
        df, payload, _COURIER_SCHEMA, verbatim=["_id", "name"]
    ).selectExpr(
        "* EXCEPT (record)",
        "record IS NULL AS is_broken",
        "record._id AS courier_id",
        "record.name AS courier_name",
    )


def parse_delivery_records(
    df: DataFrame, *columns: str, payload: str = "payload"
) -> DataFrame:
    """Add `is_broken`, `delivery_id` and the given `DELIVERY_COLUMNS`, parsing only the fields they need."""
    column_specs = {name: DELIVERY_COLUMNS[name] for name in ("delivery_id", *columns)}
    schema = _build_string_struct_ddl(
        *dict.fromkeys(field for field, _ in column_specs.values())
    )
    typed_struct = struct(
        *(
            parser(f"record.{field}").alias(name)
            for name, (field, parser) in column_specs.items()
        )
    )
    verbatim_fields = [
        field for field, parser in column_specs.values() if parser is col
    ]
    parsed_df = with_parsed_record(
        df, payload, schema, verbatim=verbatim_fields
    ).withColumn("typed", pushdown_barrier(typed_struct))
    return parsed_df.selectExpr(
        "* EXCEPT (record, typed)", "record IS NULL AS is_broken", "typed.*"
    )


def get_latest_deliveries(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Return each delivery's latest record with `delivery_id`, `feed_seq` and the given `DELIVERY_COLUMNS`."""
    deliveries_df = parse_delivery_records(feed_df, *columns).filter(
        "delivery_id IS NOT NULL"
    )
    return last_per_key(
        deliveries_df.selectExpr("delivery_id", "feed_seq", *columns),
        ["delivery_id"],
        "feed_seq",
    )


def parse_bonus_transactions(
    events_df: DataFrame, with_amounts: bool = True
) -> DataFrame:
    """Parse the outbox's bonus transactions and their `payments` arrays, dropping those without an order id."""

    def parse_payment(payment: Column) -> Column:
        amounts = (
            parse_decimal(payment[name], BONUS_TYPE).alias(name)
            for name in PAYMENT_AMOUNT_FIELDS
        )
        return struct(payment["product_id"].alias("product_id"), *amounts)

    payment_schema = _build_string_struct_ddl(
        "product_id", *(PAYMENT_AMOUNT_FIELDS if with_amounts else ())
    )
    schema = f"struct<order_id: string, order_date: string, product_payments: array<{payment_schema}>>"
    verbatim_fields = ["order_id", "order_date", "product_payments.product_id"]
    parsed_df = with_parsed_record(
        events_df.filter("event_type = 'bonus_transaction'"),
        "event_value",
        schema,
        verbatim=verbatim_fields,
    )
    transactions_df = parsed_df.filter("record.order_id IS NOT NULL").selectExpr(
        "id AS event_id",
        "record.order_id AS order_key",
        "record.order_date",
        "record.product_payments AS payments",
    )
    return (
        transactions_df.withColumn("payments", transform("payments", parse_payment))
        if with_amounts
        else transactions_df
    )


def explode_payment_lines(transactions_df: DataFrame) -> DataFrame:
    """Explode `payments` into one row per payment, numbered from 1."""
    exploded_df = transactions_df.selectExpr(
        "* EXCEPT (payments)", "posexplode(payments) AS (position, line)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (position, line)", "position + 1 AS payment_no", "line.*"
    )


def _build_string_struct_ddl(*field_names: str) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in field_names)}>"
