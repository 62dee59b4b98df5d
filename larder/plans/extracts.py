"""Cursor-based extraction, landing documents as JSON, and applying schemas to raw payloads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.functions.numbers import MONEY_TYPE, RATING_TYPE
from larder.functions.times import timestamp_literal_sql
from larder.operators.merge import insert_absent
from larder.plans.cursors import EARLY_CUTOFF, get_last_event_id_before
from larder.plans.first_load import load_and_read_table
from larder.plans.next_batch import CUTOFF
from larder.sources.records import parse_delivery_records, explode_order_lines
from larder.sources.tables import read_source
from larder.storage.schema import Table
from larder.warehouse import staging
from larder.warehouse.commit import LoadOutput, Rejects, commit
from larder.warehouse.parsing import parse_staged_orders
from larder.warehouse.settings import Settings
from larder.warehouse.store import Warehouse
from larder.warehouse.tables import TIMESTAMP_TYPE

_DELIVERY_FIELDS = {
    "delivery_id": "string",
    "order_id": "string",
    "courier_id": "string",
    "order_ts": TIMESTAMP_TYPE,
    "delivery_ts": TIMESTAMP_TYPE,
    "rate": RATING_TYPE,
    "tip_sum": MONEY_TYPE,
}
TYPED_DELIVERIES = Table(
    "stg",
    "typed_delivery_feed",
    {"feed_seq": "bigint"} | _DELIVERY_FIELDS,
    key=("feed_seq",),
    nullable=tuple(_DELIVERY_FIELDS),
    measures=("rate", "tip_sum"),
)


def scan_id_cursor(
    spark: SparkSession, source_dir: str, loaded_until: datetime = EARLY_CUTOFF
) -> DataFrame:
    """Return the unread outbox events, assuming all events before `loaded_until` are already loaded."""
    outbox = read_source(spark, source_dir, "bonus_outbox")
    return staging.EVENTS.unread(
        outbox,
        {"last_loaded_id": get_last_event_id_before(outbox, loaded_until)},
        Settings(),
    )


def land_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each distinct order version to the canonical JSON format used in staging."""
    return staging.ORDERS.landed_versions(read_source(spark, source_dir, "order_docs"))


def scan_staged_slice(
    spark: SparkSession, source_dir: str, cursor: datetime = CUTOFF
) -> DataFrame:
    """Extract line items from the staged JSON of orders last updated at or after `cursor`."""
    recent_orders = load_and_read_table(spark, source_dir, staging.ORDERS).filter(
        f"update_ts >= {timestamp_literal_sql(cursor)}"
    )
    return explode_order_lines(parse_staged_orders(recent_orders)).selectExpr(
        "order_key",
        "item_no",
        "update_ts",
        "restaurant_id",
        "order_ts",
        "product_id",
        "product_name",
        "price",
        "quantity",
        "quantity * price AS line_total",
    )


def conform_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write delivery records to a typed table and read them back. Malformed JSON is quarantined."""
    feed = read_source(spark, source_dir, "delivery_feed")
    warehouse = Warehouse.temporary(spark)
    target = warehouse.open(TYPED_DELIVERIES)
    records = parse_delivery_records(feed, *_DELIVERY_FIELDS).filter("NOT is_broken")
    load_output = LoadOutput(
        insert_absent(target.read(), records, TYPED_DELIVERIES.key),
        [
            Rejects(
                parse_delivery_records(feed),
                {"broken_json": "is_broken"},
                ["feed_seq"],
                ["payload"],
            )
        ],
    )
    commit(warehouse, TYPED_DELIVERIES.name, target, load_output)
    return target.read()
