"""Loads that parse newly staged JSON into typed columns.

Five loads read orders and three read deliveries. Parsing each payload once avoids repeating that work
downstream and lets each load scan only the columns it needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from larder.functions.times import parse_timestamp
from larder.operators.measures import compute_aggregate
from larder.operators.merge import with_action
from larder.operators.payloads import parse_document
from larder.operators.sieve import flag_sparse_matches
from larder.sources.records import (
    parse_bonus_transactions,
    parse_delivery_records,
    flatten_orders,
)
from larder.sources.tables import SCHEMAS
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput
from larder.warehouse.load import Load, RunContext
from larder.warehouse.periods import get_partition_month, build_order_month_filter

DELIVERY_FIELDS = [
    name for name in tables.DELIVERY_RECORDS.columns if name != "order_month"
]


def parse_staged_documents(staged: DataFrame, source: str, *fields: str) -> DataFrame:
    """Parse `fields` from staged documents, keeping `_id`, the full-precision `update_ts` and `object_value`."""
    source_schema = StructType.fromDDL(SCHEMAS[source])
    document = parse_document(
        "object_value", StructType([source_schema[name] for name in fields])
    )
    parsed = staged.withColumn("document", document)
    return parsed.selectExpr(
        "object_id AS _id", "update_ts", "object_value", "document.*"
    )


def parse_staged_orders(staged: DataFrame) -> DataFrame:
    """Parse staged order documents into records using `flatten_orders`."""
    fields = ("order_date", "final_status", "order_user", "restaurant", "order_items")
    return flatten_orders(parse_staged_documents(staged, "order_docs", *fields))


def parse_transactions_with_month(events: DataFrame) -> DataFrame:
    """Parse bonus transactions and derive `order_month` from each one's order date."""
    transactions = parse_bonus_transactions(events).withColumn(
        "order_ts", parse_timestamp("order_date")
    )
    return transactions.withColumn("order_month", get_partition_month("order_ts")).drop(
        "order_ts"
    )


def _overwrite_records(
    run: RunContext, records: DataFrame, read_existing: Callable[[], DataFrame]
) -> LoadOutput:
    """Upsert records without comparing values, since staging emits only new or changed rows."""
    if not run.target.row_count:
        return LoadOutput(with_action(records, "inserted"), keys_checked=True)
    flagged = flag_sparse_matches(
        records, read_existing().select(*run.target.table.key), "is_known"
    )
    changes = flagged.selectExpr(
        "* EXCEPT (is_known)", "if(is_known, 'updated', 'inserted') AS action"
    )
    return LoadOutput(changes, keys_checked=True)


def parse_orders(run: RunContext) -> LoadOutput:
    staged = run.new(tables.STG_ORDERS)
    records = parse_staged_orders(staged).withColumn(
        "order_month", get_partition_month("order_ts")
    )
    # An update can move an order to another month, so search all partitions for its key.
    return _overwrite_records(
        run, records, lambda: run.target.matching(staged, "object_id AS order_key")
    )


def parse_deliveries(run: RunContext) -> LoadOutput:
    staged = run.new(tables.STG_DELIVERIES)

    def read_existing() -> DataFrame:
        month_filter = build_order_month_filter(staged)
        return run.target.matching(
            staged,
            "object_id AS delivery_id",
            "update_ts AS order_ts",
            within=month_filter,
        )

    return _overwrite_records(
        run,
        parse_delivery_records(staged, *DELIVERY_FIELDS, payload="object_value"),
        read_existing,
    )


def parse_transactions(run: RunContext) -> LoadOutput:
    staged = run.new(tables.STG_EVENTS)

    def read_existing() -> DataFrame:
        min_event_id = compute_aggregate(staged, expr("coalesce(min(id), 0)"))
        return run.target.matching(
            staged, "id AS event_id", within=f"event_id >= {min_event_id}"
        )

    return _overwrite_records(run, parse_transactions_with_month(staged), read_existing)


ORDERS = Load(
    "parse_orders", tables.ORDER_RECORDS, parse_orders, reads=(tables.STG_ORDERS,)
)
DELIVERIES = Load(
    "parse_deliveries",
    tables.DELIVERY_RECORDS,
    parse_deliveries,
    reads=(tables.STG_DELIVERIES,),
)
TRANSACTIONS = Load(
    "parse_transactions",
    tables.BONUS_TRANSACTIONS,
    parse_transactions,
    reads=(tables.STG_EVENTS,),
)
LOADS = (ORDERS, DELIVERIES, TRANSACTIONS)
