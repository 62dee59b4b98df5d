"""Join the closed order and bonus transaction streams, regardless of arrival order."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.operators.merge import insert_absent
from larder.storage.schema import Table
from larder.storage.table import UncommittedBatch, StoredTable
from larder.streaming.runner import start
from larder.threads import run_in_parallel
from larder.warehouse import tables
from larder.warehouse.parsing import parse_transactions_with_month
from larder.warehouse.store import Warehouse

BONUS_TOTAL_TYPE = "decimal(28,5)"

CLOSED_ORDERS = Table(
    "live",
    "closed_orders",
    {
        "order_key": "string",
        "update_ts": tables.TIMESTAMP_TYPE,
        "order_date": "string",
        "product_ids": "array<string>",
    },
    key=("order_key", "update_ts"),
    nullable=("product_ids",),
)
TRANSACTIONS = replace(tables.BONUS_TRANSACTIONS, layer="live")
SALE_MATCHES = Table(
    "live",
    "sale_matches",
    {
        "order_key": "string",
        "update_ts": tables.TIMESTAMP_TYPE,
        "event_id": "bigint",
        "matched_lines": "int",
        "bonus_payment": BONUS_TOTAL_TYPE,
        "bonus_grant": BONUS_TOTAL_TYPE,
    },
    key=("order_key", "update_ts", "event_id"),
)


def matches(orders_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Join each order version to its transactions and sum the payments for the products in that version."""

    def build_sum_sql(amount_field: str) -> str:
        merge_lambda = f"(total, line) -> CAST(total + coalesce(line.{amount_field}, 0) AS {BONUS_TOTAL_TYPE})"
        return f"aggregate(lines, CAST(0 AS {BONUS_TOTAL_TYPE}), {merge_lambda}) AS {amount_field}"

    matched_lines_sql = "filter(coalesce(payments, array()), line -> array_contains(product_ids, line.product_id)) AS lines"
    joined_df = orders_df.join(transactions_df, ["order_key", "order_date"]).selectExpr(
        *SALE_MATCHES.key, matched_lines_sql
    )
    return joined_df.selectExpr(
        *SALE_MATCHES.key,
        "size(lines) AS matched_lines",
        build_sum_sql("bonus_payment"),
        build_sum_sql("bonus_grant"),
    )


def append_matches(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Match a micro-batch's new orders and transactions with each other and with all previously stored ones.

    Matches are committed before the orders and transactions. Until those are committed too, a replay
    still treats their rows as new.
    """
    orders_table, transactions_table, matches_table = map(
        warehouse.open, (CLOSED_ORDERS, TRANSACTIONS, SALE_MATCHES)
    )

    def stage_new_rows(target_table: StoredTable, df: DataFrame) -> UncommittedBatch:
        return target_table.draft(
            insert_absent(
                target_table.matching(df, *target_table.table.key),
                df,
                target_table.table.key,
            )
        )

    order_versions_df = (
        batch_df.filter("id IS NULL").select(*CLOSED_ORDERS.columns).distinct()
    )
    events_df = (
        batch_df.filter("id IS NOT NULL")
        .select("id", "event_type", "event_value")
        .distinct()
    )
    uncommitted_orders, uncommitted_transactions = run_in_parallel(
        warehouse.spark,
        partial(stage_new_rows, orders_table, order_versions_df),
        partial(
            stage_new_rows, transactions_table, parse_transactions_with_month(events_df)
        ),
    )
    new_orders_df = orders_table.scan([uncommitted_orders.batch])
    new_transactions_df = transactions_table.scan(
        [uncommitted_transactions.batch]
    ).selectExpr(*TRANSACTIONS.columns)
    matches_df = matches(
        new_orders_df,
        transactions_table.matching(new_orders_df, "order_key").unionByName(
            new_transactions_df
        ),
    ).union(
        matches(
            orders_table.matching(new_transactions_df, "order_key"), new_transactions_df
        )
    )
    affected_keys_df = new_orders_df.select("order_key").union(
        new_transactions_df.select("order_key")
    )
    matches_table.publish(
        matches_table.draft(
            insert_absent(
                matches_table.matching(affected_keys_df, "order_key"),
                matches_df,
                SALE_MATCHES.key,
            )
        )
    )
    orders_table.publish(uncommitted_orders)
    transactions_table.publish(uncommitted_transactions)


def start_sale_matches_stream(
    documents_df: DataFrame,
    events_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends to `SALE_MATCHES` once both an order and its transaction have arrived."""
    closed_orders_df = documents_df.filter(
        "final_status = 'CLOSED' AND order_date IS NOT NULL"
    ).selectExpr(
        "_id AS order_key", "update_ts", "order_date", "order_items.id AS product_ids"
    )
    combined_df = closed_orders_df.unionByName(events_df, allowMissingColumns=True)
    return start(
        combined_df, warehouse, SALE_MATCHES.name, append_matches, trigger_interval
    )
