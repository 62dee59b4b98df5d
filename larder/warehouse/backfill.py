"""Backfill a date range from current staging data to apply updates that the insert-only tables ignored.

Existing order headers are modified last. Until then they still identify the affected orders and months, so a
run that fails at any point can be recovered by rerunning it. Cursors are not advanced, and no other load may
run concurrently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from larder.functions.times import timestamp_literal_sql
from larder.operators.constraints import filter_valid_rows
from larder.operators.merge import insert_absent, synchronize
from larder.operators.pending import filter_pending_rows, filter_ready_rows
from larder.storage.schema import Table
from larder.storage.scratch import scratch_scope, stash
from larder.threads import run_in_parallel
from larder.warehouse import facts, headers, marts, tables
from larder.warehouse.commit import LoadOutput, Rejects, commit
from larder.warehouse.periods import materialize_with_month_filter
from larder.warehouse.settings import Tariff
from larder.warehouse.store import LoadReport, Warehouse


def restate(
    warehouse: Warehouse, start: date, end: date, tariff: Tariff = Tariff()
) -> list[LoadReport]:
    """Rebuild the headers and facts for orders placed in [`start`, `end`), and the marts for the affected months.

    An order is affected if its stored header or its latest version falls in the range. Rows that no longer
    qualify are deleted; the other dimensions are not modified. The operation is idempotent.
    """
    period_filter = f"order_ts >= {timestamp_literal_sql(start)} AND order_ts < {timestamp_literal_sql(end)}"
    partition_filter = (
        f"order_month BETWEEN DATE '{start.replace(day=1)}' AND DATE '{end}'"
    )
    existing_headers = warehouse.read(tables.DM_ORDERS)
    staged_orders = warehouse.read(tables.ORDER_RECORDS)
    with scratch_scope():
        existing_keys, staged_keys = (
            df.filter(partition_filter).filter(period_filter).select("order_key")
            for df in (existing_headers, staged_orders)
        )
        job = _Restatement(
            warehouse, stash(existing_keys.union(staged_keys).distinct())
        )
        orders = stash(job.concerned(tables.ORDER_RECORDS))
        lookups = map(
            warehouse.read,
            (tables.DM_USERS, tables.DM_TIMESTAMPS, tables.DM_RESTAURANTS),
        )
        resolved = stash(headers.resolve_orders(orders, *lookups))
        restated = tables.DM_ORDERS.conform(filter_ready_rows(resolved))
        _, month_filter = materialize_with_month_filter(
            job.concerned(tables.DM_ORDERS)
            .union(restated)
            .select("order_month")
            .distinct()
        )

        header_inserts = insert_absent(
            job.concerned(tables.DM_ORDERS), restated, tables.DM_ORDERS.key
        )
        commit(
            warehouse,
            "restate",
            warehouse.open(tables.DM_ORDERS),
            LoadOutput(header_inserts),
        )
        reports = run_in_parallel(
            warehouse.spark,
            lambda: job.sales(orders, restated),
            lambda: job.tips(restated),
        )
        reports += job.marts(
            existing_headers.join(job.keys, "order_key", "left_anti").unionByName(
                restated
            ),
            month_filter,
            tariff,
        )
        replacements = {
            tables.DM_ORDERS: restated,
            headers.PENDING_ORDERS: filter_pending_rows(resolved),
        }
        return [
            *reports,
            job.replace(replacements, [headers.get_order_rejects(orders)]),
        ]


@dataclass(frozen=True)
class _Restatement:
    """Backfill steps for the orders identified by `keys`."""

    warehouse: Warehouse
    keys: DataFrame

    def concerned(self, table: Table) -> DataFrame:
        join_key = (
            "order_key" if "order_key" in table.columns else "order_key AS order_id"
        )
        return self.warehouse.open(table).matching(self.keys, join_key)

    def sales(self, orders: DataFrame, order_headers: DataFrame) -> LoadReport:
        transactions = stash(self.concerned(tables.BONUS_TRANSACTIONS))
        products = self.read(tables.DM_PRODUCTS)
        joined = facts.match_with_headers(orders, transactions, order_headers, products)
        resolved = stash(facts.resolve_sales(joined))
        replacements = {
            tables.FCT_SALES: filter_ready_rows(resolved),
            facts.PENDING_SALES: filter_pending_rows(resolved),
        }
        return self.replace(replacements, facts.get_line_rejects(orders, transactions))

    def tips(self, order_headers: DataFrame) -> LoadReport:
        records = self.concerned(tables.DELIVERY_RECORDS)
        deliveries = self.read(tables.DM_DELIVERIES)
        resolved = stash(facts.resolve_tips(records, deliveries, order_headers))
        replacements = {
            tables.FCT_DELIVERIES: facts.build_order_delivery_facts(resolved),
            facts.PENDING_TIPS: filter_pending_rows(resolved),
        }
        return self.replace(replacements, [facts.get_tip_rejects(resolved)])

    def marts(
        self, all_headers: DataFrame, month_filter: str, tariff: Tariff
    ) -> list[LoadReport]:
        totals = stash(
            marts.order_totals(self.read(tables.FCT_SALES).filter(month_filter))
        )
        delivered = marts.delivered_orders(
            self.read(tables.FCT_DELIVERIES).filter(month_filter), totals
        )
        daily_settlement = marts.settlement(
            all_headers.filter(month_filter),
            totals,
            self.read(tables.DM_RESTAURANTS),
            tariff,
        )
        monthly_ledger = marts.courier_ledger(
            delivered, self.read(tables.DM_COURIERS), tariff
        )

        def rebuild_mart(mart: Table, df: DataFrame) -> LoadReport:
            computed = stash(df)
            rules = marts.build_mart_rules(mart)
            existing = (
                self.read(mart)
                .withColumn("order_month", expr(marts.MONTH_EXPR_BY_MART[mart]))
                .filter(month_filter)
            )
            valid = mart.conform(
                filter_valid_rows(computed, rules).withColumn("is_stale", lit(False))
            )
            changes = synchronize(existing.drop("order_month"), valid, mart.key)
            return self.store(
                mart, LoadOutput(changes, [Rejects(computed, rules, mart.key)])
            )

        return run_in_parallel(
            self.warehouse.spark,
            lambda: rebuild_mart(tables.SETTLEMENT, daily_settlement),
            lambda: rebuild_mart(tables.COURIER_LEDGER, monthly_ledger),
        )

    def replace(
        self, replacements: Mapping[Table, DataFrame], rejects: Sequence[Rejects]
    ) -> LoadReport:
        """Synchronize the affected rows of the target table, then of its pending table, with `replacements`."""
        # Surrogate keys are derived from the other columns, so exclude them from the shuffle and comparison.
        (target, changes), *pending_changes = (
            (
                table,
                synchronize(
                    self.concerned(table).select(*table.columns),
                    table.conform(df),
                    table.key,
                ),
            )
            for table, df in replacements.items()
        )
        return self.store(target, LoadOutput(changes, rejects, dict(pending_changes)))

    def read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def store(self, table: Table, output: LoadOutput) -> LoadReport:
        report = commit(
            self.warehouse, f"restate_{table.name}", self.warehouse.open(table), output
        )
        return self.warehouse.record(report)
