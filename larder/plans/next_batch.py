"""Changes made to each table by an incremental load.

The sources are replayed in two runs, split at a cutoff: the initial run loads rows that arrived before it,
and the incremental run resumes from the saved cursors. Results label each row with the incremental run's action.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from larder.operators.joins import union_all
from larder.plans.first_load import (
    COURIER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    RESTAURANT_COLUMNS,
    SALE_COLUMNS,
    TIP_COLUMNS,
    USER_COLUMNS,
)
from larder.quality.reconcile import find_settlement_differences
from larder.sources.tables import Sources
from larder.storage.schema import Table
from larder.storage.table import StoredTable
from larder.warehouse import dimensions, facts, headers, marts, staging, status, tables
from larder.warehouse.jobs import AnyLoad, run_loads, with_upstream
from larder.warehouse.load import Load
from larder.warehouse.settings import Settings
from larder.warehouse.star import DerivedStar
from larder.warehouse.store import Warehouse

CUTOFF = datetime(2024, 3, 15, 19)
SECOND_RUN_TIME = datetime(2024, 4, 22)


@dataclass(frozen=True)
class IncrementalRunResult:
    """The warehouse after the incremental run, with snapshots of selected tables after the initial run."""

    warehouse: Warehouse
    first: dict[Table, StoredTable]

    def changes(self, table: Table) -> DataFrame:
        """Return all rows with the incremental run's `action` and the run that last wrote each row (`loaded_in`)."""
        is_incremental = f"batch_no > {self.first[table].last_batch}"
        return (
            self.warehouse.open(table)
            .read_with_batch()
            .selectExpr(
                "* EXCEPT (batch_no, action)",
                f"if({is_incremental} AND action <> 'confirmed', action, 'unchanged') AS action",
                f"if({is_incremental}, 2, 1) AS loaded_in",
            )
        )

    def changes_from(self, table: Table, initial_value_sql: str) -> DataFrame:
        """Return `changes` with an extra column: `initial_value_sql` evaluated on the initial run's snapshot."""
        initial_values = (
            self.first[table].read().selectExpr(*table.key, initial_value_sql)
        )
        return self.changes(table).join(initial_values, list(table.key), "left")


def run_initial_and_incremental(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime,
    *loads: AnyLoad,
    remember: tuple[Table, ...] = (),
    settings: Settings = Settings(),
) -> IncrementalRunResult:
    """Run `loads` and their upstream dependencies on source rows before `cutoff`, then on the full sources."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    required_loads = with_upstream(*loads)
    run_loads(warehouse, required_loads, sources.before(cutoff), settings)
    initial_snapshots = {
        table: warehouse.open(table)
        for table in (*remember, *(load.target for load in loads))
    }
    run_loads(warehouse, required_loads, sources, settings)
    return IncrementalRunResult(warehouse, initial_snapshots)


def _get_incremental_changes(
    spark: SparkSession, source_dir: str, cutoff: datetime, load: Load
) -> DataFrame:
    return run_initial_and_incremental(spark, source_dir, cutoff, load).changes(
        load.target
    )


def stg_deliveries_lookback(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = CUTOFF,
    lookback: timedelta = timedelta(days=3),
) -> DataFrame:
    """Stage deliveries incrementally, reading at most `lookback` before the order timestamp cursor."""
    result = run_initial_and_incremental(
        spark,
        source_dir,
        cutoff,
        staging.DELIVERIES,
        settings=Settings(lookback=lookback),
    )
    return result.changes(tables.STG_DELIVERIES).selectExpr(
        "object_id", "update_ts", "object_value", "action"
    )


def dim_users_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the user dimension with each row labelled as inserted, updated or unchanged."""
    return _get_incremental_changes(
        spark, source_dir, cutoff, dimensions.USERS
    ).selectExpr(*USER_COLUMNS, "action")


def dim_restaurants_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return restaurant history, flagging versions opened, closed, or backdated for a late-arriving order."""
    result = run_initial_and_incremental(
        spark, source_dir, cutoff, dimensions.RESTAURANTS
    )
    return result.changes_from(
        tables.DM_RESTAURANTS, "active_from AS earlier_from"
    ).selectExpr(
        *RESTAURANT_COLUMNS,
        "if(action = 'updated', 'unchanged', action) AS action",
        "coalesce(active_from < earlier_from, false) AS backdated",
    )


def dim_couriers_merge(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = CUTOFF,
    as_of: datetime = SECOND_RUN_TIME,
) -> DataFrame:
    """Update courier history from the current staging table, with all changes effective from `as_of`."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_loads(warehouse, with_upstream(dimensions.COURIERS), sources.before(cutoff))
    result = IncrementalRunResult(
        warehouse, {tables.DM_COURIERS: warehouse.open(tables.DM_COURIERS)}
    )
    run_loads(
        warehouse, with_upstream(dimensions.build_courier_catch_up_load(as_of)), sources
    )
    return result.changes(tables.DM_COURIERS).selectExpr(*COURIER_COLUMNS, "action")


def dim_products_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Extend product history with items from later orders. Only open versions are closed."""
    return _get_incremental_changes(
        spark, source_dir, cutoff, dimensions.PRODUCTS
    ).selectExpr(*PRODUCT_COLUMNS, "action")


def dim_orders_merge(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert new and pending order headers. Only the status is updated on existing rows."""
    return _get_incremental_changes(
        spark, source_dir, cutoff, headers.ORDERS
    ).selectExpr(*ORDER_COLUMNS, "action")


def late_dimension_rows(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return orders pending after the initial run, their missing dimensions, and whether the next run loaded them."""
    result = run_initial_and_incremental(
        spark, source_dir, cutoff, headers.ORDERS, remember=(headers.PENDING_ORDERS,)
    )
    loaded_orders = result.warehouse.read(tables.DM_ORDERS).selectExpr(
        "order_key", "'loaded' AS outcome"
    )
    missing_flags = (
        f"array_contains(missing, '{name}') AS {name}_missing"
        for name in ("user", "time", "restaurant")
    )
    pending_orders = (
        result.first[headers.PENDING_ORDERS]
        .read()
        .join(loaded_orders, "order_key", "left")
    )
    return pending_orders.selectExpr(
        "order_key", *missing_flags, "coalesce(outcome, 'waiting') AS outcome"
    )


def pending_order_age(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = CUTOFF,
    as_of: datetime = SECOND_RUN_TIME,
) -> DataFrame:
    """Report the age and missing dimensions of pending orders after the runs at `cutoff` and `as_of`."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    reports = []
    for run_no, (snapshot, run_ts) in enumerate(
        [(sources.before(cutoff), cutoff), (sources, as_of)], start=1
    ):
        run_loads(warehouse, with_upstream(headers.ORDERS), snapshot)
        reports.append(
            status.pending_order_ages(warehouse, run_ts).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return union_all(reports)


def surrogate_key(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the surrogate key of every user and restaurant version, alongside its key after the initial run."""
    result = run_initial_and_incremental(
        spark, source_dir, cutoff, dimensions.USERS, dimensions.RESTAURANTS
    )

    def get_keys(dimension: str, table: Table, version_sql: str) -> DataFrame:
        return result.changes_from(
            table, f"{table.surrogate} AS first_load_id"
        ).selectExpr(
            f"'{dimension}' AS dimension",
            f"{table.key[0]} AS business_key",
            f"{version_sql} AS version_no",
            f"{table.surrogate} AS surrogate_id",
            "first_load_id IS NOT NULL AS in_first_load",
            "first_load_id",
        )

    return union_all(
        [
            get_keys("users", tables.DM_USERS, "1"),
            get_keys("restaurants", tables.DM_RESTAURANTS, "version_no"),
        ]
    )


def fact_product_sales_append(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return sales facts with the run that wrote each row. An order and its event may each arrive in either run."""
    return _get_incremental_changes(spark, source_dir, cutoff, facts.SALES).selectExpr(
        *SALE_COLUMNS, "loaded_in"
    )


def fact_order_deliveries_append(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return delivery facts with the run that wrote each row. Later corrections are ignored."""
    return _get_incremental_changes(
        spark, source_dir, cutoff, facts.ORDER_DELIVERIES
    ).selectExpr(*TIP_COLUMNS, "loaded_in")


def _get_mart_restatements(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime,
    load: Load,
    reward_column: str,
) -> DataFrame:
    mart = load.target
    changes = run_initial_and_incremental(spark, source_dir, cutoff, load).changes_from(
        mart, f"{reward_column} AS earlier_reward"
    )
    return changes.selectExpr(
        *(name for name in mart.columns if name != "is_stale"),
        "if(is_stale, 'stale', action) AS action",
        f"CAST({reward_column} - coalesce(earlier_reward, 0) AS {mart.columns[reward_column]}) AS reward_change",
    )


def mart_settlement_refresh(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the settlement mart with the incremental run's reward change per restaurant and day."""
    return _get_mart_restatements(
        spark, source_dir, cutoff, marts.SETTLEMENT, "restaurant_reward_sum"
    )


def mart_courier_ledger_refresh(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the courier ledger with the incremental run's reward changes. One late rating can reprice a month."""
    return _get_mart_restatements(
        spark, source_dir, cutoff, marts.COURIER_LEDGER, "courier_reward_sum"
    )


def settlement_drift(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare the incrementally loaded settlement with a full rebuild to find drift caused by append-only facts."""
    settlement = run_initial_and_incremental(
        spark, source_dir, cutoff, marts.SETTLEMENT
    ).warehouse.read(tables.SETTLEMENT)
    return find_settlement_differences(
        settlement, DerivedStar.from_folder(spark, source_dir)
    )
