"""Migration of a legacy warehouse whose dimensions and facts are linked by serial ids.

The legacy warehouse is a folder with one Parquet table per dimension and fact, named after its target table. Each
has a unique `id`, which increases across the versions of a key, and the same columns as its target, except that
the columns in `FOREIGN_KEY_LOOKUPS` replace the parents' business keys and versions are not numbered. History that
is no longer in the sources is preserved, and the regular loads continue from it.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from larder.functions.times import month_start
from larder.operators.constraints import ConstraintViolationError, find_duplicate_keys
from larder.operators.merge import insert_absent
from larder.operators.scans import Scanner, by_group_size, count_before, lead_scan
from larder.storage.schema import Table
from larder.storage.scratch import scratch_scope, stash
from larder.threads import run_in_parallel
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput, commit
from larder.warehouse.store import LoadReport, Warehouse

_RESTAURANT_LOOKUP = (
    tables.DM_RESTAURANTS,
    "restaurant_id",
    "version_no AS restaurant_version",
)

# Maps each legacy foreign key column to the parent table whose `id` it references and the columns to select from it.
FOREIGN_KEY_LOOKUPS = {
    tables.DM_PRODUCTS: {"restaurant_id": _RESTAURANT_LOOKUP},
    tables.DM_ORDERS: {
        "user_id": (tables.DM_USERS, "user_id"),
        "restaurant_id": _RESTAURANT_LOOKUP,
        "timestamp_id": (tables.DM_TIMESTAMPS, "ts AS order_ts"),
    },
    tables.DM_DELIVERIES: {
        "courier_id": (
            tables.DM_COURIERS,
            "courier_id",
            "version_no AS courier_version",
        ),
        "timestamp_id": (tables.DM_TIMESTAMPS, "ts AS delivery_ts"),
    },
    tables.FCT_SALES: {
        "order_id": (tables.DM_ORDERS, "order_key", "order_ts"),
        "product_id": (
            tables.DM_PRODUCTS,
            "restaurant_id AS seller_id",
            "product_id",
            "version_no AS product_version",
        ),
    },
    tables.FCT_DELIVERIES: {
        "order_id": (tables.DM_ORDERS, "order_key", "order_ts"),
        "delivery_id": (
            tables.DM_DELIVERIES,
            "delivery_key",
            "courier_id",
            "courier_version",
        ),
    },
}

# Each table references only tables in earlier levels.
DEPENDENCY_LEVELS = (
    (tables.DM_USERS, tables.DM_RESTAURANTS, tables.DM_COURIERS, tables.DM_TIMESTAMPS),
    (tables.DM_PRODUCTS, tables.DM_ORDERS, tables.DM_DELIVERIES),
    (tables.FCT_SALES, tables.FCT_DELIVERIES),
)


def import_warehouse(legacy_dir: str, warehouse: Warehouse) -> list[LoadReport]:
    """Import all legacy rows into an empty warehouse, assigning version numbers and surrogate keys as a load would.

    Fails on a duplicate id, a constraint violation, an orphaned foreign key, or a row count mismatch between
    a legacy table and its target. An interrupted import is safe to rerun.
    """
    converted_dfs: dict[Table, DataFrame] = {}

    def import_table(table: Table) -> LoadReport:
        legacy_df = warehouse.spark.read.parquet(f"{legacy_dir}/{table.name}")
        if duplicate_count := find_duplicate_keys(legacy_df, ["id"]).count():
            raise ConstraintViolationError(table.name, {"unique_id": duplicate_count})
        converted_dfs[table] = stash(
            _convert_legacy_rows(legacy_df, table, converted_dfs)
        )
        target = warehouse.open(table)
        expected_count = legacy_df.count()
        target.create()
        changes_df = insert_absent(target.read(), converted_dfs[table], table.key)
        report = commit(
            warehouse, f"import_{table.name}", target, LoadOutput(changes_df)
        )
        if report.rows_stored != expected_count:
            raise ConstraintViolationError(
                table.name, {"row_count": abs(report.rows_stored - expected_count)}
            )
        return warehouse.record(replace(report, rows_read=expected_count))

    with scratch_scope():
        return [
            report
            for level in DEPENDENCY_LEVELS
            for report in run_in_parallel(
                warehouse.spark, *(partial(import_table, t) for t in level)
            )
        ]


def _convert_legacy_rows(
    df: DataFrame, table: Table, parent_dfs: dict[Table, DataFrame]
) -> DataFrame:
    """Derive all columns of `table` for the legacy rows, keeping their `id`."""
    for column, (parent, *select_exprs) in FOREIGN_KEY_LOOKUPS.get(table, {}).items():
        lookup_df = parent_dfs[parent].selectExpr("id AS parent_id", *select_exprs)
        df = (
            df.withColumnRenamed(column, "parent_id")
            .join(lookup_df, "parent_id", "left")
            .drop("parent_id")
        )
    if "order_month" in table.columns:
        df = df.withColumn("order_month", month_start("order_ts"))
    if "version_no" not in table.key:
        return df
    business_key = [name for name in table.key if name != "version_no"]

    def rank_versions(versions_df: DataFrame, scan: Scanner) -> DataFrame:
        return scan(
            versions_df,
            business_key,
            ["id"],
            earlier=count_before(),
            next_id=lead_scan("id"),
        )

    versions_df = by_group_size(df, business_key, rank_versions)
    return versions_df.selectExpr(
        "*", "earlier + 1 AS version_no", "next_id IS NULL AS is_current"
    )
