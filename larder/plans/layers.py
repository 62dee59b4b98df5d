"""Build complete warehouse layers from the sources and summarise the stored results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.plans.first_load import build_temp_warehouse
from larder.plans.next_batch import CUTOFF, run_initial_and_incremental
from larder.plans.recovery import run_with_simulated_failure
from larder.sources.tables import Sources
from larder.warehouse import facts, marts, staging, status
from larder.warehouse.backfill import restate
from larder.warehouse.jobs import ALL_LOADS, DIMENSION_LOADS, run_loads
from larder.warehouse.store import Warehouse


def run_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all three source systems; report each table's size and cursor."""
    return status.staging_status(
        build_temp_warehouse(spark, source_dir, *staging.LOADS)
    )


def run_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seven dimensions from the staging tables; report their sizes."""
    return status.dimension_status(
        build_temp_warehouse(spark, source_dir, *DIMENSION_LOADS)
    )


def run_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both fact tables from the staging and dimension tables; report control totals by month."""
    return status.fact_totals(build_temp_warehouse(spark, source_dir, *facts.LOADS))


def run_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both marts from the fact tables; report monthly payables."""
    return status.payables(build_temp_warehouse(spark, source_dir, *marts.LOADS))


def run_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every load; report the size of every table."""
    return status.table_sizes(build_temp_warehouse(spark, source_dir, *ALL_LOADS))


def held_rows_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every load; report quarantined and pending row counts by table and reason."""
    return status.held_rows(build_temp_warehouse(spark, source_dir, *ALL_LOADS))


def run_warehouse_restart(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fail an incremental run between the sales fact write and its cursor update, then rerun; report table sizes."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_loads(warehouse, ALL_LOADS, sources.before(cutoff))
    run_with_simulated_failure(
        warehouse, ALL_LOADS, sources, before_cursor_of=facts.SALES
    )
    run_loads(warehouse, ALL_LOADS, sources)
    return status.table_sizes(warehouse)


def run_warehouse_backfill(
    spark: SparkSession,
    source_dir: str,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 4, 1),
) -> DataFrame:
    """Backfill a period of a warehouse loaded in two runs; report monthly row counts and amounts before and after."""
    warehouse = run_initial_and_incremental(
        spark, source_dir, CUTOFF, *ALL_LOADS
    ).warehouse
    join_keys = ["load_name", "period"]
    before = status.monthly_amounts(warehouse).toDF(
        *join_keys, "rows_before", "amount_before"
    )
    restate(warehouse, start, end)
    after = status.monthly_amounts(warehouse).toDF(
        *join_keys, "rows_after", "amount_after"
    )
    metrics = ("rows_before", "rows_after", "amount_before", "amount_after")
    return before.join(after, join_keys, "full").selectExpr(
        *join_keys, *(f"coalesce({name}, 0) AS {name}" for name in metrics)
    )
