"""Entry points that run groups of loads: a source system, a layer or the whole warehouse."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, wait

from pyspark.sql import SparkSession

from larder.sources.tables import Sources
from larder.storage.schema import Table
from larder.threads import run_in_background, run_in_parallel
from larder.warehouse import dimensions, facts, headers, marts, parsing, staging
from larder.warehouse.load import Load
from larder.warehouse.settings import Settings
from larder.warehouse.staging import StagingLoad
from larder.warehouse.store import LoadReport, Warehouse
from larder.warehouse.tables import build_quarantine_table

AnyLoad = StagingLoad | Load

DIMENSION_LOADS = dimensions.LOADS + headers.LOADS

# Topologically sorted: every load comes after the loads that write its inputs.
ALL_LOADS: tuple[AnyLoad, ...] = (
    staging.LOADS + parsing.LOADS + DIMENSION_LOADS + facts.LOADS + marts.LOADS
)

GROUPS: dict[str, tuple[AnyLoad, ...]] = {
    "bonus-system": staging.BONUS_SYSTEM,
    "order-system": staging.ORDER_SYSTEM,
    "delivery-system": staging.DELIVERY_SYSTEM,
    "staging": staging.LOADS,
    "dimensions": (parsing.ORDERS, parsing.DELIVERIES, *DIMENSION_LOADS),
    "facts": (parsing.TRANSACTIONS, *facts.LOADS),
    "marts": marts.LOADS,
    "all": ALL_LOADS,
}


def with_upstream(*loads: AnyLoad) -> list[AnyLoad]:
    """Return the given loads and their transitive dependencies in dependency order."""
    ordered: list[AnyLoad] = []
    for load in loads:
        upstream = [
            other for other in ALL_LOADS if set(other.outputs) & set(load.inputs)
        ]
        ordered += [
            required
            for required in (*with_upstream(*upstream), load)
            if required not in ordered
        ]
    return ordered


def run_in_dependency_order(
    spark: SparkSession, loads: Sequence[AnyLoad], run_load: Callable[[AnyLoad], object]
) -> list:
    """Run loads concurrently, starting each once the earlier loads that write its inputs have finished.

    A failed load blocks only its downstream loads. After all other loads finish, the failures are
    raised together as an `ExceptionGroup`.
    """

    def run_after(upstream: list[Future], load: AnyLoad) -> object:
        for dependency in upstream:
            dependency.result()
        return run_load(load)

    future_by_table: dict[Table, Future] = {}
    futures = []
    for load in loads:
        upstream = [
            future_by_table[table] for table in load.inputs if table in future_by_table
        ]
        futures.append(run_in_background(spark, run_after, upstream, load))
        future_by_table |= dict.fromkeys(load.outputs, futures[-1])

    wait(futures)
    errors = list(
        dict.fromkeys(future.exception() for future in futures if future.exception())
    )
    if errors:
        unfinished = ", ".join(
            load.name for load, future in zip(loads, futures) if future.exception()
        )
        raise ExceptionGroup(f"Loads not finished: {unfinished}", errors)
    return [future.result() for future in futures]


def run_loads(
    warehouse: Warehouse,
    loads: Sequence[AnyLoad],
    sources: Sources | None = None,
    settings: Settings = Settings(),
) -> list[LoadReport]:
    """Run each load once. Only staging loads need `sources`."""

    def run_load(load: AnyLoad) -> LoadReport:
        if isinstance(load, StagingLoad):
            return load.run(warehouse, sources[load.source], settings)
        return load.run(warehouse, settings)

    return run_in_dependency_order(warehouse.spark, loads, run_load)


def get_quarantine_and_pending_tables() -> list[Table]:
    """Return the quarantine and pending tables of all loads."""
    pending_tables = [
        load.waiting.table
        for load in ALL_LOADS
        if isinstance(load, Load) and load.waiting
    ]
    return [build_quarantine_table(load.target) for load in ALL_LOADS] + pending_tables


def get_all_tables() -> list[Table]:
    """Return every table that the loads write."""
    return [
        table for load in ALL_LOADS for table in load.outputs
    ] + get_quarantine_and_pending_tables()


def compact(warehouse: Warehouse, tables: Sequence[Table] | None = None) -> None:
    """Compact each table (default: all that the loads write) into one batch. Must not overlap with a running load."""
    run_in_parallel(
        warehouse.spark,
        *(warehouse.open(table).compact for table in tables or get_all_tables()),
    )
