"""Recovery tests: inject a failure between a load's write and its cursor commit to show that reruns are idempotent."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.plans.next_batch import CUTOFF
from larder.sources.tables import Sources
from larder.warehouse import staging
from larder.warehouse.jobs import AnyLoad, run_loads
from larder.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised to deliberately interrupt a load during a recovery test."""


class _FaultInjectingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, load_name: str):
        super().__init__(warehouse.spark, warehouse.root)
        self._load_name = load_name

    def save_cursor(self, load_name: str, cursor: dict) -> None:
        if load_name == self._load_name:
            raise SimulatedFailure(load_name)
        super().save_cursor(load_name, cursor)


def run_with_simulated_failure(
    warehouse: Warehouse,
    loads: Sequence[AnyLoad],
    sources: Sources,
    before_cursor_of: AnyLoad,
) -> None:
    """Run `loads`, failing the `before_cursor_of` load after it writes its rows but before it saves its cursor."""
    try:
        run_loads(
            _FaultInjectingWarehouse(warehouse, before_cursor_of.name), loads, sources
        )
    except* SimulatedFailure:
        log.info("Stopped %s before it saved its cursor", before_cursor_of.name)


def incremental_replay(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the staged outbox events after replaying a second batch that failed before saving its cursor.

    `batch_no` is 1 or 2 for every event: all events are already stored, so the replay writes no third batch.
    """
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_loads(warehouse, [staging.EVENTS], sources.before(cutoff))
    run_with_simulated_failure(
        warehouse, [staging.EVENTS], sources, before_cursor_of=staging.EVENTS
    )
    run_loads(warehouse, [staging.EVENTS], sources)
    return warehouse.open(staging.EVENTS.target).read_with_batch().drop("action")
