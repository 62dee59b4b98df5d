"""Cursor tracking, batching and row-count auditing for incremental loads."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from larder.functions.times import timestamp_literal_sql
from larder.operators.batches import take_oldest_rows, plan_batches
from larder.operators.constraints import ConstraintViolationError
from larder.operators.joins import union_all
from larder.plans.next_batch import CUTOFF
from larder.sources.tables import Sources, read_source
from larder.storage.scratch import materialize_with_metric
from larder.threads import run_in_parallel
from larder.warehouse import staging
from larder.warehouse.settings import Settings
from larder.warehouse.staging import INITIAL_CURSOR_ID, StagingLoad
from larder.warehouse.store import Warehouse
from larder.warehouse.tables import MIN_TIMESTAMP

log = logging.getLogger(__name__)

EARLY_CUTOFF = datetime(2024, 2, 1)


def incremental_resume(
    spark: SparkSession,
    source_dir: str,
    cutoffs: tuple[datetime, ...] = (EARLY_CUTOFF, CUTOFF),
) -> DataFrame:
    """Report rows read and cursor position per run: one at each cutoff, one over all data, and a no-op rerun."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    snapshots = [*map(sources.before, cutoffs), sources, sources]

    def collect_run_stats(load: StagingLoad) -> list[tuple]:
        run_stats = []
        for run_no, snapshot in enumerate(snapshots, start=1):
            report = load.run(warehouse, snapshot[load.source])
            cursor = load.cursor(warehouse)
            cursor_values = (cursor.get("last_loaded_id"), cursor.get("last_loaded_ts"))
            run_stats.append((load.source, run_no, report.rows_read, *cursor_values))
        return run_stats

    orders_load = replace(staging.ORDERS, passes_rejects=True)
    outbox_stats, order_stats = run_in_parallel(
        spark,
        partial(collect_run_stats, staging.EVENTS),
        partial(collect_run_stats, orders_load),
    )
    schema = "source_table string, run_no int, rows_read bigint, last_loaded_id bigint, last_loaded_ts string"
    stats = spark.createDataFrame(outbox_stats + order_stats, schema)
    return stats.withColumn(
        "last_loaded_ts", col("last_loaded_ts").cast("timestamp_ntz")
    )


def load_audit(
    spark: SparkSession, source_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the audit log of three staging loads, each run in two batches split at `cutoff`."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)

    def stage_batches(load: StagingLoad) -> None:
        for batch_sources in (sources.before(cutoff), sources.since(cutoff)):
            load.stage(warehouse, batch_sources[load.source])

    run_in_parallel(
        spark,
        *(
            partial(stage_batches, load)
            for load in (staging.ORDERS, *staging.DELIVERY_SYSTEM)
        ),
    )
    return warehouse.audit().drop("rows_pending", "closed")


def load_all_or_nothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which staging loads commit in strict mode, where one invalid row fails the load."""
    sources = Sources.from_folder(spark, source_dir)
    warehouse = Warehouse.temporary(spark)

    def try_strict_load(load: StagingLoad) -> DataFrame:
        try:
            load.run(warehouse, sources[load.source], Settings(strict=True))
            violation_count = 0
        except ConstraintViolationError as error:
            violation_count = error.row_count
        return warehouse.read(load.target).selectExpr(
            f"'{load.name}' AS load_name",
            f"{violation_count}L AS violations",
            f"{violation_count} = 0 AS committed",
            "count(*) AS rows_stored",
        )

    loads = (staging.RANKS, staging.ORDERS, *staging.DELIVERY_SYSTEM)
    return union_all(
        run_in_parallel(spark, *(partial(try_strict_load, load) for load in loads))
    )


def get_last_event_id_before(outbox: DataFrame, cutoff: datetime) -> int:
    """Return the highest event id before `cutoff`, or the initial cursor id if there is none."""
    earlier_events = outbox.filter(f"event_ts < {timestamp_literal_sql(cutoff)}")
    return earlier_events.selectExpr(f"coalesce(max(id), {INITIAL_CURSOR_ID})").first()[
        0
    ]


def get_next_event_batch(
    outbox: DataFrame, cursor: int, batch_size: int
) -> tuple[DataFrame, int]:
    """Return up to `batch_size` events after `cursor` in id order, numbered from 1, and the updated cursor."""
    batch = take_oldest_rows(outbox.filter(f"id > {cursor}"), ["id"], batch_size)
    # The unpartitioned window is safe because its input is limited to `batch_size` rows.
    position = row_number().over(Window.orderBy("id")).alias("batch_position")
    numbered, last_id = materialize_with_metric(
        batch.select("id", position, expr("* EXCEPT (id)")), F.max("id")
    )
    return numbered, cursor if last_id is None else last_id


def ordered_batch(
    spark: SparkSession,
    source_dir: str,
    loaded_until: datetime = EARLY_CUTOFF,
    batch_size: int = 15_000,
) -> DataFrame:
    """Return the next outbox batch, assuming all events before `loaded_until` are already loaded."""
    outbox = read_source(spark, source_dir, "bonus_outbox")
    batch, cursor = get_next_event_batch(
        outbox, get_last_event_id_before(outbox, loaded_until), batch_size
    )
    log.info("The next outbox batch starts after id %d", cursor)
    return batch


def backlog_batches(
    spark: SparkSession, source_dir: str, batch_size: int = 10_000
) -> DataFrame:
    """Split the order version backlog into batches and return each batch's size and (timestamp, id) bounds."""
    backlog = read_source(spark, source_dir, "order_docs").filter(
        f"update_ts > {timestamp_literal_sql(MIN_TIMESTAMP)}"
    )
    return plan_batches(backlog, ["update_ts", "_id"], batch_size).selectExpr(
        "batch_no",
        "row_count",
        "first.update_ts AS first_ts",
        "first._id AS first_id",
        "last.update_ts AS last_ts",
        "last._id AS last_id",
    )
