"""Repair incorrect validity intervals in an SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larder.operators.constraints import ConstraintViolationError
from larder.operators.history import audit_intervals, find_invalid_intervals
from larder.storage.scratch import materialize


def repair_history(
    history: DataFrame, key_columns: Sequence[str], path: str
) -> DataFrame:
    """Write the full history to a new folder at `path`, with each version ending where the next starts.

    Intervals overlap when an update resets `active_to` on all older versions, which causes duplicate
    rows in point-in-time joins. The output is read back and validated. Returns the
    versions that needed repair, with `stored_to`, `repaired_to` and `overlap_count`.
    """
    audited = materialize(audit_intervals(history, key_columns))
    repaired = audited.withColumn("active_to", audited["repaired_to"]).select(
        *history.columns
    )
    repaired.write.parquet(path)

    written = history.sparkSession.read.schema(repaired.schema).parquet(path)
    violation_counts = dict(
        find_invalid_intervals(written, key_columns)
        .groupBy("problem")
        .count()
        .collect()
    )
    if violation_counts:
        raise ConstraintViolationError(path, violation_counts)
    return audited.filter("NOT active_to <=> repaired_to").selectExpr(
        *key_columns,
        "active_from",
        "active_to AS stored_to",
        "repaired_to",
        "overlap_count"
    )
