"""Commit load output using write-audit-publish, so a load can be safely retried after a failure at any point.

All output is first written as uncommitted drafts, invisible to readers, and validated. The target rows are then
published, followed by the pending rows; the caller saves its cursor last. An interrupted load rereads
the same input, and its merge matches the rows that were already published.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from larder.operators.constraints import (
    ConstraintViolationError,
    Rules,
    find_duplicate_keys,
    find_violations,
)
from larder.operators.joins import union_all, find_missing_keys
from larder.operators.merge import upsert
from larder.operators.sieve import prefilter_duplicate_keys, should_prefilter
from larder.storage.schema import ForeignKey, Table
from larder.storage.table import UncommittedBatch, StoredTable
from larder.threads import run_in_parallel
from larder.warehouse.periods import build_parent_partition_filter
from larder.warehouse.store import LoadReport, Warehouse
from larder.warehouse.tables import build_quarantine_table

_TO_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"


@dataclass(frozen=True)
class Rejects:
    """The subset of `rows` that violates `rules`. The `key` and `record` columns are quarantined as JSON."""

    rows: DataFrame
    rules: Rules
    key: Sequence[str]
    record: Sequence[str] = ("* EXCEPT (rule)",)

    def for_quarantine(self) -> DataFrame:
        return find_violations(self.rows, self.rules).selectExpr(
            f"to_json(struct({', '.join(self.key)}), {_TO_JSON_OPTIONS}) AS record_key",
            "rule",
            f"to_json(struct({', '.join(self.record)}), {_TO_JSON_OPTIONS}) AS record",
        )


@dataclass(frozen=True)
class LoadOutput:
    """The changes and rejected rows to commit for a load.

    Attributes:
        changes: the output of a merge operator for the target table.
        also: changes to auxiliary tables, such as the pending table, that are published after the target.
        first: auxiliary changes that are published before the target, because a retry would not detect them again.
        keys_checked: whether the changes have exactly the keys of a table whose keys were already validated.
    """

    changes: DataFrame
    rejects: Sequence[Rejects] = ()
    also: Mapping[Table, DataFrame] = field(default_factory=dict)
    first: Mapping[Table, DataFrame] = field(default_factory=dict)
    keys_checked: bool = False


def raise_on_rejects(
    table: Table, rejects: Sequence[Rejects], row_count: int | None = None
) -> None:
    """Raise `ConstraintViolationError` listing the violated rules, if there are any. Used in strict mode."""
    violation_counts = _count_by_rule(
        [find_violations(reject_set.rows, reject_set.rules) for reject_set in rejects]
    )
    if violation_counts:
        raise ConstraintViolationError(table.name, violation_counts, row_count)


def commit(
    warehouse: Warehouse,
    load_name: str,
    target: StoredTable,
    output: LoadOutput,
    compact_after: int | None = None,
) -> LoadReport:
    """Write, validate and publish a load's output. The caller sets `rows_read` on the returned report."""

    def write_changes() -> UncommittedBatch:
        draft = target.draft(output.changes)
        if draft.invalid_rows or (draft.batch.rows and not output.keys_checked):
            _enforce_constraints(warehouse, target, draft)
        return draft

    def write_rejects() -> UncommittedBatch:
        rejected = union_all(
            reject_set.for_quarantine() for reject_set in output.rejects
        ).distinct()
        return quarantine.draft(
            upsert(
                quarantine.matching(rejected, "record_key"),
                rejected,
                quarantine.table.key,
            )
        )

    def build_auxiliary_writers(changes: Mapping[Table, DataFrame]) -> dict:
        changes_by_table = {warehouse.open(table): df for table, df in changes.items()}
        return {
            stored_table: partial(stored_table.draft, df)
            for stored_table, df in changes_by_table.items()
        }

    quarantine = warehouse.open(build_quarantine_table(target.table))
    writers = build_auxiliary_writers(output.first) | {target: write_changes}
    if output.rejects:
        writers[quarantine] = write_rejects
    writers |= build_auxiliary_writers(output.also)

    drafts = dict(zip(writers, run_in_parallel(warehouse.spark, *writers.values())))
    for stored_table, draft in drafts.items():
        stored_table.publish(draft)
        if compact_after and len(stored_table.batches) > compact_after:
            stored_table.compact()

    action_counts = drafts[target].actions
    return LoadReport(
        load_name,
        rows_rejected=sum(drafts[quarantine].actions.values()) if output.rejects else 0,
        rows_pending=sum(
            stored_table.row_count
            for stored_table in drafts
            if stored_table.table.layer == "pending"
        ),
        inserted=action_counts["inserted"],
        updated=action_counts["updated"],
        closed=action_counts["closed"],
        unchanged=action_counts["unchanged"] + action_counts["confirmed"],
        rows_stored=target.row_count,
    )


def _enforce_constraints(
    warehouse: Warehouse, target: StoredTable, draft: UncommittedBatch
) -> None:
    """Delete the draft and raise if it violates a not-null, check, unique or foreign key constraint."""
    table = target.table
    df = target.scan([draft.batch])
    duplicate_candidates = (
        prefilter_duplicate_keys(df, table.key)[0]
        if should_prefilter(draft.batch.rows)
        else df
    )
    violations = [
        find_duplicate_keys(duplicate_candidates, table.key).selectExpr(
            "'unique_key' AS rule"
        )
    ]
    if draft.invalid_rows:
        violations.append(find_violations(df, table.rules))

    def find_orphans(foreign_key: ForeignKey, full_scan: bool) -> DataFrame:
        surrogate_col = foreign_key.parent.surrogate
        parent_table = warehouse.open(foreign_key.parent)
        if full_scan:
            parent_rows = parent_table.read()
        else:
            parent_rows = parent_table.matching(
                df,
                *foreign_key.as_parent_key,
                within=build_parent_partition_filter(df, foreign_key),
            )
        # Join on the natural key: both tables derive the surrogate key from it, and it is shorter and compresses far better.
        missing_keys = find_missing_keys(
            df.selectExpr(*foreign_key.as_parent_key),
            parent_rows.select(*foreign_key.parent.key),
        )
        return missing_keys.selectExpr(f"'{surrogate_col}_orphan' AS rule")

    def count_violations(full_scan: bool) -> dict[str, int]:
        return _count_by_rule(
            [
                *violations,
                *(
                    find_orphans(foreign_key, full_scan)
                    for foreign_key in table.foreign_keys
                ),
            ]
        )

    # Try a partition-pruned check first: an incremental batch's parent rows are in the same month partitions,
    # except while a backfill is moving them.
    if target.row_count and not count_violations(full_scan=False):
        return
    violation_counts = count_violations(full_scan=True)
    if violation_counts:
        draft.folder.remove()
        raise ConstraintViolationError(table.name, violation_counts)


def _count_by_rule(violations: Sequence[DataFrame]) -> dict[str, int]:
    if not violations:
        return {}
    return dict(
        union_all(df.select("rule") for df in violations)
        .groupBy("rule")
        .count()
        .collect()
    )
