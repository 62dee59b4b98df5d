"""Keyed merge-on-read tables on plain Parquet.

A load writes only its changed rows to a new batch folder, then commits that folder to the table's
journal. Nothing is overwritten, so the cost of a load scales with its batch size, an interrupted load
leaves the table unchanged, and downstream layers can read new batches incrementally.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from larder.operators.constraints import any_violation_sql
from larder.operators.joins import join_condition_sql
from larder.operators.merge import ACTIONS
from larder.operators.sieve import (
    sparse_join,
    semi_join,
    semi_join_wide,
    should_prefilter,
)
from larder.storage.files import Folder, UniqueFolder
from larder.storage.journal import Journal
from larder.storage.schema import Table, to_ddl, create_empty_df
from larder.storage.scratch import COMPACT_WRITE_OPTIONS

# Metadata columns stored with every row: the batch that wrote it and the merge action.
BATCH_COLUMNS = {"batch_no": "int", "action": "string"}


@dataclass(frozen=True)
class Batch:
    """Metadata for a batch folder. `replacing` counts the rows that supersede a row in an earlier batch."""

    number: int
    folder: str
    rows: int
    replacing: int


@dataclass(frozen=True)
class UncommittedBatch:
    """A batch that has been written but not yet committed to its table, with its row counts."""

    batch: Batch
    folder: UniqueFolder
    actions: dict[str, int]
    invalid_rows: int


class StoredTable:
    """A table as of the time it was opened. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = spark
        self.table = table
        self.path = f"{root}/{table.layer}/{table.name}"
        self.journal_path = f"{self.path}/journal"
        self._journal = Journal(spark, self.journal_path)
        state = self._journal.latest or {"row_count": 0, "batches": []}
        self.row_count: int = state["row_count"]
        self.batches = [Batch(**batch) for batch in state["batches"]]

    @property
    def last_batch(self) -> int:
        return self.batches[-1].number if self.batches else 0

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if self._journal.latest is None:
            self._record([], 0)

    def read(self, after: int = 0) -> DataFrame:
        """Read the current rows, optionally only those written after batch number `after`."""
        return self.read_with_batch(after).drop(*BATCH_COLUMNS)

    def read_with_batch(self, after: int = 0) -> DataFrame:
        """Read the same rows as `read`, including the `batch_no` and `action` of each row's latest change."""
        batches = [batch for batch in self.batches if batch.number > after]
        df = self.scan(batches)
        superseding_batches = [batch for batch in batches[1:] if batch.replacing]
        if superseding_batches:
            superseding_df = self.scan(superseding_batches).filter(
                "action <> 'inserted'"
            )
            df = sparse_join(
                df,
                superseding_df,
                sum(batch.replacing for batch in superseding_batches),
                self.table.key,
                self._unreplaced,
            )
        return (
            df.filter(f"batch_no > {after} AND action <> 'deleted'")
            if after or superseding_batches
            else df
        )

    def matching(
        self,
        batch_df: DataFrame,
        *key_exprs: str,
        within: str = "true",
        wide: bool = False,
    ) -> DataFrame:
        """Semi-join the current rows that satisfy the `within` partition filter with `batch_df` on `key_exprs`.

        Large tables are prefiltered so that the shuffle scales with the batch size rather than the table size.
        With `wide`, only the keys are shuffled, at the cost of an extra pass.
        """
        current_df = self.read().filter(within)
        keys_df = batch_df.selectExpr(*key_exprs)
        if should_prefilter(self.row_count):
            return (semi_join_wide if wide else semi_join)(current_df, keys_df).select(
                *self.table.stored_columns
            )
        return current_df.join(keys_df, keys_df.columns, "left_semi").select(
            *self.table.stored_columns
        )

    def scan(self, batches: list[Batch]) -> DataFrame:
        """Read all rows of the given batches, including rows that have since been superseded."""
        columns = self.table.stored_columns | BATCH_COLUMNS
        paths = [f"{self.path}/{batch.folder}" for batch in batches if batch.rows]
        if not paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns))
        if self.table.partition_by:
            return (
                reader.option("basePath", self.path)
                .parquet(*paths)
                .selectExpr(*columns)
            )
        return reader.parquet(*paths)

    def draft(self, changes_df: DataFrame) -> UncommittedBatch:
        """Write the output of a merge operator as the next batch, without committing it."""
        batch_no = self.last_batch + 1
        return self._write(
            self.table.conform(changes_df, f"{batch_no} AS batch_no", "action"),
            batch_no,
        )

    def publish(self, uncommitted: UncommittedBatch) -> None:
        """Commit a batch to the table. An empty batch is deleted without a journal entry."""
        if not uncommitted.batch.rows:
            uncommitted.folder.remove()
            return
        row_count_delta = (
            uncommitted.actions["inserted"] - uncommitted.actions["deleted"]
        )
        self._record(
            [*self.batches, uncommitted.batch], self.row_count + row_count_delta
        )

    def replace_with(self, uncommitted: UncommittedBatch) -> None:
        """Commit a batch as a full replacement of the table's contents."""
        if uncommitted.batch.rows or any(batch.rows for batch in self.batches):
            self._record([uncommitted.batch], uncommitted.batch.rows)
        else:
            uncommitted.folder.remove()

    def compact(self) -> None:
        """Rewrite the current rows as one batch, clustered by key.

        Rows keep their batch numbers, so cursors stay valid.
        """
        if len(self.batches) > 1:
            sort_columns = (*self.table.partition_by, *self.table.key)
            clustered_df = (
                self.read_with_batch()
                .repartitionByRange(*sort_columns)
                .sortWithinPartitions(*sort_columns)
            )
            self.replace_with(self._write(clustered_df, self.last_batch))

    def unused_folders(self) -> list[str]:
        """List the batch folders orphaned by compaction, replacement or an interrupted load."""
        active_folders = {batch.folder for batch in self.batches}
        next_batch_label = _format_batch_label(self.last_batch + 1)
        folder_names = Folder(self.spark, self.path).names("batch=*")
        return [
            f"{self.path}/{name}"
            for name in folder_names
            if name not in active_folders and name < next_batch_label
        ]

    def _unreplaced(self, df: DataFrame, superseding_df: DataFrame) -> DataFrame:
        superseded_condition = f"{join_condition_sql('old', 'new', self.table.key)} AND new.batch_no > old.batch_no"
        return df.alias("old").join(
            superseding_df.alias("new"), expr(superseded_condition), "left_anti"
        )

    def _write(self, df: DataFrame, batch_no: int) -> UncommittedBatch:
        folder = UniqueFolder(self.spark, self.path, _format_batch_label(batch_no))
        conditions = {action: f"action = '{action}'" for action in ACTIONS}
        conditions["invalid"] = any_violation_sql(self.table.rules)
        metrics = (
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
        observation = Observation()
        changed_df = df.observe(observation, *metrics).filter("action <> 'unchanged'")
        changed_df.write.options(**COMPACT_WRITE_OPTIONS).parquet(
            folder.path, partitionBy=list(self.table.partition_by)
        )

        counts = observation.get
        action_counts = {action: counts[action] for action in ACTIONS}
        rows_written = sum(action_counts.values()) - action_counts["unchanged"]
        batch = Batch(
            batch_no,
            folder.name,
            rows_written,
            replacing=rows_written - action_counts["inserted"],
        )
        return UncommittedBatch(batch, folder, action_counts, counts["invalid"])

    def _record(self, batches: list[Batch], row_count: int) -> None:
        self._journal.append(
            {
                "schema": to_ddl(self.table.stored_columns),
                "row_count": row_count,
                "batches": [asdict(batch) for batch in batches],
            }
        )
        self.batches, self.row_count = batches, row_count


def _format_batch_label(batch_no: int) -> str:
    return f"batch={batch_no:08d}"
