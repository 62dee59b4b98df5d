"""Incremental loads that read other warehouse tables, each resuming from a saved cursor."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from larder.operators.joins import union_all
from larder.operators.merge import with_action, synchronize
from larder.storage.schema import ForeignKey, Table
from larder.storage.scratch import scratch_scope, stash
from larder.storage.table import BATCH_COLUMNS
from larder.warehouse.commit import LoadOutput, commit, raise_on_rejects
from larder.warehouse.settings import Settings
from larder.warehouse.store import LoadReport, Warehouse


@dataclass(frozen=True)
class PendingPolicy:
    """Defines where a load stores rows with unresolved lookups and when it retries them.

    `woken_by` maps each lookup name that can appear in `missing` to a foreign key: the input table to watch
    for new rows, and the pending columns that match a prefix of that table's key.
    """

    table: Table
    woken_by: Mapping[str, ForeignKey]


class RunContext:
    """A snapshot of a load's tables, taken at the start of a run.

    The cursor stores the last batch read from each input. Batches are numbered in arrival order, so
    late-arriving records are picked up regardless of their event time.
    """

    def __init__(self, warehouse: Warehouse, load: "Load", settings: Settings):
        self.settings = settings
        self.cursor = warehouse.cursor(load.name)
        self._waiting = load.waiting
        # Read this cursor before opening any table, so the lookup snapshots include everything it covers.
        upstream_cursor = warehouse.cursor(load.follows.name) if load.follows else {}
        self._tables = {
            table: warehouse.open(table) for table in (*load.inputs, load.target)
        }
        if load.waiting:
            self._tables[load.waiting.table] = warehouse.open(load.waiting.table)
        self.target = self._tables[load.target]
        self.next_cursor = {
            table.name: self._tables[table].last_batch for table in load.inputs
        }
        if load.follows:
            shared_inputs = (
                table.name for table in load.reads if table in load.follows.reads
            )
            self.next_cursor |= {
                name: max(upstream_cursor.get(name, 0), self.cursor.get(name, 0))
                for name in shared_inputs
            }

    @property
    def is_first(self) -> bool:
        return not self.cursor

    @property
    def has_work(self) -> bool:
        return any(
            end_batch > self.cursor.get(name, 0)
            for name, end_batch in self.next_cursor.items()
        )

    def new(self, table: Table) -> DataFrame:
        """Return the input rows inserted or updated since the last run."""
        df = self._tables[table].read_with_batch(after=self.cursor.get(table.name, 0))
        return df.filter(f"batch_no <= {self.next_cursor[table.name]}").drop(
            *BATCH_COLUMNS
        )

    def count_new(self, table: Table) -> int:
        """Count the `new` rows, using the journal's row count if they form a single, uncompacted batch."""
        stored = self._tables[table]
        end_batch = self.next_cursor[table.name]
        unread_batches = end_batch - self.cursor.get(table.name, 0)
        if (
            unread_batches == 1
            and end_batch == stored.last_batch
            and (end_batch == 1 or len(stored.batches) > 1)
        ):
            return stored.batches[-1].rows
        return self.new(table).count() if unread_batches else 0

    def all(self, table: Table) -> DataFrame:
        return self._tables[table].read()

    def lookup(
        self, table: Table, batch: DataFrame, *keys: str, within: str = "true"
    ) -> DataFrame:
        """Return rows matching the batch's `keys` and the `within` partition filter. The first run reads all rows."""
        return (
            self.all(table)
            if self.is_first
            else self._tables[table].matching(batch, *keys, within=within)
        )

    def fetch(
        self, table: Table, batch: DataFrame, *keys: str, within: str = "true"
    ) -> DataFrame:
        """Like `lookup`, but exclude batches past `next_cursor` and, on incremental runs, materialize for reuse."""
        stored = self._tables[table]
        df = (
            stored.read()
            if self.is_first
            else stored.matching(batch, *keys, within=within, wide=True)
        )
        deferred = stored.read(
            after=self.next_cursor.get(table.name, stored.last_batch)
        )
        df = df.join(deferred, list(table.key), "left_anti")
        return df if self.is_first else stash(df)

    def woken(self) -> DataFrame:
        """Return the pending rows to retry: only those with a new parent row for one of their missing lookups."""
        pending_table = self._tables[self._waiting.table]
        retry_dfs = [
            pending_table.matching(
                self.new(foreign_key.parent), *foreign_key.as_child_columns
            )
            .filter(f"array_contains(missing, '{name}')")
            .drop("missing")
            for name, foreign_key in self._waiting.woken_by.items()
        ]
        return union_all(retry_dfs).distinct()

    def with_woken(self, records: DataFrame) -> DataFrame:
        """Union new records with the pending rows to retry. New records supersede pending rows with the same key."""
        pending_table = self._waiting.table
        records = records.selectExpr(
            *(name for name in pending_table.columns if name != "missing")
        )
        if not self._tables[pending_table].row_count:
            return records
        return stash(
            records.unionByName(
                self.woken().join(records, list(pending_table.key), "left_anti")
            )
        )

    def hold(self, waiting: DataFrame, tried: DataFrame) -> dict[Table, DataFrame]:
        """Return the pending table changes that replace its rows for the `tried` keys with the `waiting` rows."""
        pending_table = self._waiting.table
        if not self._tables[pending_table].row_count:
            return {pending_table: with_action(waiting, "inserted")}
        stored = self._tables[pending_table].matching(
            tried, *(name for name in pending_table.key if name in tried.columns)
        )
        return {pending_table: synchronize(stored, waiting, pending_table.key)}


@dataclass(frozen=True)
class Load:
    """An incremental load that updates `target` from source tables (`reads`) and lookup tables (`looks_up`).

    Lookup tables are opened after the tables that reference them, so they contain every referenced row even
    while other loads are running. Inputs shared with the `follows` load are read only up to that load's
    cursor; later batches are deferred to the next run.
    """

    name: str
    target: Table
    build: Callable[[RunContext], LoadOutput]
    reads: tuple[Table, ...]
    looks_up: tuple[Table, ...] = ()
    waiting: PendingPolicy | None = None
    follows: "Load | None" = None

    @property
    def inputs(self) -> tuple[Table, ...]:
        return self.reads + self.looks_up

    @property
    def outputs(self) -> tuple[Table, ...]:
        return (self.target,)

    def run(self, warehouse: Warehouse, settings: Settings = Settings()) -> LoadReport:
        """Process new batches. If no input has changed, no Spark job is started unless `full_refresh` is set."""
        run = RunContext(warehouse, self, settings)
        run.target.create()
        if not (run.has_work or settings.full_refresh):
            return warehouse.record(
                LoadReport(self.name, rows_stored=run.target.row_count)
            )
        with scratch_scope():
            output = self.build(run)
            if settings.strict:
                raise_on_rejects(self.target, output.rejects)
            report = commit(
                warehouse, self.name, run.target, output, settings.compact_after
            )
        warehouse.save_cursor(self.name, run.next_cursor)
        return warehouse.record(
            replace(report, rows_read=sum(map(run.count_new, self.reads)))
        )
