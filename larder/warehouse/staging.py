"""The eight loads that ingest the source systems into the staging layer.

`run` reads incrementally from the load's cursor. `stage` accepts batches in any order, such as those from
a stream. Both quarantine invalid rows, upsert the rest, and advance the cursor last.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from larder.functions.times import timestamp_literal, timestamp_literal_sql
from larder.operators.batches import take_oldest_rows, is_after_cursor
from larder.operators.constraints import Rules, any_violation_sql
from larder.operators.dedupe import last_per_key, prefilter_latest_versions
from larder.operators.measures import compute_aggregate
from larder.operators.merge import insert_absent, with_action, merge_mostly_new, upsert
from larder.operators.payloads import to_canonical_json
from larder.operators.sieve import (
    has_multiple_partitions,
    prefilter_by_keys,
    prefilter_duplicate_keys,
    should_prefilter,
)
from larder.sources.records import parse_courier_records, parse_delivery_records
from larder.storage.schema import Table
from larder.storage.scratch import scratch_scope, materialize_compact_with_metric
from larder.storage.table import StoredTable
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput, Rejects, commit, raise_on_rejects
from larder.warehouse.periods import build_period_filter, get_partition_month
from larder.warehouse.settings import Settings
from larder.warehouse.store import LoadReport, Warehouse
from larder.warehouse.tables import MIN_TIMESTAMP, exceeds_max_length

INITIAL_CURSOR_ID = -1


def format_cursor_timestamp(timestamp: datetime) -> str:
    """Format a cursor timestamp as a full-precision string that sorts chronologically."""
    return timestamp.isoformat(sep=" ", timespec="microseconds")


INITIAL_CURSOR_TS = format_cursor_timestamp(MIN_TIMESTAMP)


@dataclass(frozen=True)
class StagingLoad(ABC):
    """Base class for loads that copy the `source` table into `target` and every row version into `versions`."""

    name: str
    source: str
    target: Table
    versions: Table | None = None

    inputs = ()
    parses_json = False
    # SQL aggregate over a batch, used to prune the target to the rows the batch can affect.
    extent = "0"

    @property
    def outputs(self) -> tuple[Table, ...]:
        return (self.target, self.versions) if self.versions else (self.target,)

    @property
    @abstractmethod
    def first_cursor(self) -> dict:
        """The initial cursor, used for the first run."""

    @property
    @abstractmethod
    def rules(self) -> Rules:
        """Validation rules for the output of `describe`. Rows that violate them are quarantined."""

    @property
    @abstractmethod
    def source_key(self) -> list[str]:
        """The columns that identify a source row."""

    @abstractmethod
    def unread(
        self, source_df: DataFrame, cursor: dict, settings: Settings
    ) -> DataFrame:
        """Return the source rows to process in the next run."""

    def describe(self, batch_df: DataFrame) -> DataFrame:
        """Add the derived columns needed for validation and merging."""
        return batch_df

    @abstractmethod
    def too_old(self, cursor: dict, settings: Settings) -> str:
        """Return the SQL predicate for rows that are too old to load, even if valid."""

    @abstractmethod
    def progress(self, accept_predicate: str) -> list[str]:
        """Return the SQL aggregates over a batch that `advance` uses to compute the next cursor."""

    @abstractmethod
    def advance(self, cursor: dict, *cursor_values) -> dict:
        """Return the cursor after a non-empty batch. The cursor never moves backwards."""

    @abstractmethod
    def merge(self, target: StoredTable, accepted_df: DataFrame, extent) -> DataFrame:
        """Return the changes from merging the accepted rows into the target, given the evaluated `extent`."""

    def merge_large(
        self, target: StoredTable, accepted_df: DataFrame, extent
    ) -> DataFrame:
        """Large-batch variant of `merge`. Subclasses may skip the shuffle for rows with no key conflict."""
        return self.merge(target, accepted_df, extent)

    def with_news(self, target: StoredTable, accepted_df: DataFrame) -> DataFrame:
        """Return the accepted rows to record in `versions`. Subclasses may drop rows that duplicate the target."""
        return accepted_df

    def landed_versions(self, accepted_df: DataFrame) -> DataFrame:
        """Convert the accepted rows to the schema of the `versions` table."""
        raise NotImplementedError(f"{self.name} keeps no versions")

    def landed_versions_large(self, accepted_df: DataFrame) -> DataFrame:
        """Large-batch variant of `landed_versions`. Subclasses may skip the shuffle for rows with no duplicates."""
        return self.landed_versions(accepted_df)

    def cursor(self, warehouse: Warehouse) -> dict:
        """Return the cursor that the next run starts from."""
        return warehouse.cursor(self.name) or self.first_cursor

    def accepts(
        self, cursor: dict | None = None, settings: Settings = Settings()
    ) -> str:
        """Return the SQL predicate that selects the rows to stage from the output of `describe`."""
        too_old = self.too_old(cursor or self.first_cursor, settings)
        return f"NOT {any_violation_sql(self.rules)} AND NOT ({too_old})"

    def run(
        self,
        warehouse: Warehouse,
        source_df: DataFrame,
        settings: Settings = Settings(),
    ) -> LoadReport:
        """Stage the rows of `source_df` after the stored cursor."""
        return self.stage(
            warehouse,
            self.unread(source_df, self.cursor(warehouse), settings),
            settings,
            in_order=True,
        )

    def stage(
        self,
        warehouse: Warehouse,
        batch_df: DataFrame,
        settings: Settings = Settings(),
        in_order: bool = False,
    ) -> LoadReport:
        """Stage a batch of source rows idempotently.

        A newer record with unchanged values is written only to stop a late-arriving older one from overwriting it.
        With `in_order`, that write is skipped, which avoids reprocessing in downstream loads.
        """
        target = warehouse.open(self.target)
        target.create()
        cursor = self.cursor(warehouse)
        accept_predicate = self.accepts(cursor, settings)
        count_exprs = [
            "count(*)",
            f"count_if({any_violation_sql(self.rules)})",
            f"count_if({accept_predicate})",
        ]
        metrics_expr = expr(
            f"struct({', '.join([*count_exprs, self.extent, *self.progress(accept_predicate)])})"
        )
        with scratch_scope():
            enriched_df = self.describe(batch_df)
            if self.parses_json or "object_value" in batch_df.columns:
                enriched_df, metrics = materialize_compact_with_metric(
                    enriched_df, metrics_expr
                )
            else:
                metrics = compute_aggregate(enriched_df, metrics_expr)
            read_count, invalid_count, accepted_count, extent, *cursor_values = metrics
            if not read_count:
                return warehouse.record(
                    LoadReport(self.name, rows_stored=target.row_count)
                )

            rejects = (
                [Rejects(enriched_df, self.rules, self.source_key, batch_df.columns)]
                if invalid_count
                else []
            )
            if settings.strict:
                raise_on_rejects(self.target, rejects, invalid_count)
            accepted_df = enriched_df.filter(accept_predicate)
            is_large = should_prefilter(accepted_count) and has_multiple_partitions(
                enriched_df
            )
            merge = self.merge_large if is_large else self.merge
            changes_df = merge(target, accepted_df, extent)
            if in_order:
                changes_df, accepted_df = changes_df.replace(
                    "confirmed", "unchanged", "action"
                ), self.with_news(target, accepted_df)
            output = LoadOutput(
                changes_df,
                rejects,
                first=self._new_versions(warehouse, accepted_df, is_large),
            )
            report = commit(
                warehouse, self.name, target, output, settings.compact_after
            )

        next_cursor = self.advance(cursor, *cursor_values)
        if next_cursor != cursor:
            warehouse.save_cursor(self.name, next_cursor)
        return warehouse.record(
            replace(
                report, rows_read=read_count, rows_rejected=read_count - accepted_count
            )
        )

    def _new_versions(
        self, warehouse: Warehouse, accepted_df: DataFrame, is_large: bool
    ) -> dict[Table, DataFrame]:
        if not self.versions:
            return {}
        versions_df = (
            self.landed_versions_large(accepted_df)
            if is_large
            else self.landed_versions(accepted_df)
        )
        existing_df = warehouse.open(self.versions).matching(
            versions_df, *self.versions.key
        )
        return {
            self.versions: insert_absent(existing_df, versions_df, self.versions.key)
        }


class RowStaging(StagingLoad):
    """Stages a relational table as is, using its increasing id as the cursor."""

    first_cursor = {"last_loaded_id": INITIAL_CURSOR_ID}
    source_key = ["id"]
    extent = f"coalesce(min(id), {INITIAL_CURSOR_ID})"

    @property
    def rules(self):
        return self.target.rules

    def unread(self, source_df, cursor, settings):
        return take_oldest_rows(
            source_df.filter(f"id > {cursor['last_loaded_id']}"),
            ["id"],
            settings.batch_cap,
        )

    def too_old(self, cursor, settings):
        return f"id <= {INITIAL_CURSOR_ID}"

    def progress(self, accept_predicate):
        return [f"coalesce(max(id), {INITIAL_CURSOR_ID})"]

    def advance(self, cursor, last_id):
        return {"last_loaded_id": max(cursor["last_loaded_id"], last_id)}

    def merge(self, target, accepted_df, extent):
        return upsert(
            target.matching(accepted_df, "id", within=f"id >= {extent}"),
            accepted_df,
            ["id"],
        )

    def merge_large(self, target, accepted_df, extent):
        return merge_mostly_new(
            upsert,
            target.matching(accepted_df, "id", within=f"id >= {extent}"),
            accepted_df,
            ["id"],
        )


@dataclass(frozen=True)
class DocumentStaging(StagingLoad):
    """Stages documents as JSON, incrementally by `update_ts`. Documents may arrive as columns or as `object_value`.

    The cursor holds the timestamp and id of the latest stored document, so a capped run that stops among tied
    timestamps can resume from that id. A quarantined document, whose timestamp may be far in the future, is reread
    until a newer one is stored. With `passes_rejects`, it also advances the cursor, so no row is read twice.
    """

    passes_rejects: bool = False

    first_cursor = {"last_loaded_ts": INITIAL_CURSOR_TS}
    source_key = ["_id", "update_ts"]

    @property
    def rules(self):
        not_null_rules = {
            "id_null": "_id IS NULL",
            "update_ts_null": "update_ts IS NULL",
        }
        return not_null_rules | dict(self.target.checks)

    def unread(self, source_df, cursor, settings):
        position = {"update_ts": timestamp_literal(cursor["last_loaded_ts"])}
        if "last_loaded_key" in cursor:
            position["_id"] = lit(cursor["last_loaded_key"])
        backlog_df = source_df.filter(is_after_cursor(position))
        if settings.batch_cap is None or self.passes_rejects:
            return take_oldest_rows(
                backlog_df, ["update_ts", "_id"], settings.batch_cap
            )
        # Exclude invalid rows from the cap; otherwise a full batch of them would block all later rows.
        enriched_df = self.describe(backlog_df)
        is_invalid = expr(any_violation_sql(self.rules))
        capped_df = take_oldest_rows(
            enriched_df.filter(~is_invalid), ["update_ts", "_id"], settings.batch_cap
        )
        return capped_df.union(enriched_df.filter(is_invalid)).drop("object_id")

    def describe(self, batch_df):
        return batch_df.selectExpr("*", "_id AS object_id")

    def too_old(self, cursor, settings):
        return f"update_ts <= {timestamp_literal_sql(MIN_TIMESTAMP)}"

    def progress(self, accept_predicate):
        cursor_predicate = (
            "update_ts IS NOT NULL AND _id IS NOT NULL"
            if self.passes_rejects
            else accept_predicate
        )
        return [f"max(if({cursor_predicate}, struct(update_ts, _id), NULL))"]

    def advance(self, cursor, latest_row):
        position = (
            (format_cursor_timestamp(latest_row["update_ts"]), latest_row["_id"])
            if latest_row
            else ()
        )
        if position < (cursor["last_loaded_ts"], cursor.get("last_loaded_key", "")):
            return cursor
        return {"last_loaded_ts": position[0], "last_loaded_key": position[1]}

    def merge(self, target, accepted_df, extent):
        return self._upsert(target.matching(accepted_df, "object_id"), accepted_df)

    def merge_large(self, target, accepted_df, extent):
        existing_df, _ = prefilter_by_keys(
            target.read(), accepted_df.select("object_id")
        )
        conflicting_df, new_df = prefilter_duplicate_keys(
            prefilter_latest_versions(accepted_df, ["object_id"], "update_ts"),
            ["object_id"],
            existing_df,
        )
        return self._upsert(existing_df, conflicting_df).unionByName(
            with_action(_serialize_documents(new_df.drop("object_id")), "inserted")
        )

    def _upsert(self, existing_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        latest_df = _serialize_documents(
            last_per_key(accepted_df.drop("object_id"), ["_id"], "update_ts")
        )
        return upsert(
            existing_df,
            latest_df,
            ["object_id"],
            compare=["update_ts"],
            version="update_ts",
        )

    def landed_versions(self, accepted_df):
        return _serialize_documents(accepted_df.drop("object_id")).distinct()

    def landed_versions_large(self, accepted_df):
        duplicates_df, unique_df = prefilter_duplicate_keys(
            accepted_df, self.source_key
        )
        return self.landed_versions(duplicates_df).unionByName(
            _serialize_documents(unique_df.drop("object_id"))
        )


def _serialize_documents(documents_df: DataFrame) -> DataFrame:
    payload = (
        col("object_value")
        if "object_value" in documents_df.columns
        else to_canonical_json(documents_df.schema)
    )
    return documents_df.select(
        expr("_id AS object_id"), "update_ts", payload.alias("object_value")
    )


class FeedStaging(StagingLoad):
    """Stages raw delivery service records, keeping the last one received for each key."""

    parses_json = True
    source_key = ["feed_seq"]

    @property
    @abstractmethod
    def staged_key(self) -> list[str]:
        """SQL expressions for the target's key and partition columns."""

    def partitions(self, extent) -> str:
        """Return a SQL predicate covering all target rows that a batch with this `extent` can affect."""
        return "true"

    def merge(self, target, accepted_df, extent):
        incoming_df = self._received(accepted_df)
        return self._upsert(
            target.matching(
                incoming_df, *self.target.key, within=self.partitions(extent)
            ),
            incoming_df,
        )

    def merge_large(self, target, accepted_df, extent):
        incoming_df = self._received(accepted_df)
        existing_df, _ = prefilter_by_keys(
            target.read().filter(self.partitions(extent)),
            incoming_df.select(*self.target.key),
        )
        conflicting_df, new_df = prefilter_duplicate_keys(
            incoming_df, self.target.key, existing_df
        )
        return self._upsert(existing_df, conflicting_df).unionByName(
            with_action(new_df, "inserted")
        )

    def _received(self, accepted_df: DataFrame) -> DataFrame:
        return accepted_df.selectExpr(
            *self.staged_key, "payload AS object_value", "feed_seq"
        )

    def _upsert(self, existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        key = self.target.key
        latest_df = last_per_key(incoming_df, key, "feed_seq")
        return upsert(
            existing_df, latest_df, key, compare=["object_value"], version="feed_seq"
        )


class CourierStaging(FeedStaging):
    """Stages full snapshots of the courier list without a cursor. Couriers missing from a snapshot are retained."""

    first_cursor = {}
    staged_key = ["courier_id AS object_id"]
    rules = {
        "broken_json": "is_broken",
        "courier_id_null": "NOT is_broken AND courier_id IS NULL",
        "courier_id_length": exceeds_max_length("courier_id"),
    }

    def unread(self, source_df, cursor, settings):
        return source_df

    def describe(self, batch_df):
        return parse_courier_records(batch_df)

    def too_old(self, cursor, settings):
        return "false"

    def progress(self, accept_predicate):
        return []

    def advance(self, cursor):
        return cursor

    def with_news(self, target, accepted_df):
        if not target.row_count:
            return accepted_df
        existing_df = target.read().selectExpr(
            "object_id AS courier_id", "object_value AS payload"
        )
        changed_ids_df = accepted_df.join(
            existing_df, ["courier_id", "payload"], "left_anti"
        ).select("courier_id")
        return accepted_df.join(changed_ids_df, "courier_id", "left_semi")

    def landed_versions(self, accepted_df):
        return accepted_df.selectExpr(
            *self.staged_key,
            "fetched_at AS update_ts",
            "payload AS object_value",
            "feed_seq",
        )


class DeliveryStaging(FeedStaging):
    """Stages delivery records, keyed by delivery id and order timestamp.

    Records arrive days after their order, so a run resumes from the last poll it read rather than the latest
    order timestamp. The cursor also tracks that timestamp as the starting point for polling and lookback windows.
    """

    first_cursor = {"last_loaded_ts": INITIAL_CURSOR_TS}
    staged_key = ["delivery_id AS object_id", "order_ts AS update_ts", "order_month"]
    extent = "collect_set(CAST(order_month AS string))"
    rules = {
        "broken_json": "is_broken",
        "delivery_id_null": "NOT is_broken AND delivery_id IS NULL",
        "delivery_id_length": exceeds_max_length("delivery_id"),
        "order_ts_unreadable": "NOT is_broken AND order_ts IS NULL",
    }

    def unread(self, source_df, cursor, settings):
        last_poll_ts = cursor.get("last_read_ts")
        return (
            source_df.filter(f"fetched_at >= {timestamp_literal_sql(last_poll_ts)}")
            if last_poll_ts
            else source_df
        )

    def describe(self, batch_df):
        return parse_delivery_records(batch_df, "order_ts").withColumn(
            "order_month", get_partition_month("order_ts")
        )

    def partitions(self, extent):
        return build_period_filter("order_month", extent)

    def lower_bound(self, cursor: dict, settings: Settings) -> datetime:
        """Return the earliest order timestamp that a run accepts."""
        if settings.lookback is None or not cursor:
            return MIN_TIMESTAMP
        return max(
            MIN_TIMESTAMP,
            datetime.fromisoformat(cursor["last_loaded_ts"]) - settings.lookback,
        )

    def too_old(self, cursor, settings):
        return f"order_ts < {timestamp_literal_sql(self.lower_bound(cursor, settings))}"

    def progress(self, accept_predicate):
        return [f"max(if({accept_predicate}, order_ts, NULL))", "max(fetched_at)"]

    def advance(self, cursor, last_order_ts, last_poll_ts):
        return {
            "last_loaded_ts": max(
                cursor["last_loaded_ts"],
                format_cursor_timestamp(last_order_ts or MIN_TIMESTAMP),
            ),
            "last_read_ts": max(
                cursor.get("last_read_ts", ""), format_cursor_timestamp(last_poll_ts)
            ),
        }


EVENTS = RowStaging("stg_bonus_events", "bonus_outbox", tables.STG_EVENTS)
RANKS = RowStaging("stg_bonus_ranks", "bonus_ranks", tables.STG_RANKS)
ACCOUNTS = RowStaging("stg_bonus_users", "bonus_users", tables.STG_ACCOUNTS)
ORDERS = DocumentStaging("stg_orders", "order_docs", tables.STG_ORDERS)
RESTAURANTS = DocumentStaging(
    "stg_restaurants",
    "restaurant_docs",
    tables.STG_RESTAURANTS,
    tables.RESTAURANT_VERSIONS,
)
USERS = DocumentStaging(
    "stg_users", "user_docs", tables.STG_USERS, tables.USER_VERSIONS
)
COURIERS = CourierStaging(
    "stg_couriers", "courier_feed", tables.STG_COURIERS, tables.COURIER_VERSIONS
)
DELIVERIES = DeliveryStaging("stg_deliveries", "delivery_feed", tables.STG_DELIVERIES)

BONUS_SYSTEM = (EVENTS, RANKS, ACCOUNTS)
ORDER_SYSTEM = (ORDERS, RESTAURANTS, USERS)
DELIVERY_SYSTEM = (COURIERS, DELIVERIES)
LOADS = BONUS_SYSTEM + ORDER_SYSTEM + DELIVERY_SYSTEM
