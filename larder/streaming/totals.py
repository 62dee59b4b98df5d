"""Provisional streaming aggregates computed directly from the sources, independent of dimension and fact loads."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numbers import MONEY_TYPE, RATING_TYPE, TOTAL_TYPE, items_total
from larder.functions.times import month_start
from larder.operators.dedupe import last_per_key
from larder.operators.merge import upsert
from larder.operators.payloads import with_parsed_record
from larder.sources.records import parse_delivery_records, flatten_orders
from larder.storage.schema import Table
from larder.storage.scratch import materialize
from larder.streaming.runner import start
from larder.warehouse import marts
from larder.warehouse.settings import Tariff
from larder.warehouse.store import Warehouse
from larder.warehouse.tables import TIMESTAMP_TYPE


@dataclass(frozen=True)
class RunningTotals:
    """Incremental sums over the latest version of each record. A newer version retracts the previous one.

    Attributes:
        records: table holding the latest version of each record, according to the `version` column.
        totals: aggregate table keyed by columns of `records`; holds the `measures` and `through_batch`.
        counts_if: SQL predicate selecting the records to aggregate.
        measures: maps each measure name to the SQL expression to sum.
    """

    records: Table
    version: str
    totals: Table
    counts_if: str
    measures: Mapping[str, str]

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        """Apply a micro-batch's deltas to the totals, then publish its records.

        This is idempotent: if the job fails between the two steps, the replayed batch gets the same batch
        number, and totals whose `through_batch` already equals that number are skipped.
        """
        records = warehouse.open(self.records)
        totals = warehouse.open(self.totals)
        key_cols = self.records.key
        group_cols = list(self.totals.key)
        latest = materialize(last_per_key(batch, key_cols, self.version))
        draft = records.draft(
            upsert(
                records.matching(latest, *key_cols),
                latest,
                key_cols,
                version=self.version,
            )
        )
        if draft.batch.rows:
            upserted = records.scan([draft.batch])
            deltas = self._signed(upserted, 1).union(
                self._signed(records.matching(upserted, *key_cols), -1)
            )
            agg_exprs = (
                F.expr(f"sum({name}) AS {name}_change") for name in self.measures
            )
            joined = (
                deltas.groupBy(*group_cols)
                .agg(*agg_exprs)
                .join(totals.matching(deltas, *group_cols), group_cols, "left")
            )
            batch_number = draft.batch.number
            changes = joined.filter(f"NOT through_batch <=> {batch_number}").selectExpr(
                *group_cols,
                *(
                    f"coalesce({name}, 0) + {name}_change AS {name}"
                    for name in self.measures
                ),
                "if(through_batch IS NULL, 'inserted', 'updated') AS action",
                f"{batch_number} AS through_batch",
            )
            totals.publish(totals.draft(changes))
        records.publish(draft)

    def _signed(self, records: DataFrame, sign: int) -> DataFrame:
        signed_exprs = (
            f"{sign} * ({expr}) AS {name}" for name, expr in self.measures.items()
        )
        return records.filter(self.counts_if).selectExpr(
            *self.totals.key, *signed_exprs
        )


RESTAURANT_DAYS = RunningTotals(
    records=Table(
        "live",
        "order_totals",
        {
            "order_key": "string",
            "update_ts": TIMESTAMP_TYPE,
            "order_status": "string",
            "restaurant_id": "string",
            "order_day": "date",
            "total": TOTAL_TYPE,
        },
        key=("order_key",),
        nullable=("order_status", "restaurant_id", "order_day"),
    ),
    version="update_ts",
    totals=Table(
        "live",
        "restaurant_days",
        {
            "restaurant_id": "string",
            "order_day": "date",
            "orders_count": "bigint",
            "total_sum": TOTAL_TYPE,
            "through_batch": "int",
        },
        key=("restaurant_id", "order_day"),
    ),
    counts_if="order_status = 'CLOSED' AND restaurant_id IS NOT NULL AND order_day IS NOT NULL",
    measures={"orders_count": "1", "total_sum": "total"},
)

COURIER_MONTHS = RunningTotals(
    records=Table(
        "live",
        "delivery_ratings",
        {
            "delivery_id": "string",
            "order_ts": TIMESTAMP_TYPE,
            "feed_seq": "bigint",
            "courier_id": "string",
            "order_month": "date",
            "rate": RATING_TYPE,
            "tip_sum": MONEY_TYPE,
        },
        key=("delivery_id", "order_ts"),
        nullable=("courier_id", "rate", "tip_sum"),
    ),
    version="feed_seq",
    totals=Table(
        "live",
        "courier_months",
        {
            "courier_id": "string",
            "order_month": "date",
            "delivery_count": "bigint",
            "rate_sum": "decimal(16,2)",
            "tips_sum": TOTAL_TYPE,
            "through_batch": "int",
        },
        key=("courier_id", "order_month"),
    ),
    counts_if="courier_id IS NOT NULL AND rate BETWEEN 1 AND 5",
    measures={
        "delivery_count": "1",
        "rate_sum": "rate",
        "tips_sum": "greatest(tip_sum, 0)",
    },
)

OUTBOX_VOLUME = Table(
    "live",
    "outbox_volume",
    {
        "window_start": TIMESTAMP_TYPE,
        "event_type": "string",
        "event_count": "bigint",
        "broken_count": "bigint",
        "first_id": "bigint",
        "last_id": "bigint",
    },
    key=("window_start", "event_type"),
)


def start_restaurant_days_stream(
    documents: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that maintains daily closed-order totals per restaurant as orders are edited or cancelled."""
    orders = flatten_orders(documents).withColumns(
        {
            "order_day": F.expr("CAST(order_ts AS date)"),
            "total": items_total("order_items"),
        }
    )
    versions = orders.selectExpr(*RESTAURANT_DAYS.records.columns)
    return start(
        versions,
        warehouse,
        RESTAURANT_DAYS.totals.name,
        RESTAURANT_DAYS.apply,
        trigger_interval,
    )


def read_restaurant_days(warehouse: Warehouse, tariff: Tariff = Tariff()) -> DataFrame:
    """Read the `start_restaurant_days_stream` totals for days with closed orders, adding the platform fee."""
    daily_totals = warehouse.read(RESTAURANT_DAYS.totals).filter("orders_count > 0")
    return daily_totals.selectExpr(
        "* EXCEPT (through_batch)",
        f"CAST(total_sum * {tariff.fee_share:f} AS {TOTAL_TYPE}) AS fee",
    )


def start_courier_months_stream(
    feed: DataFrame, warehouse: Warehouse, trigger_interval: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that maintains monthly rating and tip totals per courier as delivery records are corrected."""
    parsed = parse_delivery_records(feed, "order_ts", "courier_id", "rate", "tip_sum")
    valid = parsed.filter("delivery_id IS NOT NULL AND order_ts IS NOT NULL")
    records = valid.withColumn("order_month", month_start("order_ts")).selectExpr(
        *COURIER_MONTHS.records.columns
    )
    return start(
        records,
        warehouse,
        COURIER_MONTHS.totals.name,
        COURIER_MONTHS.apply,
        trigger_interval,
    )


def read_courier_months(warehouse: Warehouse, tariff: Tariff = Tariff()) -> DataFrame:
    """Read the `start_courier_months_stream` totals for months with ratings, adding the mean rating and pay tier."""
    return (
        warehouse.read(COURIER_MONTHS.totals)
        .filter("delivery_count > 0")
        .select(
            "courier_id",
            "order_month",
            "delivery_count",
            marts.compute_mean_rating("rate_sum", "delivery_count").alias("rate_avg"),
            marts.compute_pay_tier(tariff, "rate_sum", "delivery_count").alias("tier"),
            "tips_sum",
        )
    )


def upsert_outbox_volume(warehouse: Warehouse, counts: DataFrame) -> None:
    """Upsert the windows updated by a micro-batch. Counts are cumulative, so replays are idempotent."""
    target = warehouse.open(OUTBOX_VOLUME)
    target.publish(target.draft(upsert(target.read(), counts, OUTBOX_VOLUME.key)))


def start_outbox_volume_stream(
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: timedelta | None = None,
    window_duration: str = "15 minutes",
) -> StreamingQuery:
    """Start a stream that writes event and malformed-payload counts per window and event type to `OUTBOX_VOLUME`.

    State is one small row per window and event type, so no watermark is needed and late events are never dropped.
    The shuffle partition count is fixed at the session's setting when the query first starts; a few are enough.
    """
    parsed = with_parsed_record(events, "event_value", "struct<>")
    counts = parsed.groupBy(window("event_ts", window_duration), "event_type").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(record IS NULL) AS broken_count"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
    )
    flattened = counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")
    return start(
        flattened,
        warehouse,
        OUTBOX_VOLUME.name,
        upsert_outbox_volume,
        trigger_interval,
        output_mode="update",
    )
