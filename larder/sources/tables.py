"""The eight source tables and their declared schemas."""

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from larder.functions.times import timestamp_literal_sql

_FEED = "feed_seq bigint, fetched_at timestamp_ntz, payload string"

SCHEMAS = {
    # Order system: every document version captured by polling.
    "order_docs": """
        _id string, order_date string, final_status string, update_ts timestamp_ntz,
        order_user struct<id: string>, restaurant struct<id: string>,
        order_items array<struct<
            id: string, name: string, price: decimal(19,5), quantity: decimal(14,5)>>,
        statuses array<struct<status: string, status_ts: timestamp_ntz>>, note string""",
    "restaurant_docs": """
        _id string, name string, update_ts timestamp_ntz,
        menu array<struct<id: string, name: string, price: decimal(19,5), category: string>>""",
    "user_docs": "_id string, name string, login string, update_ts timestamp_ntz",
    # Bonus system: relational tables with increasing ids.
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    "bonus_users": "id bigint, order_user_id string",
    "bonus_ranks": """
        id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)""",
    # Delivery service: one row per JSON record received.
    "courier_feed": _FEED,
    "delivery_feed": _FEED,
}

# The column recording when a row became visible, for tables that have one.
_ARRIVAL_TIME_COLUMNS = {
    "order_docs": "update_ts",
    "restaurant_docs": "update_ts",
    "user_docs": "update_ts",
    "courier_feed": "fetched_at",
    "delivery_feed": "fetched_at",
}


def read_source(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a source table from `<base_path>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


class Sources:
    """Source tables indexed by name, each opened lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, base_path: str) -> "Sources":
        return cls(lambda name: read_source(spark, base_path, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replace(self, **readers: Callable[[], DataFrame]) -> "Sources":
        """Return a copy that uses the given readers for the named tables."""
        return Sources(lambda name: readers[name]() if name in readers else self[name])

    def before(self, cutoff: datetime) -> "Sources":
        """Return a point-in-time view of the sources just before `cutoff`."""
        return Sources(lambda name: self[name].filter(self._was_visible(name, cutoff)))

    def since(self, cutoff: datetime) -> "Sources":
        """Return the sources filtered to the rows that `before` excludes."""
        return Sources(
            lambda name: self[name].filter(f"NOT ({self._was_visible(name, cutoff)})")
        )

    def _was_visible(self, name: str, cutoff: datetime) -> str:
        if name in _ARRIVAL_TIME_COLUMNS:
            return f"{_ARRIVAL_TIME_COLUMNS[name]} < {timestamp_literal_sql(cutoff)}"
        if name == "bonus_outbox":
            # Events commit in id order, so only ids below the first event at or after the cutoff were visible.
            later_events_df = self[name].filter(
                f"event_ts >= {timestamp_literal_sql(cutoff)}"
            )
            cutoff_id = later_events_df.selectExpr("min(id)").first()[0]
            return "true" if cutoff_id is None else f"id < {cutoff_id}"
        return "true"
