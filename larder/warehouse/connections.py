"""Connectors for incremental reads from the live source systems."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from larder.sources import paged
from larder.sources.documents import read_collection
from larder.sources.pages import Fetcher, HttpPageFetcher
from larder.sources.relational import read_rows_after_id
from larder.sources.tables import Sources
from larder.warehouse import staging
from larder.warehouse.staging import StagingLoad
from larder.warehouse.store import Warehouse
from larder.warehouse.tables import MIN_TIMESTAMP

# Maps each source name to its collection name in the order system.
COLLECTIONS = {
    "order_docs": "orders",
    "restaurant_docs": "restaurants",
    "user_docs": "users",
}


@dataclass(frozen=True)
class PollingConfig:
    """Polling settings for the delivery service.

    Attributes:
        readers: maximum number of concurrent requests. A single reader fetches pages sequentially, which is the
            only safe option if the results can change during pagination.
        lookback_days: number of days before the stored cursor to fetch deliveries from; records can arrive up to
            two weeks late. None disables the lookback and starts at the cursor.
    """

    page_size: int = paged.PAGE_SIZE
    readers: int = 1
    lookback_days: float | None = 15

    def ask_from(self, warehouse: Warehouse, now: datetime) -> datetime:
        """Return the earliest order timestamp to request. With a lookback, the cursor is first capped at `now`."""
        start_ts = datetime.fromisoformat(
            staging.DELIVERIES.cursor(warehouse)["last_loaded_ts"]
        )
        if self.lookback_days is not None:
            start_ts = max(
                MIN_TIMESTAMP, min(start_ts, now) - timedelta(days=self.lookback_days)
            )
        return start_ts.replace(microsecond=0)


def with_bonus_database(
    sources: Sources, warehouse: Warehouse, options: Mapping[str, str]
) -> Sources:
    """Return sources that read the bonus tables from a database using the given Spark JDBC `options`."""

    def read_new_rows(load: StagingLoad) -> DataFrame:
        return read_rows_after_id(
            warehouse.spark,
            options,
            load.source,
            load.cursor(warehouse)["last_loaded_id"],
        )

    return sources.replace(
        **{load.source: partial(read_new_rows, load) for load in staging.BONUS_SYSTEM}
    )


def with_order_collections(
    sources: Sources, warehouse: Warehouse, options: Mapping[str, str]
) -> Sources:
    """Return sources that read the order system's collections from a Spark data source (JSON exports by default).

    Args:
        options: the data source `format` and reader options. `{collection}` is replaced with the collection name.
    """

    def read_source(source: str) -> DataFrame:
        collection_options = {
            name: value.replace("{collection}", COLLECTIONS[source])
            for name, value in options.items()
        }
        return read_collection(warehouse.spark, collection_options)

    return sources.replace(
        **{source: partial(read_source, source) for source in COLLECTIONS}
    )


def with_delivery_service(
    sources: Sources,
    warehouse: Warehouse,
    courier_fetcher: Fetcher,
    delivery_fetcher: Fetcher,
    now: datetime,
    polling: PollingConfig = PollingConfig(),
) -> Sources:
    """Return sources that poll the delivery service for a courier snapshot and deliveries since the stored cursor."""
    spark = warehouse.spark
    paging_options = {"page_size": polling.page_size, "readers": polling.readers}

    def poll_couriers() -> DataFrame:
        return paged.to_feed_rows(
            paged.read_snapshot(spark, courier_fetcher, **paging_options), now
        )

    def poll_deliveries() -> DataFrame:
        return paged.to_feed_rows(
            paged.read_since(
                spark,
                delivery_fetcher,
                polling.ask_from(warehouse, now),
                **paging_options,
            ),
            now,
        )

    return sources.replace(courier_feed=poll_couriers, delivery_feed=poll_deliveries)


def connect_sources(
    sources: Sources, warehouse: Warehouse, config: Mapping, now: datetime
) -> Sources:
    """Use live sources for each system that has a section in `config`. See the README for the config format."""
    if "bonus_system" in config:
        sources = with_bonus_database(sources, warehouse, config["bonus_system"])
    if "order_system" in config:
        sources = with_order_collections(sources, warehouse, config["order_system"])
    if "delivery_system" in config:
        service_config = config["delivery_system"]
        courier_fetcher, delivery_fetcher = (
            HttpPageFetcher(
                f"{service_config['url']}/{resource}", service_config.get("headers", {})
            )
            for resource in ("couriers", "deliveries")
        )
        polling = PollingConfig(
            **{
                name: value
                for name, value in service_config.items()
                if name not in ("url", "headers")
            }
        )
        sources = with_delivery_service(
            sources, warehouse, courier_fetcher, delivery_fetcher, now, polling
        )
    return sources
