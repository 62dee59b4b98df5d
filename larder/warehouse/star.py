"""The dimensional model used by reports, either read from a warehouse or derived directly from the sources."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import Future
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from larder.operators.dedupe import (
    last_per_key,
    prefilter_latest_versions,
    deduplicate_repeated_keys,
)
from larder.operators.pending import filter_ready_rows
from larder.operators.sieve import has_multiple_partitions
from larder.sources.records import (
    parse_bonus_transactions,
    parse_delivery_records,
    flatten_orders,
)
from larder.sources.tables import Sources
from larder.storage.schema import Table
from larder.storage.scratch import stash
from larder.threads import run_in_background, run_in_parallel
from larder.warehouse import dimensions, facts, headers, marts, parsing, staging, tables
from larder.warehouse.settings import Tariff
from larder.warehouse.staging import StagingLoad
from larder.warehouse.store import Warehouse


class StarSchema(ABC):
    """Interface for reading warehouse tables and computing the marts from them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read_all(self, *requested_tables: Table) -> list[DataFrame]:
        """Return a DataFrame for each table. List facts before the dimensions they reference."""

    def read(self, table: Table) -> DataFrame:
        return self.read_all(table)[0]

    @cached_property
    def order_totals(self) -> DataFrame:
        """Sales aggregated by order, computed once."""
        return stash(marts.order_totals(self.read(tables.FCT_SALES)))

    def delivered_orders(self) -> DataFrame:
        """Return the deliveries that qualify for courier pay."""
        deliveries_df, totals_df = run_in_parallel(
            self.spark,
            lambda: self.read(tables.FCT_DELIVERIES),
            lambda: self.order_totals,
        )
        return marts.delivered_orders(deliveries_df, totals_df)

    def settlement(self, tariff: Tariff = Tariff()) -> DataFrame:
        """Return settlement rows for all periods, including rows that the mart would reject."""
        totals_df = self.order_totals
        orders_df, restaurants_df = self.read_all(
            tables.DM_ORDERS, tables.DM_RESTAURANTS
        )
        return marts.settlement(orders_df, totals_df, restaurants_df, tariff)

    def courier_ledger(self, tariff: Tariff = Tariff()) -> DataFrame:
        """Return courier ledger rows for all periods, including rows that the mart would reject."""
        return marts.courier_ledger(
            self.delivered_orders(), self.read(tables.DM_COURIERS), tariff
        )


class StoredStarSchema(StarSchema):
    """Star schema backed by the current tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    def read_all(self, *requested_tables: Table) -> list[DataFrame]:
        return [self._warehouse.read(table) for table in requested_tables]


class DerivedStar(StarSchema):
    """Star schema computed on demand, equivalent to an initial load without surrogate keys.

    Applies the same rules as the loads but skips JSON staging, quarantine and cursors, making it a fast way
    to query the sources or reconcile a warehouse against them. Shared intermediate results are
    materialized once; facts are evaluated lazily by the caller.
    """

    def __init__(self, spark: SparkSession, sources: Sources):
        super().__init__(spark)
        self._sources = sources
        self._started: dict[Table, Future] = {}
        self._lock = Lock()
        self._recipes: dict[Table, Callable[[], DataFrame]] = {
            tables.STG_RANKS: lambda: self._accepted(staging.RANKS),
            tables.STG_ACCOUNTS: lambda: self._accepted(staging.ACCOUNTS),
            tables.BONUS_TRANSACTIONS: self._transactions,
            tables.ORDER_RECORDS: self._order_records,
            tables.DELIVERY_RECORDS: self._delivery_records,
            tables.DM_USERS: self._users,
            tables.DM_RESTAURANTS: self._restaurants,
            tables.DM_COURIERS: self._couriers,
            tables.DM_TIMESTAMPS: self._timestamps,
            tables.DM_PRODUCTS: self._products,
            tables.DM_ORDERS: self._orders,
            tables.DM_DELIVERIES: self._deliveries,
            tables.FCT_SALES: self._sales,
            tables.FCT_DELIVERIES: self._order_deliveries,
        }

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "DerivedStar":
        return cls(spark, Sources.from_folder(spark, source_dir))

    def read_all(self, *requested_tables: Table) -> list[DataFrame]:
        with self._lock:
            for table in requested_tables:
                if table not in self._started:
                    self._started[table] = run_in_background(
                        self.spark, self._recipes[table]
                    )
        return [self._started[table].result() for table in requested_tables]

    def _accepted(self, load: StagingLoad) -> DataFrame:
        return load.describe(self._sources[load.source]).filter(load.accepts())

    def _transactions(self) -> DataFrame:
        return stash(parse_bonus_transactions(self._accepted(staging.EVENTS)))

    def _order_records(self) -> DataFrame:
        versions_df = flatten_orders(self._accepted(staging.ORDERS))
        key = ["order_key"]
        if not has_multiple_partitions(versions_df):
            return stash(last_per_key(versions_df, key, "update_ts"))
        return stash(
            deduplicate_repeated_keys(
                prefilter_latest_versions(versions_df, key, "update_ts"),
                last_per_key,
                key,
                "update_ts",
            )
        )

    def _delivery_records(self) -> DataFrame:
        fields = parsing.DELIVERY_FIELDS
        accepted_df = parse_delivery_records(
            self._sources["delivery_feed"], *fields
        ).filter(staging.DELIVERIES.accepts())
        records_df = stash(accepted_df.selectExpr(*fields, "feed_seq"))
        latest_df = deduplicate_repeated_keys(
            records_df, last_per_key, tables.DELIVERY_RECORDS.key, "feed_seq"
        )
        return stash(latest_df.drop("feed_seq"))

    def _users(self) -> DataFrame:
        return stash(dimensions.get_current_users(self._accepted(staging.USERS)))

    def _restaurants(self) -> DataFrame:
        empty_df = tables.DM_RESTAURANTS.empty(self.spark)
        history_df = stash(
            dimensions.merge_restaurant_history(
                empty_df, self._accepted(staging.RESTAURANTS)
            )
        )
        return stash(
            dimensions.backdate_history_for_orders(
                history_df, self.read(tables.ORDER_RECORDS)
            ).drop("action")
        )

    def _couriers(self) -> DataFrame:
        empty_df = tables.DM_COURIERS.empty(self.spark)
        snapshots_df = self._accepted(staging.COURIERS).withColumnRenamed(
            "fetched_at", "observed_at"
        )
        return stash(
            dimensions.merge_courier_history(empty_df, snapshots_df).drop("action")
        )

    def _timestamps(self) -> DataFrame:
        event_times_df = dimensions.extract_event_times(
            *self.read_all(tables.ORDER_RECORDS, tables.DELIVERY_RECORDS)
        )
        return dimensions.split_date_and_time(
            stash(dimensions.get_valid_timestamps(event_times_df))
        )

    def _products(self) -> DataFrame:
        empty_df = tables.DM_PRODUCTS.empty(self.spark)
        orders_df = dimensions.with_restaurant_version_at_update(
            *self.read_all(tables.ORDER_RECORDS, tables.DM_RESTAURANTS)
        )
        return stash(
            dimensions.merge_product_history(empty_df, orders_df).drop("action")
        )

    def _orders(self) -> DataFrame:
        inputs = self.read_all(
            tables.ORDER_RECORDS,
            tables.DM_USERS,
            tables.DM_TIMESTAMPS,
            tables.DM_RESTAURANTS,
        )
        return stash(filter_ready_rows(headers.resolve_orders(*inputs)))

    def _deliveries(self) -> DataFrame:
        inputs = self.read_all(
            tables.DELIVERY_RECORDS, tables.DM_TIMESTAMPS, tables.DM_COURIERS
        )
        return stash(
            headers.build_delivery_headers(stash(headers.resolve_deliveries(*inputs)))
        )

    def _sales(self) -> DataFrame:
        orders_df, transactions_df, order_headers_df, products_df = self.read_all(
            tables.ORDER_RECORDS,
            tables.BONUS_TRANSACTIONS,
            tables.DM_ORDERS,
            tables.DM_PRODUCTS,
        )
        return filter_ready_rows(
            facts.resolve_sales(
                facts.match_with_headers(
                    orders_df, transactions_df, order_headers_df, products_df
                )
            )
        )

    def _order_deliveries(self) -> DataFrame:
        inputs = self.read_all(
            tables.DELIVERY_RECORDS, tables.DM_DELIVERIES, tables.DM_ORDERS
        )
        return facts.build_order_delivery_facts(stash(facts.resolve_tips(*inputs)))
