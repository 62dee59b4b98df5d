"""Initial load of each table, including its upstream dependencies."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import Sources
from larder.storage.scratch import scratch_scope
from larder.warehouse import dimensions, facts, headers, marts, parsing, staging, tables
from larder.warehouse.commit import commit
from larder.warehouse.jobs import AnyLoad, run_loads, with_upstream
from larder.warehouse.load import Load
from larder.warehouse.settings import Tariff
from larder.warehouse.star import DerivedStar
from larder.warehouse.store import Warehouse

# Business columns of each table, excluding surrogate keys and load metadata.
USER_COLUMNS = ("user_id", "user_name", "user_login")
RESTAURANT_COLUMNS = (
    "restaurant_id",
    "version_no",
    "restaurant_name",
    "active_from",
    "active_to",
)
COURIER_COLUMNS = (
    "courier_id",
    "version_no",
    "courier_name",
    "active_from",
    "active_to",
)
PRODUCT_COLUMNS = (
    "restaurant_id",
    "product_id",
    "version_no",
    "restaurant_version",
    "product_name",
    "product_price",
    "active_from",
    "active_to",
)
ORDER_COLUMNS = (
    "order_key",
    "user_id",
    "restaurant_id",
    "restaurant_version",
    "order_ts",
    "order_status",
)
SALE_COLUMNS = ("order_key", "product_id", "product_version", *tables.SALE_MEASURES)
TIP_COLUMNS = ("delivery_key", "order_key", "tip_sum", "rate")


def build_temp_warehouse(
    spark: SparkSession, source_dir: str, *loads: AnyLoad
) -> Warehouse:
    """Build a temporary warehouse by running `loads` and their upstream dependencies once."""
    warehouse = Warehouse.temporary(spark)
    run_loads(warehouse, with_upstream(*loads), Sources.from_folder(spark, source_dir))
    return warehouse


def load_and_read_table(
    spark: SparkSession, source_dir: str, load: AnyLoad
) -> DataFrame:
    """Run `load` in a new temporary warehouse and return its target table."""
    return build_temp_warehouse(spark, source_dir, load).read(load.target)


def _load_staged_documents(
    spark: SparkSession, source_dir: str, load: staging.DocumentStaging, *fields: str
) -> DataFrame:
    documents = parsing.parse_staged_documents(
        load_and_read_table(spark, source_dir, load), load.source, *fields
    )
    return documents.withColumnRenamed("_id", "object_id")


def stg_bonus_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage bonus outbox events of all types, including malformed ones."""
    return load_and_read_table(spark, source_dir, staging.EVENTS)


def stg_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage bonus ranks, excluding those with a negative percent or threshold."""
    return load_and_read_table(spark, source_dir, staging.RANKS)


def stg_bonus_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the mapping from bonus accounts to users."""
    return load_and_read_table(spark, source_dir, staging.ACCOUNTS)


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each order's latest version as JSON and extract its status and item count."""
    orders = _load_staged_documents(
        spark, source_dir, staging.ORDERS, "final_status", "order_items"
    )
    return orders.selectExpr(
        "* EXCEPT (order_items)", "array_size(order_items) AS item_count"
    )


def stg_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each restaurant's latest version as JSON and extract its name and menu size."""
    restaurants = _load_staged_documents(
        spark, source_dir, staging.RESTAURANTS, "name", "menu"
    )
    return restaurants.selectExpr("* EXCEPT (menu)", "array_size(menu) AS menu_count")


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each user's latest version as JSON and extract the name and login."""
    return _load_staged_documents(spark, source_dir, staging.USERS, "name", "login")


def stg_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the last record received for every courier that has appeared in the feed."""
    return load_and_read_table(spark, source_dir, staging.COURIERS).drop("feed_seq")


def stg_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the last record received for each delivery and order timestamp."""
    return load_and_read_table(spark, source_dir, staging.DELIVERIES).drop(
        "feed_seq", "order_month"
    )


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the user dimension with each user's current name and login."""
    return load_and_read_table(spark, source_dir, dimensions.USERS).selectExpr(
        *USER_COLUMNS
    )


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each restaurant's name history, starting no later than its first order."""
    return load_and_read_table(spark, source_dir, dimensions.RESTAURANTS).selectExpr(
        *RESTAURANT_COLUMNS
    )


def dim_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each courier's name history. A change is effective from the first snapshot that contains it."""
    return load_and_read_table(spark, source_dir, dimensions.COURIERS).selectExpr(
        *COURIER_COLUMNS
    )


def dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the time dimension from delivery timestamps and the order timestamps of finished orders."""
    return load_and_read_table(spark, source_dir, dimensions.TIMESTAMPS).drop(
        "timestamp_sk"
    )


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each restaurant's product name and price history, derived from its orders."""
    return load_and_read_table(spark, source_dir, dimensions.PRODUCTS).selectExpr(
        *PRODUCT_COLUMNS
    )


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders that have a matching user, timestamp and restaurant version."""
    return load_and_read_table(spark, source_dir, headers.ORDERS).selectExpr(
        *ORDER_COLUMNS
    )


def dim_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load deliveries that have a matching timestamp and courier version. Does not depend on the order system."""
    loads = [
        *staging.DELIVERY_SYSTEM,
        parsing.DELIVERIES,
        dimensions.COURIERS,
        dimensions.TIMESTAMPS,
    ]
    warehouse = Warehouse.temporary(spark)
    run_loads(
        warehouse, [*loads, headers.DELIVERIES], Sources.from_folder(spark, source_dir)
    )
    return warehouse.read(tables.DM_DELIVERIES).selectExpr(
        *tables.DM_DELIVERIES.columns
    )


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sales facts per order and product, with the bonus amounts paid and granted in the transaction."""
    return load_and_read_table(spark, source_dir, facts.SALES).selectExpr(*SALE_COLUMNS)


def fact_order_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load delivery facts with the tip and rating per order and delivery."""
    return load_and_read_table(spark, source_dir, facts.ORDER_DELIVERIES).selectExpr(
        *TIP_COLUMNS
    )


def _build_and_read_mart(
    spark: SparkSession, load: Load, compute: Callable[[], DataFrame]
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    mart = warehouse.open(load.target)
    with scratch_scope():
        load_output = marts.refresh_mart(load.target, mart.read(), compute())
        warehouse.record(commit(warehouse, load.name, mart, load_output))
    return mart.read().drop("is_stale")


def mart_settlement(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Build the daily restaurant settlement mart. Only the mart is stored; its inputs are derived."""
    star = DerivedStar.from_folder(spark, source_dir)
    return _build_and_read_mart(
        spark, marts.SETTLEMENT, lambda: star.settlement(tariff)
    )


def mart_courier_ledger(
    spark: SparkSession, source_dir: str, tariff: Tariff = Tariff()
) -> DataFrame:
    """Build the monthly courier payout mart. Only the mart is stored; its inputs are derived."""
    star = DerivedStar.from_folder(spark, source_dir)
    return _build_and_read_mart(
        spark, marts.COURIER_LEDGER, lambda: star.courier_ledger(tariff)
    )
