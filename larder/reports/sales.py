"""Sales reports: a denormalized export, top products, and price mismatches against the product history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.numbers import TOTAL_TYPE
from larder.operators.merge import with_action
from larder.storage.schema import Table
from larder.storage.table import StoredTable
from larder.warehouse import tables
from larder.warehouse.star import StarSchema

PRODUCT_VERSION_KEY = ["seller_id", "product_id", "product_version"]

WIDE_SALES = Table(
    "exports",
    "sales_wide",
    {
        "order_key": "string",
        "product_id": "string",
        "order_month": "date",
        "order_ts": tables.TIMESTAMP_TYPE,
        "order_status": "string",
        "user_id": "string",
        "user_name": "string",
        "restaurant_id": "string",
        "restaurant_name": "string",
        "product_name": "string",
    }
    | {name: tables.FCT_SALES.columns[name] for name in tables.SALE_MEASURES},
    key=("order_key", "product_id"),
    partition_by=("order_month",),
)


def _select_product_versions(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "restaurant_id AS seller_id",
        "product_id",
        "version_no AS product_version",
        "product_name",
        "product_price",
    )


def build_wide_sales(star: StarSchema) -> DataFrame:
    """Denormalize sales with their order, user, and point-in-time restaurant and product names."""
    sales, orders, users, restaurants, products = star.read_all(
        tables.FCT_SALES,
        tables.DM_ORDERS,
        tables.DM_USERS,
        tables.DM_RESTAURANTS,
        tables.DM_PRODUCTS,
    )
    restaurant_versions = restaurants.withColumnRenamed(
        "version_no", "restaurant_version"
    )
    # Join orders to their dimensions before joining the sales lines, so the wide rows are never shuffled.
    enriched_orders = orders.join(users, "user_id").join(
        restaurant_versions, ["restaurant_id", "restaurant_version"]
    )
    return (
        sales.drop("order_ts", "order_month")
        .join(_select_product_versions(products), PRODUCT_VERSION_KEY)
        .join(enriched_orders, "order_key")
        .selectExpr(*WIDE_SALES.columns)
    )


def export_wide_sales(star: StarSchema, output_dir: str) -> DataFrame:
    """Overwrite the wide sales export under `output_dir`, partitioned by order month, and read it back."""
    wide_sales = build_wide_sales(star)
    export_table = StoredTable(wide_sales.sparkSession, output_dir, WIDE_SALES)
    export_table.replace_with(export_table.draft(with_action(wide_sales, "inserted")))
    return export_table.read()


def get_monthly_top_products(star: StarSchema, places: int = 5) -> DataFrame:
    """Return the top `places` products per restaurant and month, ranked by revenue from closed orders."""
    sales, orders, products = star.read_all(
        tables.FCT_SALES, tables.DM_ORDERS, tables.DM_PRODUCTS
    )
    closed_orders = orders.filter("order_status = 'CLOSED'").select(
        "order_key", "restaurant_id"
    )
    product_totals = (
        sales.join(closed_orders, "order_key")
        .groupBy("restaurant_id", "order_month", "product_id")
        .agg(
            expr("max(struct(product_version, seller_id)) AS newest"),
            expr(f"CAST(sum(total_sum) AS {TOTAL_TYPE}) AS revenue"),
            expr("sum(count) AS units"),
            expr("count(*) AS order_count"),
        )
    )
    # Spark pushes down the rank filter, so each task keeps only the top `places` rows per group before the shuffle.
    rank_sql = "row_number() OVER (PARTITION BY restaurant_id, order_month ORDER BY revenue DESC, product_id)"
    top_products = product_totals.selectExpr(
        "*", "newest.*", f"{rank_sql} AS place"
    ).filter(f"place <= {places}")
    return top_products.join(
        _select_product_versions(products), PRODUCT_VERSION_KEY
    ).selectExpr(
        "restaurant_id",
        "order_month",
        "place",
        "product_id",
        "product_name",
        "revenue",
        "units",
        "order_count",
    )


def find_price_version_mismatches(star: StarSchema) -> DataFrame:
    """Return product versions with sales whose price differs from the version's price.

    A version becomes effective when an order is written, but sales look up versions by when the order was
    placed, so the order that introduces a new price often still joins to the previous version.
    """
    sales, products = star.read_all(tables.FCT_SALES, tables.DM_PRODUCTS)
    sales_by_price = sales.groupBy(*PRODUCT_VERSION_KEY, "price").agg(
        expr("count(*) AS lines"), expr("sum(count) AS units")
    )
    grouped_by_version = sales_by_price.join(
        _select_product_versions(products), PRODUCT_VERSION_KEY
    ).groupBy(*PRODUCT_VERSION_KEY, "product_price")
    version_stats = grouped_by_version.agg(
        expr("sum(lines) AS line_count"),
        expr("sum(if(price = product_price, 0, lines)) AS mismatch_count"),
        expr(
            f"CAST(sum(units * (price - product_price)) AS {TOTAL_TYPE}) AS difference_sum"
        ),
    )
    return version_stats.filter("mismatch_count > 0").withColumnRenamed(
        "seller_id", "restaurant_id"
    )
