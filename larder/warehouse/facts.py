"""Sales and delivery fact loads. Both are insert-only: existing rows are never updated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, struct, try_element_at
from pyspark.sql.types import MapType

from larder.functions.numbers import MONEY_TYPE
from larder.functions.times import month_start
from larder.operators.constraints import Rules, any_violation_sql, filter_valid_rows
from larder.operators.dedupe import first_per_key, deduplicate_repeated_keys
from larder.operators.joins import union_all
from larder.operators.merge import insert_absent, with_action, merge_mostly_new
from larder.operators.pending import (
    filter_pending_rows,
    filter_ready_rows,
    with_missing_lookups,
)
from larder.operators.sieve import (
    prefilter_by_keys,
    prefilter_duplicate_keys,
    flag_sparse_matches,
)
from larder.operators.temporal import find_outside_first_version
from larder.sources.records import (
    PAYMENT_AMOUNT_FIELDS,
    explode_order_lines,
    explode_payment_lines,
)
from larder.storage.schema import ForeignKey
from larder.storage.scratch import stash
from larder.warehouse import tables
from larder.warehouse.commit import LoadOutput, Rejects
from larder.warehouse.dimensions import (
    ORDER_LINE_KEY,
    PRODUCT_KEY,
    PRODUCTS,
    ORDER_PRODUCT_KEY_EXPRS,
)
from larder.warehouse.load import Load, RunContext, PendingPolicy
from larder.warehouse.periods import get_partition_month, materialize_with_month_filter
from larder.warehouse.tables import build_non_negative_checks, build_pending_table


def _build_measure_rules(*measures: str) -> dict[str, str]:
    """Build not-null and non-negative rules. Missing, non-numeric and overflowing values are already null."""
    return {
        f"{name}_invalid": f"{name} IS NULL" for name in measures
    } | build_non_negative_checks(*measures)


# Sales

# SQL templates that convert line fields to the fact table's measure types. The total is rounded only once.
ITEM_MEASURES = {
    "count": "try_cast(round({line}quantity) AS int)",
    "price": f"try_cast({{line}}price AS {MONEY_TYPE})",
    "total_sum": f"try_cast({{line}}quantity * {{line}}price AS {MONEY_TYPE})",
}
PAYMENT_MEASURES = {
    name: f"try_cast({{line}}{name} AS {MONEY_TYPE})" for name in PAYMENT_AMOUNT_FIELDS
}
ITEM_RULES = _build_measure_rules(*ITEM_MEASURES)
PAYMENT_RULES = _build_measure_rules(*PAYMENT_MEASURES)
PENDING_SALES = build_pending_table(
    tables.FCT_SALES, tables.FCT_SALES, "seller_id", "order_ts"
)

# The order date is compared as a string, so both source systems must format it identically.
ORDER_JOIN_KEY = ["order_key", "order_date"]
LINE_KEY = [*ORDER_JOIN_KEY, "product_id"]
# Sentinel for no matching version; real versions start at 1.
NO_VERSION = 0


def _build_measure_exprs(measures: Mapping[str, str], prefix: str = "") -> list[str]:
    return [f"{sql.format(line=prefix)} AS {name}" for name, sql in measures.items()]


def extract_item_measures(orders: DataFrame) -> DataFrame:
    """Explode orders into lines, with measures cast to the fact table's types."""
    return explode_order_lines(orders).selectExpr(
        *LINE_KEY,
        "update_ts",
        "item_no",
        "restaurant_id",
        "order_ts",
        *_build_measure_exprs(ITEM_MEASURES),
    )


def extract_payment_measures(transactions: DataFrame) -> DataFrame:
    """Explode transactions into payment lines, with measures cast to the fact table's types."""
    return explode_payment_lines(transactions).selectExpr(
        *LINE_KEY, "event_id", "payment_no", *_build_measure_exprs(PAYMENT_MEASURES)
    )


def _select_valid_lines(
    array_col: str, fields_sql: str, measures: Mapping[str, str]
) -> Column:
    """Build an array of valid lines with the given fields and measures. `fields_sql` can use `line` and `position`."""
    typed_sql = f"transform({array_col}, (line, position) -> struct({fields_sql}, {', '.join(_build_measure_exprs(measures, 'line.'))}))"
    violation_sql = any_violation_sql(
        _build_measure_rules(*(f"line.{name}" for name in measures))
    )
    return expr(
        f"filter({typed_sql}, line -> line.product_id IS NOT NULL AND NOT {violation_sql}) AS lines"
    )


def _group_payments_by_order(transactions: DataFrame) -> DataFrame:
    """Collect valid `lines` per order and date. Orders with multiple events keep the first line per product."""
    duplicate_candidates, unique_events = prefilter_duplicate_keys(
        transactions, ORDER_JOIN_KEY
    )
    deduplicated = first_per_key(
        filter_valid_rows(
            extract_payment_measures(duplicate_candidates), PAYMENT_RULES
        ),
        LINE_KEY,
        "event_id",
        "payment_no",
    )
    lines = collect_list(
        struct("product_id", "event_id", "payment_no", *PAYMENT_MEASURES)
    ).alias("lines")
    fields_sql = "line.product_id AS product_id, event_id, position + 1 AS payment_no"
    valid_lines = _select_valid_lines("payments", fields_sql, PAYMENT_MEASURES)
    return (
        deduplicated.groupBy(*ORDER_JOIN_KEY)
        .agg(lines)
        .union(unique_events.select(*ORDER_JOIN_KEY, valid_lines))
    )


def match_lines(
    orders: DataFrame, transactions: DataFrame, *lookups: DataFrame, traced: bool = True
) -> DataFrame:
    """Join each product in an order to its payment line.

    Products and events can be duplicated, so the first valid line on each side is used. The join runs on one
    row per order, with an array per line field, so order-level columns are shuffled only once.
    If `traced` is true, the result includes the payment's `event_id` and `payment_no` for lineage.

    Each of the `lookups` is left-joined on `order_key` and must have at most one row per key.
    Map columns from a lookup are replaced by their entry for the line's `item_no`.
    """
    lookup_fields = [
        field for lookup in lookups for field in lookup.drop("order_key").schema
    ]
    order_cols = ["restaurant_id", "order_ts"]
    lineage_cols = ["event_id", "payment_no"] if traced else []
    item_cols = ["item_no", *ITEM_MEASURES]
    payment_cols = [*lineage_cols, *PAYMENT_MEASURES]
    valid_lines = _select_valid_lines(
        "order_items", "line.id AS product_id, position + 1 AS item_no", ITEM_MEASURES
    )
    items = orders.select("*", valid_lines).selectExpr(
        *ORDER_JOIN_KEY,
        *order_cols,
        "lines.product_id AS sold",
        *(f"lines.{name}" for name in item_cols),
    )
    payments = _group_payments_by_order(transactions).selectExpr(
        "order_key",
        "order_date AS paid_date",
        "lines.product_id AS paid",
        *(f"lines.{name}" for name in payment_cols),
    )
    # An equality would add the date to the shuffle key, forcing another shuffle for joins and aggregations by order.
    matched = items.join(payments, "order_key").filter(
        "order_date >= paid_date AND order_date <= paid_date"
    )
    for lookup in lookups:
        matched = matched.join(lookup, "order_key", "left")
    with_positions = matched.selectExpr(
        "*", "explode(array_intersect(sold, paid)) AS product_id"
    ).withColumns(
        {
            side: expr(f"CAST(array_position({side}, product_id) AS int)")
            for side in ("sold", "paid")
        }
    )
    matched_lines = with_positions.withColumns(
        {name: expr(f"element_at({name}, sold)") for name in item_cols}
        | {name: expr(f"element_at({name}, paid)") for name in payment_cols}
    ).withColumns(
        {
            field.name: try_element_at(field.name, "item_no")
            for field in lookup_fields
            if isinstance(field.dataType, MapType)
        }
    )
    # Deduplication sorts by its key. Leading with the product clusters repeated ids and prices, improving compression.
    value_cols = [
        "item_no",
        *order_cols,
        *(field.name for field in lookup_fields),
        *ITEM_MEASURES,
        *payment_cols,
    ]
    deduplicated = first_per_key(
        matched_lines.select(*LINE_KEY, *value_cols),
        ["product_id", *ORDER_JOIN_KEY],
        "item_no",
    )
    return deduplicated.select(*LINE_KEY, *value_cols)


def _build_product_version_overrides(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a per-order map from `item_no` to the product version at order time, omitting items on version 1."""
    lines = (
        explode_order_lines(orders)
        .filter("product_id IS NOT NULL")
        .select("order_key", "item_no", *PRODUCT_KEY, "order_ts")
    )
    version_map_sql = f"map_from_entries(collect_list(struct(item_no, coalesce(version_no, {NO_VERSION}))))"
    overrides = find_outside_first_version(lines, products, PRODUCT_KEY, "order_ts")
    return overrides.groupBy("order_key").agg(
        expr(f"{version_map_sql} AS other_version")
    )


def match_with_headers(
    orders: DataFrame, transactions: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Run `match_lines` and add `header_found` and the `product_version` at order time.

    Expects one record per order. Both lookups are joined at order grain to avoid shuffling the exploded lines.
    """
    lookups = headers.selectExpr(
        "order_key", "order_ts AS header_ts"
    ), _build_product_version_overrides(orders, products)
    return match_lines(orders, transactions, *lookups, traced=False).selectExpr(
        "* EXCEPT (header_ts, other_version)",
        "if(header_ts = order_ts, true, NULL) AS header_found",
        f"nullif(coalesce(other_version, 1), {NO_VERSION}) AS product_version",
    )


def resolve_sales(matched_lines: DataFrame) -> DataFrame:
    """Convert the output of `match_with_headers` to sales facts, listing unresolved lookups in `missing`."""
    with_month = matched_lines.withColumn("order_month", month_start("order_ts"))
    resolved = with_missing_lookups(
        with_month, order="header_found", product="product_version"
    )
    return resolved.withColumnRenamed("restaurant_id", "seller_id").selectExpr(
        *tables.FCT_SALES.columns, "missing"
    )


def get_line_rejects(orders: DataFrame, transactions: DataFrame) -> list[Rejects]:
    """Return invalid order and payment lines that match the other side, once each regardless of match count."""
    items = extract_item_measures(orders)
    payments = extract_payment_measures(transactions)

    def build_rejects(
        lines: DataFrame, rules: Rules, key: Sequence[str], other_lines: DataFrame
    ) -> Rejects:
        invalid = lines.filter(any_violation_sql(rules))
        candidates, _ = prefilter_by_keys(other_lines, invalid.select("order_key"))
        return Rejects(invalid.join(candidates, LINE_KEY, "left_semi"), rules, key)

    return [
        build_rejects(items, ITEM_RULES, ORDER_LINE_KEY, payments),
        build_rejects(payments, PAYMENT_RULES, ["event_id", "payment_no"], items),
    ]


def _read_order_headers(
    run: RunContext, batch: DataFrame, key: str
) -> tuple[DataFrame, str]:
    """Return the batch's order headers and a month partition filter that covers all their facts."""
    headers = run.lookup(tables.DM_ORDERS, batch, key).select(
        "order_key", "order_ts", "order_month"
    )
    return (headers, "true") if run.is_first else materialize_with_month_filter(headers)


def _read_product_versions(run: RunContext, orders: DataFrame) -> DataFrame:
    """Read the version validity intervals of the orders' products. Prefilter false positives match nothing later."""
    versions = run.all(tables.DM_PRODUCTS).select(
        *tables.DM_PRODUCTS.key, "active_from", "active_to"
    )
    return (
        versions
        if run.is_first
        else stash(
            prefilter_by_keys(versions, orders.selectExpr(*ORDER_PRODUCT_KEY_EXPRS))[0]
        )
    )


def load_sales(run: RunContext) -> LoadOutput:
    # Either the order or its payment can arrive first, so a key that is new on one side is read from both.
    # Both sides have the same date string, so they are in the same month partition.
    retry_rows = run.woken().withColumn("order_month", get_partition_month("order_ts"))
    increments = (
        run.new(tables.ORDER_RECORDS),
        run.new(tables.BONUS_TRANSACTIONS),
        retry_rows,
    )
    affected_keys = union_all(
        df.select("order_key", "order_month") for df in increments
    )
    affected_keys, month_filter = (
        (affected_keys, "true")
        if run.is_first
        else materialize_with_month_filter(affected_keys)
    )
    orders = run.fetch(
        tables.ORDER_RECORDS, affected_keys, "order_key", within=month_filter
    )
    transactions = run.fetch(
        tables.BONUS_TRANSACTIONS, affected_keys, "order_key", within=month_filter
    )

    order_headers, header_month_filter = _read_order_headers(
        run, affected_keys, "order_key"
    )
    stored_sales = run.lookup(
        tables.FCT_SALES, affected_keys, "order_key", within=header_month_filter
    )
    new_sales = match_with_headers(
        orders, transactions, order_headers, _read_product_versions(run, orders)
    )
    if run.target.row_count:
        new_sales = flag_sparse_matches(
            new_sales, stored_sales.select(*tables.FCT_SALES.key), "is_sold"
        ).filter("is_sold IS NULL")
    resolved = stash(resolve_sales(new_sales))
    return LoadOutput(
        with_action(filter_ready_rows(resolved), "inserted"),
        get_line_rejects(orders, transactions),
        also=run.hold(filter_pending_rows(resolved), tried=orders.select("order_key")),
    )


SALES = Load(
    "fact_product_sales",
    tables.FCT_SALES,
    load_sales,
    reads=(tables.ORDER_RECORDS, tables.BONUS_TRANSACTIONS),
    looks_up=(tables.DM_ORDERS, tables.DM_PRODUCTS),
    waiting=PendingPolicy(
        PENDING_SALES,
        {
            "order": ForeignKey(tables.DM_ORDERS, ("order_key",)),
            "product": ForeignKey(tables.DM_PRODUCTS, ("seller_id", "product_id")),
        },
    ),
    # Prevents a sale from referencing a product version that the same batch of orders is about to close.
    follows=PRODUCTS,
)

# Deliveries

TIP_AND_RATE_RULES = _build_measure_rules("tip_sum") | {"rate_invalid": "rate IS NULL"}
PENDING_TIPS = build_pending_table(
    tables.FCT_DELIVERIES, tables.DELIVERY_RECORDS, "order_id", "rate", "tip_sum"
)


def resolve_tips(
    records: DataFrame, deliveries: DataFrame, orders: DataFrame
) -> DataFrame:
    """Look up the order and delivery headers for each delivery record."""
    couriers = deliveries.selectExpr(
        "delivery_key AS delivery_id", "courier_id", "courier_version"
    )
    joined = (
        records.selectExpr("delivery_id", "order_ts", "order_id", "rate", "tip_sum")
        .join(
            orders.selectExpr("order_key AS order_id", "order_month"),
            "order_id",
            "left",
        )
        .join(couriers, "delivery_id", "left")
    )
    return with_missing_lookups(joined, order="order_month", delivery="courier_version")


def build_order_delivery_facts(resolved: DataFrame) -> DataFrame:
    """Build one fact per delivery and order from the valid, resolved record with the earliest order time."""
    valid = filter_valid_rows(filter_ready_rows(resolved), TIP_AND_RATE_RULES)
    deduplicated = deduplicate_repeated_keys(
        valid, first_per_key, ["delivery_id", "order_id"], "order_ts"
    )
    return deduplicated.withColumnsRenamed(
        {"delivery_id": "delivery_key", "order_id": "order_key"}
    ).drop("order_ts")


def get_tip_rejects(resolved: DataFrame) -> Rejects:
    """Return rejects among records with both headers. Pending records are validated once their headers arrive."""
    return Rejects(
        filter_ready_rows(resolved), TIP_AND_RATE_RULES, ["delivery_id", "order_ts"]
    )


def load_order_deliveries(run: RunContext) -> LoadOutput:
    batch = run.with_woken(run.new(tables.DELIVERY_RECORDS))
    deliveries = run.lookup(tables.DM_DELIVERIES, batch, "delivery_id AS delivery_key")
    orders, header_month_filter = _read_order_headers(
        run, batch, "order_id AS order_key"
    )
    resolved = stash(resolve_tips(batch, deliveries, orders))
    stored = run.lookup(
        tables.FCT_DELIVERIES,
        filter_ready_rows(resolved),
        "delivery_id AS delivery_key",
        within=header_month_filter,
    )
    return LoadOutput(
        merge_mostly_new(
            insert_absent,
            stored,
            build_order_delivery_facts(resolved),
            tables.FCT_DELIVERIES.key,
        ),
        [get_tip_rejects(resolved)],
        also=run.hold(filter_pending_rows(resolved), tried=batch),
    )


ORDER_DELIVERIES = Load(
    "fact_order_deliveries",
    tables.FCT_DELIVERIES,
    load_order_deliveries,
    reads=(tables.DELIVERY_RECORDS,),
    looks_up=(tables.DM_DELIVERIES, tables.DM_ORDERS),
    waiting=PendingPolicy(
        PENDING_TIPS,
        {
            "delivery": ForeignKey(tables.DM_DELIVERIES, ("delivery_id",)),
            "order": ForeignKey(tables.DM_ORDERS, ("order_id",)),
        },
    ),
)

LOADS = (SALES, ORDER_DELIVERIES)
