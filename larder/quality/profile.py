"""Source data profiling: schema drift, record changes, late-arriving data and key skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.times import timestamp_literal_sql, seconds_between
from larder.operators.dedupe import last_per_key
from larder.operators.joins import union_all
from larder.operators.merge import columns_differ_sql
from larder.operators.payloads import with_parsed_record
from larder.operators.scans import (
    Scanner,
    by_group_size,
    max_before,
    lag_scan,
    scan_in_slices,
)
from larder.sources.records import parse_delivery_records, flatten_orders
from larder.sources.tables import Sources
from larder.storage.scratch import materialize, materialize_with_metric
from larder.warehouse.tables import MIN_TIMESTAMP

TRACKED_ORDER_COLUMNS = {
    "status_changed": "order_status",
    "date_changed": "order_date",
    "user_changed": "user_id",
    "restaurant_changed": "restaurant_id",
    "items_changed": "order_items",
}
LAG_BOUNDS_IN_SECONDS = {
    "late_count": 0,
    "over_1_hour": 3_600,
    "over_1_day": 86_400,
    "over_3_days": 259_200,
}


def profile_json_fields(sources: Sources) -> DataFrame:
    """Return each top-level payload field and JSON type, with its row count and first and last seen timestamps."""
    events = sources["bonus_outbox"].selectExpr(
        "'bonus_outbox' AS source_table",
        "event_type AS kind",
        "event_ts AS seen_at",
        "event_value AS payload",
    )
    feeds = [
        sources[name].selectExpr(
            f"'{name}' AS source_table",
            "'' AS kind",
            "fetched_at AS seen_at",
            "payload",
        )
        for name in ("courier_feed", "delivery_feed")
    ]
    records = with_parsed_record(
        union_all([events, *feeds]), "payload", "map<string, variant>"
    )
    # Malformed JSON counts as one field with an empty name and a SQL NULL value, which is distinct from a JSON null.
    fields = records.selectExpr(
        "*",
        "explode(coalesce(record, map('', CAST(NULL AS variant)))) AS (name, value)",
    )
    json_type_sql = """CASE WHEN value IS NULL THEN 'broken' ELSE CASE left(schema_of_variant(value), 4)
        WHEN 'STRI' THEN 'string'
        WHEN 'BOOL' THEN 'boolean'
        WHEN 'VOID' THEN 'null'
        WHEN 'ARRA' THEN 'array'
        WHEN 'OBJE' THEN 'object'
        ELSE 'number' END END AS json_type"""
    field_types = fields.selectExpr(
        "source_table", "kind", "name AS field_name", json_type_sql, "seen_at"
    )
    return field_types.groupBy("source_table", "kind", "field_name", "json_type").agg(
        expr("count(*) AS row_count"),
        expr("min(seen_at) AS first_seen"),
        expr("max(seen_at) AS last_seen"),
    )


def detect_order_changes(order_docs: DataFrame) -> DataFrame:
    """Return the changes between consecutive versions of each order. The fact tables ignore these updates."""
    state_sql = f"struct({', '.join(TRACKED_ORDER_COLUMNS.values())}) AS state"

    def with_previous_version(versions: DataFrame, scan: Scanner) -> DataFrame:
        deduplicated = last_per_key(versions, ["order_key", "update_ts"], "update_ts")
        lag_scans = {"previous_ts": lag_scan("update_ts"), "earlier": lag_scan("state")}
        return scan(deduplicated, ["order_key"], ["update_ts"], **lag_scans)

    versions = flatten_orders(order_docs).selectExpr(
        "order_key", "update_ts", state_sql
    )
    changes = by_group_size(versions, ["order_key"], with_previous_version).selectExpr(
        "order_key",
        "update_ts",
        "previous_ts",
        "earlier.order_status AS old_status",
        "state.order_status AS new_status",
        *(
            f"{columns_differ_sql('earlier', 'state', [column])} AS {flag}"
            for flag, column in TRACKED_ORDER_COLUMNS.items()
        ),
    )
    return changes.filter(
        f"previous_ts IS NOT NULL AND ({' OR '.join(TRACKED_ORDER_COLUMNS)})"
    )


def compute_delivery_lag(delivery_feed: DataFrame) -> DataFrame:
    """Compute, per day, how far new delivery records lag the high-water mark (the max `order_ts` of earlier polls).

    A lookback window shorter than a record's lag would have missed that record.
    """
    valid_records = parse_delivery_records(delivery_feed, "order_ts").filter(
        f"delivery_id IS NOT NULL AND order_ts >= {timestamp_literal_sql(MIN_TIMESTAMP)}"
    )
    first_arrivals = materialize(
        valid_records.groupBy("delivery_id", "order_ts")
        .agg(expr("min(fetched_at) AS fetched_at"))
        .drop("delivery_id")
    )
    polls = first_arrivals.groupBy("fetched_at").agg(expr("max(order_ts) AS newest"))
    cursors = materialize(
        scan_in_slices(polls, [], ["fetched_at"], cursor=max_before("newest"))
    )
    lags = first_arrivals.join(cursors, "fetched_at").withColumn(
        "lag", seconds_between("order_ts", "cursor")
    )
    return lags.groupBy(expr("CAST(fetched_at AS date) AS fetch_date")).agg(
        expr("count(*) AS record_count"),
        *(
            expr(f"count_if(lag > {seconds}) AS {name}")
            for name, seconds in LAG_BOUNDS_IN_SECONDS.items()
        ),
        expr("CAST(greatest(max(lag), 0) AS bigint) AS max_lag_seconds"),
    )


def find_hot_keys(
    order_docs: DataFrame, delivery_feed: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return the restaurant, user and courier keys that account for at least `min_percent` of the incoming rows.

    Exact counts are as cheap as a sketch here because rows are partially aggregated before the shuffle.
    """
    kinds = ("restaurant", "user", "courier")
    keys = order_docs.selectExpr(
        "stack(2, 'restaurant', restaurant.id, 'user', order_user.id) AS (key_kind, key_value)"
    )
    keys = keys.union(
        parse_delivery_records(delivery_feed, "courier_id").selectExpr(
            "'courier'", "courier_id"
        )
    )
    key_counts = (
        keys.filter("key_value IS NOT NULL").groupBy("key_kind", "key_value").count()
    )
    totals_sql = ", ".join(
        f"coalesce(sum(if(key_kind = '{kind}', count, 0)), 0) AS {kind}"
        for kind in kinds
    )
    materialized_counts, totals = materialize_with_metric(
        key_counts, expr(f"struct({totals_sql})")
    )
    total_rows_sql = (
        "CASE key_kind "
        + " ".join(f"WHEN '{kind}' THEN {totals[kind]}L" for kind in kinds)
        + " END"
    )
    counts_with_totals = materialized_counts.selectExpr(
        "key_kind",
        "key_value",
        "count AS estimated_rows",
        f"{total_rows_sql} AS total_rows",
    )
    return counts_with_totals.filter(
        f"estimated_rows * 100 >= total_rows * {min_percent}"
    )
