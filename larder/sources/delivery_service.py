"""Read the delivery service's courier and delivery listings as typed rows with `record_offset` and `page_no`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from larder.sources import paged
from larder.sources.pages import Fetcher
from larder.sources.records import parse_courier_records, parse_delivery_records
from larder.storage.scratch import materialize_with_metric


def read_courier_snapshots(
    polls_df: DataFrame, fetcher: Fetcher, sort_field: str = "id", **paging_options: int
) -> DataFrame:
    """Read all couriers from the saved snapshot for each distinct `fetched_at` in `polls_df`."""
    listings_df = (
        polls_df.select("fetched_at")
        .distinct()
        .select(paged.build_listing_column(sort_field, snapshot=col("fetched_at")))
    )
    return parse_courier_records(
        paged.read_pages(listings_df, fetcher, **paging_options)
    ).selectExpr(
        "CAST(listing.snapshot AS timestamp_ntz) AS fetched_at",
        "record_offset",
        "page_no",
        "courier_id",
        "courier_name",
    )


def read_deliveries_since(
    spark: SparkSession, fetcher: Fetcher, since: datetime, **paging_options: int
) -> tuple[DataFrame, datetime]:
    """Return the deliveries ordered at or after `since`, and the next cursor.

    The cursor is the last record's `order_ts`, falling back to `since` if there is none.
    """
    columns = ("delivery_id", "order_ts", "order_id", "courier_id")
    parsed_df = parse_delivery_records(
        paged.read_since(spark, fetcher, since, **paging_options), *columns
    )
    deliveries_df, last_order_ts = materialize_with_metric(
        parsed_df.select("record_offset", "page_no", *columns),
        max_by("order_ts", "record_offset"),
    )
    return deliveries_df, last_order_ts or since
