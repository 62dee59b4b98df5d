"""Read a paginated API in parallel without knowing the page count in advance."""

from collections.abc import Iterator
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from larder.functions.times import timestamp_literal_sql
from larder.sources import pages

# Serialize the fetchers into the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(pages)

PAGE_SIZE = 50
_ARROW_BATCH_ROWS = 5_000

# `feed_seq` holds the poll time (seconds since this epoch) in its high bits and the record offset in its low 32 bits.
_FEED_EPOCH = datetime(2022, 1, 1)


def build_listing_column(sort_field: str, **filters: Column) -> Column:
    """Build the `listing` column, a map of the request parameters shared by all pages."""
    params = {"sort_field": lit(sort_field), "sort_direction": lit("asc")} | filters
    entries = (
        part
        for name, value in params.items()
        for part in (lit(name), value.cast("string"))
    )
    return create_map(*entries).alias("listing")


def read_pages(
    listings_df: DataFrame,
    fetcher: pages.Fetcher,
    page_size: int = PAGE_SIZE,
    readers: int = 8,
) -> DataFrame:
    """Fetch all records of each `listing`, returning `listing`, `record_offset`, `payload` and `page_no`.

    Pages are assigned to `readers` round-robin, so a listing's order must stay stable during the
    read. Use a single reader if the order can change.
    """
    read_shard = pages.read_listing_shard

    def fetch_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, shard in enumerate(batch.to_pylist()):
                records = read_shard(
                    fetcher, dict(shard["listing"]), page_size, shard["reader"], readers
                )
                for chunk in batched(records, _ARROW_BATCH_ROWS):
                    offsets, payloads = zip(*chunk)
                    columns = [
                        batch["listing"].take([row_index] * len(chunk)),
                        pa.array(offsets),
                        pa.array(payloads),
                    ]
                    yield pa.record_batch(
                        columns, names=["listing", "record_offset", "payload"]
                    )

    shards_df = listings_df.selectExpr(
        "listing", f"explode(sequence(0, {readers - 1})) AS reader"
    )
    # One range partition per reader limits the number of concurrent requests to `readers`.
    records_df = shards_df.repartitionByRange(readers, "reader").mapInArrow(
        fetch_shards,
        "listing map<string, string>, record_offset bigint, payload string",
    )
    return records_df.selectExpr("*", f"record_offset DIV {page_size} AS page_no")


def read_snapshot(
    spark: SparkSession,
    fetcher: pages.Fetcher,
    sort_field: str = "id",
    **paging_options: int,
) -> DataFrame:
    """Read a full snapshot of a resource's current records."""
    return read_pages(
        spark.range(1, numPartitions=1).select(build_listing_column(sort_field)),
        fetcher,
        **paging_options,
    )


def read_since(
    spark: SparkSession,
    fetcher: pages.Fetcher,
    since: datetime,
    sort_field: str = "date",
    **paging_options: int,
) -> DataFrame:
    """Read a resource's records from `since` onward, using the same lower bound for every page."""
    listing_col = build_listing_column(
        sort_field, **{"from": lit(f"{since:%Y-%m-%d %H:%M:%S}")}
    )
    return read_pages(
        spark.range(1, numPartitions=1).select(listing_col), fetcher, **paging_options
    )


def to_feed_rows(records_df: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert one poll's records to the feed table schema, with a higher `feed_seq` than any earlier poll."""
    first_seq = int((fetched_at - _FEED_EPOCH).total_seconds()) << 32
    return records_df.selectExpr(
        f"{first_seq} + record_offset AS feed_seq",
        f"{timestamp_literal_sql(fetched_at)} AS fetched_at",
        "payload",
    )
