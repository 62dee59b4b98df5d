"""Helpers for comparing Spark and DuckDB results on the same source files."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.sources.tables import SCHEMAS


def run_sql(source_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring order."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    actual_rows, expected_rows = (
        Counter(
            tuple(row.values()) for row in table.select(actual.column_names).to_pylist()
        )
        for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


@contextmanager
def running(
    spark: SparkSession,
    source_dir: str,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, since a single query on a small input leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, source_dir).toArrow(), query)
            for name, query in queries.items()
        }
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, param_name: str) -> list[str]:
    """Return a parameter's values across the selected tests in the requesting module."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return [
        item.callspec.params[param_name]
        for item in items
        if param_name in item.callspec.params
    ]
