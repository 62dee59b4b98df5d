"""Helpers for timezone-naive timestamps.

Every timestamp in the warehouse is a `timestamp_ntz`. Built-ins such as `date_format` and
`timestampdiff` convert through the session time zone and shift values that fall in a
daylight-saving gap, so these helpers avoid them.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, overlay, trunc, when

# yyyy-MM-dd HH:mm:ss, with a space or T separator and up to six fractional digits.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def timestamp_literal_sql(timestamp: datetime | str) -> str:
    """Return a `timestamp_ntz` literal for use in SQL predicates."""
    return f"TIMESTAMP_NTZ '{timestamp}'"


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal column. `lit` would interpret a datetime in the system time zone."""
    return expr(timestamp_literal_sql(timestamp))


def parse_timestamp(column: str) -> Column:
    """Parse a string column, returning null unless it is a valid timestamp matching `TIMESTAMP_PATTERN`."""
    text = col(column)
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(column: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    timestamp = col(column) if isinstance(column, str) else column
    return overlay(lit("0000-00-00 00:00:00.000000"), timestamp.cast("string"), 1)


def month_start(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(column, "month")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from `start` to `end`, including the fractional part."""
    return expr(f"CAST({end} - {start} AS decimal(20,6))")


def minutes_between(start: str, end: str) -> Column:
    """Return the number of minutes from `start` to `end`, including the fractional part."""
    return seconds_between(start, end).cast("double") / 60
