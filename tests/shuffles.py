"""Helpers for inspecting shuffles in a DataFrame's query plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20, "GiB": 2**30}


def _get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_max_shuffle_bytes(df: DataFrame) -> float:
    """Collect `df` and return the uncompressed size of its largest shuffle in bytes."""
    df.collect()
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        _get_query_plan(df),
    )
    return max((float(size) * BYTES_PER_UNIT[unit] for size, unit in sizes), default=0)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", _get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
