"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Return a 128-bit hash of the business key, or null if any key column is null.

    Hashing needs no sequence, sort or lookup, so keys are deterministic across runs and task
    retries. Each part is length-prefixed so that ("ab", "c") and ("a", "bc") do not collide.
    """
    cast_exprs = [f"CAST({column} AS string)" for column in columns]
    parts = ", ".join(
        f"CAST(octet_length({expr}) AS string), ':', {expr}" for expr in cast_exprs
    )
    return F.expr(f"left(sha2(concat({parts}), 256), 32)")
