"""Row-level, unique key and foreign key constraints, checked by queries that return the violations.

A rule maps a name to a SQL condition that is true for invalid rows. As with a SQL CHECK constraint, a
condition that evaluates to null is not a violation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

Rules = Mapping[str, str]


class ConstraintViolationError(ValueError):
    """Raised when rows violate the target table's constraints. No rows are written."""

    def __init__(
        self,
        table: str,
        violation_counts: Mapping[str, int],
        row_count: int | None = None,
    ):
        self.table = table
        self.broken = dict(violation_counts)
        self.row_count = row_count
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violation_counts.items())
        )
        super().__init__(f"rows for {table} break {summary}")


def any_violation_sql(rules: Rules) -> str:
    """Build a SQL condition that is true if a row violates any rule. It never evaluates to null."""
    conditions = " OR ".join(f"({condition})" for condition in rules.values())
    return f"coalesce({conditions}, false)" if rules else "false"


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass all rules."""
    return df.filter(f"NOT {any_violation_sql(rules)}")


def find_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule name in `rule`, in a single pass."""
    rule_cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    invalid_df = df.filter(any_violation_sql(rules))
    return invalid_df.selectExpr("*", f"explode(array({rule_cases})) AS rule").filter(
        "rule IS NOT NULL"
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`. Keys containing a null are ignored."""
    non_null_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return (
        non_null_df.groupBy(*key)
        .agg(expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )


def find_orphans(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null foreign key `column` has no matching parent."""
    parent_keys = parent_df.selectExpr(f"{parent_column} AS parent_key")
    non_null_df = child_df.filter(f"{column} IS NOT NULL")
    return non_null_df.join(parent_keys, expr(f"{column} = parent_key"), "left_anti")
