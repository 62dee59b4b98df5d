"""Table definitions: columns, keys and constraints."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from larder.functions.keys import surrogate_key


@dataclass(frozen=True)
class ForeignKey:
    """A reference from the child table's `columns` to the key of `parent`, or to a prefix of that key."""

    parent: "Table"
    columns: tuple[str, ...]

    @property
    def as_parent_key(self) -> list[str]:
        """SQL expressions that alias the child columns to the parent's key column names."""
        return [
            f"{child_col} AS {parent_col}"
            for child_col, parent_col in zip(self.columns, self.parent.key)
        ]

    @property
    def as_child_columns(self) -> list[str]:
        """SQL expressions that alias the parent's key columns to the child column names."""
        return [
            f"{parent_col} AS {child_col}"
            for child_col, parent_col in zip(self.columns, self.parent.key)
        ]


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and constraints of a stored table.

    Attributes:
        columns: name and Spark SQL type of each column that a load supplies.
        key: the columns that uniquely identify a row.
        surrogate: name of the surrogate key column generated from `key`, if the table has one.
        foreign_keys: references to parent tables. Each adds a column for the parent's surrogate key.
        checks: check constraints by name, as SQL conditions that are true for invalid rows.
        nullable: the columns that may be null.
        measures: the columns that default to 0 when missing from the input.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    surrogate: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    nullable: Collection[str] = ()
    measures: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def generated(self) -> dict[str, tuple[str, ...]]:
        """A mapping from each surrogate key column to the columns it is computed from."""
        own_surrogate = {self.surrogate: self.key} if self.surrogate else {}
        return own_surrogate | {
            fk.parent.surrogate: fk.columns for fk in self.foreign_keys
        }

    @property
    def stored_columns(self) -> dict[str, str]:
        return dict.fromkeys(self.generated, "string") | dict(self.columns)

    @property
    def rules(self) -> dict[str, str]:
        """The not-null and check constraints, as SQL conditions that are true for invalid rows."""
        required_columns = [name for name in self.columns if name not in self.nullable]
        return {f"{name}_null": f"{name} IS NULL" for name in required_columns} | dict(
            self.checks
        )

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to the table's schema, add surrogate keys and append the SQL expressions in `extra_exprs`.

        Values that cannot be cast become null, which `rules` then reports.
        """
        defaults = {name: "0" for name in self.measures if name not in df.columns}
        cast_exprs = [
            f"try_cast({defaults.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        typed_df = df.selectExpr(*cast_exprs, *extra_exprs)
        surrogate_columns = [
            surrogate_key(*key_columns).alias(name)
            for name, key_columns in self.generated.items()
        ]
        return (
            typed_df.select(*surrogate_columns, "*") if surrogate_columns else typed_df
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return create_empty_df(spark, self.stored_columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins against it are optimized away."""
    select_list = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {select_list} WHERE false")
