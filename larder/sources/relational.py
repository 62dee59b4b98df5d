"""Read the bonus system's tables over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.sources.tables import SCHEMAS
from larder.storage.scratch import materialize

# Maps each source name to its table in the bonus system's database.
DATABASE_TABLES = {
    "bonus_outbox": "outbox",
    "bonus_ranks": "ranks",
    "bonus_users": "users",
}

# Read timestamps as `timestamp_ntz` to avoid time zone conversion.
_READ_OPTIONS = {"fetchsize": 10_000, "preferTimestampNTZ": True}


def read_rows_after_id(
    spark: SparkSession,
    options: Mapping[str, str],
    source_name: str,
    last_id: int,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a source table's rows with an id greater than `last_id`, cast to its declared schema.

    The read is partitioned over the new id range rather than the whole table. The result is materialized
    so that downstream steps see the same rows even as the database changes.

    Args:
        options: Spark's JDBC options, such as `url`, `user` and `password`.
    """
    table_name = DATABASE_TABLES[source_name]

    def read_jdbc(**extra_options) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**{**_READ_OPTIONS, **options, **extra_options})
            .load()
        )

    bounds_query = f"SELECT min(id) AS low, max(id) AS high FROM {table_name} WHERE id > {last_id:d}"
    min_id, max_id = (
        last_id if bound is None else bound
        for bound in read_jdbc(query=bounds_query).first()
    )
    df = read_jdbc(
        dbtable=table_name,
        partitionColumn="id",
        lowerBound=min_id,
        upperBound=max_id,
        numPartitions=num_partitions,
    )
    typed_columns = [
        df[field.name].cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[source_name])
    ]
    return materialize(
        df.filter(f"id > {last_id} AND id <= {max_id}").select(*typed_columns)
    )
