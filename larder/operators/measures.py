"""DataFrame statistics used to plan subsequent reads."""

from pyspark.sql import Column, DataFrame, Observation


def compute_aggregate(df: DataFrame, agg_expr: Column) -> object:
    """Compute a bounded-size global aggregate in one scan of the required columns, without a shuffle."""
    observation = Observation()
    df.observe(observation, agg_expr.alias("value")).select().write.save(
        format="noop", mode="append"
    )
    return observation.get["value"]
