"""SparkSession configuration tuned for the warehouse loads."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run has a few hundred stages. Cache the generated code for all of them so the next run avoids recompiling.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """The application's session. Master, memory and `spark.checkpoint.dir` come from the submitter."""
    return (
        SparkSession.builder.appName("larder")
        .config(map={**RECOMMENDED_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
