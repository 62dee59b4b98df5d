"""Tier lookup that finds the highest threshold a value reaches without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, col, expr, lit
from pyspark.sql.types import ArrayType

from larder.operators.scans import max_before, scan_in_slices
from larder.storage.scratch import materialize

# Up to this many thresholds are inlined as literals; larger sets are sort-merged with the values.
INLINE_THRESHOLDS = 256


def join_highest_threshold(
    rows: DataFrame, value: str, tiers: DataFrame, threshold: str
) -> DataFrame:
    """Left-join each row to the tier with the highest `threshold` less than or equal to its `value`.

    Thresholds must be unique across tiers.
    """
    threshold_values = [
        tier[0]
        for tier in tiers.select(threshold).limit(INLINE_THRESHOLDS + 1).collect()
    ]
    if len(threshold_values) <= INLINE_THRESHOLDS:
        threshold_array = array(*map(lit, threshold_values)).cast(
            ArrayType(tiers.schema[threshold].dataType)
        )
        highest_threshold = array_max(
            F.filter(threshold_array, lambda bound: bound <= col(value))
        )
        return rows.withColumn(threshold, highest_threshold).join(
            broadcast(tiers), threshold, "left"
        )

    tiers = materialize(tiers)
    threshold_points = tiers.selectExpr(
        f"{threshold} AS point", "false AS is_value", f"{threshold} AS bound"
    )
    value_points = rows.selectExpr(f"{value} AS point", "true AS is_value").distinct()
    all_points = threshold_points.unionByName(value_points, allowMissingColumns=True)
    scanned = scan_in_slices(
        all_points, [], ["point", "is_value"], **{threshold: max_before("bound")}
    )
    with_threshold = rows.join(
        scanned.filter("is_value"), expr(f"{value} = point"), "left"
    )
    return with_threshold.select(*rows.columns, threshold).join(
        tiers, threshold, "left"
    )
