"""Point-in-time joins against an SCD2 history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from larder.functions.times import timestamp_literal_sql, month_start
from larder.operators.joins import join_condition_sql
from larder.operators.scans import max_before, scan_in_slices
from larder.operators.sieve import prefilter_by_keys
from larder.storage.scratch import materialize

# Up to this many versions per key, a range join that checks every version is cheapest.
LONG_HISTORY = 512

# Sentinel timestamps before and after any timestamp that can be read from a source.
NO_TIME = "0000-01-01"
AFTER_ALL_TIMES = "10000-01-01"


def join_version_at(
    rows: DataFrame, history: DataFrame, key: Sequence[str], at: str, **column_map: str
) -> DataFrame:
    """Add columns from the version of each row's key that was valid at time `at`, or nulls if none was.

    Intervals are end-exclusive, so no row is dropped or duplicated. `column_map` maps each output column
    to a history column. `history` should be stored or materialized, as it is first checked for keys with
    many versions, which are matched on a sorted timeline instead of against every version.
    """
    key = list(key)
    long_history_keys = history.filter(f"version_no = {LONG_HISTORY + 1}").selectExpr(
        *key
    )
    if long_history_keys.isEmpty():
        return _join_on_interval(rows, history, key, at, column_map)

    long_history_keys = materialize(long_history_keys)
    short_history_rows, short_history = (
        df.join(long_history_keys, key, "left_anti") for df in (rows, history)
    )
    long_history_rows, long_history = (
        df.join(long_history_keys, key, "left_semi") for df in (rows, history)
    )
    versioned_df = _with_latest_started_version(
        long_history_rows, long_history, key, at
    )
    version_lookup = long_history.withColumn("last_started", col("version_no"))
    long_history_joined = _join_on_interval(
        versioned_df, version_lookup, [*key, "last_started"], at, column_map
    ).drop("last_started")
    result = _join_on_interval(
        short_history_rows, short_history, key, at, column_map
    ).unionByName(long_history_joined)
    return result.select(*rows.columns, *column_map)


def find_outside_first_version(
    rows: DataFrame, history: DataFrame, key: Sequence[str], at: str
) -> DataFrame:
    """Return rows whose time `at` is outside their key's first version, with the `version_no` valid then, if any.

    Each key's months are pruned when their min and max timestamps fall within the first version, so most
    of those rows skip the shuffle. `rows` is read twice and should be stored.
    """
    with_month = rows.withColumn("at_month", month_start(at))
    monthly_bounds = with_month.groupBy(*key, "at_month").agg(
        F.min(at).alias("earliest"), F.max(at).alias("latest")
    )
    covers_month = f"{join_condition_sql('used', 'version', key)} AND active_from <= earliest AND latest < active_to"
    uncovered_months = monthly_bounds.alias("used").join(
        history.filter("version_no = 1").alias("version"),
        expr(covers_month),
        "left_anti",
    )
    candidates, _ = prefilter_by_keys(
        with_month, uncovered_months.select(*key, "at_month")
    )
    versioned_df = join_version_at(
        candidates.drop("at_month"), history, key, at, version_no="version_no"
    )
    return versioned_df.filter("version_no IS DISTINCT FROM 1")


def pad_history(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pad each key's gapless history with a null-valued version at both ends so that every timestamp has a match."""
    padding_sql = f"""stack(2,
        0, {timestamp_literal_sql(NO_TIME)}, first_from,
        last_no + 1, last_to, {timestamp_literal_sql(AFTER_ALL_TIMES)}
    ) AS (version_no, active_from, active_to)"""
    history_bounds = history.groupBy(*key).agg(
        expr("min(active_from) AS first_from"),
        expr("max(active_to) AS last_to"),
        expr("max(version_no) AS last_no"),
    )
    return history.unionByName(
        history_bounds.selectExpr(*key, padding_sql), allowMissingColumns=True
    )


def _join_on_interval(
    rows: DataFrame,
    history: DataFrame,
    join_key: list[str],
    at: str,
    column_map: dict[str, str],
) -> DataFrame:
    join_condition = f"""{join_condition_sql('probe', 'version', join_key)}
        AND version.active_from <= probe.{at} AND probe.{at} < version.active_to"""
    joined = rows.alias("probe").join(
        history.alias("version"), expr(join_condition), "left"
    )
    return joined.selectExpr(
        "probe.*",
        *(f"version.{source} AS {name}" for name, source in column_map.items()),
    )


def _with_latest_started_version(
    rows: DataFrame, history: DataFrame, key: list[str], at: str
) -> DataFrame:
    """Add `last_started`, the latest `version_no` starting at or before each row's time, at linear cost."""
    version_starts = history.selectExpr(
        *key, f"active_from AS {at}", "false AS is_probe", "version_no"
    )
    probes = rows.selectExpr(*key, at, "true AS is_probe").distinct()
    timeline = version_starts.unionByName(probes, allowMissingColumns=True)
    scanned = scan_in_slices(
        timeline, key, [at, "is_probe"], last_started=max_before("version_no")
    )
    return rows.join(
        scanned.filter("is_probe").select(*key, at, "last_started"), [*key, at], "left"
    )
