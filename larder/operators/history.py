"""Type 2 slowly changing dimensions (SCD2).

A history table has one row per version of a key. `version_no` starts at 1, and each version is valid
from `active_from` (inclusive) to `active_to` (exclusive). The latest version has `is_current` set and
ends at `END_OF_TIME`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions.times import timestamp_literal_sql
from larder.operators.dedupe import last_per_key
from larder.operators.joins import prepare_lookup
from larder.operators.merge import with_action
from larder.operators.scans import (
    Scanner,
    by_group_size,
    count_before,
    lead_scan,
    max_before,
    lag_scan,
)
from larder.storage.scratch import stash

END_OF_TIME = datetime(2099, 12, 31)

HISTORY_COLUMNS = {
    "version_no": "int",
    "active_from": "timestamp_ntz",
    "active_to": "timestamp_ntz",
    "is_current": "boolean",
}


def extend_history(
    history: DataFrame,
    observations: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    *,
    carried: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    first_from: datetime | None = None,
) -> DataFrame:
    """Merge observations in `observed_at` order and return the full history with an `action` per row.

    An observation whose `tracked` values differ from the previous one closes a version and opens the
    next. Observations at or before the start of the current version are ignored, so closed versions
    never change and replays are idempotent.

    Args:
        carried: untracked columns copied from the observation that opens a version.
        tie_break: sort expressions for observations with the same timestamp; the last one is kept.
        first_from: the `active_from` of every first version; defaults to its `observed_at`.
    """
    key = list(key)
    value_columns = [*tracked, *carried]
    current_versions = history.filter("is_current")
    new_observations = _filter_after_current_start(
        observations, current_versions, key
    ).selectExpr(
        *key,
        *value_columns,
        "observed_at",
        "1 AS base_no",
        "false AS is_stored",
        f"struct({', '.join(tie_break or tracked)}) AS precedence",
    )
    baseline = current_versions.selectExpr(
        *key,
        *value_columns,
        "active_from AS observed_at",
        "version_no AS base_no",
        "true AS is_stored",
    )
    tracked_struct = f"struct({', '.join(tracked)})"

    def detect_version_starts(timeline: DataFrame, scan: Scanner) -> DataFrame:
        deduplicated = last_per_key(
            timeline, [*key, "observed_at"], "is_stored", "precedence"
        )
        with_previous = scan(
            deduplicated, key, ["observed_at"], state_before=lag_scan(tracked_struct)
        )
        changes = with_previous.filter(f"NOT (state_before <=> {tracked_struct})")
        numbering_scans = {"step": count_before(), "base_before": max_before("base_no")}
        return scan(
            changes,
            key,
            ["observed_at"],
            **numbering_scans,
            until=lead_scan("observed_at"),
        )

    first_start = timestamp_literal_sql(first_from) if first_from else "observed_at"
    # A key's observations mostly repeat the same values, so sorting improves compression on disk and in the shuffle.
    all_observations = new_observations.unionByName(baseline, allowMissingColumns=True)
    timeline = stash(all_observations.sortWithinPartitions(*key, "observed_at"))
    versions = by_group_size(timeline, key, detect_version_starts).selectExpr(
        *key,
        "CAST(greatest(base_no, base_before) + step AS int) AS version_no",
        *value_columns,
        f"if(step = 0 AND NOT is_stored, {first_start}, observed_at) AS active_from",
        f"coalesce(until, {timestamp_literal_sql(END_OF_TIME)}) AS active_to",
        "until IS NULL AS is_current",
        """CASE WHEN NOT is_stored THEN 'inserted'
                WHEN until IS NOT NULL THEN 'closed'
                ELSE 'unchanged' END AS action""",
    )
    closed_versions = with_action(history.filter("NOT is_current"), "unchanged")
    return versions.unionByName(closed_versions.selectExpr(*versions.columns))


def _filter_after_current_start(
    observations: DataFrame, current_versions: DataFrame, key: list[str]
) -> DataFrame:
    """Keep observations later than the start of their key's current version, if it has one.

    Observations later than the latest start across all keys skip the join.
    """
    latest_start = current_versions.selectExpr(
        "CAST(max(active_from) AS string)"
    ).first()[0]
    if latest_start is None:
        return observations
    is_recent = f"observed_at > {timestamp_literal_sql(latest_start)}"
    current_starts = current_versions.selectExpr(*key, "active_from AS base_from")
    older_df = observations.filter(f"observed_at IS NULL OR NOT {is_recent}").join(
        current_starts, key, "left"
    )
    accepted_df = older_df.filter("base_from IS NULL OR observed_at > base_from").drop(
        "base_from"
    )
    return observations.filter(is_recent).unionByName(accepted_df)


def backdate_first_versions(
    history: DataFrame, first_uses: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Backdate each first version in `extend_history`'s output to its key's `first_used_at`, if earlier."""
    needs_backdating = "version_no = 1 AND first_used_at < active_from"
    updated_columns = {
        "active_from": expr(f"if({needs_backdating}, first_used_at, active_from)"),
        "action": expr(
            f"if({needs_backdating} AND action = 'unchanged', 'updated', action)"
        ),
    }
    return (
        history.join(prepare_lookup(first_uses), list(key), "left")
        .withColumns(updated_columns)
        .drop("first_used_at")
    )


def audit_intervals(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add each version's expected end time and the number of later versions it overlaps.

    `repaired_to` is the start of the key's next version. `overlap_count` is computed by sorting starts
    and stored ends into one timeline and counting the starts between a version's endpoints, which
    avoids comparing versions pairwise.
    """
    key = list(key)
    version_key = [*key, "active_from"]

    def audit_versions(versions: DataFrame, scan: Scanner) -> DataFrame:
        endpoints = versions.selectExpr(
            *version_key,
            "stack(2, active_from, true, active_to, false) AS (moment, is_start)",
        )
        ranked = scan(
            endpoints,
            key,
            ["moment", "is_start", "active_from"],
            starts=count_before("is_start"),
        )
        overlap_counts = ranked.groupBy(*version_key).agg(
            expr("greatest(sum(if(is_start, -starts - 1, starts)), 0) AS overlap_count")
        )
        expected_ends = scan(
            versions, key, ["active_from"], repaired_to=lead_scan("active_from")
        )
        return expected_ends.join(overlap_counts, version_key)

    audited = by_group_size(history, key, audit_versions)
    return audited.withColumn(
        "repaired_to",
        expr(f"coalesce(repaired_to, {timestamp_literal_sql(END_OF_TIME)})"),
    )


def find_invalid_intervals(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return versions that overlap the next version, leave a gap before it, or are last but not open-ended."""

    def with_next_start(versions: DataFrame, scan: Scanner) -> DataFrame:
        return scan(versions, key, ["active_from"], next_from=lead_scan("active_from"))

    problem_sql = f"""CASE
        WHEN active_to > next_from THEN 'overlap'
        WHEN active_to < next_from THEN 'gap'
        WHEN next_from IS NULL AND active_to <> {timestamp_literal_sql(END_OF_TIME)} THEN 'not_open' END"""
    checked = by_group_size(history, key, with_next_start).withColumn(
        "problem", expr(problem_sql)
    )
    return checked.filter("problem IS NOT NULL")
