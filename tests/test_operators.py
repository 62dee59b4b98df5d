"""Tests for the generic operators. Large-input code paths are checked against brute-force results."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit

from larder.operators import scans
from larder.operators.batches import plan_batches
from larder.operators.components import connected_components
from larder.operators.constraints import (
    find_duplicate_keys,
    find_orphans,
    filter_valid_rows,
    find_violations,
)
from larder.operators.history import (
    END_OF_TIME,
    HISTORY_COLUMNS,
    find_invalid_intervals,
    extend_history,
)
from larder.operators.merge import apply_changes, insert_absent, synchronize, upsert
from larder.operators.temporal import join_version_at
from larder.operators.thresholds import join_highest_threshold
from larder.quality.intervals import repair_history
from larder.storage.schema import create_empty_df
from larder.storage.scratch import materialize
from tests.rows import parse_ts, create_df, values

OBSERVATION_SCHEMA = "key string, observed_at timestamp_ntz, name string"
INTERVAL_SCHEMA = "key string, active_from timestamp_ntz, active_to timestamp_ntz"
VERSION_COLUMNS = ("key", "version_no", "name", "active_from", "active_to")


def timestamp_at_hour(number):
    return parse_ts("2024-03-10") + timedelta(hours=number)


def generate_skewed_observations(seed):
    """Generate observations for one frequently changing hot key and several keys with short histories."""
    rng = random.Random(seed)
    sizes = {"hot": 60, "a": 3, "b": 2, "": 1}
    return [
        (key, timestamp_at_hour(n), rng.choice("AAB"))
        for key, size in sizes.items()
        for n in rng.sample(range(100), size)
    ]


def brute_force_history(observations):
    versions = []
    for key, rows in groupby(sorted(observations), lambda row: row[0]):
        change_points = [next(group) for _, group in groupby(rows, lambda row: row[2])]
        end_times = [start for _, start, _ in change_points[1:]] + [END_OF_TIME]
        versions += [
            (key, n, name, start, end)
            for n, ((_, start, name), end) in enumerate(
                zip(change_points, end_times), 1
            )
        ]
    return versions


def build_history_from_batches(spark, *batches):
    history_df = create_empty_df(
        spark, {"key": "string", "name": "string"} | HISTORY_COLUMNS
    )
    for batch in batches:
        history_df = materialize(
            extend_history(
                history_df,
                create_df(spark, OBSERVATION_SCHEMA, batch),
                ["key"],
                ["name"],
            )
        )
    return history_df


def test_upsert_updates_only_listed_columns_with_null_safe_comparison(spark):
    schema = "id int, kept string, status string"
    target_df = create_df(
        spark, schema, [(1, "a", "x"), (2, "a", None), (3, None, "x"), (4, "a", "x")]
    )
    batch_df = create_df(
        spark, schema, [(1, "b", None), (2, "b", None), (3, "b", "y"), (5, "b", "y")]
    )
    assert values(
        apply_changes(
            target_df, upsert(target_df, batch_df, ["id"], update=["status"]), ["id"]
        )
    ) == [
        (1, "a", None, "updated"),
        (2, "a", None, "unchanged"),
        (3, None, "y", "updated"),
        (4, "a", "x", "unchanged"),
        (5, "b", "y", "inserted"),
    ]


def test_versioned_upsert_ignores_older_rows_and_confirms_newer_duplicates(spark):
    schema = "id int, text string, seq int"
    target_df = create_df(spark, schema, [(1, "a", 5), (2, "a", 5), (3, "a", 5)])
    batch_df = create_df(spark, schema, [(1, "b", 4), (2, "a", 6), (3, "b", 6)])
    changes_df = upsert(target_df, batch_df, ["id"], compare=["text"], version="seq")
    assert values(changes_df, "id", "action") == [
        (1, "unchanged"),
        (2, "confirmed"),
        (3, "updated"),
    ]


def test_insert_absent_and_synchronize(spark):
    target_df, batch_df = (
        create_df(spark, "id int, text string", rows)
        for rows in ([(1, "a"), (2, "a")], [(2, "b"), (3, "b")])
    )
    assert values(insert_absent(target_df, batch_df, ["id"])) == [(3, "b", "inserted")]
    changes_df = synchronize(target_df, batch_df, ["id"])
    assert values(changes_df) == [
        (1, "a", "deleted"),
        (2, "b", "updated"),
        (3, "b", "inserted"),
    ]


def test_constraints_follow_sql_null_semantics(spark):
    df = create_df(
        spark, "id int, parent int", [(1, -1), (1, 7), (None, None), (None, 8)]
    )
    rules = {"negative": "parent < 0", "odd": "parent % 2 <> 0"}
    assert values(find_violations(df, rules), "parent", "rule") == [
        (-1, "negative"),
        (-1, "odd"),
        (7, "odd"),
    ]
    assert values(filter_valid_rows(df, rules), "parent") == [(None,), (8,)]
    assert values(find_duplicate_keys(df, ["id"])) == [(1, 2)]
    assert values(find_orphans(df, "parent", spark.range(8), "id"), "parent") == [
        (-1,),
        (8,),
    ]


@pytest.mark.parametrize("key", [["key"], []])
def test_sliced_scans_match_plain_window_functions(spark, as_if_large, key):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.choice([None, *range(50)]))
        for n in range(200)
    ]
    rows = create_df(spark, "key string, position int, value int", rows)
    scan_specs = {
        "earlier": scans.lag_scan("position"),
        "later": scans.lead_scan("position"),
        "peak": scans.max_before("value"),
        "evens": scans.count_before("value % 2 = 0"),
    }
    sliced_df = scans.scan_in_slices(rows, key, ["position"], **scan_specs)
    assert len(sliced_df.inputFiles()) > 2
    assert values(sliced_df) == values(
        scans.scan_whole_groups(rows, key, ["position"], **scan_specs)
    )


def test_only_hot_keys_are_sliced(spark, as_if_large):
    def add_sliced_flag(df, scanner):
        return df.withColumn("sliced", lit(scanner is scans.scan_in_slices))

    routed_df = scans.by_group_size(
        create_df(spark, OBSERVATION_SCHEMA, generate_skewed_observations(1)),
        ["key"],
        add_sliced_flag,
    )
    assert values(routed_df.groupBy("key", "sliced").count()) == [
        ("", False, 1),
        ("a", False, 3),
        ("b", False, 2),
        ("hot", True, 60),
    ]


def test_history_matches_across_full_incremental_and_replayed_loads(spark, any_size):
    observations = generate_skewed_observations(2)
    first_batch, second_batch = (
        [row for row in observations if (row[1] < timestamp_at_hour(50)) == is_first]
        for is_first in (True, False)
    )
    assert values(
        build_history_from_batches(spark, observations + observations[:9]),
        *VERSION_COLUMNS
    ) == brute_force_history(observations)
    replayed_df = build_history_from_batches(
        spark, first_batch, second_batch, observations
    )
    assert values(replayed_df, *VERSION_COLUMNS) == brute_force_history(observations)
    assert values(replayed_df.select("action").distinct()) == [("unchanged",)]


def test_second_rename_closes_only_current_version(spark):
    history_df = build_history_from_batches(
        spark,
        *([("r", timestamp_at_hour(hour), name)] for hour, name in enumerate("ABA"))
    )
    assert values(history_df, "version_no", "active_to", "is_current", "action") == [
        (1, timestamp_at_hour(1), False, "unchanged"),
        (2, timestamp_at_hour(2), False, "closed"),
        (3, END_OF_TIME, True, "inserted"),
    ]


def test_point_in_time_join_does_not_drop_or_duplicate_rows(spark, any_size):
    versions = brute_force_history(generate_skewed_observations(4))
    timestamps = [None, END_OF_TIME, *map(timestamp_at_hour, range(-1, 101))]
    probes = [
        (key, ts)
        for key in ("hot", "hot", "a", "", "unknown", None)
        for ts in timestamps
    ]

    def find_version_at(key, ts):
        return next(
            (
                n
                for k, n, _, start, end in versions
                if k == key and ts and start <= ts < end
            ),
            None,
        )

    history_df = create_df(
        spark,
        "key string, version_no int, name string, "
        + INTERVAL_SCHEMA.partition(", ")[2],
        versions,
    )
    probes_df = create_df(spark, "key string, ts timestamp_ntz", probes)
    joined_df = join_version_at(probes_df, history_df, ["key"], "ts", n="version_no")
    assert sorted(values(joined_df), key=repr) == sorted(
        ((*probe, find_version_at(*probe)) for probe in probes), key=repr
    )


def test_repair_counts_overlaps_and_closes_gaps(spark, any_size, tmp_path):
    rng = random.Random(5)
    valid_intervals = [
        (key, start, end)
        for key, _, _, start, end in brute_force_history(
            generate_skewed_observations(5)
        )
    ]
    corrupted_intervals = [
        (
            key,
            start,
            rng.choice([end, END_OF_TIME, timestamp_at_hour(rng.randrange(100))]),
        )
        for key, start, end in valid_intervals
    ]
    expected = [
        (
            key,
            start,
            stored_end,
            end,
            sum(
                other_key == key and start < other_start < stored_end
                for other_key, other_start, _ in valid_intervals
            ),
        )
        for (key, start, stored_end), (_, _, end) in zip(
            corrupted_intervals, valid_intervals
        )
        if stored_end != end
    ]
    history_df = create_df(spark, INTERVAL_SCHEMA, corrupted_intervals)
    assert find_invalid_intervals(history_df, ["key"]).count() == len(expected)
    assert (
        values(repair_history(history_df, ["key"], str(tmp_path / "repaired")))
        == expected
    )
    assert values(spark.read.parquet(str(tmp_path / "repaired"))) == valid_intervals


def test_connected_components_handles_long_chains_stars_and_cycles(spark, any_size):
    rng = random.Random(6)
    chain, star, cycle = (
        rng.sample(range(start, start + 120), 120) for start in (0, 200, 400)
    )
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
        (999, 999),
    ]
    components_df = connected_components(
        create_df(spark, "a int, b int", edges), "a", "b"
    )
    assert values(components_df) == [
        (start + offset, start) for start in (0, 200, 400) for offset in range(1, 120)
    ]


def test_threshold_join_selects_highest_threshold_not_above_value(spark, any_size):
    amounts_df = create_df(spark, "amount int", zip([-1, 0, 9, 10, 10, 500, None]))
    thresholds_df = create_df(
        spark, "bar int, name string", [(10, "b"), (0, "a"), (99, "c")]
    )
    actual = values(
        join_highest_threshold(amounts_df, "amount", thresholds_df, "bar"),
        "amount",
        "name",
    )
    assert actual == [
        (None, None),
        (-1, None),
        (0, "a"),
        (9, "a"),
        (10, "b"),
        (10, "b"),
        (500, "c"),
    ]


def test_plan_batches_breaks_timestamp_ties_by_key(spark, as_if_large):
    backlog_df = create_df(
        spark,
        "ts int, id string",
        [(1, key) for key in "abcdeab"] + [(0, "z"), (2, "a")],
    )
    assert values(plan_batches(backlog_df, ["ts", "id"], 3)) == [
        (1, 3, (0, "z"), (1, "b")),
        (2, 3, (1, "c"), (1, "e")),
        (3, 1, (2, "a"), (2, "a")),
    ]
