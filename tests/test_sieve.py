"""Tests that prefiltering reduces shuffle volume without changing results."""

from collections import Counter

import pytest

from larder.operators import sieve
from larder.operators.dedupe import (
    last_per_key,
    prefilter_latest_versions,
    deduplicate_repeated_keys,
)
from tests.shuffles import measure_max_shuffle_bytes

pytestmark = pytest.mark.usefixtures("unbroadcast")


def latest(df):
    return deduplicate_repeated_keys(
        prefilter_latest_versions(df, ["key"], "id"), last_per_key, ["key"], "id"
    )


@pytest.mark.parametrize("words", [1, 8, sieve.SIEVE_WORDS])
def test_results_are_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", words)
    rows = [
        (None if row_id % 50 == 0 else row_id % 400, row_id) for row_id in range(500)
    ]
    rows += rows[-20:]
    df = spark.createDataFrame(rows, "key bigint, id bigint")
    lookup_keys = range(0, 600, 3)
    keys_df = spark.createDataFrame(
        [(key,) for key in (*lookup_keys, 3, None)], "key int"
    )

    assert Counter(sieve.semi_join(df, keys_df).collect()) == Counter(
        row for row in rows if row[0] in lookup_keys
    )
    expected_flagged = Counter(
        (key, row_id, key in lookup_keys or None) for key, row_id in rows
    )
    assert (
        Counter(sieve.flag_dense_matches(df, keys_df, "found").collect())
        == expected_flagged
    )
    assert Counter(latest(df).collect()) == Counter(dict(rows).items())


def test_deduplication_does_not_shuffle_wide_rows(spark):
    df = spark.range(3000).selectExpr(
        "id % 2000 AS key", "id", "repeat(md5(CAST(id AS string)), 32) AS body"
    )
    assert (
        measure_max_shuffle_bytes(latest(df))
        < measure_max_shuffle_bytes(last_per_key(df, ["key"], "id")) / 10
    )
