"""Tests for invariants that must hold for any data, using an incrementally loaded warehouse."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from larder.operators.dedupe import last_per_key
from larder.operators.history import find_invalid_intervals
from larder.quality.reconcile import trace_orders_to_settlement
from larder.sources.tables import Sources
from larder.storage.scratch import materialize
from larder.warehouse import marts, tables
from larder.warehouse.jobs import run_loads, with_upstream
from larder.warehouse.star import DerivedStar, StoredStarSchema
from larder.warehouse.store import Warehouse
from tests.rows import values


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    """Return sources with only the latest version of each order, so insert-only facts miss no updates."""
    raw_sources = Sources.from_folder(spark, str(data_dir / "sf0.001"))
    return raw_sources.replace(
        order_docs=lambda: materialize(
            last_per_key(raw_sources["order_docs"], ["_id"], "update_ts")
        )
    )


@pytest.fixture(scope="module")
def batched(spark, sources):
    warehouse = Warehouse.temporary(spark)
    for snapshot in (
        sources.before(datetime(2024, 1, 10)),
        sources.before(datetime(2024, 3, 1)),
        sources,
    ):
        run_loads(warehouse, with_upstream(marts.SETTLEMENT), snapshot)
    return StoredStarSchema(warehouse)


def test_incremental_settlement_matches_full_load(spark, sources, batched):
    assert values(batched.settlement()) == values(
        DerivedStar(spark, sources).settlement()
    )


@pytest.mark.parametrize(
    "table", [tables.DM_RESTAURANTS, tables.DM_PRODUCTS], ids=lambda table: table.name
)
def test_scd2_histories_are_contiguous_and_open_ended(batched, table):
    assert values(find_invalid_intervals(batched.read(table), table.key[:-1])) == []


def test_stored_settlement_reconciles_with_orders(batched):
    order_totals_df = (
        trace_orders_to_settlement(batched)
        .filter("outcome = 'settled'")
        .agg(count("*"), F.sum("fact_sum"))
    )
    mart_totals_df = (
        batched.read(tables.SETTLEMENT)
        .filter("NOT is_stale")
        .agg(F.sum("orders_count"), F.sum("orders_total_sum"))
    )
    assert values(order_totals_df) == values(mart_totals_df)
