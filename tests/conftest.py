import os
from pathlib import Path

import pytest

from larder.operators import joins, scans, sieve, temporal, thresholds
from larder.session import build_session
from larder.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_rows
from tests.rows import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # This zone has a DST gap on 2024-03-10 from 02:00 to 03:00, which must not shift any wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(spark, data_dir, tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset plus edge-case rows."""
    return write_sources(
        tmp_path_factory.mktemp("mixed"),
        base=data_dir / "sf0.001",
        **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold so that small inputs use the query plans for large, skewed data."""
    monkeypatch.setattr(scans, "HOT_ROWS", 4)
    monkeypatch.setattr(temporal, "LONG_HISTORY", 2)
    monkeypatch.setattr(thresholds, "INLINE_THRESHOLDS", 1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(sieve, "SIEVE_FROM_ROWS", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.fixture
def unbroadcast(spark, as_if_large):
    """Apply `as_if_large` and disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both the small-input and large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
