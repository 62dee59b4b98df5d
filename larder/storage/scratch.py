"""Working space in the folder that the cluster shares, named by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from larder.storage.files import UniqueFolder

# These Parquet options roughly halve the size of ids, timestamps and JSON compared with the defaults.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_root_lock = Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    with _root_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = UniqueFolder(spark, tempfile.gettempdir(), "larder")
        sc.setCheckpointDir(folder.path)
        folder.remove_on_exit()
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder and return its path.

    The folder is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    folder = UniqueFolder(spark, get_scratch_root(spark), prefix)
    folder.create()
    scope_folders = _scope.get()
    if scope_folders is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    folders: list[UniqueFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    rows: DataFrame, compression: str | None = None, **options: str
) -> DataFrame:
    """Compute `rows` once by writing it to shared Parquet files with the given `options` and reading it back.

    Unlike a cache, the result survives executor loss. It also truncates the lineage and gives
    Spark actual size statistics for choosing join strategies.
    """
    path = create_scratch_folder(rows.sparkSession, "rows")
    rows.write.options(**options).parquet(path, mode="append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, **options: str
) -> tuple[DataFrame, object]:
    """Materialize `rows` and also return the aggregate `metric`, observed during the write to avoid a second pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), **options
    )
    return materialized_df, observation.get["value"]


def stash(rows: DataFrame) -> DataFrame:
    """Materialize `rows` with the `COMPACT_WRITE_OPTIONS` used for warehouse tables."""
    return materialize(rows, **COMPACT_WRITE_OPTIONS)


def materialize_compact_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Call `materialize_with_metric` with `COMPACT_WRITE_OPTIONS`."""
    return materialize_with_metric(rows, metric, **COMPACT_WRITE_OPTIONS)
