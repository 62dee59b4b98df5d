"""Tests for table storage, commit-time constraints and scratch space."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from larder.operators.constraints import ConstraintViolationError
from larder.operators.merge import with_action, synchronize, upsert
from larder.storage.schema import ForeignKey, Table
from larder.storage.scratch import materialize, scratch_scope, get_scratch_root
from larder.threads import run_in_parallel
from larder.warehouse.commit import LoadOutput, commit
from tests.rows import create_df, values

SHOPS = Table(
    "test",
    "shops",
    {"shop": "string", "city": "string"},
    ("shop",),
    "shop_sk",
    partition_by=("city",),
)
RECEIPTS = Table(
    "test",
    "receipts",
    {"id": "int", "shop": "string", "amount": "decimal(4,2)"},
    key=("id",),
    foreign_keys=(ForeignKey(SHOPS, ("shop",)),),
    checks={"amount_negative": "amount < 0"},
    measures=("amount",),
)


def draft(stored_table, rows, merge=upsert):
    batch_df = SHOPS.conform(
        create_df(stored_table.spark, "shop string, city string", rows)
    )
    return stored_table.draft(merge(stored_table.read(), batch_df, ["shop"]))


def store(warehouse, *batches, merge=upsert):
    stored_table = warehouse.open(SHOPS)
    for rows in batches:
        stored_table.publish(draft(stored_table, rows, merge))
    return stored_table


def collect_shops(df):
    return values(df, "shop", "city")


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.read(RECEIPTS)
    assert df.dtypes == list(RECEIPTS.stored_columns.items())
    assert df.count() == 0


def test_conform_rounds_decimals_drops_extra_columns_and_defaults_missing_measures(
    spark,
):
    input_df = create_df(
        spark,
        "extra int, amount string, shop string, id string",
        [(0, "1.005", "a", "7")],
    )
    assert values(RECEIPTS.conform(input_df), *RECEIPTS.columns) == [
        (7, "a", Decimal("1.01"))
    ]
    assert values(RECEIPTS.conform(input_df.drop("amount")), "amount") == [(0,)]


def test_batches_store_only_changes_and_reads_are_snapshot_isolated(warehouse):
    snapshot_df = store(warehouse, [("a", "x"), ("b", "x")]).read()
    stored_table = store(
        warehouse, [("a", "x"), ("b", "y")], [("b", "z"), ("c", "x")], [("c", "x")]
    )
    assert [batch.rows for batch in stored_table.batches] == [2, 1, 2]
    assert collect_shops(stored_table.read()) == [("a", "x"), ("b", "z"), ("c", "x")]
    assert collect_shops(stored_table.read(after=1)) == [("b", "z"), ("c", "x")]
    assert collect_shops(snapshot_df) == [("a", "x"), ("b", "x")]


def test_deleted_key_can_be_reinserted(warehouse):
    stored_table = store(
        warehouse, [("a", "x"), ("b", "x")], [("b", "x")], merge=synchronize
    )
    assert (
        collect_shops(stored_table.read()),
        collect_shops(stored_table.read(after=1)),
        stored_table.row_count,
    ) == ([("b", "x")], [], 1)
    assert collect_shops(store(warehouse, [("a", "y")]).read()) == [
        ("a", "y"),
        ("b", "x"),
    ]


def test_compaction_preserves_rows_cursors_and_old_directories(warehouse):
    stored_table = store(
        warehouse, [("a", "x"), ("b", "x")], [("b", "y")], [("c", "x")]
    )
    stored_table.compact()
    reopened_table = warehouse.open(SHOPS)
    assert (
        len(reopened_table.batches),
        reopened_table.last_batch,
        reopened_table.row_count,
    ) == (1, 3, 3)
    assert collect_shops(reopened_table.read(after=1)) == [("b", "y"), ("c", "x")]
    assert [
        Path(directory).is_dir() for directory in reopened_table.unused_folders()
    ] == [True] * 3
    assert collect_shops(store(warehouse, [("a", "z")]).read()) == [
        ("a", "z"),
        ("b", "y"),
        ("c", "x"),
    ]


def test_unpublished_draft_is_invisible_and_conflicting_write_is_rejected(warehouse):
    slow_writer = store(warehouse, [("a", "x")])
    unpublished_draft = draft(slow_writer, [("a", "slow")])
    assert (collect_shops(warehouse.read(SHOPS)), slow_writer.unused_folders()) == (
        [("a", "x")],
        [],
    )
    store(warehouse, [("a", "quick")])
    with pytest.raises(FileExistsError):
        slow_writer.publish(unpublished_draft)
    assert collect_shops(warehouse.read(SHOPS)) == [("a", "quick")]


def test_matching_returns_only_rows_with_keys_in_batch(warehouse, any_size):
    stored_table = store(warehouse, [(name, "x") for name in "abcd"], [("b", "y")])
    batch_df = create_df(
        warehouse.spark, "name string", zip(["b", "b", "d", "e", None])
    )
    assert collect_shops(stored_table.matching(batch_df, "name AS shop")) == [
        ("b", "y"),
        ("d", "x"),
    ]
    assert collect_shops(stored_table.matching(batch_df.limit(0), "name AS shop")) == []


def test_constraint_violation_leaves_table_unchanged(warehouse):
    def insert_rows(*rows):
        changes = with_action(
            create_df(warehouse.spark, "id int, shop string, amount int", rows),
            "inserted",
        )
        commit(warehouse, "receipts", warehouse.open(RECEIPTS), LoadOutput(changes))

    store(warehouse, [("a", "x")])
    insert_rows((1, "a", 5))
    with pytest.raises(ConstraintViolationError) as exc_info:
        insert_rows((2, "a", 5), (2, "a", 6), (3, "b", 5), (4, "a", -1), (5, "a", 100))
    assert exc_info.value.broken == {
        "unique_key": 1,
        "shop_sk_orphan": 1,
        "amount_negative": 1,
        "amount_null": 1,
    }
    assert values(warehouse.read(RECEIPTS), "id") == [(1,)]


def test_foreign_key_check_finds_parent_in_different_month_partition(warehouse):
    columns = {"id": "int", "order_month": "date"}
    parents = Table(
        "test", "parents", columns, ("id",), "parent_sk", partition_by=("order_month",)
    )
    children = Table(
        "test",
        "children",
        columns,
        ("id",),
        foreign_keys=(ForeignKey(parents, ("id",)),),
    )

    def insert_rows(table, *rows):
        changes = with_action(
            create_df(warehouse.spark, "id int, order_month string", rows), "inserted"
        )
        return commit(
            warehouse, table.name, warehouse.open(table), LoadOutput(changes)
        ).rows_stored

    insert_rows(parents, (1, "2024-01-01"), (2, "2024-01-01"))
    assert (
        insert_rows(children, (1, "2024-01-01")),
        insert_rows(children, (2, "2024-02-01")),
    ) == (1, 2)
    with pytest.raises(ConstraintViolationError, match="parent_sk_orphan"):
        insert_rows(children, (3, "2024-01-01"))


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope():
        (scoped_dir,) = run_in_parallel(
            spark, lambda: get_data_dir(materialize(spark.range(3)))
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_dir.exists(), scoped_dir.exists()) == (True, False)


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
