"""Tests for streaming jobs with late-arriving data, replayed batches and failures."""

from datetime import date
from itertools import count

import pytest

from larder import cli
from larder.streaming import matching, totals
from larder.warehouse import tables
from tests.rows import parse_ts, make_user, values, write_source_file


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def arrive(spark, inbox):
    """Return a function that writes a new Parquet file to each given source table's directory."""
    file_counter = count()

    def write_files(**rows_by_table):
        for table_name, rows in rows_by_table.items():
            write_source_file(
                inbox / f"{table_name}.parquet" / f"{next(file_counter)}.parquet",
                table_name,
                rows,
            )

    return write_files


def test_cli_stream_processes_backlog_in_order(warehouse, inbox, arrive):
    arrive(
        user_docs=[
            make_user("u1", "Ann"),
            make_user("u1", "Anna", written="2024-02-01"),
        ]
    )
    cli.main(
        ["stream", "--once", "--sources", str(inbox), "--warehouse", warehouse.root]
    )
    assert values(warehouse.read(tables.DM_USERS), "user_name") == [("Anna",)]
