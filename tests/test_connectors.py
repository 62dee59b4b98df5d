"""Tests for the JDBC, JSON export and paginated API connectors."""

import io
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from larder import cli
from larder.sources import paged, pages
from larder.sources.delivery_service import read_deliveries_since
from larder.sources.documents import (
    read_collection,
    read_export,
    canonicalize_documents,
)
from larder.warehouse import connections, staging, tables
from larder.warehouse.jobs import run_loads
from larder.warehouse.parsing import parse_staged_orders
from tests.rows import (
    parse_ts,
    create_df,
    make_order,
    create_sources,
    values,
    write_sources,
)


def write_pages(
    fetcher: pages.FilePageFetcher,
    params: dict,
    records: list[str],
    page_size: int = 50,
) -> None:
    for offset in range(0, len(records), page_size):
        path = Path(fetcher.path({"sort_direction": "asc", "offset": offset} | params))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "[ " + " ,\n".join(records[offset : offset + page_size]) + " ]",
            encoding="utf-8",
        )


@pytest.mark.parametrize("count, readers", [(0, 3), (6, 1), (23, 3), (4, 8)])
def test_all_records_are_read_verbatim_for_any_reader_count(
    spark, tmp_path, count, readers
):
    records = [
        f'{{"_id": "{index}", "name": "],[ é", "price": 1.50}}'
        for index in range(count)
    ]
    fetcher = pages.FilePageFetcher(str(tmp_path))
    write_pages(fetcher, {"sort_field": "id"}, records, page_size=3)
    snapshot_df = paged.read_snapshot(spark, fetcher, page_size=3, readers=readers)
    assert values(snapshot_df, "record_offset", "page_no", "payload") == [
        (n, n // 3, text) for n, text in enumerate(records)
    ]


def test_short_pages_lose_no_records():
    def fetch_short_page(request):
        return json.dumps(
            list(range(25))[request["offset"] :][: min(request["limit"], 3)]
        )

    shards = (
        pages.read_listing_shard(
            fetch_short_page, {}, page_size=10, reader=reader, readers=2
        )
        for reader in (0, 1)
    )
    assert sorted(entry for shard in shards for entry in shard) == [
        (n, str(n)) for n in range(25)
    ]


@pytest.mark.parametrize(
    "page", ['{"error": "busy"}', '[{"a": 1}', '[{"a": }]', "[1, 2, 3]"]
)
def test_malformed_or_oversized_page_raises(page):
    with pytest.raises(ValueError):
        list(
            pages.read_listing_shard(
                lambda request: page, {}, page_size=2, reader=0, readers=1
            )
        )


def test_http_requests_include_query_params_and_headers(monkeypatch):
    sent_requests = []
    monkeypatch.setattr(
        pages,
        "urlopen",
        lambda request, timeout: sent_requests.append(request) or io.BytesIO(b"[]"),
    )
    # The URL and API key are fake; no network request is made.
    fetcher = pages.HttpPageFetcher(
        "https://service.invalid/deliveries", {"X-key": "made-up"}
    )
    assert fetcher({"from": "2024-01-01 00:00:00", "offset": 50}) == "[]"
    assert (
        sent_requests[0].full_url
        == "https://service.invalid/deliveries?from=2024-01-01+00%3A00%3A00&offset=50"
    )
    assert sent_requests[0].headers == {"X-key": "made-up"}
    assert "made-up" not in repr(fetcher)


def test_incremental_polls_resume_from_cursor_and_stage_only_changes(
    warehouse, tmp_path
):
    fetcher = pages.FilePageFetcher(str(tmp_path / "pages"))
    out_of_window = '{"delivery_id": "d0", "order_ts": "2022-06-01 12:00:00"}'
    original, corrected = (
        f'{{"delivery_id": "d1", "order_ts": "2024-03-02 12:00:00.5", "rate": {n}}}'
        for n in (1, 5)
    )
    write_pages(
        fetcher, {"sort_field": "date", "from": "2022-01-01 00:00:00"}, ["{}", original]
    )
    write_pages(
        fetcher,
        {"sort_field": "date", "from": "2024-02-16 12:00:00"},
        [out_of_window, corrected],
    )
    write_pages(fetcher, {"sort_field": "id"}, ['{"_id": "c1"}'])
    for now in map(parse_ts, ("2024-03-03", "2024-03-04", "2024-03-05")):
        sources = connections.with_delivery_service(
            create_sources(warehouse.spark), warehouse, fetcher, fetcher, now
        )
        run_loads(warehouse, staging.DELIVERY_SYSTEM, sources)
    assert values(warehouse.read(tables.STG_DELIVERIES), "object_value") == [
        (out_of_window,),
        (corrected,),
    ]
    target_tables = (
        tables.STG_DELIVERIES,
        tables.STG_COURIERS,
        tables.COURIER_VERSIONS,
    )
    assert [warehouse.open(table).last_batch for table in target_tables] == [2, 1, 1]
    assert connections.PollingConfig(lookback_days=1).ask_from(
        warehouse, parse_ts("2024-01-10")
    ) == parse_ts("2024-01-09")

    def get_next_cursor(since):
        return read_deliveries_since(warehouse.spark, fetcher, since)[1]

    assert get_next_cursor(parse_ts("2022-01-01")) == parse_ts("2024-03-02 12:00:00.5")
    assert get_next_cursor(parse_ts("2025-01-01")) == parse_ts("2025-01-01")


def test_cli_stages_exports_with_order_system_field_names(warehouse, tmp_path):
    update_ts = "2024-03-10T02:30:00.000001"
    documents = {
        "orders": {
            "_id": "o1",
            "date": "2024-03-01 12:00:00",
            "user": {"id": "u1"},
            "update_ts": update_ts,
        },
        "restaurants": {"_id": "r1", "update_ts": "2024-01-01 00:00:00"},
        "users": {"_id": "u1", "update_ts": "2021-01-01 00:00:00"},
    }
    for collection, document in documents.items():
        (tmp_path / collection).write_text(json.dumps(document))
    config_path = tmp_path / "connections.json"
    config_path.write_text(
        json.dumps({"order_system": {"path": f"{tmp_path}/{{collection}}"}})
    )

    cli.main(
        [
            "load",
            "order-system",
            "--connections",
            str(config_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert [warehouse.open(load.target).row_count for load in staging.ORDER_SYSTEM] == [
        1,
        1,
        0,
    ]
    staged_row = warehouse.read(tables.STG_ORDERS).first()
    payload = json.loads(staged_row.object_value)
    assert staged_row.update_ts == parse_ts(update_ts)
    assert (payload["order_date"], payload["order_user"]) == (
        "2024-03-01 12:00:00",
        {"id": "u1"},
    )


def test_staged_export_preserves_all_fields_and_normalizes_ids_and_timestamps(
    warehouse,
):
    extended_json_text = '{"$oid":"a"} {"$date":"2024-03-10T02:30:00Z"} é😀'
    document = {
        "update_ts": {"$date": "2024-03-10T02:30:00.000001Z"},
        "_id": {"$oid": 'o"1'},
        "undeclared": [
            {
                "z": {"$oid": "p"},
                "at": {"$date": "2024-01-01T00:00:00.999Z"},
                "price": 12345678901234567.89,
            }
        ],
        "note": extended_json_text,
        "order_items": "none",
        "final_status": "OPEN",
        "restaurant": None,
    }
    staging.ORDERS.run(
        warehouse,
        canonicalize_documents(
            create_df(warehouse.spark, "value string", [(json.dumps(document),)])
        ),
    )
    staged_df = warehouse.read(tables.STG_ORDERS)
    [(key, update_ts, payload)] = values(staged_df)
    assert (key, update_ts) == ('o"1', parse_ts("2024-03-10 02:30:00.000001"))
    undeclared = [
        {"at": "2024-01-01 00:00:00", "price": 12345678901234567.89, "z": "p"}
    ]
    assert json.loads(payload) == document | {
        "_id": key,
        "update_ts": "2024-03-10 02:30:00",
        "undeclared": undeclared,
    }
    assert (
        json.dumps(json.loads(payload))
        == json.dumps(json.loads(payload), sort_keys=True)
        and "é😀" in payload
    )
    assert values(parse_staged_orders(staged_df), "order_status", "order_items") == [
        ("OPEN", None)
    ]


def test_connector_preserves_undeclared_columns(warehouse, tmp_path):
    users_df = create_df(
        warehouse.spark,
        "_id int, update_ts string, floor int",
        [(7, "2024-03-10 02:30:00", 3)],
    )
    users_df.write.parquet(f"{tmp_path}/users")
    staging.USERS.run(
        warehouse,
        read_collection(
            warehouse.spark, {"format": "parquet", "path": f"{tmp_path}/users"}
        ),
    )
    expected_payload = '{"_id":"7","floor":3,"update_ts":"2024-03-10 02:30:00"}'
    assert values(warehouse.read(tables.STG_USERS), "object_value") == [
        (expected_payload,)
    ]


def test_cli_validates_source_dir_and_does_not_overwrite_output(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources", order_docs=[make_order("o1", user=None), make_order("o2")]
    )
    command = [
        "check",
        "orders",
        "--sources",
        source_dir,
        "--output",
        str(tmp_path / "found"),
    ]
    cli.main(command)
    assert values(spark.read.parquet(str(tmp_path / "found"))) == [
        ("o1", 0, "user_null")
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_malformed_export_line_raises_on_read(spark, tmp_path):
    # The second line is truncated on purpose.
    (tmp_path / "users.json").write_text(
        '{"_id": "u1", "update_ts": "2024-01-01 00:00:00"}\n{"_id": "u2", "na'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_export(
            spark, str(tmp_path), "user_docs", after=parse_ts("2022-01-01")
        ).collect()
    with pytest.raises(Exception, match="Not a JSON document"):
        read_collection(spark, {"path": str(tmp_path)}).collect()


def test_bonus_tables_are_staged_incrementally_over_jdbc(warehouse, tmp_path):
    # Derby runs as an embedded in-memory database and opens no port.
    java = warehouse.spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    statement = java.sql.DriverManager.getConnection(url).createStatement()
    statement.execute(
        "CREATE TABLE ranks (id int, name varchar(20), bonus_percent numeric(9,5), min_payment_threshold int)"
    )

    def run_staging_load(load=staging.RANKS):
        sources = connections.with_bonus_database(
            create_sources(warehouse.spark), warehouse, {"url": url}
        )
        return run_loads(warehouse, [load], sources)[0].rows_read

    assert run_staging_load() == 0
    statement.execute(
        "INSERT INTO ranks VALUES (1, 'Crumb', 1.23456, 0), (40, 'Retired', 0, -1)"
    )
    assert run_staging_load() == 2
    statement.execute(
        "INSERT INTO ranks VALUES (41, 'Spoon', 2, 100), (2, 'Missed', 0, 0)"
    )
    assert run_staging_load() == 1
    assert values(warehouse.read(tables.STG_RANKS)) == [
        (1, "Crumb", Decimal("1.23456"), 0),
        (41, "Spoon", 2, 100),
    ]

    statement.execute(
        "CREATE TABLE outbox (id int, event_ts timestamp, event_type varchar(9), event_value varchar(9))"
    )
    statement.execute(
        "INSERT INTO outbox VALUES (1, '2024-03-10 02:30:00.5', 'note', '{}')"
    )
    assert run_staging_load(staging.EVENTS) == 1
    assert values(warehouse.read(tables.STG_EVENTS), "event_ts") == [
        (parse_ts("2024-03-10 02:30:00.5"),)
    ]
