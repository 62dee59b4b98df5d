"""Tests for timestamp, number and JSON parsing. The malformed inputs are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from larder.functions.keys import surrogate_key
from larder.functions.times import parse_timestamp, seconds_between, format_timestamp
from larder.plans import expressions, extracts, first_load
from larder.quality.checks import find_delivery_violations
from larder.quality.profile import profile_json_fields
from larder.sources.records import (
    parse_bonus_transactions,
    parse_courier_records,
    parse_delivery_records,
    explode_payment_lines,
)
from tests.rows import (
    parse_ts,
    make_delivery,
    make_event,
    create_df,
    record,
    source,
    create_sources,
    values,
    write_sources,
)


def create_feed_df(spark, payloads):
    return source(
        spark,
        "delivery_feed",
        [record(seq, payload) for seq, payload in enumerate(payloads)],
    )


def test_parse_timestamp_accepts_only_valid_values_in_expected_format(spark):
    valid_inputs = [
        "2024-02-29 23:59:59",
        "2024-03-10T02:30:00",
        "2024-01-01 00:00:00.5",
        "0001-01-01 00:00:00.000001",
    ]
    invalid_inputs = [
        None,
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 10:00:00",
        "2024-01-01",
        "2024-1-1 10:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00\n",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01 10:00:00+03:00",
    ]
    df = create_df(spark, "text string", zip(valid_inputs + invalid_inputs))
    parsed = dict(df.select("text", parse_timestamp("text").cast("string")).collect())
    assert parsed == {
        text: text.replace("T", " ") for text in valid_inputs
    } | dict.fromkeys(invalid_inputs)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(parse_ts("2024-03-10 02:30:00.25"), parse_ts("2024-03-10 04:00"))],
    )
    assert tuple(
        dst_gap_df.select(
            format_timestamp("a"), format_timestamp("b"), seconds_between("a", "b")
        ).first()
    ) == (
        "2024-03-10 02:30:00.250000",
        "2024-03-10 04:00:00.000000",
        Decimal("5399.75"),
    )


def test_payload_must_be_single_json_object(spark):
    valid_payloads = [
        "{}",
        ' {"_id": "a"}\n',
        '{"other": {"x": [1, {"x": 1, "x": 2}]}}',
    ]
    non_objects = ["", " ", "null", "5", '"a"', "[{}]"]
    malformed_payloads = [
        *non_objects,
        "{",
        "{}}",
        "{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{},",
        '{"a": NaN}',
        "{a: 1}",
    ]
    malformed_payloads.append('{"_id":"d"},"<end of payload>"] junk')
    flags = dict(
        parse_courier_records(
            create_feed_df(spark, valid_payloads + malformed_payloads)
        )
        .select("payload", "is_broken")
        .collect()
    )
    assert flags == dict.fromkeys(valid_payloads, False) | dict.fromkeys(
        malformed_payloads, True
    )


def test_string_fields_follow_json_semantics(spark):
    expected_names = {
        '{"name": "first", "name": "last"}': "last",
        '{"name": "first", "name": null}': None,
        '{"n\\u0061me": "\\ud83d\\ude00\\n"}': "😀\n",
        '{"Name": "other case"}': None,
        '{"name": 100000000000000000000000}': "100000000000000000000000",
        '{"name":7.0}': "7.0",
        '{"name" : -1.50E+2 , "_id": "\\"name\\": 5,"}': "-1.50E+2",
        '{"name": "\\"name\\": 5}"}': '"name": 5}',
        '{"name": 07}': None,
        '{"name": {"a": true}}': '{"a":true}',
        '{"name": ""}': "",
    }
    assert (
        dict(
            parse_courier_records(create_feed_df(spark, expected_names))
            .select("payload", "courier_name")
            .collect()
        )
        == expected_names
    )


def test_numbers_are_parsed_exactly_and_rounded_once(spark):
    expected_tips = {
        "2.675": "2.68",
        '"2.675"': "2.68",
        "-0.005": "-0.01",
        "0.00499999999999999999999": "0.00",
        "999999999999.99499999": "999999999999.99",
        "1.5e2": "150",
        "4.99999999999999999e-3": "0.00",
        "0.00" + "4" + "9" * 40: "0.00",
        '"15E-1"': "1.5",
    }
    invalid_tips = [
        "999999999999.995",
        "1e300",
        '"1,5"',
        '"NaN"',
        '""',
        '"5 "',
        "true",
        "[5]",
        '{"a": 5}',
        "null",
    ]
    payloads = [
        f'{{"tip_sum": {text}, "rate": 4}}' for text in [*expected_tips, *invalid_tips]
    ]
    parsed = values(
        parse_delivery_records(create_feed_df(spark, payloads), "tip_sum", "rate"),
        "feed_seq",
        "tip_sum",
        "rate",
    )
    assert [tip for _, tip, _ in parsed] == [
        *map(Decimal, expected_tips.values()),
        *[None] * len(invalid_tips),
    ]
    assert {rate for _, _, rate in parsed} == {4}


def test_overflowing_numbers_violate_range_rules_instead_of_null_rules(spark):
    rows = [
        make_delivery(1, "d", "o", rate=1e60, tip_sum=-1e60),
        make_delivery(2, "d", "o", rate=-99.994, tip_sum=1e60),
    ]
    rows.append(
        record(
            3, make_delivery(3, "d", "o", rate=777)["payload"].replace("777", "1e400")
        )
    )
    violations_df = find_delivery_violations(source(spark, "delivery_feed", rows))
    assert values(violations_df, "feed_seq", "rule") == [
        (1, "rate_overflow"),
        (1, "tip_negative"),
        (3, "rate_overflow"),
    ]


def test_extracted_ids_preserve_numeric_formatting(spark, tmp_path):
    payload = (
        '{"user_id": 7.0, "order_id": 1e2, "product_payments": [{"product_id": 0.50}]}'
    )
    source_dir = write_sources(tmp_path, bonus_outbox=[make_event(1, payload)])
    assert values(expressions.json_extract(spark, source_dir)) == [
        (1, False, "7.0", "1e2", "0.50")
    ]


def test_malformed_payment_line_does_not_affect_other_lines(spark):
    payment_line = '{"product_id": 5.0, "bonus_payment": 12345678901234.56789, "bonus_grant": "x", "bonus_grant": "1"}'
    payment_payloads = [
        f"[7, null, {payment_line}]",
        '"[{}]"',
        '{"product_id": "p"}',
        '[{}], "product_payments": 3',
    ]
    events = [
        make_event(event_id, f'{{"order_id": "o", "product_payments": {text}}}')
        for event_id, text in enumerate(payment_payloads)
    ]
    payments_df = explode_payment_lines(
        parse_bonus_transactions(source(spark, "bonus_outbox", events))
    )
    assert values(
        payments_df,
        "event_id",
        "payment_no",
        "product_id",
        "bonus_payment",
        "bonus_grant",
    ) == [
        (0, 1, None, None, None),
        (0, 2, None, None, None),
        (0, 3, "5.0", Decimal("12345678901234.56789"), 1),
    ]


def test_profile_detects_all_json_types_and_uses_last_duplicate_key(spark):
    payloads = [
        '{"a": 1, "a": "1", "": null, "x.\\u0079": [], "o": {}, "b": true, "n": 1e3}',
        "{}",
        "[]",
    ]
    sources = create_sources(
        spark,
        courier_feed=[record(seq, payload) for seq, payload in enumerate(payloads)],
    )
    assert values(
        profile_json_fields(sources), "field_name", "json_type", "row_count"
    ) == [
        ("", "broken", 1),
        ("", "null", 1),
        ("a", "string", 1),
        ("b", "boolean", 1),
        ("n", "number", 1),
        ("o", "object", 1),
        ("x.y", "array", 1),
    ]


def test_surrogate_keys_do_not_collide_for_similar_inputs(spark):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("AB", "c"),
        ("ab ", "c"),
        ("", "abc"),
        ("abc", ""),
        ("1:a", ""),
        ("", "1:a"),
    ]
    ids = values(
        create_df(spark, "a string, b string", keys).select(surrogate_key("a", "b"))
    )
    assert len(set(ids)) == len(keys)


def to_expected_json_value(value):
    """Convert a source value to its expected parsed JSON form, with objects as sorted lists of key-value pairs."""
    if isinstance(value, dict):
        return [(name, to_expected_json_value(value[name])) for name in sorted(value)]
    if isinstance(value, list):
        return [to_expected_json_value(element) for element in value]
    return f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else value


def parse_landed_json(text):
    return json.loads(text, parse_float=Decimal, object_pairs_hook=list)


def size(elements):
    return None if elements is None else len(elements)


@pytest.mark.parametrize(
    "query, name, longest_id, extras",
    [
        (
            first_load.stg_orders,
            "order_docs",
            100,
            lambda doc: (doc["final_status"], size(doc["order_items"])),
        ),
        (
            first_load.stg_restaurants,
            "restaurant_docs",
            1000,
            lambda doc: (doc["name"], size(doc["menu"])),
        ),
        (
            first_load.stg_users,
            "user_docs",
            100,
            lambda doc: (doc["name"], doc["login"]),
        ),
    ],
    ids=["orders", "restaurants", "users"],
)
def test_staging_stores_latest_documents_as_canonical_json(
    spark, mixed_dir, query, name, longest_id, extras
):
    versions = sorted(
        pq.read_table(f"{mixed_dir}/{name}.parquet").to_pylist(),
        key=lambda doc: doc["update_ts"],
    )
    valid_docs = [
        doc
        for doc in versions
        if doc["update_ts"] > parse_ts("2022-01-01") and len(doc["_id"]) <= longest_id
    ]
    latest_by_id = {doc["_id"]: doc for doc in valid_docs}
    staged_rows = query(spark, mixed_dir).collect()
    assert sorted(row.object_id for row in staged_rows) == sorted(latest_by_id)
    for row in staged_rows:
        document = latest_by_id[row.object_id]
        assert (row.update_ts, *row[3:]) == (document["update_ts"], *extras(document))
        assert parse_landed_json(row.object_value) == to_expected_json_value(document)


def test_landing_keeps_all_distinct_versions_without_escaping_unicode(spark, mixed_dir):
    versions = pq.read_table(f"{mixed_dir}/order_docs.parquet").to_pylist()
    expected = {
        (doc["_id"], doc["update_ts"]): to_expected_json_value(doc) for doc in versions
    }
    landed_rows = extracts.land_documents(spark, mixed_dir).collect()
    assert len(landed_rows) == len(expected)
    assert {
        (row.object_id, row.update_ts): parse_landed_json(row.object_value)
        for row in landed_rows
    } == expected
    assert any("😀" in row.object_value for row in landed_rows)
