"""Builders for source rows. All names, IDs and amounts in the tests are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.tables import SCHEMAS, Sources

DEFAULT_TIMESTAMP = "2024-03-01 12:00:00"


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def number(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def make_item(product_id, price, quantity=1, name="Soup") -> dict:
    return {
        "id": product_id,
        "name": name,
        "price": number(price),
        "quantity": number(quantity),
    }


def make_order(
    key,
    items=(),
    date=DEFAULT_TIMESTAMP,
    written=None,
    status="CLOSED",
    user="u1",
    restaurant="r1",
    **overrides,
) -> dict:
    return {
        "_id": key,
        "order_date": date,
        "final_status": status,
        "update_ts": parse_ts(written or date),
        "order_user": {"id": user},
        "restaurant": {"id": restaurant},
        "order_items": items,
    } | overrides


def make_restaurant(key, name, written="2024-01-01") -> dict:
    return {"_id": key, "name": name, "update_ts": parse_ts(written)}


def make_user(key, name="Ann", login="ann", written="2024-01-01") -> dict:
    return {"_id": key, "name": name, "login": login, "update_ts": parse_ts(written)}


def make_event(
    event_id, value, kind="bonus_transaction", event_ts=DEFAULT_TIMESTAMP
) -> dict:
    text = value if isinstance(value, str) else json.dumps(value)
    return {
        "id": event_id,
        "event_ts": parse_ts(event_ts),
        "event_type": kind,
        "event_value": text,
    }


def make_transaction(
    event_id, order_key, *payments, date=DEFAULT_TIMESTAMP, **event_kwargs
) -> dict:
    product_payments = [
        dict(zip(("product_id", "bonus_payment", "bonus_grant"), payment))
        for payment in payments
    ]
    return make_event(
        event_id,
        {
            "order_id": order_key,
            "order_date": date,
            "product_payments": product_payments,
        },
        **event_kwargs,
    )


def record(seq, payload, fetched_at=DEFAULT_TIMESTAMP) -> dict:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {"feed_seq": seq, "fetched_at": parse_ts(fetched_at), "payload": text}


def make_courier(seq, key, name, fetched_at="2024-01-01") -> dict:
    return record(seq, {"_id": key, "name": name}, fetched_at)


def make_delivery(
    seq, key, order_key, fetched_at=DEFAULT_TIMESTAMP, **overrides
) -> dict:
    defaults = {
        "courier_id": "c1",
        "order_ts": DEFAULT_TIMESTAMP,
        "delivery_ts": "2024-03-01 12:40:00",
        "rate": 5,
        "tip_sum": 0,
    }
    return record(
        seq,
        {"delivery_id": key, "order_id": order_key} | defaults | overrides,
        fetched_at,
    )


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(column_names, row)) for row in rows], schema), schema
    )


def source(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name])


def create_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    """Create `Sources` from the given rows. Unspecified tables are empty."""
    return Sources(lambda name: source(spark, name, tables.get(name, [])))


def write_source_file(path: Path, name: str, rows: list[dict]) -> None:
    """Write source rows to Parquet atomically so a stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), temp_path)
    temp_path.rename(path)


def write_sources(
    output_dir: Path, base: Path | None = None, **tables: list[dict]
) -> str:
    """Write all source tables to `output_dir`, with any rows from `base` followed by the given rows."""
    for name in SCHEMAS:
        base_rows = pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        write_source_file(
            output_dir / f"{name}.parquet", name, base_rows + tables.get(name, [])
        )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples (nulls first), selecting only `columns` if given."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
