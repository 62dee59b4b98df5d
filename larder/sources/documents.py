"""Read the order system's collections from JSON exports or through a Spark connector."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    lit,
    raise_error,
    regexp_replace,
    to_json,
    to_variant_object,
    transform_keys,
    try_variant_get,
)

from larder.functions.times import timestamp_literal_sql
from larder.operators.payloads import JSON_STRING_PATTERN, with_parsed_record
from larder.sources.tables import SCHEMAS

# Maps the order system's field names to their warehouse names, where they differ.
NATIVE_FIELD_NAMES = {"date": "order_date", "user": "order_user"}

# Fail the read on a malformed line instead of producing nulls.
STRICT_JSON_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}

# Match Extended JSON wrappers in compact JSON. Quotes inside strings are escaped, so string contents never match.
_EXTENDED_JSON_OID_PATTERN = rf'\{{"\$oid":({JSON_STRING_PATTERN})\}}'
_EXTENDED_JSON_DATE_PATTERN = (
    r'\{"\$date":"(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(?:\.\d+)?Z?"\}'
)


def canonicalize_documents(
    lines_df: DataFrame, field_renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the JSON lines in `value` into `_id`, `update_ts` and the full canonical document in `object_value`.

    All fields are preserved, including undeclared ones, and keys are sorted recursively. `{"$oid": ...}` is
    unwrapped to the id, and `{"$date": "..."}` to a timestamp truncated to seconds with no time zone conversion.
    A malformed line fails the read.

    Args:
        field_renames: mapping of old to new top-level field names.
    """
    parsed_df = with_parsed_record(
        lines_df.filter("trim(value) <> ''"), "value", "map<string, variant>"
    )
    fields = coalesce(
        "record", raise_error(expr("'Not a JSON document: ' || left(value, 100)"))
    )
    if field_renames:
        rename_map = create_map(
            *(lit(name) for pair in field_renames.items() for name in pair)
        )
        fields = transform_keys(
            fields, lambda name, _: coalesce(rename_map[name], name)
        )
    canonical_json = to_json(to_variant_object(fields))
    unwrapped_json = regexp_replace(
        regexp_replace(canonical_json, _EXTENDED_JSON_OID_PATTERN, "$1"),
        _EXTENDED_JSON_DATE_PATTERN,
        '"$1 $2"',
    )
    return parsed_df.select(
        _unwrap_extended_json(fields["_id"], "$oid").alias("_id"),
        _unwrap_extended_json(fields["update_ts"], "$date")
        .cast("timestamp_ntz")
        .alias("update_ts"),
        unwrapped_json.alias("object_value"),
    )


def read_collection(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read all fields of a collection from the Spark data source configured in `options` (JSON Lines by default)."""
    options = dict(options)
    source_format = options.pop("format", "json")
    if source_format == "json":
        return canonicalize_documents(
            spark.read.load(format="text", **options), NATIVE_FIELD_NAMES
        )
    documents_df = spark.read.load(format=source_format, **options).withColumnsRenamed(
        NATIVE_FIELD_NAMES
    )
    return documents_df.withColumns(
        {"_id": expr("string(_id)"), "update_ts": expr("to_timestamp_ntz(update_ts)")}
    )


def read_export(
    spark: SparkSession, path: str, source_name: str, after: datetime
) -> DataFrame:
    """Read documents newer than the `after` cursor from a JSON export, using the source's declared schema."""
    documents_df = spark.read.options(**STRICT_JSON_OPTIONS).json(
        path, SCHEMAS[source_name]
    )
    return documents_df.filter(f"update_ts > {timestamp_literal_sql(after)}")


def _unwrap_extended_json(value: Column, wrapper_key: str) -> Column:
    return coalesce(
        try_variant_get(value, f"$['{wrapper_key}']", "string"),
        value.try_cast("string"),
    )
