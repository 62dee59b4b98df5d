"""JSON payload parsing and serialization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, to_json
from pyspark.sql.types import ArrayType, DataType, StructType

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches the next number outside a string literal, along with the text before it.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{JSON_STRING_PATTERN})*+)(-?\d[\d.eE+-]*+)'
# Matches a numeric field that would be parsed as a double because it has an exponent or too many digits.
_INEXACT_NUMBER_PATTERN = r":\s*+-?(?:[\d.]{39}|[\d.]++[eE])"

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark does not inline it into every pushed-down filter."""
    return explode(array(expr))


def with_parsed_record(
    df: DataFrame, column: str, schema_ddl: str, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON object in `column` into a `record` column of the struct or map type `schema_ddl`.

    The record is null unless the text is exactly one object. A non-string value in a string field is read as
    its JSON text, with no loss of numeric precision; any other type mismatch yields null. Neither case affects
    other fields. Parsing uses the variant type because `from_json` converts numbers to doubles. As a side
    effect, this enables duplicate JSON keys for the session, keeping the last value of each.

    Args:
        verbatim: paths of string fields, such as IDs, in which number literals must be preserved as written.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's JSON readers ignore trailing content after the first value. To detect it, parse the payload in an
    # array with its own digest as a sentinel, which it cannot contain, and check that the digest is the second element.
    is_complete = "try_variant_get(parsed, '$[1]', 'string') = digest"
    parsed_df = (
        df.selectExpr("*", f"md5({column}) AS digest")
        .selectExpr(
            "*",
            f"""try_parse_json('[' || {column} || ',"' || digest || '"]') AS parsed""",
        )
        .withColumn(
            "parsed",
            F.expr(
                f"CASE WHEN {is_complete} THEN try_variant_get(parsed, '$[0]', '{schema_ddl}') END"
            ),
        )
        .drop("digest")
    )
    record_sql = (
        _preserve_number_literals("parsed", column, schema_ddl, verbatim)
        if schema_ddl.startswith("struct")
        else "parsed"
    )
    return parsed_df.select(
        F.expr("* EXCEPT (parsed)"),
        pushdown_barrier(F.expr(record_sql)).alias("record"),
    )


def to_canonical_json(schema: StructType) -> Column:
    """Serialize the columns in `schema` as one canonical JSON document.

    Keys are sorted recursively, nulls are kept and timestamps are truncated to seconds.
    """
    return to_json(F.expr(_sorted_struct_sql("", schema)), _JSON_OPTIONS)


def parse_document(column: str, schema: StructType) -> Column:
    """Parse a document written by `to_canonical_json` into a struct. Fields with mismatched types become null."""
    return pushdown_barrier(from_json(column, schema))


def _preserve_number_literals(
    record: str, column: str, schema_ddl: str, paths: Sequence[str]
) -> str:
    """Build SQL that reparses a record with its numbers quoted if the parser may have altered them.

    The parser turns 7.0 into 7 and rounds 1e400. Such records are rare.
    """
    fields = "".join(f"{record}.{path}, " for path in paths)
    needs_reparse = f"concat_ws(';', '', {fields}'') RLIKE ';[-.E0-9]++;' OR {column} RLIKE r'{_INEXACT_NUMBER_PATTERN}'"
    quoted_json = f"""regexp_replace({column}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    reparsed = f"try_variant_get(try_parse_json({quoted_json}), '$', '{schema_ddl}')"
    return f"if({record} IS NOT NULL AND ({needs_reparse}), {reparsed}, {record})"


def _sorted_struct_sql(prefix: str, schema: StructType) -> str:
    names = sorted(schema.fieldNames())
    fields = (
        f"{_sort_keys_sql(f'{prefix}`{name}`', schema[name].dataType)} AS `{name}`"
        for name in names
    )
    return f"struct({', '.join(fields)})"


def _sort_keys_sql(expr: str, kind: DataType) -> str:
    if _has_sorted_fields(kind):
        return expr
    if isinstance(kind, ArrayType):
        return f"transform({expr}, element -> {_sort_keys_sql('element', kind.elementType)})"
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN {_sorted_struct_sql(f'{expr}.', kind)} END"
    )


def _has_sorted_fields(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return _has_sorted_fields(kind.elementType)
    if isinstance(kind, StructType):
        names = kind.fieldNames()
        return names == sorted(names) and all(
            _has_sorted_fields(field.dataType) for field in kind
        )
    return True
