"""Validating JSON values against JSON Schemas that are themselves a column, in built-in functions only.

These keywords are checked, at any depth:

- any value: `type`, `enum`, `const`, `allOf`, `anyOf`, `oneOf`, `not`, and `$ref` within the same schema;
- numbers: `minimum`, `maximum`, `exclusiveMinimum`, `exclusiveMaximum` and `multipleOf`;
- strings: `minLength` and `maxLength`;
- arrays: `items`, `prefixItems`, `minItems`, `maxItems` and `uniqueItems`;
- objects: `properties`, `additionalProperties` and `required`.

Others are ignored. Among them are `pattern` and `patternProperties`, since one malformed expression
would fail the whole job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_mod,
    try_parse_json,
    try_variant_get,
    when,
)

# The JSON type that each first character announces; any other starts a number.
TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# The fewest and the most of its options that a value may meet under each keyword.
COMBINATOR_BOUNDS = {"anyOf": (1, 2**31 - 1), "oneOf": (1, 1), "not": (0, 0)}

# A node pairs a value with a schema. Its `branch` names the nearest option above it, and is empty outside
# all choices. `followed` holds the references taken since the last step into the value.
NODE_FIELDS = "path: string, value: variant, schema: variant, branch: string, followed: array<string>"
FAILURE_FIELDS = "branch: string, violation: string"
STATE_TYPE = f"""struct<
    open: array<struct<{NODE_FIELDS}, id: string, kind: string>>,
    failures: array<struct<{FAILURE_FIELDS}>>,
    choices: array<struct<failure: struct<{FAILURE_FIELDS}>, options: array<string>, fewest: int, most: int>>
>"""


def find_schema_violations(value: Column, schema_text: Column) -> Column:
    """Every `keyword:path` of the schema that the variant `value` breaks: outermost first, then unmet choices.

    A schema that is `false` is broken as `false`, and a reference that leads nowhere as `$ref`. A null or
    unreadable schema accepts everything.

    The value is walked level by level. Without references a schema has no more levels than opening braces;
    with them, that many for each level of the value. Choices are then decided from the innermost outwards.
    """
    schema = try_parse_json(schema_text)
    depth = when(
        schema_text.contains("$ref"), regexp_count(to_json(value), lit(r"[\[{]"))
    ).otherwise(0)
    levels = sequence(lit(1), (regexp_count(schema_text, lit(r"\{")) + 1) * (depth + 1))
    root = _prepare_nodes(array(_make_node(lit("$"), value, schema, lit(""))), lit(0))

    def descend(state: Column, level: Column) -> Column:
        def of_open(find) -> Column:
            return flatten(transform(state["open"], find))

        deeper = _make_state(
            _prepare_nodes(
                of_open(
                    lambda node: _concat_arrays(
                        _child_nodes(node), _subschema_nodes(node, schema)
                    )
                ),
                level,
            ),
            concat(
                state["failures"],
                of_open(lambda node: _check_leaf_keywords(node, schema)),
            ),
            concat(state["choices"], of_open(_get_combinators)),
        )
        return when(size(state["open"]) > 0, deeper).otherwise(state)

    return aggregate(
        levels, _make_state(root, array(), array()), descend, _resolve_combinators
    )


def _make_state(open_nodes: Column, failures: Column, choices: Column) -> Column:
    return struct(open_nodes, failures, choices).cast(STATE_TYPE)


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    branch: Column,
    followed: Column | None = None,
) -> Column:
    return struct(
        path, value, schema, branch, array() if followed is None else followed
    ).cast(f"struct<{NODE_FIELDS}>")


def _prepare_nodes(nodes: Column, level: Column) -> Column:
    """The nodes that have a schema, each with an `id` and its value's `kind`."""
    types = create_map(
        *(lit(part) for pair in TYPE_BY_FIRST_CHARACTER.items() for part in pair)
    )

    def described(node: Column, place: Column) -> Column:
        kind = coalesce(types[substring(to_json(node["value"]), 1, 1)], lit("number"))
        fields = (
            node[name] for name in ("path", "value", "schema", "branch", "followed")
        )
        return struct(*fields, concat_ws(".", level, place), kind)

    return transform(
        F.filter(nodes, lambda node: node["schema"].isNotNull()), described
    )


def _resolve_combinators(state: Column) -> Column:
    """The violations outside all choices, once each unmet choice has failed the branch that it is in."""

    def decide(failures: Column, choice: Column) -> Column:
        met = size(array_except(choice["options"], failures["branch"])).between(
            choice["fewest"], choice["most"]
        )
        return when(met, failures).otherwise(concat(failures, array(choice["failure"])))

    failures = aggregate(reverse(state["choices"]), state["failures"], decide)
    return array_distinct(
        F.filter(failures, lambda failure: failure["branch"] == "")["violation"]
    )


def _get_keyword(node: Column, name: str, kind: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$['{name}']", kind)


def _get_numeric_keyword(node: Column, name: str) -> Column:
    """A numeric keyword. Old schemas give some of them as booleans, which must not count as 0 and 1."""
    return _get_keyword(node, name, "string").try_cast("double")


def _cast_variant(value: Column, kind: str) -> Column:
    return try_variant_get(value, "$", kind)


def _drop_nulls(items: Column) -> Column:
    return F.filter(items, lambda item: item.isNotNull())


def _concat_arrays(*lists: Column) -> Column:
    """The lists that are not null, one after the other."""
    return flatten(_drop_nulls(array(*lists)))


def _additional_properties_schema(node: Column) -> Column:
    """The schema of undeclared fields, unless patterns may declare some."""
    return when(
        _get_keyword(node, "patternProperties").isNull(),
        _get_keyword(node, "additionalProperties"),
    )


def _child_nodes(node: Column) -> Column:
    """A node for each field of an object or element of an array."""

    def field(entry: Column) -> Column:
        declared = _get_keyword(node, "properties", "map<string, variant>")[
            entry["key"]
        ]
        schema = coalesce(
            declared,
            when(
                _cast_variant(_additional_properties_schema(node), "boolean").isNull(),
                _additional_properties_schema(node),
            ),
        )
        return _make_node(
            concat_ws(".", node["path"], entry["key"]),
            entry["value"],
            schema,
            node["branch"],
        )

    def element(item: Column, place: Column) -> Column:
        schema = coalesce(
            get(_get_keyword(node, "prefixItems", "array<variant>"), place),
            _get_keyword(node, "items"),
        )
        return _make_node(
            concat(node["path"], lit("["), place, lit("]")),
            item,
            schema,
            node["branch"],
        )

    fields = transform(
        map_entries(_cast_variant(node["value"], "map<string, variant>")), field
    )
    elements = transform(_cast_variant(node["value"], "array<variant>"), element)
    return when(node["kind"] == "object", fields).when(
        node["kind"] == "array", elements
    )


def _subschema_nodes(node: Column, root: Column) -> Column:
    """A node for each further schema that the same value is held against. No reference is followed in a circle."""
    reference = _get_keyword(node, "$ref", "string")
    followed = concat(node["followed"], array(reference))
    referred = array(
        _make_node(
            node["path"],
            node["value"],
            _resolve_ref(reference, root),
            node["branch"],
            followed,
        )
    )
    is_new = ~array_contains(node["followed"], reference)
    return _concat_arrays(
        when(is_new, referred),
        *(_keyword_nodes(node, keyword) for keyword in ("allOf", *COMBINATOR_BOUNDS)),
    )


def _keyword_nodes(node: Column, keyword: str) -> Column:
    """A node for each schema under a keyword. Those of a choice start branches of their own."""

    def option(schema: Column, place: Column) -> Column:
        branch = (
            concat(node["id"], lit(keyword), place)
            if keyword in COMBINATOR_BOUNDS
            else node["branch"]
        )
        return _make_node(node["path"], node["value"], schema, branch, node["followed"])

    given = _get_keyword(node, keyword)
    schemas = (
        array(given) if keyword == "not" else _cast_variant(given, "array<variant>")
    )
    return when(given.isNotNull(), transform(schemas, option))


def _resolve_ref(reference: Column, root: Column) -> Column:
    """The part of the schema that a JSON pointer such as `#/$defs/Stop` names, or null."""

    def step(schema: Column, token: Column) -> Column:
        name = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        element = get(_cast_variant(schema, "array<variant>"), token.try_cast("int"))
        return coalesce(_cast_variant(schema, "map<string, variant>")[name], element)

    tokens = regexp_extract_all(reference, lit("/([^/]*)"))
    return when(reference.rlike("^#(/|$)"), aggregate(tokens, root, step))


def _make_failure(node: Column, keyword: str, *fields: Column) -> Column:
    violation = concat(lit(f"{keyword}:"), concat_ws(".", node["path"], *fields))
    return struct(node["branch"].alias("branch"), violation.alias("violation"))


def _get_combinators(node: Column) -> Column:
    def choice(keyword: str, fewest: int, most: int) -> Column:
        limits = lit(fewest).alias("fewest"), lit(most).alias("most")
        failure = _make_failure(node, keyword).alias("failure")
        options = _keyword_nodes(node, keyword)["branch"]
        return when(
            options.isNotNull(), struct(failure, options.alias("options"), *limits)
        )

    return _drop_nulls(
        array(
            *(choice(keyword, *limits) for keyword, limits in COMBINATOR_BOUNDS.items())
        )
    )


def _check_leaf_keywords(node: Column, root: Column) -> Column:
    """What a value breaks of the keywords that need no further schema."""

    def unless(holds: dict[str, Column]) -> Column:
        return _drop_nulls(
            array(
                *(
                    when(~test, _make_failure(node, keyword))
                    for keyword, test in holds.items()
                )
            )
        )

    def of_fields(keyword: str, names: Column) -> Column:
        return transform(names, lambda name: _make_failure(node, keyword, name))

    value = node["value"]
    kind = node["kind"]
    reference = _get_keyword(node, "$ref", "string")
    number = _cast_variant(value, "double")
    length = F.length(_cast_variant(value, "string"))
    items = _cast_variant(value, "array<variant>")
    allowed = coalesce(
        _get_keyword(node, "type", "array<string>"),
        array(_get_keyword(node, "type", "string")),
    )
    is_integer = (kind == "number") & (number % 1 == 0)
    of_any = {
        "false": _cast_variant(node["schema"], "boolean"),
        "$ref": reference.isNull() | _resolve_ref(reference, root).isNotNull(),
        "type": array_contains(allowed, kind)
        | array_contains(allowed, "integer") & is_integer,
        "enum": exists(
            _get_keyword(node, "enum", "array<variant>"),
            lambda one: to_json(one) == to_json(value),
        ),
        "const": to_json(_get_keyword(node, "const")) == to_json(value),
    }
    of_number = {
        "minimum": _get_numeric_keyword(node, "minimum") <= number,
        "maximum": _get_numeric_keyword(node, "maximum") >= number,
        "exclusiveMinimum": _get_numeric_keyword(node, "exclusiveMinimum") < number,
        "exclusiveMaximum": _get_numeric_keyword(node, "exclusiveMaximum") > number,
        "multipleOf": try_mod(
            _cast_variant(value, "decimal(38,18)"),
            _get_keyword(node, "multipleOf", "decimal(38,18)"),
        )
        == 0,
    }
    of_string = {
        "minLength": _get_numeric_keyword(node, "minLength") <= length,
        "maxLength": _get_numeric_keyword(node, "maxLength") >= length,
    }
    distinct = array_distinct(transform(items, lambda item: to_json(item)))
    of_array = {
        "minItems": _get_numeric_keyword(node, "minItems") <= size(items),
        "maxItems": _get_numeric_keyword(node, "maxItems") >= size(items),
        "uniqueItems": when(
            _get_keyword(node, "uniqueItems", "boolean"), size(distinct) == size(items)
        ),
    }
    names = map_keys(_cast_variant(value, "map<string, variant>"))
    undeclared = array_except(
        names,
        _concat_arrays(
            map_keys(_get_keyword(node, "properties", "map<string, variant>"))
        ),
    )
    of_object = _concat_arrays(
        of_fields(
            "required",
            array_except(_get_keyword(node, "required", "array<string>"), names),
        ),
        of_fields(
            "additionalProperties",
            when(
                ~_cast_variant(_additional_properties_schema(node), "boolean"),
                undeclared,
            ),
        ),
    )
    by_kind = (
        when(kind == "number", unless(of_number))
        .when(kind == "string", unless(of_string))
        .when(kind == "array", unless(of_array))
        .when(kind == "object", of_object)
    )
    return _concat_arrays(unless(of_any), by_kind)
