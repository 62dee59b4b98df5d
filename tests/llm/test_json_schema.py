"""Tests for JSON Schema validation. All schemas and arguments are synthetic."""

import json
import operator
import random

from pyspark.sql.functions import col, parse_json

from larder.llm.json_schema import find_schema_violations

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
SCALARS = [None, True, False, "", "é😀", "true", "3", -1, 0, 1, 2, 6, 2.5]
BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": ("number", lambda number, divisor: number % divisor == 0),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}


def collect_violations(spark, cases):
    rows = [
        (json.dumps(value), schema if isinstance(schema, str) else json.dumps(schema))
        for value, schema in cases
    ]
    df = spark.createDataFrame(rows, "value string, schema string").coalesce(2)
    return [
        row[0]
        for row in df.select(
            find_schema_violations(parse_json("value"), col("schema"))
        ).collect()
    ]


def text(value):
    return json.dumps(value, sort_keys=True)


def validate_recursively(value, schema, root, path="$"):
    if isinstance(schema, bool):
        return set() if schema else {f"false:{path}"}
    json_type = JSON_TYPES.get(type(value), "number")
    violations = set()

    def count_matches(subschemas):
        return sum(
            not validate_recursively(value, subschema, root) for subschema in subschemas
        )

    checks = {
        "type": lambda types: json_type in types
        or ("integer" in types and json_type == "number" and value % 1 == 0),
        "enum": lambda choices: text(value) in map(text, choices),
        "const": lambda constant: text(value) == text(constant),
        "uniqueItems": lambda _: json_type != "array"
        or len(set(map(text, value))) == len(value),
        "anyOf": lambda subschemas: count_matches(subschemas) > 0,
        "oneOf": lambda subschemas: count_matches(subschemas) == 1,
        "not": lambda subschema: count_matches([subschema]) == 0,
    }
    violations |= {
        f"{keyword}:{path}"
        for keyword, check in checks.items()
        if keyword in schema and not check(schema[keyword])
    }
    for keyword, (target_type, check) in BOUNDS.items():
        if (
            keyword in schema
            and json_type == target_type
            and not check(
                value if json_type == "number" else len(value), schema[keyword]
            )
        ):
            violations.add(f"{keyword}:{path}")
    for subschema in schema.get("allOf", []) + (
        [root["$defs"]["shared"]] if "$ref" in schema else []
    ):
        violations |= validate_recursively(value, subschema, root, path)
    if json_type == "array":
        item_schemas = schema.get("prefixItems", []) + [
            schema.get("items", True)
        ] * len(value)
        for index, item in enumerate(value):
            violations |= validate_recursively(
                item, item_schemas[index], root, f"{path}[{index}]"
            )
    if json_type == "object":
        violations |= {
            f"required:{path}.{name}"
            for name in schema.get("required", [])
            if name not in value
        }
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name, field in value.items():
            if name not in properties and additional_schema is False:
                violations.add(f"additionalProperties:{path}.{name}")
            else:
                violations |= validate_recursively(
                    field,
                    properties.get(name, additional_schema),
                    root,
                    f"{path}.{name}",
                )
    return violations


def random_value(rng, depth=3):
    type_index = rng.randrange(3) if depth else 0
    names = rng.sample("abc", rng.randrange(4))
    fields = (
        {name: random_value(rng, depth - 1) for name in names} if type_index else {}
    )
    return [rng.choice(SCALARS), list(fields.values()), fields][type_index]


def random_schema(rng, depth, allow_ref):
    def make_subschema(allow_ref=True):
        return random_schema(rng, depth - 1, allow_ref)

    if rng.random() < 0.1:
        return rng.random() < 0.5
    factories = dict.fromkeys(
        rng.sample(sorted(BOUNDS), 3), lambda: rng.randint(1, 3)
    ) | {
        "type": lambda: rng.sample([*JSON_TYPES.values(), "number", "integer"], 4),
        "enum": lambda: rng.sample(SCALARS, 8),
        "const": lambda: random_value(rng, 1),
        "uniqueItems": lambda: True,
        "required": lambda: ["a"],
    }
    if allow_ref:
        factories["$ref"] = lambda: "#/$defs/shared"
    if depth:
        factories |= dict.fromkeys(
            ["allOf", "anyOf", "oneOf"],
            lambda: [make_subschema(allow_ref), make_subschema(allow_ref)],
        )
        factories |= {
            "not": lambda: make_subschema(allow_ref),
            "items": make_subschema,
            "additionalProperties": make_subschema,
        }
        factories |= {
            "prefixItems": lambda: [make_subschema()],
            "properties": lambda: {"a": make_subschema(), "b": make_subschema()},
        }
    return {
        keyword: factories[keyword]() for keyword in rng.sample(sorted(factories), 2)
    }


def test_random_schemas_match_reference_validator(spark):
    rng = random.Random(0)
    schemas = (
        {
            "allOf": [random_schema(rng, 3, True)],
            "$defs": {"shared": random_schema(rng, 2, False)},
        }
        for _ in range(3000)
    )
    cases = [(random_value(rng), schema) for schema in schemas]
    expected = [validate_recursively(value, schema, schema) for value, schema in cases]
    assert 500 < sum(map(bool, expected)) < 2500
    assert list(map(set, collect_violations(spark, cases))) == expected


def test_recursive_schema_validates_deeply_nested_value(spark):
    nested_value = {"size": "large"}
    for _ in range(30):
        nested_value = {"next": nested_value}
    schema = {
        "properties": {
            "next": {"$ref": "#"},
            "size": {"anyOf": [{"type": "integer"}, {"type": "null"}]},
        }
    }
    assert collect_violations(spark, [(nested_value, schema)]) == [
        [f"anyOf:${'.next' * 30}.size"]
    ]


def test_handles_malformed_and_edge_case_schemas(spark):
    cases = [
        ({"$ref": "#/$defs/absent"}, ["$ref:$"]),
        ({"$ref": "https://schemas.example/other"}, ["$ref:$"]),
        (
            {"$ref": "#/$defs/a~1b/0", "$defs": {"a/b": [{"type": "string"}]}},
            ["type:$"],
        ),
        ({"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "string"}, ["type:$"]),
        ({"exclusiveMinimum": True, "multipleOf": 0, "pattern": "(", "anyOf": 3}, []),
        ({"multipleOf": 0.1}, []),
        ("{not json", []),
    ]
    assert collect_violations(spark, [(0.3, schema) for schema, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_pattern_properties_are_not_rejected_as_additional(spark):
    schema = {"patternProperties": {"^x": {}}, "additionalProperties": False}
    assert collect_violations(spark, [({"x1": 1}, schema)]) == [[]]
