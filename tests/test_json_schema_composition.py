"""Tests for constraints that span keywords, array items and nesting levels. All schemas and records are synthetic."""

import json
import random

import pytest

from aeroledger.functions.json_schema import JsonSchema, UnsupportedSchema
from aeroledger.plans import schema_checks
from tests.support import files, schema_rules
from tests.test_json_schema import SCALARS, collect_violations, generate_random_value

TREE_REF = {"$ref": "#/$defs/tree"}
NUMBER = {"type": "number"}
TEXT = {"type": "string"}


def assert_matches_reference_validator(spark, schemas: list, depth: int) -> None:
    rng = random.Random(8)
    values = [*SCALARS, *(generate_random_value(rng, depth) for _ in range(600))]
    results = collect_violations(spark, schemas, values)
    for schema, violations in zip(schemas, zip(*results), strict=True):
        assert list(violations) == [
            schema_rules.breaches(value, schema, schema) for value in values
        ], schema
        assert any(violations) and not all(violations)


def test_unevaluated_properties_and_items_match_reference_validator(spark):
    object_schemas = [
        {"allOf": [{"properties": {"a": True}}], "patternProperties": {"b$": NUMBER}},
        {
            "anyOf": [
                {"properties": {"a": NUMBER}},
                {"properties": {"b": TEXT}},
                {"unevaluatedProperties": TEXT},
            ]
        },
        {
            "if": {"properties": {"a": NUMBER}},
            "then": {"properties": {"b": True}},
            "else": {"properties": {"": True}},
        },
        {
            "dependentSchemas": {"a": TREE_REF},
            "$defs": {"tree": {"additionalProperties": NUMBER}},
        },
        {"not": {"not": {"properties": {"a": True}}}},
    ]
    array_schemas = [
        {"prefixItems": [True], "contains": TEXT, "minContains": 0, "maxContains": 1},
        {
            "oneOf": [{"items": NUMBER}, {"prefixItems": [TEXT, True]}],
            "contains": NUMBER,
            "minContains": 2,
        },
    ]
    schemas = [schema | {"unevaluatedProperties": False} for schema in object_schemas]
    schemas += [schema | {"unevaluatedItems": False} for schema in array_schemas]
    schemas.append(
        object_schemas[0]
        | array_schemas[0]
        | {"unevaluatedProperties": TEXT, "unevaluatedItems": NUMBER}
    )
    assert_matches_reference_validator(spark, schemas, depth=2)


def test_recursive_refs_match_reference_validator(spark):
    tree = {"items": TREE_REF, "additionalProperties": TREE_REF, "maximum": 1}
    forest_ref = {"$ref": "#/$defs/forest"}
    mutual_defs = {
        "tree": {"additionalProperties": forest_ref, "maxLength": 0},
        "forest": TREE_REF | {"items": forest_ref},
    }
    schemas = [
        {
            "items": {"$ref": "#"},
            "properties": {"a": {"$ref": "#"}},
            "unevaluatedProperties": False,
        },
        {"items": {"anyOf": [TEXT, TREE_REF]}, "$defs": {"tree": tree}},
        TREE_REF | {"$defs": mutual_defs},
        {"uniqueItems": True, "multipleOf": 1.5},
    ]
    assert_matches_reference_validator(spark, schemas, depth=5)


def test_recursion_and_equality_work_beyond_parser_depth_limit(spark):
    def wrap_in_arrays(inner: str) -> str:
        return "[" * 300 + inner + "]" * 300

    json_strings = [
        f"[{wrap_in_arrays('1')}, {wrap_in_arrays(other)}]" for other in ("1.0", "2")
    ]
    results = collect_violations(
        spark,
        [{"items": {"$ref": "#"}, "maximum": 1}, {"uniqueItems": True}],
        json_strings,
        spell=str,
    )
    assert results == [
        [set(), {((), "uniqueItems")}],
        [{(("1", *"0" * 300), "maximum")}, set()],
    ]


def test_unique_items_compares_parsed_values(spark):
    equal = [
        "1, 1.0",
        "120, 1.2E+2",
        "0, -0.0e7",
        r'"a", "\u0061"',
        '{"a": [1], "b": 2}, {"b": 0, "a": [1.0], "b": 2}',
    ]
    distinct = [
        "1, -1",
        '1, "1"',
        "0, false",
        "[], {}",
        "[1, 2], [2, 1]",
        "[[1], 2], [[1, 2]]",
        '{"a": 1}, {"b": 1}',
    ]
    distinct += [f"{10**60}, {10**60 + 1}", '[1], "[1]"', ""]
    results = collect_violations(
        spark, [{"uniqueItems": True}], equal + distinct, spell="[{}]".format
    )
    assert [bool(violations) for (violations,) in results] == [True] * len(equal) + [
        False
    ] * len(distinct)


def test_multiple_of_is_exact_for_arbitrary_precision_decimals(spark):
    divisors = [0.1, 7, 2500.0]
    cases = {
        "0.3": [0.1],
        "0.35": [],
        "-14.0": [0.1, 7],
        "1e400": [0.1, 2500],
        "7e-400": [],
        "7" * 1500: [0.1, 7],
    }
    cases |= {
        "0": divisors,
        '"0.35"': divisors,
        "75E2": [0.1, 2500],
        "7" * 1500 + "1": [0.1],
    }
    results = collect_violations(
        spark, [{"multipleOf": divisor} for divisor in divisors], list(cases), spell=str
    )
    assert [
        [divisor for divisor, violations in zip(divisors, row) if not violations]
        for row in results
    ] == list(cases.values())


@pytest.mark.parametrize(
    "tree",
    [
        TREE_REF,
        {"allOf": [TREE_REF], "unevaluatedProperties": False},
        {"items": {"not": TREE_REF}},
        {"contains": TREE_REF},
    ],
    ids=json.dumps,
)
def test_rejects_ref_cycles_in_place_or_through_predicates(tree):
    with pytest.raises(UnsupportedSchema, match="recurs"):
        JsonSchema(TREE_REF | {"$defs": {"tree": tree}})


def test_validates_stored_records_against_recursive_root_schema(spark, tmp_path):
    part_schema = {
        "properties": {"parts": {"items": TREE_REF}, "kg": {"multipleOf": 0.5}},
        "unevaluatedProperties": TEXT,
    }
    files.write_file(
        tmp_path / "schemas/submission.v1.schema.json",
        json.dumps(TREE_REF | {"$defs": {"tree": part_schema}}),
    )
    records = [
        {"name": 'a "[wing]"', "parts": [{"kg": 1.5}, {"parts": [{"kg": 0.2}]}]},
        {"name": 7},
    ]
    files.write_file(tmp_path / "store/parts.json", json.dumps(records))
    report_df = schema_checks.check_submissions(
        spark, f"{tmp_path}/store", f"{tmp_path}/schemas", f"{tmp_path}/out"
    )
    assert sorted(report_df.select("record_index", "message").collect()) == [
        (0, "parts.1.parts.0.kg is not a multiple of 0.5"),
        (1, "name is not of type string"),
    ]
