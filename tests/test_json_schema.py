"""Tests for validation driven by JSON Schema documents. All schemas and records are synthetic."""

import json
import random
from pathlib import Path

import pytest

from aeroledger.community.schema import get_declared_types, build_submission_schema
from aeroledger.fleet import queries as fleet
from aeroledger.functions.evaluation import pushdown_barrier, select_nested
from aeroledger.functions.json_schema import TYPE_TESTS, JsonSchema, UnsupportedSchema
from aeroledger.functions.json_values import to_labelled_json
from aeroledger.plans import community_intake, community_store, schema_checks
from aeroledger.workspace import materialize
from tests.support import files, schema_rules
from tests.support.data import to_rows, write_tables
from tests.test_community_checks import make_issue_forms

PROPERTY_NAMES = ["a", "b", "ab", "", "it's ${x}\\"]
SCHEMA_DEPTHS = [1] * 16 + [2] * 4
SCALARS = [
    None,
    True,
    False,
    0,
    1,
    1.0,
    -2.5,
    3,
    10**20,
    10**20 + 1,
    "",
    "a",
    "1",
    "ab\n",
    "🛩🛩",
    "it's ${x}\\",
]


def generate_random_value(rng: random.Random, depth: int = 2):
    if depth == 0 or rng.random() < 0.4:
        return rng.choice(SCALARS)
    entries = {
        rng.choice(PROPERTY_NAMES): generate_random_value(rng, depth - 1)
        for _ in range(rng.randrange(4))
    }
    return rng.choice([entries, list(entries.values())])


def generate_random_schema(rng: random.Random, depth: int):
    def generate_subschema():
        return (
            rng.random() < 0.6
            if rng.random() < 0.15
            else generate_random_schema(rng, depth - 1)
        )

    def sample_names() -> list[str]:
        return rng.sample(PROPERTY_NAMES, rng.randint(1, 2))

    size_keywords = [
        f"{prefix}{unit}"
        for prefix in ("min", "max")
        for unit in ("Length", "Items", "Properties")
    ]
    bound_keywords = ["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"]
    leaf_generators = {
        **dict.fromkeys(size_keywords, lambda: rng.randrange(3)),
        **dict.fromkeys(bound_keywords, lambda: rng.choice([0, 1, -2.5, 10**20])),
        "type": lambda: rng.choice(
            [rng.choice(list(TYPE_TESTS)), rng.sample(list(TYPE_TESTS), 3)]
        ),
        "enum": lambda: [
            generate_random_value(rng, 1) for _ in range(rng.randrange(5))
        ],
        "const": lambda: generate_random_value(rng, 1),
        "pattern": lambda: rng.choice(["^a", "b$", "^..$", r"\d"]),
        "required": sample_names,
        "dependentRequired": lambda: {"a": sample_names()},
    }
    nested_generators = {
        **dict.fromkeys(
            ["items", "contains", "additionalProperties", "propertyNames", "not", "if"],
            generate_subschema,
        ),
        **dict.fromkeys(
            ["allOf", "anyOf", "oneOf", "prefixItems"],
            lambda: [generate_subschema(), generate_subschema()],
        ),
        "properties": lambda: {name: generate_subschema() for name in sample_names()},
        "patternProperties": lambda: {"^a": generate_subschema()},
        "$ref": lambda: "#/$defs/shared",
    }
    keywords = rng.sample(list(leaf_generators), 4 if depth else 2) + rng.sample(
        list(nested_generators), 3 * bool(depth)
    )
    schema = {
        keyword: (leaf_generators | nested_generators)[keyword]()
        for keyword in keywords
    }
    return schema | (
        {"then": generate_subschema(), "else": generate_subschema()}
        if "if" in schema
        else {}
    )


def collect_violations(
    spark, schemas: list, values: list, spell=json.dumps
) -> list[list[set[tuple]]]:
    """Return the (path, keyword) violations for each value and schema. `spell` serializes a value to JSON."""
    json_df = spark.createDataFrame(
        [(spell(value),) for value in values], "text string"
    )
    validated_df = json_df.coalesce(1).select(
        pushdown_barrier(to_labelled_json("text")).alias("value")
    )
    for i, schema in enumerate(schemas):
        validated_df = select_nested(
            validated_df, "*", f"{JsonSchema(schema).breaches('value')} AS rules{i}"
        )
        validated_df = validated_df if i % 10 else materialize(validated_df)
    rows = to_rows(validated_df.drop("value"))
    assert all(
        v["message"] for row in rows for violations in row.values() for v in violations
    )
    return [
        [
            {(tuple(v["path"]), v["keyword"]) for v in violations}
            for violations in row.values()
        ]
        for row in rows
    ]


def test_random_schemas_match_reference_validator(spark):
    rng = random.Random(3)
    schemas = [
        generate_random_schema(rng, depth)
        | {"$defs": {"shared": generate_random_schema(rng, 0)}}
        for depth in SCHEMA_DEPTHS
    ]
    schemas.append(
        {
            "properties": {"a": True},
            "patternProperties": {"b$": {}},
            "additionalProperties": False,
        }
    )
    values = [*SCALARS, *(generate_random_value(rng) for _ in range(250))]
    violated_keywords = set()
    for value, results in zip(
        values, collect_violations(spark, schemas, values), strict=True
    ):
        for schema, violations in zip(schemas, results):
            assert violations == schema_rules.breaches(value, schema, schema), (
                value,
                schema,
            )
            violated_keywords |= {keyword for _, keyword in violations}
    assert len(violated_keywords) == 23


def test_validates_deeply_nested_values(spark):
    schema, value = {"maxLength": 1}, "long"
    for _ in range(10):
        schema = {"properties": {"a": {"items": schema}}}
        value = {"a": [value]}
    assert collect_violations(spark, [schema], [value]) == [
        [{(("a", "0") * 10, "maxLength")}]
    ]


def test_patterns_follow_javascript_regex_semantics(spark):
    cases = [
        ("^a$", "a\n", False),
        ("^a.b$", "a\x85b", True),
        (r"^\s$", "\u00a0", True),
        (r"^[^\s]$", "\ufeff", False),
        (r"^\d$", "٣", False),
        (r"a\b", "aé", True),
        ("^[[a&&$.]+$", "[&$.", True),
        (r"^\$\.[^]$", "$.\n", True),
        (r"^\u{1F6E9}\v$", "🛩\v", True),
    ]
    violations = collect_violations(
        spark,
        [{"pattern": pattern} for pattern, _, _ in cases],
        [text for _, text, _ in cases],
    )
    assert [not violations[i][i] for i in range(len(cases))] == [
        should_match for _, _, should_match in cases
    ]


@pytest.mark.parametrize(
    "rules",
    [
        {"maxlength": 3},
        {"multipleOf": 0},
        {"multipleOf": 10**20 + 1},
        {"uniqueItems": 1},
        {"unevaluatedProperties": "none"},
        {"$dynamicRef": "#node"},
        {"type": "text"},
        {"maxLength": -1},
        {"required": "a"},
        {"pattern": "(a"},
        {"items": [{"type": "string"}]},
        {"$ref": "#"},
        {"$ref": "#/$defs/absent"},
        {"$ref": "other.json#/a"},
        {"$id": "inner"},
        {"$schema": "http://json-schema.org/draft-04/schema#"},
    ],
    ids=json.dumps,
)
def test_rejects_unsupported_schema(spark, rules):
    with pytest.raises(UnsupportedSchema):
        JsonSchema({"properties": {"deep": {"anyOf": [True, rules]}}})


def test_thousands_of_declared_tags_compile_to_few_case_branches(spark):
    schema = build_submission_schema(
        {f"tag_{i}": list(TYPE_TESTS)[i % 7] for i in range(7000)}
    )
    assert JsonSchema(schema).breaches("value").count("WHEN") < 20
    record = {"airframe_id": "A", "tags": {"tag_6993": 1, "tag_6999": 1}}
    assert collect_violations(spark, [schema], [record]) == [
        [{(("tags", "tag_6993"), "type")}]
    ]


def test_declared_type_prefers_first_non_null_type():
    tags = {
        "a": {"type": ["null", "integer", "string"]},
        "b": {"type": ["null"]},
        "c": {"enum": ["x"]},
        "d": True,
    }
    declared_types = get_declared_types({"properties": {"tags": {"properties": tags}}})
    assert declared_types == {"a": "integer", "b": "null", "c": "string", "d": "string"}


@pytest.fixture
def versions(spark, tmp_path) -> Path:
    """Return a directory with the exported standard schema (v1), plus v2 and v10, which each add a constraint."""
    tables = write_tables(
        tmp_path / "tables",
        tag_definitions=[{"tag_name": "wifi", "json_type": "string"}],
    )
    schema_checks.export_schemas(spark, tables.path("tag_definitions"), str(tmp_path))
    schema_dir = tmp_path / "submission"
    schema = json.loads((schema_dir / "submission.v1.schema.json").read_text())
    schema["properties"]["tags"]["properties"]["wifi"] = {
        "type": ["string", "null"],
        "enum": ["yes", None],
    }
    files.write_file(schema_dir / "submission.v2.schema.json", json.dumps(schema))
    schema["properties"]["airframe_id"]["maxLength"] = 2
    files.write_file(schema_dir / "submission.v10.schema.json", json.dumps(schema))
    return schema_dir


RECORDS = [
    {"airframe_id": "long", "tags": {"wifi": "no"}},
    {"airframe_id": "🛩🛩", "tags": {"wifi": None}},
]


def test_form_validation_reflects_schema_changes(spark, versions, tmp_path):
    tables = write_tables(
        tmp_path / "forms", submission_forms=make_issue_forms([json.dumps(RECORDS)])
    )
    inputs = spark, tables.path("submission_forms"), tables.path("submission_files")
    v1_errors, latest_errors = (
        sorted(
            community_intake.validate_forms(*inputs, str(schema_path))
            .problems.drop("issue_number", "verdict")
            .collect()
        )
        for schema_path in (versions / "submission.v1.schema.json", versions)
    )
    assert v1_errors == [
        (1, "tags.wifi", "tag_value", "tags.wifi is not of type string")
    ]
    assert latest_errors == [
        (0, "airframe_id", "value", "airframe_id has more than 2 characters"),
        (0, "tags.wifi", "tag_value", 'tags.wifi is none of ["yes", null]'),
    ]


def test_stored_record_violations_are_compared_with_previous_schema_version(
    spark, versions, tmp_path
):
    files.write_file(tmp_path / "store/good.json", json.dumps(RECORDS))
    files.write_file(tmp_path / "store/cut.json", "[{")

    def validate(*version_numbers: int) -> list[tuple]:
        report_df = schema_checks.check_submissions(
            spark,
            f"{tmp_path}/store",
            str(versions),
            f"{tmp_path}/out",
            version_numbers,
        )
        return sorted(map(tuple, report_df.drop("file_path", "message").collect()))

    assert validate() == [(10, 0, "airframe_id", True), (10, 0, "tags.wifi", False)]
    assert validate(2, 1) == [(1, 1, "tags.wifi", False), (2, 0, "tags.wifi", True)]
    assert (
        spark.read.parquet(f"{tmp_path}/out/skipped_files").first().file_path
        == "cut.json"
    )
    with pytest.raises(ValueError, match="no version 3"):
        validate(3)


def test_new_tag_creates_one_schema_version_and_preserves_existing_constraints(
    spark, versions, tmp_path
):
    files.write_file(
        tmp_path / "store/one.json", json.dumps({"tags": {"wifi": "yes", "seats": [1]}})
    )
    for _ in range(2):
        community_store.update_definitions(
            spark, f"{tmp_path}/store", str(versions), f"{tmp_path}/next"
        )
    (output_path,) = tmp_path.glob("next/*.json")
    old_schema, new_schema = (
        json.loads(path.read_text())
        for path in (versions / "submission.v10.schema.json", output_path)
    )
    assert output_path.name == "submission.v11.schema.json"
    assert (
        new_schema["properties"]["tags"]["properties"].pop("seats")["type"] == "array"
        and new_schema == old_schema
    )


def test_catalog_schema_validation_matches_table_validation(spark, sample):
    table_violations = (
        fleet.catalog_validation(spark, sample.dir)
        .filter("rule NOT IN ('count', 'repeated')")
        .collect()
    )
    airlines_without_carrier = {
        row["airline"]
        for row in sample.rows("fleet_catalogs")
        if row["carrier"] is None
    }
    expected = {
        (
            code,
            (
                "airline"
                if code in airlines_without_carrier and "carrier" in path
                else path.replace("carrier", "airline")
            ),
            rule,
        )
        for code, path, rule in table_violations
    }
    assert (
        expected
        and {row[:3] for row in fleet.schema_breaches(spark, sample.dir).collect()}
        == expected
    )


def test_validates_catalogs_against_custom_schema(spark, tmp_path):
    aircraft_schema = {
        "properties": {
            "cabin": {
                "properties": {"total_seats": {"type": "integer", "maximum": 900}}
            }
        }
    }
    schema = {
        "required": ["curator"],
        "properties": {"aircraft": {"items": aircraft_schema}},
    }
    files.write_file(tmp_path / "own.json", json.dumps(schema))
    entries = [{"cabin": {"total_seats": count}} for count in (900.0, 901, "many")]
    files.write_file(tmp_path / "catalogs/AA.json", json.dumps({"aircraft": entries}))
    files.write_file(tmp_path / "catalogs/BB.json", "")
    violations_df = schema_checks.check_catalogs(
        spark, f"{tmp_path}/catalogs", str(tmp_path), f"{tmp_path}/own.json"
    )
    assert sorted(row[:3] for row in violations_df.collect()) == [
        ("AA", "aircraft.1.cabin.total_seats", "maximum"),
        ("AA", "aircraft.2.cabin.total_seats", "type"),
        ("AA", "curator", "required"),
        ("BB", "(root)", "bad_json"),
    ]
