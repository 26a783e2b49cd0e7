"""Tests for schemas that use $anchor and $id or span multiple files. All schemas, URIs and records are synthetic."""

import json
from pathlib import Path

import pytest

from aeroledger.community.schema import get_declared_types, build_submission_schema
from aeroledger.functions.json_references import bundle_schema
from aeroledger.functions.json_schema import DIALECT, UnsupportedSchema
from aeroledger.plans import community_store, schema_checks
from aeroledger.sources.schema_documents import read_schema_document
from tests.support import files
from tests.test_json_schema import collect_violations

MAIN_SCHEMA_PATH = "/schemas/own/main.json"


def bundle(main: dict, external_schemas: dict | None = None):
    """Bundle in-memory schemas, failing if a file is read twice or was not provided."""
    return bundle_schema(
        MAIN_SCHEMA_PATH, ({MAIN_SCHEMA_PATH: main} | (external_schemas or {})).pop
    )


def test_schema_with_only_local_json_pointers_is_unchanged():
    base_schema = {
        "const": {"$ref": "no.json", "$anchor": "a"},
        "properties": {"$ref": {"$ref": "#/$defs/a%20b"}},
    }
    for document in (
        build_submission_schema({"wifi": "string"}),
        base_schema | {"$id": "urn:own", "$defs": {"a b": True}},
        True,
    ):
        assert bundle(document) == document


def test_each_reference_is_resolved_within_its_own_file_or_resource(spark):
    anchor = {"$anchor": "code"}
    embedded_schema = {
        "$id": "urn:inner",
        "$defs": {"x": anchor | {"const": 3}},
        "$ref": "#code",
    }
    targets = {
        "own": "#code",
        "embedded": "urn:inner",
        "beside": "codes.json#code",
        "above": "../all%20teams/codes.json",
        "by_id": "https://example.org/codes#/$defs/a~1b%25",
    }
    main = {
        "$id": "https://example.org/schemas/main.json",
        "$defs": {"x": anchor | {"type": "string"}, "codes.json": embedded_schema},
        "properties": {
            key: {"$ref": target} for key, target in reversed(targets.items())
        },
    }
    shared_schema = {
        "$id": "https://example.org/codes",
        "$defs": {"x": {"minimum": 2}, "a/b%": {"multipleOf": 3}},
    }
    external_schemas = {
        "/schemas/own/codes.json": {
            "$schema": DIALECT,
            "$defs": {"x": anchor | {"maximum": 0}},
        },
        "/schemas/all teams/codes.json": shared_schema | {"$ref": "#/$defs/x"},
    }
    document = bundle(main, external_schemas)
    valid_record = {"own": "a", "embedded": 3, "beside": 0, "above": 2, "by_id": 6}
    expected_violations = {
        ((key,), keyword)
        for key, keyword in zip(
            targets, ["type", "const", "maximum", "minimum", "multipleOf"]
        )
    }
    assert collect_violations(
        spark, [document], [valid_record, dict.fromkeys(valid_record, 1)]
    ) == [[set()], [expected_violations]]
    assert bundle(document) == document


def test_supports_circular_references_between_files(spark):
    part_schema = {
        "required": ["number"],
        "properties": {"assembly": {"$ref": "main.json"}},
    }
    document = bundle(
        {"items": {"$ref": "part.json"}}, {"/schemas/own/part.json": part_schema}
    )
    instance = [{"number": 1, "assembly": [{"number": 2, "assembly": [{}]}]}]
    assert collect_violations(spark, [document], [instance]) == [
        [{(("0", "assembly", "0", "assembly", "0"), "required")}]
    ]


@pytest.mark.parametrize(
    "main",
    [
        {"$ref": "#absent"},
        {"$ref": "https://example.org/unknown.json"},
        {"$ref": "/schemas/own/other.json"},
        {"$ref": "other.json#/const"},
        {"$ref": "other.json#mine", "$anchor": "mine"},
        {"$ref": "old.json#/definitions/a"},
        {"allOf": [{"$anchor": "twice"}, {"$anchor": "twice"}]},
        {"allOf": [{"$id": "twice"}, {"$id": "twice"}]},
    ],
    ids=json.dumps,
)
def test_rejects_unresolvable_ambiguous_or_remote_references(main):
    draft4_schema = {
        "$schema": "http://json-schema.org/draft-04/schema#",
        "definitions": {"a": True},
    }
    with pytest.raises(UnsupportedSchema):
        bundle(
            main,
            {
                "/schemas/own/other.json": {"const": {"type": "string"}},
                "/schemas/own/old.json": draft4_schema,
            },
        )


@pytest.fixture
def split_schema(tmp_path) -> Path:
    """Return a directory with one schema version whose tags and tag types are defined in separate files."""
    tag_schemas = {
        "seats": {"$ref": "values.json#count"},
        "wifi": {"enum": ["yes"]},
        "unused": {"type": "number"},
    }
    documents = {
        "own/submission.v1.schema.json": {
            "allOf": [{"properties": {"tags": {"$ref": "../common/tags.json"}}}]
        },
        "common/tags.json": {"properties": tag_schemas, "additionalProperties": False},
        "common/values.json": {
            "$defs": {
                "count": {"$anchor": "count", "type": ["null", "integer"], "minimum": 1}
            }
        },
    }
    for name, document in documents.items():
        files.write_file(tmp_path / name, json.dumps(document))
    return tmp_path / "own"


def test_tag_types_are_resolved_through_references(spark, split_schema):
    declared_types = get_declared_types(read_schema_document(spark, str(split_schema)))
    assert declared_types == {"seats": "integer", "wifi": "string", "unused": "number"}


def test_next_version_of_split_schema_is_self_contained_and_preserves_constraints(
    spark, split_schema, tmp_path
):
    store_dir = f"{tmp_path}/store"
    output_dir = f"{tmp_path}/else/where"
    files.write_file(
        tmp_path / "store/one.json",
        json.dumps({"tags": {"seats": 0, "wifi": "no", "livery": "retro"}}),
    )

    def get_violation_paths(schema_dir: str) -> list[str]:
        return sorted(
            row.path
            for row in schema_checks.check_submissions(
                spark, store_dir, schema_dir, output_dir
            ).collect()
        )

    violations_before = get_violation_paths(str(split_schema))
    for _ in range(2):
        community_store.update_definitions(
            spark, store_dir, str(split_schema), output_dir
        )
    (schema_file,) = Path(output_dir).glob("*.json")
    assert get_declared_types(json.loads(schema_file.read_text())) == {
        "livery": "string",
        "seats": "integer",
        "wifi": "string",
    }
    assert len(violations_before) == 3 and get_violation_paths(output_dir) == [
        "tags.seats",
        "tags.wifi",
    ]


def test_missing_referenced_file_error_includes_filename(spark, tmp_path):
    files.write_file(tmp_path / "main.json", json.dumps({"$ref": "lost.json"}))
    with pytest.raises(FileNotFoundError, match="lost.json"):
        read_schema_document(spark, f"{tmp_path}/main.json")
