"""Default submission schema, for stores that declare their tags in a table and have no JSON Schema document."""

from collections.abc import Mapping
from copy import deepcopy
from typing import Any

from aeroledger.functions.json_references import collect_applicable_schemas
from aeroledger.functions.json_schema import DIALECT, TYPE_TESTS, Rules
from aeroledger.functions.times import DATE_PATTERN
from aeroledger.schemas import IDENTIFIER_KEYS

# Record fields other than `tags`. All are strings, with these additional constraints.
STRING_KEYS = {
    "registration_number": {"minLength": 1},
    "transponder_code_hex": {"pattern": "^[0-9A-F]{6}$"},
    "airframe_id": {"minLength": 1},
    "contributor_uuid": {},
    "contributor_name": {"maxLength": 150},
    "creation_timestamp": {},
    "start_date": {"pattern": f"^{DATE_PATTERN}$"},
    "end_date": {"pattern": f"^{DATE_PATTERN}$"},
}

# Pattern for valid tag names, and the maximum array or object size for undeclared tags.
TAG_NAME = "[a-z][a-z0-9_]{0,63}"
MAX_UNDECLARED_ENTRIES = 50


def build_submission_schema(tag_types: Mapping[str, str]) -> dict[str, Any]:
    """Build the JSON Schema for a record with an identifier, no unknown keys, and flat tags of the given types."""
    size_limits = dict.fromkeys(("maxItems", "maxProperties"), MAX_UNDECLARED_ENTRIES)
    tags_schema = {
        "type": "object",
        "propertyNames": {"pattern": f"^{TAG_NAME}$"},
        "properties": {
            name: _build_tag_schema(json_type)
            for name, json_type in sorted(tag_types.items())
        },
        "additionalProperties": _build_scalar_item_rules("array")
        | _build_scalar_item_rules("object")
        | size_limits,
    }
    return {
        "$schema": DIALECT,
        "type": "object",
        "anyOf": [{"required": [key]} for key in IDENTIFIER_KEYS],
        "properties": {
            key: {"type": "string"} | constraints
            for key, constraints in STRING_KEYS.items()
        }
        | {"tags": tags_schema},
        "additionalProperties": False,
    }


def get_declared_types(schema: Rules) -> dict[str, str]:
    """Return each declared tag's type: the first non-null type listed, defaulting to string.

    Resolves `$ref` and `allOf` for the record, its `tags` object and each individual tag.
    """
    property_maps = [
        subschema.get("properties", {}) for subschema in _find_tag_schemas(schema)
    ]

    def get_primary_type(name: str) -> str:
        subschemas = collect_applicable_schemas(
            schema, *(properties.get(name) for properties in property_maps)
        )
        type_spec = next(
            (subschema["type"] for subschema in subschemas if "type" in subschema),
            "string",
        )
        return (
            type_spec
            if isinstance(type_spec, str)
            else min(type_spec, key=lambda json_type: json_type == "null")
        )

    return {
        name: get_primary_type(name)
        for properties in property_maps
        for name in properties
    }


def with_tag_types(
    schema: Mapping[str, Any], tag_types: Mapping[str, str]
) -> dict[str, Any]:
    """Return a copy of the schema declaring exactly these tags. Tags whose type is unchanged keep their constraints.

    New or retyped tags are declared in every subschema with `additionalProperties`, which then no longer applies to them.
    """
    updated_schema = deepcopy(dict(schema))
    unchanged_tags = {
        name for name, _ in get_declared_types(schema).items() & tag_types.items()
    }
    subschemas = _find_tag_schemas(updated_schema) or [
        updated_schema.setdefault("properties", {}).setdefault("tags", {})
    ]
    target_indices = [
        index
        for index, subschema in enumerate(subschemas)
        if "additionalProperties" in subschema
    ] or [0]
    for index, subschema in enumerate(subschemas):
        properties = {
            name: tag_schema
            for name, tag_schema in subschema.get("properties", {}).items()
            if name in unchanged_tags
        }
        if index in target_indices:
            properties |= {
                name: _build_tag_schema(tag_types[name])
                for name in tag_types.keys() - unchanged_tags
            }
        if index in target_indices or "properties" in subschema:
            subschema["properties"] = dict(sorted(properties.items()))
    return updated_schema


def _find_tag_schemas(schema: Rules) -> list[dict]:
    """Return all subschemas that apply unconditionally to a record's `tags`."""
    return collect_applicable_schemas(
        schema,
        *(
            subschema.get("properties", {}).get("tags")
            for subschema in collect_applicable_schemas(schema, schema)
        ),
    )


def _build_tag_schema(json_type: str) -> Rules:
    """Build the schema for a tag of the given type. An unknown JSON type yields `False`, which rejects every value."""
    return json_type in TYPE_TESTS and {"type": json_type} | _build_scalar_item_rules(
        json_type
    )


def _build_scalar_item_rules(json_type: str) -> dict[str, Rules]:
    keyword = {"array": "items", "object": "additionalProperties"}.get(json_type)
    return (
        {keyword: {"type": ["string", "number", "boolean", "null"]}} if keyword else {}
    )
