"""Validate catalog documents against a JSON Schema. The default schema is generated from the library's own rules."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from aeroledger import schemas
from aeroledger.fleet import catalogs
from aeroledger.functions.evaluation import pushdown_barrier, select_nested
from aeroledger.functions.json_schema import DIALECT, JsonSchema
from aeroledger.functions.json_values import to_labelled_json

_JSON_TYPES = {
    "string": "string",
    "date": "string",
    "integer": "integer",
    "boolean": "boolean",
}

# Required, enum and untyped fields, identified by dotted path without array indices.
_REQUIRED_PATHS = {
    "carrier",
    "aircraft.registration",
    *catalogs.REQUIRED_CATALOG_FIELDS,
    *(f"aircraft.history.{name}" for name in catalogs.REQUIRED_HISTORY_FIELDS),
}
_ALLOWED_VALUES = {
    f"aircraft.{path}": values for path, values in catalogs.ALLOWED_ENTRY_VALUES.items()
}
_ALLOWED_VALUES["aircraft.history.source"] = catalogs.HISTORY_SOURCES
_UNTYPED_PATHS = ("aircraft.history.old_value", "aircraft.history.new_value")


def build_catalog_schema() -> dict[str, Any]:
    """Build the JSON Schema for a catalog. Optional fields are nullable, and unknown keys are allowed."""
    fields = [
        field
        for field in StructType.fromDDL(schemas.FLEET_CATALOGS)
        if field.name != "airline"
    ]
    return {"$schema": DIALECT} | _build_field_schema(
        StructType(fields), "", is_required=True
    )


def find_schema_violations(documents: DataFrame, schema: JsonSchema) -> DataFrame:
    """Return the violations in each airline's JSON `text`, with the field's dotted `path`, `keyword` and `message`.

    Invalid JSON yields a single 'bad_json' violation.
    """
    bad_json_sql = "array(struct(array() AS path, 'bad_json' AS keyword, NULL AS member, 'is not JSON' AS message))"
    violations_sql = (
        f"inline(IF(document IS NULL, {bad_json_sql}, {schema.breaches('document')}))"
    )
    path_sql = "IF(size(path) = 0 AND member IS NULL, '(root)', concat_ws('.', path, member)) AS path"
    violations = select_nested(
        documents.withColumn("document", pushdown_barrier(to_labelled_json("text"))),
        "airline",
        violations_sql,
    )
    return violations.selectExpr("airline", path_sql, "keyword", "message")


def _build_field_schema(
    data_type: DataType, path: str, is_required: bool
) -> dict[str, Any]:
    if path in _UNTYPED_PATHS:
        return {}
    if isinstance(data_type, StructType):
        field_schema = {"type": "object", "properties": {}, "required": []}
        for field in data_type:
            # JSON documents store the `carrier` field under the key `airline`.
            child_path = f"{path}.{field.name}".lstrip(".")
            key = "airline" if field.name == "carrier" else field.name
            field_schema["properties"][key] = _build_field_schema(
                field.dataType, child_path, child_path in _REQUIRED_PATHS
            )
            field_schema["required"] += [key] if child_path in _REQUIRED_PATHS else []
    elif isinstance(data_type, ArrayType):
        field_schema = {
            "type": "array",
            "items": _build_field_schema(data_type.elementType, path, is_required=True),
        }
    else:
        field_schema = {"type": _JSON_TYPES[data_type.typeName()]}
    if path in catalogs.CATALOG_PATTERNS:
        field_schema["pattern"] = f"^{catalogs.CATALOG_PATTERNS[path]}$"
    if path in _ALLOWED_VALUES:
        field_schema["enum"] = [*_ALLOWED_VALUES[path], None]
    return (
        field_schema
        if is_required
        else field_schema | {"type": [field_schema["type"], "null"]}
    )
