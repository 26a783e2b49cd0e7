"""Resolve JSON Schema references to anchors, to subschemas with their own `$id`, and to other files.

`bundle_schema` rewrites all of them as JSON Pointers within a single document, which is the form that `JsonSchema`
compiles. The bundled document is self-contained, so later schema versions derived from it can be stored anywhere.
"""

import posixpath
from collections.abc import Callable, Iterator, Mapping
from copy import deepcopy
from typing import NamedTuple
from urllib.parse import quote, unquote, urljoin, urlsplit

from aeroledger.functions.json_schema import (
    DIALECT,
    Rules,
    UnsupportedSchema,
    resolve_pointer,
)

type _Steps = tuple[str, ...]

# Keywords whose value is a schema, a list of schemas, or a map of schemas. All other keywords hold plain data.
_SINGLE_SCHEMA_KEYWORDS = """
    not if then else items contains unevaluatedItems additionalProperties unevaluatedProperties propertyNames
""".split()
_SCHEMA_LIST_KEYWORDS = ["allOf", "anyOf", "oneOf", "prefixItems"]
_SCHEMA_MAP_KEYWORDS = [
    "properties",
    "patternProperties",
    "dependentSchemas",
    "$defs",
    "definitions",
]


class _Reference(NamedTuple):
    """A parsed `$ref`, with the schema that contains it (`rules`) and that schema's source `file`."""

    rules: dict
    file: str
    address: str
    uri: str
    fragment: str


def bundle_schema(path: str, read_schema: Callable[[str], Rules]) -> Rules:
    """Load the schema at the absolute `path` and embed all transitively referenced files under its `$defs`.

    Only relative references are loaded. They are resolved against the referencing file, and each file is read once.
    Remote schemas are never fetched, so an absolute reference must match the `$id` of a loaded schema. A document that
    contains only internal JSON Pointers is returned unchanged.
    """
    return _SchemaBundle(path, read_schema).document


def collect_applicable_schemas(document: Rules, *schemas: Rules | None) -> list[dict]:
    """Return the given subschemas of a bundled document, plus all that apply with them through `$ref` and `allOf`."""
    applicable, queue = [], list(schemas)
    for schema in queue:
        if isinstance(schema, Mapping) and not any(
            schema is seen for seen in applicable
        ):
            applicable.append(schema)
            queue += (
                [resolve_pointer(document, schema["$ref"])] if "$ref" in schema else []
            )
            queue += schema.get("allOf", [])
    return applicable


class _SchemaBundle:
    """Bundles schema files into one `document`, tracking the location of each file, resource and anchor within it."""

    def __init__(self, path: str, read_schema: Callable[[str], Rules]) -> None:
        self.document = deepcopy(read_schema(path))
        self._files: dict[str, _Steps] = {path: ()}
        self._resources: dict[str, _Steps] = {f"file://{quote(path)}": ()}
        self._anchors: dict[tuple[_Steps, str], _Steps] = {}
        self._schemas: set[_Steps] = set()
        self._references: list[_Reference] = []
        self._index(self.document, (), f"file://{quote(path)}", path)

        # The list grows during iteration, as each newly embedded file appends its own references.
        for reference in self._references:
            is_relative = not (
                urlsplit(reference.address).scheme or reference.address.startswith("/")
            )
            if is_relative and reference.uri not in self._resources:
                file = posixpath.normpath(
                    f"{reference.file}/../{unquote(reference.address)}"
                )
                if file not in self._files:
                    self._embed(deepcopy(read_schema(file)), file, reference.uri)
                self._resources[reference.uri] = self._files[file]
        for reference in self._references:
            reference.rules["$ref"] = self._pointer(reference)

    def _embed(self, schema: Rules, file: str, uri: str) -> None:
        if isinstance(schema, dict) and schema.pop("$schema", DIALECT) not in (
            DIALECT,
            f"{DIALECT}#",
        ):
            raise UnsupportedSchema(f"{file} is written in another dialect")
        definitions = self.document.setdefault("$defs", {})
        name = posixpath.basename(file)
        while name in definitions:
            name += "_"
        definitions[name] = schema
        self._files[file] = self._resources[uri] = ("$defs", name)
        self._index(schema, ("$defs", name), uri, file)

    def _index(self, schema: Rules, location: _Steps, base_uri: str, file: str) -> None:
        """Recursively index IDs, anchors and references, removing the anchors and nested IDs that pointers replace."""
        self._schemas.add(location)
        if not isinstance(schema, dict):
            return
        if isinstance(schema_id := schema.get("$id"), str):
            base_uri = urljoin(base_uri, schema_id.removesuffix("#"))
            if self._resources.setdefault(base_uri, location) != location:
                raise UnsupportedSchema(f"two schemas have the $id {schema_id}")
            if location:
                del schema["$id"]
        if isinstance(anchor := schema.get("$anchor"), str):
            if (
                self._anchors.setdefault((self._resources[base_uri], anchor), location)
                != location
            ):
                raise UnsupportedSchema(f"{file} has the anchor {anchor} twice")
            del schema["$anchor"]
        if isinstance(schema.get("$ref"), str):
            address, _, fragment = schema["$ref"].partition("#")
            self._references.append(
                _Reference(
                    schema, file, address, urljoin(base_uri, address), unquote(fragment)
                )
            )
        for relative_location, subschema in _iter_subschemas(schema):
            self._index(subschema, location + relative_location, base_uri, file)

    def _pointer(self, reference: _Reference) -> str:
        resource_root, (anchor, *tokens) = self._resources.get(
            reference.uri
        ), reference.fragment.split("/")
        if resource_root == () and not (reference.address or anchor):
            return reference.rules["$ref"]
        if anchor or resource_root is None:
            location = self._anchors.get((resource_root, reference.fragment))
        else:
            location = resource_root + tuple(
                token.replace("~1", "/").replace("~0", "~") for token in tokens
            )
        if location not in self._schemas:
            raise UnsupportedSchema(
                f"the reference {reference.rules['$ref']} in {reference.file} leads to no schema"
            )
        return "/".join(
            [
                "#",
                *(
                    quote(token.replace("~", "~0").replace("/", "~1"), safe="$")
                    for token in location
                ),
            ]
        )


def _iter_subschemas(schema: dict) -> Iterator[tuple[_Steps, Rules]]:
    for keyword, value in schema.items():
        if keyword in _SINGLE_SCHEMA_KEYWORDS:
            yield (keyword,), value
        elif keyword in _SCHEMA_LIST_KEYWORDS and isinstance(value, list):
            yield from (
                ((keyword, str(index)), subschema)
                for index, subschema in enumerate(value)
            )
        elif keyword in _SCHEMA_MAP_KEYWORDS and isinstance(value, dict):
            yield from (
                ((keyword, name), subschema) for name, subschema in value.items()
            )
