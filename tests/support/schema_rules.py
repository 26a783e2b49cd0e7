"""A recursive, pure Python JSON Schema validator, used as a reference for the column expressions."""

import re
from fractions import Fraction
from itertools import combinations

TYPES = {
    "string": str,
    "object": dict,
    "array": list,
    "null": type(None),
    "boolean": bool,
}


def has_type(value, name: str) -> bool:
    if name in TYPES:
        return type(value) is TYPES[name]
    return (
        type(value) is int
        or type(value) is float
        and (name == "number" or value.is_integer())
    )


def same(first, second) -> bool:
    if type(first) is type(second) is list:
        return len(first) == len(second) and all(map(same, first, second))
    if type(first) is type(second) is dict:
        return first.keys() == second.keys() and all(
            same(first[key], second[key]) for key in first
        )
    return first == second and isinstance(first, bool) == isinstance(second, bool)


def search(pattern: str, text: str) -> bool:
    return bool(re.search(re.sub(r"\$$", r"\\Z", pattern), text, re.ASCII))


def resolve_ref(reference: str, root_schema):
    return (
        root_schema
        if reference == "#"
        else root_schema["$defs"][reference.rpartition("/")[2]]
    )


def get_evaluated_keys(
    value: dict | list, schema, root_schema, is_own: bool = True
) -> set:
    """Return the keys or indices the schema evaluates, ignoring its own `unevaluated*` keyword if `is_own`."""
    if isinstance(schema, bool):
        return set()
    if isinstance(value, dict):
        if (
            "additionalProperties" in schema
            or "unevaluatedProperties" in schema
            and not is_own
        ):
            return set(value)
        evaluated = {
            key
            for key in value
            for pattern in schema.get("patternProperties", {})
            if search(pattern, key)
        }
        evaluated |= set(schema.get("properties", {}))
        subschemas = [
            subschema
            for key, subschema in schema.get("dependentSchemas", {}).items()
            if key in value
        ]
    else:
        if "items" in schema or "unevaluatedItems" in schema and not is_own:
            return set(range(len(value)))
        evaluated = {
            index
            for index, item in enumerate(value)
            if not breaches(item, schema.get("contains", False), root_schema)
        }
        evaluated, subschemas = (
            evaluated | set(range(len(schema.get("prefixItems", [])))),
            [],
        )
    subschemas += schema.get("allOf", []) + (
        [resolve_ref(schema["$ref"], root_schema)] if "$ref" in schema else []
    )
    subschemas += [
        branch
        for branch in schema.get("anyOf", []) + schema.get("oneOf", [])
        if not breaches(value, branch, root_schema)
    ]
    if "if" in schema:
        branch_keywords = (
            ["else"] if breaches(value, schema["if"], root_schema) else ["if", "then"]
        )
        subschemas += [schema.get(keyword, True) for keyword in branch_keywords]
    return evaluated.union(
        *(
            get_evaluated_keys(value, subschema, root_schema, is_own=False)
            for subschema in subschemas
        )
    )


def breaches(value, schema, root_schema, path: tuple = ()) -> set[tuple]:
    """Return a (path, keyword) pair for each schema violation in the value."""
    if isinstance(schema, bool):
        return set() if schema else {(path, "false")}

    def is_valid(instance, subschema) -> bool:
        return not breaches(instance, subschema, root_schema)

    checks = {
        "type": lambda names: any(
            has_type(value, name)
            for name in ([names] if isinstance(names, str) else names)
        ),
        "enum": lambda allowed: any(same(value, option) for option in allowed),
        "const": lambda expected: same(value, expected),
        "anyOf": lambda branches: any(is_valid(value, branch) for branch in branches),
        "oneOf": lambda branches: sum(is_valid(value, branch) for branch in branches)
        == 1,
        "not": lambda subschema: not is_valid(value, subschema),
    }
    nested_checks = [(value, subschema, path) for subschema in schema.get("allOf", [])]
    if "$ref" in schema:
        nested_checks.append((value, resolve_ref(schema["$ref"], root_schema), path))
    if "if" in schema:
        nested_checks.append(
            (
                value,
                schema.get("then" if is_valid(value, schema["if"]) else "else", True),
                path,
            )
        )
    if suffix := {str: "Length", list: "Items", dict: "Properties"}.get(type(value)):
        checks |= {
            f"min{suffix}": lambda limit: len(value) >= limit,
            f"max{suffix}": lambda limit: len(value) <= limit,
        }
    if has_type(value, "number"):
        checks |= {
            "minimum": lambda bound: value >= bound,
            "exclusiveMinimum": lambda bound: value > bound,
        }
        checks |= {
            "maximum": lambda bound: value <= bound,
            "exclusiveMaximum": lambda bound: value < bound,
        }
        checks["multipleOf"] = (
            lambda divisor: Fraction(repr(value)) % Fraction(repr(divisor)) == 0
        )
    elif isinstance(value, str):
        checks["pattern"] = lambda pattern: search(pattern, value)
    elif isinstance(value, list):
        checks["uniqueItems"] = lambda enabled: not (
            enabled and any(same(*pair) for pair in combinations(value, 2))
        )
        if "contains" in schema:
            match_count = sum(is_valid(item, schema["contains"]) for item in value)
            checks["contains"] = lambda _: match_count or schema.get("minContains") == 0
            checks |= {
                "minContains": lambda limit: match_count >= limit,
                "maxContains": lambda limit: match_count <= limit,
            }
        if "unevaluatedItems" in schema:
            unevaluated = set(range(len(value))) - get_evaluated_keys(
                value, schema, root_schema
            )
            nested_checks += [
                (value[index], schema["unevaluatedItems"], (*path, str(index)))
                for index in unevaluated
            ]
        item_schemas = [
            *schema.get("prefixItems", []),
            *len(value) * [schema.get("items", True)],
        ]
        nested_checks += [
            (item, item_schemas[index], (*path, str(index)))
            for index, item in enumerate(value)
        ]
    elif isinstance(value, dict):
        checks["required"] = lambda names: set(names) <= set(value)
        checks["dependentRequired"] = lambda dependencies: all(
            set(dependencies.get(key, [])) <= set(value) for key in value
        )
        checks["propertyNames"] = lambda subschema: all(
            is_valid(key, subschema) for key in value
        )
        nested_checks += [
            (value, subschema, path)
            for key, subschema in schema.get("dependentSchemas", {}).items()
            if key in value
        ]
        if (unevaluated_schema := schema.get("unevaluatedProperties", True)) is False:
            checks["unevaluatedProperties"] = lambda _: set(
                value
            ) <= get_evaluated_keys(value, schema, root_schema)
        elif unevaluated_schema is not True:
            nested_checks += [
                (value[key], unevaluated_schema, (*path, key))
                for key in set(value) - get_evaluated_keys(value, schema, root_schema)
            ]
        for key, member in value.items():
            subschemas = [
                subschema
                for pattern, subschema in schema.get("patternProperties", {}).items()
                if search(pattern, key)
            ]
            subschemas += [
                subschema
                for name, subschema in schema.get("properties", {}).items()
                if name == key
            ]
            if not subschemas and schema.get("additionalProperties") is False:
                checks["additionalProperties"] = bool
            else:
                nested_checks += [
                    (member, subschema, (*path, key))
                    for subschema in subschemas
                    or [schema.get("additionalProperties", True)]
                ]
    violations = {
        (path, keyword)
        for keyword, check in checks.items()
        if keyword in schema and not check(schema[keyword])
    }
    return violations.union(
        *(
            breaches(instance, subschema, root_schema, instance_path)
            for instance, subschema, instance_path in nested_checks
        )
    )
