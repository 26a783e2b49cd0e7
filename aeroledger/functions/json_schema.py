"""Validate JSON values against a JSON Schema (2020-12) document by compiling it to a single column expression.

The expression runs in the JVM on labelled values (see `json_values`), parses each container at most once, and needs no
join. It returns an array of violations, each with these fields:

    path       the keys and array indexes that lead to the invalid value
    keyword    the schema keyword that failed
    member     the missing, disallowed or invalid key; the path then points to its parent object
    message    a human-readable error message

`format` and the other annotations are not enforced. To avoid silently skipping a constraint, a schema is rejected if it
contains an unknown keyword, a malformed keyword, or an external `$ref`. Anchors and references to other files are
resolved beforehand by `json_references`.

A recursive `$ref` compiles to a loop that validates one nesting level at a time, to any depth. The cycle must descend
into the value and must not pass through a keyword that needs an immediate result, such as `anyOf`, `not` or `contains`.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import unquote

from aeroledger.functions.evaluation import worklist_loop_sql, let
from aeroledger.functions.json_equality import (
    IS_NUMBER_SQL,
    canonicalize_json,
    is_multiple,
)
from aeroledger.functions.json_folding import refold_json
from aeroledger.functions.json_values import (
    NULL,
    STRING_LABEL,
    elements_sql,
    labelled_object_sql,
    members_sql,
)
from aeroledger.functions.patterns import to_java_regex
from aeroledger.functions.text import sql_string

DIALECT = "https://json-schema.org/draft/2020-12/schema"

VIOLATIONS_TYPE = "array<struct<path: array<string>, keyword: string, member: string, message: string>>"

type Rules = Mapping[str, Any] | bool

_NO_VIOLATIONS = "array()"

# SQL predicates for the JSON type of a labelled value. A number with a zero fractional part is also an integer.
TYPE_TESTS = {
    "string": f"startswith({{0}}, '{STRING_LABEL}')",
    "object": "startswith({0}, '{{')",
    "array": "startswith({0}, '[')",
    "null": f"{{0}} = '{NULL}'",
    "boolean": "{0} IN ('true:', 'false:')",
    "number": IS_NUMBER_SQL,
    "integer": IS_NUMBER_SQL
    + " AND ({0} NOT RLIKE '[.eE]' OR try_cast(btrim({0}, ':') AS double) % 1 = 0)",
}

# Size and range keywords: the unit (sizes only), the operator that detects a violation, and the message template.
_SIZE_LIMITS = {
    "minLength": ("characters", "<", "has fewer than {} characters"),
    "maxLength": ("characters", ">", "has more than {} characters"),
    "minItems": ("items", "<", "has fewer than {} items"),
    "maxItems": ("items", ">", "has more than {} items"),
    "minProperties": ("keys", "<", "has fewer than {} keys"),
    "maxProperties": ("keys", ">", "has more than {} keys"),
}
_NUMERIC_BOUNDS = {
    "minimum": ("<", "is less than {}"),
    "maximum": (">", "is greater than {}"),
    "exclusiveMinimum": ("<=", "is not greater than {}"),
    "exclusiveMaximum": (">=", "is not less than {}"),
}

_ANNOTATION_KEYWORDS = """
    $comment title description default examples deprecated readOnly writeOnly format
    contentEncoding contentMediaType contentSchema
""".split()


def _is_string(argument: Any) -> bool:
    return isinstance(argument, str)


def _is_string_list(argument: Any) -> bool:
    return isinstance(argument, list) and all(map(_is_string, argument))


def _is_non_negative_integer(argument: Any) -> bool:
    return type(argument) in (int, float) and argument >= 0 and argument % 1 == 0


def _as_list(argument: Any) -> list:
    return argument if isinstance(argument, list) else [argument]


# Maps each supported keyword to a validator for its argument. Subschemas are validated when they are compiled.
_KEYWORD_VALIDATORS: dict[str, Callable[[Any], Any]] = {
    **dict.fromkeys(
        [*_ANNOTATION_KEYWORDS, "const", "not", "if", "then", "else"], lambda _: True
    ),
    **dict.fromkeys(
        ["items", "contains", "additionalProperties", "propertyNames"], lambda _: True
    ),
    **dict.fromkeys(["unevaluatedItems", "unevaluatedProperties"], lambda _: True),
    **dict.fromkeys(
        ["properties", "patternProperties", "$defs", "definitions"],
        lambda arg: isinstance(arg, dict),
    ),
    **dict.fromkeys(
        ["allOf", "anyOf", "oneOf", "prefixItems"],
        lambda arg: isinstance(arg, list) and arg,
    ),
    **dict.fromkeys(["$id", "$ref", "pattern"], _is_string),
    **dict.fromkeys(
        [*_SIZE_LIMITS, "minContains", "maxContains"], _is_non_negative_integer
    ),
    **dict.fromkeys(_NUMERIC_BOUNDS, lambda arg: type(arg) in (int, float)),
    "$schema": lambda arg: arg in (DIALECT, f"{DIALECT}#"),
    "type": lambda arg: arg
    and _is_string_list(_as_list(arg))
    and set(_as_list(arg)) <= set(TYPE_TESTS),
    "enum": lambda arg: isinstance(arg, list),
    "required": _is_string_list,
    "dependentRequired": lambda arg: isinstance(arg, dict)
    and all(map(_is_string_list, arg.values())),
    "dependentSchemas": lambda arg: isinstance(arg, dict),
    "uniqueItems": lambda arg: isinstance(arg, bool),
    "multipleOf": lambda arg: type(arg) in (int, float) and 0 < arg < math.inf,
}


class UnsupportedSchema(ValueError):
    """Raised when a schema contains a constraint that cannot be enforced."""


@dataclass(frozen=True)
class _Place:
    """The validation context of a value: the SQL for each `path` segment and the `references` followed so far.

    Two subsets of those references must not recur: `entered` holds the ones followed at the current value, and `sealed`
    holds the ones followed before reaching a keyword that needs an immediate result.
    """

    path: tuple[str, ...] = ()
    references: tuple[str, ...] = ()
    entered: tuple[str, ...] = ()
    sealed: tuple[str, ...] = ()

    def name(self, prefix: str = "value") -> str:
        """Return the SQL variable name for the labelled value, its `members`, `elements`, current `key` or `index`."""
        return f"{prefix}_{len(self.path)}"

    def below(self, segment: str) -> "_Place":
        return replace(self, path=(*self.path, segment), entered=())

    def has(self, key: str) -> str:
        return f"map_contains_key({self.name('members')}, {sql_string(key)})"

    def breach(
        self, condition: str, keyword: str, message: str, member: str = "string(NULL)"
    ) -> str:
        """Return SQL for an array with one violation if `condition` is true, or an empty array if false or null."""
        fields = f"'path', array({', '.join(self.path)}), 'keyword', '{keyword}', 'member', {member}"
        return f"IF({condition}, array(named_struct({fields}, 'message', {message})), {_NO_VIOLATIONS})"


class JsonSchema:
    """A JSON Schema `document` compiled to SQL. Raises UnsupportedSchema if it cannot be fully enforced.

    The public methods take and return SQL expressions intended for use with `select_nested`.
    """

    def __init__(self, document: Rules) -> None:
        self.document = document
        self._checks = self._check(document, _Place())

    def breaches(self, value: str) -> str:
        """Return SQL for the schema violations of a labelled value. SQL null has no violations."""
        checks = f"IF({_Place().name()} IS NULL, {_NO_VIOLATIONS}, {self._checks})"
        return f"CAST({_bind_checks(_Place(), value, checks)} AS {VIOLATIONS_TYPE})"

    def record_breaches(self, record: str) -> str:
        """Return SQL for the violations of a `with_json_records` record. A non-object gets only a type violation."""
        type_violation = _Place().breach("true", "type", "'is not of type object'")
        # Only recursive `$ref` loops reparse the record's text; other checks just need to know that it is an object.
        text = labelled_object_sql(record) if "'$ref'" in self._checks else "'{}'"
        checks = _bind_checks(_Place(), text, self._checks, record)
        return f"CAST(IF({record} IS NULL, {type_violation}, {checks}) AS {VIOLATIONS_TYPE})"

    def _check(self, schema: Rules, ctx: _Place) -> str:
        if isinstance(schema, bool):
            return (
                _NO_VIOLATIONS
                if schema
                else ctx.breach("true", "false", "'is not allowed'")
            )
        if not isinstance(schema, Mapping):
            raise UnsupportedSchema(f"{schema!r} is not a schema")
        for keyword, argument in schema.items():
            is_nested_id = keyword == "$id" and schema is not self.document
            if (
                is_nested_id
                or keyword not in _KEYWORD_VALIDATORS
                or not _KEYWORD_VALIDATORS[keyword](argument)
            ):
                raise UnsupportedSchema(
                    f"cannot check {json.dumps({keyword: argument})}"
                )
        builders = (
            self._of_value,
            self._of_elements,
            self._of_members,
            self._of_branches,
        )
        return _concat_checks(
            check for builder in builders for check in builder(schema, ctx)
        )

    def _verdict(self, schema: Rules, ctx: _Place) -> str:
        """Compile `schema` for a keyword that needs an immediate result and so cannot defer to an enclosing loop."""
        return self._check(schema, replace(ctx, sealed=ctx.references))

    def _fits(self, schema: Rules, ctx: _Place) -> str:
        return f"size({self._verdict(schema, ctx)}) = 0"

    def _of_value(self, schema: Mapping[str, Any], ctx: _Place) -> Iterator[str]:
        value = ctx.name()
        text = f"IF({TYPE_TESTS['string'].format(value)}, substr({value}, 2), NULL)"
        sizes = {
            "characters": f"length({text})",
            "items": f"array_size({ctx.name('elements')})",
            "keys": f"array_size(map_keys({ctx.name('members')}))",
        }
        for keyword, argument in schema.items():
            if keyword == "type":
                is_invalid = " AND ".join(
                    f"NOT ({TYPE_TESTS[kind].format(value)})"
                    for kind in _as_list(argument)
                )
                message = f"is not of type {' or '.join(_as_list(argument))}"
            elif keyword in ("enum", "const"):
                allowed = argument if keyword == "enum" else [argument]
                is_invalid = f"NOT ({self._is_one_of(allowed, ctx)})"
                message = f"is none of {json.dumps(allowed)}"
            elif keyword == "pattern":
                is_invalid = f"{text} NOT RLIKE {_pattern_to_sql(argument)}"
                message = f"does not match {argument}"
            elif keyword in _SIZE_LIMITS:
                unit, operator, template = _SIZE_LIMITS[keyword]
                is_invalid = f"{sizes[unit]} {operator} {int(argument)}"
                message = template.format(argument)
            elif keyword in _NUMERIC_BOUNDS:
                operator, template = _NUMERIC_BOUNDS[keyword]
                is_invalid = _compare_number_sql(value, operator, argument)
                message = template.format(argument)
            elif keyword == "multipleOf":
                is_invalid = f"NOT {_multiple_of_sql(value, argument)}"
                message = f"is not a multiple of {argument}"
            elif keyword == "uniqueItems" and argument:
                canonical = f"transform({ctx.name('elements')}, item -> {canonicalize_json('item')})"
                is_invalid = (
                    f"array_size(array_distinct({canonical})) < {sizes['items']}"
                )
                message = "has an item twice"
            else:
                continue
            yield ctx.breach(is_invalid, keyword, sql_string(message))

    def _of_elements(self, schema: Mapping[str, Any], ctx: _Place) -> Iterator[str]:
        elements = ctx.name("elements")
        index = ctx.name("index")
        child = ctx.below(f"string({index})")

        def map_elements(checks: str) -> str:
            return f"transform({elements}, ({child.name()}, {index}) -> {_bind_checks(child, child.name(), checks)})"

        prefix_cases = {
            f"{index} = {i}": self._check(subschema, child)
            for i, subschema in enumerate(schema.get("prefixItems", []))
        }
        if (
            checks := _case_when_sql(
                prefix_cases, self._check(schema.get("items", True), child)
            )
        ) != _NO_VIOLATIONS:
            yield f"coalesce(flatten({map_elements(checks)}), {_NO_VIOLATIONS})"
        if "contains" in schema:
            min_count = int(schema.get("minContains", 1))
            max_count = schema.get("maxContains")
            limits = [("contains", f"< {min(min_count, 1)}", "no item")]
            limits += (
                [("minContains", f"< {min_count}", f"fewer than {min_count} items")]
                if "minContains" in schema
                else []
            )
            limits += (
                [("maxContains", f"> {int(max_count)}", f"more than {max_count} items")]
                if max_count is not None
                else []
            )
            violations = (
                ctx.breach(
                    f"fitting {comparison}",
                    keyword,
                    f"'has {amount} of the required form'",
                )
                for keyword, comparison, amount in limits
            )
            match_count = f"array_size(filter({map_elements(self._fits(schema['contains'], child))}, fits -> fits))"
            yield let("fitting", match_count, _concat_checks(violations))
        if "unevaluatedItems" in schema:
            unevaluated_checks = self._check(schema["unevaluatedItems"], child)
            checks = _case_when_sql(
                {self._is_evaluated(schema, ctx, "unevaluatedItems"): _NO_VIOLATIONS},
                unevaluated_checks,
            )
            yield f"coalesce(flatten({map_elements(checks)}), {_NO_VIOLATIONS})"

    def _of_members(self, schema: Mapping[str, Any], ctx: _Place) -> Iterator[str]:
        members = ctx.name("members")
        key = ctx.name("key")
        has_key = ctx.has
        child = ctx.below(key)

        def check_extra_keys(keyword: str) -> str:
            if schema.get(keyword) is False:
                return ctx.breach(
                    "true", keyword, f"'has the unknown key ' || {key}", key
                )
            return self._check(schema.get(keyword, True), child)

        requirements = [("required", "true", schema.get("required", []))]
        requirements += [
            ("dependentRequired", has_key(name), deps)
            for name, deps in schema.get("dependentRequired", {}).items()
        ]
        for keyword, condition, names in requirements:
            for name in names:
                yield ctx.breach(
                    f"{condition} AND NOT {has_key(name)}",
                    keyword,
                    *map(sql_string, (f"lacks {name}", name)),
                )

        # Keys with identical checks share one CASE branch, so that schemas with thousands of properties stay cheap.
        keys_by_checks = defaultdict(list)
        for name, subschema in schema.get("properties", {}).items():
            keys_by_checks[self._check(subschema, child)].append(sql_string(name))
        property_cases = {
            f"{key} IN ({', '.join(names)})": checks
            for checks, names in keys_by_checks.items()
        }
        pattern_schemas = {
            f"{key} RLIKE {_pattern_to_sql(pattern)}": subschema
            for pattern, subschema in schema.get("patternProperties", {}).items()
        }
        value_checks = [
            _case_when_sql(
                property_cases | dict.fromkeys(pattern_schemas, _NO_VIOLATIONS),
                check_extra_keys("additionalProperties"),
            )
        ]
        value_checks += [
            _case_when_sql({matches: self._check(subschema, child)}, _NO_VIOLATIONS)
            for matches, subschema in pattern_schemas.items()
        ]
        if (keyword := "unevaluatedProperties") in schema:
            value_checks.append(
                _case_when_sql(
                    {self._is_evaluated(schema, ctx, keyword): _NO_VIOLATIONS},
                    check_extra_keys(keyword),
                )
            )
        checks = [_bind_checks(child, child.name(), _concat_checks(value_checks))]

        if (
            name_checks := self._verdict(schema.get("propertyNames", True), child)
        ) != _NO_VIOLATIONS:
            message = f"'has the key ' || {key} || ', which ' || found[0].message"
            violation = ctx.breach("size(found) > 0", "propertyNames", message, key)
            checks.append(
                let(
                    "found",
                    _bind_checks(child, f"'{STRING_LABEL}' || {key}", name_checks),
                    violation,
                )
            )
        if (member_checks := _concat_checks(checks)) != _NO_VIOLATIONS:
            violations = f"map_values(transform_values({members}, ({key}, {child.name()}) -> {member_checks}))"
            yield f"coalesce(flatten({violations}), {_NO_VIOLATIONS})"

    def _of_branches(self, schema: Mapping[str, Any], ctx: _Place) -> Iterator[str]:
        if "$ref" in schema:
            yield self._follow(schema["$ref"], ctx)
        for name, subschema in schema.get("dependentSchemas", {}).items():
            yield _case_when_sql(
                {ctx.has(name): self._check(subschema, ctx)}, _NO_VIOLATIONS
            )
        yield from (self._check(branch, ctx) for branch in schema.get("allOf", []))
        for keyword, is_wrong_count in (("anyOf", "= 0"), ("oneOf", "!= 1")):
            if keyword in schema:
                branch_checks = ", ".join(
                    self._verdict(branch, ctx) for branch in schema[keyword]
                )
                match_count = "size(filter(tried, found -> size(found) = 0))"
                reasons = (
                    "array_join(transform(tried, found -> found[0].message), '; ')"
                )
                message = f"IF({match_count} = 0, 'fits no allowed form: ' || {reasons}, 'fits several forms')"
                violation = ctx.breach(
                    f"{match_count} {is_wrong_count}", keyword, message
                )
                yield let(
                    "tried",
                    f"CAST(array({branch_checks}) AS array<{VIOLATIONS_TYPE}>)",
                    violation,
                )
        if "not" in schema:
            yield ctx.breach(
                self._fits(schema["not"], ctx), "not", "'has a forbidden form'"
            )
        if "if" in schema:
            then_checks, else_checks = (
                self._check(schema.get(keyword, True), ctx)
                for keyword in ("then", "else")
            )
            yield _case_when_sql(
                {self._fits(schema["if"], ctx): then_checks}, else_checks
            )

    def _follow(self, reference: str, ctx: _Place) -> str:
        """Compile a `$ref`. A recursive occurrence emits a task for the worklist loop, encoded as a violation."""
        if reference in (*ctx.entered, *ctx.sealed):
            raise UnsupportedSchema(
                f"cannot check the reference {reference}, which recurs in place or under a verdict"
            )
        target = resolve_pointer(self.document, reference)
        ref_literal = sql_string(reference)
        if reference in ctx.references:
            return ctx.breach("true", "$ref", ctx.name(), ref_literal)
        ctx = replace(
            ctx,
            references=(*ctx.references, reference),
            entered=(*ctx.entered, reference),
        )
        if f"'keyword', '$ref', 'member', {ref_literal}" not in (
            checks := self._check(target, ctx)
        ):
            return checks

        task_ctx = replace(ctx, path=())
        task_checks = _bind_checks(
            task_ctx, refold_json("task.message"), self._check(target, task_ctx)
        )
        with_full_path = "struct(concat(task.path, one.path) AS path, one.keyword, one.member, one.message)"
        results = f"flatten(transform(tasks, task -> transform(CAST({task_checks} AS {VIOLATIONS_TYPE}), one -> {with_full_path})))"
        is_task = f"(one.keyword = '$ref' AND one.member = {ref_literal})"
        split_results = f"named_struct('found', filter(met, one -> NOT {is_task}), 'waiting', filter(met, one -> {is_task}))"
        initial_tasks = f"CAST({ctx.breach('true', '$ref', ctx.name(), ref_literal)} AS {VIOLATIONS_TYPE})"
        return worklist_loop_sql(
            initial_tasks,
            VIOLATIONS_TYPE,
            let("met", f"CAST({results} AS {VIOLATIONS_TYPE})", split_results),
            f"length({ctx.name()})",
        )

    def _is_evaluated(
        self, schema: Mapping[str, Any], ctx: _Place, keyword: str
    ) -> str:
        """Return SQL for whether `schema`, ignoring its own `unevaluated*` keyword, evaluates the current key or item."""
        key, index = ctx.name("key"), ctx.name("index")
        if (
            "items" if keyword == "unevaluatedItems" else "additionalProperties"
        ) in schema:
            return "true"
        if keyword == "unevaluatedItems":
            predicates = [f"{index} < {len(schema.get('prefixItems', []))}"]
            predicates += (
                [self._fits(schema["contains"], ctx.below(f"string({index})"))]
                if "contains" in schema
                else []
            )
        else:
            predicates = [
                f"{key} IN ({', '.join(['NULL', *map(sql_string, schema.get('properties', {}))])})"
            ]
            predicates += [
                f"{key} RLIKE {_pattern_to_sql(pattern)}"
                for pattern in schema.get("patternProperties", {})
            ]
        for condition, subschema in self._in_place(schema, ctx):
            if isinstance(subschema, Mapping):
                predicates.append(
                    condition
                    if keyword in subschema
                    else f"{condition} AND {self._is_evaluated(subschema, ctx, keyword)}"
                )
        return f"({' OR '.join(predicates)})"

    def _in_place(
        self, schema: Mapping[str, Any], ctx: _Place
    ) -> Iterator[tuple[str, Rules]]:
        """Yield (SQL condition, subschema) pairs for the in-place applicators, which apply to the value itself."""
        # Compile the subschemas first to reject malformed ones and circular references.
        list(self._of_branches(schema, ctx))
        if "$ref" in schema:
            yield "true", resolve_pointer(self.document, schema["$ref"])
        yield from (("true", subschema) for subschema in schema.get("allOf", []))
        yield from (
            (self._fits(subschema, ctx), subschema)
            for subschema in [*schema.get("anyOf", []), *schema.get("oneOf", [])]
        )
        yield from (
            (ctx.has(name), subschema)
            for name, subschema in schema.get("dependentSchemas", {}).items()
        )
        if "if" in schema:
            condition = self._fits(schema["if"], ctx)
            yield from (
                (condition, schema["if"]),
                (condition, schema.get("then")),
                (f"NOT ({condition})", schema.get("else")),
            )

    def _is_one_of(self, allowed: list, ctx: _Place) -> str:
        value, literals, predicates = ctx.name(), [], []
        for constant in allowed:
            if isinstance(constant, dict | list):
                predicates.append(
                    f"size({self._check(_build_const_schema(constant), ctx)}) = 0"
                )
            elif type(constant) in (int, float):
                predicates.append(
                    f"{_compare_number_sql(value, '=', constant)} IS TRUE"
                )
            else:
                literals.append(
                    STRING_LABEL + constant
                    if _is_string(constant)
                    else f"{json.dumps(constant)}:"
                )
        return " OR ".join(
            [
                (
                    f"{value} IN ({', '.join(map(sql_string, literals))})"
                    if literals
                    else "false"
                ),
                *predicates,
            ]
        )


def resolve_pointer(document: Rules, reference: str) -> Rules:
    """Resolve a JSON Pointer reference such as `#/$defs/code` within a schema document."""
    root, *segments = unquote(reference).split("/")
    try:
        target = {"#": document}[root]
        for segment in segments:
            target = target[
                (
                    int(segment)
                    if isinstance(target, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise UnsupportedSchema(
            f"the reference {reference} leads to nothing in the document"
        ) from None
    return target


def _bind_checks(
    ctx: _Place, value: str, checks: str, members: str | None = None
) -> str:
    """Bind the variables in `checks` to a labelled value, parsing it only if its members or elements are used."""
    variable = ctx.name()
    for prefix, expr in (
        ("members", members or members_sql(variable)),
        ("elements", elements_sql(variable)),
        ("value", value),
    ):
        if expr != ctx.name(prefix) and re.search(rf"\b{ctx.name(prefix)}\b", checks):
            checks = let(ctx.name(prefix), expr, checks)
    return checks


def _concat_checks(checks: Iterable[str]) -> str:
    operands = [check for check in checks if check != _NO_VIOLATIONS] or [
        _NO_VIOLATIONS
    ]
    return operands[0] if len(operands) == 1 else f"concat({', '.join(operands)})"


def _case_when_sql(cases: Mapping[str, str], otherwise: str) -> str:
    if set(cases.values()) <= {otherwise}:
        return otherwise
    return f"CASE {' '.join(f'WHEN {condition} THEN {checks}' for condition, checks in cases.items())} ELSE {otherwise} END"


def _compare_number_sql(value: str, operator: str, number: float) -> str:
    """Compare integers of up to 38 digits exactly and other numbers as doubles. Non-numeric values give null."""
    number_text = f"IF({IS_NUMBER_SQL.format(value)}, btrim({value}, ':'), NULL)"
    double_comparison = f"double({number_text}) {operator} double('{number!r}')"
    if isinstance(number, float):
        return f"({double_comparison})"
    decimal_comparison = f"try_cast({number_text} AS decimal(38, 0)) {operator} try_cast('{number}' AS decimal(38, 0))"
    return f"coalesce(IF({value} RLIKE '[.eE]', NULL, {decimal_comparison}), {double_comparison})"


def _build_const_schema(constant: dict | list) -> Rules:
    """Build a schema that matches only the given array or object."""
    if isinstance(constant, dict):
        subschemas = {name: {"const": item} for name, item in constant.items()}
        return {
            "type": "object",
            "properties": subschemas,
            "required": list(subschemas),
            "additionalProperties": False,
        }
    subschemas = [{"const": item} for item in constant]
    return {
        "type": "array",
        "prefixItems": [*subschemas, False],
        "minItems": len(subschemas),
    }


def _multiple_of_sql(value: str, divisor: float) -> str:
    try:
        return is_multiple(value, divisor)
    except ValueError as error:
        raise UnsupportedSchema(
            f"cannot check multiples of {divisor}: {error}"
        ) from None


def _pattern_to_sql(pattern: str) -> str:
    try:
        return sql_string(to_java_regex(pattern))
    except ValueError as error:
        raise UnsupportedSchema(
            f"cannot check the pattern {pattern}: {error}"
        ) from None
