"""Strict JSON parsing that preserves the type and original formatting of every value.

Spark's variant type loses number formatting, making 1 and 1.0 indistinguishable, and it limits document size.
`to_labelled_json` instead labels each scalar before parsing and returns *labelled values*, which are plain strings:

    JSON             labelled value
    "abc"            :abc
    1.0, true, null  1.0:   true:   null:
    [1, "a"]         ["1:",":a"]         (arrays and objects are JSON text containing labelled scalars)

SQL null therefore always means a missing key. Duplicate keys keep their last value. There is no limit on key, string or
number length, or on nesting depth: `json_folding` is the fallback when Spark's parser rejects valid JSON.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import apply_sql_once, let, once, pushdown_barrier
from aeroledger.functions.json_folding import (
    COLON_PATTERN,
    STRING_BODY_PATTERN,
    folded,
    parse_strict_json,
    unfolded,
    unfold_keys,
)
from aeroledger.functions.text import ColumnOrName, is_full_match, sql_string

STRING_LABEL = ":"
NULL = "null:"

_LITERAL_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null"
_KEYS_AND_PUNCTUATION_PATTERN = (
    rf'\G((?:[\[\]{{}},: \t\r\n]++|"{STRING_BODY_PATTERN}"(?={COLON_PATTERN}))*+)'
)
_NEXT_SCALAR_PATTERN = rf'{_KEYS_AND_PUNCTUATION_PATTERN}(?:"({STRING_BODY_PATTERN})"|({_LITERAL_PATTERN})(?!{COLON_PATTERN}))'
_NEXT_LABELLED_SCALAR_PATTERN = (
    rf'{_KEYS_AND_PUNCTUATION_PATTERN}(?:("):({STRING_BODY_PATTERN}")|"([^:]++):")'
)


def to_labelled_json(text: ColumnOrName) -> Column:
    """Convert JSON text of any size to a labelled value. Return null unless the text is exactly one JSON value."""

    def parse_single_value(labelled_text: str) -> str:
        # Spark ignores content after the first value. Append a hash sentinel, which is reached only if there is none.
        pair = parse_strict_json(
            f"concat('[', {labelled_text}, ',', xxhash64(marked), ']')", "array<string>"
        )
        return let(
            "pair", pair, "IF(get(pair, 1) = string(xxhash64(marked)), pair[0], NULL)"
        )

    def label_and_parse(raw_text: str) -> str:
        labelled_text = f"regexp_replace({raw_text}, {sql_string(_NEXT_SCALAR_PATTERN)}, '$1\"$3:$2\"')"
        return let(
            "marked",
            labelled_text,
            f"coalesce({parse_single_value('marked')}, {parse_single_value(folded('marked'))})",
        )

    return apply_sql_once(text, label_and_parse)


def with_json_records(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add `output_col` with the records parsed from `json_col`, which holds a JSON array or a single value.

    Each record is a map from key to labelled value, or null if it is not an object. Invalid JSON gives
    null instead of an array.
    """
    records = once(
        to_labelled_json(json_col),
        lambda value: F.when(
            value.isNotNull(), F.coalesce(elements(value), F.array(value))
        ),
    )
    return df.withColumn(output_col, pushdown_barrier(F.transform(records, members)))


def json_type(value: Column) -> Column:
    """Return the type: string, object, array, null, boolean, integer (no fraction or exponent, any length) or number."""
    return (
        F.when(value.startswith(STRING_LABEL), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value == NULL, "null")
        .when(value.isin("true:", "false:"), "boolean")
        .when(is_full_match(value, r"-?\d+:"), "integer")
        .when(value.isNotNull(), "number")
    )


def is_container(value: Column) -> Column:
    """Check whether the value is an array or an object."""
    return F.substring(value, 1, 1).isin("[", "{")


def string_value(value: Column) -> Column:
    """Return the decoded text of a JSON string, or null for any other type."""
    return F.when(value.startswith(STRING_LABEL), F.substr(value, F.lit(2)))


def literal_text(value: Column) -> Column:
    """Return the source text of a number, boolean or null literal."""
    return F.substring_index(value, ":", 1)


def to_json_string(text: Column) -> Column:
    """Encode plain text as a quoted JSON string."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def json_text(value: Column) -> Column:
    """Serialize a labelled value as compact JSON, preserving the original number formatting."""
    unlabelled = F.regexp_replace(
        apply_sql_once(value, unfolded), _NEXT_LABELLED_SCALAR_PATTERN, "$1$2$3$4"
    )
    return (
        F.when(value.startswith(STRING_LABEL), to_json_string(string_value(value)))
        .when(is_container(value), unlabelled)
        .otherwise(literal_text(value))
    )


def to_cell_text(value: Column) -> Column:
    """Format a value as a table cell: strings unquoted, JSON null as SQL null, and anything else as JSON."""
    return F.when(value != NULL, F.ifnull(string_value(value), json_text(value)))


def members(value: Column) -> Column:
    """Parse an object into a map from key to labelled value. Return null for any other type."""
    return apply_sql_once(value, members_sql)


def members_sql(value: str) -> str:
    """Return the SQL expression for `members`."""
    last_value = "element_at(map_values(pairs), -int(array_position(backwards, name)))"
    distinct_keys = "array_distinct(reverse(backwards))"
    last_value_by_key = f"map_from_arrays({distinct_keys}, transform({distinct_keys}, name -> {last_value}))"
    deduplicated = let(
        "backwards", f"reverse({unfold_keys('pairs')})", last_value_by_key
    )
    unique_pairs = f"IF(size(array_distinct(map_keys(pairs))) < size(pairs), {deduplicated}, pairs)"
    return f"IF(startswith({value}, '{{'), {let('pairs', parse_strict_json(value, 'map<string, string>'), unique_pairs)}, NULL)"


def labelled_object_sql(record: str) -> str:
    """Return SQL that converts a record back to a labelled object, the inverse of `members`."""
    key_json, scalar_json = (
        f"btrim(to_json(array({variable})), '[]')" for variable in ("name", "part")
    )
    value_json = f"IF(left(part, 1) IN ('[', '{{'), {unfolded('part')}, {scalar_json})"
    pairs = f"map_values(transform_values({record}, (name, part) -> {key_json} || ':' || {value_json}))"
    return folded(f"'{{' || array_join({pairs}, ',') || '}}'")


def elements(value: Column) -> Column:
    """Parse a JSON array into an array of labelled values. Return null for any other type."""
    return apply_sql_once(value, elements_sql)


def elements_sql(value: str) -> str:
    """Return the SQL expression for `elements`."""
    return parse_strict_json(
        f"IF(startswith({value}, '['), {value}, NULL)", "array<string>"
    )


def children(value: Column) -> Column:
    """Return the direct children of an array or object as labelled values, or null for scalars."""
    return F.coalesce(elements(value), F.map_values(members(value)))


def with_string_members(record: Column, *column_names: str) -> Column:
    """Merge string columns into the record, keyed by column name. Null columns are skipped."""
    pairs = ", ".join(f"'{name}', '{STRING_LABEL}' || {name}" for name in column_names)
    updates = F.expr(f"map_filter(map({pairs}), (name, value) -> value IS NOT NULL)")
    return F.map_zip_with(record, updates, lambda _, old, new: F.ifnull(new, old))


def record_text(record: Column) -> Column:
    """Serialize a record as single-line JSON."""
    return to_json_object(F.transform_values(record, lambda _, value: json_text(value)))


def to_json_object(json_values: Column) -> Column:
    """Build a JSON object from a map of keys to serialized JSON values."""
    pairs = F.transform_values(
        json_values, lambda key, text: F.concat(to_json_string(key), F.lit(":"), text)
    )
    return F.concat(F.lit("{"), F.array_join(F.map_values(pairs), ","), F.lit("}"))


def to_json_array(json_values: Column) -> Column:
    """Build a JSON array from an array of serialized JSON values."""
    return F.concat(F.lit("["), F.array_join(json_values, ","), F.lit("]"))


def as_json(value: ColumnOrName) -> Column:
    """Serialize any Spark value as JSON, including nulls."""
    array_json = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return once(array_json, lambda text: F.substr(text, F.lit(2), F.length(text) - 2))


def patch_json(record: Column, updates: Mapping[str, Column]) -> Column:
    """Serialize a record as JSON with `updates` (dotted path to JSON text) applied. Missing parents are created."""

    def apply_updates(original: Column) -> Column:
        replacements = []
        for key in dict.fromkeys(path.partition(".")[0] for path in updates):
            nested_updates = {
                path.partition(".")[2]: text
                for path, text in updates.items()
                if path.startswith(f"{key}.")
            }
            replacements += [
                F.lit(key),
                (
                    patch_json(members(original[key]), nested_updates)
                    if nested_updates
                    else updates[key]
                ),
            ]
        merged = F.map_zip_with(
            original,
            F.create_map(*replacements),
            lambda _, old, new: F.coalesce(new, json_text(old)),
        )
        return to_json_object(merged)

    return once(F.coalesce(record, F.create_map()), apply_updates)
