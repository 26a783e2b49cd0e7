"""Encode any valid JSON to fit the limits of Spark's parser, and decode it again.

The parser rejects keys longer than 50,000 characters and cannot return values nested 1,000 levels deep. Rejected input
is *folded*, that is, losslessly encoded as JSON that stays within both limits:

    {"LONG KEY": value}      {"":"=LONG KEY","": value}      the key is stored as a separate value
    deeply nested container  ["=","HEX"]                     the container is hex-encoded as one string

Folding does not need a stack. The parser can skip content of any depth, which validates the input. Each bracket's depth
is then derived from its index among all brackets and its index among the opening or closing ones. These functions take
and return SQL strings.
"""

import re

from aeroledger.functions.evaluation import let
from aeroledger.functions.text import sql_string

# Keys of at least this length and containers nested deeper than this are folded.
LONG_KEY_THRESHOLD = 20_000
MAX_NESTING_DEPTH = 250

# Parser options that accept only standard JSON and remove the length limits on strings and numbers.
_NO_LIMIT = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}

STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
COLON_PATTERN = r"[ \t\r\n]*+:"

_LONG_KEY_PATTERN = (
    rf'"(?:[^"\\]|\\.){{{LONG_KEY_THRESHOLD}}}+{STRING_BODY_PATTERN}"{COLON_PATTERN}'
)
_NEXT_LONG_KEY_PATTERN = rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN})"{STRING_BODY_PATTERN}")*+)"({STRING_BODY_PATTERN})"{COLON_PATTERN}'
_BRACKET_SEGMENT_PATTERN = rf'[\[\]{{}}](?:[^\[\]{{}}"]++|"{STRING_BODY_PATTERN}")*+'

_KEY_MARK, _CONTAINER_MARK = '"":"=', '["=","'
_FOLDED_KEY_PATTERN = f'{_KEY_MARK}({STRING_BODY_PATTERN})","":'


def parse_strict_json(text: str, schema: str, **options: str) -> str:
    """Parse `text` with `from_json`, using the strict parser options."""
    options_sql = ", ".join(
        f"'{name}', '{value}'"
        for name, value in (STRICT_JSON_OPTIONS | options).items()
    )
    return f"from_json({text}, '{schema}', map({options_sql}))"


def folded(text: str) -> str:
    """Fold the long keys and deeply nested containers of a JSON array or object. Evaluates to null for invalid JSON."""
    with_folded_keys = f'regexp_replace({text}, {sql_string(_NEXT_LONG_KEY_PATTERN)}, \'$1{_KEY_MARK}$2","":\')'
    with_checksum = """concat('{"skipped":', whole, ',"seal":', xxhash64(whole), '}')"""
    is_valid = f"{parse_strict_json(with_checksum, 'seal bigint', maxNestingDepth=_NO_LIMIT)}.seal = xxhash64(whole)"
    segments = f"""transform(
        regexp_extract_all(whole, {sql_string(_BRACKET_SEGMENT_PATTERN)}, 0),
        (piece, place) -> named_struct('place', place, 'text', piece, 'opens', left(piece, 1) IN ('[', '{{')))"""
    opening_segments = f"""transform(filter(pieces, piece -> piece.opens), (piece, earlier) -> named_struct(
        'place', piece.place,
        'text', CASE sign(2 * earlier + 1 - piece.place - {MAX_NESTING_DEPTH + 1})
            WHEN -1 THEN piece.text WHEN 0 THEN '{_CONTAINER_MARK}' || hex(piece.text) ELSE hex(piece.text) END))"""
    closing_segments = f"""transform(filter(pieces, piece -> NOT piece.opens), (piece, earlier) -> named_struct(
        'place', piece.place,
        'text', CASE sign(piece.place - 2 * earlier - {MAX_NESTING_DEPTH + 1})
            WHEN -1 THEN piece.text WHEN 0 THEN hex(left(piece.text, 1)) || '"]' || substr(piece.text, 2)
            ELSE hex(piece.text) END))"""
    folded_json = let(
        "pieces",
        segments,
        f"array_join(sort_array(concat({opening_segments}, {closing_segments})).text, '')",
    )
    return let("whole", with_folded_keys, f"IF({is_valid}, {folded_json}, NULL)")


def has_folds(text: str) -> str:
    """Check for folded keys or containers. Assumes compact JSON in which only fold markers start a string value with `=`."""
    return f"(contains({text}, '{_KEY_MARK}') OR contains({text}, '{_CONTAINER_MARK}'))"


def unfolded(text: str) -> str:
    """Restore folded JSON to its original form. Makes the same assumptions about the input as `has_folds`."""
    decoded_segment = """string(unhex(substring_index(piece, '"', 1))) || substr(piece, instr(piece, '"') + 2)"""
    segments = f"split({text}, {sql_string(re.escape(_CONTAINER_MARK))})"
    with_unfolded_containers = f"array_join(transform({segments}, (piece, place) -> IF(place = 0, piece, {decoded_segment})), '')"
    unfolded_json = f"""regexp_replace({with_unfolded_containers}, {sql_string(_FOLDED_KEY_PATTERN)}, '"$1":')"""
    return f"IF({has_folds(text)}, {unfolded_json}, {text})"


def refold_json(value: str) -> str:
    """Refold a value extracted from folded JSON as a standalone document, so that its next levels can be parsed."""
    has_folded_container = (
        f"left({value}, 1) IN ('[', '{{') AND contains({value}, '{_CONTAINER_MARK}')"
    )
    return f"IF({has_folded_container}, {folded(unfolded(value))}, {value})"


def unfold_keys(parsed_map: str) -> str:
    """Return the original keys of a map parsed from a folded object.

    A long key appears twice, and the second entry holds its value.
    """
    current_value, previous_value = (
        f"get(map_values({parsed_map}), {index})" for index in ("place", "place - 1")
    )
    encoded_key = (
        f"IF(startswith({current_value}, '='), {current_value}, {previous_value})"
    )
    key = f"IF(key = '' AND startswith({encoded_key}, '='), substr({encoded_key}, 2), key)"
    return f"transform(map_keys({parsed_map}), (key, place) -> {key})"
