"""Report JSON syntax errors to contributors. Spark detects malformed payloads; Python only locates the error."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CONTEXT_CHARACTERS = 50

_ERROR_TYPE = pa.struct([("place", pa.int32()), ("message", pa.string())])

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_STRING_PREFIX_PATTERN = re.compile(
    r""""(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"""
)
_LITERAL_PATTERN = re.compile(
    r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
)

# JSON grammar as a transition table: expected symbol -> accepted token -> symbols expected next.
_VALUE_TRANSITIONS = {
    "string": [],
    "word": [],
    "[": ["value or ']'"],
    "{": ["key in double quotes or '}'"],
}
_MEMBER_TRANSITIONS = {"string": ["':'", "value", "',' or '}'"]}
_GRAMMAR = {
    "value": _VALUE_TRANSITIONS,
    "value or ']'": {
        token: [*next_symbols, "',' or ']'"]
        for token, next_symbols in _VALUE_TRANSITIONS.items()
    }
    | {"]": []},
    "',' or ']'": {",": ["value", "',' or ']'"], "]": []},
    "key in double quotes": _MEMBER_TRANSITIONS,
    "key in double quotes or '}'": _MEMBER_TRANSITIONS | {"}": []},
    "':'": {":": []},
    "',' or '}'": {",": ["key in double quotes"], "}": []},
    "end of text": {"": []},
}


def locate_json_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the position, surrounding text and `message` of the first error in each form's `broken_payload`.

    `error_pos` is a zero-based character offset; `error_line` and `error_column` are one-based.
    """

    @F.arrow_udf(from_arrow_type(_ERROR_TYPE))
    def find_first_error_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [find_first_error(payload or "") for payload in payloads.to_pylist()],
            _ERROR_TYPE,
        )

    context_start = f"greatest(error.place - {CONTEXT_CHARACTERS}, 0)"
    return (
        parsed_df.where("broken_payload IS NOT NULL")
        .withColumn("error", find_first_error_udf("broken_payload"))
        .withColumn("lines", F.split(F.left("broken_payload", "error.place"), "\n"))
        .selectExpr(
            "issue_number",
            "error.place AS error_pos",
            "size(lines) AS error_line",
            "length(element_at(lines, -1)) + 1 AS error_column",
            f"substring(broken_payload, {context_start} + 1, error.place + {CONTEXT_CHARACTERS} - {context_start}) AS context",
            "error.message",
        )
    )


def format_error_detail() -> Column:
    """Format a row from `locate_json_errors` as a single message for the validation report."""
    return F.format_string(
        "%s (line %d, column %d), near: %s",
        "message",
        "error_line",
        "error_column",
        "context",
    )


def find_first_error(text: str) -> tuple[int, str] | None:
    """Return the offset and message of the first JSON syntax error, if any. An explicit stack allows any nesting depth."""
    stack, pos = ["end of text", "value"], 0
    while stack:
        expected = stack.pop()
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        token, end = text[pos : pos + 1], pos + 1
        if match := _STRING_PREFIX_PATTERN.match(text, pos):
            token, end = "string", match.end() + 1
        elif match := _LITERAL_PATTERN.match(text, pos):
            token, end = "word", match.end()
        if token not in _GRAMMAR[expected]:
            return pos, f"Expecting {expected}"
        if token == "string" and end > len(text):
            return pos, "Unterminated string"
        if token == "string" and text[end - 1] != '"':
            return end - 1, (
                "Invalid escape"
                if text[end - 1] == "\\"
                else "Control character inside a string"
            )
        stack += reversed(_GRAMMAR[expected][token])
        pos = end
    return None
