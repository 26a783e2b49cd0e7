"""Translate JSON Schema (JavaScript) regular expressions to the Java dialect that Spark uses."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_WHITESPACE_CHARS = r"\t-\r\p{Z}\ufeff"
_WORD_BOUNDARY = r"(?<=\w)(?!\w)|(?<!\w)(?=\w)"

# Tokens that behave differently in Java: in any position, outside a character class, and inside one.
_COMMON_TRANSLATIONS = {
    r"\s": f"[{_WHITESPACE_CHARS}]",
    r"\S": f"[^{_WHITESPACE_CHARS}]",
    r"\v": r"\x0b",
    r"\0": r"\x00",
    r"\u{": r"\x{",
}
_OUTSIDE_CLASS_TRANSLATIONS = _COMMON_TRANSLATIONS | {
    "$": r"\z",
    ".": r"[^\n\r\u2028\u2029]",
    r"\b": f"(?:{_WORD_BOUNDARY})",
    r"\B": f"(?!{_WORD_BOUNDARY})",
    "[]": "(?!)",
    "[^]": r"[\s\S]",
}
_INSIDE_CLASS_TRANSLATIONS = _COMMON_TRANSLATIONS | {
    "[": r"\[",
    "&": r"\&",
    r"\b": r"\x08",
}

_TOKEN_PATTERN = r"\\u\{|\\.|."
_CHAR_CLASS_PATTERN = r"\[(?:\\.|[^\]\\])*\]"


def to_java_regex(pattern: str) -> str:
    """Convert a JavaScript regex to its Java equivalent. Raise ValueError if Java cannot compile the result."""

    def translate_token(token: str) -> str:
        if token in _OUTSIDE_CLASS_TRANSLATIONS or not re.fullmatch(
            _CHAR_CLASS_PATTERN, token, re.DOTALL
        ):
            return _OUTSIDE_CLASS_TRANSLATIONS.get(token, token)
        return "[" + "".join(
            _INSIDE_CLASS_TRANSLATIONS.get(symbol, symbol)
            for symbol in re.findall(_TOKEN_PATTERN, token[1:], re.DOTALL)
        )

    java_pattern = "".join(
        map(
            translate_token,
            re.findall(f"{_CHAR_CLASS_PATTERN}|{_TOKEN_PATTERN}", pattern, re.DOTALL),
        )
    )
    try:
        getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(
            java_pattern
        )
    except (IllegalArgumentException, Py4JJavaError):
        raise ValueError("it is not a regular expression that Spark can run") from None
    return java_pattern
