"""String column expressions and SQL quoting helpers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# All Unicode whitespace characters (the highest is U+3000), as a string and as a regular expression.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]"

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Quote text as a SQL string literal. `$` is also escaped to prevent Spark's `${name}` variable substitution."""
    return (
        "'"
        + re.sub(r"[^ -~]|['\\$]", lambda match: f"\\U{ord(match[0]):08x}", text)
        + "'"
    )


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def file_name(path: ColumnOrName) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def to_file_stem(code: ColumnOrName) -> Column:
    """Encode text as a file stem that is safe from path traversal and not hidden by Spark. Plain codes are unchanged."""
    return F.regexp_replace(
        F.replace(F.url_encode(code), F.lit("*"), F.lit("%2A")),
        r"\A(?![A-Za-z0-9])",
        "~",
    )


def from_file_stem(stem: ColumnOrName) -> Column:
    """Decode a stem produced by `to_file_stem`. A stem that cannot be decoded is returned unchanged."""
    return F.ifnull(F.try_url_decode(F.regexp_replace(stem, r"\A~", "")), stem)
