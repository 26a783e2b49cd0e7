"""Normalize and hash text cells so that comparisons ignore formatting differences between tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import once
from aeroledger.functions.text import is_full_match, null_to_empty, trim

# Strings that DataFrame libraries write for missing values.
BLANK_VALUES = ("", "nan", "None")

_PLAIN_TEXT_PATTERN = r"|(?!None)[A-Z].*+(?<=[!-~])"
_SHORT_INTEGER_PATTERN = r"\d{1,15}"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_QUOTED_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_LIST_PATTERN = rf"\[\s*+(?:{_QUOTED_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]"

# Below this magnitude, an integer-valued double casts to a long exactly.
_MAX_INTEGER_MAGNITUDE = 1e18


def canonical_cell(text: Column) -> Column:
    """Normalize a cell to its canonical form.

    Whitespace is trimmed, missing values become '', and lists of quoted strings are sorted and joined with '|'. Finite
    decimal numbers are normalized by value, so 007, 7 and 7.0 are equal. Other text is unchanged, including its case.
    """

    def normalize(cell: Column) -> Column:
        return (
            F.when(cell.isin(*BLANK_VALUES), "")
            .when(
                is_full_match(cell, _NUMBER_PATTERN),
                once(cell.cast("double"), lambda value: _normalize_number(value, cell)),
            )
            .when(is_full_match(cell, _LIST_PATTERN), _normalize_list(cell))
            .otherwise(cell)
        )

    # Fast path: nearly all cells are plain text or short integers and can skip the general rules.
    return (
        F.when(is_full_match(text, _PLAIN_TEXT_PATTERN), text)
        .when(
            is_full_match(text, _SHORT_INTEGER_PATTERN),
            text.cast("long").cast("string"),
        )
        .otherwise(once(trim(null_to_empty(text)), normalize))
    )


def content_fingerprint(cells: Column) -> Column:
    """Hash an array of cells with SHA-256. Hashes match exactly when the canonical cells are equal element-wise."""
    return F.sha2(F.to_json(F.transform(cells, canonical_cell)), 256)


def format_list_cell(items: Column) -> Column:
    """Format an array as a string such as ['a', 'b'], skipping nulls. Items with an apostrophe are double-quoted."""
    quoted = F.transform(
        items,
        lambda item: _wrap_in_quotes(
            item, F.when(item.contains("'"), '"').otherwise("'")
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def _wrap_in_quotes(item: Column, quote: Column) -> Column:
    return F.concat(quote, item, quote)


def _normalize_number(value: Column, cell: Column) -> Column:
    return (
        F.when(
            (F.abs(value) < _MAX_INTEGER_MAGNITUDE) & (value == F.rint(value)),
            value.cast("long").cast("string"),
        )
        .when(F.abs(value) < float("inf"), value.cast("string"))
        .otherwise(cell)
    )


def _normalize_list(cell: Column) -> Column:
    quoted = F.regexp_extract_all(cell, F.lit(_QUOTED_PATTERN), 0)
    return F.array_join(
        F.sort_array(
            F.transform(quoted, lambda item: F.substring(item, 2, F.length(item) - 2))
        ),
        "|",
    )
