"""Column expressions for parsing aircraft type names and cabin configuration codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroledger.functions.text import ColumnOrName, empty_to_null, trim

MANUFACTURERS = ("Airbus", "Boeing", "Embraer")

# The letters that identify each cabin class in a code such as J034W024Y266.
CABIN_CLASS_LETTERS = {
    "first": "PF",
    "business": "JC",
    "premium": "WS",
    "economy": "YM",
}

# Replacements that shorten a type name for reports. Applied in order, each to the first occurrence only.
TYPE_LABEL_REPLACEMENTS = (
    ("AIRBUS ", ""),
    ("BOEING ", ""),
    (" (WINGLETS) PASSENGER/BBJ1", ""),
    (" (WINGLETS) PASSENGER/BBJ2", ""),
    (" (WINGLETS) PASSENGER/BBJ3", ""),
    ("/200 ER", "-200ER"),
    ("-200/200 ER", "-200ER"),
)
UNKNOWN_TYPE = "Unknown"


def manufacturer(type_name: ColumnOrName) -> Column:
    """Return the first of `MANUFACTURERS` that appears in the type name, ignoring case."""
    upper_name = F.upper(type_name)
    return F.coalesce(
        *(F.when(upper_name.contains(name.upper()), name) for name in MANUFACTURERS)
    )


def model(type_name: ColumnOrName) -> Column:
    """Extract the first three consecutive digits of the type name, including an "A" prefix if present."""
    return F.regexp_substr(type_name, F.lit(r"A?\d{3}"))


def variant(type_name: ColumnOrName) -> Column:
    """Extract the first run of digits that directly follows a hyphen."""
    return F.regexp_substr(type_name, F.lit(r"(?<=-)\d+"))


def count_seats_in_class(cabin_code: ColumnOrName, cabin_class: str) -> Column:
    """Return the seat count for one class in a cabin code. Repeated classes are summed, and a null code yields 0."""
    counts = F.regexp_extract_all(
        cabin_code, F.lit(rf"[{CABIN_CLASS_LETTERS[cabin_class]}](\d{{2,3}})"), 1
    )
    return F.ifnull(
        F.aggregate(
            counts.cast("array<int>"), F.lit(0), lambda total, seats: total + seats
        ),
        F.lit(0),
    )


def type_label(type_name: ColumnOrName) -> Column:
    """Return the short label used to group aircraft types in reports."""
    label = F.ifnull(empty_to_null(type_name), F.lit(UNKNOWN_TYPE))
    for old, new in TYPE_LABEL_REPLACEMENTS:
        label = F.regexp_replace(label, rf"(?s)\Q{old}\E(.*)", f"{new}$1")
    return trim(label)


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part / total` as an integer percentage, rounded half up, or 0 if `total` is 0.

    The division happens first, so floating-point error makes 29 out of 200 round to 14.
    """
    return F.ifnull(F.floor(F.try_divide(part, total) * 100 + 0.5), F.lit(0)).cast(
        "int"
    )
