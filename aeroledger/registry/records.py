"""Flatten registry records into rows of strings, the format in which they are compared and published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from aeroledger.functions.fingerprints import format_list_cell
from aeroledger.functions.identifiers import airframe_id
from aeroledger.functions.text import quoted

RECORD_KEY = ("registration_number", "download_date")
LEADING_COLUMNS = (
    "download_date",
    "transponder_code_hex",
    "registration_number",
    "airframe_id",
)

# Flattened fields are prefixed with the name of their parent struct, unless overridden here.
PREFIXES = {"certification": "certificate"}

# Appended to a top-level column whose name collides with a flattened field.
COLLISION_SUFFIX = "_2"


def get_latest_snapshot(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return the distinct rows of `registration_number` and `fields` from the latest download."""
    latest_date = snapshots.select(F.max("download_date")).scalar()
    return (
        snapshots.filter(F.col("download_date") == latest_date)
        .selectExpr("registration_number", *fields)
        .distinct()
    )


def flatten_registry(snapshots: DataFrame) -> DataFrame:
    """Flatten nested records into string columns and derive `airframe_id`. Already flat input is returned unchanged.

    Flattening is schema-driven, so fields that a registry adds later are included automatically.
    """
    if "airframe_id" in snapshots.columns:
        return snapshots
    nested_fields = {
        f"{PREFIXES.get(parent.name, parent.name)}_{field.name}": (
            f"{quoted(parent.name)}.{quoted(field.name)}",
            field,
        )
        for parent in snapshots.schema
        if isinstance(parent.dataType, StructType)
        for field in parent.dataType
    }
    top_level_fields = {
        field.name
        + (COLLISION_SUFFIX if field.name in nested_fields else ""): (
            quoted(field.name),
            field,
        )
        for field in snapshots.schema
        if not isinstance(field.dataType, StructType) and field.name != "download_date"
    }
    fields = top_level_fields | nested_fields
    array_columns = [
        name
        for name, (_, field) in fields.items()
        if isinstance(field.dataType, ArrayType)
    ]
    cast_types = {
        name: "array<string>" if name in array_columns else "string" for name in fields
    }
    flattened = snapshots.selectExpr(
        "download_date",
        *(
            f"CAST({path} AS {cast_types[name]}) AS {quoted(name)}"
            for name, (path, _) in fields.items()
        ),
    ).withColumns(
        {name: format_list_cell(F.col(quoted(name))) for name in array_columns}
    )
    trailing_columns = (quoted(name) for name in fields if name not in LEADING_COLUMNS)
    return normalize_blanks(
        with_airframe_id(flattened).selectExpr(*LEADING_COLUMNS, *trailing_columns)
    )


def with_airframe_id(records: DataFrame) -> DataFrame:
    """Add `airframe_id`. Call this before `normalize_blanks`, so that the serial number 'None' becomes NONE."""
    return records.withColumn(
        "airframe_id",
        airframe_id("aircraft_manufacturer", "aircraft_model", "serial_number"),
    )


def normalize_blanks(records: DataFrame) -> DataFrame:
    """Replace nulls and the exact string 'None' with '' in every string column."""
    columns = {
        quoted(field.name): isinstance(field.dataType, StringType)
        for field in records.schema
    }
    return records.selectExpr(
        *(
            f"IF({name} != 'None', {name}, '') AS {name}" if is_string else name
            for name, is_string in columns.items()
        )
    )


def get_content_columns(records: DataFrame) -> list[str]:
    """Return the names of the columns that describe the aircraft, excluding metadata columns."""
    metadata_columns = (
        "download_date",
        "row_pos",
        "file_name",
        "fingerprint",
        "is_new",
    )
    return [name for name in records.columns if name not in metadata_columns]


def build_content_array(records: DataFrame) -> Column:
    """Build an array of a row's content values, in the order of `get_content_columns`."""
    return F.expr(f"array({', '.join(map(quoted, get_content_columns(records)))})")
