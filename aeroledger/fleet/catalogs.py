"""Explode, search, sort and validate the entries of stored catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.operators.numbering import with_row_number_by_key

# Properties recorded in the change log. Changes on the same day are logged in this order.
TRACKED_PROPERTIES = (
    "connectivity.wifi",
    "connectivity.wifi_provider",
    "cabin.physical_configuration",
    "operator.sub_fleet_code",
)

# The catalog schema: required fields, patterns and allowed values.
REQUIRED_CATALOG_FIELDS = (
    "schema_version",
    "generated_at",
    "carrier.iata_code",
    "carrier.name",
    "aircraft",
)
CATALOG_PATTERNS = {
    "schema_version": r"\d+\.\d+\.\d+",
    "carrier.iata_code": "[A-Z0-9]{2}",
    "carrier.icao_code": "[A-Z]{3}",
}
ALLOWED_ENTRY_VALUES = {
    "status": ("active", "stored", "maintenance", "retired"),
    "connectivity.wifi": ("none", "low-speed", "high-speed"),
    "ife.type": ("none", "overhead", "seatback", "streaming", "hybrid"),
}
REQUIRED_HISTORY_FIELDS = ("timestamp", "property")
HISTORY_SOURCES = ("flight_api", "airline_api", "manual", "planespotters", "community")


def leaf(path: str) -> str:
    """Return the last segment of a dotted field path, which is used as its column name."""
    return path.rpartition(".")[2]


def catalog_entries(catalogs: DataFrame) -> DataFrame:
    """Return one row per `entry` struct, with its `airline`, zero-based `entry_index` and raw `source` if available."""
    if "entry_sources" in catalogs.columns:
        pairs = catalogs.selectExpr(
            "airline",
            "posexplode(arrays_zip(aircraft, entry_sources)) AS (entry_index, pair)",
        )
        return pairs.selectExpr(
            "airline",
            "entry_index",
            "pair.aircraft AS entry",
            "pair.entry_sources AS source",
        )
    return catalogs.selectExpr(
        "airline", "posexplode(aircraft) AS (entry_index, entry)"
    )


def select_entry_fields(
    fleet: DataFrame, *paths: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per entry with only the fields at the dotted `paths`, from catalogs or from `catalog_entries`.

    Fields are selected before exploding so that Parquet nested column pruning applies. With `keep_empty`, an empty
    catalog yields one row with a null `entry_index`.
    """
    if "entry" in fleet.columns:
        return fleet.selectExpr(
            "airline", "entry_index", *(f"entry.{path}" for path in paths)
        )
    zipped = F.arrays_zip(
        *(F.expr(f"aircraft.{path} AS {leaf(path)}") for path in paths)
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return fleet.select(
        "airline", explode(zipped).alias("entry_index", "fields")
    ).selectExpr("airline", "entry_index", "fields.*")


def search_catalog(
    fleet: DataFrame, wifi: str | None, type_text: str | None
) -> DataFrame:
    """Return entries with the given `wifi` tier or whose type name contains `type_text` (literal, case-sensitive)."""
    match_columns = {
        "wifi_match": (F.col("wifi") == F.lit(wifi)).eqNullSafe(True),
        "type_match": F.contains(
            "full_name", F.lit(type_text).cast("string")
        ).eqNullSafe(True),
    }
    entries = select_entry_fields(
        fleet,
        "registration",
        "aircraft_type.full_name",
        "connectivity.wifi",
        "cabin.total_seats",
    )
    return entries.withColumns(match_columns).filter("wifi_match OR type_match")


def document_sort_keys() -> list[Column]:
    """Return the sort keys for a document's entries: type code and registration (Unicode collation), then index."""
    text_fields = ("entry.aircraft_type.iata_code", "entry.registration")
    return [
        *(F.expr(f"collate(ifnull({field}, ''), 'UNICODE')") for field in text_fields),
        F.col("entry_index"),
    ]


def order_fleet(entries: DataFrame) -> DataFrame:
    """Return `airline`, `entry_index` and `export_index`, the zero-based position by `document_sort_keys`.

    The numbering within each airline is computed one type code at a time.
    """
    sort_keys = document_sort_keys()
    numbered = with_row_number_by_key(
        entries, "place", ["airline"], sort_keys, stretch=sort_keys[0]
    )
    return numbered.selectExpr(
        "airline", "entry_index", "int(place) - 1 AS export_index"
    )


def validate_catalogs(catalogs: DataFrame) -> DataFrame:
    """Return schema violations, aircraft count mismatches and duplicate registrations, each with its dotted `path`."""
    catalog_checks = [
        *(
            _violation_sql(f"{path} IS NULL", f"'{path}'", "required")
            for path in REQUIRED_CATALOG_FIELDS
        ),
        *(
            _violation_sql(
                rf"{path} NOT RLIKE r'\A{pattern}\z'", f"'{path}'", "pattern"
            )
            for path, pattern in CATALOG_PATTERNS.items()
        ),
        _violation_sql(
            "aircraft_count != greatest(size(aircraft), 0)", "'aircraft_count'", "count"
        ),
    ]
    entry_path_sql = "'aircraft.' || entry_index || '.{}'".format
    entry_checks = [
        _violation_sql(
            "registration IS NULL", entry_path_sql("registration"), "required"
        ),
        _violation_sql(
            "registration IS NOT NULL AND occurrence > 1",
            entry_path_sql("registration"),
            "repeated",
        ),
        *(
            _violation_sql(
                f"{leaf(path)} NOT IN {values}", entry_path_sql(path), "enum"
            )
            for path, values in ALLOWED_ENTRY_VALUES.items()
        ),
    ]
    history_path_sql = (
        "'aircraft.' || entry_index || '.history.' || item_index || '.{}'".format
    )
    history_checks = [
        *(
            _violation_sql(f"item.{name} IS NULL", history_path_sql(name), "required")
            for name in REQUIRED_HISTORY_FIELDS
        ),
        _violation_sql(
            f"item.source NOT IN {HISTORY_SOURCES}", history_path_sql("source"), "enum"
        ),
    ]

    headers = catalogs.withColumn("aircraft", F.col("aircraft.registration"))
    entries = select_entry_fields(
        catalogs, "registration", *ALLOWED_ENTRY_VALUES
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY airline, registration ORDER BY entry_index) AS occurrence",
    )
    history_items = select_entry_fields(catalogs, "history").selectExpr(
        "*", "posexplode(history) AS (item_index, item)"
    )
    return (
        _explode_violations(headers, catalog_checks)
        .union(_explode_violations(entries, entry_checks))
        .union(_explode_violations(history_items, history_checks))
    )


def _violation_sql(condition: str, path: str, rule: str) -> str:
    return f"IF({condition}, struct({path} AS path, '{rule}' AS rule), NULL)"


def _explode_violations(df: DataFrame, checks: list[str]) -> DataFrame:
    return df.selectExpr("airline", f"inline(array({', '.join(checks)}))").filter(
        "rule IS NOT NULL"
    )
