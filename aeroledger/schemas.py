"""Schemas of the input tables, as DDL strings. Readers pass them to Spark to avoid schema inference."""

from collections.abc import Iterable, Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def string_fields_ddl(names: Iterable[str]) -> str:
    """Return DDL that declares each of `names` as a string column."""
    return to_ddl(dict.fromkeys(names, "string"))


# Airframe identity attributes reported by a transponder, in release column order.
IDENTITY_COLUMNS = (
    "r",
    "t",
    "db_flags",
    "own_op",
    "build_year",
    "descr",
    "aircraft_category",
)

# Maps internal column names to the header names of a published ADS-B release.
RELEASE_HEADER = {
    "event_time": "time",
    "icao": "icao",
    "r": "r",
    "t": "t",
    "db_flags": "dbFlags",
    "own_op": "ownOp",
    "build_year": "year",
    "descr": "desc",
    "aircraft_category": "aircraft_category",
}

# Keys of the optional details object of a trace point, with their types. Key `x` becomes column `aircraft_x`.
POINT_DETAILS = {
    "alert": "bigint",
    "alt_geom": "bigint",
    "gva": "bigint",
    "nac_p": "bigint",
    "nac_v": "bigint",
    "nic": "bigint",
    "nic_baro": "bigint",
    "rc": "bigint",
    "sda": "bigint",
    "sil": "bigint",
    "sil_type": "string",
    "spi": "bigint",
    "track": "double",
    "type": "string",
    "version": "bigint",
    "category": "string",
    "emergency": "string",
    "flight": "string",
    "squawk": "string",
    "baro_rate": "bigint",
    "nav_altitude_fms": "bigint",
    "nav_altitude_mcp": "bigint",
    "nav_modes": "array<string>",
    "nav_qnh": "double",
    "geom_rate": "bigint",
    "ias": "bigint",
    "mach": "double",
    "mag_heading": "double",
    "oat": "bigint",
    "roll": "double",
    "tas": "bigint",
    "tat": "bigint",
    "true_heading": "double",
    "wd": "bigint",
    "ws": "bigint",
    "track_rate": "double",
    "nav_heading": "double",
}

POSITIONS = f"""
    icao string, export_date date, event_time timestamp,
    r string, t string, db_flags int, no_reg_data boolean, own_op string, build_year int, descr string,
    lat double, lon double, alt_baro int, on_ground boolean, ground_speed float, track_degrees float,
    flags bigint, vertical_rate int, source string, geometric_altitude int, geometric_vertical_rate int,
    indicated_airspeed int, roll_angle float,
    {to_ddl({f"aircraft_{key}": data_type for key, data_type in POINT_DETAILS.items()})},
    data_source string
"""

TRACE_DOCS = "file_path string, export_date date, body string"

TRACE_ARCHIVES = "archive_name string, export_date date, content binary"

AIRFRAME_DAYS = f"day date, event_time timestamp, icao string, {string_fields_ddl(IDENTITY_COLUMNS)}"

AIRFRAME_RELEASES = f"file_path string, line_no bigint, time_text string, icao string, {string_fields_ddl(IDENTITY_COLUMNS)}"

REGISTRY_SNAPSHOTS = """
    registration_number string, download_date date, serial_number string, transponder_code string,
    transponder_code_hex string, unique_regulatory_id string, manufacturing_year string, status string,
    expiration_date string, aircraft_type string, engine_type string,
    registrant struct<type string, name string, street string, city string, state string, county string>,
    aircraft struct<manufacturer string, model string, type string, seats string>,
    engine struct<manufacturer string, model string, type string>,
    certification struct<classification string, operations array<string>>
"""

REGISTRY_PUBLISHED = """
    row_pos bigint, download_date date, transponder_code_hex string, registration_number string, airframe_id string,
    serial_number string, transponder_code string, unique_regulatory_id string, manufacturing_year string,
    status string, aircraft_type_2 string, engine_type_2 string,
    registrant_type string, registrant_name string, registrant_street string, registrant_city string,
    registrant_state string, registrant_county string,
    aircraft_manufacturer string, aircraft_model string, aircraft_type string, aircraft_seats string,
    engine_manufacturer string, engine_model string, engine_type string,
    certificate_classification string, certificate_operations string
"""

REGISTRY_ZIPS = "file_name string, download_date date, content binary"

REGISTRY_CODES = "code_list string, code string, label string"

SUBMISSION_FORMS = """
    issue_number bigint, issue_body string, author_username string, author_id bigint,
    opened_at timestamp, approved_at timestamp
"""

# Columns that identify an aircraft in a submission or a registry history row, highest priority first.
IDENTIFIER_KEYS = ("registration_number", "transponder_code_hex", "airframe_id")

SUBMISSION_FILES = "file_path string, content string"

TAG_DEFINITIONS = "tag_name string, json_type string"

# Aircraft attributes of a flight leg in a flight-status response.
FLIGHT_AIRCRAFT_FIELDS = (
    "registration",
    "type_code",
    "type_name",
    "sub_fleet_code_id",
    "owner_airline_code",
    "owner_airline_name",
    "cabin_crew_employer",
    "cockpit_crew_employer",
    "wifi_enabled",
    "high_speed_wifi",
    "satellite_connectivity_on_board",
    "physical_pax_configuration",
)

FLIGHTS = f"array<struct<flight_legs array<struct<aircraft struct<{string_fields_ddl(FLIGHT_AIRCRAFT_FIELDS)}>>>>>"

FLIGHT_PAGES = f"""
    airline string, flight_date date, page_number int, fetched_at timestamp, total_pages int,
    operational_flights {FLIGHTS}
"""

CARRIERS = "airline string, name string, country string"

CARRIER = "struct<iata_code string, icao_code string, name string, country string>"

CATALOG_ENTRY = """struct<
    registration string, icao24 string, status string,
    aircraft_type struct<
        iata_code string, icao_code string, manufacturer string, model string, variant string, full_name string>,
    operator struct<sub_fleet_code string, cabin_crew_employer string, cockpit_crew_employer string>,
    cabin struct<
        physical_configuration string, operational_configuration string, saleable_configuration string,
        total_seats int, classes struct<first int, business int, premium_economy int, economy int>,
        freight_configuration string>,
    connectivity struct<
        wifi string, wifi_provider string, satellite boolean, live_tv boolean, power_outlets boolean,
        usb_ports boolean>,
    ife struct<type string, personal_screens boolean>,
    tracking struct<first_seen date, last_seen date, total_flights int>,
    metadata struct<
        delivery_date date, msn string, line_number string, production_site string, engine_type string,
        aircraft_name string, livery string, comments string, created_at string, updated_at string>,
    history array<struct<timestamp string, property string, old_value string, new_value string, source string>>
>"""

FLEET_CATALOGS = f"""
    airline string, schema_version string, generated_at string, aircraft_count int,
    carrier {CARRIER}, aircraft array<{CATALOG_ENTRY}>
"""

TABLES = {
    "positions": POSITIONS,
    "trace_docs": TRACE_DOCS,
    "trace_archives": TRACE_ARCHIVES,
    "airframe_releases": AIRFRAME_RELEASES,
    "registry_snapshots": REGISTRY_SNAPSHOTS,
    "registry_published": REGISTRY_PUBLISHED,
    "registry_zips": REGISTRY_ZIPS,
    "registry_downloads": REGISTRY_ZIPS,
    "registry_codes": REGISTRY_CODES,
    "submission_forms": SUBMISSION_FORMS,
    "submission_files": SUBMISSION_FILES,
    "tag_definitions": TAG_DEFINITIONS,
    "flight_pages": FLIGHT_PAGES,
    "fleet_catalogs": FLEET_CATALOGS,
}
