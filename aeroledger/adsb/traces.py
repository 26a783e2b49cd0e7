"""Validate trace documents and decode their points into positions.

A document is a JSON object with the aircraft's identity, a base `timestamp` and a `trace`: an array of points, each an
array of at least 14 elements of mixed types. Any validation error rejects the whole document but never fails the job.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions import json_folding, json_values
from aeroledger.functions.evaluation import apply_sql_once, once, pushdown_barrier
from aeroledger.functions.text import file_name, empty_to_null
from aeroledger.functions.times import from_epoch_seconds
from aeroledger.operators.joins import broadcast_if_small, join_aggregates
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.schemas import POINT_DETAILS, to_ddl
from aeroledger.sources.traces import TRACE_FILE_NAME, with_bodies

DEFAULT_FEED = "feed.example"

# Identity column -> (header key, data type, default if the key is missing).
HEADER_FIELDS = {
    "r": ("r", "string", "''"),
    "t": ("t", "string", "''"),
    "db_flags": ("dbFlags", "int", "0"),
    "no_reg_data": ("noRegData", "boolean", "false"),
    "own_op": ("ownOp", "string", "''"),
    "build_year": ("year", "int", "0"),
    "descr": ("desc", "string", "''"),
}

# Column -> (index in the point array, data type). Index 0 is the time offset, 3 the altitude and 8 the details object.
COORDINATE_FIELDS = {"lat": (1, "double"), "lon": (2, "double")}
MOVEMENT_FIELDS = {
    "ground_speed": (4, "float"),
    "track_degrees": (5, "float"),
    "flags": (6, "bigint"),
    "vertical_rate": (7, "int"),
    "source": (9, "string"),
    "geometric_altitude": (10, "int"),
    "geometric_vertical_rate": (11, "int"),
    "indicated_airspeed": (12, "int"),
    "roll_angle": (13, "float"),
}
LAST_POINT_INDEX = 13

# Defaults for missing detail fields, by data type. Missing numbers are null.
DETAIL_DEFAULTS = {"string": "''", "array<string>": "array()"}

# Each header value and each point is parsed as a separate variant, so variant limits do not apply to a whole document.
_HEADER_KEYS = ("icao", "timestamp", *(key for key, _, _ in HEADER_FIELDS.values()))
_DOCUMENT_SCHEMA = to_ddl(
    dict.fromkeys(_HEADER_KEYS, "variant")
    | {"trace": "array<variant>", "_seal": "string"}
)


def filter_trace_files(documents: DataFrame) -> DataFrame:
    """Keep the documents named trace_full_CODE.json, and extract `code` from the file name."""
    code = empty_to_null(
        F.regexp_extract(file_name("file_path"), rf"\A{TRACE_FILE_NAME}\z", 1)
    )
    return documents.withColumn("code", code).filter("code IS NOT NULL")


def build_aircraft_manifest(documents: DataFrame) -> DataFrame:
    """List the transponder codes that have trace files in each export, using only the file names."""
    codes = _count_files_per_code(filter_trace_files(documents))
    daily_counts = codes.groupBy("export_date").agg(F.count("*").alias("day_codes"))
    return join_aggregates(codes, F.broadcast(daily_counts), ["export_date"])


def screen_traces(documents: DataFrame) -> DataFrame:
    """Validate the files from `list_traces`, marking all but the greatest path per export and code as superseded.

    Superseded files are identified by name only, which avoids shuffling the file bodies.
    """
    files = filter_trace_files(documents)
    duplicate_codes = _count_files_per_code(files).filter("files > 1")
    superseded = (
        join_aggregates(
            files.drop("body"), duplicate_codes, ["export_date", "code"], "inner"
        )
        .filter("file_path < chosen_path")
        .selectExpr("file_path", "'superseded' AS verdict")
    )
    return validate_documents(
        repartition_small_scan(files).join(
            broadcast_if_small(superseded), "file_path", "left"
        )
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `document`, and add a `verdict` and, if that is 'ok', the number of `points`.

    An existing verdict is preserved. Otherwise the first match applies: 'unreadable' (not a JSON object), 'no_icao',
    'bad_year' (present but not an integer), 'incomplete' (missing timestamp or trace), 'bad_point' or
    'ok'.
    """
    if "verdict" not in documents.columns:
        documents = documents.withColumn("verdict", F.expr("string(NULL)"))
    is_valid_year = rf"""
        document.year IS NULL OR {_is_number_sql("document.year", "$")}
        OR {_variant_get_sql("document.year", "$", "string")} RLIKE r'\A\s*[+-]?\d+\s*\z'
    """
    is_valid_point = f"{_variant_get_sql('point', f'$[{LAST_POINT_INDEX}]')} IS NOT NULL AND {_is_number_sql('point', '$[0]')}"
    verdict = f"""
        CASE
            WHEN verdict IS NOT NULL THEN verdict
            WHEN document IS NULL THEN 'unreadable'
            WHEN NOT {_variant_type_sql("document.icao", "$")} <=> 'STRING' THEN 'no_icao'
            WHEN ({is_valid_year}) IS NOT TRUE THEN 'bad_year'
            WHEN document.trace IS NULL OR {_is_number_sql("document.timestamp", "$")} IS NOT TRUE THEN 'incomplete'
            WHEN NOT forall(document.trace, point -> {is_valid_point}) THEN 'bad_point'
            ELSE 'ok'
        END
    """
    body = F.col("body")
    document = F.when(
        F.isnull("verdict"),
        F.coalesce(_parse_document(body), once(_sanitize_json(body), _parse_document)),
    )
    return (
        with_bodies(documents)
        .withColumn("document", pushdown_barrier(document))
        .drop("body")
        .withColumn("verdict", pushdown_barrier(F.expr(verdict)))
        .withColumn(
            "points", F.expr("IF(verdict = 'ok', bigint(size(document.trace)), NULL)")
        )
    )


def rejected_files(validated: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return one quarantine table row per rejected file, with the rejection `reason`."""
    return validated.filter("verdict != 'ok'").selectExpr(
        *lineage_cols, "file_path", "verdict AS reason", "export_date"
    )


def explode_traces(
    validated: DataFrame, feed: str = DEFAULT_FEED, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode valid documents into one position per point, with the document's identity and any `lineage_cols`.

    Defaults apply only to missing keys; an explicit null stays null. Extra trailing elements in a point are ignored.
    """
    return _decode_positions(validated.filter("verdict = 'ok'"), feed, lineage_cols)


def explode_traces_with_rejections(
    validated: DataFrame, feed: str = DEFAULT_FEED, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `explode_traces` and `rejected_files` in a single pass, using the schema of `explode_traces`.

    Each rejected file yields one row with a null `export_date` and the rejection encoded as JSON in `data_source`.
    Use `extract_rejections` to decode it.
    """
    is_ok = F.col("verdict") == "ok"
    rejection = F.expr("to_json(struct(file_path, verdict AS reason, export_date))")
    rejection_cols = {
        "rejection": F.when(~is_ok, rejection),
        "export_date": F.when(is_ok, F.col("export_date")),
    }
    decoded = _decode_positions(
        validated.withColumns(rejection_cols), feed, [*lineage_cols, "rejection"]
    )
    return decoded.withColumn("data_source", F.ifnull("rejection", "data_source")).drop(
        "rejection"
    )


def extract_rejections(
    rejection_rows: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Decode `rejected_files` records from the `explode_traces_with_rejections` rows with a null `export_date`."""
    rejection = F.from_json(
        "data_source", "file_path string, reason string, export_date date"
    )
    return rejection_rows.select(*lineage_cols, F.inline(F.array(rejection)))


def with_event_time(points: DataFrame) -> DataFrame:
    """Add `event_time`: the document's `base_time` plus the offset of the `point`, at millisecond precision."""
    with_epoch_seconds = points.withColumn(
        "event_time",
        F.expr(f"base_time + {_variant_get_sql('point', '$[0]', 'double')}"),
    )
    return with_epoch_seconds.withColumn(
        "event_time", from_epoch_seconds(F.col("event_time"))
    )


def with_altitude(points: DataFrame) -> DataFrame:
    """Add `on_ground` (the altitude is "ground") and `alt_baro` (the numeric altitude, truncated toward zero)."""
    return points.selectExpr(
        "*",
        f"IF({_is_number_sql('point', '$[3]')}, {_variant_get_sql('point', '$[3]', 'int')}, NULL) AS alt_baro",
        f"{_variant_get_sql('point', '$[3]', 'string')} <=> 'ground' AS on_ground",
    )


def with_aircraft_details(points: DataFrame) -> DataFrame:
    """Add one `aircraft_*` column per known key of the point's details. Non-object details are treated as empty."""
    # One cast reads all keys in a single pass. Keys with a default stay variants to distinguish missing from null.
    field_types = {
        key: "variant" if dtype in DETAIL_DEFAULTS else dtype
        for key, dtype in POINT_DETAILS.items()
    }

    def detail_sql(key: str, dtype: str) -> str:
        value = f"details.{key}"
        return (
            _variant_or_default_sql(value, dtype, DETAIL_DEFAULTS[dtype])
            if dtype in DETAIL_DEFAULTS
            else value
        )

    unpacked = points.selectExpr(
        "*",
        f"{_variant_get_sql('point', '$[8]', f'struct<{to_ddl(field_types)}>')} AS details",
    )
    detail_exprs = (
        f"{detail_sql(key, dtype)} AS aircraft_{key}"
        for key, dtype in POINT_DETAILS.items()
    )
    return unpacked.selectExpr("* EXCEPT (details)", *detail_exprs)


def _decode_positions(
    validated: DataFrame, feed: str, lineage_cols: Sequence[str]
) -> DataFrame:
    identity_exprs = (
        f"{_variant_or_default_sql(f'document.`{key}`', dtype, default)} AS {name}"
        for name, (key, dtype, default) in HEADER_FIELDS.items()
    )
    points = validated.filter("points IS DISTINCT FROM 0").selectExpr(
        *lineage_cols,
        "export_date",
        f"{_variant_get_sql('document.icao', '$', 'string')} AS icao",
        *identity_exprs,
        f"{_variant_get_sql('document.timestamp', '$', 'double')} AS base_time",
        "IF(verdict = 'ok', document.trace, NULL) AS trace",
    )
    point_fields = COORDINATE_FIELDS | MOVEMENT_FIELDS
    return (
        points.selectExpr("* EXCEPT (trace)", "explode_outer(trace) AS point")
        .selectExpr(
            "*",
            *(
                f"{_variant_get_sql('point', f'$[{index}]', dtype)} AS {name}"
                for name, (index, dtype) in point_fields.items()
            ),
        )
        .transform(with_event_time)
        .transform(with_altitude)
        .transform(with_aircraft_details)
        .withColumn("data_source", F.lit(feed))
        .selectExpr(
            "icao",
            "export_date",
            "event_time",
            *HEADER_FIELDS,
            *COORDINATE_FIELDS,
            "alt_baro",
            "on_ground",
            *MOVEMENT_FIELDS,
            *(f"aircraft_{key}" for key in POINT_DETAILS),
            "data_source",
            *lineage_cols,
        )
    )


def _parse_document(text: Column) -> Column:
    """Parse the document into a struct, or return null unless it is a single JSON object that parses without errors."""
    # Spark ignores anything after the first JSON value. To detect trailing content, append a sentinel that the parser
    # reaches only if there is none.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"_sealed":['), text, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    options = json_folding.STRICT_JSON_OPTIONS | {
        "columnNameOfCorruptRecord": "_damaged"
    }

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["_damaged"].isNull() & (
            F.get(parsed["_sealed"], 1)["_seal"] == sentinel
        )
        return F.when(is_valid, F.get(parsed["_sealed"], 0))

    return once(
        F.from_json(
            wrapped,
            f"_sealed array<struct<{_DOCUMENT_SCHEMA}>>, _damaged string",
            options,
        ),
        unwrap,
    )


def _sanitize_json(text: Column) -> Column:
    """Rewrite a valid JSON object without what `_parse_document` rejects: duplicate or overlong keys, non-array traces.

    A header value or detail, where no object is expected, becomes '{}' if it has such keys or is nested too deeply.
    """

    def sanitize_value(value: Column) -> Column:
        is_unsupported = (
            apply_sql_once(value, json_folding.has_folds)
            | F.try_parse_json(value).isNull()
        )
        return F.when(json_values.is_container(value) & is_unsupported, "{}").otherwise(
            json_values.json_text(value)
        )

    def sanitize_array(value: Column, element_fn: Callable[[Column], Column]) -> Column:
        return F.coalesce(
            json_values.to_json_array(
                F.transform(json_values.elements(value), element_fn)
            ),
            F.lit("null"),
        )

    def sanitize_object(
        value: Column, member_fn: Callable[[Column, Column], Column]
    ) -> Column:
        valid_members = F.map_filter(
            json_values.members(value),
            lambda key, _: F.length(key) < json_folding.LONG_KEY_THRESHOLD,
        )
        return json_values.to_json_object(F.transform_values(valid_members, member_fn))

    def sanitize_point(value: Column) -> Column:
        return sanitize_array(
            value,
            lambda x: F.coalesce(
                sanitize_object(x, lambda _, detail: sanitize_value(detail)),
                sanitize_value(x),
            ),
        )

    def sanitize_top_level_field(key: Column, value: Column) -> Column:
        return F.when(key == "trace", sanitize_array(value, sanitize_point)).otherwise(
            sanitize_value(value)
        )

    return sanitize_object(json_values.to_labelled_json(text), sanitize_top_level_field)


def _count_files_per_code(files: DataFrame) -> DataFrame:
    grouped = files.groupBy("code", "export_date")
    return grouped.agg(
        F.expr("count(*) AS files"), F.expr("max(file_path) AS chosen_path")
    )


def _variant_get_sql(variant: str, path: str, dtype: str = "variant") -> str:
    return f"try_variant_get({variant}, '{path}', '{dtype}')"


def _variant_or_default_sql(variant: str, dtype: str, default: str) -> str:
    return f"IF({variant} IS NULL, {default}, {_variant_get_sql(variant, '$', dtype)})"


def _variant_type_sql(variant: str, path: str) -> str:
    return f"schema_of_variant({_variant_get_sql(variant, path)})"


def _is_number_sql(variant: str, path: str) -> str:
    return f"(substring_index({_variant_type_sql(variant, path)}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))"
