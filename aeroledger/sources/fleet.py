"""Readers for airline data: saved flight-status pages, fleet catalogs and carrier names.

The page and catalog readers add an `error` column identifying any document that does not match its schema, so that a
job can quarantine that airline and continue with the others.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.days import DayRange, filter_by_day_range
from aeroledger.functions.evaluation import apply_sql_once, once, pushdown_barrier
from aeroledger.functions.json_folding import STRICT_JSON_OPTIONS, folded
from aeroledger.functions.json_values import elements, to_labelled_json, members
from aeroledger.functions.text import from_file_stem, empty_to_null
from aeroledger.functions.times import DATE_PATTERN, parse_iso_date
from aeroledger.operators.partitioning import repartition_by_keys
from aeroledger.sources.files import list_files, may_contain_days, with_content
from aeroledger.sources.tables import is_table
from aeroledger.storage import Location

# Schema of the flights in a response. The feed uses camelCase keys.
FEED_FLIGHTS = re.sub(r"_([a-z])", lambda match: match[1].upper(), schemas.FLIGHTS)

_PAGE_PATH_PATTERN = rf"([^/]+)/({DATE_PATTERN})/[^/]*?(\d*)\.json\z"
_NULL_ERROR_EXPR = "string(NULL) AS error"
_READ_ERROR_EXPR = "'cannot read ' || path"


def list_flight_pages(
    spark: SparkSession, path: str, days: DayRange | None = None
) -> DataFrame:
    """List the `airline`, `flight_date` and `page_number` of the pages saved for `days`, without opening any file.

    JSON files whose path does not match AIRLINE/DAY/page_NUMBER.json are included with a null `page_number`.
    """
    if is_table(path):
        return filter_by_day_range(
            spark.read.schema(schemas.FLIGHT_PAGES).parquet(path), "flight_date", days
        )
    airline, day, page_number = (
        empty_to_null(F.regexp_extract("path", _PAGE_PATH_PATTERN, group))
        for group in (1, 2, 3)
    )
    files_df = list_files(Location(spark, path), r".*\.json", may_contain_days(days))
    pages_df = files_df.withColumns(
        {"airline": from_file_stem(airline), "flight_date": parse_iso_date(day)}
    )
    pages_df = pages_df.withColumn(
        "page_number", F.when(F.isnotnull("flight_date"), page_number.try_cast("int"))
    )
    if days is None:
        return pages_df
    return pages_df.filter(
        F.isnull("flight_date") | F.col("flight_date").between(days.start, days.last)
    )


def scan_flight_pages(
    spark: SparkSession, path: str, days: DayRange | None = None
) -> DataFrame:
    """Read one row per response saved as AIRLINE/DAY/page_NUMBER.json for `days`, with its flights in feed order."""
    pages_df = list_flight_pages(spark, path, days)
    return (
        pages_df.selectExpr("*", _NULL_ERROR_EXPR)
        if is_table(path)
        else read_flight_pages(pages_df)
    )


def read_flight_pages(listing_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the raw response files listed by `list_flight_pages`, keeping the listing's `passthrough_columns`."""
    return _parse_json_files(
        listing_df, f"page struct<totalPages int>, operationalFlights {FEED_FLIGHTS}"
    ).selectExpr(
        "airline",
        "flight_date",
        "page_number",
        "modified_at AS fetched_at",
        "document.page.totalPages AS total_pages",
        f"CAST(document.operationalFlights AS {schemas.FLIGHTS}) AS operational_flights",
        "IF(page_number IS NULL, 'no airline, day and page number in the name ' || path, error) AS error",
        *passthrough_columns,
    )


def scan_catalogs(
    spark: SparkSession,
    path: str | None,
    verbatim: bool = False,
    airlines: DataFrame | None = None,
) -> DataFrame:
    """Read one row per AIRLINE.json document in the directory `path`. A missing directory yields no rows.

    Airline metadata is read from the `airline` key, falling back to `carrier`. With `verbatim`, the result also has
    everything needed to round-trip each document: the labelled JSON of its non-aircraft members (`header_source`) and
    of each aircraft entry (`entry_sources`). If `airlines` is given, only the documents of those airlines are opened.
    """
    if path is None or is_table(path):
        return (
            spark.read.schema(schemas.FLEET_CATALOGS)
            .parquet(*filter(None, [path]))
            .selectExpr("*", _NULL_ERROR_EXPR)
        )
    document_schema = f"""
        schema_version string, generated_at string, aircraft_count int,
        airline {schemas.CARRIER}, carrier string, aircraft array<{schemas.CATALOG_ENTRY}>
    """
    files_df = list_files(
        Location(spark, path), r".*\.json", enter=False, missing_ok=True
    )
    files_df = files_df.select("*", _airline_from_catalog_path())
    parsed_df = _parse_json_files(
        (
            files_df
            if airlines is None
            else repartition_by_keys(
                files_df.join(airlines, "airline", "left_semi"), "path"
            )
        ),
        document_schema,
    )
    typed_columns = [
        "airline",
        *(
            f"document.{name}"
            for name in ("schema_version", "generated_at", "aircraft_count")
        ),
        F.coalesce(
            "document.airline",
            F.from_json("document.carrier", schemas.CARRIER, STRICT_JSON_OPTIONS),
        ).alias("carrier"),
        "document.aircraft",
    ]
    if not verbatim:
        return parsed_df.select(*typed_columns, "error")
    return parsed_df.withColumn(
        "source", pushdown_barrier(members(to_labelled_json(F.col("text"))))
    ).select(
        *typed_columns,
        F.expr(f"IF(source IS NULL, {_READ_ERROR_EXPR}, error) AS error"),
        F.map_filter("source", lambda key, _: key != "aircraft").alias("header_source"),
        elements(F.col("source")["aircraft"]).alias("entry_sources"),
    )


def scan_catalog_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return the `airline` and JSON `text` of each catalog. Table rows are serialized with null fields omitted."""
    if is_table(path):
        document = F.expr(
            "struct(schema_version, carrier AS airline, generated_at, aircraft_count, aircraft)"
        )
        text = F.to_json(document, {"ignoreNullFields": "true"})
        return scan_catalogs(spark, path).select("airline", text.alias("text"))
    files_df = with_content(list_files(Location(spark, path), r".*\.json", enter=False))
    return files_df.select(
        _airline_from_catalog_path(),
        F.expr("try_validate_utf8(string(content)) AS text"),
    )


def scan_carriers(spark: SparkSession, carriers: str | DataFrame) -> DataFrame:
    """Read carriers from a Parquet table or DataFrame, deduplicating each `airline` to its max (`name`, `country`)."""
    carriers_df = (
        spark.read.schema(schemas.CARRIERS).parquet(carriers)
        if isinstance(carriers, str)
        else carriers
    )
    return (
        carriers_df.groupBy("airline")
        .agg(F.expr("max(struct(name, country)) AS known"))
        .select("airline", "known.*")
    )


def _airline_from_catalog_path() -> Column:
    return from_file_stem(F.regexp_extract("path", r"([^/]*)\.json\z", 1)).alias(
        "airline"
    )


def _parse_json_files(files_df: DataFrame, schema: str) -> DataFrame:
    def parse_json(text: Column) -> Column:
        return F.from_json(
            text,
            f"{schema}, _damaged string",
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_damaged"},
        )

    fallback = parse_json(apply_sql_once("text", folded))
    document = once(
        parse_json(F.col("text")),
        lambda parsed: F.when(parsed["_damaged"].isNull(), parsed).otherwise(fallback),
    )
    # The barrier forces a full parse, so corrupt records are detected regardless of which fields are selected.
    parsed_df = (
        with_content(files_df)
        .selectExpr("*", "string(content) AS text")
        .withColumn("document", pushdown_barrier(document))
    )
    is_corrupt = "document IS NULL OR document._damaged IS NOT NULL"
    return parsed_df.selectExpr(
        "*", f"IF({is_corrupt}, {_READ_ERROR_EXPR}, NULL) AS error"
    )
