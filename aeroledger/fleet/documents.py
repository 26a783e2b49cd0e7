"""Serialize catalog entries and headers to JSON, preserving stored content that the schema does not cover.

A stored entry is serialized from its original `source`, patching only the fields that an update changes. This
preserves unknown keys, the types of history values and number formatting at any nesting depth.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.fleet.update import REFRESHED_FIELDS, SEEN_FIELDS
from aeroledger.functions.evaluation import once
from aeroledger.functions.json_values import (
    to_json_array,
    as_json,
    elements,
    json_text,
    members,
    patch_json,
)
from aeroledger.functions.times import format_iso_millis


def with_stored_text(entries: DataFrame) -> DataFrame:
    """Add each unchanged entry's JSON `text` to the output of `catalog_entries`, and drop `source` if present."""
    entry_json = (
        json_text(F.col("source")) if "source" in entries.columns else as_json("entry")
    )
    return entries.withColumn("text", entry_json).drop("source")


def with_updated_text(updated_entries: DataFrame) -> DataFrame:
    """Add each updated entry's JSON `text` to the output of `upsert_catalog`, and drop `source` if present."""
    entry_json = as_json("entry")
    if "source" in updated_entries.columns:
        source = F.col("source")
        entry_json = (
            F.when(source.isNull(), entry_json)
            .when(F.col("days") == 0, json_text(source))
            .otherwise(once(members(source), _merge_entry_json))
        )
    return updated_entries.withColumn("text", entry_json).drop("source")


def serialize_header(headers: DataFrame, run_time: datetime) -> Column:
    """Serialize a catalog without its aircraft list, setting `generated_at` and the actual `aircraft_count`."""
    overrides = {
        "generated_at": F.lit(format_iso_millis(run_time)),
        "aircraft_count": F.col("aircraft_count"),
    }
    fields = {
        "schema_version": F.col("schema_version"),
        "airline": F.col("carrier"),
    } | overrides
    header_json = as_json(
        F.struct(*(value.alias(key) for key, value in fields.items()))
    )
    if "header_source" not in headers.columns:
        return header_json
    patched_json = patch_json(
        F.col("header_source"),
        {key: as_json(value) for key, value in overrides.items()},
    )
    return F.when(F.isnull("header_source"), header_json).otherwise(patched_json)


def _merge_entry_json(stored: Column) -> Column:
    seen_patch, refresh_patch = (
        {path: as_json(f"entry.{path}") for path in paths}
        for paths in (SEEN_FIELDS, REFRESHED_FIELDS)
    )
    existing_history = F.ifnull(
        F.transform(elements(stored["history"]), json_text), F.array()
    )
    new_history = F.transform(
        F.expr("slice(entry.history, stored_items + 1, size(entry.history))"), as_json
    )
    refresh_patch["history"] = to_json_array(F.concat(existing_history, new_history))
    return F.when(
        F.col("refreshed"), patch_json(stored, seen_patch | refresh_patch)
    ).otherwise(patch_json(stored, seen_patch))
