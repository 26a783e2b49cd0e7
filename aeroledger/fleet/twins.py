"""Persist match state for duplicates: entries in one catalog that share a registration.

Sightings are matched to the last duplicate, but catalogs are sorted on write, which can change which one is last. The
next run would then apply the same days to a different entry. To prevent this, a table next to the catalogs stores a
*match marker* per duplicate group: which entry was matched, and the date through which the group's sightings are
settled. None of this state is stored in the catalog documents.

A marker is valid only while the group's aircraft types and last-seen dates match its signature. New markers are written
before the catalog and alongside the previous markers, so renaming the document commits both the catalog and its markers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.fleet.catalogs import document_sort_keys
from aeroledger.fleet.update import AIRCRAFT
from aeroledger.operators.joins import broadcast_if_small
from aeroledger.sinks.folders import recover, write_table
from aeroledger.storage import Location
from aeroledger.workspace import materialize

_MARKER_TABLE = "_twins/marks"
_MARKER_SCHEMA = "registration string, airline string, signature string, place int, settled_through date"
_SORT_LAST_OFFSET = 1 << 30


def read_match_markers(entries_df: DataFrame, folder: str) -> DataFrame | None:
    """Return the valid markers for the stored entries, or None if the marker table does not exist.

    The `marked_index` column holds the index of the previously matched entry.
    """
    stored_df = _read_marker_table(entries_df.sparkSession, folder)
    if stored_df is None:
        return None
    valid_df = stored_df.join(
        _group_duplicates(entries_df, [F.col("entry_index")]), [*AIRCRAFT, "signature"]
    )
    latest = F.expr(
        "max(struct(settled_through, place, indexes[place] AS marked_index)) AS latest"
    )
    return materialize(
        valid_df.groupBy(*AIRCRAFT, "signature")
        .agg(latest)
        .select(*AIRCRAFT, "signature", "latest.*")
    )


def order_matched_duplicates_last(
    entries_df: DataFrame, markers_df: DataFrame
) -> DataFrame:
    """Offset the `entry_index` of each previously matched duplicate so that it sorts last and is matched again."""
    matched_df = markers_df.selectExpr(
        "airline", "marked_index AS entry_index", f"{_SORT_LAST_OFFSET} AS shift"
    )
    joined_df = entries_df.join(
        broadcast_if_small(matched_df), ["airline", "entry_index"], "left"
    )
    return joined_df.withColumn(
        "entry_index", F.expr("entry_index + ifnull(shift, 0)")
    ).drop("shift")


def write_match_markers(
    updated_df: DataFrame, markers_df: DataFrame | None, folder: str
) -> None:
    """Write the markers that take effect once `updated_df` is written, retaining the current ones in `markers_df`."""
    match_aggs = F.max("matched_index").alias("match"), F.max("settled").alias(
        "settled"
    )
    groups_df = _group_duplicates(updated_df, document_sort_keys(), *match_aggs)
    if markers_df is None:
        groups_df = groups_df.selectExpr(
            "*", "int(NULL) AS marked_index", "date(NULL) AS settled_through"
        )
    else:
        groups_df = groups_df.join(
            markers_df.drop("signature", "place"), list(AIRCRAFT), "left"
        )
    previous_match = f"array_max(filter(indexes, index -> index % {_SORT_LAST_OFFSET} = marked_index))"
    output_df = groups_df.selectExpr(
        *AIRCRAFT,
        "signature",
        f"int(array_position(indexes, coalesce(match, {previous_match}, array_max(indexes)))) - 1 AS place",
        "greatest(settled, settled_through) AS settled_through",
    )
    if (stored_df := _read_marker_table(updated_df.sparkSession, folder)) is not None:
        output_df = output_df.unionByName(
            stored_df.join(
                updated_df.select("airline").distinct(), "airline", "left_anti"
            )
        )
    if markers_df is not None:
        output_df = output_df.unionByName(markers_df.drop("marked_index")).distinct()
    write_table(output_df, f"{folder}/{_MARKER_TABLE}")


def _group_duplicates(
    entries_df: DataFrame, sort_keys: Sequence[Column], *extra_aggs: Column
) -> DataFrame:
    """Return the `indexes` and `signature` of each duplicate group, with its entries ordered by `sort_keys`.

    A group never spans more than one document.
    """
    signature_fields = F.expr(
        "array(entry.aircraft_type.iata_code, string(entry.tracking.last_seen)) AS traits"
    )
    duplicates = F.sort_array(
        F.collect_list(F.struct(F.struct(*sort_keys), "entry_index", signature_fields))
    )
    return (
        entries_df.filter("entry.registration IS NOT NULL")
        .groupBy("entry.registration", "airline")
        .agg(duplicates.alias("twins"), *extra_aggs)
        .filter("size(twins) > 1")
        .selectExpr(
            "* EXCEPT (twins)",
            "twins.entry_index AS indexes",
            "sha2(to_json(twins.traits), 256) AS signature",
        )
    )


def _read_marker_table(spark: SparkSession, folder: str) -> DataFrame | None:
    table = Location(spark, f"{folder}/{_MARKER_TABLE}")
    recover(table.parent)
    return (
        spark.read.schema(_MARKER_SCHEMA).parquet(table.uri) if table.exists() else None
    )
