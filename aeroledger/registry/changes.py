"""Registry change detection: field-level diffs, validity periods, daily turnover and ownership transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import pushdown_barrier
from aeroledger.functions.fingerprints import canonical_cell
from aeroledger.functions.identifiers import is_complete_airframe_id, normalize_owner
from aeroledger.operators.runs import collapse_runs
from aeroledger.operators.sequences import with_lag
from aeroledger.registry.records import (
    RECORD_KEY,
    build_content_array,
    get_content_columns,
)

# History rows whose positions differ only in this many low bits share a bucket of about a million rows.
DATE_BUCKET_BITS = 20


def compute_field_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per registration, snapshot and field whose canonical value differs from the previous record."""
    return (
        _compare_with_previous(snapshots)
        .selectExpr("*", "explode_outer(differing) AS place")
        .filter("place IS NOT NULL")
        .withColumn("fields", F.lit(get_content_columns(snapshots)))
        .selectExpr(
            *RECORD_KEY,
            "fields[place] AS field",
            "previous_date",
            "previous_cells[place] AS old_value",
            "cells[place] AS new_value",
        )
    )


def compute_validity_periods(snapshots: DataFrame) -> DataFrame:
    """Return the periods in which each registration was listed with unchanged content. `valid_to` is exclusive."""
    column_indexes = {
        name: index for index, name in enumerate(get_content_columns(snapshots))
    }
    attribute_columns = ("airframe_id", "registrant_name", "status")
    period_aggs = [
        F.expr("min(download_date) AS valid_from"),
        F.expr("max_by(next_snapshot, download_date) AS valid_to"),
        F.expr("count(*) AS snapshots"),
        *(
            F.expr(f"min_by(cells[{column_indexes[name]}], download_date) AS {name}")
            for name in attribute_columns
        ),
    ]
    records = _compare_with_previous(snapshots).join(
        _build_snapshot_calendar(snapshots), "download_date"
    )
    continues_period = F.expr(
        "previous_date = previous_snapshot AND size(differing) = 0"
    )
    return collapse_runs(
        records, ["registration_number"], "download_date", continues_period, period_aggs
    ).selectExpr(
        "registration_number",
        "valid_from",
        "valid_to",
        "int(run) AS version",
        "snapshots",
        *attribute_columns,
    )


def compute_daily_turnover(snapshots: DataFrame) -> DataFrame:
    """Count the registrations added, removed, changed, reformatted (`respelled`) and unchanged in each snapshot."""
    change_type_expr = """
        CASE
            WHEN (previous_date = previous_snapshot) IS NOT TRUE THEN 'added'
            WHEN cells = previous_cells THEN 'unchanged'
            WHEN size(differing) = 0 THEN 'respelled'
            ELSE 'changed'
        END AS fate
    """
    retained_types = ("changed", "respelled", "unchanged")
    return (
        _compare_with_previous(snapshots)
        .join(_build_snapshot_calendar(snapshots), "download_date")
        .selectExpr("download_date", "previous_snapshot", change_type_expr)
        .groupBy("download_date", "previous_snapshot")
        .agg(
            F.expr("count(*) AS total"),
            *(
                F.expr(f"count_if(fate = '{name}') AS {name}")
                for name in ("added", *retained_types)
            ),
        )
        .selectExpr(
            "download_date",
            "previous_snapshot AS previous_date",
            "total",
            "added",
            "lag(total, 1, 0) OVER (ORDER BY download_date) + added - total AS removed",
            *retained_types,
        )
    )


def find_ownership_transfers(history: DataFrame) -> DataFrame:
    """Return each airframe's ownership changes, across re-registrations, with how long the previous owner held it."""
    sort_keys = ["download_date", "row_pos"]
    bucket = F.struct("download_date", F.shiftright("row_pos", DATE_BUCKET_BITS))
    owner_records = (
        history.filter(is_complete_airframe_id("airframe_id"))
        .select(*sort_keys, "airframe_id", "registration_number", "registrant_name")
        .withColumn("owner", pushdown_barrier(normalize_owner("registrant_name")))
        .filter("owner IS NOT NULL")
    )
    with_previous = with_lag(
        owner_records,
        "before",
        F.struct("owner", "registrant_name"),
        ["airframe_id"],
        sort_keys,
        bucket,
    )
    acquisitions = with_previous.filter("NOT owner <=> before.owner")
    return (
        with_lag(
            acquisitions,
            "held_since",
            F.col("download_date"),
            ["airframe_id"],
            sort_keys,
            bucket,
        )
        .filter("held_since IS NOT NULL")
        .selectExpr(
            "row_pos",
            "airframe_id",
            "registration_number",
            "download_date AS transfer_date",
            "before.registrant_name AS old_owner",
            "registrant_name AS new_owner",
            "datediff(download_date, held_since) AS days_held",
        )
    )


def _compare_with_previous(snapshots: DataFrame) -> DataFrame:
    """Deduplicate records as `cells` arrays, and add each registration's previous record and the `differing` indexes.

    A registration has one record per snapshot, so the number of snapshots bounds each window partition. Only cells
    whose raw values differ are canonicalized.
    """
    window = Window.partitionBy("registration_number").orderBy("download_date")
    new, old = F.col("cells"), F.col("previous_cells")
    candidate_indexes = F.expr(
        "IF(cells != previous_cells, sequence(0, size(cells) - 1), array())"
    )

    def is_changed(index: Column) -> Column:
        canonical_values = F.array_distinct(
            F.transform(F.array(new[index], old[index]), canonical_cell)
        )
        return (new[index] != old[index]) & (F.size(canonical_values) > 1)

    return (
        snapshots.select(*RECORD_KEY, build_content_array(snapshots).alias("cells"))
        .distinct()
        .withColumns(
            {
                "previous_date": F.lag("download_date").over(window),
                "previous_cells": F.lag(new).over(window),
            }
        )
        .withColumn("differing", F.filter(candidate_indexes, is_changed))
    )


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot date with its previous and next date. One row per date is safe to sort and broadcast."""
    dates = snapshots.select("download_date").distinct()
    return F.broadcast(
        dates.selectExpr(
            "download_date",
            "lag(download_date) OVER (ORDER BY download_date) AS previous_snapshot",
            "lead(download_date) OVER (ORDER BY download_date) AS next_snapshot",
        )
    )
