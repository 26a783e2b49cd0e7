"""The registry history: every distinct version of a record, formatted as it was on the day it first appeared.

Content is deduplicated across the whole history. A record that changes from A to B and back to A has two rows, and
deletions are not recorded; `changes.compute_validity_periods` captures both cases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.fingerprints import content_fingerprint
from aeroledger.functions.text import quoted
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.key_index import KeyIndex
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.registry.records import (
    build_content_array,
    get_content_columns,
    flatten_registry,
)
from aeroledger.workspace import materialize

SNAPSHOT_ORDER = ("download_date", "registration_number")
RELEASE_ORDER = ("is_new", "row_pos", *SNAPSHOT_ORDER)


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Add a `fingerprint` of the row's content that ignores padding, number formatting and list order."""
    return records.withColumn(
        "fingerprint", content_fingerprint(build_content_array(records))
    )


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Drop exact duplicate records, keeping the earliest `download_date`, and flatten the result.

    Nearly all rows repeat the previous day's snapshot. Dropping them first avoids flattening or fingerprinting them.
    """
    record = F.expr(
        f"struct({', '.join(map(quoted, get_content_columns(snapshots)))}) AS record"
    )
    earliest = snapshots.groupBy(record).agg(
        F.expr("min(download_date) AS download_date")
    )
    return flatten_registry(earliest.selectExpr("download_date", "record.*"))


def deduplicate_by_fingerprint(records: DataFrame, *order_by: str) -> DataFrame:
    """Add a `fingerprint` column and keep the first row for each fingerprint, ordered by `order_by`."""
    row_struct = f"struct({', '.join(map(quoted, records.columns))})"
    first_row = F.expr(f"min_by({row_struct}, struct({', '.join(order_by)})) AS first")
    return (
        with_fingerprint(records)
        .groupBy("fingerprint")
        .agg(first_row)
        .selectExpr("first.*", "fingerprint")
    )


def build_registry_history(snapshots: DataFrame) -> DataFrame:
    """Build the history from snapshots alone."""
    return deduplicate_by_fingerprint(deduplicate_snapshots(snapshots), *SNAPSHOT_ORDER)


def align_to_history(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate snapshots and align them to the history's schema. Extra columns are dropped; missing ones raise."""
    records = deduplicate_snapshots(snapshots)
    required = get_content_columns(history)
    if missing := [name for name in required if name not in records.columns]:
        raise ValueError(
            f"the snapshot lacks these columns of the history: {', '.join(missing)}"
        )
    return records.selectExpr("download_date", *map(quoted, required))


def align_and_union(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union the history with the aligned snapshots. Snapshot rows are flagged `is_new` and have a null `row_pos`."""
    content_exprs = (
        f"ifnull({name}, '') AS {name}"
        for name in map(quoted, get_content_columns(history))
    )
    existing = history.selectExpr(
        "download_date", *content_exprs, "false AS is_new", "row_pos"
    )
    incoming = align_to_history(snapshots, history).selectExpr(
        "*", "true AS is_new", "bigint(NULL) AS row_pos"
    )
    return existing.unionByName(incoming)


def merge_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add previously unseen snapshot records to the history. Duplicates within the history are also removed."""
    return deduplicate_by_fingerprint(
        align_and_union(history, snapshots), *RELEASE_ORDER
    )


def find_new_records(
    aligned: DataFrame, key_index: KeyIndex, before: int | None = None
) -> DataFrame:
    """Return the first row of the aligned snapshots for each `fingerprint` that is not in `key_index`."""
    return key_index.unknown(
        deduplicate_by_fingerprint(aligned, *SNAPSHOT_ORDER), before
    )


def repeated_content(history: DataFrame) -> DataFrame:
    """Return each history row's fingerprint, along with that fingerprint's first position and row count."""
    rows = materialize(
        with_fingerprint(repartition_small_scan(history)).select(
            "row_pos", "fingerprint"
        )
    )
    stats = rows.groupBy("fingerprint").agg(
        F.expr("min(row_pos) AS first_pos"), F.expr("count(*) AS copies")
    )
    return join_aggregates(rows, stats, ["fingerprint"]).select(
        "row_pos", "fingerprint", "first_pos", "copies"
    )


def check_date_order(history: DataFrame) -> DataFrame:
    """Return each download date's row position range and how many of its rows follow a row with a later date.

    The unpartitioned window and the broadcast operate on one row per date, so both stay small.
    """
    later_dates = Window.orderBy(F.desc("download_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_later_positions = (
        history.groupBy("download_date")
        .agg(F.expr("min(row_pos) AS first_pos"))
        .select(
            "download_date", F.min("first_pos").over(later_dates).alias("overtaken_at")
        )
    )
    return (
        history.join(F.broadcast(first_later_positions), "download_date")
        .groupBy("download_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(row_pos) AS first_pos"),
            F.expr("max(row_pos) AS last_pos"),
            F.expr("count_if(row_pos > overtaken_at) AS late_rows"),
        )
        .withColumn("in_order", F.expr("late_rows = 0"))
    )
