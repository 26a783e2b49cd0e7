"""Jobs that ingest raw registry downloads and publish the history of distinct record versions."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.days import (
    collect_distinct_days,
    filter_by_day_range,
    resolve_day_range,
)
from aeroledger.operators.key_index import KeyIndex
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.registry import downloads, volumes
from aeroledger.registry import history as versions
from aeroledger.session import run_concurrently
from aeroledger.sinks.csv_releases import Release, release_name, write_csv_release
from aeroledger.sinks.folders import recover, write_partitions, write_table
from aeroledger.sinks.release_parts import read_manifest, compute_release_digest
from aeroledger.sources.csv_releases import resolve_release
from aeroledger.sources.registry import (
    scan_registry_codes,
    scan_registry_csv,
    scan_registry_snapshots,
    scan_registry_zips,
    unpack_zips,
)
from aeroledger.storage import Location
from aeroledger.workspace import materialize

log = logging.getLogger(__name__)


def ingest_zips(
    spark: SparkSession,
    source: str,
    output: str,
    layout: volumes.VolumeLayout = volumes.DEFAULT_LAYOUT,
) -> DataFrame:
    """Load dated ZIP files into OUTPUT/records and OUTPUT/quarantine, overwriting the partition of each loaded date.

    Returns the written records. Their folder can be passed to `publish_history` as `snapshots`.
    """
    return _ingest_zips(scan_registry_zips(spark, source), output, layout)


def ingest_downloads(
    spark: SparkSession, source: str, codes: str, output: str
) -> DataFrame:
    """Load full downloads like `ingest_zips`, with all history columns, and decode coded values using `codes`.

    A volume missing an archive member or a required column is quarantined, since its blank values would be mistaken
    for new record versions.
    """
    code_lookup = scan_registry_codes(spark, codes)
    return _ingest_zips(
        scan_registry_zips(spark, source),
        output,
        downloads.DOWNLOAD_LAYOUT,
        code_lookup,
    )


def release_downloads(
    spark: SparkSession,
    source: str,
    codes: str,
    output: str,
    history: str | None = None,
) -> Release:
    """Run the daily job end to end: ingest raw downloads, merge them into `history`, and publish the result."""
    snapshots = downloads.build_daily_snapshots(
        ingest_downloads(spark, source, codes, output)
    )
    history_df = _load_published_history(spark, history, output)
    if history_df is not None:
        snapshots = downloads.restore_missing_commas(snapshots, history_df)
    return publish_snapshots(snapshots, output, history_df)


def publish_history(
    spark: SparkSession,
    snapshots: str,
    output: str,
    history: str | None = None,
    day: date | None = None,
    undated_as: date | None = None,
    aliases: Sequence[tuple[str, str]] = (),
) -> Release:
    """Merge the snapshot of `day`, or all snapshots, into the published `history`, and publish the result as CSV.

    A new history is started only if none is given. An unreadable history is an error, because publishing a single day
    would drop all earlier records. Out-of-order dates in the new release are logged and reported in
    OUTPUT/date_order/NAME. An empty release is named using `undated_as`. Use `aliases` to import a history with
    different column headers; see `scan_registry_csv`.
    """
    snapshots_df = filter_by_day_range(
        scan_registry_snapshots(spark, snapshots),
        "download_date",
        resolve_day_range(day),
    )
    return publish_snapshots(
        snapshots_df,
        output,
        _load_published_history(spark, history, output, aliases),
        undated_as,
    )


def append_snapshots(
    spark: SparkSession,
    snapshots: str,
    output: str,
    history: str | None = None,
    day: date | None = None,
) -> Release:
    """Run `publish_history` incrementally, without parsing, fingerprinting or shuffling existing rows again.

    OUTPUT/fingerprints indexes the release that this job last published. If `history` is that release, the snapshots
    are deduplicated against the index and the new release reuses the existing parts. Any other history triggers a
    one-time full merge and index rebuild, as does a history whose run stopped before updating the index.
    """
    snapshots_df = filter_by_day_range(
        scan_registry_snapshots(spark, snapshots),
        "download_date",
        resolve_day_range(day),
    )
    return append_with_index(snapshots_df, output, history)


def append_with_index(
    snapshots: DataFrame, output: str, history: str | None = None
) -> Release:
    """Append a DataFrame of snapshots to the history; see `append_snapshots`."""
    spark = snapshots.sparkSession
    history_df = _load_published_history(spark, history, output)
    index = KeyIndex(spark, f"{output}/fingerprints", "fingerprint")
    previous_path = history and resolve_release(spark, history)
    indexed_digest, *date_bounds = (index.label() or "").split(" ")
    if history is None or indexed_digest != _get_release_digest(spark, previous_path):
        release = publish_snapshots(snapshots, output, history_df, extendable=True)
        index.clear()
        index.add(
            versions.with_fingerprint(release.rows.drop("is_new")), 0, _label(release)
        )
        return release

    unindexed_records = versions.find_new_records(
        versions.align_to_history(snapshots, history_df), index
    )
    new_records = materialize(unindexed_records.orderBy(*versions.SNAPSHOT_ORDER))
    known_days = list(map(date.fromisoformat, date_bounds))
    new_days = collect_distinct_days(new_records, "download_date")
    if new_days and known_days and new_days[0] < known_days[-1]:
        log.warning(
            "download dates decrease: rows from %s on follow a history that ends later",
            new_days[0],
        )
    covered_days = [*known_days, *collect_distinct_days(snapshots, "download_date")]
    start = min(covered_days, default=None)
    end = max(covered_days, default=None)
    previous_row_count = (
        read_manifest(spark, previous_path).agg(F.sum("rows")).first()[0]
    )

    path = f"{output}/{release_name('registry', start, end)}.csv"
    path = write_csv_release(
        new_records.select(history_df.drop("row_pos").columns),
        path,
        after=previous_path,
    )
    rows = (
        scan_registry_csv(spark, path)
        .fillna("")
        .withColumn("is_new", F.col("row_pos") > previous_row_count)
    )
    release = Release(path, start, end, rows.drop("row_pos"))
    index.add(new_records, index.segments()[-1] + 1, _label(release))
    return release


def publish_snapshots(
    snapshots: DataFrame,
    output: str,
    history: DataFrame | None = None,
    undated_as: date | None = None,
    extendable: bool = False,
) -> Release:
    """Merge and publish snapshots and a history that are already loaded as DataFrames; see `publish_history`."""
    spark = snapshots.sparkSession
    dates = snapshots.select("download_date")
    if history is None:
        merged, sort_keys = (
            versions.build_registry_history(snapshots).withColumn(
                "is_new", F.lit(True)
            ),
            versions.SNAPSHOT_ORDER,
        )
    else:
        merged, sort_keys = (
            versions.merge_snapshots(repartition_small_scan(history), snapshots),
            versions.RELEASE_ORDER,
        )
        dates = dates.union(history.select("download_date"))

    rows, (min_date, max_date) = run_concurrently(
        spark,
        lambda: materialize(
            merged.drop("fingerprint").orderBy(*sort_keys).drop("row_pos")
        ),
        dates.selectExpr("min(download_date)", "max(download_date)").first,
    )
    start = min_date or undated_as
    end = max_date or undated_as
    name = release_name("registry", start, end)
    path = f"{output}/{name}.csv"
    report_tasks = (
        []
        if history is None
        else [lambda: _report_date_order(rows, f"{output}/date_order/{name}")]
    )
    path, *_ = run_concurrently(
        spark,
        lambda: write_csv_release(rows.drop("is_new"), path, extendable),
        *report_tasks,
    )
    return Release(path, start, end, rows)


def _ingest_zips(
    zips: DataFrame,
    output: str,
    layout: volumes.VolumeLayout,
    codes: DataFrame | None = None,
) -> DataFrame:
    spark = zips.sparkSession
    days, blocks = run_concurrently(
        spark,
        lambda: collect_distinct_days(zips, "download_date"),
        lambda: unpack_zips(zips, layout.members),
    )
    records = volumes.resolve_registry_refs(blocks, layout)
    if codes is not None:
        records = downloads.decode_coded_columns(records, codes)
    rejected = volumes.find_rejected_lines(blocks, layout).hint(
        "rebalance", "download_date"
    )
    run_concurrently(
        spark,
        lambda: write_partitions(records, f"{output}/records", "download_date", days),
        lambda: write_partitions(
            rejected, f"{output}/quarantine", "download_date", days
        ),
    )
    stored_records = spark.read.schema(records.schema).parquet(f"{output}/records")
    return stored_records.filter(F.col("download_date").isin(days)).selectExpr(
        *records.columns
    )


def _load_published_history(
    spark: SparkSession,
    history: str | None,
    output: str,
    aliases: Sequence[tuple[str, str]] = (),
) -> DataFrame | None:
    recover(Location(spark, output))
    return None if history is None else scan_registry_csv(spark, history, aliases)


def _get_release_digest(spark: SparkSession, release_path: str) -> str | None:
    manifest = read_manifest(spark, release_path)
    return None if manifest is None else compute_release_digest(manifest)


def _label(release: Release) -> str:
    """Build the index label for a release: its digest, followed by its start and end dates if it has any."""
    date_bounds = (str(day) for day in (release.start, release.end) if day)
    return " ".join(
        [_get_release_digest(release.rows.sparkSession, release.path), *date_bounds]
    )


def _report_date_order(rows: DataFrame, path: str) -> None:
    dates_with_pos = rows.select(
        "download_date", F.monotonically_increasing_id().alias("row_pos")
    )
    report = write_table(versions.check_date_order(dates_with_pos), path)
    if late_days := collect_distinct_days(
        report.filter("NOT in_order"), "download_date"
    ):
        log.warning(
            "download dates decrease: rows of %d dates, from %s on, come late; see %s",
            len(late_days),
            late_days[0],
            path,
        )
