"""ADS-B queries over a directory of input tables. Queries that publish files write to a new shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.adsb import consolidation, history, movement, profiles, releases, traces
from aeroledger.days import ONE_DAY
from aeroledger.plans import adsb_history, trace_ingest
from aeroledger.sources.tables import read_table, scan_positions, table_path
from aeroledger.sources.traces import list_traces
from aeroledger.workspace import new_output_path


def consolidate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most informative identity per aircraft-day from the stored positions."""
    return consolidation.consolidate_airframes(read_table(spark, data_dir, "positions"))


def identity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every identity reported per aircraft-day, with its observation count, subsumption flag and rank."""
    return consolidation.rank_identity_candidates(
        read_table(spark, data_dir, "positions")
    )


def aircraft_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transponder codes that have trace files in each export."""
    return traces.build_aircraft_manifest(
        list_traces(spark, table_path(data_dir, "trace_docs"))
    )


def screen_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trace file, quarantine the rejected ones, and return each file's status or rejection reason."""
    return trace_ingest.quarantine_traces(
        spark, table_path(data_dir, "trace_docs"), new_output_path(spark, "screening")
    )


def decode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every point of each valid trace file into a position row with all columns."""
    return traces.explode_traces(
        traces.screen_traces(list_traces(spark, table_path(data_dir, "trace_docs")))
    )


def store_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positions partitioned by export date to enable partition pruning, and return the written table."""
    output_path = f"{new_output_path(spark, 'adsb-days')}/positions"
    trace_ingest.write_positions(
        read_table(spark, data_dir, "positions").hint("rebalance", "export_date"),
        output_path,
    )
    return scan_positions(spark, output_path)


def daily_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a release from each export's trace files, and return the rows of all those releases."""
    return trace_ingest.release_days(
        spark, table_path(data_dir, "trace_docs"), new_output_path(spark, "adsb-days")
    )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trace archives and consolidate them to one identity per archive and aircraft."""
    return trace_ingest.ingest_archives(
        spark,
        table_path(data_dir, "trace_archives"),
        new_output_path(spark, "archives"),
    )


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days strictly between the first and the last stored export, and combine them."""
    min_date, max_date = (
        read_table(spark, data_dir, "positions")
        .selectExpr("min(export_date)", "max(export_date)")
        .first()
    )
    start = min_date and min_date + ONE_DAY
    positions_path = table_path(data_dir, "positions")
    output_path = new_output_path(spark, "backfill")
    df = adsb_history.backfill(
        spark,
        positions_path,
        output_path,
        start=start or date.max,
        end=max_date or date.max,
    )
    return _with_date_columns(df, range_start=start, range_end=max_date)


def append_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the published history with the days of stored positions that it does not cover yet."""
    releases_path = table_path(data_dir, "airframe_releases")
    positions_path = table_path(data_dir, "positions")
    release = adsb_history.extend_release(
        spark, releases_path, positions_path, new_output_path(spark, "adsb-history")
    )
    return _with_date_columns(
        release.rows, release_start=release.start, release_end=release.end
    )


def append_by_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `append_release` as the daily job does: on a single CSV release whose part files the next release reuses."""
    output_path = new_output_path(spark, "adsb-history")
    base_release = adsb_history.combine_releases(
        spark, table_path(data_dir, "airframe_releases"), output_path
    )
    release = adsb_history.extend_release(
        spark, base_release.path, table_path(data_dir, "positions"), output_path
    )
    return _with_date_columns(
        release.rows, release_start=release.start, release_end=release.end
    )


def concat_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the releases of multiple runs, adding the date range covered by their file names."""
    releases_path = table_path(data_dir, "airframe_releases")
    release = adsb_history.combine_releases(
        spark, releases_path, new_output_path(spark, "adsb-history")
    )
    return _with_date_columns(
        release.rows, release_start=release.start, release_end=release.end
    )


def release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily coverage of the published releases, including gaps and overlaps."""
    return releases.compute_release_coverage(
        read_table(spark, data_dir, "airframe_releases")
    )


def release_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days on which overlapping releases conflict, to be resolved before the releases are combined."""
    return releases.find_release_conflicts(
        read_table(spark, data_dir, "airframe_releases")
    )


def identity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each transponder code kept the same registration."""
    return history.build_identity_periods(
        read_table(spark, data_dir, "airframe_releases")
    )


def best_known_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with the latest known value of each attribute per transponder code."""
    return history.get_latest_identity(read_table(spark, data_dir, "airframe_releases"))


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations observed under multiple transponder codes on the same day."""
    return history.summarize_registration_conflicts(
        read_table(spark, data_dir, "airframe_releases")
    )


def conflicting_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration conflicts as one row per code, for placeholders with too many codes to fit in one row."""
    return history.find_conflicting_codes(
        read_table(spark, data_dir, "airframe_releases")
    )


def daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute take-offs, airborne time and distance flown per aircraft-day."""
    return movement.compute_daily_utilisation(read_table(spark, data_dir, "positions"))


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days with implausible position jumps, caused by bad fixes or a code shared by several aircraft."""
    return movement.detect_shared_codes(read_table(spark, data_dir, "positions"))


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each export, for review before release."""
    return profiles.feed_quality(read_table(spark, data_dir, "positions"))


def heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that account for at least 1% of an export's rows, such as factory defaults."""
    return profiles.find_heavy_hitter_codes(read_table(spark, data_dir, "positions"))


def distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts by type, per day and over the trailing week."""
    return profiles.estimate_distinct_aircraft(read_table(spark, data_dir, "positions"))


def type_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of altitude and speed per aircraft type."""
    return profiles.estimate_type_envelopes(read_table(spark, data_dir, "positions"))


def _with_date_columns(df: DataFrame, **dates: date | None) -> DataFrame:
    return df.withColumns(
        {name: F.lit(day).cast("date") for name, day in dates.items()}
    )
