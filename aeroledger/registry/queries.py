"""Registry queries over a directory of input tables. Queries that publish files write to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from aeroledger.plans import registry_history
from aeroledger.registry import changes, history, records
from aeroledger.sources.tables import read_table, table_path, table_paths
from aeroledger.workspace import new_output_path


def daily_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the published history with previously unseen snapshot records."""
    snapshots_path = table_path(data_dir, "registry_snapshots")
    history_path = table_path(data_dir, "registry_published")
    return registry_history.publish_history(
        spark, snapshots_path, new_output_path(spark, "registry"), history_path
    ).rows


def indexed_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `daily_release` incrementally: a run without snapshots indexes the history, and the next run appends."""
    snapshots = read_table(spark, data_dir, "registry_snapshots")
    output_path = new_output_path(spark, "registry")
    history_path = table_path(data_dir, "registry_published")
    indexed = registry_history.append_with_index(
        snapshots.limit(0), output_path, history_path
    )
    return registry_history.append_with_index(snapshots, output_path, indexed.path).rows


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the history of distinct record versions from the snapshots alone."""
    snapshots_path = table_path(data_dir, "registry_snapshots")
    return registry_history.publish_history(
        spark, snapshots_path, new_output_path(spark, "registry")
    ).rows.drop("is_new")


def zip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw registry ZIPs, joining each record to its model and engine."""
    return registry_history.ingest_zips(
        spark, table_path(data_dir, "registry_zips"), new_output_path(spark, "volumes")
    )


def zip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the history of distinct record versions directly from the raw ZIPs."""
    output_path = new_output_path(spark, "volumes")
    snapshots = registry_history.ingest_zips(
        spark, table_path(data_dir, "registry_zips"), output_path
    )
    return registry_history.publish_snapshots(snapshots, output_path).rows.drop(
        "is_new"
    )


def download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full registry downloads, producing every history column with all codes decoded."""
    input_paths = table_paths(data_dir, "registry_downloads", "registry_codes")
    return registry_history.ingest_downloads(
        spark, *input_paths, new_output_path(spark, "downloads")
    )


def download_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the published history with previously unseen records, read directly from the raw downloads."""
    *input_paths, history_path = table_paths(
        data_dir, "registry_downloads", "registry_codes", "registry_published"
    )
    return registry_history.release_downloads(
        spark, *input_paths, new_output_path(spark, "downloads"), history_path
    ).rows


def flatten_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct snapshot records, flattened to the string columns of a release, with their airframe IDs."""
    return _read_flat_snapshots(spark, data_dir).distinct()


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint for every history row and identify duplicates of earlier rows."""
    return history.repeated_content(read_table(spark, data_dir, "registry_published"))


def order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the published history is sorted by download date and report where it is not."""
    return history.check_date_order(read_table(spark, data_dir, "registry_published"))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's field changes between consecutive snapshots, ignoring formatting differences."""
    return changes.compute_field_changes(_read_flat_snapshots(spark, data_dir))


def validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity periods per registration, including the reverts and deletions that the history omits."""
    return changes.compute_validity_periods(_read_flat_snapshots(spark, data_dir))


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the registrations added, removed, changed and reformatted per snapshot, to detect bad downloads."""
    return changes.compute_daily_turnover(_read_flat_snapshots(spark, data_dir))


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airframe's ownership transfers, tracked across registration changes."""
    return changes.find_ownership_transfers(
        read_table(spark, data_dir, "registry_published")
    )


def _read_flat_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.flatten_registry(read_table(spark, data_dir, "registry_snapshots"))
