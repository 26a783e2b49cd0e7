"""Publish the daily bundle: the ADS-B, registry and community releases, plus a manifest listing them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from aeroledger.plans import adsb_history, community_store, registry_history
from aeroledger.session import run_concurrently
from aeroledger.sinks.csv_releases import Release, release_name
from aeroledger.sinks.folders import write_table
from aeroledger.sources.csv_releases import scan_release_lines


def publish_bundle(
    spark: SparkSession,
    run_date: date,
    output: str,
    *,
    adsb_releases: str,
    positions: str,
    registry_release: str | None,
    registry_snapshots: str,
    submissions: str,
) -> DataFrame:
    """Publish the three releases to `output` concurrently, then write and return the manifest OUTPUT/manifest/RUN_DATE.

    Row counts are read back from the written files. The manifest is written last, so it marks the bundle as complete.
    """
    adsb, registry, community = run_concurrently(
        spark,
        lambda: adsb_history.extend_release(
            spark, adsb_releases, positions, output, undated_as=run_date
        ),
        lambda: registry_history.publish_history(
            spark, registry_snapshots, output, registry_release, undated_as=run_date
        ),
        lambda: community_store.publish_release(spark, submissions, output, run_date),
    )
    manifest_dfs = [
        _build_manifest_row(spark, *pair)
        for pair in (("adsb", adsb), ("registry", registry), ("community", community))
    ]
    return write_table(
        reduce(DataFrame.union, manifest_dfs), f"{output}/manifest/{run_date}"
    )


def _build_manifest_row(
    spark: SparkSession, dataset: str, release: Release
) -> DataFrame:
    return scan_release_lines(spark, release.path).selectExpr(
        f"'{dataset}' AS dataset",
        f"'{release_name(dataset, release.start, release.end)}' AS release_name",
        f"DATE '{release.start}' AS start_date",
        f"DATE '{release.end}' AS end_date",
        "count(*) AS row_count",
    )
