"""Publish the stored submissions and keep the tag definitions in sync with them."""

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aeroledger.community import release, store, tags
from aeroledger.community.schema import with_tag_types
from aeroledger.session import run_concurrently
from aeroledger.sinks.csv_releases import Release, release_name, write_csv_release
from aeroledger.sinks.folders import published, write_table
from aeroledger.sources.schema_documents import (
    read_schema_document,
    list_schema_versions,
)
from aeroledger.sources.submissions import scan_submissions, scan_tag_definitions
from aeroledger.sources.tables import is_table
from aeroledger.storage import Location
from aeroledger.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DefinitionUpdate:
    """Whether the tag definitions need an update, the `new_tags` that trigger it, and the per-tag `changes`."""

    needed: bool
    new_tags: DataFrame
    changes: DataFrame


def publish_release(
    spark: SparkSession, submissions: str, output: str, run_date: date
) -> Release:
    """Publish all stored records as a CSV release named by the earliest creation date and `run_date`.

    Files that are not valid JSON are skipped and listed in OUTPUT/skipped_files.
    """
    return publish_parsed(
        materialize(store.parse_files(scan_submissions(spark, submissions))),
        output,
        run_date,
    )


def publish_parsed(parsed_df: DataFrame, output: str, run_date: date) -> Release:
    """Like `publish_release`, but for files that are already parsed and materialized."""
    spark = parsed_df.sparkSession
    records_df = store.explode_stored_records(parsed_df)
    sorted_df, extra_keys, first_day, _ = run_concurrently(
        spark,
        lambda: release.order_submissions(records_df),
        lambda: release.collect_extra_keys(records_df),
        lambda: release.get_first_creation_day(records_df),
        lambda: report_skipped_files(parsed_df, output),
    )
    start = first_day or run_date
    path = f"{output}/{release_name('community', start, run_date)}.csv"
    path = write_csv_release(release.community_release(sorted_df, extra_keys), path)
    return Release(path, start, run_date, release.build_release_records(sorted_df))


def export_submissions(
    spark: SparkSession, submissions: str, output: str, grouped: bool = True
) -> DataFrame:
    """Write all stored records as JSON Lines to OUTPUT/grouped (by identifier), or to OUTPUT/merged if not `grouped`.

    Files that are not valid JSON are skipped and listed in OUTPUT/skipped_files. Returns the exported records.
    """
    parsed_df = materialize(store.parse_files(scan_submissions(spark, submissions)))
    records_df = store.explode_stored_records(parsed_df)
    target_path = f"{output}/{'grouped' if grouped else 'merged'}"
    run_concurrently(
        spark,
        lambda: write_submissions(records_df, target_path, grouped),
        lambda: report_skipped_files(parsed_df, output),
    )
    return records_df


def write_submissions(records_df: DataFrame, path: str, grouped: bool) -> None:
    """Publish stored records as a directory of JSON Lines files."""
    with published(records_df.sparkSession, path) as staging_path:
        store.serialize_records(records_df, grouped).write.text(staging_path)


def check_definitions(
    spark: SparkSession, submissions: str, definitions: str
) -> DefinitionUpdate:
    """Find undeclared tags in the stored records and report whether the definitions need an update. Writes no output."""
    return _diff_definitions(store.read_records(spark, submissions), definitions)


def update_definitions(
    spark: SparkSession, submissions: str, definitions: str, output: str
) -> DefinitionUpdate:
    """If some stored tag is undeclared, rebuild the definitions from use as OUTPUT/tag_definitions.parquet.

    If `definitions` is a schema document or a folder of its versions, the next version goes to `output` as well.
    """
    return update_definitions_from_records(
        store.read_records(spark, submissions), definitions, output
    )


def update_definitions_from_records(
    records_df: DataFrame, definitions: str, output: str
) -> DefinitionUpdate:
    """Like `update_definitions`, but for records that are already loaded."""
    update = _diff_definitions(records_df, definitions)
    if update.needed:
        next_definitions_df = update.changes.selectExpr(
            "tag_name", "next_type AS json_type"
        ).dropna()
        next_definitions_df = write_table(
            next_definitions_df.orderBy("tag_name"), f"{output}/tag_definitions.parquet"
        )
        if not is_table(definitions):
            _write_next_version(next_definitions_df, definitions, output)
    return update


def report_skipped_files(parsed_df: DataFrame, output: str) -> None:
    """List the files that are not valid JSON in OUTPUT/skipped_files and log their count."""
    path = f"{output}/skipped_files"
    if skipped_count := write_table(
        store.find_unparsable_files(parsed_df).hint("rebalance"), path
    ).count():
        log.warning("skipped %d files that are not JSON; see %s", skipped_count, path)


def _diff_definitions(records_df: DataFrame, definitions: str) -> DefinitionUpdate:
    declared_df = scan_tag_definitions(records_df.sparkSession, definitions)
    comparison_df = materialize(
        tags.compare_definitions(tags.get_first_seen_types(records_df), declared_df)
    )
    new_tags_df = comparison_df.filter("declared_type IS NULL").selectExpr(
        "tag_name", "json_type AS next_type"
    )
    needs_update = not new_tags_df.isEmpty()
    return DefinitionUpdate(
        needs_update,
        new_tags_df,
        tags.evolve_tag_definitions(comparison_df, needs_update),
    )


def _write_next_version(
    next_definitions_df: DataFrame, definitions: str, output: str
) -> None:
    """Write the updated schema with the next version number, unless a previous run already wrote the same document."""
    spark = next_definitions_df.sparkSession
    document = with_tag_types(
        read_schema_document(spark, definitions), dict(next_definitions_df.collect())
    )
    input_versions, output_versions = (
        list_schema_versions(spark, path, missing_ok=True)
        for path in (definitions, output)
    )
    if not output_versions or read_schema_document(spark, output) != document:
        next_version = max([*input_versions, *output_versions], default=1) + 1
        Location(spark, f"{output}/submission.v{next_version}.schema.json").create(
            json.dumps(document, indent=2) + "\n"
        )
