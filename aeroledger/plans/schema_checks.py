"""Jobs that validate stored data against JSON schemas and export the default schemas for editing."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeroledger.community import store, validation
from aeroledger.fleet.schema import build_catalog_schema, find_schema_violations
from aeroledger.functions.json_schema import JsonSchema
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.plans.community_store import report_skipped_files
from aeroledger.session import run_concurrently
from aeroledger.sinks.folders import write_table
from aeroledger.sources.fleet import scan_catalog_texts
from aeroledger.sources.schema_documents import (
    read_schema_document,
    list_schema_versions,
)
from aeroledger.sources.submissions import read_submission_schema, scan_submissions
from aeroledger.storage import Location
from aeroledger.workspace import materialize


def check_submissions(
    spark: SparkSession,
    submissions: str,
    schemas: str,
    output: str,
    versions: Sequence[int] | None = None,
) -> DataFrame:
    """Validate every stored record against the given schema `versions` in `schemas`, defaulting to the latest.

    Violations are written to OUTPUT/breaches. Those absent under the previous version are flagged `is_new`, which
    shows what a new version would reject. Files that are not valid JSON are listed in OUTPUT/skipped_files.
    """
    paths = list_schema_versions(spark, schemas)
    target_versions = sorted(set(versions or [max(paths)]))
    if unknown_versions := [
        version for version in target_versions if version not in paths
    ]:
        raise ValueError(f"{schemas} has no version {unknown_versions[0]}")
    previous_versions = {
        version: max((v for v in paths if v < version), default=None)
        for version in target_versions
    }
    versions_to_load = [
        version
        for version in paths
        if version in target_versions or version in previous_versions.values()
    ]
    validators = {
        version: JsonSchema(read_schema_document(spark, paths[version]))
        for version in versions_to_load
    }

    parsed = materialize(store.parse_files(scan_submissions(spark, submissions)))
    violations = validation.compare_versions(
        store.explode_stored_records(parsed), validators, previous_versions
    )
    write_tasks = lambda: write_table(
        violations, f"{output}/breaches"
    ), lambda: report_skipped_files(parsed, output)
    return run_concurrently(spark, *write_tasks)[0]


def check_catalogs(
    spark: SparkSession, catalogs: str, output: str, schema: str | None = None
) -> DataFrame:
    """Validate every catalog against `schema`, or the default schema, and write violations to OUTPUT/breaches."""
    validator = JsonSchema(
        build_catalog_schema()
        if schema is None
        else read_schema_document(spark, schema)
    )
    return write_table(
        find_schema_violations(
            repartition_small_scan(scan_catalog_texts(spark, catalogs)), validator
        ),
        f"{output}/breaches",
    )


def export_schemas(spark: SparkSession, definitions: str, output: str) -> DataFrame:
    """Write the default schemas as version 1 in OUTPUT/submission and OUTPUT/catalog, and return their paths.

    Existing files are never overwritten, since they may have been edited.
    """
    documents = {
        "submission": read_submission_schema(spark, definitions).document,
        "catalog": build_catalog_schema(),
    }
    files = {
        name: Location(spark, f"{output}/{name}/{name}.v1.schema.json")
        for name in documents
    }
    for name, file in files.items():
        if not file.exists():
            file.create(json.dumps(documents[name], indent=2) + "\n")
    return spark.createDataFrame(
        [(name, file.uri) for name, file in files.items()], "schema string, path string"
    )
