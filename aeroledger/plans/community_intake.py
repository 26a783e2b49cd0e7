"""Ingest contribution forms: validate them, store the approved ones, and propose tag definitions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.community import approval, store, tags, validation
from aeroledger.community.forms import explode_form_records, parse_forms
from aeroledger.plans import community_store
from aeroledger.session import run_concurrently
from aeroledger.sinks.csv_releases import Release
from aeroledger.sinks.folders import write_table
from aeroledger.sinks.named_files import write_named_files
from aeroledger.sources.submissions import (
    read_submission_schema,
    scan_forms,
    scan_submissions,
    scan_tag_definitions,
)
from aeroledger.storage import Location
from aeroledger.workspace import materialize


class ValidatedForms(NamedTuple):
    """The materialized `parsed` forms and their validation errors (`problems`)."""

    parsed: DataFrame
    problems: DataFrame


def validate_forms(
    spark: SparkSession,
    forms: str,
    submissions: str,
    definitions: str,
    bare_json: bool = False,
) -> ValidatedForms:
    """Validate all forms against the schema and the tag types of the stored `submissions`.

    Throughout this module, `definitions` is a schema document, a directory of its versions, or a table of declared tags.
    """
    required_cols = "issue_number", "has_payload", "broken_payload", "records"
    parsed_df, schema, known_types_df = run_concurrently(
        spark,
        lambda: materialize(
            parse_forms(scan_forms(spark, forms), bare_json).select(*required_cols)
        ),
        lambda: read_submission_schema(spark, definitions),
        lambda: tags.get_first_seen_types(store.read_records(spark, submissions)),
    )
    return ValidatedForms(
        parsed_df, validation.find_form_problems(parsed_df, schema, known_types_df)
    )


def validate_approved_forms(
    spark: SparkSession, forms: str, definitions: str
) -> ValidatedForms:
    """Revalidate the approved forms against the schema. Stored tag types are not checked."""
    parsed_df = materialize(
        parse_forms(scan_forms(spark, forms).filter("approved_at IS NOT NULL"))
    )
    return ValidatedForms(
        parsed_df,
        validation.find_form_problems(
            parsed_df, read_submission_schema(spark, definitions)
        ),
    )


def triage_forms(
    spark: SparkSession,
    forms: str,
    submissions: str,
    definitions: str,
    output: str,
    bare_json: bool = False,
) -> DataFrame:
    """Return each form's validation result, and write each error with its form, record and path to OUTPUT/problems.

    Tag types are compared only with the stored `submissions`, so forms are validated independently. With
    `bare_json`, each `issue_body` is a raw JSON payload rather than a form.
    """
    parsed_df, problems_df = validate_forms(
        spark, forms, submissions, definitions, bare_json
    )
    return validation.triage_submissions(
        parsed_df, write_table(problems_df.hint("rebalance"), f"{output}/problems")
    )


def approve_forms(
    spark: SparkSession, forms: str, definitions: str, output: str
) -> DataFrame:
    """Write each approved form's records, with submission metadata, to OUTPUT/community/DAY/USER_DAY_HASH.json.

    Approved forms that fail schema validation are quarantined in OUTPUT/set_aside with their errors. File names
    depend only on the form, so reruns create no duplicates. Returns the written records.
    """
    batches_df = _build_approved_batches(spark, forms, definitions, output)
    write_named_files(approval.build_batch_files(batches_df), output)
    return approval.explode_batch_records(batches_df)


def forms_to_release(
    spark: SparkSession,
    forms: str,
    store_folder: str,
    definitions: str,
    output: str,
    run_date: date,
    landed: str | None = None,
) -> Release:
    """Run the end-to-end community job: store approved forms, update the tag definitions and publish the updated store.

    The store consists of the `store_folder` directory tree plus an optional table of previously `landed` files. Existing
    file names are skipped, so stored files are immutable and a rerun writes the same release. `is_new` flags the
    release rows added by this run. Updated definitions are written to OUTPUT/next.
    """
    Location(spark, store_folder).make_folder()
    existing_files_df = scan_submissions(spark, store_folder)
    if landed is not None:
        landed_df = scan_submissions(spark, landed)
        existing_files_df = landed_df.unionByName(
            existing_files_df.join(
                landed_df.select("file_path"), "file_path", "left_anti"
            )
        )
    existing_parsed_df, batches_df = run_concurrently(
        spark,
        lambda: materialize(store.parse_files(existing_files_df)),
        lambda: _build_approved_batches(spark, forms, definitions, output),
    )
    new_files_df = materialize(
        approval.build_batch_files(batches_df)
        .toDF("file_path", "content")
        .join(existing_parsed_df, "file_path", "left_anti")
    )
    write_named_files(new_files_df.toDF("name", "content"), store_folder)

    parsed_df = existing_parsed_df.unionByName(
        materialize(store.parse_files(new_files_df))
    )
    release, _ = run_concurrently(
        spark,
        lambda: community_store.publish_parsed(parsed_df, output, run_date),
        lambda: community_store.update_definitions_from_records(
            store.explode_stored_records(parsed_df), definitions, f"{output}/next"
        ),
    )
    release_df = release.rows.join(
        new_files_df.select("file_path", F.lit(True).alias("is_new")),
        "file_path",
        "left",
    )
    return Release(
        release.path, release.start, release.end, release_df.fillna({"is_new": False})
    )


def propose_definitions(
    spark: SparkSession, forms: str, definitions: str, output: str
) -> DataFrame:
    """Write the proposed tag definitions for each approved form with an undeclared tag to OUTPUT/proposals."""
    accepted_df = approval.filter_accepted_forms(
        *validate_approved_forms(spark, forms, definitions)
    )
    proposals_df = tags.proposed_definitions(
        explode_form_records(accepted_df), scan_tag_definitions(spark, definitions)
    )
    sorted_df = proposals_df.hint("rebalance", "issue_number").sortWithinPartitions(
        "issue_number", "tag_name"
    )
    return write_table(sorted_df, f"{output}/proposals")


def _build_approved_batches(
    spark: SparkSession, forms: str, definitions: str, output: str
) -> DataFrame:
    parsed_df, problems_df = validate_approved_forms(spark, forms, definitions)
    quarantined_df = write_table(problems_df.hint("rebalance"), f"{output}/set_aside")
    with_metadata_df = approval.add_submission_metadata(
        approval.filter_accepted_forms(parsed_df, quarantined_df)
    )
    return materialize(approval.with_content_address(with_metadata_df))
