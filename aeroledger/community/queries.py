"""Community queries over a directory of input tables. Queries that publish files write to a new shared directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.community import approval, forms, store, syntax, tags, validation
from aeroledger.days import DEFAULT_RUN_DATE
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.plans import community_intake, community_store
from aeroledger.session import run_concurrently
from aeroledger.sources.submissions import read_submission_schema, scan_submissions
from aeroledger.sources.tables import read_table, table_path, table_paths
from aeroledger.workspace import new_output_path


def extract_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload and contributor name from each form."""
    fields_df = forms.extract_form_fields(
        repartition_small_scan(read_table(spark, data_dir, "submission_forms"))
    )
    return fields_df.select("issue_number", "method", "payload", "contributor_name")


def json_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and surrounding text of the first JSON syntax error in each malformed payload."""
    return syntax.locate_json_errors(_load_parsed_forms(spark, data_dir))


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submission schema violation, with its form, record and path."""
    read_schema = partial(
        read_submission_schema, spark, table_path(data_dir, "tag_definitions")
    )
    return validation.validate_submissions(
        *run_concurrently(
            spark, partial(_load_parsed_forms, spark, data_dir), read_schema
        )
    )


def tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form tags whose type conflicts with the type already used in stored submissions."""
    records_df = forms.explode_form_records(_load_parsed_forms(spark, data_dir))
    return tags.find_tag_type_conflicts(
        records_df,
        tags.get_first_seen_types(store.load_stored_records(spark, data_dir)),
    )


def triage_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict per form, checking payload presence, JSON syntax, schema and tag types in that order."""
    input_paths = table_paths(
        data_dir, "submission_forms", "submission_files", "tag_definitions"
    )
    return community_intake.triage_forms(
        spark, *input_paths, new_output_path(spark, "triage")
    )


def form_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error in each form, with its record and path."""
    input_paths = table_paths(
        data_dir, "submission_forms", "submission_files", "tag_definitions"
    )
    return community_intake.validate_forms(spark, *input_paths).problems


def approve_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add submission metadata to the records of approved forms, write them as batch files, and return them."""
    input_paths = table_paths(data_dir, "submission_forms", "tag_definitions")
    return community_intake.approve_forms(
        spark, *input_paths, new_output_path(spark, "approved")
    )


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records of each approved batch, with the batch's total record count."""
    validation_result = community_intake.validate_approved_forms(
        spark, *table_paths(data_dir, "submission_forms", "tag_definitions")
    )
    return approval.preview_batches(approval.filter_accepted_forms(*validation_result))


def schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed tag definitions for each approved form that introduces undeclared tags."""
    input_paths = table_paths(data_dir, "submission_forms", "tag_definitions")
    return community_intake.propose_definitions(
        spark, *input_paths, new_output_path(spark, "proposals")
    )


def schema_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tag definitions from all stored submissions and return the outcome for each tag."""
    input_paths = table_paths(data_dir, "submission_files", "tag_definitions")
    return community_store.update_definitions(
        spark, *input_paths, new_output_path(spark, "definitions")
    ).changes


def new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored tags not yet declared in the schema, with their inferred types. Nothing is written."""
    input_paths = table_paths(data_dir, "submission_files", "tag_definitions")
    return community_store.check_definitions(spark, *input_paths).new_tags


def daily_release(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Publish all stored submissions as one table ordered by creation time, and return its rows."""
    submissions_path = table_path(data_dir, "submission_files")
    release = community_store.publish_release(
        spark, submissions_path, new_output_path(spark, "community"), run_date
    )
    return release.rows.withColumn("release_start", F.lit(release.start))


def forms_to_release(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Store approved forms alongside existing submissions, update the tag definitions, and return the release rows."""
    forms_path, definitions_path, submissions_path = table_paths(
        data_dir, "submission_forms", "tag_definitions", "submission_files"
    )
    output_path = new_output_path(spark, "community")
    release = community_intake.forms_to_release(
        spark,
        forms_path,
        f"{output_path}/store",
        definitions_path,
        output_path,
        run_date,
        submissions_path,
    )
    return release.rows.withColumn("release_start", F.lit(release.start)).selectExpr(
        "* EXCEPT (is_new)", "is_new"
    )


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft groups with one row per stored submission, for groups too large to collect into one row."""
    return store.get_group_members(store.load_stored_records(spark, data_dir))


def grouped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored submissions grouped by aircraft, and return one row per group."""
    submissions_path = table_path(data_dir, "submission_files")
    return store.group_by_identifier(
        community_store.export_submissions(
            spark, submissions_path, new_output_path(spark, "export")
        )
    )


def merged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored submissions with their source file names, and return the JSON lines written."""
    output_path = new_output_path(spark, "export")
    community_store.export_submissions(
        spark, table_path(data_dir, "submission_files"), output_path, grouped=False
    )
    return spark.read.text(f"{output_path}/merged").toDF("record")


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored files for content hash mismatches, invalid JSON and duplicates."""
    return store.audit_files(
        scan_submissions(spark, table_path(data_dir, "submission_files"))
    )


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored submissions and their distinct identifiers and contributors."""
    return store.compute_submission_stats(store.load_stored_records(spark, data_dir))


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per tag of every stored submission."""
    return tags.build_tag_rows(store.load_stored_records(spark, data_dir))


def tag_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's first-seen type and the number of later uses with a conflicting type."""
    return tags.build_tag_registry(store.load_stored_records(spark, data_dir))


def current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest string value per aircraft and tag, and whether it is disputed."""
    return store.get_latest_tags(store.load_stored_records(spark, data_dir))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contributors by number of stored submissions."""
    return store.build_leaderboard(store.load_stored_records(spark, data_dir))


def _load_parsed_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.parse_forms(read_table(spark, data_dir, "submission_forms"))
