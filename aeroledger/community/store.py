"""Read stored submissions, aggregate them by contributor and aircraft, and audit file integrity.

"File order" means sorted by `file_path`, then by the record's position in its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.community.tags import explode_tags, tag_count
from aeroledger.functions.identifiers import short_hash
from aeroledger.functions.json_values import (
    STRING_LABEL,
    to_cell_text,
    to_json_string,
    to_labelled_json,
    record_text,
    string_value,
    with_json_records,
    with_string_members,
)
from aeroledger.functions.text import file_name, empty_to_null
from aeroledger.functions.times import DATE_PATTERN
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.numbering import rank_by_count
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.schemas import IDENTIFIER_KEYS
from aeroledger.sources.submissions import scan_submissions
from aeroledger.sources.tables import table_path
from aeroledger.workspace import materialize

IDENTIFIER_PREFIXES = dict(zip(IDENTIFIER_KEYS, ("reg:", "icao:", "id:")))
UNKNOWN_IDENTIFIER = "_unknown"
UNKNOWN_CONTRIBUTOR = "unknown"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return the `file_path` and parsed `records` of each file. `records` is null if the file is not valid JSON."""
    return with_json_records(
        repartition_small_scan(files_df), "records", "content"
    ).drop("content")


def find_unparsable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files skipped because they could not be parsed, with a `reason`."""
    return parsed_df.filter("records IS NULL").selectExpr(
        "file_path", "'bad_json' AS reason"
    )


def explode_stored_records(parsed_df: DataFrame) -> DataFrame:
    """Return `file_path`, `record_index` and `record` for each JSON object. The index also counts non-object elements."""
    elements_df = parsed_df.selectExpr(
        "file_path", "posexplode_outer(records) AS (record_index, record)"
    )
    return elements_df.filter("record IS NOT NULL")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the submission records stored at `path`, silently skipping unparsable files."""
    return explode_stored_records(parse_files(scan_submissions(spark, path)))


def load_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored submission records from a directory of input tables."""
    return read_records(spark, table_path(data_dir, "submission_files"))


def text_member(key: str) -> Column:
    """Return the value of `key` in the `record` column if it is a string, otherwise null."""
    return string_value(F.col("record")[key])


def with_identifier(records_df: DataFrame) -> DataFrame:
    """Add the `identifier` grouping key, built from the first identifier field present, even if it is JSON null."""
    values_by_prefix = {
        prefix: F.col("record")[key] for key, prefix in IDENTIFIER_PREFIXES.items()
    }
    candidates = (
        F.when(
            value.isNotNull(),
            F.concat(F.lit(prefix), F.ifnull(to_cell_text(value), F.lit("None"))),
        )
        for prefix, value in values_by_prefix.items()
    )
    return records_df.withColumn(
        "identifier", F.coalesce(*candidates, F.lit(UNKNOWN_IDENTIFIER))
    )


def get_group_members(records_df: DataFrame) -> DataFrame:
    """Return one row per record with its `identifier` and the group's record and file counts. No group is collected."""
    members_df = with_identifier(records_df).select(
        "identifier", "file_path", "record_index"
    )
    counts_df = members_df.groupBy("identifier").agg(
        F.expr("count(*) AS submissions"), F.expr("count(DISTINCT file_path) AS files")
    )
    return join_aggregates(members_df, counts_df, ["identifier"])


def group_by_identifier(records_df: DataFrame) -> DataFrame:
    """Aggregate `get_group_members` into one row per group, listing its `members` as FILE#POSITION in file order.

    Only these short references are collected. Use `serialize_records` for the full records.
    """
    positions_expr = "sort_array(collect_list(struct(file_path, record_index)))"
    members_expr = f"transform({positions_expr}, place -> place.file_path || '#' || place.record_index) AS members"
    return (
        get_group_members(records_df)
        .groupBy("identifier", "submissions", "files")
        .agg(F.expr(members_expr))
    )


def serialize_records(records_df: DataFrame, grouped: bool) -> DataFrame:
    """Serialize each record to a JSON `line` in file order, adding its file name as `_source_file`.

    If `grouped`, each line is {"identifier": ..., "record": ...} and a group's lines are contiguous. Groups are
    sorted rather than collected, so a large group can span multiple tasks.
    """
    export_df = records_df.withColumn("_source_file", file_name("file_path"))
    line = record_text(with_string_members(F.col("record"), "_source_file"))
    sort_cols = ["file_path", "record_index"]
    if grouped:
        export_df = with_identifier(export_df)
        sort_cols = ["identifier", *sort_cols]
        line = F.concat(
            F.lit('{"identifier":'),
            to_json_string(F.col("identifier")),
            F.lit(',"record":'),
            line,
            F.lit("}"),
        )
    return export_df.orderBy(*sort_cols).select(line.alias("line"))


def compute_submission_stats(records_df: DataFrame) -> DataFrame:
    """Return one row of record, identifier and contributor counts. A null contributor counts as a distinct value."""
    contributor = F.ifnull(
        F.col("record")["contributor_uuid"], F.lit(STRING_LABEL + UNKNOWN_CONTRIBUTOR)
    )
    return with_identifier(records_df).agg(
        F.count("*").alias("submissions"),
        F.count_distinct("identifier").alias("identifiers"),
        F.count_distinct(contributor).alias("contributors"),
    )


def build_leaderboard(records_df: DataFrame) -> DataFrame:
    """Return each contributor's latest name, contribution counts and rank (`place`) by record count."""
    contributions_df = with_identifier(records_df).select(
        "file_path",
        "record_index",
        "identifier",
        F.ifnull(text_member("contributor_uuid"), F.lit(UNKNOWN_CONTRIBUTOR)).alias(
            "contributor"
        ),
        text_member("contributor_name").alias("name"),
        tag_count(F.col("record")).alias("tags"),
    )
    contributors_df = contributions_df.groupBy("contributor").agg(
        F.expr(
            "max_by(name, IF(name != '', struct(file_path, record_index), NULL)) AS display_name"
        ),
        F.expr("count(*) AS submissions"),
        F.expr("count(DISTINCT file_path) AS files"),
        F.expr(
            f"count(DISTINCT nullif(identifier, '{UNKNOWN_IDENTIFIER}')) AS identifiers"
        ),
        F.expr("ifnull(sum(tags), 0) AS tags"),
    )
    return rank_by_count(materialize(contributors_df), "place", "submissions").select(
        *contributors_df.columns, "place"
    )


def get_latest_tags(records_df: DataFrame) -> DataFrame:
    """Return the latest string value per identified aircraft and tag, flagging tags with conflicting values."""
    metadata_cols = {
        "created": text_member("creation_timestamp"),
        "contributor_uuid": text_member("contributor_uuid"),
    }
    has_identifier = F.arrays_overlap(
        F.map_keys("record"), F.lit(list(IDENTIFIER_KEYS))
    )
    identified_df = with_identifier(records_df.filter(has_identifier)).withColumns(
        metadata_cols
    )
    return (
        explode_tags(identified_df)
        .withColumn("tag_value", string_value(F.col("value")))
        .filter("tag_value IS NOT NULL")
        .groupBy("identifier", "tag_name", "tag_value")
        .agg(
            F.expr(
                "max(struct(created, file_path, record_index, contributor_uuid)) AS claim"
            ),
            F.expr("count(*) AS claims"),
        )
        .groupBy("identifier", "tag_name")
        .agg(
            F.expr("max(struct(claim, tag_value)) AS latest"),
            F.expr("sum(claims) AS claims"),
            F.expr("count(*) AS distinct_values"),
        )
        .selectExpr(
            "identifier",
            "tag_name",
            "latest.tag_value",
            "latest.claim.file_path",
            "latest.claim.contributor_uuid",
            "claims",
            "distinct_values",
            "distinct_values > 1 AS disputed",
        )
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report whether each file matches the content hash in its name, is valid JSON, and duplicates an earlier file.

    Duplicate detection shuffles only the full SHA-256 digest, never the file content.
    """
    expected_hash = empty_to_null(
        F.regexp_extract("file_path", rf"_{DATE_PATTERN}_([0-9a-f]{{8}})\.json\z", 1)
    )
    hashed_df = materialize(
        repartition_small_scan(files_df).select(
            "file_path",
            F.sha2("content", 256).alias("digest"),
            short_hash("content").alias("content_hash"),
            expected_hash.alias("named_hash"),
            F.isnotnull(to_labelled_json("content")).alias("parsable"),
        )
    )
    digest_counts_df = hashed_df.groupBy("digest").agg(
        F.expr("min(file_path) AS original"), F.expr("count(*) AS files")
    )
    return join_aggregates(
        hashed_df, digest_counts_df.filter("files > 1"), ["digest"]
    ).selectExpr(
        "file_path",
        "content_hash",
        "named_hash",
        "CASE WHEN named_hash IS NULL THEN 'unnamed' WHEN named_hash = content_hash THEN 'intact' ELSE 'edited' END"
        " AS verdict",
        "parsable",
        "nullif(original, file_path) AS copy_of",
    )
