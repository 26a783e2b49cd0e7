"""Convert approved forms into content-addressed batch files with submission metadata."""

import json
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aeroledger.community.forms import explode_form_records
from aeroledger.community.tags import tag_count
from aeroledger.functions.identifiers import short_hash, uuid5
from aeroledger.functions.json_values import (
    record_text,
    string_value,
    with_string_members,
)
from aeroledger.functions.text import NON_ALPHANUMERIC_PATTERN
from aeroledger.functions.times import format_iso_timestamp, utc_date
from aeroledger.schemas import IDENTIFIER_KEYS

# A contributor's UUID is derived from this prefix and their account ID, in the DNS namespace.
ACCOUNT_PREFIX = "github:"

STORE_FOLDER = "community"
MAX_USER_NAME_LENGTH = 20
PREVIEW_RECORDS = 10


def filter_accepted_forms(parsed_df: DataFrame, problems_df: DataFrame) -> DataFrame:
    """Return the forms that passed validation. A single invalid record rejects the whole form."""
    return parsed_df.join(
        problems_df.select("issue_number").distinct(), "issue_number", "left_anti"
    )


def add_submission_metadata(accepted_df: DataFrame) -> DataFrame:
    """Add the contributor UUID, approval timestamp and contributor name (if provided) to every record."""
    account = F.concat(F.lit(ACCOUNT_PREFIX), F.col("author_id").cast("string"))
    metadata_cols = {
        "contributor_uuid": uuid5(uuid.NAMESPACE_DNS, account),
        "creation_timestamp": format_iso_timestamp("approved_at"),
    }
    enriched_records = F.transform(
        "records",
        lambda record: with_string_members(record, "contributor_name", *metadata_cols),
    )
    return accepted_df.withColumns(metadata_cols).withColumn(
        "records", enriched_records
    )


def with_content_address(enriched_df: DataFrame) -> DataFrame:
    """Add each batch's file `text`, its `content_hash` and the `file_stem` that the hash is appended to."""

    # Use a UDF because Spark cannot indent JSON or escape non-ASCII text, and both affect the hash.
    @F.arrow_udf(StringType())
    def pretty_print_udf(batches: pa.Array) -> pa.Array:
        return pa.array(
            [_pretty_print_json(batch) for batch in batches.to_pylist()], pa.string()
        )

    batch_json = F.concat(
        F.lit("["), F.array_join(F.transform("records", record_text), ","), F.lit("]")
    )
    approval_date = utc_date("approved_at").cast("string")
    stem = F.format_string(
        f"{STORE_FOLDER}/%s/%s_%s",
        approval_date,
        _sanitize_user_name(F.col("author_username")),
        approval_date,
    )
    return enriched_df.withColumns(
        {"text": pretty_print_udf(batch_json), "file_stem": stem}
    ).withColumn("content_hash", short_hash("text"))


def build_batch_files(batches_df: DataFrame) -> DataFrame:
    """Return the `name` and `content` of each output file, deduplicating forms by author, timestamp and payload.

    If the short hashes of different batches collide for one author and day, all but the first get a numeric suffix.
    """
    files_df = batches_df.selectExpr(
        "file_stem || '_' || content_hash AS name", "text"
    ).distinct()
    numbered_df = files_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY name ORDER BY text) AS number"
    )
    return numbered_df.selectExpr(
        "name || IF(number = 1, '', '-' || number) || '.json' AS name",
        "text AS content",
    )


def explode_batch_records(batches_df: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with its identifiers, metadata and file name components."""
    records_df = explode_form_records(
        batches_df, "approved_at AS creation_timestamp", "file_stem", "content_hash"
    )
    record_cols = _extract_string_fields(
        *IDENTIFIER_KEYS, "contributor_uuid", "contributor_name"
    )
    return records_df.select(
        "issue_number",
        "record_index",
        *record_cols,
        "creation_timestamp",
        "file_stem",
        "content_hash",
    )


def preview_batches(accepted_df: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first `limit` records of each batch, with the batch's total record count."""
    preview_df = accepted_df.selectExpr(
        "issue_number",
        "bigint(size(records)) AS total_records",
        f"slice(records, 1, {limit}) AS records",
    )
    return explode_form_records(preview_df, "total_records").select(
        "issue_number",
        "record_index",
        *_extract_string_fields(*IDENTIFIER_KEYS),
        F.ifnull(tag_count(F.col("record")), F.lit(0)).alias("tag_count"),
        "total_records",
        (F.col("total_records") > limit).alias("truncated"),
    )


def _pretty_print_json(batch_json: str) -> str:
    """Format JSON with sorted keys and a two-space indent. Numbers are parsed as bytes to preserve their formatting.

    A batch that exceeds the recursion limit (possible under a permissive schema) is returned unchanged.
    """

    def serialize(value: object, indent: str) -> str:
        child_indent = indent + "  "
        if isinstance(value, bytes):
            return value.decode()
        if value and isinstance(value, dict):
            lines = (
                f"{child_indent}{json.dumps(key)}: {serialize(value[key], child_indent)}"
                for key in sorted(value)
            )
            return "{" + ",".join(lines) + indent + "}"
        if value and isinstance(value, list):
            return (
                "["
                + ",".join(
                    child_indent + serialize(item, child_indent) for item in value
                )
                + indent
                + "]"
            )
        return json.dumps(value)

    try:
        return serialize(
            json.loads(batch_json, parse_int=str.encode, parse_float=str.encode), "\n"
        )
    except RecursionError:
        return batch_json


def _sanitize_user_name(user_name: Column) -> Column:
    slug = F.regexp_replace(F.lower(user_name), NON_ALPHANUMERIC_PATTERN, "_")
    return F.substring(F.btrim(slug, F.lit("_")), 1, MAX_USER_NAME_LENGTH)


def _extract_string_fields(*keys: str) -> list[Column]:
    return [string_value(F.col("record")[key]).alias(key) for key in keys]
