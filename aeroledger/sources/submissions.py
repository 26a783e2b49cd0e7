"""Readers for community contributions: incoming forms, stored submission files and tag definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.community.schema import get_declared_types, build_submission_schema
from aeroledger.functions.json_schema import JsonSchema
from aeroledger.sources.files import list_files, relative_path, with_content
from aeroledger.sources.schema_documents import read_schema_document
from aeroledger.sources.tables import is_table
from aeroledger.storage import Location


def scan_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read `file_path` and `content` of all JSON files, even empty ones. Non-UTF-8 content is null."""
    if is_table(path):
        return (
            spark.read.schema(schemas.SUBMISSION_FILES)
            .parquet(path)
            .filter("endswith(file_path, '.json')")
        )
    root = Location(spark, path)
    return with_content(list_files(root, r"(?s).*\.json")).select(
        relative_path(root).alias("file_path"),
        F.expr("try_validate_utf8(string(content)) AS content"),
    )


def scan_forms(spark: SparkSession, path: str) -> DataFrame:
    """Read contribution forms from a Parquet table or JSON Lines files."""
    reader = spark.read.schema(schemas.SUBMISSION_FORMS)
    return (
        reader.parquet(path)
        if is_table(path)
        else reader.options(mode="FAILFAST", timeZone="UTC").json(path)
    )


def scan_tag_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Read `tag_name` and `json_type` of the declared tags from a table or a submission JSON Schema."""
    if is_table(path):
        return spark.read.schema(schemas.TAG_DEFINITIONS).parquet(path)
    declared_types = get_declared_types(read_schema_document(spark, path))
    return spark.createDataFrame(list(declared_types.items()), schemas.TAG_DEFINITIONS)


def read_submission_schema(spark: SparkSession, path: str) -> JsonSchema:
    """Load the submission schema from a file, the latest version in a directory, or a tag definitions table.

    For a table, the standard schema is built from its tags. The table is schema metadata rather than data, so it is
    collected to the driver.
    """
    if is_table(path):
        return JsonSchema(
            build_submission_schema(
                dict(scan_tag_definitions(spark, path).dropna().collect())
            )
        )
    return JsonSchema(read_schema_document(spark, path))
