"""JSON Schema documents: single files, or a folder of versions that are named like submission.v2.schema.json."""

import json
import re

from pyspark.sql import SparkSession

from aeroledger.functions.json_references import bundle_schema
from aeroledger.functions.json_schema import Rules
from aeroledger.storage import Location

_VERSIONED_NAME_PATTERN = re.compile(r"(?:[^.].*[._-])?v(\d+)(?:\.schema)?\.json")
_URI_PATTERN = re.compile(r"(?s)([^:]+:(?://[^/]*)?)(/.*)")


def list_schema_versions(
    spark: SparkSession, directory: str, missing_ok: bool = False
) -> dict[int, str]:
    """Map each schema version in `directory` to its path, in ascending order.

    Raises if a version is duplicated, or if there are none and `missing_ok` is false.
    """
    matches = list(
        filter(
            None,
            map(
                _VERSIONED_NAME_PATTERN.fullmatch, Location(spark, directory).children()
            ),
        )
    )
    paths = {int(match[1]): f"{directory}/{match.string}" for match in matches}
    if not (paths or missing_ok):
        raise FileNotFoundError(f"{directory} holds no numbered schema document")
    if len(paths) < len(matches):
        raise ValueError(f"{directory} holds two schema documents of one version")
    return dict(sorted(paths.items()))


def read_schema_document(spark: SparkSession, path: str) -> Rules:
    """Read the schema at `path` (the latest version if it is a directory) and bundle the files it references."""
    if not Location(spark, path).is_file():
        *_, path = list_schema_versions(spark, path).values()
    uri_prefix, root_schema_path = _URI_PATTERN.fullmatch(
        Location(spark, path).uri
    ).groups()

    def load_document(document_path: str) -> Rules:
        if not (file := Location(spark, uri_prefix + document_path)).is_file():
            raise FileNotFoundError(
                f"the schema {path} needs {file.uri}, which is no file"
            )
        return json.loads(file.read_text())

    return bundle_schema(root_schema_path, load_document)
