"""Incremental discovery of raw files for streaming.

Spark's file source skips empty and hidden files, never reprocesses an overwritten file, and lists all files on the
driver. Here, executors list the directory tree and append new files to a manifest table, which is read as the stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.days import compute_day_digests
from aeroledger.sources.tables import scan_parquet_parts, stream_table


def stream_new_files(
    listing: DataFrame,
    day_column: str,
    manifest_path: str,
    identity_columns: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the rows of `listing` that are new by `identity_columns` to the manifest, and return it as a stream.

    A day with the same digest in the listing and the manifest has no new files, so it is excluded from the anti-join.
    """
    spark = listing.sparkSession
    schema = listing.schema.toNullable().toDDL()
    manifest = scan_parquet_parts(spark, manifest_path, schema).select(
        day_column, *identity_columns
    )
    listing_digests = compute_day_digests(listing.select(manifest.columns), day_column)
    manifest_digests = compute_day_digests(
        manifest.filter(F.col(day_column).isin(list(listing_digests))), day_column
    )
    is_changed_day = F.col(day_column).isin(
        [
            day
            for day, digest in listing_digests.items()
            if digest != manifest_digests.get(day)
        ]
    )
    new_files = listing.filter(is_changed_day).join(
        manifest.filter(is_changed_day), manifest.columns, "left_anti"
    )
    new_files.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
        manifest_path, mode="append"
    )
    return stream_table(spark, manifest_path, schema, files_per_batch and 1)
