"""Incrementally append new registry records to the history as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession

from aeroledger import schemas
from aeroledger.operators.key_index import KeyIndex
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.registry import history as versions
from aeroledger.registry.records import get_content_columns
from aeroledger.sources.registry import scan_registry_csv
from aeroledger.sources.tables import stream_table
from aeroledger.streaming.batches import BatchTable, process_available_batches


def stream_registry_history(
    spark: SparkSession,
    source: str,
    history: str,
    output: str,
    files_per_batch: int | None = None,
    schema: str = schemas.REGISTRY_SNAPSHOTS,
) -> DataFrame:
    """Append records to OUTPUT/history, deduplicated by content against the published `history` and earlier batches.

    Deduplication state never expires, so it is stored in an index at OUTPUT/fingerprints. Each row is fingerprinted
    once, and a batch shuffles only its own rows. Snapshots must arrive in date order. Returns all appended records.
    """
    published = scan_registry_csv(spark, history)
    if not _index(spark, output).segments():
        _index(spark, output).add(
            versions.with_fingerprint(repartition_small_scan(published)), -1
        )
    columns_ddl = schemas.string_fields_ddl(
        [*get_content_columns(published), "fingerprint"]
    )
    history_table = BatchTable(
        f"{output}/history", f"download_date date, {columns_ddl}"
    )

    def append_new_records(snapshots: DataFrame, batch_id: int) -> None:
        index = _index(snapshots.sparkSession, output)
        aligned = versions.align_to_history(snapshots, published)
        history_table.write(
            versions.find_new_records(aligned, index, before=batch_id), batch_id
        )
        index.add(history_table.read(index.spark, [batch_id]), batch_id)

    process_available_batches(
        stream_table(spark, source, schema, files_per_batch), output, append_new_records
    )
    return history_table.all_rows(spark).drop("fingerprint")


def _index(spark: SparkSession, output: str) -> KeyIndex:
    return KeyIndex(spark, f"{output}/fingerprints", "fingerprint")
