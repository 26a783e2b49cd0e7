"""Helpers for running a stream over all available input and writing its micro-batches to tables exactly once."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeroledger.sinks.folders import published, recover, retire
from aeroledger.storage import Location

# Number of accumulated change batches that triggers compaction of a KeyedTable.
COMPACT_AFTER_BATCHES = 24

# Keep state on executor disks, so that a batch reads only its own keys and checkpoints only its changes.
ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_PREFIX = "batch="


def checkpoint_path(output: str) -> str:
    """Return the checkpoint location of the stream that writes to `output`."""
    return f"{output}/_checkpoint"


def process_available_batches(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` on each available micro-batch, blocking until all are processed.

    An interrupted batch is replayed with the same batch ID and rows.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path(output)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def read_state_store(spark: SparkSession, output: str) -> DataFrame | None:
    """Read `key` and `value` of the groups a stopped stream has not emitted yet, or None if no batch was committed."""
    checkpoint = Location(spark, checkpoint_path(output))
    return (
        spark.read.format("statestore").load(checkpoint.uri)
        if (checkpoint / "commits").children()
        else None
    )


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per batch. Writes are atomic, and a replay overwrites its own partition."""

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        with self.writing(rows.sparkSession, batch_id) as staging_path:
            rows.write.partitionBy(*self.partition_by).parquet(staging_path)

    def writing(
        self, spark: SparkSession, batch_id: int
    ) -> AbstractContextManager[str]:
        """Return a context manager that yields a staging path and publishes it as the batch's partition."""
        return published(spark, f"{self.path}/{_BATCH_PREFIX}{batch_id}")

    def all_rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the table as an append-only log: all batches, or only those with an ID less than `before`."""
        return self.read(spark, self.batch_ids(spark, before)).drop("batch")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read all batches as a stream. Use this only after the stream that writes them has finished."""
        return spark.readStream.schema(self.schema).parquet(
            f"{self.path}/{_BATCH_PREFIX}*"
        )

    def size(self, spark: SparkSession, batch_ids: list[int]) -> int:
        """Return the total size in bytes of the given batches."""
        return sum(
            Location(spark, f"{self.path}/{_BATCH_PREFIX}{batch_id}").size()
            for batch_id in batch_ids
        )

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` as batch -1, unless it already has batches."""
        if not self.batch_ids(rows.sparkSession):
            self.write(rows, -1)

    def batch_ids(self, spark: SparkSession, before: int | None = None) -> list[int]:
        """Return the stored batch IDs in ascending order, optionally only those less than `before`."""
        table_dir = Location(spark, self.path)
        recover(table_dir)
        stored_ids = sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in table_dir.children()
            if name.startswith(_BATCH_PREFIX)
        )
        return [
            batch_id for batch_id in stored_ids if before is None or batch_id < before
        ]

    def read(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the `batch` column."""
        reader = spark.read.schema(f"{self.schema}, batch bigint")
        if batch_ids:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids)
        )

    def retire(self, spark: SparkSession, before: int) -> None:
        """Remove batches with an ID less than `before` from the table."""
        for batch_id in self.batch_ids(spark, before):
            retire(Location(spark, f"{self.path}/{_BATCH_PREFIX}{batch_id}"))


class KeyedTable:
    """A merge-on-read table of the current row per key, where each batch writes only the keys it changes.

    Data is stored in PATH/snapshot and PATH/changes. `merge` receives rows from both, with their `batch` column, and
    reduces them to one row per key.
    """

    def __init__(
        self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.snapshots = BatchTable(f"{path}/snapshot", schema)
        self.changes = BatchTable(f"{path}/changes", schema)
        self._merge = merge

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to `before`, the ID of the batch being written."""
        snapshot_ids = self.snapshots.batch_ids(spark, before)[-1:]
        change_ids = [
            batch_id
            for batch_id in self.changes.batch_ids(spark, before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
        rows = self.snapshots.read(spark, snapshot_ids)
        return (
            self._merge(rows.union(self.changes.read(spark, change_ids)))
            if change_ids
            else rows.drop("batch")
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write the changes of one batch. Only earlier batches are compacted, so this one can be replayed safely.

        Change batches are compacted together until they reach the size of the snapshot, and only then merged into a
        new snapshot. This keeps compaction cost proportional to the volume of changes, regardless of table size.
        """
        spark = updates.sparkSession
        self.changes.write(updates, batch_id)
        earlier_ids = self.changes.batch_ids(spark, batch_id)
        if len(earlier_ids) < COMPACT_AFTER_BATCHES:
            return
        if self.changes.size(spark, earlier_ids) < self.snapshots.size(
            spark, self.snapshots.batch_ids(spark)[-1:]
        ):
            self.changes.write(
                self._merge(self.changes.read(spark, earlier_ids)), earlier_ids[-1]
            )
            self.changes.retire(spark, earlier_ids[-1])
        else:
            self.snapshots.write(self.current(spark, batch_id), earlier_ids[-1])
            self.snapshots.retire(spark, earlier_ids[-1])
            self.changes.retire(spark, batch_id)
