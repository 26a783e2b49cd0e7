"""An append-only key index for checking new rows against existing keys without shuffling the index.

Keys are stored in a few *segments*, each a Parquet table bucketed and sorted by the key, so a join shuffles only the
new rows. For small inputs the keys are also pushed down to the scan, where bucket pruning and Parquet Bloom filters
skip nearly all data. A segment is compacted with its successors once they total half its size, so there are O(log n)
segments and each key is rewritten O(log n) times.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.functions.text import quoted, sql_string
from aeroledger.sinks.folders import published, recover, retire
from aeroledger.storage import Location
from aeroledger.workspace import materialize

# Maximum number of keys to push down to the scan as an IN filter.
FEW_KEYS = 1000

_BUCKETS = "buckets="
_SEGMENT = "segment="
_LABEL = "_label"


class KeyIndex:
    """An index of the string column `key`, stored under `path`. A new index has one bucket per shuffle partition."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.spark, self.key = spark, key
        bucket_counts = [
            name.removeprefix(_BUCKETS)
            for name in Location(spark, path).children()
            if name.startswith(_BUCKETS)
        ]
        self._buckets = int(
            bucket_counts[0]
            if bucket_counts
            else spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._folder = Location(spark, f"{path}/{_BUCKETS}{self._buckets}")

    def segments(self, before: int | None = None) -> list[int]:
        """Return the sorted segment numbers, optionally only those less than `before`."""
        recover(self._folder)
        numbers = (
            int(name.removeprefix(_SEGMENT))
            for name in self._folder.children()
            if name.startswith(_SEGMENT)
        )
        return sorted(number for number in numbers if before is None or number < before)

    def label(self) -> str | None:
        """Return the label of the latest segment, or None if there are no segments."""
        return next(
            (
                (self._segment(number) / _LABEL).read_text()
                for number in self.segments()[-1:]
            ),
            None,
        )

    def add(self, rows: DataFrame, number: int, label: str = "") -> None:
        """Write the keys of `rows` as segment `number`, which must exceed the latest number, or equal it for a replay."""
        prior_segments = self.segments(before=number)
        sizes = [self._segment(segment).size() for segment in prior_segments]
        compaction_start = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), None
        )
        if compaction_start is not None:
            # A crash between these steps leaves some keys in two segments, which does not affect lookups.
            *obsolete_segments, target_segment = prior_segments[compaction_start:]
            merged = reduce(
                DataFrame.union, map(self._read, prior_segments[compaction_start:])
            )
            self._write(
                merged,
                target_segment,
                (self._segment(target_segment) / _LABEL).read_text(),
            )
            for segment in obsolete_segments:
                retire(self._segment(segment))
        self._write(rows, number, label)

    def clear(self) -> None:
        """Remove all keys from the index."""
        retire(self._folder)

    def unknown(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose key is not in the index, optionally checking only segments numbered below `before`."""
        rows = materialize(rows)
        pushdown_keys = [key for (key,) in rows.select(self.key).head(FEW_KEYS + 1)]
        for segment in map(self._read, self.segments(before)):
            candidates = (
                segment.filter(F.col(self.key).isin(pushdown_keys))
                if len(pushdown_keys) <= FEW_KEYS
                else segment
            )
            rows = rows.join(
                candidates.hint("merge"),
                rows[self.key] == candidates[self.key],
                "left_anti",
            )
        return rows

    def _segment(self, number: int) -> Location:
        return self._folder / f"{_SEGMENT}{number}"

    def _write(self, rows: DataFrame, number: int, label: str) -> None:
        bloom_options = {
            "parquet.bloom.filter.enabled": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        keys = rows.select(self.key).repartition(self._buckets, self.key)
        with published(
            self.spark, self._segment(number).uri
        ) as staging_path, self._passing_table() as table:
            writer = keys.write.bucketBy(self._buckets, self.key).sortBy(self.key)
            writer.options(path=staging_path, **bloom_options).saveAsTable(
                table, "parquet"
            )
            (Location(self.spark, staging_path) / _LABEL).create(label)

    def _read(self, number: int) -> DataFrame:
        key = quoted(self.key)
        with self._passing_table() as table:
            self.spark.sql(f"""
                CREATE TABLE {table} ({key} string) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS
                LOCATION {sql_string(self._segment(number).uri)}
            """)
            return self.spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table = f"key_index_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
