"""Date-partitioned tables that are overwritten together and track the input digest of each day."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aeroledger.days import DayRange
from aeroledger.functions.times import DATE_PATTERN
from aeroledger.sinks.commits import CommitLog, CommitEntry
from aeroledger.sinks.folders import published_partitions
from aeroledger.storage import VERSIONS, Location

# Sentinel digest for a day with no input.
NO_INPUT_DIGEST = "none"


class DayStore:
    """Tables under `output`. `tables` maps each table name to its date column. See `commits` for the storage layout."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tables: Mapping[str, str],
        as_of: int | None = None,
    ) -> None:
        self.spark = spark
        self.output = output
        self.tables = tables
        self._commits = CommitLog(spark, output, as_of)

    def days(self, day_range: DayRange | None = None) -> list[date]:
        """Return the days that were built from input or have an incomplete write, oldest first."""
        names = (
            name
            for name, entry in self._commits.entries.items()
            if entry.digest != NO_INPUT_DIGEST
        )
        built_days = sorted(
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(DATE_PATTERN, name)
        )
        return [
            day
            for day in built_days
            if day_range is None or day_range.start <= day < day_range.end
        ]

    def outdated(self, digests: Mapping[date, str]) -> list[date]:
        """Return the days whose committed input digest differs from `digests`, including incomplete writes."""
        return sorted(
            day
            for day, digest in digests.items()
            if self._commits[day].digest != digest
        )

    def folder(self, table: str, day: date) -> str:
        """Return the path of a table's current partition for `day`. It exists only if the partition has rows."""
        return f"{self._root(table, self._commits[day].version)}/{self.tables[table]}={day}"

    def read(
        self, table: str, schema: str, days: Iterable[date], *extra_exprs: str
    ) -> DataFrame:
        """Read `days` from a Parquet table, also selecting `extra_exprs`. `schema` must include the date column."""
        unversioned_paths, versioned_paths = [], []
        for day in days:
            if Location(self.spark, self.folder(table, day)).exists():
                (
                    versioned_paths if self._commits[day].version else unversioned_paths
                ).append(self.folder(table, day))

        def read_partitions(base_path: str, paths: list[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).options(
                **{"basePath": base_path} if paths else {}
            )
            return reader.parquet(*paths).selectExpr("*", *extra_exprs)

        df = read_partitions(self._root(table), unversioned_paths)
        if versioned_paths:
            df = df.unionByName(
                read_partitions(
                    f"{self.output}/{VERSIONS}/{table}", versioned_paths
                ).drop("version")
            )
        return df

    @contextmanager
    def replacing(self, digests: Mapping[date, str | None]) -> Iterator[dict[str, str]]:
        """Yield a path per table for a partitioned write that overwrites the days in `digests`, even with no rows."""
        version = f"v{uuid.uuid4().hex}" if self._commits.is_versioned else None
        if version:
            yield {table: self._root(table, version) for table in self.tables}
        else:
            with ExitStack() as stack:
                yield {
                    table: stack.enter_context(
                        published_partitions(
                            self.spark, self._root(table), column, digests
                        )
                    )
                    for table, column in self.tables.items()
                }
                # Clear the digests so that these days count as outdated until the last rename completes.
                self._commits.commit(dict.fromkeys(digests, CommitEntry()))
        self._commits.commit(
            {day: CommitEntry(digest, version) for day, digest in digests.items()}
        )

    def _root(self, table: str, version: str | None = None) -> str:
        return (
            f"{self.output}/{VERSIONS}/{table}/version={version}"
            if version
            else f"{self.output}/{table}"
        )
