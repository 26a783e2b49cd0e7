"""Publish directories by rename so that readers never see partial output.

Output is written under `_staging` and renamed into place once complete. During the swap, the previous output is held
under `_replacing`, so the next run can restore it if the process crashes between the two renames. It is then moved
to `_superseded`, where the operator's retention policy applies. Readers ignore all three directories.
"""

import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aeroledger.storage import REPLACING, STAGING, SUPERSEDED, Location

# Prevents one thread of a job from mistaking another thread's in-progress replacement for an interrupted one.
_RENAME_LOCK = threading.Lock()


class ProgressTracker:
    """Checkpoints a request's completed days under OUTPUT/_progress so that an interrupted run can resume."""

    def __init__(self, spark: SparkSession, output: str, request_id: str) -> None:
        self._folder = Location(spark, f"{output}/_progress/{request_id}")

    def unfinished(
        self, days: Iterable[date], outdated_days: Iterable[date]
    ) -> list[date]:
        """Return the `days` that no previous attempt completed or that have since become outdated."""
        completed_days = set(self._folder.children()) - set(map(str, outdated_days))
        return [day for day in days if str(day) not in completed_days]

    def note(self, days: Iterable[date]) -> None:
        """Mark `days` as completed."""
        for day in days:
            (self._folder / str(day)).make_folder()

    def close(self) -> None:
        """Clear the checkpoint so that repeating the request starts from scratch."""
        retire(self._folder)


def retire(location: Location) -> None:
    """Soft-delete a directory, if it exists, by moving it under `_superseded`."""
    if location.exists():
        location.move_to(_new_superseded_path(location))


def recover(directory: Location) -> None:
    """Restore anything that an interrupted run moved out of `directory` without replacing it."""
    with _RENAME_LOCK:
        for name in (directory / REPLACING).children():
            _finalize_replacement(directory / name)


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` if the block exits without an error."""
    target = Location(spark, path)
    recover(target.parent)
    staging = target.parent / STAGING / uuid.uuid4().hex
    yield staging.uri
    _replace_with_draft(staging, target)


@contextmanager
def published_partitions(
    spark: SparkSession, table: str, column: str, values: Iterable[object] = ()
) -> Iterator[str]:
    """Yield a staging path for a write partitioned by `column`, then overwrite the matching partitions of `table`.

    Partitions listed in `values` are overwritten even if the write has no rows for them, so rerunning a day never
    leaves stale rows behind. All other partitions are unchanged.
    """
    target = Location(spark, table)
    recover(target)
    staging = target / STAGING / uuid.uuid4().hex
    yield staging.uri
    written_partitions = {
        name for name in staging.children() if name.startswith(f"{column}=")
    }
    for name in sorted(written_partitions):
        _replace_with_draft(staging / name, target / name)
    for name in {f"{column}={value}" for value in values} - written_partitions:
        retire(target / name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish `df` as a Parquet table and return a DataFrame that reads from it."""
    with published(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, table: str, column: str, values: Iterable[object] = ()
) -> None:
    """Overwrite partitions of a Parquet table with `df`. See `published_partitions`."""
    with published_partitions(df.sparkSession, table, column, values) as staging_path:
        df.write.partitionBy(column).parquet(staging_path)


def _replace_with_draft(staging: Location, target: Location) -> None:
    with _RENAME_LOCK:
        if not target.exists():
            staging.move_to(target)
            return
        target.move_to(target.parent / REPLACING / target.name)
        try:
            staging.move_to(target)
        finally:
            _finalize_replacement(target)


def _finalize_replacement(target: Location) -> None:
    """Move the previous output to `_superseded` if `target` exists; otherwise restore it to `target`."""
    (target.parent / REPLACING / target.name).move_to(
        _new_superseded_path(target) if target.exists() else target
    )


def _new_superseded_path(location: Location) -> Location:
    return location.parent / SUPERSEDED / f"{location.name}.{uuid.uuid4().hex}"
