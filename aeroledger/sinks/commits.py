"""Commit log that tracks the current state of an output folder.

OUTPUT/_commits contains numbered JSON files; the highest-numbered one is current. It has an entry for each day or
release, with the digest of the input it was built from and, in a *versioned* folder, the version that stores it.

Versioned folders are intended for object stores, where a rename is a non-atomic copy. Output is written once, under
OUTPUT/_versions, and is never moved. The next commit file then publishes all of it atomically, so after a failure at
any step readers see either the complete old state or the complete new state. A folder is permanently versioned if its
first commit is made in a session where VERSIONED_SETTING is true.
"""

import json
import re
import threading
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession

from aeroledger.storage import COMMITS, VERSIONS, Location

VERSIONED_SETTING = "spark.aeroledger.versionedOutput"

# Serializes commits across the threads of one job. Across applications, a commit fails if its number already exists.
_COMMIT_LOCK = threading.Lock()


class CommitEntry(NamedTuple):
    """The `digest` of an output's input (None if unknown) and the output's `version` (None if unversioned)."""

    digest: str | None = None
    version: str | None = None


class CommitLog:
    """An output folder's `entries` by name, as of the time the log was opened or as of an earlier commit."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: int | None = None
    ) -> None:
        self._log = Location(spark, f"{folder}/{COMMITS}")
        self.is_versioned = spark.conf.get(VERSIONED_SETTING, "false").lower() == "true"
        self.number, self.entries = 0, {}
        self._load(as_of)

    def __getitem__(self, name: object) -> CommitEntry:
        return self.entries.get(str(name), CommitEntry())

    def commit(self, updates: Mapping[object, CommitEntry]) -> None:
        """Atomically upsert the given entries, leaving all others unchanged."""
        with _COMMIT_LOCK:
            self._load()
            self._write(
                self.entries | {str(name): entry for name, entry in updates.items()}
            )

    def restore(self, number: int) -> None:
        """Roll back to exactly the entries of an earlier commit. The rollback is a new commit, so it can be undone.

        Raises an error unless the folder is versioned and still contains every version those entries reference.
        """
        folder = self._log.parent
        with _COMMIT_LOCK:
            self._load()
            if not (self.is_versioned and 1 <= number <= self.number):
                raise ValueError(f"{folder.uri} has no versioned commit {number}")
            target_entries = CommitLog(folder.spark, folder.uri, number).entries
            stored_versions = set(_list_stored_versions(folder / VERSIONS))
            if missing := [
                name
                for name, entry in target_entries.items()
                if entry.version not in stored_versions
            ]:
                raise FileNotFoundError(
                    f"commit {number} needs versions that are gone: those of {', '.join(missing)}"
                )
            self._write(target_entries)

    def _write(self, entries: dict[str, CommitEntry]) -> None:
        serialized = {name: entry._asdict() for name, entry in sorted(entries.items())}
        self._file(self.number + 1).create(
            json.dumps({"versioned": self.is_versioned, "entries": serialized})
        )
        self.number, self.entries = self.number + 1, entries

    def _load(self, number: int | None = None) -> None:
        commit_numbers = (
            int(name.removesuffix(".json"))
            for name in self._log.children()
            if name[0].isdigit()
        )
        self.number = number or max(commit_numbers, default=0)
        if self.number:
            state = json.loads(self._file(self.number).read_text())
            self.is_versioned = state["versioned"]
            self.entries = {
                name: CommitEntry(**entry) for name, entry in state["entries"].items()
            }

    def _file(self, number: int) -> Location:
        return self._log / f"{number:09d}.json"


def _list_stored_versions(folder: Location) -> Iterator[str]:
    for name in [] if folder.is_file() else folder.children():
        if version_match := re.fullmatch("(?:version=)?(v[0-9a-f]{32})", name):
            yield version_match[1]
        else:
            yield from _list_stored_versions(folder / name)
