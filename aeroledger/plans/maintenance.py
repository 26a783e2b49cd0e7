"""Maintenance jobs for published output: list commits, verify release integrity, and roll back a bad run."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.sinks.commits import CommitLog
from aeroledger.sinks.release_parts import check_parts, read_manifest
from aeroledger.sources.csv_releases import resolve_release
from aeroledger.storage import Location


def list_commits(spark: SparkSession, folder: str, after_commit: int = 0) -> DataFrame:
    """List the days and releases that each commit of an output folder added, replaced or removed."""
    commit_numbers = range(after_commit, CommitLog(spark, folder).number + 1)
    states = (
        CommitLog(spark, folder, number).entries if number else {}
        for number in commit_numbers
    )
    changes = [
        (
            number,
            name,
            (
                "added"
                if name not in before
                else "replaced" if name in after else "removed"
            ),
        )
        for number, (before, after) in zip(commit_numbers[1:], pairwise(states))
        for name in sorted(before | after)
        if before.get(name) != after.get(name)
    ]
    return spark.createDataFrame(changes, "commit int, name string, change string")


def roll_back(spark: SparkSession, folder: str, commit: int) -> DataFrame:
    """Atomically restore all tables of a versioned output folder to an earlier commit, without copying data.

    Each day's input digest is restored too, so the next correction run rebuilds any day whose current input still
    differs. Returns the changes made by the rollback.
    """
    commit_log = CommitLog(spark, folder)
    commit_log.restore(commit)
    return list_commits(spark, folder, after_commit=commit_log.number - 1)


def audit_release(spark: SparkSession, release: str) -> DataFrame:
    """Verify every part of a CSV history, or a copy of one, against its manifest. Damaged parts are listed first."""
    path = resolve_release(spark, release)
    if (manifest := read_manifest(spark, path)) is None:
        raise FileNotFoundError(f"{path} has no manifest")
    return check_parts(Location(spark, path), manifest).orderBy(
        F.col("status") == "ok", "name"
    )
