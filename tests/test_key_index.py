"""Tests for the fingerprint index and the incremental registry job that uses it."""

import hashlib
import re
from datetime import date
from pathlib import Path

import duckdb

from aeroledger.operators import key_index
from aeroledger.operators.key_index import KeyIndex
from aeroledger.plans import registry_history
from aeroledger.sources import csv_ranges
from tests.support import files
from tests.support.awkward import DAY


def make_keyed_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("id", "sha2(string(id), 256) AS key")


def test_lookup_shuffles_only_incoming_rows_and_prunes_buckets_for_few_keys(
    spark, tmp_path, monkeypatch
):
    def lookup(start: int, end: int) -> tuple[list[int], str]:
        unmatched_df = index.unknown(make_keyed_df(spark, start, end))
        unmatched_ids = sorted(row.id for row in unmatched_df.collect())
        return (
            unmatched_ids,
            unmatched_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0],
        )

    index = KeyIndex(spark, str(tmp_path / "an index"), "key")
    index.add(make_keyed_df(spark, 0, 20_000), 0)
    index.add(make_keyed_df(spark, 20_000, 20_010), 1)
    monkeypatch.setattr(key_index, "FEW_KEYS", 5)

    unmatched_ids, plan = lookup(19_000, 20_012)
    assert unmatched_ids == [20_010, 20_011]
    assert plan.count("Bucketed: true") == 2 and re.findall(
        r"Exchange.*\n.*?(Scan \w+)", plan
    ) == ["Scan ExistingRDD"]
    unmatched_ids, plan = lookup(7, 8)
    assert unmatched_ids == [] and "SelectedBucketsCount: 1 out of 4" in plan

    missing_key = hashlib.sha256(b"absent").hexdigest()
    probe_sql = f"FROM parquet_bloom_probe('{tmp_path}/an index/*/segment=0/*.parquet', 'key', '{missing_key}')"
    assert [row[-1] for row in duckdb.sql(probe_sql).fetchall()] == [True] * 4
    assert not [
        table for table in spark.catalog.listTables() if "key_index" in table.name
    ]


def test_compaction_skips_large_segment_and_keeps_last_batch_replayable(
    spark, tmp_path
):
    index = KeyIndex(spark, str(tmp_path), "key")
    index.add(make_keyed_df(spark, 100, 20_000), 0)
    (large_segment,) = tmp_path.glob("*/segment=0")
    files_before = files.read_visible_files(large_segment)
    for batch_id in range(1, 6):
        index.add(
            make_keyed_df(spark, batch_id, batch_id + 1),
            batch_id,
            label=f"after {batch_id}",
        )
    assert (
        len(index.segments()) <= 4
        and files.read_visible_files(large_segment) == files_before
        and index.label() == "after 5"
    )
    assert sorted(
        row.id for row in index.unknown(make_keyed_df(spark, 0, 7)).collect()
    ) == [0, 6]
    assert sorted(
        row.id for row in index.unknown(make_keyed_df(spark, 0, 7), before=5).collect()
    ) == [0, 5, 6]


def test_daily_appends_match_full_merge_without_reading_history(
    spark, awkward, tmp_path, monkeypatch
):
    snapshots = awkward.path("registry_snapshots")
    published = awkward.path("registry_published")
    output = str(tmp_path)
    full_release = registry_history.publish_history(
        spark, snapshots, f"{output}/whole", published
    )
    first_release = registry_history.append_snapshots(
        spark, snapshots, output, published, DAY
    )
    with monkeypatch.context() as patch:
        patch.setattr(csv_ranges, "_hand_out", lambda header, batches: 1 / 0)
        for day in (date(2026, 3, 2), None):
            release = registry_history.append_snapshots(
                spark, snapshots, output, f"{output}/registry_latest", day
            )
    assert Path(release.path).name == Path(full_release.path).name
    assert files.read_csv_parts(release.path) == files.read_csv_parts(full_release.path)

    # The index no longer matches the first release, so appending to that release must not reuse it.
    rerun_release = registry_history.append_snapshots(
        spark, snapshots, output, first_release.path
    )
    assert files.read_csv_parts(rerun_release.path) == files.read_csv_parts(
        full_release.path
    )
