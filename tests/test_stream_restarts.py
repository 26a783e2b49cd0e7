"""Tests that each stream matches its single-batch result when run in micro-batches with a crash and restart."""

import os
import time
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from aeroledger.days import DEFAULT_RUN_TIME
from aeroledger.fleet import queries as fleet_queries
from aeroledger.storage import Location
from aeroledger.streaming import batches, fleet, forms, positions, registry, traces
from aeroledger.streaming import queries as streaming
from tests.support import files
from tests.support.awkward import DAY, MIDNIGHT, build_trace_body
from tests.support.data import assert_same_rows, write_rows
from tests.support.plain import grouped


def split_into_batches_by_date(
    rows: list[dict], date_column: str, pieces: int = 1
) -> list[list[dict]]:
    """Split each date's rows into `pieces` batches and return the batches in date order."""
    rows_by_day = grouped(rows, lambda row: row[date_column])
    return [
        rows_by_day[day][offset::pieces]
        for day in sorted(rows_by_day)
        for offset in range(pieces)
    ]


class ParquetStreamSource:
    """A streaming source folder that receives one Parquet file per input batch, in order."""

    def __init__(self, folder: Path, table: str):
        self.path = str(folder / "feed.parquet")
        self.table = table
        self.arrived = 0

    def deliver(self, input_batches: list[list[dict]]) -> None:
        for rows in input_batches:
            self.arrived += 1
            file_path = f"{self.path}/{self.arrived}.parquet"
            write_rows(file_path, self.table, rows)
            os.utime(file_path, 2 * (time.time() - 1000 + self.arrived,))


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(batches, "COMPACT_AFTER_BATCHES", 2)


@pytest.fixture
def interrupted(monkeypatch) -> Callable:
    """Return a helper that runs a job on the first half of the batches, crashes it on the rest, and restarts it."""

    def run(
        source: ParquetStreamSource,
        input_batches: list[list[dict]],
        job: Callable[[], DataFrame],
    ) -> DataFrame:
        original_move_to = Location.move_to

        def publish_then_crash(location: Location, target: Location) -> None:
            original_move_to(location, target)
            raise RuntimeError("crash between writing a batch and committing it")

        midpoint = len(input_batches) // 2
        source.deliver(input_batches[:midpoint])
        job()
        source.deliver(input_batches[midpoint:])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Location, "move_to", publish_then_crash)
            job()
        return job()

    return run


def test_days_are_published_once_and_last_day_is_flushed_at_end_of_input(
    spark, awkward, tmp_path, interrupted
):
    source = ParquetStreamSource(tmp_path, "positions")
    output = str(tmp_path / "out")
    input_batches = split_into_batches_by_date(
        awkward.rows("positions"), "export_date", pieces=2
    )
    published_df = interrupted(
        source,
        input_batches,
        lambda: positions.stream_airframe_days(
            spark, source.path, output, files_per_batch=3
        ),
    )
    assert max(row.day for row in published_df.collect()) == DAY + timedelta(4)
    expected = awkward.sql("adsb/airframe_days")
    assert_same_rows(
        positions.stream_airframe_days(spark, source.path, output, input_ended=True),
        expected,
    )

    late_rows = [
        {
            "icao": "late",
            "export_date": DAY + timedelta(n),
            "event_time": MIDNIGHT + timedelta(n),
        }
        for n in (0, 9, 10)
    ]
    source.deliver([late_rows])
    assert_same_rows(
        positions.stream_airframe_days(spark, source.path, output), expected
    )


def test_sessions_do_not_depend_on_batch_boundaries(
    spark, awkward, tmp_path, interrupted
):
    source = ParquetStreamSource(tmp_path, "positions")
    output = str(tmp_path / "out")
    input_batches = split_into_batches_by_date(
        awkward.rows("positions"), "export_date", pieces=2
    )
    result_df = interrupted(
        source,
        input_batches,
        lambda: positions.stream_sessions(
            spark, source.path, output, files_per_batch=2
        ),
    )
    assert_same_rows(result_df, awkward.sql("streaming/activity_sessions"))


def test_older_rows_never_overwrite_newer_ones(spark, awkward, tmp_path, interrupted):
    source = ParquetStreamSource(tmp_path, "positions")
    output = str(tmp_path / "out")
    reversed_batches = split_into_batches_by_date(
        awkward.rows("positions"), "export_date"
    )[::-1]
    result_df = interrupted(
        source,
        reversed_batches,
        lambda: positions.stream_last_seen(
            spark, source.path, output, files_per_batch=1
        ),
    )
    assert_same_rows(result_df, awkward.sql("streaming/last_seen"))

    source.deliver([[{"icao": "alone", "event_time": MIDNIGHT}]])
    assert (
        positions.stream_last_seen(spark, source.path, output).count()
        == len(awkward.sql("streaming/last_seen")) + 1
    )
    *earlier_batches, latest_batch = sorted(
        Path(output, "last_seen/changes").glob("batch=*")
    )
    assert spark.read.parquet(str(latest_batch)).count() == 1
    assert (
        len(earlier_batches) < 2
        and len(list(Path(output, "last_seen/snapshot").glob("batch=*"))) == 1
    )


def test_registry_deduplication_state_never_expires(
    spark, awkward, tmp_path, interrupted
):
    source = ParquetStreamSource(tmp_path, "registry_snapshots")
    output = str(tmp_path / "out")
    input_batches = split_into_batches_by_date(
        awkward.rows("registry_snapshots"), "download_date"
    )
    paths = source.path, awkward.path("registry_published"), output
    result_df = interrupted(
        source,
        [*input_batches, input_batches[0]],
        lambda: registry.stream_registry_history(spark, *paths, 2),
    )
    assert_same_rows(result_df, awkward.sql("streaming/appended_registry_content"))


def test_catalog_and_change_feed_match_single_batch_update(
    spark, awkward, tmp_path, interrupted
):
    source = ParquetStreamSource(tmp_path, "flight_pages")
    output = str(tmp_path / "out")
    input_batches = split_into_batches_by_date(
        awkward.rows("flight_pages"), "flight_date"
    )
    catalogs_path = awkward.path("fleet_catalogs")
    result_df = interrupted(
        source,
        [*input_batches, input_batches[2][:1], input_batches[-1]],
        lambda: fleet.stream_catalog(
            spark,
            source.path,
            catalogs_path,
            output,
            DEFAULT_RUN_TIME,
            files_per_batch=5,
        ),
    )
    single_batch_df = fleet.stream_catalog(
        spark,
        awkward.path("flight_pages"),
        catalogs_path,
        str(tmp_path / "once"),
        DEFAULT_RUN_TIME,
    )
    assert_same_rows(result_df, single_batch_df)
    assert_same_rows(
        spark.read.parquet(f"{output}/changes").drop("batch"),
        fleet_queries.change_export(spark, awkward.dir),
    )


def test_forms_are_triaged_exactly_once(spark, awkward, tmp_path, interrupted):
    source = ParquetStreamSource(tmp_path, "submission_forms")
    rows = awkward.rows("submission_forms")
    paths = (
        source.path,
        awkward.path("submission_files"),
        awkward.path("tag_definitions"),
        str(tmp_path / "out"),
    )
    counts_df = interrupted(
        source, [rows[1::2], rows[::2]], lambda: forms.stream_form_triage(spark, *paths)
    )
    assert_same_rows(counts_df, streaming.form_triage(spark, awkward.dir))
    assert spark.read.parquet(str(tmp_path / "out/verdicts")).count() == len(rows)


def test_trace_files_are_decoded_exactly_once(spark, awkward, tmp_path, interrupted):
    class TraceFileSource:
        def deliver(self, input_batches: list[list[dict]]) -> None:
            files.write_trace_files(tmp_path / "in", sum(input_batches, []))

    rows = awkward.rows("trace_docs")
    paths = (str(tmp_path / "in"), str(tmp_path / "out"))
    result_df = interrupted(
        TraceFileSource(),
        [rows[1::2], rows[::2]],
        lambda: traces.stream_trace_ingest(spark, *paths),
    )
    assert_same_rows(result_df, streaming.trace_ingest(spark, awkward.dir))


def test_restart_does_not_reread_processed_files_or_stored_positions(spark, tmp_path):
    def run_ingest(*documents: tuple[str, str | None]) -> list[tuple]:
        rows = [
            {"file_path": f"2026-03-01/{name}.json", "body": body}
            for name, body in documents
        ]
        metrics_df = traces.stream_trace_ingest(
            spark, files.write_trace_files(tmp_path / "in", rows), str(tmp_path / "out")
        )
        return [row[1:6] for row in metrics_df.collect()]

    assert run_ingest(("trace_full_a", build_trace_body(icao="a"))) == [(1, 0, 1, 1, 1)]
    # Corrupt the first run's input and output so that rereading either would fail the test.
    for path in [
        *tmp_path.glob("in/*/*"),
        *tmp_path.glob("out/positions/batch=*/*/*.parquet"),
    ]:
        path.write_bytes(b"unreadable")
    files.write_file(tmp_path / "in/2026-03-01/_late/trace_full_empty.json", "")
    assert run_ingest(
        ("more/trace_full_a", build_trace_body(icao="a")),
        ("trace_full_b", build_trace_body(icao="b")),
    ) == [(3, 1, 3, 3, 2)]


def test_position_counts_reconcile(spark, tmp_path):
    def make_positions(day_offset: int, *hours: int) -> list[dict]:
        day = DAY + timedelta(day_offset)
        midnight = MIDNIGHT + timedelta(day_offset)
        return [
            {
                "icao": "a",
                "export_date": day,
                "event_time": midnight + timedelta(hours=hour),
            }
            for hour in hours
        ]

    source = ParquetStreamSource(tmp_path, "positions")
    output = str(tmp_path / "out")
    source.deliver(
        [
            make_positions(0, -1, 1, 1, 25, 26)
            + make_positions(2, 5)
            + [{"export_date": DAY, "event_time": MIDNIGHT}]
        ]
    )
    positions.account_for_positions(spark, source.path, output)
    source.deliver(
        [make_positions(0, 2, 2, 3) + make_positions(1, 4) + make_positions(2, 1)]
    )
    counts_df = (
        positions.account_for_positions(spark, source.path, output)
        .orderBy("export_date")
        .drop("export_date")
    )
    assert counts_df.columns == [
        "received",
        "before_day",
        "after_day",
        "unusable",
        "released",
        "too_late",
        "waiting",
    ]
    assert counts_df.collect() == [
        (9, 1, 2, 1, 2, 3, 0),
        (1, 0, 0, 0, 0, 1, 0),
        (2, 0, 0, 0, 0, 0, 2),
    ]
