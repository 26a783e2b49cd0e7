"""Tests for single-pass decompression and incremental ingestion of trace archives. All traces are synthetic."""

import gzip
import io
import random
from datetime import date

import pytest

from aeroledger.plans import trace_ingest
from aeroledger.sources import traces
from tests.support import files
from tests.support.awkward import pack_tar, point, build_trace_body


def write_archive(folder, day: int, icao: str) -> str:
    body = build_trace_body([point((day - 1) * 86_400 + 1)], icao=icao)
    content = pack_tar([(f"ab/trace_full_{icao}.json", gzip.compress(body.encode()))])
    files.write_file(folder / f"2026-03-0{day}_{icao}.tar.gz", content)
    return str(folder)


def test_archive_is_read_in_single_pass(monkeypatch):
    class CountingBytesIO(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            read_sizes.append(len(data := super().read(size)))
            return data

    members = [
        (f"trace_full_{number}.json", random.Random(number).randbytes(99 * number))
        for number in range(200)
    ]
    content, read_sizes = pack_tar(members), []
    monkeypatch.setattr(
        traces, "open_packed", lambda archive_bytes, _: CountingBytesIO(archive_bytes)
    )
    assert [
        (path, body) for _, path, _, body in traces._iter_archive_members(content, None)
    ] == members
    assert sum(read_sizes) == len(content)


def test_unpack_rejects_truncated_archive_and_keeps_last_duplicate_path(
    spark, tmp_path
):
    names = [
        "b/trace_full_x.json",
        "a/trace_full_x.json",
        "b/trace_full_x.json",
        "trace_full_y.json",
    ]
    content = pack_tar(
        [(name, gzip.compress(b"%d" % index)) for index, name in enumerate(names)]
    )
    files.write_file(tmp_path / "2026-03-01_whole.tar.gz", content)
    files.write_file(tmp_path / "2026-03-01_cut.tar.gz", content[:-1])
    members_df = traces.unpack_archives(
        traces.scan_trace_archives(spark, str(tmp_path))
    )
    assert sorted(
        ((row.archive_name[11:-7], *row[2:]) for row in members_df.collect()), key=str
    ) == [
        ("cut", None, "bad_archive", None),
        ("whole", names[1], "superseded", None),
        ("whole", names[0], "superseded", None),
        ("whole", names[2], None, "2"),
        ("whole", names[3], None, "3"),
    ]


def test_restart_and_late_archive_rebuild_only_affected_days(
    spark, tmp_path, monkeypatch
):
    published_days = []
    failing_days = {date(2026, 3, 2)}
    original_publish = trace_ingest.publish_archives

    def publish_or_interrupt(store, archives, digests, feed):
        if failing_days & digests.keys():
            raise KeyboardInterrupt
        published_days.extend(day.day for day in digests)
        original_publish(store, archives, digests, feed)

    def ingest(**options) -> list[tuple]:
        result_df = trace_ingest.ingest_archives(
            spark, source, str(tmp_path / "out"), days_per_chunk=1, **options
        )
        return sorted(
            (row.day.day, row.icao, row.points) for row in result_df.collect()
        )

    monkeypatch.setattr(trace_ingest, "publish_archives", publish_or_interrupt)
    write_archive(tmp_path / "in", 1, "a")
    source = write_archive(tmp_path / "in", 2, "b")
    with pytest.raises(KeyboardInterrupt):
        ingest()
    failing_days.clear()
    assert (ingest(), published_days) == ([(1, "a", 1), (2, "b", 1)], [1, 2])
    write_archive(tmp_path / "in", 1, "late")
    for _ in range(2):
        assert (ingest(changed_only=True), published_days) == (
            [(1, "a", 1), (1, "late", 1), (2, "b", 1)],
            [1, 2, 1],
        )
