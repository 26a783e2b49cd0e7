"""Tests for file I/O with paths taken from a column: file contents and Arrow batch sizes in Python workers."""

import random
from types import SimpleNamespace

import pytest

from aeroledger.sinks.named_files import write_named_files
from aeroledger.sources.files import with_content


@pytest.fixture
def traffic(spark, monkeypatch):
    """Track the total `bytes` of Arrow batches sent to or from Python, and the number of `oversized` batches."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    metrics = SimpleNamespace(
        bytes=spark.sparkContext.accumulator(0),
        oversized=spark.sparkContext.accumulator(0),
    )

    def record_size(batch):
        metrics.bytes.add(batch.nbytes)
        metrics.oversized.add(int(batch.nbytes > 12_000_000))
        return batch

    def map_in_arrow_with_metrics(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: map(record_size, func(map(record_size, batches))),
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_with_metrics)
    return metrics


def test_writes_large_documents_in_small_arrow_batches(spark, tmp_path, traffic):
    documents_df = spark.range(3).selectExpr(
        "string(id) AS name", "repeat(string(id), 20000000) AS content"
    )
    write_named_files(documents_df, str(tmp_path))
    assert traffic.bytes.value >= 60_000_000 and traffic.oversized.value == 0
    assert all((tmp_path / name).read_text() == name * 20_000_000 for name in "012")


def test_reads_many_documents_in_small_arrow_batches(spark, tmp_path, traffic):
    (tmp_path / "page").write_text("x" * 100_000)
    paths_df = spark.range(400, numPartitions=1).selectExpr(
        f"'file:{tmp_path}/page' AS path"
    )
    assert (
        with_content(paths_df).filter("string(content) = repeat('x', 100000)").count()
        == 400
    )
    assert traffic.bytes.value >= 40_000_000 and traffic.oversized.value == 0


def test_writes_separators_only_between_rows_regardless_of_length(spark, tmp_path):
    texts = ["", "a" * 1023, "b" * 1024, "c" * 1025, "", "✈é" * 1000, "d" * 2048]
    rows = [(None, "[" * 1500), *((",", text) for text in texts), (None, "]" * 1500)]
    fragments_df = spark.createDataFrame(
        [("list", position, *row) for position, row in enumerate(rows)][::-1],
        "name string, place int, separator string, content string",
    )
    write_named_files(fragments_df, str(tmp_path), ["place"])
    assert (tmp_path / "list").read_text("utf-8") == "[" * 1500 + ",".join(
        texts
    ) + "]" * 1500


def test_preserves_binary_content_including_empty_files(spark, tmp_path):
    # Use random bytes to cover content that is not valid text.
    files = {
        str(size): random.Random(size).randbytes(size)
        for size in (0, 1, 1024, 1025, 70_000)
    }
    write_named_files(
        spark.createDataFrame(list(files.items()), "name string, content binary"),
        str(tmp_path),
    )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files
