"""Tests for file selection and shuffle count when writing catalogs."""

import json
import re

from aeroledger import schemas
from aeroledger.fleet.catalogs import catalog_entries
from aeroledger.fleet.documents import with_stored_text
from aeroledger.sinks.catalogs import write_catalogs
from aeroledger.sinks.named_files import write_named_files
from tests.support import files
from tests.support.settings import session_settings
from tests.test_fleet_jobs import RUN_TIME, catalog
from tests.test_scaling import LARGE_SCALE_CONF


def test_shuffles_entries_once_and_skips_catalogs_without_header(
    spark, tmp_path, monkeypatch, capsys
):
    # These catalogs are synthetic test data.
    fleet = [
        {"registration": registration} for registration in ("Q2", "Q1", None, "Q1")
    ]
    rows = [catalog("AA", *fleet), catalog("BB", *fleet), catalog("CC")]
    catalogs_df = spark.createDataFrame(rows, schemas.FLEET_CATALOGS)
    files.write_file(tmp_path / "BB.json", "untouched")
    captured_dfs = []
    map_in_arrow = type(catalogs_df).mapInArrow
    monkeypatch.setattr(
        type(catalogs_df),
        "mapInArrow",
        lambda df, *args: captured_dfs.append(df) or map_in_arrow(df, *args),
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        entries_df = with_stored_text(catalog_entries(catalogs_df))
        write_catalogs(
            catalogs_df.filter("airline != 'BB'"), entries_df, str(tmp_path), RUN_TIME
        )
        captured_dfs[0].explain()

    aircraft_by_airline = {
        code: json.loads((tmp_path / f"{code}.json").read_text())["aircraft"]
        for code in ("AA", "CC")
    }
    assert [entry.get("registration") for entry in aircraft_by_airline["AA"]] == [
        None,
        "Q1",
        "Q1",
        "Q2",
    ]
    assert (aircraft_by_airline["CC"], (tmp_path / "BB.json").read_text()) == (
        [],
        "untouched",
    )
    # Expect one shuffle for the entries and one for the file names.
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["Exchange"] * 2


def test_large_file_requested_twice_is_written_once_in_full(spark, tmp_path):
    chunks_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'large', nullif(string(id), '2')) AS name",
        "id || ' ' AS content",
        "id",
    )
    requested_names_df = spark.createDataFrame(
        [("large",), ("large",), ("1",), ("absent",), (None,)], "name string"
    )
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    ):
        write_named_files(chunks_df, str(tmp_path), ["id"], requested_names_df.limit(0))
        assert not files.read_visible_files(tmp_path)
        write_named_files(chunks_df, str(tmp_path), ["id"], requested_names_df)
    assert set(files.read_visible_files(tmp_path)) == {"large", "1"}
    assert (tmp_path / "large").read_text().split() == [
        str(number) for number in range(0, 30_000, 3)
    ]
