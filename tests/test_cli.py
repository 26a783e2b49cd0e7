"""Tests for the command-line interface."""

import pytest

from aeroledger import cli
from tests.support import files


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert command in capsys.readouterr().out


def test_rejects_day_combined_with_date_range(capsys):
    date_args = ["--day", "2026-03-01", "--start", "2026-03-01", "--end", "2026-03-02"]
    with pytest.raises(SystemExit):
        cli.main(
            ["adsb-backfill", "--positions", "unused", "--output", "unused", *date_args]
        )
    assert "not both" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, awkward, tmp_path):
    output = str(tmp_path / "quality")
    assert (
        cli.main(
            [
                "query",
                "--query",
                "adsb.feed_quality",
                "--data-dir",
                awkward.dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 5


def test_query_without_output_prints_result_once(spark, awkward, capsys):
    assert (
        cli.main(["query", "--query", "community.stats", "--data-dir", awkward.dir])
        == 0
    )
    assert capsys.readouterr().out.count("contributors") == 1


def test_check_tags_lists_new_tags_and_returns_update_needed(spark, awkward, capsys):
    input_args = [
        "--submissions",
        awkward.path("submission_files"),
        "--definitions",
        awkward.path("tag_definitions"),
    ]
    assert cli.main(["community-check-tags", *input_args]) == cli.EXIT_UPDATE_NEEDED
    assert "new tag: seats" in capsys.readouterr().out


def test_fleet_update_accepts_airline_and_date_filters(spark, awkward, tmp_path):
    filter_args = ["--airlines", "BB", "--start", "2026-03-01", "--end", "2026-03-05"]
    assert (
        cli.main(
            [
                "fleet-update",
                "--pages",
                awkward.path("flight_pages"),
                *filter_args,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert list(files.read_visible_files(tmp_path)) == ["catalogs/BB.json"]
