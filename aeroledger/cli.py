"""Command-line interface: one subcommand per job, plus `query` for the predefined queries."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from aeroledger.days import resolve_day_range
from aeroledger.plans import (
    adsb_history,
    community_intake,
    community_store,
    daily_bundle,
    fleet_refresh,
    maintenance,
    registry_history,
    schema_checks,
    trace_ingest,
)
from aeroledger.session import build_session
from aeroledger.sinks.csv_releases import Release
from aeroledger.sinks.folders import write_table
from aeroledger.streaming import fleet, forms, positions, registry, traces

QUERY_PACKAGES = (
    "adsb",
    "registry",
    "community",
    "fleet",
    "fusion",
    "linkage",
    "learning",
    "streaming",
)

EXIT_UPDATE_NEEDED = 1

# Number of rows to print when a command writes no output.
DEFAULT_SHOW_ROWS = 20

# Job parameters that are not exposed as CLI options.
NON_CLI_PARAMETERS = ("spark", "layout")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by PACKAGE.NAME."""
    modules = {
        package: importlib.import_module(f"aeroledger.{package}.queries")
        for package in QUERY_PACKAGES
    }
    return {
        f"{package}.{name}": query
        for package, module in modules.items()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of input tables. Show the result, or write it to `output` as Parquet."""
    result_df = discover_queries()[query](spark, data_dir)
    return result_df if output is None else write_table(result_df, output)


# Each command's options are derived from its function signature.
COMMANDS = {
    "query": run_query,
    "adsb-screen": trace_ingest.quarantine_traces,
    "adsb-release": trace_ingest.release_days,
    "adsb-correct": trace_ingest.correct_days,
    "adsb-daily": adsb_history.export_to_history,
    "adsb-archives": trace_ingest.ingest_archives,
    "adsb-backfill": adsb_history.backfill,
    "adsb-append": adsb_history.extend_release,
    "adsb-concat": adsb_history.combine_releases,
    "registry-ingest": registry_history.ingest_zips,
    "registry-download-ingest": registry_history.ingest_downloads,
    "registry-download-release": registry_history.release_downloads,
    "registry-release": registry_history.publish_history,
    "registry-append": registry_history.append_snapshots,
    "community-triage": community_intake.triage_forms,
    "community-approve": community_intake.approve_forms,
    "community-propose": community_intake.propose_definitions,
    "community-release": community_store.publish_release,
    "community-forms-to-release": community_intake.forms_to_release,
    "community-export": community_store.export_submissions,
    "community-check-tags": community_store.check_definitions,
    "community-update-tags": community_store.update_definitions,
    "community-check-schema": schema_checks.check_submissions,
    "export-schemas": schema_checks.export_schemas,
    "fleet-check-schema": schema_checks.check_catalogs,
    "fleet-bootstrap": fleet_refresh.bootstrap_catalogs,
    "fleet-dry-run": fleet_refresh.preview_update,
    "fleet-update": fleet_refresh.update_catalogs,
    "fleet-changes": fleet_refresh.export_changes,
    "fleet-history": fleet_refresh.append_history,
    "fleet-stale": fleet_refresh.report_stale,
    "fleet-export": fleet_refresh.export_catalogs,
    "fleet-report": fleet_refresh.publish_report,
    "fleet-markdown": fleet_refresh.publish_markdown,
    "fleet-refresh": fleet_refresh.refresh_fleets,
    "publish": daily_bundle.publish_bundle,
    "commits": maintenance.list_commits,
    "roll-back": maintenance.roll_back,
    "audit-release": maintenance.audit_release,
    "stream-traces": traces.stream_trace_ingest,
    "stream-airframe-days": positions.stream_airframe_days,
    "stream-accounted-days": positions.account_for_positions,
    "stream-sessions": positions.stream_sessions,
    "stream-last-seen": positions.stream_last_seen,
    "stream-registry": registry.stream_registry_history,
    "stream-forms": forms.stream_form_triage,
    "stream-fleet": fleet.stream_catalog,
    "stream-fleet-refresh": fleet.stream_refresh,
}

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PATH_OPTION = {"type": lambda text: text.rstrip("/") or text}
_FLAG_OPTION = {"action": argparse.BooleanOptionalAction}

# argparse settings for non-path options.
OPTIONS = {
    "day": _DATE_OPTION | {"help": "work on this day only"},
    "start": _DATE_OPTION | {"help": "first day of a range"},
    "end": _DATE_OPTION | {"help": "the day after the last one of a range"},
    "last_day": _DATE_OPTION,
    "since": _DATE_OPTION | {"help": "do not look at earlier days"},
    "undated_as": _DATE_OPTION,
    "run_date": _DATE_OPTION | {"help": "default: today"},
    "run_time": {
        "type": datetime.fromisoformat,
        "metavar": "ISO_TIME",
        "help": "default: now",
    },
    "commit": {"type": int},
    "after_commit": {"type": int},
    "days": {"type": int},
    "days_per_chunk": {"type": int},
    "files_per_batch": {"type": int},
    "versions": {"type": int, "nargs": "+", "metavar": "NUMBER"},
    "airlines": {"nargs": "+", "metavar": "CODE"},
    "aliases": {
        "type": lambda text: tuple(text.rsplit("=", 1)),
        "nargs": "+",
        "metavar": "HEADING=COLUMN",
    },
    "prefix": {"help": "what the names of releases begin with"},
    "report": {"choices": list(fleet_refresh.REPORTS)},
    "bare_json": _FLAG_OPTION,
    "changed_only": _FLAG_OPTION,
    "grouped": _FLAG_OPTION,
    "input_ended": _FLAG_OPTION,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the tag definition check finds an update is needed."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("aeroledger").setLevel(logging.INFO)
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = COMMANDS[options.pop("command")]
    master = options.pop("master")
    show_rows = options.pop("show")
    try:
        resolve_day_range(*(options.get(name) for name in ("day", "start", "end")))
    except ValueError as error:
        parser.error(str(error))
    if _takes_fleet_input(job):
        options["source"] = _fleet_input(
            **{name: options.pop(name) for name in _get_cli_parameters(_fleet_input)}
        )

    result = job(SparkSession.getActiveSession() or build_session(master), **options)
    if isinstance(result, community_store.DefinitionUpdate):
        for tag in result.new_tags.orderBy("tag_name").toLocalIterator():
            print(f"new tag: {tag.tag_name} ({tag.next_type})")
        return (
            EXIT_UPDATE_NEEDED
            if result.needed and job is community_store.check_definitions
            else 0
        )
    if isinstance(result, Release):
        print(result.path)
        result = result.rows
    if show_rows or options.get("output") is None:
        result.show(show_rows or DEFAULT_SHOW_ROWS, truncate=False)
    return 0


def _fleet_input(
    pages: str,
    catalogs: str | None = None,
    airlines: Sequence[str] | None = None,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> fleet_refresh.FleetInput:
    return fleet_refresh.FleetInput(
        pages, catalogs, airlines, resolve_day_range(day, start, end)
    )


def _get_cli_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in NON_CLI_PARAMETERS
    }


def _takes_fleet_input(job: Callable) -> bool:
    return job.__annotations__.get("source") is fleet_refresh.FleetInput


def _build_parser() -> argparse.ArgumentParser:
    now = datetime.now(UTC)
    time_defaults = {"run_time": now, "run_date": now.date()}
    options = OPTIONS | {
        "query": {
            "choices": list(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    }

    parser = argparse.ArgumentParser(
        prog="aeroledger", description="Aircraft data on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = _get_cli_parameters(job)
        if _takes_fleet_input(job):
            del parameters["source"]
            parameters = _get_cli_parameters(_fleet_input) | parameters
        for option, parameter in parameters.items():
            default = time_defaults.get(option, parameter.default)
            arg_kwargs = (
                {"required": True}
                if default is inspect.Parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                **arg_kwargs,
                **options.get(option, _PATH_OPTION),
            )
        subparser.add_argument(
            "--show", type=int, metavar="ROWS", help="print this many result rows"
        )
    return parser
