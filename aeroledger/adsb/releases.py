"""Parse, compare and extend published ADS-B releases, and check their date coverage."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import pushdown_barrier
from aeroledger.functions.text import file_name
from aeroledger.functions.times import (
    DATE_PATTERN,
    parse_release_time,
    parse_iso_date,
    utc_date,
)
from aeroledger.schemas import IDENTITY_COLUMNS, RELEASE_HEADER

RELEASE_NAME_PATTERN = rf"adsb_({DATE_PATTERN})_({DATE_PATTERN})\.csv(?:\.gz)?\z"

# The output columns of `compare_releases` and the condition that each one counts.
DIFF_CONDITIONS = {
    "rows_before": "old IS NOT NULL",
    "rows_after": "new IS NOT NULL",
    "added": "old IS NULL",
    "removed": "new IS NULL",
    "revised": "old != new",
}


def with_parsed_time(release_rows: DataFrame) -> DataFrame:
    """Replace `time_text` with `event_time`, which is null where the text is not a valid time."""
    parsed = release_rows.withColumn("time_text", parse_release_time("time_text"))
    return parsed.withColumnRenamed("time_text", "event_time")


def concat_releases(release_rows: DataFrame) -> DataFrame:
    """Parse times and fill null identity fields and codes with '' across any number of releases, keeping duplicates."""
    return with_parsed_time(release_rows).fillna("", ["icao", *IDENTITY_COLUMNS])


def filter_dated_rows(release_rows: DataFrame) -> DataFrame:
    """Keep release rows with a valid time, replacing `time_text` with `event_time` and its UTC `day`."""
    parsed = release_rows.withColumn(
        "event_time", pushdown_barrier(parse_release_time("time_text"))
    )
    return (
        parsed.filter("event_time IS NOT NULL")
        .withColumn("day", utc_date("event_time"))
        .drop("time_text")
    )


def parse_release_date_ranges(files: DataFrame, prefix: str = "") -> DataFrame:
    """Parse `first_day` and `last_day` from each `file_path` named adsb_START_END.csv or .csv.gz with valid dates.

    The name may start with `prefix`. The prefix is optional so that a history can be continued under a new name.
    """
    pattern = rf"\A(?:{re.escape(prefix)})?{RELEASE_NAME_PATTERN}"
    first_day, last_day = (
        parse_iso_date(F.regexp_extract(file_name("file_path"), pattern, group))
        for group in (1, 2)
    )
    date_range = pushdown_barrier(
        F.struct(first_day.alias("first_day"), last_day.alias("last_day"))
    )
    return (
        files.withColumn("claimed", date_range)
        .select("file_path", "claimed.*")
        .dropna()
    )


def get_date_coverage(
    files: DataFrame, prefix: str = ""
) -> tuple[date | None, date | None]:
    """Return the earliest and latest dates in the release file names."""
    return tuple(_get_date_bounds(parse_release_date_ranges(files, prefix)).first())


def filter_after_history_end(
    df: DataFrame, date_col: str, history_end: date | None
) -> DataFrame:
    """Keep rows whose `date_col` is strictly after `history_end`, or all rows if `history_end` is None."""
    return df if history_end is None else df.filter(F.col(date_col) > history_end)


def append_days(
    history: DataFrame, airframe_days: DataFrame, history_end: date | None
) -> DataFrame:
    """Append the aircraft-days after `history_end` to the history, leaving existing rows unchanged.

    New rows are flagged as `appended` and their event times are truncated to milliseconds.
    """
    appended = filter_after_history_end(airframe_days, "day", history_end).selectExpr(
        *RELEASE_HEADER, "true AS appended"
    )
    appended = appended.withColumn(
        "event_time", F.timestamp_millis(F.unix_millis("event_time"))
    )
    return history.selectExpr(*RELEASE_HEADER, "false AS appended").unionByName(
        appended
    )


def compare_releases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of aircraft-days, returning daily counts of rows and of added, removed and revised aircraft."""
    old, new = (
        df.select("day", "icao", F.struct("event_time", *IDENTITY_COLUMNS).alias(side))
        for df, side in ((before, "old"), (after, "new"))
    )
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in DIFF_CONDITIONS.items()
    )
    return old.join(new, ["day", "icao"], "full").groupBy("day").agg(*counts)


def compute_release_coverage(release_rows: DataFrame) -> DataFrame:
    """Classify each day in the releases' date range as 'gap', 'ok' or 'overlap'.

    `files_claiming` counts the files whose names cover the day. `files_holding` counts the files with rows for that
    day and determines the classification.
    """
    ranges = parse_release_date_ranges(release_rows.select("file_path").distinct())
    calendar = _get_date_bounds(ranges).selectExpr(
        "explode(sequence(first_day, last_day)) AS day"
    )
    declared_counts = (
        ranges.filter("first_day <= last_day")
        .selectExpr("explode(sequence(first_day, last_day)) AS day")
        .groupBy("day")
        .agg(F.expr("count(*) AS files_claiming"))
    )
    actual_counts = (
        filter_dated_rows(release_rows)
        .groupBy("day")
        .agg(
            F.expr("count(DISTINCT file_path) AS files_holding"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT nullif(icao, '')) AS aircraft"),
        )
    )
    coverage = "CASE files_holding WHEN 0 THEN 'gap' WHEN 1 THEN 'ok' ELSE 'overlap' END AS coverage"
    return (
        calendar.join(declared_counts, "day", "left")
        .join(actual_counts, "day", "left")
        .fillna(0)
        .selectExpr("*", coverage)
    )


def find_release_conflicts(release_rows: DataFrame) -> DataFrame:
    """Find duplicate aircraft-days with conflicting values, listing the columns that differ in `fields`."""
    value_exprs = {name: f"ifnull({name}, '')" for name in IDENTITY_COLUMNS}
    diff_exprs = (
        f"IF(min({value}) != max({value}), '{name}', NULL)"
        for name, value in value_exprs.items()
    )
    return (
        filter_dated_rows(release_rows.filter("icao != ''"))
        .groupBy("icao", "day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(file_path) AS first_file"),
            F.expr("max(file_path) AS last_file"),
            F.expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS fields"),
        )
        .filter("fields != ''")
    )


def _get_date_bounds(ranges: DataFrame) -> DataFrame:
    return ranges.selectExpr(
        "min(least(first_day, last_day)) AS first_day",
        "max(greatest(first_day, last_day)) AS last_day",
    )
