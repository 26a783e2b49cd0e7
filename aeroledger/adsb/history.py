"""Track transponder codes and registrations over time in the published ADS-B history.

To limit skew, each function first reduces the data to one row per key and day, so a hot key has at most one row per
calendar day by the time it is sorted or collected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.adsb.releases import filter_dated_rows
from aeroledger.functions.evaluation import pushdown_barrier
from aeroledger.functions.identifiers import normalize_registration
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.runs import collapse_runs
from aeroledger.schemas import IDENTITY_COLUMNS


def get_observed_registrations(release_rows: DataFrame) -> DataFrame:
    """Return rows with a valid time, an ICAO code and a registration, adding the normalized `registration` key."""
    normalized = release_rows.withColumn(
        "registration", pushdown_barrier(normalize_registration("r"))
    )
    return filter_dated_rows(
        normalized.filter("icao != '' AND registration IS NOT NULL")
    )


def get_registration_code_days(release_rows: DataFrame) -> DataFrame:
    """Return the distinct combinations of `registration`, lower-case transponder `code` and `day`."""
    return (
        get_observed_registrations(release_rows)
        .selectExpr("registration", "lower(icao) AS code", "day")
        .distinct()
    )


def build_identity_periods(release_rows: DataFrame) -> DataFrame:
    """Return the periods during which each code kept the same registration. Missing days do not end a period."""
    daily = (
        get_observed_registrations(release_rows)
        .groupBy("icao", "day")
        .agg(
            F.expr("min(struct(event_time, registration)).registration AS registration")
        )
    )
    icao_window = Window.partitionBy("icao")
    is_unchanged = F.col("registration") == F.lag("registration").over(
        icao_window.orderBy("day")
    )
    period_aggs = [
        F.expr("min(day) AS first_day"),
        F.expr("max(day) AS last_day"),
        F.expr("min(registration) AS registration"),
        F.expr("count(*) AS days_seen"),
    ]
    periods = collapse_runs(daily, ["icao"], "day", is_unchanged, period_aggs)
    return periods.withColumn(
        "previous_registration", F.lag("registration").over(icao_window.orderBy("run"))
    ).drop("run")


def get_latest_identity(release_rows: DataFrame) -> DataFrame:
    """Return the latest known value of each attribute per code. Later blanks never overwrite a known value."""

    def latest_known_value(name: str) -> Column:
        unknown_values = "'', '0'" if name == "build_year" else "''"
        latest_sql = f"max(IF({name} NOT IN ({unknown_values}), struct(event_time, {name}), NULL))"
        return F.expr(f"coalesce({latest_sql}.{name}, '') AS {name}")

    return (
        filter_dated_rows(release_rows.filter("icao != ''"))
        .groupBy("icao")
        .agg(
            *map(latest_known_value, IDENTITY_COLUMNS),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("bigint(size(collect_set(day))) AS days_seen"),
        )
    )


def find_conflicting_codes(release_rows: DataFrame) -> DataFrame:
    """Find registrations observed under multiple codes on one day, returning one row per `code` with `code_count`.

    `usual_code` is the code under which the registration was observed on the most days. Groups are never collected
    into arrays.
    """
    code_days = get_registration_code_days(release_rows)
    usual_codes = (
        code_days.groupBy("registration", "code")
        .agg(F.expr("count(*) AS days"))
        .groupBy("registration")
        .agg(F.expr("min_by(code, struct(-days, code)) AS usual_code"))
    )
    counts = (
        code_days.groupBy("registration", "day")
        .agg(F.expr("int(count(*)) AS code_count"))
        .filter("code_count > 1")
    )
    conflicts = join_aggregates(
        code_days,
        counts.join(usual_codes, "registration"),
        ["registration", "day"],
        "inner",
    )
    return conflicts.select("day", "registration", "code", "code_count", "usual_code")


def summarize_registration_conflicts(release_rows: DataFrame) -> DataFrame:
    """Aggregate `find_conflicting_codes` to one row per day and registration, with a sorted `codes` array."""
    conflicts = find_conflicting_codes(release_rows).groupBy(
        "day", "registration", "code_count", "usual_code"
    )
    summary = conflicts.agg(F.expr("sort_array(collect_list(code)) AS codes"))
    return summary.select("day", "registration", "codes", "code_count", "usual_code")
