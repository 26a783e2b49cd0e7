"""Match community submissions to the days within their validity period on which their aircraft was observed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.adsb.releases import filter_dated_rows
from aeroledger.community.store import text_member
from aeroledger.community.tags import extract_tags
from aeroledger.functions.json_values import NULL
from aeroledger.functions.times import parse_iso_date
from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize


def extract_validity_periods(stored_records: DataFrame) -> DataFrame:
    """Return `icao`, `first_day`, `last_day` and `tag_names` for records with a transponder code and a valid period.

    A missing or null bound is open-ended. Records with an unparseable bound or reversed bounds are dropped.
    """

    def is_unbounded(key: str) -> Column:
        return F.expr(f"ifnull(record['{key}'], '{NULL}') = '{NULL}'")

    def parse_bound(key: str, default: date) -> Column:
        return F.when(is_unbounded(key), F.expr(f"DATE '{default}'")).otherwise(
            parse_iso_date(text_member(key))
        )

    return stored_records.select(
        F.lower(text_member("transponder_code_hex")).alias("icao"),
        parse_bound("start_date", date.min).alias("first_day"),
        parse_bound("end_date", date.max).alias("last_day"),
        (~is_unbounded("start_date") | ~is_unbounded("end_date")).alias("dated"),
        F.map_keys(extract_tags(F.col("record"))).alias("tag_names"),
    ).filter("icao IS NOT NULL AND first_day <= last_day")


def aggregate_daily_tags(
    release_rows: DataFrame, stored_records: DataFrame
) -> DataFrame:
    """Return the submission count and tag names for each aircraft-day covered by at least one submission.

    This avoids a range join between days and submissions. Counts are running sums over period start and end events
    per ICAO code, and each tag's overlapping periods are trimmed to disjoint intervals before being joined to days.
    """
    periods = materialize(extract_validity_periods(stored_records))
    days = (
        filter_dated_rows(release_rows.filter("icao != ''"))
        .selectExpr("lower(icao) AS icao", "day")
        .distinct()
    )
    days = materialize(
        days.join(periods.select("icao").distinct(), "icao", "left_semi")
    )
    return (
        _count_daily_submissions(days, periods)
        .join(_collect_daily_tag_names(days, periods), ["icao", "day"], "left")
        .selectExpr(
            "day",
            "icao",
            "submissions",
            "dated_submissions",
            "ifnull(tag_names, array()) AS tag_names",
        )
    )


def _count_daily_submissions(days: DataFrame, periods: DataFrame) -> DataFrame:
    deltas = periods.selectExpr(
        "icao",
        "dated",
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, step)",
    )
    running_window = "OVER (PARTITION BY icao ORDER BY day)"
    return (
        deltas.unionByName(
            days.withColumn("heard", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("icao", "day")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("sum(IF(dated, step, 0)) AS dated"),
            F.expr("bool_or(heard) AS heard"),
        )
        .selectExpr(
            "*",
            f"sum(step) {running_window} AS submissions",
            f"sum(dated) {running_window} AS dated_submissions",
        )
        .filter("heard AND submissions > 0")
    )


def _collect_daily_tag_names(days: DataFrame, periods: DataFrame) -> DataFrame:
    preceding_window = "OVER (PARTITION BY icao, tag_name ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    disjoint_periods = (
        periods.selectExpr(
            "icao", "first_day", "last_day", "explode(tag_names) AS tag_name"
        )
        .groupBy("icao", "tag_name", "first_day")
        .agg(F.expr("max(last_day) AS last_day"))
        .withColumn(
            "first_day",
            F.expr(
                f"greatest(first_day, date_add(max(last_day) {preceding_window}, 1))"
            ),
        )
        .filter("first_day <= last_day")
    )
    days_by_icao = days.groupBy("icao").agg(F.expr("collect_list(day) AS days"))
    return (
        join_aggregates(disjoint_periods, days_by_icao, ["icao"], "inner")
        .selectExpr(
            "icao",
            "tag_name",
            "explode(filter(days, day -> day >= first_day AND day <= last_day)) AS day",
        )
        .groupBy("icao", "day")
        .agg(F.expr("sort_array(collect_list(tag_name)) AS tag_names"))
    )
