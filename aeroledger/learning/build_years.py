"""Estimate a registered aircraft's year of manufacture from its model and serial number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.identifiers import normalize_airframe_id_part
from aeroledger.functions.text import null_to_empty, trim
from aeroledger.learning.outcome import ModelResult
from aeroledger.operators.joins import join_aggregates
from aeroledger.registry.records import get_latest_snapshot
from aeroledger.session import run_concurrently
from aeroledger.workspace import materialize

FIRST_YEAR, LAST_YEAR = 1900, 2030

# Registrations that end in one of these digits form the holdout set.
HOLDOUT_DIGITS = tuple("0123456")

# Weight, in equivalent records, used to shrink each aircraft model's slope toward the slope pooled over all models.
SHARED_SLOPE_WEIGHT = 2.0

# Serial number z-scores are clipped to this magnitude, as more extreme values carry no extra information.
MAX_SERIAL_ZSCORE = 2.0


def predict_years(snapshots: DataFrame) -> ModelResult:
    """Return each current record's `known_year`, if any, and its `predicted_year`.

    Serial numbers increase over a production run, so a linear regression of year on serial z-score is fitted per
    aircraft model. Models with few training records shrink toward the pooled slope, and those with none use the median
    year as their intercept. The report compares holdout mean absolute error with a baseline that predicts the median.
    """
    records = materialize(_with_serial_zscore(_select_current_records(snapshots)))
    training = records.filter("known_year IS NOT NULL AND NOT held_out")
    regression_stats = training.groupBy("maker", "model").agg(
        F.expr("avg(known_year) AS mean_year"),
        F.expr("avg(progress) AS mean_progress"),
        F.expr("regr_sxx(known_year, progress) AS sxx"),
        F.expr("regr_sxy(known_year, progress) AS sxy"),
    )
    (min_year, median_year, max_year), (shared_slope,) = run_concurrently(
        records.sparkSession,
        training.selectExpr(
            "min(known_year)", "median(known_year)", "max(known_year)"
        ).first,
        regression_stats.selectExpr("sum(sxy) / (sum(sxx) + 1)").first,
    )
    slope = (F.col("sxy") + F.lit(shared_slope) * SHARED_SLOPE_WEIGHT) / (
        F.col("sxx") + SHARED_SLOPE_WEIGHT
    )
    estimate = F.ifnull("mean_year", F.lit(median_year)) + slope * F.expr(
        "progress - mean_progress"
    )
    predicted_year = F.round(
        F.least(F.greatest(estimate, F.lit(min_year)), F.lit(max_year)), 3
    ).alias("predicted_year")
    rows = (
        join_aggregates(records, regression_stats, ["maker", "model"])
        .fillna(0, ["mean_progress", "sxx", "sxy"])
        .select("registration_number", "known_year", "held_out", predicted_year)
    )
    report = rows.filter("held_out").agg(
        F.expr("count(known_year) AS held_out_records"),
        F.expr("avg(abs(known_year - predicted_year)) AS mean_absolute_error"),
        F.avg(F.abs(F.col("known_year") - F.lit(median_year))).alias("baseline_error"),
    )
    return ModelResult(rows, report)


def _select_current_records(snapshots: DataFrame) -> DataFrame:
    latest_snapshot = get_latest_snapshot(
        snapshots,
        "manufacturing_year",
        "serial_number",
        "aircraft.manufacturer",
        "aircraft.model",
    )
    year = F.regexp_extract(
        trim("manufacturing_year"), r"\A(\d{4})(?:\.0)?\z", 1
    ).try_cast("int")
    return latest_snapshot.select(
        "registration_number",
        F.when(year.between(FIRST_YEAR, LAST_YEAR), year).alias("known_year"),
        F.expr(f"right(registration_number, 1) IN {HOLDOUT_DIGITS} AS held_out"),
        normalize_airframe_id_part(null_to_empty("manufacturer")).alias("maker"),
        normalize_airframe_id_part(null_to_empty("model")).alias("model"),
        F.regexp_replace(
            F.upper(trim(null_to_empty("serial_number"))), r"\.0\z", ""
        ).alias("serial"),
    )


def _with_serial_zscore(records: DataFrame) -> DataFrame:
    """Add `progress`: the clipped z-score of the serial's first number, per manufacturer and serial format.

    The feature does not use the year, so computing it over all records causes no target leakage.
    """
    parsed_serials = records.selectExpr(
        "*",
        r"regexp_replace(regexp_replace(serial, r'\d{7,}', '##'), r'\d+', '#') AS format",
        r"try_cast(regexp_substr(serial, r'\d{1,18}') AS double) AS number",
    )
    serial_stats = parsed_serials.groupBy("maker", "format").agg(
        F.expr("avg(number) AS middle"), F.expr("stddev_pop(number) AS spread")
    )
    zscore = "ifnull(try_divide(number - middle, spread), 0)"
    return join_aggregates(
        parsed_serials, serial_stats, ["maker", "format"]
    ).selectExpr(
        *records.columns,
        f"least(greatest({zscore}, -{MAX_SERIAL_ZSCORE}), {MAX_SERIAL_ZSCORE}) AS progress",
    )
