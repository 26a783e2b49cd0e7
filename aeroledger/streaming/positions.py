"""Streaming jobs over decoded positions: daily identities, activity sessions, and last-seen state per aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.adsb import consolidation
from aeroledger.functions.geo import is_valid_coordinate
from aeroledger.functions.times import utc_date
from aeroledger.session import create_child_session
from aeroledger.sinks.folders import write_partitions, write_table
from aeroledger.sources.tables import scan_parquet_parts, stream_table
from aeroledger.storage import Location
from aeroledger.streaming.batches import (
    BatchTable,
    KeyedTable,
    process_available_batches,
    read_state_store,
)
from aeroledger.workspace import materialize

SESSION_GAP = "30 minutes"

SESSIONS_SCHEMA = """
    icao string, start_time timestamp, end_time timestamp, points bigint, airborne_points bigint, max_altitude int
"""

LAST_SEEN_SCHEMA = """
    icao string, first_time timestamp, last_time timestamp,
    fix struct<event_time timestamp, lat double, lon double>, registration struct<event_time timestamp, r string>
"""

_SESSION_STATE_SCHEMA = """struct<
    session_window struct<start timestamp, end timestamp>, icao string,
    points bigint, airborne_points bigint, max_altitude int
>"""


def stream_airframe_days(
    spark: SparkSession,
    source: str,
    output: str,
    input_ended: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each finalized day's identities to OUTPUT/days and return that table. Exports must arrive in date order.

    A day is finalized when the next export begins, or when the caller sets `input_ended`. The state store holds one
    counter per identity, so an ICAO address with very many identities is spread across all state partitions.
    """
    days_path = f"{output}/days"

    def publish_days(identities: DataFrame, _batch_id: int | None = None) -> None:
        # Never overwrite a published day, even if a batch is replayed or rows arrive after `input_ended` was set.
        published_days = [
            name.removeprefix("day=") for name in Location(spark, days_path).children()
        ]
        unpublished = materialize(
            identities.filter(~F.col("day").cast("string").isin(published_days))
        )
        if not unpublished.isEmpty():
            write_partitions(
                consolidation.select_best_identity(unpublished).hint(
                    "rebalance", "day"
                ),
                days_path,
                "day",
            )

    # Spark's final no-data micro-batch lets the watermark close days. Skip it at end of input, when all close anyway.
    session = create_child_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": str(not input_ended)}
    )
    positions = consolidation.filter_to_export_day(
        stream_table(session, source, schemas.POSITIONS, files_per_batch)
    )
    keys = [F.window("event_time", "1 day"), *consolidation.AIRCRAFT_DAY]
    counts = consolidation.count_identity_observations(
        positions.withWatermark("event_time", "0 seconds"), keys
    )
    process_available_batches(counts, output, publish_days)

    if input_ended and (state := read_state_store(spark, output)):
        counters = state.withColumn(
            "value",
            F.col("value").cast("struct<observations bigint, first_time timestamp>"),
        )
        publish_days(counters.select("key.*", "value.*"))
    return consolidation.select_airframe_day_columns(
        scan_parquet_parts(spark, days_path, schemas.AIRFRAME_DAYS)
    )


def account_for_positions(
    spark: SparkSession,
    source: str,
    output: str,
    input_ended: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run `stream_airframe_days`, then write a per-export row count reconciliation to OUTPUT/accounts and return it.

    Each `received` row counts as `before_day` or `after_day` (outside its export day), `unusable` (no ICAO address or
    timestamp), `released` (published), `waiting` (its day is still open) or `too_late` (its day was already closed).
    Spark's dropped-row metric counts partial aggregates and is lost in a crash, so a lightweight stream writes
    per-batch row counts to OUTPUT/receipts, and these are reconciled with the point counts of the published days.
    """
    stream_airframe_days(spark, source, output, input_ended, files_per_batch)
    batch_counts = BatchTable(
        f"{output}/receipts", "export_date date, days_off int, received bigint"
    )

    def write_batch_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts.write(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("received")),
            batch_id,
        )

    day_offset = F.when(
        F.isnotnull("icao"), F.datediff(utc_date("event_time"), "export_date")
    )
    positions = stream_table(spark, source, schemas.POSITIONS, files_per_batch)
    process_available_batches(
        positions.select("export_date", day_offset.alias("days_off")),
        batch_counts.path,
        write_batch_counts,
    )

    conditions = {
        "before_day": "< 0",
        "after_day": "> 0",
        "unusable": "IS NULL",
        "in_day": "= 0",
    }
    counts = (
        F.expr(f"sum(IF(days_off {condition}, received, 0)) AS {name}")
        for name, condition in conditions.items()
    )
    exports = (
        batch_counts.all_rows(spark)
        .groupBy("export_date")
        .agg(F.sum("received").alias("received"), *counts)
    )
    days = scan_parquet_parts(spark, f"{output}/days", "day date, points bigint")
    published = days.groupBy(F.col("day").alias("export_date")).agg(
        F.sum("points").alias("released")
    )
    is_closed = F.col("export_date") <= F.lit(days.agg(F.max("day")).first()[0])
    if not input_ended and (state := read_state_store(spark, output)):
        is_closed |= F.col("export_date") < F.lit(
            state.agg(F.max("key.day")).first()[0]
        )
    reconciliation = (
        exports.join(published, "export_date", "left")
        .fillna(0)
        .withColumn(
            "too_late", F.when(is_closed, F.expr("in_day - released")).otherwise(0)
        )
        .selectExpr("* EXCEPT (in_day)", "in_day - released - too_late AS waiting")
    )
    return write_table(reconciliation, f"{output}/accounts")


def stream_sessions(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append closed activity sessions to OUTPUT/sessions and return both closed and open sessions.

    Exports must arrive in date order, but rows within an export may be out of order, hence the one-day watermark.
    """
    closed_sessions = BatchTable(f"{output}/sessions", SESSIONS_SCHEMA)
    # Merge sessions within each partition first, so a hot ICAO key shuffles sessions instead of individual rows.
    child_spark = create_child_session(
        spark,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"},
    )
    sessions = (
        consolidation.filter_to_export_day(
            stream_table(child_spark, source, schemas.POSITIONS, files_per_batch)
        )
        .select("icao", "event_time", "on_ground", "alt_baro")
        .withWatermark("event_time", "1 day")
        .groupBy(F.session_window("event_time", SESSION_GAP), "icao")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count_if(NOT on_ground) AS airborne_points"),
            F.expr("max(alt_baro) AS max_altitude"),
        )
    )
    process_available_batches(
        _windows_to_sessions(sessions), output, closed_sessions.write
    )

    result = closed_sessions.all_rows(spark)
    if state := read_state_store(spark, output):
        result = result.union(
            _windows_to_sessions(
                state.select(F.col("value").cast(_SESSION_STATE_SCHEMA)).select(
                    "value.*"
                )
            )
        )
    return result


def stream_last_seen(
    spark: SparkSession, source: str, output: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert each aircraft's last-seen time, position and registration into OUTPUT/last_seen and return that table.

    Each value is stored with its own event time and merged with `max`, so late and duplicate rows are safe.
    """
    table = KeyedTable(f"{output}/last_seen", LAST_SEEN_SCHEMA, _aggregate_last_seen)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations = batch_df.select(
            "icao",
            F.expr("event_time AS first_time"),
            F.expr("event_time AS last_time"),
            F.when(
                is_valid_coordinate("lat", "lon"), F.struct("event_time", "lat", "lon")
            ).alias("fix"),
            F.expr("IF(r != '', struct(event_time, r), NULL) AS registration"),
        )
        table.upsert(_aggregate_last_seen(observations), batch_id)

    positions = stream_table(spark, source, schemas.POSITIONS, files_per_batch).select(
        "icao", "event_time", "lat", "lon", "r"
    )
    process_available_batches(positions, output, upsert_batch)
    return table.current(spark).select(
        "icao", "first_time", "last_time", "fix.lat", "fix.lon", "registration.r"
    )


def _aggregate_last_seen(heard: DataFrame) -> DataFrame:
    latest = (
        F.expr(f"max({name}) AS {name}")
        for name in ("last_time", "fix", "registration")
    )
    return heard.groupBy("icao").agg(F.expr("min(first_time) AS first_time"), *latest)


def _windows_to_sessions(windows: DataFrame) -> DataFrame:
    return windows.selectExpr(
        "icao",
        "session_window.start AS start_time",
        f"session_window.end - INTERVAL {SESSION_GAP} AS end_time",
        "points",
        "airborne_points",
        "max_altitude",
    )
