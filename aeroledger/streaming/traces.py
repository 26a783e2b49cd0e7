"""Streaming ingestion of trace files into the position table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger import schemas
from aeroledger.adsb import traces
from aeroledger.days import DayRange, collect_distinct_days
from aeroledger.functions.times import utc_date
from aeroledger.operators.partitioning import (
    repartition_by_keys,
    repartition_small_scan,
)
from aeroledger.plans.trace_ingest import write_decoded_traces
from aeroledger.sources.tables import is_table, scan_parquet_parts, stream_table
from aeroledger.sources.traces import list_traces
from aeroledger.streaming.arrivals import stream_new_files
from aeroledger.streaming.batches import (
    BatchTable,
    KeyedTable,
    process_available_batches,
)

_COUNT_COLUMNS = ("accepted_files", "rejected_files", "points", "in_day_points")
_METRICS_SCHEMA = f"{schemas.to_ddl(dict.fromkeys(_COUNT_COLUMNS, 'bigint'))}, first_time timestamp, last_time timestamp"
_REJECTIONS_SCHEMA = "file_path string, reason string, export_date date"


def stream_trace_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    feed: str = traces.DEFAULT_FEED,
    files_per_batch: int | None = None,
    since: date | None = None,
) -> DataFrame:
    """Append points from valid files to OUTPUT/positions and record rejected files in OUTPUT/quarantine.

    Each file is read once and validated independently, so no file supersedes another. Each batch aggregates its
    positions per aircraft, and the affected rows of OUTPUT/exports are recomputed from these partial aggregates, so
    earlier positions are never rescanned. Date folders before `since` are not listed. Returns per-export metrics.
    """
    positions = BatchTable(f"{output}/positions", schemas.POSITIONS)
    quarantine = BatchTable(f"{output}/quarantine", _REJECTIONS_SCHEMA)
    batch_metrics = BatchTable(
        f"{output}/tallies",
        f"icao string, {_METRICS_SCHEMA}, export_date date",
        ("export_date",),
    )
    exports = KeyedTable(
        f"{output}/exports",
        f"export_date date, {_METRICS_SCHEMA}, aircraft bigint",
        _get_latest_metrics,
    )

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        session = files.sparkSession
        validated = traces.validate_documents(
            repartition_small_scan(files)
            if is_table(source)
            else repartition_by_keys(files, "file_path")
        )
        with positions.writing(session, batch_id) as positions_path, quarantine.writing(
            session, batch_id
        ) as quarantine_path:
            written_positions = write_decoded_traces(
                validated, positions_path, quarantine_path, feed
            )
            batch_metrics.write(
                _compute_batch_metrics(
                    files,
                    written_positions,
                    scan_parquet_parts(session, quarantine_path, _REJECTIONS_SCHEMA),
                ),
                batch_id,
            )
        affected_days = collect_distinct_days(
            batch_metrics.read(session, [batch_id]), "export_date"
        )
        affected_metrics = batch_metrics.all_rows(session).filter(
            F.col("export_date").isin(affected_days)
        )
        exports.upsert(
            _aggregate_metrics(
                affected_metrics, ["export_date"], "count(DISTINCT icao) AS aircraft"
            ),
            batch_id,
        )

    if is_table(source):
        documents = stream_table(spark, source, schemas.TRACE_DOCS, files_per_batch)
    else:
        file_listing = list_traces(
            spark, source, since and DayRange(since, date.max)
        ).drop("stamp")
        documents = stream_new_files(
            file_listing,
            "export_date",
            f"{output}/arrivals",
            ["file_path"],
            files_per_batch,
        )
    process_available_batches(
        traces.filter_trace_files(documents), output, ingest_batch
    )
    return exports.current(spark).select(
        "export_date", *_COUNT_COLUMNS, "aircraft", "first_time", "last_time"
    )


def _compute_batch_metrics(
    files: DataFrame, positions: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Compute one batch's metrics per export and aircraft. File counts go in rows with a null `icao`."""
    points = positions.select(
        "export_date",
        "icao",
        F.lit(1).alias("points"),
        (utc_date("event_time") == F.col("export_date"))
        .cast("int")
        .alias("in_day_points"),
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
    )
    file_counts = files.selectExpr(
        "export_date", "1 AS accepted_files", "0 AS rejected_files"
    )
    file_counts = file_counts.union(rejected.selectExpr("export_date", "-1", "1"))
    return _aggregate_metrics(
        points.unionByName(file_counts, allowMissingColumns=True),
        ["export_date", "icao"],
    )


def _aggregate_metrics(
    metrics: DataFrame, keys: list[str], *extra_aggs: str
) -> DataFrame:
    sums = (f"ifnull(sum({name}), 0) AS {name}" for name in _COUNT_COLUMNS)
    time_bounds = "min(first_time) AS first_time", "max(last_time) AS last_time"
    return metrics.groupBy(*keys).agg(*map(F.expr, (*sums, *time_bounds, *extra_aggs)))


def _get_latest_metrics(versions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*versions.drop("export_date", "batch").columns), "batch")
    return (
        versions.groupBy("export_date")
        .agg(latest.alias("latest"))
        .select("export_date", "latest.*")
    )
