"""ML jobs over a directory of input tables. Each writes its report to `output`, or by default a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from aeroledger.community.store import load_stored_records
from aeroledger.learning import build_years, flight_behaviour
from aeroledger.learning.record_linkage import link_submissions
from aeroledger.sources.tables import read_table
from aeroledger.workspace import new_output_path


def missing_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each aircraft's category from its flight behaviour, to impute it where the transponder sends none."""
    result = flight_behaviour.predict_categories(
        read_table(spark, data_dir, "positions")
    )
    return result.publish_report(output or new_output_path(spark, "categories"))


def usage_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster aircraft by altitude, speed and number of active days."""
    result = flight_behaviour.cluster_by_usage(read_table(spark, data_dir, "positions"))
    return result.publish_report(output or new_output_path(spark, "usage"))


def identity_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each aircraft-day by how far its flight behaviour deviates from that of its reported type."""
    result = flight_behaviour.score_identity_anomalies(
        read_table(spark, data_dir, "positions")
    )
    return result.publish_report(output or new_output_path(spark, "anomalies"))


def manufacturing_year(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each registered aircraft's year of manufacture from its model and serial number."""
    result = build_years.predict_years(
        read_table(spark, data_dir, "registry_snapshots")
    )
    return result.publish_report(output or new_output_path(spark, "years"))


def record_linkage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link each submission to a registry airframe by model, serial number and operator."""
    result = link_submissions(
        load_stored_records(spark, data_dir),
        read_table(spark, data_dir, "registry_published"),
    )
    return result.publish_report(output or new_output_path(spark, "linkage"))
