"""Build one aircraft profile per registration by merging all data sources."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.adsb.releases import filter_dated_rows
from aeroledger.community.store import text_member
from aeroledger.fleet.catalogs import select_entry_fields
from aeroledger.functions.evaluation import pushdown_barrier
from aeroledger.functions.identifiers import normalize_registration


def build_aircraft_profiles(
    history_df: DataFrame,
    releases_df: DataFrame,
    fleet_df: DataFrame,
    submissions_df: DataFrame,
) -> DataFrame:
    """Combine the latest registry record, ADS-B row and catalog entry of each registration with its submission count.

    The sources are unioned as structs that sort by recency, so merging all four takes one shuffle with partial
    aggregation.
    """
    entries_df = select_entry_fields(
        fleet_df,
        "registration",
        "tracking.last_seen",
        "connectivity.wifi",
        "cabin.total_seats",
    )
    source_dfs = [
        history_df.selectExpr(
            "registration_number AS registration",
            "struct(download_date, row_pos, transponder_code_hex, airframe_id, registrant_name) AS registry",
        ),
        filter_dated_rows(releases_df).selectExpr(
            "r AS registration",
            "struct(event_time, file_path, line_no, icao, t, day) AS adsb",
        ),
        entries_df.selectExpr(
            "registration",
            "struct(last_seen, airline, entry_index, wifi, total_seats) AS fleet",
        ),
        submissions_df.select(
            text_member("registration_number").alias("registration"),
            F.lit(True).alias("submitted"),
        ),
    ]
    source_count_sql = "int(registry IS NOT NULL) + int(adsb IS NOT NULL) + int(fleet IS NOT NULL) + int(submissions > 0)"
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
        )
        .withColumn(
            "registration", pushdown_barrier(normalize_registration("registration"))
        )
        .filter("registration IS NOT NULL")
        .groupBy("registration")
        .agg(
            *(
                F.expr(f"max({source}) AS {source}")
                for source in ("registry", "adsb", "fleet")
            ),
            F.expr("count(submitted) AS submissions"),
        )
        .selectExpr(
            "registration",
            "upper(coalesce(nullif(registry.transponder_code_hex, ''), nullif(adsb.icao, ''))) AS code",
            "registry.airframe_id",
            "registry.registrant_name",
            "adsb.t AS type_code",
            "adsb.day AS last_heard",
            "fleet.airline",
            "fleet.wifi",
            "fleet.total_seats",
            "submissions",
            f"{source_count_sql} AS sources",
        )
    )
