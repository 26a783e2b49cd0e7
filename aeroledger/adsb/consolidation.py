"""Select the most informative identity for each aircraft and day.

An identity is the seven attributes of a position cast to strings, with '' for unknown ('0' counts as a value).
Identities subsumed by a more complete one are dropped regardless of frequency. The rest are ranked by highest
frequency, then earliest observation, then smallest attribute values. The top-ranked identity is selected as a whole:
values from different rows are never merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.times import time_bucket, utc_date
from aeroledger.operators.numbering import with_row_number_by_key
from aeroledger.operators.subsumption import flag_subsumed
from aeroledger.schemas import IDENTITY_COLUMNS
from aeroledger.workspace import materialize

# The ICAO code comes first because Spark sorts fastest when the leading key has high cardinality.
AIRCRAFT_DAY = ("icao", "day")

# Attribute precedence for breaking ties between otherwise equally ranked identities.
TIE_BREAK_ORDER = (
    "db_flags",
    "own_op",
    "build_year",
    "descr",
    "aircraft_category",
    "r",
    "t",
)

RANKING_BUCKET_SECONDS = 600

_RANKING_KEY = f"struct(subsumed, -observations AS rarity, first_time, {', '.join(TIE_BREAK_ORDER)})"


def filter_to_export_day(positions: DataFrame) -> DataFrame:
    """Keep positions that have an ICAO code and fall on their UTC export date, and rename `export_date` to `day`."""
    is_on_export_day = F.isnotnull("icao") & (
        utc_date("event_time") == F.col("export_date")
    )
    return positions.filter(is_on_export_day).withColumnRenamed("export_date", "day")


def cast_identity_to_string(positions: DataFrame) -> DataFrame:
    """Cast the seven identity columns to strings, replacing nulls with ''."""
    return positions.withColumns(
        {name: F.expr(f"ifnull(string({name}), '')") for name in IDENTITY_COLUMNS}
    )


def count_identity_observations(
    positions: DataFrame, keys: Sequence[Column | str] = AIRCRAFT_DAY
) -> DataFrame:
    """Return one row per key and identity, with its count (`observations`) and earliest event time (`first_time`)."""
    identities = (
        cast_identity_to_string(positions)
        .groupBy(*keys, *IDENTITY_COLUMNS)
        .agg(
            F.expr("count(*) AS observations"), F.expr("min(event_time) AS first_time")
        )
    )
    # This filter is always true. It prevents either aggregate from being pruned in downstream branches, so the
    # branches reuse one shuffle and the positions are scanned once.
    return identities.filter("observations > 0 AND first_time IS NOT NULL")


def select_best_identity(
    identities: DataFrame, keys: Sequence[str] = AIRCRAFT_DAY
) -> DataFrame:
    """Return the top-ranked identity per key, with its earliest `event_time` and the key's total `points`."""
    return (
        flag_subsumed(identities, keys, IDENTITY_COLUMNS, weight="observations")
        .groupBy(*keys)
        .agg(
            F.expr(f"min({_RANKING_KEY}) AS winner"),
            F.expr("sum(observations) AS points"),
        )
        .selectExpr(
            *keys,
            "winner.first_time AS event_time",
            *(f"winner.{name}" for name in IDENTITY_COLUMNS),
            "points",
        )
    )


def select_airframe_day_columns(best_identities: DataFrame) -> DataFrame:
    """Select the aircraft-day columns in their standard order."""
    return best_identities.selectExpr("day", "event_time", "icao", *IDENTITY_COLUMNS)


def consolidate_airframes(positions: DataFrame) -> DataFrame:
    """Return the most informative identity per aircraft-day, excluding positions outside their export day."""
    return select_airframe_day_columns(
        select_best_identity(
            count_identity_observations(filter_to_export_day(positions))
        )
    )


def order_airframes(airframe_days: DataFrame) -> DataFrame:
    """Sort aircraft-days into release order: by event time, then by ICAO code."""
    return airframe_days.orderBy("event_time", "icao")


def rank_identity_candidates(positions: DataFrame) -> DataFrame:
    """Return all identities per aircraft-day with a `subsumed` flag and, if not subsumed, a `survivor_rank`."""
    identities = count_identity_observations(filter_to_export_day(positions))
    flagged = materialize(flag_subsumed(identities, AIRCRAFT_DAY, IDENTITY_COLUMNS))
    bucket = F.struct(
        -F.col("observations"), time_bucket("first_time", RANKING_BUCKET_SECONDS)
    )
    ranked = with_row_number_by_key(
        flagged.filter("NOT subsumed"),
        "survivor_rank",
        AIRCRAFT_DAY,
        [F.expr(_RANKING_KEY)],
        bucket,
    )
    return ranked.unionByName(
        flagged.filter("subsumed"), allowMissingColumns=True
    ).selectExpr(
        "day",
        "icao",
        *IDENTITY_COLUMNS,
        "observations",
        "first_time",
        "subsumed",
        "int(survivor_rank) AS survivor_rank",
    )
