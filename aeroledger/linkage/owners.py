"""Entity resolution of owners across registry records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.identifiers import normalize_owner
from aeroledger.functions.text import NON_ALPHANUMERIC_PATTERN
from aeroledger.operators.components import connected_components
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.similarity import likely_similar_pairs, similar_pairs
from aeroledger.registry.records import get_latest_snapshot
from aeroledger.workspace import materialize

MIN_SIMILARITY = 0.75
MIN_NAME_LENGTH = 5


def group_by_owner(snapshots: DataFrame) -> DataFrame:
    """Assign each current record to a group of records transitively connected by a shared name or full address."""
    address = F.concat(
        F.lit("@"),
        normalize_owner("street"),
        F.lit("|"),
        normalize_owner("city"),
        F.lit("|"),
        normalize_owner("state"),
    )
    latest_snapshot = get_latest_snapshot(
        snapshots,
        *(f"registrant.{field}" for field in ("name", "street", "city", "state")),
    )
    normalized = latest_snapshot.select(
        "registration_number",
        normalize_owner("name").alias("name"),
        address.alias("address"),
    )
    # Graph nodes are names and addresses, so an owner of many aircraft is still a single node.
    records = materialize(
        normalized.selectExpr(
            "*", "coalesce(name, address, '#' || registration_number) AS node"
        )
    )
    components = connected_components(
        records.selectExpr("node AS src", "ifnull(address, node) AS dst").distinct()
    )
    members = materialize(
        join_aggregates(records, components, ["node"]).select(
            "registration_number", "name", "component"
        )
    )
    groups = members.groupBy("component").agg(
        F.expr("min(registration_number) AS group_id"),
        F.expr("count(*) AS group_aircraft"),
        F.expr("count(DISTINCT name) AS group_names"),
    )
    return join_aggregates(members, groups, ["component"]).drop("component", "name")


def find_similar_owners(
    snapshots: DataFrame, threshold: float = MIN_SIMILARITY, exact: bool = False
) -> DataFrame:
    """Return pairs of registrant names whose trigram similarity meets `threshold`, ignoring case and punctuation.

    Every pair is verified, so there are no false positives. Up to 1% of pairs are missed unless `exact` is set, which
    scales superlinearly with the number of names.
    """
    raw_names = snapshots.select("registrant.name").distinct()
    names = raw_names.select(
        F.trim(F.regexp_replace(F.upper("name"), NON_ALPHANUMERIC_PATTERN, " ")).alias(
            "key"
        )
    ).distinct()
    trigrams_expr = "array_distinct(transform(sequence(1, length(key) - 2), start -> substring(key, start, 3))) AS items"
    trigram_sets = names.filter(F.length("key") >= MIN_NAME_LENGTH).selectExpr(
        "key", trigrams_expr
    )
    return (similar_pairs if exact else likely_similar_pairs)(
        trigram_sets, threshold
    ).toDF("name_a", "name_b", "similarity")
