"""Resolve links between registrations, transponder codes and airframes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.community.store import text_member
from aeroledger.functions.identifiers import (
    is_complete_airframe_id,
    normalize_registration,
)
from aeroledger.functions.text import ColumnOrName, column, empty_to_null
from aeroledger.operators.ancestry import find_roots
from aeroledger.operators.components import connected_components
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.sequences import forward_fill, with_lag
from aeroledger.registry.changes import DATE_BUCKET_BITS
from aeroledger.schemas import IDENTIFIER_KEYS
from aeroledger.workspace import materialize

# A transponder code and registration pair observed fewer times than this may be a decoding error.
MIN_COOCCURRENCES = 3


def prefixed_identifiers(
    registration: ColumnOrName,
    transponder_code: ColumnOrName,
    airframe_id: ColumnOrName,
) -> Column:
    """Build the `identifiers` array column from the valid identifiers, each normalised and prefixed with its type."""
    values_by_prefix = {
        "reg:": normalize_registration(registration),
        "icao:": F.upper(empty_to_null(transponder_code)),
        "id:": F.when(is_complete_airframe_id(airframe_id), column(airframe_id)),
    }
    prefixed = (
        F.concat(F.lit(prefix), value) for prefix, value in values_by_prefix.items()
    )
    return F.array_compact(F.array(*prefixed)).alias("identifiers")


def cluster_identifiers(
    history: DataFrame, release_rows: DataFrame, stored_records: DataFrame
) -> DataFrame:
    """Assign each identifier to a cluster of all identifiers linked to it, directly or transitively, by any source."""
    observed_pairs = (
        release_rows.groupBy(prefixed_identifiers("r", "icao", F.expr("string(NULL)")))
        .count()
        .filter(f"IF(size(identifiers) = 2, count, 0) >= {MIN_COOCCURRENCES}")
    )
    identifier_sets = (
        history.select(prefixed_identifiers(*IDENTIFIER_KEYS))
        .union(
            stored_records.select(
                prefixed_identifiers(*map(text_member, IDENTIFIER_KEYS))
            )
        )
        .union(observed_pairs.select("identifiers"))
    )
    edges = (
        identifier_sets.selectExpr("identifiers", "explode_outer(identifiers) AS dst")
        .filter(
            "dst IS NOT NULL AND (dst != get(identifiers, 0) OR size(identifiers) = 1)"
        )
        .selectExpr("get(identifiers, 0) AS src", "dst")
    )
    members = connected_components(edges.distinct())
    clusters = members.groupBy("component").agg(
        F.expr("min(node) AS cluster_id"),
        F.expr("count(*) AS cluster_size"),
        F.expr("count_if(startswith(node, 'id:')) AS airframes"),
    )
    return (
        join_aggregates(members, clusters, ["component"])
        .drop("component")
        .withColumnRenamed("node", "identifier")
    )


def build_registration_chains(history: DataFrame) -> DataFrame:
    """Build chains in which each airframe took over a registration that another airframe released for a new one.

    An assignment is an (airframe, registration) pair and starts at its first history row. Its parent is the assignment
    that the registration's previous holder had moved to. Returns each assignment that has a parent, with the root of
    its chain.
    """
    bucket = F.shiftright("start", DATE_BUCKET_BITS)
    assignment_starts = (
        history.filter(is_complete_airframe_id("airframe_id"))
        .groupBy("airframe_id", "registration_number")
        .agg(F.expr("min(row_pos) AS start"))
    )
    holder = F.col("airframe_id")
    assignments = materialize(
        with_lag(
            assignment_starts,
            "previous_holder",
            holder,
            ["registration_number"],
            ["start"],
            bucket,
        )
    )

    # As-of join via union and forward fill: find the previous holder's latest assignment when each assignment starts.
    assignment_events = assignments.selectExpr(
        "airframe_id AS holder", "start", "struct(start, registration_number) AS held"
    )
    lookups = assignments.filter("previous_holder IS NOT NULL").selectExpr(
        "previous_holder AS holder", "start", "registration_number AS taken"
    )
    timeline = assignment_events.unionByName(lookups, allowMissingColumns=True)
    parent_edges = (
        forward_fill(timeline, "held", ["holder"], ["start"], bucket)
        .filter("taken != held.registration_number")
        .selectExpr("start AS node", "held.start AS parent")
    )
    roots = assignments.selectExpr(
        "start AS root",
        "airframe_id AS root_airframe_id",
        "registration_number AS root_registration",
    )
    return (
        join_aggregates(find_roots(parent_edges), roots, ["root"])
        .join(assignments.withColumnRenamed("start", "node"), "node")
        .selectExpr(
            "airframe_id",
            "registration_number",
            "previous_holder",
            "root_airframe_id",
            "root_registration",
            "int(depth) AS depth",
        )
    )
