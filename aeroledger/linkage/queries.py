"""Linkage queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from aeroledger.community.store import load_stored_records
from aeroledger.linkage import airfields, identifiers, owners
from aeroledger.sources.tables import read_table, read_tables


def identifier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the registrations, transponder codes and airframe ids that are linked by any source."""
    tables = read_tables(spark, data_dir, "registry_published", "airframe_releases")
    return identifiers.cluster_identifiers(
        *tables, load_stored_records(spark, data_dir)
    )


def registration_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build re-registration chains, in which each airframe takes over a registration released by another."""
    return identifiers.build_registration_chains(
        read_table(spark, data_dir, "registry_published")
    )


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registered aircraft into fleets whose owners are connected through shared names or addresses."""
    return owners.group_by_owner(read_table(spark, data_dir, "registry_snapshots"))


def similar_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrant names that are likely spelling variants of the same owner."""
    return owners.find_similar_owners(read_table(spark, data_dir, "registry_snapshots"))


def home_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each aircraft's home base among the airfields inferred from stationary aircraft positions."""
    return airfields.find_home_bases(read_table(spark, data_dir, "positions"))


def airfield_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the routes flown between the inferred airfields."""
    return airfields.aggregate_airfield_routes(read_table(spark, data_dir, "positions"))
