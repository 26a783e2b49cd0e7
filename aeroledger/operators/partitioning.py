"""Repartitioning helpers that increase parallelism before CPU-intensive transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_small_scan(df: DataFrame, min_parallelism_gain: int = 1) -> DataFrame:
    """Repartition a freshly scanned table across all cores, unless it already has more partitions than cores.

    At most one input split per core is shuffled; larger inputs are returned unchanged. When the shuffle costs about as
    much as the next step, set `min_parallelism_gain` to repartition only if parallelism grows by at least that factor.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() * min_parallelism_gain <= num_cores
        else df
    )


def target_partition_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions or the default parallelism, whichever is larger."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows that a few tasks unpacked or listed across the cluster, using high-cardinality `keys`.

    These rows are far more expensive than their size suggests, so an explicit partition count stops AQE coalescing.
    """
    return df.repartition(target_partition_count(df), F.xxhash64(*keys))
