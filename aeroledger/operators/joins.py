"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.workspace import materialize

BROADCAST_ROW_LIMIT = 1_000_000


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-key `aggregates` to `df` on `keys`.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from a shuffle,
    which is not the case for an aggregate already partitioned by the join keys. Adding a hash of the keys to the join
    condition costs one extra shuffle of the small side and lets Spark spread a hot key across many tasks.

    Nothing is broadcast unless the caller adds a broadcast hint to `aggregates`. Spark estimates the size of exploded
    rows from their compressed source columns, so an automatic broadcast could collect gigabytes on the driver.
    """
    df, aggregates = (
        side.withColumn("_digest", F.xxhash64(*keys)) for side in (df, aggregates)
    )
    return df.hint("merge").join(aggregates, ["_digest", *keys], how).drop("_digest")


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialize a narrow join input and add a broadcast hint if it has at most `limit` rows.

    AQE learns the size only after it has started shuffling the other side, which is too late when that side contains
    whole documents. Larger inputs use a sort-merge join.
    """
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= limit
        else materialized.hint("merge")
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` to each row from the latest version of its key dated on or before the row's `date_col`.

    If several versions share a date, the greatest value is used. Both sides are first deduplicated by key and date, so
    even a hot key's window partition is bounded by the number of dates, and each row matches at most one version.
    """
    changes = (
        versions.groupBy(key_col, date_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_asked", F.lit(False))
    )
    lookup_keys = (
        df.select(key_col, date_col).distinct().withColumn("_asked", F.lit(True))
    )
    fill_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_values = (
        changes.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn(value_col, F.last(value_col, ignorenulls=True).over(fill_window))
        .filter(F.col("_asked") & F.isnotnull(value_col))
        .drop("_asked")
    )
    return join_aggregates(df, as_of_values, [key_col, date_col])
