"""Row numbering and ranking that avoid sending a whole table or a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize


def _count_preceding_rows(window: Window) -> Column:
    return F.ifnull(
        F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df` globally and add a 1-based row number as `output_col`.

    Each range partition is numbered locally, then offset by the row count of the preceding partitions. The broadcast
    offsets have one row per partition. The result keeps its sorted partitions and can be written without re-sorting.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df)
    offsets = (
        sorted_df.groupBy("_task")
        .agg(F.count("*").alias("count"), F.min("_id").alias("first_id"))
        .select(
            "_task",
            (
                _count_preceding_rows(Window.orderBy("_task")) + 1 - F.col("first_id")
            ).alias("_shift"),
        )
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_task").withColumn(
        output_col, F.expr("_id + _shift")
    )
    return numbered.drop("_task", "_id", "_shift")


def with_row_number_by_key(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    stretch: Column,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as `output_col`, continuing from that key's row count in `existing_df`, if given.

    `stretch` is a bucketing expression that must be non-null and non-decreasing along `order_by`. Each bucket of a key
    is numbered in its own window partition, then offset by the row count of the preceding buckets.
    """
    bucketed = df.withColumn("_stretch", stretch)
    bucket_keys = bucketed.select(*keys, "_stretch")
    if existing_df is not None:
        bucket_keys = bucket_keys.unionByName(
            existing_df.select(*keys), allowMissingColumns=True
        )
    offsets = (
        bucket_keys.groupBy(*keys, "_stretch")
        .count()
        .select(
            *keys,
            "_stretch",
            _count_preceding_rows(Window.partitionBy(*keys).orderBy("_stretch")).alias(
                "_shift"
            )
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    ) + F.col("_shift")
    return (
        bucketed.join(offsets, [*keys, "_stretch"])
        .withColumn(output_col, row_number)
        .drop("_stretch", "_shift")
    )


def rank_by_count(df: DataFrame, output_col: str, count_col: str) -> DataFrame:
    """Add the rank by descending `count_col` as `output_col`. Ties share a rank and leave gaps, as with SQL RANK.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2 * n) + 1 distinct values.
    """
    ranks = (
        df.groupBy(count_col)
        .count()
        .select(
            count_col,
            (_count_preceding_rows(Window.orderBy(F.desc(count_col))) + 1).alias(
                output_col
            ),
        )
    )
    return join_aggregates(df, F.broadcast(ranks), [count_col])
