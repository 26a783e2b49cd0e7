"""Skew-resistant window operations over the ordered rows of each key.

A plain window puts all rows of a key in one partition. These operators split each key's rows into *buckets*,
process each bucket independently, and then connect adjacent buckets through their first and last rows.
The caller supplies `bucket_expr`, which must be non-decreasing in the sort order, such as the hour of a timestamp.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class StepMetric(NamedTuple):
    """A metric computed between two consecutive rows, and the function that aggregates it, such as `F.sum`."""

    of_step: Callable[[Column, Column], Column]
    combine: Callable[[Column], Column]


def with_lag(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: Column,
) -> DataFrame:
    """Add `output_col` with the `value` of the key's previous row. `order_by` must be unique within a key."""
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(*order_by)
    flagged_df = df.withColumn("_stretch", bucket_expr).withColumns(
        {
            output_col: F.lag(value).over(bucket_window),
            "_first": F.lag(F.lit(False), default=True).over(bucket_window),
            "_last": F.lead(F.lit(False), default=True).over(bucket_window),
        }
    )
    # The first and last rows of all of a key's buckets share one partition; other rows stay partitioned by bucket.
    boundary_window = Window.partitionBy(
        *keys, F.expr("IF(_first OR _last, NULL, _stretch)")
    ).orderBy(*order_by)
    lagged_value = F.when(
        F.col("_first"), F.lag(value).over(boundary_window)
    ).otherwise(F.col(output_col))
    return flagged_df.withColumn(output_col, lagged_value).drop(
        "_stretch", "_first", "_last"
    )


def forward_fill(
    df: DataFrame,
    col_name: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: Column,
) -> DataFrame:
    """Replace each null in `col_name` with the most recent non-null value for the same key."""
    bucketed_df = df.withColumn("_stretch", bucket_expr)
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        bucketed_df.groupBy(*keys, "_stretch")
        .agg(
            F.max_by(
                col_name, F.when(F.isnotnull(col_name), F.struct(*order_by))
            ).alias("_carried")
        )
        .withColumn(
            "_carried", F.last("_carried", ignorenulls=True).over(prior_buckets_window)
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_value = F.ifnull(
        F.last(col_name, ignorenulls=True).over(running_window), "_carried"
    )
    return (
        bucketed_df.join(carryover_df, [*keys, "_stretch"])
        .withColumn(col_name, filled_value)
        .drop("_stretch", "_carried")
    )


def aggregate_steps(
    df: DataFrame,
    keys: Sequence[str],
    point_col: str,
    bucket_expr: Column,
    metrics: Mapping[str, StepMetric],
) -> DataFrame:
    """Sort each key's rows by the struct `point_col` and aggregate `metrics` over pairs of consecutive rows.

    Returns one row per key, with its row count as `points`. Metrics are null for a key with a single row. Only
    one summary row per bucket goes through the second shuffle.
    """

    def build_step_columns(end_col: str) -> dict[str, Column]:
        previous = F.col("_before")
        current = F.col(end_col)
        return {
            name: F.when(previous.isNotNull(), metric.of_step(previous, current))
            for name, metric in metrics.items()
        }

    bucket_summary_df = (
        df.withColumn("_stretch", bucket_expr)
        .withColumn(
            "_before",
            F.lag(point_col).over(
                Window.partitionBy(*keys, "_stretch").orderBy(point_col)
            ),
        )
        .groupBy(*keys, "_stretch")
        .agg(
            F.count("*").alias("points"),
            F.min(point_col).alias("_first"),
            F.max(point_col).alias("_last"),
            *(
                metrics[name].combine(step).alias(name)
                for name, step in build_step_columns(point_col).items()
            ),
        )
        .withColumn(
            "_before",
            F.lag("_last").over(Window.partitionBy(*keys).orderBy("_stretch")),
        )
    )
    within_bucket = F.struct("points", *metrics)
    boundary_steps = (
        step.alias(name) for name, step in build_step_columns("_first").items()
    )
    between_buckets = F.struct(F.lit(0).alias("points"), *boundary_steps)
    totals = (
        metric.combine(F.col(name)).alias(name) for name, metric in metrics.items()
    )
    return (
        bucket_summary_df.select(
            *keys, F.inline(F.array(within_bucket, between_buckets))
        )
        .groupBy(*keys)
        .agg(F.sum("points").alias("points"), *totals)
    )
