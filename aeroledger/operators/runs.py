"""Collapse a daily timeline into periods of unchanged values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def collapse_runs(
    timeline_df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    continues_run: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return one row per maximal run of each key's days, with a 1-based `run` number and the given `aggregates`.

    `continues_run` is true when a row belongs to the same run as the previous row; null starts a new run. The
    timeline must have at most one row per key and day, so window partitions are bounded by the number of days.
    """
    flagged_df = timeline_df.withColumn("_starts", ~continues_run.eqNullSafe(True))
    numbered_df = flagged_df.withColumn(
        "run", F.count_if("_starts").over(Window.partitionBy(*keys).orderBy(day_col))
    )
    return numbered_df.groupBy(*keys, "run").agg(*aggregates)
