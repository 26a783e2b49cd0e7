"""Boilerplate removal: drop lines that occur on many distinct sites.

A line repeated a million times on one site may be real content, whereas a line found on many sites is typically a
cookie notice or a licence. Each task aggregates a line's sites into a bounded-size HyperLogLog sketch, and the sketches
are then merged, so even a line that occurs on every site produces only one small row per task. Estimates far from the
threshold are used directly; exact distinct counts are computed only for lines near it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.columns import (
    WHITESPACE,
    left_join_results,
    column,
    document_key,
    text_or_empty,
    unique_column_name,
)
from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize

# Skip the exact count when an estimate is more than this many standard errors from the threshold.
SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` sites from each text, and add `n_lines` and `n_removed`.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always kept. Every row is
    returned, even if all its lines are removed. Null texts stay null, and both null and empty texts have zero lines.
    All null sites count as one site. Duplicate rows do not increase site counts and get identical results, and null ids
    are treated like any other id.
    """
    key = document_key(id_col, text_col)
    site_hash = F.xxhash64(column(site_col).cast("string"))
    lines = materialize(
        docs.select(
            key.alias("key"),
            site_hash.alias("site"),
            _split_lines(text_col).alias("lines"),
        )
        .select("key", "site", F.posexplode_outer("lines").alias("place", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.col("line") != "")
        .withColumn("line", F.unhex(F.substring(F.sha2("line", 256), 1, 32)))
    )
    removed_col = unique_column_name(docs, "doomed")
    lines_col = unique_column_name(docs, "lines")
    boilerplate_positions = (
        join_aggregates(
            lines,
            find_boilerplate_lines(lines, min_sites, sketch_bits),
            ["line"],
            "left_semi",
        )
        .groupBy("key")
        .agg(F.collect_set("place").alias(removed_col))
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get(lines_col, position)),
        "\n",
    )
    return (
        left_join_results(docs, key, boilerplate_positions)
        .withColumn(lines_col, _split_lines(text_col))
        .withColumns(
            {
                "n_lines": F.when(text_or_empty(text_col) == "", 0)
                .otherwise(F.size(lines_col))
                .cast("long"),
                "n_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast(
                    "long"
                ),
                text_col: F.when(F.isnotnull(removed_col), cleaned_text).otherwise(
                    column(text_col)
                ),
            }
        )
        .drop(removed_col, lines_col)
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Given (`line`, `site`) rows, return each `line` on at least `min_sites` sites, with `sites` and `is_exact`."""
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    margin = SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    estimates = materialize(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
        )
        .filter(F.col("sites") >= math.floor(min_sites * (1 - margin)))
    )
    exceeds_upper_bound = F.col("sites") > math.ceil(min_sites * (1 + margin))
    exact_counts = (
        join_aggregates(
            lines.select("line", "site"),
            estimates.filter(~exceeds_upper_bound),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    approx_counts = estimates.filter(exceeds_upper_bound).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def _split_lines(text_col: str) -> Column:
    return F.split(text_or_empty(text_col), "\n")
