"""Jaccard similarity self-joins. Both assign sets to buckets and verify the candidate pairs that share a bucket.

`similar_pairs` is exact. With each set's items sorted by ascending frequency, two similar sets can each skip only a few
items before their first common one, and as few before their second, and so on (the prefix filter of Chaudhuri, Ganti
and Kaushik, 2006, extended as in Wang, Li and Feng, 2012). Each set is therefore bucketed by every item that could be
the first common one, and oversized buckets are split again by the item that could come next.

`likely_similar_pairs` uses MinHash LSH with a fixed number of long bands. It has a configurable false negative rate,
but unrelated sets rarely collide, even when no item is rare, as with the few thousand character trigrams of names.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.functions.evaluation import pushdown_barrier
from aeroledger.operators.joins import join_aggregates
from aeroledger.operators.partitioning import repartition_small_scan
from aeroledger.workspace import materialize

MAX_BUCKET_SIZE = 128

# If a bucket is still oversized after this many shared rare items, its sets are mostly similar and splits gain little.
MAX_DEPTH = 4

# Two sets collide in a band with probability similarity ** HASHES_PER_BAND.
HASHES_PER_BAND = 10

_TOLERANCE = 1e-9


def similar_pairs(
    sets: DataFrame, threshold: float, bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs `left` < `right` of distinct `key` values whose `items` have Jaccard `similarity` >= `threshold`."""
    sorted_df = materialize(
        _sort_items_by_frequency(sets).withColumn("id", F.monotonically_increasing_id())
    )
    return _verify_candidates(
        generate_candidate_pairs(
            _assign_prefix_buckets(sorted_df, threshold, bucket_size), threshold
        ),
        sorted_df,
        threshold,
    )


def likely_similar_pairs(
    sets: DataFrame, threshold: float, miss_rate: float = 0.01
) -> DataFrame:
    """Approximate `similar_pairs`, missing pairs at the threshold with probability `miss_rate` and closer ones less often."""
    indexed_df = materialize(sets.withColumn("id", F.monotonically_increasing_id()))
    return _verify_candidates(
        generate_candidate_pairs(
            assign_lsh_buckets(indexed_df, threshold, miss_rate), threshold
        ),
        indexed_df,
        threshold,
    )


def assign_lsh_buckets(
    sets: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Assign each set's `id` to one bucket per MinHash band, keeping only buckets shared with another set."""
    num_bands = math.ceil(
        math.log(miss_rate) / math.log(max(1 - threshold**HASHES_PER_BAND, _TOLERANCE))
    )
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, HASHES_PER_BAND), np.uint64
    ) | np.uint64(1)

    def compute_band_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = (
                batch["hashes"].flatten().to_numpy().view(np.uint64),
                batch["hashes"].value_lengths(),
            )
            offsets = np.cumsum(sizes) - sizes.to_numpy()
            for band in multipliers:
                band_key = sum(
                    np.minimum.reduceat(hashes * multiplier, offsets)
                    for multiplier in band
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "size": sizes,
                        "bucket": band_key.view(np.int64),
                    }
                )

    hashed_df = (
        repartition_small_scan(sets)
        .filter("size(items) > 0")
        .selectExpr("id", "transform(items, it -> xxhash64(it)) AS hashes")
    )
    bucketed_df = hashed_df.mapInArrow(
        compute_band_keys, "id bigint, size int, bucket bigint"
    ).withColumn("reach", F.col("size"))
    return _filter_shared_buckets(bucketed_df, MAX_BUCKET_SIZE)


def generate_candidate_pairs(bucketed_df: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (`left_id`, `right_id`) pairs that share a bucket and whose sizes can meet the threshold."""
    # Salt buckets that are still oversized into tiles, so each task compares a set with at most one tile of candidates.
    left_df = bucketed_df.selectExpr(
        "bucket", "pmod(xxhash64(id), tiles) AS tile", "struct(id, size, reach) AS a"
    )
    right_df = bucketed_df.selectExpr(
        "bucket",
        "explode(sequence(0L, tiles - 1)) AS tile",
        "struct(id, size, reach) AS b",
    )
    min_overlap = f"{threshold / (1 + threshold) - _TOLERANCE}D * (a.size + b.size)"
    candidates_df = left_df.join(right_df, ["bucket", "tile"]).filter(
        f"a.id < b.id AND least(a.reach, b.reach) >= {min_overlap}"
    )
    return candidates_df.selectExpr("a.id AS left_id", "b.id AS right_id").distinct()


def _verify_candidates(
    candidates_df: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    return (
        candidates_df.join(
            sets.selectExpr("id AS left_id", "struct(key, items) AS a"), "left_id"
        )
        .join(sets.selectExpr("id AS right_id", "struct(key, items) AS b"), "right_id")
        .withColumn(
            "common", pushdown_barrier(F.size(F.array_intersect("a.items", "b.items")))
        )
        .selectExpr(
            "least(a.key, b.key) AS left",
            "greatest(a.key, b.key) AS right",
            "common / (size(a.items) + size(b.items) - common) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    # With a plain explode, Spark would push a non-empty filter down to the scan and compute every set twice.
    exploded_df = sets.selectExpr("key", "explode_outer(items) AS item").filter(
        "item IS NOT NULL"
    )
    item_counts_df = exploded_df.groupBy("item").count()
    with_counts_df = join_aggregates(exploded_df, item_counts_df, ["item"])
    return with_counts_df.groupBy("key").agg(
        F.expr("sort_array(collect_list(struct(count, item))).item AS items")
    )


def _assign_prefix_buckets(
    sorted_df: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Assign each set's `id` to prefix buckets such that every similar pair shares at least one.

    `reach` is the set's size minus the items skipped for that bucket: an upper bound on its overlap with another set.
    """
    max_skipped = f"int(size(items) - ceil({threshold - _TOLERANCE}D * size(items)))"
    pending_df = sorted_df.selectExpr("id", "items", "0L AS bucket", "-1 AS place")
    finalized_dfs = []
    for depth in range(MAX_DEPTH):
        bucketed_df = pending_df.withColumn(
            "place", F.expr(f"explode(sequence(place + 1, {max_skipped} + {depth}))")
        ).selectExpr(
            "id",
            "place",
            "size(items) AS size",
            f"size(items) - place + {depth} AS reach",
            "xxhash64(bucket, get(items, place)) AS bucket",
        )
        bucketed_df = _filter_shared_buckets(bucketed_df, bucket_size)
        if depth == MAX_DEPTH - 1 or bucketed_df.filter("tiles > 1").isEmpty():
            finalized_dfs.append(bucketed_df)
            break
        finalized_dfs.append(bucketed_df.filter("tiles = 1"))
        pending_df = bucketed_df.filter("tiles > 1").join(sorted_df, "id")
    return reduce(DataFrame.union, finalized_dfs)


def _filter_shared_buckets(bucketed_df: DataFrame, bucket_size: int) -> DataFrame:
    """Drop single-row buckets, add the number of `tiles` each remaining bucket needs, and materialize the result."""
    shared_buckets_df = bucketed_df.groupBy("bucket").count().filter("count > 1")
    tile_counts_df = shared_buckets_df.selectExpr(
        "bucket", f"ceil(count / {bucket_size}) AS tiles"
    )
    return materialize(
        join_aggregates(bucketed_df, tile_counts_df, ["bucket"], "inner")
    )
