"""Assign documents to shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Documents are sorted by text hash and then by ID hash, which randomises the corpus order and makes duplicate texts
adjacent. Each pass counts the exact bytes and rows between candidate boundaries, and the next pass probes only the
intervals where a splitter is still too far from its target. These passes read a materialised table of keys and sizes.
The full documents are shuffled only once, after the splitters are known.

A group of duplicate texts too large for a splitter to avoid (a heavy group) is preassigned to a shard, and the split
targets are adjusted to account for it. The same search subdivides shards into ranges, so the task count depends on the
session's shuffle partitions rather than on the shard count or group size. The data each pass collects to the driver is
bounded by the number of splitters, and there are fewer than 1 / (2 * tolerance) heavy groups per shard.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.llm.columns import (
    column,
    long_array,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
)
from aeroledger.workspace import materialize

# Each document is stored with a length prefix.
RECORD_HEADER_BYTES = 8
_TEXT_BITS, _ID_BITS = 42, 20
# Each pass splits every unresolved interval into 2 ** _PROBE_BITS buckets.
_PROBE_BITS = 6


class Splitter(NamedTuple):
    """A boundary in the sort order, with the exact byte and row totals of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tolerance: float = 0.002,
) -> DataFrame:
    """Add each row's `size` in bytes, zero-based `shard`, and consecutive zero-based `slot` within that shard.

    Duplicate texts go to the same shard unless their combined size exceeds one shard. Each boundary deviates from its
    target by at most `tolerance` times the shard size or half the largest document, whichever is greater. The other
    shards only get less if unsplit groups overfill a shard, and that excess is smaller than one such group. Rows with
    the same ID and text are indistinguishable and always share a shard, but get separate slots. Null text is treated
    as empty, and a null ID is treated like any other ID. With fewer rows than shards, some shards are empty. Empty
    input produces empty output.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    size = F.octet_length(text_or_empty(text_col)).cast("long") + RECORD_HEADER_BYTES
    text_hash = F.shiftrightunsigned(
        F.xxhash64(text_or_empty(text_col)), 64 - _TEXT_BITS
    )
    sort_key = F.shiftleft(text_hash, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64(column(id_col)), 64 - _ID_BITS
    )

    keys = materialize(docs.select(sort_key.alias("key"), size.alias("size")))
    total_bytes, max_doc_bytes = (
        value or 0 for value in keys.agg(F.sum("size"), F.max("size")).first()
    )
    max_error = tolerance * total_bytes / shards
    max_group_error = max(max_error, max_doc_bytes / 2)
    shard_by_text_hash, loads = _assign_heavy_groups(
        keys, shards, 2 * max_group_error, total_bytes / shards
    )

    def get_preassigned_shard(key_col: str) -> Column:
        return _lookup(shard_by_text_hash, F.shiftright(key_col, _ID_BITS))

    shard_splitters = find_splitters(
        keys.filter(get_preassigned_shard("key").isNull()),
        _compute_split_targets(total_bytes - sum(loads), loads),
        max_error,
        max_group_error,
    )
    num_ranges = 4 * get_shuffle_partitions(docs)
    range_splitters = find_splitters(
        keys,
        _compute_split_targets(total_bytes, [0] * num_ranges),
        total_bytes / num_ranges / 4,
        max_doc_bytes / 2,
    )

    def get_partition_id(key_col: str) -> Column:
        """Return an ID for the row's (shard, range) pair."""
        shard, range_id = (
            _bisect_right([splitter.key for splitter in splitters], F.col(key_col))
            for splitters in (shard_splitters, range_splitters)
        )
        return F.coalesce(get_preassigned_shard(key_col), shard) * num_ranges + range_id

    slot_offsets, rows_per_shard = {}, Counter()
    for partition_id, row_count in sorted(
        keys.select(get_partition_id("key").alias("cell"))
        .groupBy("cell")
        .count()
        .collect()
    ):
        slot_offsets[partition_id] = rows_per_shard[partition_id // num_ranges]
        rows_per_shard[partition_id // num_ranges] += row_count

    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "range")
    row_index = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, column(id_col))
        )
        - 1
    )
    return (
        docs.withColumns({key_col: sort_key, "size": size})
        .withColumn(partition_col, get_partition_id(key_col))
        .withColumn("shard", F.expr(f"int({partition_col} div {num_ranges})"))
        .withColumn("slot", _lookup(slot_offsets, F.col(partition_col)) + row_index)
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, with one `shard=N` partition per shard.

    Empty shards get no directory, so empty input writes only the success marker.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame, targets: Sequence[int], max_error: float, max_group_error: float
) -> list[Splitter]:
    """Find the boundaries at which the cumulative size of the (`key`, `size`) rows reaches each of the `targets`.

    Each target must be less than the total size in bytes. A boundary may deviate from its target by `max_error` bytes,
    or by `max_group_error` if it would otherwise split a group of duplicate texts.
    """
    splitters: list[Splitter] = []
    # For each unresolved splitter, the lower bound of the interval of 2 ** interval_bits keys containing its target.
    pending = dict.fromkeys(range(len(targets)), Splitter(0, 0, 0))
    interval_bits = _TEXT_BITS + _ID_BITS
    step_bits = len(targets).bit_length() + _PROBE_BITS
    while pending:
        bucket_bits = max(
            interval_bits - step_bits, _ID_BITS if interval_bits > _ID_BITS else 0
        )
        bucket_starts, cumulative_bytes, cumulative_rows = _build_histogram(
            keys, {low.key for low in pending.values()}, interval_bits, bucket_bits
        )
        allowed_error = (
            max(max_error, max_group_error) if bucket_bits == _ID_BITS else max_error
        )
        for target_idx, low in list(pending.items()):
            target = targets[target_idx]
            first_bucket = bisect_left(bucket_starts, low.key)
            byte_offset, row_offset = (
                low.bytes_below - cumulative_bytes[first_bucket],
                low.rows_below - cumulative_rows[first_bucket],
            )
            bucket = bisect_right(cumulative_bytes, target - byte_offset) - 1
            below, above = (
                Splitter(
                    key,
                    cumulative_bytes[edge] + byte_offset,
                    cumulative_rows[edge] + row_offset,
                )
                for key, edge in (
                    (bucket_starts[bucket], bucket),
                    (bucket_starts[bucket] + (1 << bucket_bits), bucket + 1),
                )
            )
            closest = (
                below
                if target - below.bytes_below <= above.bytes_below - target
                else above
            )
            if (
                abs(closest.bytes_below - target) <= allowed_error
                or above.rows_below - below.rows_below == 1
                or not bucket_bits
            ):
                splitters.append(closest)
                del pending[target_idx]
            else:
                pending[target_idx] = below
        interval_bits = bucket_bits
        step_bits = _PROBE_BITS
    return sorted(splitters)


def _assign_heavy_groups(
    keys: DataFrame, shards: int, min_bytes: float, max_bytes: float
) -> tuple[dict[int, int], list[int]]:
    """Preassign a shard to each group of duplicate texts whose total size is in (`min_bytes`, `max_bytes`].

    Groups are assigned greedily, largest first, to the least loaded shard. Returns the shard for each text hash and
    the bytes assigned to each shard.
    """
    groups = keys.groupBy(F.shiftright("key", _ID_BITS).alias("text")).agg(
        F.sum("size").alias("size")
    )
    heavy_groups = groups.filter(
        (F.col("size") > min_bytes) & (F.col("size") <= max_bytes)
    ).select("size", "text")
    shard_by_text_hash = {}
    load_heap = [(0, shard) for shard in range(shards)]
    for size, text_hash in sorted(heavy_groups.collect(), reverse=True):
        load, shard_by_text_hash[text_hash] = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard_by_text_hash[text_hash]))
    return shard_by_text_hash, [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def _compute_split_targets(total_bytes: int, loads: Sequence[int]) -> list[int]:
    """Return the byte offsets that split `total_bytes` to balance partitions with the given existing `loads`."""
    if not total_bytes:
        return []
    target_load = min(
        (total_bytes + cumulative_load) / num_partitions
        for num_partitions, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [
        min(round(offset), total_bytes - 1)
        for offset in accumulate(max(target_load - load, 0) for load in loads[:-1])
    ]


def _build_histogram(
    keys: DataFrame, interval_starts: set[int], interval_bits: int, bucket_bits: int
) -> tuple[list[int], list[int], list[int]]:
    """Return the start keys of the intervals' non-empty buckets, and cumulative bytes and rows starting from 0."""
    intervals = keys.sparkSession.range(1).select(
        F.explode(long_array(low >> interval_bits for low in interval_starts)).alias(
            "coarse"
        )
    )
    buckets = sorted(
        keys.join(
            F.broadcast(intervals),
            F.shiftright("key", interval_bits) == F.col("coarse"),
            "left_semi",
        )
        .groupBy(F.shiftright("key", bucket_bits).alias("cell"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .collect()
    )
    return (
        [row.cell << bucket_bits for row in buckets],
        list(accumulate((row.size for row in buckets), initial=0)),
        list(accumulate((row.rows for row in buckets), initial=0)),
    )


def _lookup(mapping: Mapping[int, int], key: Column) -> Column:
    """Return the value for `key`, or null if absent. Uses binary search because Spark map lookups are linear scans."""
    edges = [edge for map_key in sorted(mapping) for edge in (map_key, map_key + 1)]
    insertion_point = _bisect_right(edges, key)
    values = long_array(mapping[map_key] for map_key in sorted(mapping))
    return F.transform(
        F.array(insertion_point),
        lambda count: F.when(count % 2 == 1, F.get(values, F.shiftright(count, 1))),
    )[0]


def _bisect_right(boundaries: list[int], key: Column) -> Column:
    """Count the sorted boundaries that are less than or equal to `key`, using binary search."""
    boundary_array = long_array(boundaries)
    steps = long_array(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    ).cast("array<int>")

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + step - 1) <= key, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
