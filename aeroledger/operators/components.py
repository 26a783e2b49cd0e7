"""Connected components by iterative graph contraction.

Each task computes the local components of its partition of the edges. A node seen by several tasks links their local
components, and those links are the edges of a smaller graph, which is contracted in turn. Each local component is
represented by its minimum-hash node, reseeded at each level, so even a sorted path shrinks by a constant factor per level
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.operators.joins import join_aggregates
from aeroledger.workspace import materialize

# Number of edges a task merges at a time, regardless of partition size.
EDGES_PER_CHUNK = 2_000_000
# Target number of contracted edges per task. With fewer, adjacent edges rarely share a task and many more levels are needed.
TIES_PER_TASK = 50_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its `component`, identified by a member node.

    Use a self-loop to include an isolated node. The result is materialized.
    """
    levels, max_partitions = [], None
    for level in count():
        contracted = materialize(
            _contract_edges(edges, level, edges_per_chunk, max_partitions)
        )
        levels.append(contracted.selectExpr("node", "groups[0] AS component"))
        edges = contracted.selectExpr(
            "groups[0] AS src", "explode(slice(groups, 2, size(groups))) AS dst"
        )
        max_partitions = math.ceil(edges.count() / TIES_PER_TASK)
        if not max_partitions:
            break

    labels = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = join_aggregates(fine_labels, coarse_labels, ["component"]).selectExpr(
            "node", "ifnull(merged_into, component) AS component"
        )
    return materialize(labels) if levels else labels


def _contract_edges(
    edges: DataFrame, level: int, edges_per_chunk: int, max_partitions: int | None
) -> DataFrame:
    """Return each node with its local components (`groups`): at most one per chunk, regardless of its degree."""
    node_type = edges.schema["src"].dataType.simpleString()

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= edges_per_chunk:
                yield _merge_chunk(pa.Table.from_batches(pending))
                pending = []
        if pending:
            yield _merge_chunk(pa.Table.from_batches(pending))

    # Rebalancing co-locates each node's edges and splits the skewed partitions of high-degree nodes. Sorting makes
    # chunking deterministic, so a retried task's output is consistent with what other tasks have already read.
    rebalanced = edges.hint("rebalance", "src")
    return (
        (rebalanced.coalesce(max_partitions) if max_partitions else rebalanced)
        .sortWithinPartitions("src", "dst")
        .selectExpr(
            "src",
            "dst",
            f"xxhash64({level}, src) AS src_rank",
            f"xxhash64({level}, dst) AS dst_rank",
        )
        .mapInArrow(merge_partition, f"node {node_type}, merged_into {node_type}")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_set(merged_into)) AS groups"))
    )


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in the chunk to the lowest-ranked node of its local component."""
    endpoints = pa.concat_arrays(
        [*edges["src"].chunks, *edges["dst"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    left, right = np.argsort(rank_order)[codes].reshape(2, -1)

    root = np.arange(len(rank_order))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch([nodes, nodes.take(root)], names=["node", "merged_into"])
