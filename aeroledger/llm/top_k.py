"""Exact top-k maximum inner product search with pivot-based pruning.

Each vector's distances to a set of pivots are computed once. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances is a lower bound on their distance, and since
2 q.x = |q|^2 + |x|^2 - |q - x|^2, that gives an upper bound on their score. Candidates are scored in descending order
of their bounds, until no remaining bound can reach the k-th best score (Mico, Oncina and Vidal, 1994).

The same bound is computed per cell (the candidates nearest to one pivot) from the cell's distance ranges. A query
first searches one block of its own cell, then probes only the cells that can still reach the k-th score found there.
Cells are hash-partitioned by id into blocks of bounded size, so duplicate vectors do not cause task skew, and only the
pivots and per-cell statistics are broadcast. Pruning effectiveness depends on the data: most candidates are pruned if
the vectors are clustered or have low intrinsic dimensionality, and almost none if they are uniform in many dimensions.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.llm.batches import (
    BatchTransform,
    to_list_array,
    extend,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from aeroledger.llm.columns import column, long_array
from aeroledger.operators.partitioning import target_partition_count
from aeroledger.workspace import materialize

# Sample size for pivot selection. The choice of pivots affects performance, never the result.
PIVOT_SAMPLE_ROWS = 1024
# Allows for rounding error in the distances, which are stored in single precision.
_ROUNDING_TOLERANCE = 2.0**-21
# Batch sizes for bounds and vector pairs, chosen to fit in the CPU cache.
_BOUNDS_AT_ONCE, _PAIRS_AT_ONCE = 1 << 15, 512
# Scores that overflow a long are clamped to plus or minus this value.
_OVERFLOW_SENTINEL = 2**63 - 1


class _CellStats(NamedTuple):
    """Per-cell statistics: block count, min and max distance to each pivot, and max squared norm."""

    blocks: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    squares: np.ndarray


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates (all, if fewer) as `query_id`, 1-based `rank`, `id_col` and `score`.

    Both inputs need an integer id and an integer array. The score is the inner product; ties go to the smaller id, and
    a query never matches its own id. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    dropped. Duplicate ids are resolved by keeping the greatest vector. An empty input produces an empty result. If a
    score in the result overflows a long, the search fails with an error that identifies the pair.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive")
    valid_candidates = materialize(
        _select_valid_vectors(candidates, id_col, vector_col)
    )
    distance_transform = _make_pivot_distance_transform(
        _choose_pivots(valid_candidates, pivots)
    )
    indexed_candidates = materialize(extend(valid_candidates, distance_transform))
    indexed_queries = materialize(
        extend(_select_valid_vectors(queries, id_col, vector_col), distance_transform)
    )
    cell_stats = _summarise_cells(indexed_candidates, block_rows)

    num_blocks = F.ifnull(F.get(long_array(cell_stats.blocks), "cell"), F.lit(1))
    home_block = F.pmod(F.xxhash64("id"), num_blocks)
    candidate_blocks = indexed_candidates.withColumn("block", home_block)
    home_hits = materialize(
        _search(indexed_queries.withColumn("block", home_block), candidate_blocks, k)
    )

    thresholds = home_hits.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("needed")
    )
    pruning_input = indexed_queries.join(thresholds, "id", "left").withColumn(
        "needed", F.ifnull("needed", F.lit(-_OVERFLOW_SENTINEL))
    )
    pruning_input = pruning_input.withColumn(
        "demand", F.struct("distances", "square", "needed")
    )
    probes = (
        extend(pruning_input, _make_cell_pruning_transform(cell_stats))
        .withColumns({"home_cell": F.col("cell"), "home_block": home_block})
        .withColumn("cell", F.explode("promising"))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), num_blocks - 1))
        )
        .filter("cell != home_cell OR block != home_block")
        .select("cell", "block", "id", "vector", "distances", "needed")
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    top_hits = (
        home_hits.union(_search(probes, candidate_blocks, k))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    overflow = F.raise_error(
        F.format_string(
            "the score of vectors %d and %d does not fit a long", "query_id", "id"
        )
    )
    score = F.when(F.abs("score") < _OVERFLOW_SENTINEL, F.col("score")).otherwise(
        overflow
    )
    return top_hits.select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top `k` candidates within one block, and the number of scores computed.

    If `queries` has a `needed` column, scores below that threshold are discarded.
    """
    ids, vectors = candidates["id"].to_numpy(), _to_padded_matrix(
        candidates["vector"].combine_chunks()
    )
    pivot_table = np.ascontiguousarray(
        _to_padded_matrix(candidates["distances"].combine_chunks()).T
    )
    query_ids, query_vectors = queries["id"].to_numpy(), _to_padded_matrix(
        queries["vector"].combine_chunks(), vectors.shape[1]
    )
    distances = _to_padded_matrix(queries["distances"].combine_chunks())
    thresholds = (
        queries["needed"].to_numpy()
        if "needed" in queries.column_names
        else np.full(len(query_vectors), -_OVERFLOW_SENTINEL)
    )
    sq_norms, query_sq_norms = (
        np.square(matrix, dtype=float).sum(axis=1)
        for matrix in (vectors, query_vectors)
    )
    dtype = _choose_exact_dtype(
        math.sqrt(sq_norms.max(initial=1) * query_sq_norms.max(initial=1))
    )
    vectors, query_vectors = vectors.astype(dtype), query_vectors[
        :, : vectors.shape[1]
    ].astype(dtype)

    hits = [np.empty((3, 0), np.int64)]
    num_scored = 0
    batch_size = _BOUNDS_AT_ONCE // max(len(ids), 1) + 1
    for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        bounds = _score_upper_bounds(
            distances[batch], query_sq_norms[batch], pivot_table, pivot_table, sq_norms
        )
        bounds[query_ids[batch, None] == ids] = -np.inf
        top_hits, count = _score_in_bound_order(
            query_vectors[batch], thresholds[batch].copy(), vectors, ids, bounds, k
        )
        hits.append(np.stack([query_ids[batch][top_hits[0]], *top_hits[1:]]))
        num_scored += count
    return (
        pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"]),
        num_scored,
    )


def _search(asking: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """Buffer the candidates (`offered`) of each (`cell`, `block`) and stream its queries (`asking`) against them."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, candidate_batches = None, []
        for batch in batches:
            keys = np.column_stack(
                [batch[name].to_numpy() for name in ("cell", "block", "asks")]
            )
            boundaries = [
                0,
                *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1,
                len(keys),
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                (*block, is_query), rows = keys[start], batch.slice(start, end - start)
                if block != current_block:
                    current_block, candidate_batches = block, []
                if not is_query:
                    candidate_batches.append(rows)
                elif candidate_batches:
                    yield from search_block(
                        pa.table(rows), pa.Table.from_batches(candidate_batches), k
                    )[0].to_batches()

    shared_cols = ["cell", "block", "id", "vector", "distances"]
    threshold = (
        F.col("needed") if "needed" in asking.columns else F.lit(-_OVERFLOW_SENTINEL)
    )
    rows = asking.select(
        *shared_cols, threshold.alias("needed"), F.lit(1).alias("asks")
    )
    rows = rows.union(offered.select(*shared_cols, F.lit(None), F.lit(0)))
    # Blocks are CPU-heavy for their size, so set the partition count explicitly rather than by shuffle size.
    partitioned = rows.repartition(
        target_partition_count(rows), F.xxhash64("cell", "block")
    )
    return partitioned.sortWithinPartitions("cell", "block", "asks").mapInArrow(
        search_partition, "query_id long, id long, score long"
    )


def _score_upper_bounds(
    distances: np.ndarray,
    query_sq_norms: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    sq_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score for each query and each range of pivot distances."""
    min_distance, gaps = np.zeros((2, len(distances), len(sq_norms)), np.float32)
    for query_distance, low, high in zip(distances.T[:, :, None], lows, highs):
        np.maximum(
            min_distance, np.subtract(low, query_distance, out=gaps), out=min_distance
        )
        np.maximum(
            min_distance, np.subtract(query_distance, high, out=gaps), out=min_distance
        )
    min_distance = np.maximum(
        min_distance.astype(float)
        - _ROUNDING_TOLERANCE * max(highs.max(initial=0), distances.max()),
        0,
    )
    return np.maximum(
        (
            (sq_norms + query_sq_norms[:, None]) * (1 + _ROUNDING_TOLERANCE)
            - min_distance**2
        )
        / 2,
        -float(_OVERFLOW_SENTINEL),
    )


def _score_in_bound_order(
    query_vectors: np.ndarray,
    thresholds: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, int]:
    """Return (query index, id, score) columns and the number of scores computed. Mutates `bounds` and `thresholds`."""
    top_hits = np.empty((3, 0), np.int64)
    num_scored = 0
    step = 8 * k
    while len(active := np.flatnonzero(bounds.max(axis=1) >= thresholds)):
        step = min(step, len(ids))
        top_indices = np.argpartition(bounds[active], -step, axis=1)[:, -step:]
        rows = np.repeat(active, step)
        cols = top_indices.ravel()
        can_reach = bounds[rows, cols] >= thresholds[rows]
        bounds[rows, cols] = -np.inf
        rows, cols = rows[can_reach], cols[can_reach]
        scores = np.empty(len(rows), vectors.dtype)
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            pairs = slice(start, start + _PAIRS_AT_ONCE)
            scores[pairs] = np.vecdot(
                query_vectors.take(rows[pairs], axis=0),
                vectors.take(cols[pairs], axis=0),
            )
        scores = np.clip(scores, -_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL).astype(
            np.int64
        )

        top_hits = np.hstack(
            [
                top_hits,
                np.stack([rows, ids[cols], scores])[:, scores >= thresholds[rows]],
            ]
        )
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        ranks = (
            np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0]) + 1
        )
        thresholds[top_hits[0, ranks == k]] = top_hits[2, ranks == k]
        top_hits = top_hits[:, ranks <= k]
        num_scored = num_scored + len(rows)
        step = min(4 * step, 2048)
    return top_hits, num_scored


def _choose_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that is exact for integers up to `max_sum`. No partial sum of q.x exceeds |q| |x|."""
    limits = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62}
    return next((dtype for dtype, limit in limits.items() if max_sum < limit), object)


def _select_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        rows.select(
            column(id_col).cast("long").alias("id"),
            column(vector_col).cast("array<long>").alias("vector"),
        )
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _summarise_cells(stored: DataFrame, block_rows: int) -> _CellStats:
    """Compute cell statistics, collecting one row per pivot pair. Each cell contains its pivot, so none is empty."""
    ranges = (
        stored.select(
            "cell", "square", F.posexplode("distances").alias("pivot", "distance")
        )
        .groupBy("pivot", "cell")
        .agg(
            F.ceil(F.count("*") / block_rows),
            F.min("distance"),
            F.max("distance"),
            F.max("square"),
        )
        .collect()
    )
    num_pivots = math.isqrt(len(ranges))
    blocks, lows, highs, sq_norms = np.array(
        [row[2:] for row in sorted(ranges)]
    ).T.reshape(4, num_pivots, num_pivots)
    return _CellStats(
        blocks.diagonal().astype(int),
        lows.astype(np.float32),
        highs.astype(np.float32),
        sq_norms.diagonal(),
    )


def _make_cell_pruning_transform(cell_stats: _CellStats) -> BatchTransform:
    def prune_cells(queries: pa.Array) -> list[pa.Array]:
        distances, sq_norms, thresholds = queries.flatten()
        bounds = _score_upper_bounds(
            _to_padded_matrix(distances),
            sq_norms.to_numpy(),
            cell_stats.lows,
            cell_stats.highs,
            cell_stats.squares,
        )
        can_reach = bounds >= thresholds.to_numpy()[:, None]
        return [
            to_list_array(
                np.nonzero(can_reach)[1].astype(np.int32),
                lengths_to_offsets(can_reach.sum(axis=1)),
            )
        ]

    return BatchTransform("demand", {"promising": "array<int>"}, prune_cells)


def _choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Select up to `count` pivots from a sample of the vectors by farthest-first traversal."""
    sample_table = vectors.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE_ROWS).toArrow()
    sample = (
        _to_padded_matrix(sample_table["vector"].combine_chunks()).astype(float)
        if len(sample_table)
        else np.zeros((1, 1))
    )
    pivots = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < count and min_distances.max() > 0:
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _make_pivot_distance_transform(pivots: np.ndarray) -> BatchTransform:
    def compute_distances(lists: pa.Array) -> list[pa.Array]:
        vectors = _to_padded_matrix(lists, pivots.shape[1]).astype(float)
        padded_pivots = np.pad(
            pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1]))
        )
        pivot_table = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots]
        )
        distances = to_list_array(
            pivot_table.astype(np.float32).ravel(),
            np.arange(len(pivot_table) + 1) * len(pivots),
        )
        return [
            distances,
            pa.array(pivot_table.argmin(axis=1), pa.int32()),
            pa.array(np.square(vectors).sum(axis=1)),
        ]

    return BatchTransform(
        "vector",
        {"distances": "array<float>", "cell": "int", "square": "double"},
        compute_distances,
    )


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    values, offsets = flatten_lists(lists)
    rows = offsets_to_parent_indices(offsets)
    matrix = np.zeros(
        (len(lists), np.diff(offsets).max(initial=min_width)), values.dtype
    )
    matrix[rows, np.arange(len(values)) - offsets[rows]] = values
    return matrix
