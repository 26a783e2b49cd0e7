"""Tests that top-k search with pivot-based pruning matches brute-force search."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeroledger.llm import queries, top_k
from aeroledger.llm.top_k import quantize, search_block, top_k_search
from tests.llm.corpora import table
from tests.llm.statements import run_sql
from tests.support.data import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_search_handles_ties_duplicates_ragged_and_large_vectors_across_blocks(spark):
    rng = random.Random(1)
    vectors = {
        vec_id: [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))]
        for vec_id in range(120)
    }
    vectors |= dict.fromkeys(range(120, 180), [1, 1, 1]) | {
        -5: [2_000_000_001, 7],
        -6: [2_000_000_001, 8],
    }
    invalid_rows = [(None, [9]), (500, None), (501, [1, None])]
    df = table(
        spark,
        [*vectors.items(), (3, vectors[3]), (-5, [-1]), *invalid_rows],
        VECTORS_SCHEMA,
    )
    result_df = top_k_search(
        df.filter("vec_id % 5 = 0"), df, k=4, pivots=5, block_rows=30
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0
    }
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_vectors, vectors, 4
    )


def test_search_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = table(spark, [(1, [1, 2]), (2, [3, -4])], VECTORS_SCHEMA)
    assert sorted(map(tuple, top_k_search(df, df, k=5).collect())) == [
        (1, 1, 2, -5),
        (2, 1, 1, -5),
    ]
    assert top_k_search(df, df.limit(0), k=5).count() == 0
    assert top_k_search(df.limit(0), df, k=5).count() == 0


def test_pivot_bounds_prune_most_candidates_in_low_dimensions():
    points = np.random.default_rng(2).normal(size=(4000, 3))
    vectors = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[None, :16], axis=2).astype(
        np.float32
    )
    block = pa.table(
        {"id": np.arange(4000), "vector": list(vectors), "distances": list(distances)}
    )
    hits, n_scored = search_block(block.slice(100, 20), block, k=5)
    candidates = dict(enumerate(vectors.tolist()))
    expected = brute_force_top_k(
        {vec_id: candidates[vec_id] for vec_id in range(100, 120)}, candidates, 5
    )
    assert [tuple(row.values()) for row in hits.to_pylist()] == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]
    assert n_scored < 0.05 * 20 * 4000


@pytest.mark.parametrize("size", [1_000, 1_500, 23_000_000, 34_000_000, 1_000_000_000])
def test_scores_are_exact_at_float_precision_limits(size):
    vectors = size + np.random.default_rng(3).integers(-2, 3, (200, 8))
    distances = np.linalg.norm(vectors[:, None] - vectors[None, :4], axis=2).astype(
        np.float32
    )
    block = pa.table(
        {"id": np.arange(200), "vector": list(vectors), "distances": list(distances)}
    )
    candidates = dict(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(candidates, candidates, 5)
    ]
    assert [
        tuple(row.values()) for row in search_block(block, block, k=5)[0].to_pylist()
    ] == expected


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert [row[0] for row in df.select(quantize(F.col("embedding"))).collect()] == [
        [128, -1],
        *[None] * 4,
        [],
    ]


def test_nearest_vectors_query_matches_sql(spark, sample):
    assert_same_rows(
        queries.nearest_vectors(spark, sample.dir), run_sql(sample, "nearest_vectors")
    )


def test_nearest_vectors_query_matches_brute_force(spark, sample):
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in sample.rows("embeddings")
    }
    expected = brute_force_top_k(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0},
        vectors,
        5,
    )
    assert (
        sorted(map(tuple, queries.nearest_vectors(spark, sample.dir).collect()))
        == expected
    )


def test_queries_probe_few_blocks_when_vectors_are_clustered(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centroids = rng.integers(-1000, 1000, (16, 24))
    vectors = dict(
        enumerate(
            (
                centroids[np.arange(1600) % 16] + rng.integers(-30, 30, (1600, 24))
            ).tolist()
        )
    )
    calls, original = [], top_k._search
    monkeypatch.setattr(
        top_k, "_search", lambda *args: calls.append(args) or original(*args)
    )
    df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = top_k_search(
        df.filter("vec_id % 25 = 0"), df, k=5, pivots=16, block_rows=40
    )
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 25 == 0
    }
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_vectors, vectors, 5
    )
    n_blocks = calls[0][1].select("cell", "block").distinct().count()
    assert (
        n_blocks >= 40
        and sum(probes_df.count() for probes_df, _, _ in calls)
        < 0.1 * len(query_vectors) * n_blocks
    )


def test_search_accepts_any_magnitude_and_raises_only_if_returned_score_overflows(
    spark,
):
    vectors = {1: [1, 1], 2: [2**62, 5], 3: [-(2**63), -(2**63)], 4: [3, 0]}
    df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = top_k_search(df.filter("vec_id = 1"), df, k=2)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2**62 + 5),
        (1, 2, 4, 3),
    ]
    with pytest.raises(Exception, match="vectors 4 and 2 does not fit a long"):
        top_k_search(df.filter("vec_id = 4"), df, k=1).collect()
