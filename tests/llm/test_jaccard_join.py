"""Tests that the parity-sketch Jaccard join produces no false negatives or false positives."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aeroledger.llm import jaccard_join, queries
from aeroledger.llm.batches import flatten_lists
from aeroledger.llm.jaccard_join import (
    _tiles,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from aeroledger.llm.parity_sketch import BAND_MASK, Sketcher, build_folded_sketches
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    edited,
    has_extra_columns,
    random_text,
    build_shingles,
    find_similarity_clusters,
    table,
)
from tests.support.data import to_rows


def brute_force_clusters(docs: list[tuple], width: int, threshold: str) -> Counter:
    clusters = find_similarity_clusters([text for _, text in docs], width, threshold)
    ids = [
        [docs[idx][0] for idx in members if docs[idx][0] is not None]
        for members in clusters
    ]
    return Counter(
        (
            doc_id,
            len(build_shingles(text, width)),
            min(member_ids, default=None),
            len(members),
        )
        for (doc_id, text), member_ids, members in zip(docs, ids, clusters)
    )


def build_borderline_corpus() -> list[tuple]:
    """Build a corpus of near-duplicates straddling the thresholds, a revision chain, boilerplate and short texts."""
    rng = random.Random(7)
    base = random_text(rng, 100)
    boilerplate = random_text(rng, 80)
    chain = [random_text(rng, 90)]
    for _ in range(40):
        chain.append(chain[-1] + " " + random_text(rng, rng.randrange(1, 30)))
    texts = [edited(rng, base, rng.randrange(12)) for _ in range(150)] + chain
    texts += [
        f"{random_text(rng, rng.randrange(25))}\n{boilerplate.upper()}"
        for _ in range(60)
    ]
    texts += [random_text(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(150)]
    long_text = random_text(rng, 60_000)
    texts += [long_text, edited(rng, long_text, 500), edited(rng, long_text, 9000)]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (2, "0.4")])
def test_clusters_match_brute_force(spark, width, threshold):
    docs = build_borderline_corpus()
    clusters_df = cluster_near_duplicates(
        table(spark, docs), width, float(threshold), slice_weight=20_000
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(
        docs, width, threshold
    )


def test_count_links_adds_link_count_per_document(spark):
    docs = [
        (doc_id, text)
        for doc_id, text in build_borderline_corpus()
        if len(text or "") < 10_000
    ]
    shingle_sets = [build_shingles(text, 3) for _, text in docs]
    link_counts = [
        sum(10 * len(a & b) >= 7 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    rows = cluster_near_duplicates(
        table(spark, docs), 3, 0.7, count_links=True, slice_weight=20_000
    ).collect()
    assert Counter((row.doc_id, row.n_links) for row in rows) == Counter(
        zip((doc_id for doc_id, _ in docs), link_counts)
    )
    assert Counter(row[:-1] for row in rows) == brute_force_clusters(docs, 3, "0.7")


@given(
    st.integers(1, 500),
    st.floats(0, 1),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
    st.integers(0, 1000),
)
@settings(max_examples=300, deadline=None)
def test_block_mismatches_stay_within_slack_at_threshold(
    n_common, split, threshold, start
):
    n_diff = int(n_common / Fraction(threshold)) - n_common
    words = [f"w{start + idx}" for idx in range(n_common + n_diff)]
    texts = [
        words[: n_common + int(split * n_diff)],
        words[:n_common] + words[n_common + int(split * n_diff) :],
    ]
    sketcher = Sketcher(1, float(threshold))
    shingle_sets, _, _, slacks, _ = sketcher.shingling().compute(
        pa.array(map(" ".join, texts))
    )
    left_keys, right_keys = map(
        set, sketcher.blocking().compute(shingle_sets)[0].to_pylist()
    )
    band = max(min(key & BAND_MASK for key in keys) for keys in (left_keys, right_keys))
    assert any(key & BAND_MASK == band for key in left_keys & right_keys)
    for unmatched_keys, slack in zip(
        (left_keys - right_keys, right_keys - left_keys), slacks.to_pylist()
    ):
        assert sum(key & BAND_MASK == band != key for key in unmatched_keys) <= slack
    sketches = build_folded_sketches(*flatten_lists(shingle_sets))
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= n_diff


def test_sets_matching_only_on_empty_blocks_share_a_blocking_key():
    left, right = (
        Sketcher(1, 0.8)
        .blocking()
        .compute(pa.array([[64, 128, 256, 512], [64, 128, 256, 512, 1024]]))[0]
    )
    assert set(left.as_py()) & set(right.as_py())


@pytest.mark.parametrize("threshold", [0.4, 0.6, 0.75, 0.8, 1])
def test_may_share_partner_accepts_sets_with_a_common_neighbour(threshold):
    sketcher = Sketcher(1, threshold)
    sets = [
        set(subset) for size in range(1, 7) for subset in combinations(range(6), size)
    ]
    for anchor in sets:
        neighbours = [
            other
            for other in sets
            if sketcher.is_similar(len(anchor & other), len(anchor), len(other))
        ]
        assert all(
            sketcher.may_share_partner(len(a & b), len(a), len(b))
            for a, b in product(neighbours, repeat=2)
        )


def test_tiles_pair_close_sets_only_with_fringe_sets(spark):
    tiers = [
        (hub, tier)
        for hub, names in enumerate(["close remote", "close fringe remote"])
        for tier in names.split()
    ]
    rows = [
        (hub, f"{tier} {idx}", tier == "close", tier == "remote")
        for hub, tier in tiers
        for idx in range(9)
    ]
    members_df = spark.createDataFrame(
        rows, "hub int, digest string, is_close boolean, is_remote boolean"
    )
    tile_rows = _tiles(
        members_df.selectExpr("*", "1 size", "1 copies", "0 shingles", "0 probes"), 2000
    ).collect()
    candidate_pairs = {
        (a.hub, *sorted((a.digest, b.digest)))
        for a, b in product(tile_rows, repeat=2)
        if a[:3] == b[:3] and a.is_left and b.is_right and a.digest != b.digest
    }
    expected_tiers = {
        ("close", "fringe"),
        ("fringe", "fringe"),
        ("fringe", "remote"),
        ("remote", "remote"),
    }
    pairs = [(a[0], a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0]]
    assert candidate_pairs == {
        (hub, a, b)
        for hub, a, b in pairs
        if (a.split()[0], b.split()[0]) in expected_tiers
    }


def test_candidate_pairs_scale_linearly_with_revision_chain_length(spark, monkeypatch):
    def build_chain(prefix: str, length: int, shift: int) -> list[str]:
        return [
            " ".join(f"{prefix}{start + idx}" for idx in range(200))
            for start in range(0, length * shift, shift)
        ]

    def count_candidate_pairs(length: int) -> int:
        docs = list(
            enumerate(build_chain("a", length, 4) + build_chain("b", length, 1))
        )
        clusters_df = cluster_near_duplicates(table(spark, docs), 3, 0.9)
        assert Counter(row.component_id for row in clusters_df.collect()) == {
            0: length,
            length: length,
        }
        counts_df = (
            tiles[-1]
            .groupBy("hub", "left_slice", "right_slice")
            .agg(*map(F.count_if, ("is_left", "is_right")))
        )
        return sum(row[-2] * row[-1] for row in counts_df.collect())

    tiles = []
    monkeypatch.setattr(
        jaccard_join, "_tiles", lambda *args: tiles.append(_tiles(*args)) or tiles[-1]
    )
    assert count_candidate_pairs(2400) < 5 * count_candidate_pairs(600)


def test_drop_near_duplicates_keeps_min_id_per_cluster(spark):
    text = random_text(random.Random(8), 200)
    docs = [(7, text), (2, text + " more"), (None, text.upper()), *EDGE_CASE_ROWS]
    rows = to_rows(drop_near_duplicates(table(spark, docs)))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        {docs[1], *EDGE_CASE_ROWS}
    )
    assert all(map(has_extra_columns, rows))


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, sample):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample.rows("documents")]
    assert Counter(
        map(tuple, queries.near_duplicates(spark, sample.dir).collect())
    ) == brute_force_clusters(docs, 3, "0.9")
