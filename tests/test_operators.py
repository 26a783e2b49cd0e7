"""Compare the generic operators with brute-force implementations, forcing inputs into many small partitions."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from aeroledger.operators import sequences
from aeroledger.operators.ancestry import find_roots
from aeroledger.operators.components import connected_components
from aeroledger.operators.joins import as_of_join
from aeroledger.operators.numbering import (
    with_global_row_number,
    with_row_number_by_key,
    rank_by_count,
)
from aeroledger.operators.similarity import (
    generate_candidate_pairs,
    assign_lsh_buckets,
    similar_pairs,
)
from aeroledger.operators.subsumption import flag_subsumed
from aeroledger.workspace import materialize
from tests.support.data import assert_same_rows
from tests.support.plain import components, grouped
from tests.support.settings import session_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def timeline(spark):
    """Return rows with unique positions, multi-bucket gaps, many nulls and one hot key holding about half the rows."""
    rng = random.Random(3)
    positions = rng.sample(range(3000), 400)
    rows = [
        (
            rng.choice([0, rng.randrange(30)]),
            position,
            rng.choice([None, None, position % 17]),
        )
        for position in positions
    ]
    return spark.createDataFrame(rows, "key int, place int, value int")


def key_window():
    return Window.partitionBy("key").orderBy("place")


def bucket_expr():
    return F.floor(F.col("place") / 40)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 3), *4 * [st.sampled_from(["", "", "a", "b"])]),
        max_size=120,
    )
)
def test_flags_exactly_the_subsumed_records(spark, records):
    def subsumes(other: tuple, record: tuple) -> bool:
        return other != record and all(
            value in ("", other_value) for value, other_value in zip(record, other)
        )

    df = spark.createDataFrame(
        list(records), "key int, w string, x string, y string, z string"
    )
    actual = (
        flag_subsumed(df, ["key"], ["w", "x", "y", "z"])
        .filter("NOT subsumed")
        .drop("subsumed")
        .collect()
    )
    assert sorted(actual) == sorted(
        record
        for record in records
        if not any(subsumes(other, record) for other in records)
    )


def test_with_lag_matches_window_lag(timeline):
    actual_df = sequences.with_lag(
        timeline, "before", F.col("value"), ["key"], ["place"], bucket_expr()
    )
    assert_same_rows(
        actual_df, timeline.withColumn("before", F.lag("value").over(key_window()))
    )


def test_forward_fill_matches_window_last_non_null(timeline):
    actual_df = sequences.forward_fill(
        timeline, "value", ["key"], ["place"], bucket_expr()
    )
    assert_same_rows(
        actual_df,
        timeline.withColumn(
            "value", F.last("value", ignorenulls=True).over(key_window())
        ),
    )


def test_steps_across_bucket_boundaries_are_counted_once(timeline):
    metrics = {
        "steps": sequences.StepMetric(lambda prev, curr: F.lit(1), F.sum),
        "widest": sequences.StepMetric(lambda prev, curr: curr - prev, F.max),
    }
    gaps_df = timeline.withColumn(
        "gap", F.col("place") - F.lag("place").over(key_window())
    )
    expected_df = gaps_df.groupBy("key").agg(
        F.expr("count(*) AS points"),
        F.expr("nullif(count(gap), 0) AS steps"),
        F.expr("max(gap) AS widest"),
    )
    assert_same_rows(
        sequences.aggregate_steps(timeline, ["key"], "place", bucket_expr(), metrics),
        expected_df,
    )


def test_row_numbers_and_ranks_match_window_functions(timeline):
    per_key_df = with_row_number_by_key(
        timeline, "n", ["key"], ["place"], bucket_expr()
    )
    assert_same_rows(
        per_key_df, timeline.withColumn("n", F.row_number().over(key_window()))
    )
    global_df = with_global_row_number(timeline, "n", [F.desc("key"), "place"])
    assert_same_rows(
        global_df,
        timeline.withColumn(
            "n", F.row_number().over(Window.orderBy(F.desc("key"), "place"))
        ),
    )
    assert [row.n for row in global_df.collect()] == list(range(1, 401))
    ranked_df = rank_by_count(timeline, "n", "key")
    assert_same_rows(
        ranked_df,
        timeline.withColumn("n", F.rank().over(Window.orderBy(F.desc("key")))),
    )


def test_as_of_join_selects_latest_version_at_or_before_each_row(spark):
    versions_df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 2, "y"), ("a", 5, "b"), ("c", 1, "z")],
        "key string, day int, value string",
    )
    df = spark.createDataFrame(
        [("a", day) for day in (1, 2, 4, 4, 9)] + [("b", 9), (None, 9)],
        "key string, day int",
    )
    joined_df = as_of_join(df, versions_df, "key", "day", "value").orderBy("key", "day")
    assert [row.value for row in joined_df.collect()] == [
        None,
        None,
        "y",
        "y",
        "y",
        "b",
        None,
    ]


def test_connected_components_of_path_star_and_sparse_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(1000, leaf) for leaf in range(1001, 1400)]
        + [(1500, 1500)]
    )
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(260)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        labels = connected_components(
            spark.createDataFrame(edges, "src long, dst long"), edges_per_chunk=100
        ).collect()
    actual = [
        sorted(row.node for row in group)
        for group in grouped(labels, lambda row: row.component).values()
    ]
    assert sorted(actual) == sorted(
        map(sorted, set(map(frozenset, components(edges).values())))
    )


def test_connected_components_scales_tasks_with_remaining_edges(spark, monkeypatch):
    task_counts = []

    def materialize_and_count_tasks(df):
        materialized_df = materialize(df)
        task_counts.append(
            materialized_df.select(F.max(F.size("groups"))).first()[0]
            if "groups" in df.columns
            else 0
        )
        return materialized_df

    monkeypatch.setattr(
        "aeroledger.operators.components.materialize", materialize_and_count_tasks
    )
    monkeypatch.setattr("aeroledger.operators.components.TIES_PER_TASK", 200)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = connected_components(
            spark.range(400).selectExpr("id AS src", "id + 1 AS dst")
        ).collect()
    assert len(labels) == 401 and len({row.component for row in labels}) == 1
    # Maximum tasks per node at each level: the second level still spans tasks, while the third fits in one.
    assert task_counts[:3] == [2, 2, 1]


def test_finds_roots_and_depths_of_deep_chain_and_branching_tree(spark):
    parents = {node: node - 1 for node in range(1, 70)} | {
        node: 100 + (node - 101) // 3 for node in range(101, 160)
    }

    def get_root_and_depth(node: int, depth: int = 0) -> tuple[int, int]:
        return (
            get_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )
    assert sorted(roots_df.collect()) == [
        (node, *get_root_and_depth(node)) for node in parents
    ]


@pytest.mark.parametrize(("threshold", "bucket_size"), [(0.75, 3), (0.6, 1000)])
def test_finds_all_similar_pairs_when_buckets_are_split_and_tiled(
    spark, threshold, bucket_size
):
    rng = random.Random(9)
    sets = {
        f"k{i:03}": set(rng.sample(range(13), rng.choice([1, 2, 5, 9, 10])))
        for i in range(160)
    }
    sets_df = spark.createDataFrame(
        [(key, sorted(items)) for key, items in sets.items()],
        "key string, items array<int>",
    )
    scores = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    assert sorted(similar_pairs(sets_df, threshold, bucket_size).collect()) == [
        pair for pair in scores if pair[2] >= threshold
    ]


def test_lsh_candidate_count_scales_roughly_linearly(spark):
    def count_candidates(num_names: int) -> int:
        rng = random.Random(num_names)
        syllables = [
            a + b + c for a in "BDGKLMNRSTVZ" for b in "AEIOU" for c in ("", "N", "R")
        ]
        words = ("".join(rng.choices(syllables, k=3)) for _ in range(2 * num_names))
        suffixes = ["AIR INC", "LLC", "FLYING CLUB"]
        names = [
            f"{first} {second} {rng.choice(suffixes)}"
            for first, second in zip(words, words)
        ]
        names += [name[1:] for name in names[::4]]
        trigrams_expr = "array_distinct(transform(sequence(1, length(name) - 2), start -> substring(name, start, 3))) AS items"
        sets_df = spark.createDataFrame(
            list(enumerate(names)), "id long, name string"
        ).selectExpr("id", trigrams_expr)
        return generate_candidate_pairs(
            assign_lsh_buckets(sets_df, 0.75, miss_rate=0.01), 0.75
        ).count()

    assert 8 <= count_candidates(10_000) / count_candidates(1000) <= 15
