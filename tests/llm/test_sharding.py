"""Tests that histogram sort produces shards of nearly equal byte size with contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from xxhash import xxh64_intdigest

from aeroledger.llm import queries
from aeroledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    has_extra_columns,
    random_text,
    uses_python_udf,
    table,
)
from tests.support.data import to_rows
from tests.support.plain import grouped


def assert_balanced_and_gapless(rows: list[dict], n_shards: int) -> None:
    total = sum(row["size"] for row in rows)
    max_row_size = max(row["size"] for row in rows)
    running_total = 0
    for shard in range(n_shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        running_total += sum(row["size"] for row in shard_rows)
        assert (
            abs(running_total - total * (shard + 1) / n_shards)
            <= max(0.002 * total / n_shards, max_row_size / 2) + 1
        )
    assert running_total == total


def test_shards_stay_balanced_with_a_hot_key(spark):
    rng = random.Random(3)
    docs = [
        (
            doc_id,
            "hot copy " * 9 if doc_id % 3 == 0 else random_text(rng, rng.randrange(30)),
        )
        for doc_id in range(1500)
    ]
    sharded_df = assign_shards(table(spark, [*docs, *EDGE_CASE_ROWS]), shards=7)
    rows = to_rows(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        [*docs, *EDGE_CASE_ROWS]
    )
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 8 and has_extra_columns(row)
        for row in rows
    )
    assert_balanced_and_gapless(rows, 7)
    assert (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
        .count("Exchange")
        == 1
    )


def test_write_shards_handles_oversized_row_and_fewer_rows_than_shards(spark, tmp_path):
    docs_df = table(spark, [(1, "x" * 3_000_000), (2, "y"), (3, None)])
    write_shards(
        assign_shards(docs_df.select("doc_id", "text"), shards=8),
        str(tmp_path / "shards"),
    )
    assert_balanced_and_gapless(
        to_rows(spark.read.parquet(str(tmp_path / "shards"))), 8
    )
    assert assign_shards(docs_df.limit(0), shards=8).count() == 0


def test_balanced_shards_query_assigns_every_document_and_colocates_duplicates(
    spark, sample
):
    result_df = queries.balanced_shards(spark, sample.dir)
    rows = to_rows(result_df)
    texts = {doc["doc_id"]: doc["text"] or "" for doc in sample.rows("documents")}
    assert {row["doc_id"]: row["text_crc32"] for row in rows} == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    assert_balanced_and_gapless(rows, 24)
    text_to_shards = defaultdict(set)
    for row in rows:
        text_to_shards[texts[row["doc_id"]]].add(row["shard"])
    assert all(len(shards) == 1 for shards in text_to_shards.values())
    assert not uses_python_udf(result_df)


def test_shards_match_global_sort_split_by_cumulative_size(spark):
    rng = random.Random(8)
    docs = [(doc_id, random_text(rng, rng.randrange(3, 200))) for doc_id in range(900)]
    sorted_docs = sorted(
        docs, key=lambda doc: xxh64_intdigest(doc[1].encode(), seed=42)
    )
    offsets = list(accumulate((len(text) + 8 for _, text in sorted_docs), initial=0))
    targets = [round(offsets[-1] * shard / 11) for shard in range(12)]
    boundaries = [
        min(range(len(offsets)), key=lambda idx: abs(offsets[idx] - target))
        for target in targets
    ]
    partitions = [sorted_docs[start:end] for start, end in pairwise(boundaries)]
    expected = {
        doc_id: (shard, slot)
        for shard, partition in enumerate(partitions)
        for slot, (doc_id, _) in enumerate(partition)
    }
    rows = to_rows(assign_shards(table(spark, docs), shards=11, tolerance=1e-9))
    assert {row["doc_id"]: (row["shard"], row["slot"]) for row in rows} == expected


def shards_by_text(rows: list[dict]) -> dict[str, set[int]]:
    return {
        text: {row["shard"] for row in group}
        for text, group in grouped(rows, lambda row: row["text"]).items()
    }


def test_shards_stay_balanced_and_split_only_oversized_duplicate_groups(spark):
    group_sizes = {
        "larger than a shard": 1500,
        **{f"group {size}": size for size in (390, 350, 300, 210, 120, 40, 9, 2)},
    }
    texts = [text for text, count in group_sizes.items() for _ in range(count)]
    texts += [f"single {idx}" for idx in range(4800 - len(texts))]
    rows = to_rows(
        assign_shards(
            table(
                spark, [(doc_id, text.ljust(20)) for doc_id, text in enumerate(texts)]
            ),
            shards=12,
        )
    )
    assert_balanced_and_gapless(rows, 12)
    assert [
        text.strip() for text, shards in shards_by_text(rows).items() if len(shards) > 1
    ] == ["larger than a shard"]


def test_skew_is_bounded_by_largest_group_when_all_texts_are_duplicated(spark):
    rng = random.Random(5)
    texts = [
        text
        for text in (random_text(rng, 12) for _ in range(150))
        for _ in range(rng.randrange(5, 30))
    ]
    rows = to_rows(assign_shards(table(spark, list(enumerate(texts))), shards=24))
    partitions = grouped(rows, lambda row: row["shard"]).values()
    shard_sizes = [sum(row["size"] for row in partition) for partition in partitions]
    max_group_size = max(
        (len(text) + 8) * count for text, count in Counter(texts).items()
    )
    assert all(len(shards) == 1 for shards in shards_by_text(rows).values())
    assert (
        len(rows) == len(texts)
        and len(shard_sizes) == 24
        and max(shard_sizes) - min(shard_sizes) <= max_group_size
    )
    assert all(
        sorted(row["slot"] for row in partition) == list(range(len(partition)))
        for partition in partitions
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_shards(
        assign_shards(table(spark, []).select("doc_id", "text"), shards=3),
        str(tmp_path / "shards"),
    )
    assert [path.name for path in (tmp_path / "shards").glob("[!.]*")] == ["_SUCCESS"]
