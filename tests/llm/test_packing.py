"""Tests that dominance reduction preserves optimality and packed sequences contain every token exactly once."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from aeroledger.llm import queries
from aeroledger.llm.bin_patterns import (
    Pattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from aeroledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, has_extra_columns, random_text, table
from tests.support.data import to_rows

PIECES_SCHEMA = "doc_id long, piece int, length int"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: frozenset) -> tuple[int, int]:
        """Return the minimum (bin count, load of the last bin) over all orderings of the remaining items."""
        options = []
        for item in remaining:
            bins, load = solve(remaining - {item})
            options.append(
                (bins, load + sizes[item])
                if load + sizes[item] <= capacity
                else (bins + 1, sizes[item])
            )
        return min(options, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


def expand_bin_patterns(patterns: list[Pattern]) -> list[list[int]]:
    return [
        [size for size, count in items for _ in range(count)]
        for items, n_bins in patterns
        for _ in range(n_bins)
    ]


def count_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=9))
@settings(max_examples=400, deadline=None)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(sizes), 30)
    bins = expand_bin_patterns(fixed_patterns)
    remaining_sizes = list(Counter(remaining_counts).elements())
    assert sorted(sum(bins, remaining_sizes)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert len(bins) + optimal_bin_count(remaining_sizes, 30) == optimal_bin_count(
        sizes, 30
    )


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None)
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_bin_patterns(best_fit_decreasing(Counter(sizes), 20))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        sizes
    )


def test_dominance_reduction_scales_to_large_item_counts():
    scale = 10**12
    counts = {70: 5 * scale, 30: 3 * scale, 25: 2 * scale}
    fixed_patterns = [
        Pattern(((70, 1), (30, 1)), 3 * scale),
        Pattern(((70, 1), (25, 1)), 2 * scale),
    ]
    assert reduce_by_dominance(counts, 100) == (fixed_patterns, {})
    assert reduce_by_dominance({50: 1, 28: 1, 21: 1, 20: 9}, 100) == (
        [Pattern(((50, 1), (28, 1), (21, 1)), 1)],
        {20: 9},
    )
    assert plan_bins(counts | {20: 5 * scale}, 100) == [
        *fixed_patterns,
        Pattern(((20, 5),), scale),
    ]


def test_packed_sequences_round_trip_every_document(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(10)
    docs = [
        (doc_id, random_text(rng, rng.randrange(12))) for doc_id in range(100)
    ] + EDGE_CASE_ROWS
    docs += [
        (100, " a" * 15),
        (101, " a" * 16),
        (102, " a" * 31),
        (103, random_text(rng, 5000)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(table(spark, docs), tokenizer, capacity=16, end_id=2), 16
    )
    pieces = to_rows(packed_df)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(pieces, 16) == len(sequences)

    expected = Counter()
    for doc_id, text in docs:
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -16)[::-1]
        expected.update(
            (doc_id, piece, max(end - 16, 0), *ids[max(end - 16, 0) : end])
            for piece, end in enumerate(ends)
        )
    assert expected == Counter(
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            *sequences[row["sequence_id"]][row["offset"] :][: row["length"]],
        )
        for row in pieces
    )


def test_packing_handles_invalid_lengths_and_empty_input(spark):
    input_df = table(
        spark,
        [(1, 0, 6), (1, 0, 6), (None, None, 4), (2, 0, None), (3, 0, 0), (4, 0, 11)],
        PIECES_SCHEMA,
    )
    rows = to_rows(pack_pieces(input_df, 10))
    assert Counter(
        row["length"] for row in rows if row["sequence_id"] is None
    ) == Counter([None, 0, 11])
    assert (
        count_sequences([row for row in rows if row["sequence_id"] is not None], 10)
        == 2
    )
    assert (
        all(map(has_extra_columns, rows))
        and pack_pieces(input_df.limit(0), 10).count() == 0
    )
    assert (
        assemble_sequences(
            pack_pieces(table(spark, [], f"{PIECES_SCHEMA}, token_ids array<int>"), 10)
        ).count()
        == 0
    )


def test_packed_sequences_query_packs_all_tokens_near_lower_bound(
    spark, sample, library_tokenizer
):
    pieces = to_rows(queries.packed_sequences(spark, sample.dir))
    tokens_by_doc = {
        doc["doc_id"]: [
            *library_tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        for doc in sample.rows("documents")
    }
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece["doc_id"]][piece["start"] :][
            : piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(
            struct.pack(f"<{piece['length']}I", *piece_tokens)
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert count_sequences(pieces, 1024) <= 1.01 * math.ceil(total_tokens / 1024)
