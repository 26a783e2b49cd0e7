"""Tests for periodic run detection against a brute-force comparison of each text with all its shifts."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aeroledger.llm import periodic_runs as detection
from aeroledger.llm.batches import lengths_to_offsets
from aeroledger.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collapse_runs,
    has_extra_columns,
    find_periodic_runs,
    random_text,
    table,
    split_words,
)
from tests.support.data import to_rows

PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=9),
    lambda inner: st.builds(
        lambda a, b, repeats, start: (a * repeats)[start:] + b,
        inner,
        inner,
        *2 * [st.integers(0, 5)],
    ),
    max_leaves=6,
)


def find_run_tuples(
    texts: list[list[int]], min_words: int
) -> list[tuple[int, int, int]]:
    codes = np.array(sum(texts, []), np.int32)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    return [
        (start, end - start, period)
        for start, end, period in find_runs(codes, offsets, min_words).tolist()
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=3),
    st.sampled_from([2, 3, 7, 12, 25]),
)
def test_runs_match_brute_force_and_respect_text_boundaries(texts, min_words):
    expected, offset = [], 0
    for text in texts:
        expected += [
            (offset + start, length, period)
            for start, length, period in find_periodic_runs(text, min_words)
        ]
        offset += len(text)
    assert find_run_tuples(texts, min_words) == expected


def test_runs_match_brute_force_on_highly_repetitive_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2500:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [idx.bit_count() % 2 for idx in range(2048)]
    growing_gaps = [word for gap in range(70) for word in [0] * gap + [1]]
    for text in (fibonacci, thue_morse, growing_gaps):
        assert find_run_tuples([text], 12) == find_periodic_runs(text, 12)


def test_detects_two_repetitions_at_every_period_and_alignment():
    for period in range(6, 70):
        for offset in range(0, period + 2, 3):
            text = [*range(1000, 1000 + offset), *range(period), *range(period)]
            assert find_run_tuples([text], 12) == [(offset, 2 * period, period)]
            assert find_run_tuples([text[:-1]], 12) == []


def test_long_run_of_identical_words_is_extended_once(monkeypatch):
    calls, original = [], detection._agreement
    monkeypatch.setattr(
        detection, "_agreement", lambda *args: calls.append(1) or original(*args)
    )
    assert find_run_tuples([[0] * 1_000_000], 12) == [(0, 1_000_000, 1)]
    assert len(calls) == 2


def test_long_matches_between_runs_of_same_phrase_are_not_scanned(monkeypatch):
    match_lengths, original = [], detection._agreement
    monkeypatch.setattr(
        detection,
        "_agreement",
        lambda *args: match_lengths.append(original(*args)) or match_lengths[-1],
    )
    for phrase in ([0], [0, 1, 2]):
        match_lengths.clear()
        run = phrase * (300_000 // len(phrase))
        assert find_run_tuples([[*run, 9, *run]], 12) == [
            (0, 300_000, len(phrase)),
            (300_001, 300_000, len(phrase)),
        ]
        assert sum(match_lengths) <= 2 * len(run)


def test_hash_collisions_do_not_affect_runs(monkeypatch):
    monkeypatch.setattr(detection, "_BASE", np.uint64(0))
    text = [word for gap in range(40) for word in [0] * (gap % 17) + [1]]
    assert find_run_tuples([text], 12) == find_periodic_runs(text, 12)


def test_collapse_matches_reference_on_edge_case_rows(spark):
    rng = random.Random(1)
    periodic_docs = [
        (
            n,
            f"{random_text(rng, n)}\n{(random_text(rng, n + 1, 3) + ' ') * 5}{random_text(rng, 9)}",
        )
        for n in range(40)
    ]
    rows = [
        *periodic_docs,
        *EDGE_CASE_ROWS,
        *periodic_docs[:2],
        (None, "é " * 12),
        (950, "a " * 11 + "A"),
    ]
    result = to_rows(collapse_periodic_runs(table(spark, rows)))
    assert len(result) == len(rows)
    for (doc_id, text), row in zip(rows, result):
        runs = find_periodic_runs(split_words(text), 12)
        expected_words = collapse_runs(split_words(text), runs)
        assert (row["doc_id"], [tuple(run.values()) for run in row["runs"]]) == (
            doc_id,
            runs,
        )
        assert (split_words(row["text"]), row["n_words"] - row["n_dropped"]) == (
            expected_words,
            len(expected_words),
        )
        assert has_extra_columns(row) and (runs or row["text"] == text)


def test_collapse_preserves_whitespace_outside_runs_and_handles_long_texts(spark):
    filler = " ".join(f"w{idx}" for idx in range(300_000))
    docs_df = table(
        spark,
        [
            (1, " Title\n\n" + "buy\tnow " * 6 + " end\n"),
            (2, f"{filler}\n{filler} tail"),
        ],
    )
    result_df = collapse_periodic_runs(docs_df)
    assert [row.text for row in result_df.collect()] == [
        " Title\n\nbuy\tnow  end\n",
        f"{filler} tail",
    ]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_collapse_handles_empty_input_and_null_text(spark):
    assert collapse_periodic_runs(table(spark, [])).collect() == []
    (row,) = collapse_periodic_runs(table(spark, [(1, None)])).collect()
    assert (row.text, row.runs, row.n_words, row.n_dropped) == (None, [], 0, 0)
