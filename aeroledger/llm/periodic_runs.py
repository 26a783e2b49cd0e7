"""Detect and collapse periodic word runs, such as repetition loops in generated text, using seed-and-extend.

A run of period q matches itself, shifted by q, over at least max(q, min_words - q) words. That overlap is at least
k, half of `min_words`, so every run contains two equal k-grams q words apart. The k-grams are indexed, each pair of
occurrences within a text seeds the diagonal for its lag, and the seed is extended in both directions by comparing the
actual words. The covered position is tracked per lag so that no diagonal is extended twice.

Lags are processed in power-of-two bands. A longer lag guarantees a longer overlap, so its band can sample seeds at a
wider stride, and a text of n words yields O(n log n) pairs even if all its words are equal. Rolling hashes bound how
far each seed can extend, which avoids scanning long matches that are still too short to be a run, such as those
between two loops of the same phrase. Hashes only generate candidates and have no false negatives, so the result is
exact. Documents are processed independently, with no shuffle.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aeroledger.llm.batches import (
    BatchTransform,
    to_list_array,
    to_struct_array,
    to_string_array,
    to_binary_array,
    extend,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from aeroledger.llm.words import Words, chain, mix64, sliding_reduce

MIN_WORDS = 12

_RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
_INITIAL_COMPARISON_WORDS = 64
_PAIR_BATCH_SIZE = 100_000
# Base of the rolling hash; any large odd number works.
_BASE = np.uint64(0xD1342543DE82EF95)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text"
) -> DataFrame:
    """Collapse each periodic run to its first period and add the `runs`, `n_words` and `n_dropped` columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span of at least
    `min_words` words that contains its smallest `period` at least twice. Runs may overlap, and are listed with their
    `length`, sorted by `start` and then by period. A word is dropped, along with its preceding whitespace, if it falls
    after the first period of any run that contains it. All other bytes are preserved.

    Null text stays null and, like empty text, has no words or runs. Long texts are never truncated. IDs are not used,
    so duplicate rows get the same result. Empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    fields = {
        "runs": _RUNS_SCHEMA,
        "n_words": "long",
        "n_dropped": "long",
        text_col: "string",
    }
    return extend(
        docs, BatchTransform(text_col, fields, partial(_collapse_batch, min_words))
    )


def find_runs(codes: np.ndarray, offsets: np.ndarray, min_words: int) -> np.ndarray:
    """Return the runs in the texts' concatenated word codes as (start, end, period), sorted by start and period."""
    index = _NgramIndex(codes, offsets, (min_words + 1) // 2)
    hashes = _RollingHashes(codes)
    forward = codes.astype(np.min_scalar_type(codes.max(initial=0)))
    backward = forward[::-1].copy()
    total_words = len(codes)
    period_by_span: dict[tuple[int, int], int] = {}
    for band in range((int(np.diff(offsets).max(initial=0)) // 2).bit_length()):
        min_lag, max_lag = 1 << band, (2 << band) - 1
        min_overlap = max(min_lag, min_words - max_lag, index.width)
        covered_end_by_lag: dict[int, int] = {}
        batches = index.pairs(min_lag, max_lag, stride=min_overlap - index.width + 1)
        for left, lag, text_start, text_end in (
            seed for pairs in batches for seed in hashes.promising(pairs, min_words)
        ):
            if left < covered_end_by_lag.get(lag, 0):
                continue
            forward_len = _agreement(forward, left, left + lag, text_end - left - lag)
            backward_len = _agreement(
                backward,
                total_words - left,
                total_words - left - lag,
                left - text_start,
            )
            covered_end_by_lag[lag] = left + forward_len
            span = left - backward_len, left + lag + forward_len
            # A run also matches itself at multiples of its period, but those lags fall in later bands.
            if (
                forward_len + backward_len >= max(lag, min_words - lag)
                and span not in period_by_span
            ):
                period_by_span[span] = lag
                index.note_run(*span, lag)
    runs = np.array(
        [(*span, period) for span, period in period_by_span.items()], np.int64
    ).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _NgramIndex:
    """Index of the `width`-word n-grams that repeat within a text, stored as sorted keys packing hash and position."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, width: int) -> None:
        self.width = width
        self._offsets = offsets
        self._text_of = offsets_to_parent_indices(offsets)
        self._place_mask = (1 << len(codes).bit_length()) - 1
        ngram_hashes = sliding_reduce(
            mix64((self._text_of << 32 | codes).view(np.uint64)), width, chain
        )
        keys = np.sort(
            ngram_hashes.view(np.int64) & ~self._place_mask
            | np.arange(len(ngram_hashes))
        )
        duplicate_indices = np.flatnonzero(
            (keys[1:] ^ keys[:-1]) & ~self._place_mask == 0
        )
        self._keys = keys[np.union1d(duplicate_indices, duplicate_indices + 1)]
        self._by_place = self._keys[np.argsort(self._keys & self._place_mask)]
        self._run_end = np.zeros(len(codes), np.int64)
        self._run_period = np.ones(len(codes), np.int64)

    def note_run(self, start: int, end: int, period: int) -> None:
        """Record a run so `pairs` skips pairs inside it at multiples of its period, which would only rediscover it."""
        positions = start + np.flatnonzero(self._run_end[start:end] < end)
        self._run_end[positions], self._run_period[positions] = end, period

    def pairs(self, min_lag: int, max_lag: int, stride: int) -> Iterator[np.ndarray]:
        """Yield batches of (position, lag, text start, text end) for equal n-grams in a lag band, in position order."""
        seeds = self._by_place[(self._by_place & self._place_mask) % stride == 0]
        batch_size = _PAIR_BATCH_SIZE // min_lag + 1
        for batch_start in range(0, len(seeds), batch_size):
            keys = seeds[batch_start : batch_start + batch_size]
            positions = keys & self._place_mask
            lag_limits = (
                self._offsets[self._text_of[positions] + 1] - self.width - positions
            )
            keys, positions, lag_limits = (
                values[lag_limits >= min_lag]
                for values in (keys, positions, lag_limits)
            )
            first_match = np.searchsorted(self._keys, keys + min_lag)
            counts = (
                np.searchsorted(
                    self._keys, keys + np.minimum(lag_limits, max_lag), side="right"
                )
                - first_match
            )
            left = np.repeat(positions, counts)
            right = self._keys[concat_ranges(first_match, counts)] & self._place_mask
            in_known_run = (right < self._run_end[left]) & (
                (right - left) % self._run_period[left] == 0
            )
            text_idx = self._text_of[left]
            candidates = np.column_stack(
                [
                    left,
                    right - left,
                    self._offsets[text_idx],
                    self._offsets[text_idx + 1],
                ]
            )
            if not in_known_run.all():
                yield candidates[~in_known_run]


class _RollingHashes:
    """Constant-time comparison of word spans. A hash mismatch proves they differ; a match may be a collision."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes

    def promising(self, pairs: np.ndarray, min_words: int) -> list[list[int]]:
        """Filter out the `_NgramIndex` pairs whose diagonal is provably too short to form a run."""
        left, lag, text_start, text_end = pairs.T
        min_overlap = np.maximum(lag, min_words - lag)
        max_forward_len = np.minimum(min_overlap, text_end - left - lag)
        forward_len = np.zeros_like(left)
        for bit in reversed(range(int(max_forward_len.max()).bit_length())):
            probe_len = np.minimum(forward_len + (1 << bit), max_forward_len)
            forward_len = np.where(
                self._may_agree(left, left + probe_len, lag), probe_len, forward_len
            )
        start = left - (min_overlap - forward_len)
        return pairs[
            (start >= text_start)
            & self._may_agree(np.maximum(start, text_start), left, lag)
        ].tolist()

    def _may_agree(
        self, start: np.ndarray, end: np.ndarray, lag: np.ndarray
    ) -> np.ndarray:
        powers, prefix_sums = self._tables
        return (prefix_sums[end] - prefix_sums[start]) * powers[lag - 1] == prefix_sums[
            end + lag
        ] - prefix_sums[start + lag]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self._codes), _BASE))
        return powers, np.insert(
            np.cumsum(mix64(self._codes.astype(np.uint64)) * powers), 0, 0
        )


def _agreement(words: np.ndarray, first: int, second: int, limit: int) -> int:
    """Return the common prefix length of the word sequences starting at `first` and `second`, capped at `limit`."""
    matched, step = 0, _INITIAL_COMPARISON_WORDS
    while matched < limit:
        end = min(matched + step, limit)
        is_mismatch = (
            words[first + matched : first + end]
            != words[second + matched : second + end]
        )
        if is_mismatch[mismatch_idx := int(is_mismatch.argmax())]:
            return matched + mismatch_idx
        matched, step = end, 2 * step
    return limit


def _collapse_batch(min_words: int, texts: pa.Array) -> list[pa.Array]:
    words = Words(texts)
    starts, ends, periods = find_runs(words.encoded()[0], words.offsets, min_words).T
    run_offsets = np.searchsorted(starts, words.offsets)
    runs = to_struct_array(
        start=starts - words.offsets[offsets_to_parent_indices(run_offsets)],
        length=ends - starts,
        period=periods.copy(),
    )

    size = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(starts + periods, minlength=size)
        - np.bincount(ends, minlength=size)
    )
    dropped_indices = np.flatnonzero(coverage)
    byte_starts = words.ends[dropped_indices - 1]
    byte_lengths = words.ends[dropped_indices] - byte_starts
    dropped_offsets = np.searchsorted(dropped_indices, words.offsets)
    remaining_data = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    collapsed = to_string_array(
        to_binary_array(
            remaining_data,
            words.byte_offsets - lengths_to_offsets(byte_lengths)[dropped_offsets],
        )
    )
    counts = map(pa.array, (words.counts, np.diff(dropped_offsets)))
    return [
        to_list_array(runs, run_offsets),
        *counts,
        pc.if_else(texts.is_valid(), collapsed, None),
    ]
