"""Greedy Lempel-Ziv factorization of passages relative to an indexed reference block that contains them."""

import numpy as np
import pyarrow as pa

from aeroledger.llm.batches import concat_ranges
from aeroledger.llm.words import Words


class ReferenceBlock:
    """A word-level suffix array over concatenated passages. Words are compared exactly, not by hash."""

    def __init__(self, passages: pa.Array) -> None:
        words = Words(passages)
        codes, vocabulary = words.encoded()
        # Append a unique sentinel to each passage so that matches cannot cross passage boundaries.
        symbols = np.insert(
            codes, words.offsets[1:], len(vocabulary) + np.arange(len(passages))
        )
        self.starts = words.offsets[:-1] + np.arange(len(passages))
        self.ends = self.starts + words.counts

        # Prefix doubling: two positions have equal ranks at level n if their next 2 ** n symbols are equal.
        self._ranks = [symbols]
        while self._ranks[-1].max() + 1 < len(symbols):
            ranks = self._ranks[-1]
            prefix_length = 1 << (len(self._ranks) - 1)
            rank_pairs = ranks.astype(np.int64) << 32 | np.roll(ranks, -prefix_length)
            self._ranks.append(
                np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            )
        self._suffixes = np.empty(len(symbols), np.int32)
        self._suffixes[self._ranks[-1]] = np.arange(len(symbols))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest word sequence at each position that also occurs elsewhere in the block."""
        max_lengths = np.zeros(len(positions), np.int64)
        for direction in (-1, 1):
            neighbors = self._suffixes.take(
                self._ranks[-1][positions] + direction, mode="wrap"
            )
            lcp_lengths = np.zeros(len(positions), np.int64)
            for level in reversed(range(len(self._ranks) - 1)):
                lcp_lengths += (
                    self._ranks[level][positions + lcp_lengths]
                    == self._ranks[level][neighbors + lcp_lengths]
                ) << level
            max_lengths = np.maximum(max_lengths, lcp_lengths)
        return max_lengths

    def long_factors(self, passage_ids: np.ndarray, window: int) -> np.ndarray:
        """Return passage, start and length rows for matches that together cover every repeated window in the passages.

        All passages are factorized as one batch. Each factor is the longest match at its position, or a single word if
        there is none. A repeated window either lies within one factor or spans two adjacent factors: if it extended
        further, the second factor would be longer. So apart from the long factors, only windows that cross a single
        factor boundary need to be checked.
        """
        matches = [np.empty((3, 0), np.int64)]
        prev_boundary = boundary = self.starts[passage_ids]
        while len(passage_ids):
            length = self.longest_match(boundary)
            matches.append(
                np.stack([passage_ids, boundary, length])[:, length >= window]
            )

            first_start = np.maximum(prev_boundary + 1, boundary - window + 1)
            num_starts = np.maximum(
                np.minimum(boundary - 1, boundary + length - window) - first_start + 1,
                0,
            )
            crossing_starts = concat_ranges(first_start, num_starts)
            crossing_lengths = self.longest_match(crossing_starts)
            matches.append(
                np.stack(
                    [
                        np.repeat(passage_ids, num_starts),
                        crossing_starts,
                        crossing_lengths,
                    ]
                )[:, crossing_lengths >= window]
            )

            next_boundary = boundary + np.maximum(length, 1)
            is_active = next_boundary < self.ends[passage_ids]
            passage_ids = passage_ids[is_active]
            prev_boundary = boundary[is_active]
            boundary = next_boundary[is_active]
        factors = np.hstack(matches)
        factors[1] -= self.starts[factors[0]]
        return factors
