"""Backtracking BPE encoder, vectorized over all pieces (pre-tokens) of a chunk.

A token sequence matches the output of standard BPE merging if and only if every adjacent pair is compatible, meaning
that encoding their concatenated bytes yields the same two tokens. The encoder takes the longest Aho-Corasick match at
the current position, tries shorter tokens until one is compatible with the previous token, and backtracks if none is.
Dead-end positions are never revisited, so encoding runs in linear time.
"""

import numpy as np

from aeroledger.llm.batches import lengths_to_offsets, concat_ranges

NO_TOKEN = -1

# Longer pieces are split into lanes of this many bytes for vectorized processing.
_LANE_BYTES = 256
# The compatibility cache holds 2 ** _CACHE_BITS token pairs.
_CACHE_BITS = 20


class TokenAutomaton:
    """An Aho-Corasick automaton that scans backwards to find the longest token starting at each byte.

    It consumes one nibble at a time, with separate symbols for high and low nibbles, to keep the dense transition table small.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, tokens: np.ndarray
    ) -> None:
        symbols = _to_nibbles(data)
        pos = 2 * offsets[tokens + 1]
        start = 2 * offsets[tokens]
        self._reach = int((pos - start).max()) // 2
        transitions = np.zeros((len(symbols) + 1, 32), np.int32)
        self._output = np.full(len(transitions), NO_TOKEN, np.int32)
        state = np.zeros(len(tokens), np.int64)
        num_states = 1
        while len(tokens):
            pos = pos - 1
            edges, edge_idx = np.unique(state * 32 + symbols[pos], return_inverse=True)
            # Each edge's old target is the new state's failure link (longest proper suffix), whose transitions it inherits.
            new_states = num_states + np.arange(len(edges))
            fail_states = transitions.flat[edges]
            transitions.flat[edges] = new_states
            transitions[new_states], self._output[new_states] = (
                transitions[fail_states],
                self._output[fail_states],
            )
            state = new_states[edge_idx]
            num_states = num_states + len(edges)
            active = pos > start
            self._output[state[~active]] = tokens[~active]
            tokens = tokens[active]
            state = state[active]
            pos = pos[active]
            start = start[active]
        self._moves = transitions[:num_states].ravel()

    def longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return, for each byte of the given pieces, the longest token that starts there and ends within the piece."""
        start, piece_end = _split_into_lanes(starts, ends)
        # Each lane starts scanning inside the next one, which reaches the overlap later and overwrites it with correct matches.
        pos = np.minimum(start + _LANE_BYTES + self._reach, piece_end)
        high, low = _to_nibbles(data).reshape(-1, 2).T
        longest = np.full(len(data) + 1, NO_TOKEN, np.int32)
        state = np.zeros(len(start), np.int32)
        while len(pos):
            pos = pos - 1
            state = self._moves[self._moves[state * 32 + low[pos]] * 32 + high[pos]]
            longest[pos] = self._output[state]
            active = np.flatnonzero(pos > start)
            state = state[active]
            pos = pos[active]
            start = start[active]
        return longest


class PairCompatibilityCache:
    """Computes token pair compatibility on first lookup and caches the result."""

    def __init__(self, size: int, merges: np.ndarray) -> None:
        left, right, merged = merges.T
        self._size, self._never = size, len(merges)
        self._rank = np.full(size, -1)
        self._parts = np.zeros((2, size), np.int64)
        self._rank[merged], self._parts[:, merged] = np.arange(len(merges)), (
            left,
            right,
        )
        self._merge_ranks = np.append(np.argsort(left * size + right), self._never)
        self._merge_pairs = np.append(left * size + right, size * size)[
            self._merge_ranks
        ]
        # Each entry is 2 * pair key, with the low bit set if the pair is compatible.
        self._verdicts = np.full(1 << _CACHE_BITS, -1)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` token may follow the corresponding `left` token."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = _cache_slot(pair_keys)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            is_compatible = self.stay_apart(
                left[misses], right[misses], np.full(len(misses), self._never)
            )
            self._verdicts[slots[misses]] = entries[misses] = (
                2 * pair_keys[misses] + is_compatible
            )
        return entries & 1 == 1

    def allows(self, left: int, right: int) -> bool:
        """Scalar version of `compatible` for a single pair."""
        pair_key = left * self._size + right
        cached_key, is_compatible = divmod(
            self._verdicts.item(_cache_slot(pair_key)), 2
        )
        return bool(
            is_compatible
            if cached_key == pair_key
            else self.compatible(np.array([left]), np.array([right]))[0]
        )

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each pair where no merge ranked below `rank_limit` crosses the `left`/`right` boundary.

        Undoes the merges that built both tokens in reverse order, checking every pair that was adjacent at the boundary.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            pair_keys = left.astype(np.int64) * self._size + right
            merge_idx = np.searchsorted(self._merge_pairs, pair_keys)
            is_merged = (self._merge_pairs[merge_idx] == pair_keys) & (
                self._merge_ranks[merge_idx] < rank_limit
            )
            is_separate[pending[is_merged]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            active = ~is_merged & (np.maximum(left_rank, right_rank) >= 0)
            # Equal-rank merges apply left to right, so a boundary merge wins a tie with the right token's own merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            pending = pending[active]
            left = np.where(undo_left, self._parts[1, left], left)[active]
            right = np.where(undo_left, right, self._parts[0, right])[active]
        return is_separate


class BacktrackingEncoder:
    """BPE encoder built from token bytes (`data`, delimited by `offsets`) and `merges` rows of (left, right, merged) ids."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        byte_tokens: np.ndarray,
        merges: np.ndarray,
    ) -> None:
        self._length = np.diff(offsets)
        self._pairs = PairCompatibilityCache(len(self._length), merges)
        # A merge is unreachable if earlier merges always preempt it, or if it depends on an unreachable merge.
        reachable = set(byte_tokens.tolist())
        for left, right, merged in merges[
            self._pairs.stay_apart(*merges.T[:2], np.arange(len(merges)))
        ].tolist():
            if left in reachable and right in reachable:
                reachable.add(merged)
        self._automaton = TokenAutomaton(data, offsets, np.array(sorted(reachable)))
        starts = offsets[:-1]
        self._shorter = self._automaton.longest_tokens(
            data, starts, np.maximum(offsets[1:] - 1, starts)
        )[starts]

    def encode(
        self, data: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Encode the pieces from `start` to `stop`, returning the token that starts at each byte of `data`, or NO_TOKEN."""
        lane_start, piece_end = _split_into_lanes(start, stop)
        tokens_by_start = self._search_together(
            data, lane_start, np.minimum(lane_start + _LANE_BYTES, piece_end)
        )
        # Tokens may span lane boundaries, so re-encode each long piece as a whole. The pair cache is warm by now.
        is_long = stop - start > _LANE_BYTES
        if is_long.any():
            longest = self._automaton.longest_tokens(
                data, start[is_long], stop[is_long]
            )
            for begin, end in zip(start[is_long], stop[is_long]):
                tokens_by_start[begin:end] = self._search_alone(longest[begin:end].data)
        return tokens_by_start

    def _search_alone(self, longest: memoryview) -> np.ndarray:
        """Run the search on a single piece in scalar code, avoiding NumPy overhead on each of its many steps."""
        token_lengths = self._length.data
        longest_prefix = self._shorter.data
        tokens = []
        pos, token = 0, longest[0]
        while pos < len(longest):
            if token == NO_TOKEN:
                longest[pos], prev_token = NO_TOKEN, tokens.pop()
                pos = pos - token_lengths[prev_token]
                token = longest_prefix[prev_token]
                continue
            end = pos + token_lengths[token]
            next_token = longest[end] if end < len(longest) else None
            if next_token != NO_TOKEN and (
                not tokens or self._pairs.allows(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, next_token
            else:
                token = longest_prefix[token]
        tokens_by_start = np.full(len(longest), NO_TOKEN, np.int32)
        tokens_by_start[lengths_to_offsets(self._length[tokens])[:-1]] = tokens
        return tokens_by_start

    def _search_together(
        self, data: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        longest = self._automaton.longest_tokens(data, start, stop)
        tokens_by_start = np.full(len(data), NO_TOKEN, np.int32)
        tokens_by_end = np.zeros(len(data), np.int32)
        pos, token = start.copy(), longest[start]
        while len(pos):
            while len(dead_ends := np.flatnonzero(token == NO_TOKEN)):
                longest[pos[dead_ends]] = NO_TOKEN
                prev_token = tokens_by_end[pos[dead_ends] - 1]
                pos[dead_ends] -= self._length[prev_token]
                tokens_by_start[pos[dead_ends]], token[dead_ends] = (
                    NO_TOKEN,
                    self._shorter[prev_token],
                )

            end = pos + self._length[token]
            next_token = longest[end]
            is_valid = (end == stop) | (next_token != NO_TOKEN)
            to_check = np.flatnonzero(is_valid & (pos > start))
            is_valid[to_check] = self._pairs.compatible(
                tokens_by_end[pos[to_check] - 1], token[to_check]
            )
            accepted = np.flatnonzero(is_valid)
            tokens_by_start[pos[accepted]] = tokens_by_end[end[accepted] - 1] = token[
                accepted
            ]

            pos = np.where(is_valid, end, pos)
            token = np.where(is_valid, next_token, self._shorter[token])
            if len(active := np.flatnonzero(pos < stop)) < len(pos):
                pos = pos[active]
                token = token[active]
                start = start[active]
                stop = stop[active]
        return tokens_by_start


def _cache_slot(pair_key: np.ndarray | int) -> np.ndarray | int:
    return (pair_key * 0x9E3779B1 >> 16) & ((1 << _CACHE_BITS) - 1)


def _split_into_lanes(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split pieces into lanes, returning each lane's start offset and the end offset of its piece."""
    num_lanes = -(-(ends - starts) // _LANE_BYTES)
    return np.repeat(starts, num_lanes) + _LANE_BYTES * concat_ranges(
        np.zeros_like(num_lanes), num_lanes
    ), np.repeat(ends, num_lanes)


def _to_nibbles(data: np.ndarray) -> np.ndarray:
    return np.column_stack([data >> 4, data & 15 | 16]).ravel()
