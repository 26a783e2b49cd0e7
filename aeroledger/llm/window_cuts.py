"""Minimum-cost segmentation of a token sequence into windows, by dynamic programming over the allowed cuts.

A window from cut i to cut j costs its padding, capacity - (positions[j] - positions[i]), plus the penalty of cut j. The
best start for a window ending at j is therefore the cut within capacity that minimises cost[i] + positions[i]. This is
a sliding-window minimum, which a monotonic queue provides in amortised constant time.
"""

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np


def find_min_cost_cuts(
    positions: np.ndarray,
    penalties: np.ndarray,
    capacity: int,
    unpadded_lengths: Sequence[int] = (),
) -> np.ndarray:
    """Return the subset of the sorted `positions`, including both ends, that minimises padding plus penalties.

    Adjacent positions must be at most `capacity` apart. A window whose length is in `unpadded_lengths` needs no
    padding. Ties are broken in favour of the fewest windows.
    """
    # Scale the costs so that adding 1 per window acts only as a tie-breaker.
    scale = len(positions)
    scaled_positions = (positions * scale).tolist()
    scaled_capacity = capacity * scale
    cut_costs = (penalties * scale + 1).tolist()
    exact_fits = _find_exact_fit_windows(positions, unpadded_lengths)
    exact_end, exact_start = next(exact_fits)
    cost, backpointers = [0], [0]
    queue = deque([(scaled_positions[0], 0)])
    for cut in range(1, len(scaled_positions)):
        position = scaled_positions[cut]
        while position - scaled_positions[queue[0][1]] > scaled_capacity:
            queue.popleft()
        queue_min, start = queue[0]
        best_cost = queue_min + scaled_capacity - position
        while exact_end == cut:
            if cost[exact_start] < best_cost:
                best_cost, start = cost[exact_start], exact_start
            exact_end, exact_start = next(exact_fits)
        best_cost += cut_costs[cut]
        cost.append(best_cost)
        backpointers.append(start)
        while queue and queue[-1][0] >= best_cost + position:
            queue.pop()
        queue.append((best_cost + position, cut))

    selected_cuts = [len(scaled_positions) - 1]
    while selected_cuts[-1]:
        selected_cuts.append(backpointers[selected_cuts[-1]])
    return positions[selected_cuts[::-1]]


def _find_exact_fit_windows(
    positions: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Iterate over the (end, start) cut pairs whose distance is in `lengths`, ordered by end, then a (0, 0) sentinel."""
    margin = max(lengths, default=0)
    cut_by_position = np.full(margin + positions[-1] + 1, -1, np.int32)
    cut_by_position[margin + positions] = np.arange(len(positions))
    starts = np.empty((len(positions), len(lengths)), np.int32)
    for column, length in enumerate(lengths):
        starts[:, column] = cut_by_position[margin + positions - length]
    return zip(
        [*np.nonzero(starts >= 0)[0].tolist(), 0], [*starts[starts >= 0].tolist(), 0]
    )
