"""Division of a count's history into periods of steady rate."""

from __future__ import annotations

import numpy as np


def steady_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each period: the likeliest division of equal steps of time into steady Poisson rates.

    A period of n events in d steps adds n * ln(n / d) to the score and costs ln(all steps).
    Scores within 1e-9 are equal; then fewer periods win, then earlier starts.
    """
    size = len(counts)
    total = np.append(0, np.cumsum(counts, dtype=np.float64))
    score, parts, next_start = np.zeros(size + 1), np.zeros(size + 1, np.int64), np.zeros(size, np.int64)
    for start in range(size - 1, -1, -1):
        events, steps = total[start + 1 :] - total[start], np.arange(1, size - start + 1)
        own = events * np.log(np.maximum(events, 1) / steps) * (events > 0) - np.log(size) + score[start + 1 :]
        equal = np.flatnonzero(own >= own.max() - 1e-9)
        best = equal[np.argmin(parts[start + 1 :][equal])]
        next_start[start], score[start], parts[start] = start + 1 + best, own[best], parts[start + 1 + best] + 1
    found, start = [], 0
    while start < size:
        found.append((start, int(next_start[start]) - 1))
        start = int(next_start[start])
    return found
