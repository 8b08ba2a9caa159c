"""Exact spread of a sum when whole groups of its rows are drawn anew with replacement."""

from __future__ import annotations

import numpy as np


def resampled_bounds(sizes: np.ndarray, groups: np.ndarray, drawn: int, tail: float = 0.025) -> tuple[int, int]:
    """(low, high) of the sum of ``drawn`` groups, drawn at random from ``drawn`` groups.

    groups[i] of them bring sizes[i] each, the others nothing. Less than low, and more than high,
    comes with a chance of ``tail`` at most. This is what endless bootstrap samples would give: the
    sum's distribution is that of one draw, folded with itself once a draw, which is a power of its
    Fourier transform. It is kept for a window of 16 standard deviations around the mean.
    """
    share = groups / drawn
    mean = float((sizes * groups).sum())
    deviation = max(1.0, np.sqrt(drawn * ((sizes.astype(float) ** 2 * share).sum() - (mean / drawn) ** 2)))
    width = 1 << int(np.ceil(np.log2(16 * deviation + 2 * sizes.max() + 16)))
    one = np.zeros(width)
    np.add.at(one, sizes % width, share)
    one[0] += 1 - share.sum()
    chance = np.maximum(np.fft.irfft(np.fft.rfft(one) ** drawn, width), 0)
    first = max(0, int(mean) - width // 2)
    chance = np.roll(chance, -(first % width))
    below, above = np.cumsum(chance), np.cumsum(chance[::-1])[::-1]
    slack = tail + 1e-12
    low = int(np.searchsorted(below, slack, "right"))
    high = width - 1 - int(np.searchsorted(above[::-1], slack, "right"))
    return first + low, first + high
