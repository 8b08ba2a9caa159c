"""Small numbers in a byte each, for tables that are shuffled."""

from __future__ import annotations

import numpy as np


def short(numbers: np.ndarray) -> bytes:
    """Numbers of 0 or more in one byte each; from 255 on, a byte 255 adds 255 to the next one."""
    more = numbers // 255
    out = np.full(len(numbers) + int(more.sum()), 255, np.uint8)
    out[np.cumsum(more + 1) - 1] = numbers % 255
    return out.tobytes()


def long(packed: bytes) -> np.ndarray:
    """The numbers that short has packed."""
    steps = np.frombuffer(packed, np.uint8)
    return np.diff(np.cumsum(steps, dtype=np.int64)[steps < 255], prepend=0)
