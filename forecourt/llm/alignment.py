"""Banded alignment of a pattern within a longer sequence."""

from __future__ import annotations

import numpy as np


def _ends(pattern: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Least edits of ``pattern`` against a part of ``text``, and where that part ends.

    Only alignments whose diagonals (place in text less place in pattern) lie
    in ``[first, first + width)`` count.  The part may start anywhere there.
    """
    far = len(pattern) + len(text) + 1
    steps = np.arange(width)
    row = np.where((first + steps >= 0) & (first + steps <= len(text)), 0, far)
    padded = np.full(len(pattern) + width + 1, -1, np.int64)
    low, high = max(0, first), min(len(text), first + len(padded))
    if high > low:
        padded[low - first : high - first] = text[low:high]
    for i, symbol in enumerate(pattern):
        same = row + (padded[i : i + width] != symbol)
        skipped = np.append(row[1:], far) + 1
        best = np.minimum(same, skipped)
        row = np.minimum.accumulate(best - steps) + steps
        at = i + 1 + first + steps
        row[(at < 0) | (at > len(text))] = far
    end = int(np.argmin(row))
    return int(row[end]), len(pattern) + first + end


def align(pattern: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best match of the whole ``pattern`` in ``text`` within a band of diagonals."""
    edits, end = _ends(pattern, text, first, width)
    if not edits:
        return 0, end - len(pattern), end
    _, length = _ends(pattern[::-1], text[max(0, end - len(pattern) - width) : end][::-1], -(edits + 1), 2 * edits + 3)
    return edits, max(0, end - length), end
