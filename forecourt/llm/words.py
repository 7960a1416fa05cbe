"""Word hashes and word shingles of whole texts, computed with numpy inside Spark tasks.

A word is a run of characters other than ASCII white space.  Texts are read
as UTF-8 bytes, so folding ``A-Z`` leaves every other letter as it is.
"""

from __future__ import annotations

import re

import numpy as np

#: The same words as a regular expression for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

_GAP = re.compile(rb"[\x20\x09-\x0D]")
_BLOCK = 1 << 20
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_IS_WORD = (_BYTE_VALUES != 0).view(np.int8)
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of them."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 16, 2 * len(_powers[0]) if _powers else 0)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers


def _block_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = _IS_WORD[codes]
    starts = np.flatnonzero(np.diff(inside, prepend=np.int8(0)) == 1)
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(codes))
    sums = np.add.reduceat(_BYTE_VALUES[codes] * power[: len(codes)], starts)
    return mix(sums * inverse[starts])


def word_hashes(data: bytes | None, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order; none for a null or blank text.

    Long texts are hashed in blocks that end at white space, so memory stays
    bounded however long a text is.
    """
    if not data:
        return np.empty(0, np.uint64)
    if fold_case:
        data = data.lower()
    if len(data) <= _BLOCK:
        return _block_hashes(data)
    parts, start = [], 0
    while start < len(data):
        gap = _GAP.search(data, start + _BLOCK)
        end = gap.start() if gap else len(data)
        parts.append(_block_hashes(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k : len(words) - width + 1 + k] * _PLACE[k]
    return np.unique(mix(total + np.uint64(width)))
