"""Finding benchmark items in documents, with up to a given share of edits.

Two texts within k edits share at least ``length + 1 - q * (k + 1)`` character
q-grams, all near one diagonal (place in the document less place in the item).
So shared q-grams are counted in overlapping bands of diagonals; only regions
that reach that number are aligned, and reported if the alignment stays within
the budget.  No match is lost by the counting.

Documents stay where they are.  The benchmark's q-gram index goes to the tasks
in slices of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.alignment import align
from forecourt.llm.words import mix

Q = 8
#: Share of an item's characters that may be edited.
EDITS = 0.08
#: Characters of benchmark text in one index.
SLICE = 1 << 24
#: Shared q-grams listed at a time.
HITS = 1 << 20
_BITS = 22
_BLOCK = 1 << 20
_SPAN = 1 << 40


def characters(text: str) -> np.ndarray:
    """Code points with ``A-Z`` in lower case and every ASCII white-space character as a blank."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes[(codes >= 65) & (codes <= 90)] += 32
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def _grams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    if len(codes) < q:
        return np.empty(0, np.uint64)
    values, h = codes.astype(np.uint64) + np.uint64(1), np.uint64(0)
    for k in range(q):
        h = h * np.uint64(0x9E3779B97F4A7C15) + values[k : len(codes) - q + 1 + k]
    return mix(h)


@dataclass(frozen=True)
class Index:
    """A slice of the benchmark: its items and where each q-gram occurs in them."""

    ids: np.ndarray
    items: list[np.ndarray]
    budget: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    at: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def build_index(rows: list[tuple[int, str | None]]) -> Index | None:
    """Index benchmark items (id, text); null and blank texts identify nothing.

    Items shorter than two q-grams are kept apart by length, as hashes of the
    whole item.
    """
    named = [(i, characters(t)) for i, t in rows if i is not None and t and t.strip()]
    kept = [(i, codes) for i, codes in named if len(codes) >= 2 * Q]
    by_size: dict[int, list[tuple[int, int]]] = {}
    for i, codes in named:
        if len(codes) < 2 * Q:
            by_size.setdefault(len(codes), []).append((int(_grams(codes, len(codes))[0]), i))
    short = {n: (np.array([h for h, _ in sorted(r)], np.uint64), np.array([i for _, i in sorted(r)])) for n, r in by_size.items()}
    if not named:
        return None
    items = [codes for _, codes in kept]
    if not items:
        none = np.empty(0, np.int64)
        return Index(none, items, none, none, none.astype(np.uint64), none, none, short)
    grams = [_grams(codes) for codes in items]
    lengths = np.array([len(c) for c in items])
    budget = np.minimum((EDITS * lengths).astype(np.int64), (lengths - Q) // Q)
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    at = np.concatenate([np.arange(len(g)) for g in grams])
    return Index(np.array([i for i, _ in kept]), items, budget, lengths + 1 - Q * (budget + 1), every[order], item[order], at[order], short)


def _diagonals(codes: np.ndarray, index: Index, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, diagonal, shared q-grams) of every diagonal that has any.

    Shared q-grams are listed about HITS at a time, so a text and an item that
    repeat one character over and over take no more memory than others.
    """
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, max(1, len(codes) - Q + 1), _BLOCK):
        grams = _grams(codes[start : start + _BLOCK + Q - 1])
        places = np.flatnonzero(seen[grams >> np.uint64(64 - _BITS)])
        lows = np.searchsorted(index.grams, grams[places])
        often = np.searchsorted(index.grams, grams[places], "right") - lows
        parts = np.flatnonzero(np.diff(np.cumsum(often) // HITS)) + 1
        for at, low, times in zip(np.split(places, parts), np.split(lows, parts), np.split(often, parts), strict=True):
            hit = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            key, count = np.unique(index.item[hit] * _SPAN + np.repeat(at, times) + start - index.at[hit] + (_SPAN >> 1), return_counts=True)
            keys.append(key)
            counts.append(count)
    key, same = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(same, np.concatenate(counts), len(key)).astype(np.int64)
    return key // _SPAN, key % _SPAN - (_SPAN >> 1), total


def _regions(codes: np.ndarray, index: Index, seen: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(item, first diagonal, width, most frequent diagonal) of the bands with enough shared q-grams."""
    item, diagonal, count = _diagonals(codes, index, seen)
    needed = index.needed
    enough = (np.bincount(item, count, len(needed)) >= needed)[item]  # most items fall short on all diagonals together
    item, diagonal, count = item[enough], diagonal[enough], count[enough]
    if not len(item):
        return
    band = np.floor_divide(diagonal, index.budget[item] + 1)  # bands are two halves wide and start every half
    keys, same = np.unique(np.concatenate([item * _SPAN + band, item * _SPAN + band - 1]) + (_SPAN >> 1), return_inverse=True)
    places = item * _SPAN + diagonal
    full = np.bincount(same, np.concatenate([count, count])) >= needed[keys // _SPAN]
    for key in keys[full]:
        which = int(key // _SPAN)
        half = int(index.budget[which]) + 1
        first = (int(key % _SPAN) - (_SPAN >> 1)) * half
        low, high = np.searchsorted(places, np.array([first, first + 2 * half]) + which * _SPAN)
        yield which, first, 2 * half, int(diagonal[low:high][count[low:high].argmax()])


def _short_matches(codes: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int]]:
    """Where a text holds the items that are too short for edits, letter by letter and as whole words."""
    for size, (grams, ids) in index.short.items():
        found = _grams(codes, size)
        low, high = np.searchsorted(grams, found), np.searchsorted(grams, found, "right")
        for at in np.flatnonzero(high > low):
            ends = [chr(c) for c in (*codes[max(at - 1, 0) : at], *codes[at + size : at + size + 1])]
            if not any(c.isalnum() for c in ends):
                yield from ((int(i), int(at), int(at) + size, 0) for i in ids[low[at] : high[at]])


def matches(text: str | None, index: Index, seen: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(item id, start, end, edits) of the benchmark items in a text, overlapping finds of an item as one."""
    codes = characters(text or "")
    best: list[tuple[int, int, int, int]] = []
    for which, first, width, main in _regions(codes, index, seen):
        item = index.items[which]
        if main >= 0 and np.array_equal(codes[main : main + len(item)], item):
            edits, start, end = 0, main, main + len(item)
        else:
            edits, start, end = align(item, codes, first, width)
        if edits <= index.budget[which]:
            best.append((int(index.ids[which]), start, end, edits))
    found: list[tuple[int, int, int, int]] = []
    for match in sorted(best, key=lambda m: (m[0], m[3], m[1])):
        if not any(match[0] == m[0] and match[1] < m[2] and m[1] < match[2] for m in found):
            found.append(match)
    return found


def _all_matches(text: str | None, index: Index, seen: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The matches of long items, then those of short ones."""
    return [*matches(text, index, seen), *(_short_matches(characters(text or ""), index) if index.short else ())]


def _seen(index: Index) -> np.ndarray:
    table = np.zeros(1 << _BITS, bool)
    table[index.grams >> np.uint64(64 - _BITS)] = True
    return table


def _indexes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Index]:
    """The benchmark in slices of about SLICE characters, each small enough for the driver and every task."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    slices = -(-size // SLICE)
    for k in range(slices):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k) if slices > 1 else rows
        index = build_index(sorted((r.id, r.text) for r in part.distinct().toLocalIterator() if r.id is not None))
        if index:
            yield index


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: every place where a document holds a benchmark item.

    Places are characters of the document, end exclusive.  Null and empty
    documents hold nothing; a document that repeats gets its rows each time.
    Items under 16 characters are found without edits and as whole words only.
    """
    schema = "doc_id long, item_id long, start long, `end` long, edits long"

    def scan(index: Index):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = _seen(index)
            for batch in batches:
                rows = [(i, *m) for i, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for m in _all_matches(t.as_py(), index, seen)]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "start", "end", "edits"])

        return run

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    out = docs.sparkSession.createDataFrame([], schema)
    for k, index in enumerate(_indexes(benchmark, item_col, item_text_col)):
        found = rows.mapInArrow(scan(index), schema)
        out = found if not k else out.union(found)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item.

    Items under 16 characters remove nothing: a few common words are no leak.
    """

    def clean(index: Index):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = _seen(index)
            for batch in batches:
                yield batch.filter(pa.array([not matches(t.as_py(), index, seen) for t in batch.column(text_col)], pa.bool_()))

        return run

    for index in _indexes(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
