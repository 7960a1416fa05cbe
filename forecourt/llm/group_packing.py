"""Packing tokenised documents into sequences with no padding, few documents cut.

Documents are dealt at random over groups that fit a task.  Within a group
they are placed by first-fit decreasing: in order of falling length, each goes
to the first sequence with room for it, which a tournament tree over the
sequences' remaining capacities finds in logarithmic time.  What room is left
then takes parts of the last, emptiest sequences, and the rest becomes short
sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.packing import word_tokenizer

COLUMNS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Text in a group, in bytes; its ids take about one and a half times as much memory.
GROUP_BYTES = 8 << 20

Piece = tuple[int, int, int]  # document, start, length


class FirstFit:
    """Sequences in order, in a tournament tree that holds the most room below each node."""

    def __init__(self, capacity: int, most: int):
        self.capacity = capacity
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Put ``length`` tokens into the first sequence that takes them; return its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence = node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
        return sequence


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Place documents in sequences of ``capacity`` tokens; only longer ones are cut, into full pieces and a rest."""
    full = [[(d, at, capacity)] for d, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, d) for d, n in enumerate(lengths) if n % capacity), key=lambda r: (-r[0], r[1]))
    tree, shared = FirstFit(capacity, len(rests)), []
    for n, d in rests:
        k = tree.place(n)
        if k == len(shared):
            shared.append([])
        shared[k].append((d, lengths[d] - n, n))
    return full + shared


def fill_gaps(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Fill the room left in each sequence from the last ones; the rest goes to sequences of 2**k tokens."""
    room = [capacity - sum(n for _, _, n in s) for s in sequences]
    taker, giver = 0, len(sequences) - 1
    while taker < giver:
        if not room[taker]:
            taker += 1
        elif not sequences[giver]:
            giver -= 1
        else:
            d, at, n = sequences[giver].pop()
            part = min(n, room[taker])
            if part < n:
                sequences[giver].append((d, at, n - part))
            sequences[taker].append((d, at + n - part, part))
            room[taker] -= part
            room[giver] += part
    whole = [s for s, r in zip(sequences, room, strict=True) if not r]
    return whole + [s for s, r in zip(sequences, room, strict=True) if 0 < r < capacity for s in _powers_of_two(s)]


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    left, rest = sum(n for _, _, n in pieces), pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        taken = []
        while room:
            d, at, n = rest.pop()
            part = min(n, room)
            taken.append((d, at, part))
            if part < n:
                rest.append((d, at + part, n - part))
            room -= part
        yield taken
        left -= size


def _pack(batches: Iterable[pa.RecordBatch], path: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    """Encode and pack one group, a whole partition."""
    tokenizer, last = word_tokenizer(path), np.array([end], "<u4").tobytes()
    doc_ids: list[int | None] = []
    ids: list[bytes] = []
    for batch in batches:
        doc_ids += batch.column(0).to_pylist()
        ids += [found + last for found in tokenizer.ids(text.as_py() for text in batch.column(1))]
    lengths = [len(i) // 4 for i in ids]
    first = TaskContext.get().partitionId() << 33
    rows = []
    for k, sequence in enumerate(fill_gaps(first_fit_decreasing(lengths, capacity), capacity)):
        offset = 0
        for d, at, n in sequence:
            rows.append((doc_ids[d], at, n, zlib.crc32(memoryview(ids[d])[4 * at : 4 * (at + n)]), lengths[d], first + k, offset))
            offset += n
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    for k in range(0, len(rows), 10_000):
        columns = zip(*rows[k : k + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_in_groups(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    group_bytes: int = GROUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document with the sequence and the offset where it lies.

    ``length`` tokens of the document, from ``start`` on, lie at ``offset`` of
    sequence ``sequence_id``; ``ids_crc32`` is the checksum of their ids as
    little-endian unsigned 32-bit integers, ``doc_tokens`` the document's
    length.  ``capacity`` is a power of two.  Every sequence holds ``capacity``
    tokens, but for at most one shorter one of each smaller power of two in a group.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone.  Documents longer than ``capacity`` are cut, and about one more for
    each sequence that first fit leaves with room.  Rows that repeat an id,
    or lack one, are packed like any others.  A text is encoded in one task,
    however long it is.  Without documents there are no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows are dealt one by one from a shuffled order, so copies of a row spread too.
    groups = texts.repartition(-(-size // group_bytes) or 1)
    return groups.mapInArrow(lambda batches: _pack(batches, tokenizer_path, capacity, end_id), COLUMNS)
