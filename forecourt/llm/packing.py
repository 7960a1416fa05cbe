"""Packing tokenised documents into training sequences of fixed length.

Documents become runs of token ids; a run longer than a sequence is cut into
full pieces and a rest.  Pieces are placed by best-fit decreasing: in order of
falling length, each goes to the open sequence with the least room that still
takes it.  A segment tree over remaining capacities finds that sequence in
logarithmic time.

Pieces are dealt at random over independent groups, so no task sees them all.
Only the last few sequences of a group stay partly filled, which for groups of
tens of thousands of documents is a few in ten thousand.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.plans.store import scratch_path

TOKENIZER = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP = 25_000
_CACHED_WORDS = 700_000


class WordTokenizer:
    """Token ids of texts, looked up word by word.

    The vocabulary's splitting rules never join text across a blank, tab or
    line break, so a text's ids are those of its words in a row; frequent
    words are encoded once.  Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {"": b""} | {m: self._encoded([m])[0] for m in (".", ",")}
        self.known: dict[str, bytes] = {}

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; none for a null or blank one."""
        known = self.known
        for text in texts:
            words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
            found = list(map(known.get, words))
            if None in found:
                if len(known) > _CACHED_WORDS:
                    known.clear()
                new = self._learn({w for w, f in zip(words, found, strict=True) if f is None})
                found = [new[w] if f is None else f for w, f in zip(words, found, strict=True)]
            yield b"".join(found)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encode new words.

        Words of letters alone are one unit to the splitting rules, and so are
        a final stop or comma after them; below U+0130 lower case never changes
        a word's length or composition.  Only such words share the work between
        spellings and are encoded in one go; any other is encoded as it stands.
        """
        known, plain, other = self.known, {}, []
        for word in words:
            mark = word[-1:] if word[-1:] in (".", ",") else ""
            letters = word[: len(word) - len(mark)]
            if letters.isalpha() and max(letters) < "\u0130":
                plain[word] = letters.lower(), mark
            else:
                other.append(word)
        new = dict(zip(other, self._encoded(other), strict=True))
        stems = list({stem for stem, _ in plain.values()}.difference(known))
        if stems:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
            data, cuts = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            known.update(zip(stems, [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)], strict=True))
        new.update((word, known[stem] + self.marks[mark]) for word, (stem, mark) in plain.items())
        known.update(new)
        return new

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False) if words else []
        return [np.array(e.ids, "<u4").tobytes() for e in found]


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _pieces(batches: Iterable[pa.RecordBatch], path: str, capacity: int, end: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, width = word_tokenizer(path), 4 * capacity
    last = np.array([end], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["input_ids"] * with_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
    for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
        rows: list[tuple] = []
        texts = (text.as_py() for text in batch.column(1))
        for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.ids(texts), strict=True):
            ids += last
            for k, at in enumerate(range(0, len(ids), width)):
                part = ids[at : at + width]
                rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


class OpenSequences:
    """Sequences that still have room, in a segment tree over their remaining capacities."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int:
        """The least remaining capacity of an open sequence that takes ``length``, or 0."""
        count, node = self.count, length + self.size
        while node and not count[node]:
            while node & 1:  # nothing to the right below the same parent
                node >>= 1
            node += node > 0
        while 0 < node < self.size:
            node = 2 * node + (not count[2 * node])
        return node - self.size if node else 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens."""
        room = self._tightest(length)
        if room:
            sequence = self.at[room].pop()
            self._change(room, -1)
        else:
            sequence, room = self.opened, self.capacity
            self.opened += 1
        if room > length:
            self.at[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self.capacity - room


def _placed(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Add sequence and offset to pieces that arrive in order of falling length."""
    sequences, first = OpenSequences(capacity), TaskContext.get().partitionId() << 33
    for batch in batches:
        places = [sequences.place(n) for n in batch.column("length").to_pylist()]
        more = [pa.array([first + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "sequence_id", "offset"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document with the sequence and the offset where it lies.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    and, when asked for, ``input_ids``, the piece's ids as little-endian
    unsigned 32-bit integers.  Each document's ids end
    with ``end_id``; a null or empty text is that id alone.  Documents longer
    than ``capacity`` are cut, others are whole.  Pieces of a sequence follow
    each other without a gap from offset 0.  Rows that repeat an id are packed
    like any others.
    """
    schema = PIECES + ", input_ids binary" * with_ids
    pieces = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        lambda b: _pieces(b, tokenizer_path, capacity, end_id, with_ids), schema
    )
    groups = -(-max(1, docs.count()) // GROUP)
    if with_ids:
        # Only lengths are needed for placing; the ids wait in storage and are joined on afterwards.
        path = scratch_path(docs.sparkSession, "token-ids")
        pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
        stored = docs.sparkSession.read.parquet(path)
        pieces, schema = stored.drop("input_ids"), PIECES + ", _piece long"
    dealt = pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))
    ordered = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    placed = ordered.mapInArrow(lambda b: _placed(b, capacity), schema + ", sequence_id long, offset long")
    return placed.join(stored.select("_piece", "input_ids"), "_piece").drop("_piece") if with_ids else placed
