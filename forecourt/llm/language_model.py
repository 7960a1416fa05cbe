"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Counting runs in three rounds of Spark tasks, each summing sorted arrays of
keys: words, then pairs of neighbouring words, then what the pairs say about
each word as a context and as a continuation.  Every task first sums its own
part, so a frequent word or pair travels once per block of text and not once
per occurrence.  The sums lie as sorted arrays in shards below the shared
checkpoint folder; scoring tasks map those files into memory and search them.
No array is ever gathered in one task or on the driver, only the shards' sizes.

Tokens are a text's words, ``A-Z`` in lower case, and one end mark.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.words import mix, word_hashes
from forecourt.plans.store import cut_lineage, scratch_path

END = np.uint64(0x656E64)
BLOCK = 1 << 21
#: Contexts seen more often than this are spread over several shards.
HOT = 1 << 22
_PACKED = "kind int, shard int, keys binary, sums binary"
WORDS, PAIRS, CONTEXTS, CONTINUATIONS = range(4)
_WIDTH = {WORDS: 1, PAIRS: 1, CONTEXTS: 3, CONTINUATIONS: 1}


def _pack(values: np.ndarray) -> bytes:
    """Integers as byte planes, in which the many high zero bytes compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _summed(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the column sums of their rows."""
    if not len(keys):
        return keys, sums
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(sums[order], first, axis=0)


def _dealt(kind: int, keys: np.ndarray, sums: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """One row per shard with that shard's keys, as differences, and sums."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1
    rows = []
    for part in np.split(order, cuts) if len(order) else []:
        steps = np.diff(keys[part], prepend=np.uint64(0))
        rows.append((kind, int(shard[part[0]]), _pack(steps), _pack(sums[part].T.ravel())))
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["kind", "shard", "keys", "sums"]
    )


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if values.size else b"")
    store.move(part, f"{path}/{name}")


@lru_cache(4096)
def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """An array of the model, mapped into memory; from storage that isn't mounted, by way of a local copy."""
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    path = f"{path}/{name}"
    if not store.get_file_info(path).size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryDirectory() as own:
        fs.copy_files(path, os.path.join(own, name), source_filesystem=store, destination_filesystem=fs.LocalFileSystem())
        return np.memmap(os.path.join(own, name), dtype, "r")  # stays mapped after the name is gone


def _merged(batches: Iterable[pa.RecordBatch], folder: str, after: Callable | None) -> Iterator[pa.RecordBatch]:
    """Sum the rows of each shard, write its arrays, and give its size and statistics.

    Rows arrive sorted by kind and shard.  ``after`` may turn a finished shard
    into packed rows for the next round instead.
    """

    def finish(kind: int, shard: int, held: list) -> Iterator[pa.RecordBatch]:
        width = _WIDTH[kind]
        keys = np.concatenate([np.cumsum(_unpack(k), dtype=np.uint64) for k, _ in held])
        keys, sums = _summed(keys, np.concatenate([_unpack(s).reshape(width, -1).T for _, s in held]))
        if kind == PAIRS:
            once = sums[:, 0] == 1
            _save(folder, f"{kind}-{shard}-once", keys[once])
            _save(folder, f"{kind}-{shard}", keys[~once])
            _save(folder, f"{kind}-{shard}-sums", sums[~once])
        else:
            _save(folder, f"{kind}-{shard}", keys)
            _save(folder, f"{kind}-{shard}-sums", sums)
        few = [int((sums[:, 0] == n).sum()) for n in (1, 2, 3, 4)]
        if after:
            yield from after(keys, sums, shard, few)
        else:
            yield pa.RecordBatch.from_pylist(
                [{"kind": kind, "shard": shard, "size": len(keys), "total": int(sums[:, 0].sum()), "few": few}], _SIZES
            )

    now, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if now != (row["kind"], row["shard"]):
                if held:
                    yield from finish(*now, held)
                now, held = (row["kind"], row["shard"]), []
            held.append((row["keys"], row["sums"]))
            if len(held) >= 64:  # sum early: memory follows the distinct keys
                width = _WIDTH[now[0]]
                keys = np.concatenate([np.cumsum(_unpack(k), dtype=np.uint64) for k, _ in held])
                keys, sums = _summed(keys, np.concatenate([_unpack(s).reshape(width, -1).T for _, s in held]))
                held = [(_pack(np.diff(keys, prepend=np.uint64(0))), _pack(sums.T.ravel()))]
    if held:
        yield from finish(*now, held)


_SIZES = pa.schema([("kind", pa.int32()), ("shard", pa.int32()), ("size", pa.int64()), ("total", pa.int64()), ("few", pa.list_(pa.int64()))])
_SIZES_DDL = "kind int, shard int, size long, total long, few array<long>"


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Texts in blocks of about two million tokens: ids, token hashes with end marks, and where each text ends."""
    ids, parts, held = [], [], 0
    for batch in batches:
        for row, text in enumerate(batch.column(1)):
            ids.append(batch.column(0)[row].as_py())
            parts.append(np.append(word_hashes(text.as_py()), END))
            held += len(parts[-1])
            if held >= BLOCK:
                yield ids, np.concatenate(parts), np.cumsum([len(p) for p in parts])
                ids, parts, held = [], [], 0
    if ids:
        yield ids, np.concatenate(parts), np.cumsum([len(p) for p in parts])


@dataclass(frozen=True)
class Model:
    """Where a model's arrays lie and the few numbers that describe them."""

    folder: str
    bits: int
    offsets: tuple[int, ...] = ()
    tokens: int = 0
    texts: int = 0
    discounts: tuple[tuple[float, ...], ...] = ((0.5, 0.5, 0.5),) * 2
    continuations: int = 0
    left_over: float = 1.0

    @property
    def shards(self) -> int:
        return 1 << self.bits

    @property
    def vocabulary(self) -> int:
        return self.offsets[-1]

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(63 - self.bits) >> np.uint64(1)).astype(np.int64)

    def find(self, kind: int, keys: np.ndarray, shard: np.ndarray, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
        """For keys grouped by shard: place in the shard's array (-1 if absent) and the sums there (0 if absent)."""
        place, sums = np.full(len(keys), -1, np.int64), np.zeros((len(keys), _WIDTH[kind]), np.uint64)
        cuts = np.flatnonzero(np.diff(shard)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(shard)], strict=True) if len(keys) else []:
            own = _mapped(self.folder, f"{kind}-{shard[a]}{suffix}", "<u8")
            if len(own):
                at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
                hit = own[at] == keys[a:b]
                place[a:b][hit] = at[hit]
                if not suffix:
                    values = _mapped(self.folder, f"{kind}-{shard[a]}-sums", "<u8").reshape(-1, _WIDTH[kind])
                    sums[a:b][hit] = values[at[hit]]
        return place, sums

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's number in the vocabulary (its size if unknown) and its count."""
        distinct, back = np.unique(hashes, return_inverse=True)
        shard = self.word_shard(distinct)
        place, counts = self.find(WORDS, distinct, shard)
        numbers = np.where(place >= 0, np.asarray(self.offsets)[shard] + place, self.vocabulary)
        return numbers.astype(np.uint64)[back], counts[:, 0].astype(np.int64)[back]

    def pairs(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Contexts, words, the contexts' counts and the words' counts; a text's first context is its start."""
        words, counts = self.words(hashes)
        starts = np.concatenate([[0], ends[:-1]])
        before, before_counts = np.roll(words, 1), np.roll(counts, 1)
        before[starts], before_counts[starts] = self.vocabulary + 1, self.texts
        return before, words, before_counts, counts

    def pair_keys(self, before: np.ndarray, words: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and shards of pairs; a context's pairs share a shard unless it is very frequent."""
        spread = np.where(seen > HOT, words % (seen // HOT + 1).astype(np.uint64), np.uint64(0))
        return before * np.uint64(self.vocabulary + 2) + words, (mix(before + (spread << np.uint64(40))) % np.uint64(self.shards)).astype(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for _, hashes, _ in _blocks(batches):
        keys, counts = np.unique(hashes, return_counts=True)
        yield _dealt(WORDS, keys, counts[:, None].astype(np.uint64), model.word_shard(keys))


def _count_pairs(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for _, hashes, ends in _blocks(batches):
        before, words, seen, _ = model.pairs(hashes, ends)
        keys, shard = model.pair_keys(before, words, seen)
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        yield _dealt(PAIRS, keys, counts[:, None].astype(np.uint64), shard[first])


def _uses(model: Model) -> Callable:
    """From a shard's finished pairs: per context the pairs seen once, twice and more often, per word its contexts."""

    def after(keys: np.ndarray, sums: np.ndarray, shard: int, few: list[int]) -> Iterator[pa.RecordBatch]:
        before, words = np.divmod(keys, np.uint64(model.vocabulary + 2))
        count = np.minimum(sums[:, 0], 3)
        by_count = np.stack([count == n for n in (1, 2, 3)], axis=1).astype(np.uint64)
        for kind, of, values in ((CONTEXTS, before, by_count), (CONTINUATIONS, words, np.ones((len(words), 1), np.uint64))):
            own, values = _summed(of, values)
            yield _dealt(kind, own, values, (mix(own) % np.uint64(model.shards)).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array([PAIRS], pa.int32()), pa.array([shard], pa.int32()), pa.array([np.array(few, "<u8").tobytes()]), pa.array([b""])],
            names=["kind", "shard", "keys", "sums"],
        )

    return after


def discounts(few: list[int]) -> tuple[float, ...]:
    """The three discounts of modified Kneser-Ney from how many items have counts 1 to 4.

    Where a small corpus leaves one undefined or out of range, half of a count is taken off.
    """
    n1, n2, n3, n4 = few
    if not (n1 and n2 and n3):
        return (0.5, 0.5, 0.5)
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(d if 0 < d < k else 0.5 for k, d in enumerate(found, 1))


def train(texts: DataFrame) -> Model:
    """Count the model over all rows of ``texts`` (id, text) and store it below the checkpoint folder."""
    spark = texts.sparkSession
    folder = scratch_path(spark, "language-model")
    model = Model(folder, max(2, (4 * texts.rdd.getNumPartitions() - 1).bit_length()))

    def round_of(packed: DataFrame, after: Callable | None, schema: str) -> DataFrame:
        dealt = packed.repartition(model.shards, "kind", "shard").sortWithinPartitions("kind", "shard")
        return cut_lineage(dealt.mapInArrow(lambda b: _merged(b, folder, after), schema))

    counting = model
    sizes = round_of(texts.mapInArrow(lambda b: _count_words(b, counting), _PACKED), None, _SIZES_DDL).collect()
    by_shard = {r.shard: r["size"] for r in sizes}
    lengths = [by_shard.get(s, 0) for s in range(model.shards)]
    named = replace(model, offsets=(0, *np.cumsum(lengths).tolist()), tokens=sum(r.total for r in sizes), texts=texts.count())
    uses = round_of(texts.mapInArrow(lambda b: _count_pairs(b, named), _PACKED), _uses(named), _PACKED)
    few = np.zeros(4, np.int64)
    for row in uses.where(F.col("kind") == PAIRS).select("keys").toLocalIterator():
        few += np.frombuffer(row["keys"], "<i8")
    sizes = round_of(uses.where(F.col("kind") != PAIRS), None, _SIZES_DDL).collect()
    follow = [r for r in sizes if r.kind == CONTINUATIONS]
    word_few = np.sum([r.few for r in follow] or [[0] * 4], axis=0)
    single, total = discounts(word_few.tolist()), sum(r.total for r in follow)
    more = named.vocabulary - int(word_few[:2].sum())
    taken = single[0] * word_few[0] + single[1] * word_few[1] + single[2] * more
    return replace(
        named,
        discounts=(single, discounts(few.tolist())),
        continuations=total,
        left_over=float(taken) / total if total else 1.0,
    )


def _probabilities(model: Model, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability after the one before it, and its count in the training texts."""
    before, words, seen, counts = model.pairs(hashes, ends)

    def looked_up(kind: int, of: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(of, return_inverse=True)
        shard = (mix(distinct) % np.uint64(model.shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        sums = np.empty((len(distinct), _WIDTH[kind]), np.uint64)
        sums[order] = model.find(kind, distinct[order], shard[order])[1]
        return sums.astype(np.float64)[back]

    single, double = (np.array([0.0, *d]) for d in model.discounts)
    contexts = looked_up(CONTINUATIONS, words)[:, 0]
    share = np.maximum(contexts - single[np.minimum(contexts, 3).astype(int)], 0) / max(1, model.continuations)
    lower = share + model.left_over / (model.vocabulary + 1)

    keys, shard = model.pair_keys(before, words, seen)
    order = np.lexsort((keys, shard))
    once, _ = model.find(PAIRS, keys[order], shard[order], "-once")
    _, more = model.find(PAIRS, keys[order], shard[order])
    together = np.empty(len(keys))
    together[order] = np.where(once >= 0, 1, more[:, 0].astype(np.float64))
    gap = looked_up(CONTEXTS, before) @ double[1:]
    known, total = seen > 0, np.maximum(seen, 1)
    higher = (np.maximum(together - double[np.minimum(together, 3).astype(int)], 0) + gap * lower) / total
    return np.where(known, higher, lower), counts


def _score(batches: Iterable[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for ids, hashes, ends in _blocks(batches):
        chance, counts = _probabilities(model, hashes, ends)
        base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        starts = np.concatenate([[0], ends[:-1]])
        columns = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, np.log10(chance))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(ends - starts), *map(pa.array, columns)],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )


def score(texts: DataFrame, model: Model) -> DataFrame:
    """Log probabilities (base 10) of whole texts: ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the model's, ``base_score`` that of single words with half a
    count added to each; a text's perplexity is ``10 ** (-score / n_tokens)``.
    A null or empty text is its end mark alone.  Unknown words share what the
    discounts leave over.
    """
    return texts.mapInArrow(
        lambda b: _score(b, model), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def language_model_scores(
    docs: DataFrame, training: F.Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Train on the rows for which ``training`` holds, then score every row.

    Adds ``train_tokens``, the number of tokens counted, to the columns of ``score``.
    """
    columns = F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    model = train(docs.where(training).select(*columns))
    return score(docs.select(*columns), model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
