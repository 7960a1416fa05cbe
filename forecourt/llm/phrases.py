"""Mining phrases whose words occur together far more often than by chance.

A phrase is a run of words between two marks of punctuation or line ends.
Most runs of a corpus occur once, so counting them all as text would shuffle
more than the corpus itself.  The tasks are therefore split into two shards:

1. Each shard counts all its runs, by a hash, and finds those with its
   proportional share of the wanted support.  A run that is frequent overall
   must be so in one shard at least.
2. The locally frequent runs of all shards together are the candidates, kept
   as one bit a hash in a map of fixed size.  Those that all shards together
   count too rarely are left out.
3. A second pass counts every candidate over all texts, as text, exactly.

Runs that share a hash with a frequent one are only counted in vain.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.words import mix, word_hashes
from forecourt.plans.store import cut_lineage

#: A word, or a character that ends a run of words.
TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]")
_GAP = re.compile(rb"[\x20\x09.,;:!?\x0A-\x0D]")
MARKS = rb".,;:!?" + bytes(range(10, 14))
UNKNOWN_LANGUAGE = "und"
SHARDS = 2
#: Bits of the candidate map: 32 MB, whatever the size of the corpus.
MAP_BITS = 28
RANGE_BITS = 12
#: A task's count of a run is given as this at most, enough for any local support up to it.
_MOST = 255
_BLOCK = 1_000_000
_TOKENS = 2_000_000
_WORDS = 1 << 20


class PhraseCounts:
    """Counts the runs of up to ``longest`` words of texts in several languages.

    Words get small numbers, so a run of up to three is one integer; runs are
    counted by sorting those.  Counts are given out, and forgotten, whenever
    the words or their occurrences become too many.
    """

    def __init__(self, longest: int):
        self.longest = longest
        self.end: list[bytes] = []  # the last words, with which a run may go on
        self.start_again("")

    def start_again(self, lang: str) -> None:
        self.next_number = count(1)
        self.numbers: dict[str, defaultdict[bytes, int]] = {}
        self.parts: list[np.ndarray] = []
        self.tokens = self.words = 0
        self.counted = len(self.end)
        self.add(lang, b" ".join(self.end))

    def _language(self, lang: str) -> defaultdict[bytes, int]:
        if lang not in self.numbers:
            self.numbers[lang] = defaultdict(self.next_number.__next__, dict.fromkeys((MARKS[k : k + 1] for k in range(len(MARKS))), 0))
        return self.numbers[lang]

    def add(self, lang: str, text: bytes) -> None:
        """Add a text, or the part of one that follows the last part."""
        numbers, tokens = self._language(lang), TOKEN.findall(text)
        before = len(numbers)
        found = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        self.parts.append(found)
        self.end = [*self.end, *tokens[-self.longest :]][-self.longest + 1 :] if self.longest > 1 else []
        self.tokens += len(found)
        self.words += len(numbers) - before

    def full(self) -> bool:
        return self.tokens > _TOKENS or self.words > _WORDS // 2

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(word numbers, occurrences) of the distinct runs of each length."""
        words = np.concatenate([*self.parts, np.zeros(1, np.int64)])
        key, inside = words, words > 0
        for size in range(1, self.longest + 1):
            if size > 1:
                key = key[:-1] << 20 | words[size - 1 :]
                inside = inside[:-1] & (words[size - 1 :] > 0)
            new = slice(max(0, self.counted - size + 1), None)
            found, n = np.unique(key[new][inside[new]], return_counts=True)
            shifts = 20 * np.arange(size - 1, -1, -1)[:, None]
            yield found >> shifts & (_WORDS - 1), n

    def vocabulary(self) -> tuple[list[bytes], list[str]]:
        """The word and the language behind each number."""
        words, langs = [b""], [""]
        order = sorted((n, w, lang) for lang, numbers in self.numbers.items() for w, n in numbers.items() if n)
        for _, word, lang in order:
            words.append(word)
            langs.append(lang)
        return words, langs


def _blocks(text: bytes) -> Iterator[bytes]:
    """A text in blocks that end between words."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _BLOCK)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def _counted(batches: Iterable[pa.RecordBatch], longest: int) -> Iterator[PhraseCounts]:
    """Counts over the texts of a task, given out whenever they become many and at the end."""
    counts = PhraseCounts(longest)
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for block in _blocks((text.as_py() or "").encode().lower()):
                counts.add(lang, block)
                if counts.full():
                    yield counts
                    counts.start_again(lang)
            counts.add(lang, b"\n")
    yield counts


def _places(numbers: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where runs stand in the candidate map."""
    total = np.zeros(numbers.shape[1], np.uint64)
    for k, column in enumerate(numbers):
        total += hashes[column] * np.uint64(2 * k + 3)
    return (mix(total) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _word_hashes(words: list[bytes], langs: list[str]) -> np.ndarray:
    language = {lang: word_hashes(b"_" + lang.encode().hex().encode())[0] for lang in set(langs)}
    return np.concatenate([np.zeros(1, np.uint64), word_hashes(b" ".join(words[1:]), fold_case=False)]) + np.array([language[x] for x in langs])


def _shard_counts(batches: Iterable[pa.RecordBatch], longest: int, shards: int) -> Iterator[pa.RecordBatch]:
    """All runs of a task by their place in the map: for each range of places, places and occurrences."""
    shard, width = TaskContext.get().partitionId() % shards, 1 << (MAP_BITS - RANGE_BITS)
    for counts in _counted(batches, longest):
        hashes = _word_hashes(*counts.vocabulary())
        for numbers, n in counts.runs():
            if not len(n):
                continue
            found = _places(numbers, hashes).astype(np.uint64) << np.uint64(16) | np.minimum(n, _MOST).astype(np.uint64)
            found.sort()
            places = (found >> np.uint64(16)).astype("<u4")
            starts = np.flatnonzero(np.diff(places, prepend=places[:1] + 1))
            n = np.minimum(np.add.reduceat(found & np.uint64(_MOST), starts), _MOST).astype(np.uint8)
            places = places[starts]
            cuts = np.searchsorted(places, np.arange(0, 2**MAP_BITS + 1, width))
            rows = [(r, shard, (places[a:b] % width).astype("<u2").tobytes(), n[a:b].tobytes()) for r, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["range", "shard", "places", "n"])


def _frequent_places(batches: Iterable[pa.RecordBatch], support: int, overall: int) -> Iterator[pa.RecordBatch]:
    """Bits of the places with local support and with enough occurrences overall, from rows in order of range and shard."""
    width = 1 << (MAP_BITS - RANGE_BITS)
    total, whole, bits, at = np.zeros(width, np.uint32), np.zeros(width, np.uint64), np.zeros(width, bool), (-1, -1)

    def ranges(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal at
        for r, shard, places, n in rows:
            if (r, shard) != at:
                np.logical_or(bits, total >= support, out=bits)
                np.add(whole, total, out=whole)
                total[:] = 0
                if r != at[0]:
                    if at[0] >= 0:
                        yield pa.RecordBatch.from_pydict({"range": pa.array([at[0]], pa.int32()), "bits": [np.packbits(bits & (whole >= overall)).tobytes()]})
                    bits[:] = False
                    whole[:] = 0
                at = r, shard
            total[np.frombuffer(places, "<u2")] += np.frombuffer(n, np.uint8)

    for batch in batches:
        yield from ranges(zip(*(c.to_pylist() for c in batch.columns), strict=True))
    yield from ranges([(-2, -2, b"", b"")])


def _candidate_counts(batches: Iterable[pa.RecordBatch], longest: int, candidates: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of the candidates in a task, and of all words of a language under the empty phrase."""
    for counts in _counted(batches, longest):
        words, langs = counts.vocabulary()
        hashes, text = _word_hashes(words, langs), pa.array(words, pa.binary()).cast(pa.string())
        names, codes = np.unique(np.array(langs, object), return_inverse=True)
        languages = pa.array(names.tolist(), pa.string())
        for size, (numbers, n) in enumerate(counts.runs(), start=1):
            if size == 1:
                totals = np.bincount(codes[numbers[0]], n, len(names)).astype(np.int64)
                yield _phrase_batch(languages, pa.array([""] * len(names)), totals)
            places = _places(numbers, hashes)
            chosen = np.flatnonzero(candidates[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1)
            for part in np.array_split(chosen, len(chosen) // 100_000 + 1):
                columns = [text.take(pa.array(numbers[k, part])) for k in range(size)]
                phrase = pc.binary_join_element_wise(*columns, " ") if size > 1 else columns[0]
                yield _phrase_batch(languages.take(pa.array(codes[numbers[0, part]])), phrase, n[part])


def _phrase_batch(lang: pa.Array, phrase: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, phrase, pa.array(n)], names=["lang", "phrase", "n"])


def frequent_phrases(texts: DataFrame, min_count: int, longest: int = 3, shards: int = SHARDS) -> DataFrame:
    """Every run of up to ``longest`` words with ``min_count`` occurrences in a language, counted exactly.

    ``texts`` has the columns ``lang`` and ``text``.  Returns ``lang, phrase,
    size, n``; a row of size 0 holds the language's number of words.
    """
    if not 1 <= longest <= 3:
        raise ValueError("phrases have one to three words")
    spark, support = texts.sparkSession, min(_MOST, -(-min_count // shards))
    local = texts.mapInArrow(lambda b: _shard_counts(b, longest, shards), "range int, shard int, places binary, n binary")
    ordered = local.repartition("range").sortWithinPartitions("range", "shard")
    frequent = ordered.mapInArrow(lambda b: _frequent_places(b, support, min(_MOST, min_count)), "range int, bits binary")
    # At most 2**MAP_BITS bits in all, however large the corpus is.
    bits = np.zeros((1 << RANGE_BITS, 1 << (MAP_BITS - RANGE_BITS - 3)), np.uint8)
    for r in frequent.toLocalIterator():
        bits[r["range"]] = np.frombuffer(r["bits"], np.uint8)
    candidates = spark.sparkContext.broadcast(bits.ravel())
    counts = texts.mapInArrow(lambda b: _candidate_counts(b, longest, candidates.value), "lang string, phrase string, n long")
    total = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return total.where((F.col("n") >= min_count) | (F.col("phrase") == "")).select("lang", "phrase", size.alias("size"), "n")


def _words(start: int | str, size: str) -> F.Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {size}), ' ')")


def collocations(
    docs: DataFrame,
    min_count: int = 10,
    longest: int = 3,
    first: int = 2000,
    cover_percent: int = 50,
    shards: int = SHARDS,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Each language's ``first`` best phrases of two to ``longest`` words.

    With ``a`` occurrences of a phrase, and ``l`` and ``r`` of its two parts,
    the score is ``a * a / (l * r)`` in millionths, rounded down, at the cut
    where that is lowest (the first such cut).  A phrase gives way to a longer
    one that holds it and has at least ``cover_percent`` of its occurrences.
    ``n`` is the number of words in the language; ``rank`` orders by score,
    occurrences and text.

    Words end at blanks and tabs, runs of words at ``.,;:!?`` and line ends;
    ``A-Z`` count as lower case.  A null or blank text holds no words, rows
    without a language form the language ``und``, repeated rows count each
    time, and very long texts are read in blocks.  Without frequent phrases
    there are no rows.  Other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = cut_lineage(frequent_phrases(texts, min_count, longest, shards))
    found = counted.where("size > 1").withColumnRenamed("n", "a")

    inner = [found.where(F.col("size") > size).select("lang", F.explode(F.array(*[
        _words(k, str(size)) for k in range(1, longest - size + 2)])).alias("phrase"), "a") for size in range(2, longest)]
    if inner:
        held = inner[0]
        for more in inner[1:]:
            held = held.unionByName(more)
        held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
        found = found.join(held, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a")))

    cuts = found.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("left", _words(1, "k")).withColumn("right", _words("k + 1", "size - k"))
    parts = counted.where((F.col("size") > 0) & (F.col("size") < longest))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals of 38 digits hold these products exactly; the quotient never exceeds a million.
    score = F.expr("cast((cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0))) as long)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each slice of a language first, so that no task orders a whole language.
    scored = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*best))
        scored = scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= first)
    sizes = counted.where("size = 0").select("lang", "n")
    return scored.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
