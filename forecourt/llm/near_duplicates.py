"""Near-duplicate documents: a set-similarity join along chosen paths of minwise tokens.

A document is the set of its distinct word shingles.  Each set gets a vector
of minwise tokens (for each of many hash functions, its smallest shingle).
A tree node holds the documents that agree on the tokens at the positions
drawn for that node.  Small nodes are compared exhaustively; the documents of
a large one are compared with one pivot and then branch on to further drawn
positions.  Several independent trees bring the chance of missing a pair at
the similarity bound below one in a thousand.  Every candidate link is
confirmed on the full sets.

Identical sets are one member from the start, and a large node links its
members to a pivot, so a group of n copies costs about n comparisons and not
n squared.  Members of large nodes that are still in another component after
that are compared on their full sets with all members of a similar size; most
are copies with too many edits to be linked with any other.  These comparisons
are dealt into cells of a bounded size, which any number of tasks can share.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import components
from forecourt.llm.words import shingles, word_hashes
from forecourt.plans.store import cut_lineage

TOKENS = 128
#: Shingles on each side of a cell, the unit in which large groups are compared.
CELL = 1 << 18
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, (2, TOKENS), dtype=np.uint32)
_SKETCH = ("s0", "s1", "s2", "s3")


def minwise_tokens(shingle_set: np.ndarray) -> np.ndarray:
    """For each hash function, the smallest hash among the set's shingles.

    Hashes are scrambled in full: after the multiplication alone, the lowest
    bits of two shingles' hashes would agree for all functions or for none.
    """
    x = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    block = (1 << 17) // TOKENS
    for start in range(0, len(x), block):
        part = (x[start : start + block] ^ _SEEDS[0][:, None]) * (_SEEDS[1][:, None] | np.uint32(1))
        part ^= part >> np.uint32(16)
        part *= np.uint32(0x85EBCA6B)
        part ^= part >> np.uint32(13)
        part *= np.uint32(0xC2B2AE35)
        part ^= part >> np.uint32(16)
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _low_bits(tokens: np.ndarray) -> np.ndarray:
    """The two lowest bits of each row's tokens: for every 64 tokens one number for each of the two."""
    planes = np.packbits(np.stack([tokens & 1, tokens >> 1 & 1]).astype(bool), axis=2).view(np.int64)
    return np.ascontiguousarray(planes.transpose(1, 2, 0)).reshape(len(tokens), -1)


def _sketch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to the set's size, fingerprint, minwise tokens and their two lowest bits."""
    for batch in batches:
        counts, prints, tokens = [], [], []
        for text in batch.column(1):
            own = shingles(word_hashes(text.as_py()), size)
            counts.append(len(own))
            prints.append((int(own.sum()), int((own * own).sum() ^ np.uint64(len(own)))))
            tokens.append(minwise_tokens(own))
        matrix = np.array(tokens, np.uint32).reshape(-1, TOKENS)
        bits = _low_bits(matrix)
        low = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
        offsets = np.arange(0, matrix.size + 1, TOKENS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts, pa.int64()),
                *(pa.array(np.ascontiguousarray(low[:, k])) for k in (0, 1)),
                *(pa.array(np.ascontiguousarray(column)) for column in bits.T),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().view(np.int32))),
            ],
            names=["id", "n", "f1", "f2", *_SKETCH, "tokens"],
        )


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, sorted distinct shingle hashes), about a million hashes a batch."""
    for batch in batches:
        ids, sets, held = [], [], 0
        for row, text in enumerate(batch.column(1), 1):
            ids.append(batch.column(0)[row - 1])
            sets.append(shingles(word_hashes(text.as_py()), size).view(np.int64))
            held += len(sets[-1])
            if held > 1 << 20 or row == batch.num_rows:
                offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                own = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), own], names=["id", "own"])
                ids, sets, held = [], [], 0


def _agree(differing: F.Column, tokens: int, similarity: float) -> F.Column:
    """Whether two rows of token bits agree as often as those of sets that are as similar as asked for.

    Two bits of a token agree by chance in a quarter of the cases; the bound
    lies 3.3 standard deviations below the expected number for a pair that is
    just similar enough.
    """
    share = similarity + (1 - similarity) / 4
    least = int(tokens * share - 3.3 * (tokens * share * (1 - share)) ** 0.5)
    return differing <= tokens - least


def _differing(a: list[F.Column], b: list[F.Column]) -> F.Column:
    """The number of tokens whose bits differ, of 64 for each two columns."""
    x = [left.bitwiseXOR(right) for left, right in zip(a, b, strict=True)]
    return sum((F.bit_count(low.bitwiseOR(high)) for low, high in zip(x[::2], x[1::2], strict=True)), F.lit(0))


def _bits(member: str) -> list[F.Column]:
    return [F.col(f"{member}.{s}") for s in _SKETCH]


def _alike(a: str, b: str, similarity: float) -> F.Column:
    """Whether two sketched sets may be as similar as asked for, by sizes and by agreeing token bits."""
    low, high = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return _agree(_differing(_bits(a), _bits(b)), TOKENS, similarity) & (low >= high * F.lit(similarity))


def _candidates(nodes: DataFrame, small: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs to confirm from (node, member) rows, and the rows of the nodes that are not small."""
    shared = nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("member").alias("pivot")).where("size > 1")
    rows = cut_lineage(nodes.join(shared, "node"))
    large = rows.where(F.col("size") > small)
    listed = rows.where(F.col("size") <= small).groupBy("node").agg(F.sort_array(F.collect_list("member")).alias("m"))
    pairs = (
        listed.select("m", F.posexplode("m").alias("at", "x"))
        .select("x", F.explode(F.slice("m", F.col("at") + 2, F.lit(small))).alias("y"))
        .union(large.select("pivot", "member"))
    )
    return _links(pairs, "x", "y", similarity), large


def _links(pairs: DataFrame, x: str, y: str, similarity: float) -> DataFrame:
    return pairs.where(_alike(x, y, similarity)).select(
        F.least(f"{x}.id", f"{y}.id").alias("a"), F.greatest(f"{x}.id", f"{y}.id").alias("b")
    ).where("a < b")


def _branch(large: DataFrame, tokens: DataFrame, branches: int) -> DataFrame:
    """Send each row of a large node on to ``branches`` child nodes, by tokens at positions drawn for the node."""
    drawn = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS // branches)) + k * (TOKENS // branches) for k in range(branches)]
    child = [F.xxhash64("node", F.lit(k), F.get("tokens", p.cast("int"))) for k, p in enumerate(drawn)]
    return (
        large.select("node", "member", F.col("member.id").alias("id"))
        .join(tokens, "id")
        .select(F.explode(F.array(*child)).alias("node"), "member")
    )


def _confirmed(links: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The links whose full shingle sets are as similar as asked for."""
    links = cut_lineage(links.distinct())
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    own = cut_lineage(
        texts.join(ends, "id", "left_semi").mapInArrow(lambda b: _sets(b, size), "id long, own array<long>")
    )
    common = F.size(F.array_intersect("x", "y"))
    return (
        links.join(own.select(F.col("id").alias("a"), F.col("own").alias("x")), "a")
        .join(own.select(F.col("id").alias("b"), F.col("own").alias("y")), "b")
        .where(common >= F.lit(similarity) * (F.size("x") + F.size("y") - common))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.75,
    shingle_words: int = 5,
    trees: int = 4,
    branches: int = 2,
    levels: int = 3,
    small: int = 16,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``similarity``; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the document that stands for its component.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null id stay in the result, unlinked, with a null component
    and ``kept`` true.  Ids must be integers; rows that repeat an id count as
    one document for links and each return a row.

    ``trees * branches`` positions are drawn at the roots and ``branches`` in
    every further node; ``small`` is the size up to which a node is compared
    exhaustively and ``levels`` the number of times a large one branches.  A
    node whose members are so alike that its children would hold more pairs
    than it does stays whole.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    sets = cut_lineage(
        texts.mapInArrow(
            lambda b: _sketch(b, shingle_words),
            "id long, n long, f1 long, f2 long, s0 long, s1 long, s2 long, s3 long, tokens array<int>",
        )
    )
    known = sets.where("n > 0 and id is not null")
    roots = [F.xxhash64(F.lit(k), F.get("tokens", F.lit(k))) for k in range(trees * branches)]
    member = F.struct("id", "n", *_SKETCH).alias("member")
    groups = cut_lineage(
        known.groupBy("f1", "f2").agg(F.min(F.struct(member, F.array(*roots).alias("roots"))).alias("g"), F.count("*").alias("copies"))
    )
    same = (
        known.select("id", "f1", "f2")
        .join(groups.where("copies > 1").select("f1", "f2", F.col("g.member.id").alias("b")), ["f1", "f2"])
        .where("id > b")
        .select(F.col("id").alias("a"), "b")
    )
    nodes = groups.select(F.explode("g.roots").alias("node"), F.col("g.member").alias("member"))
    tokens = known.select("id", "tokens")
    links, unsettled = _candidates(nodes, small, similarity)
    for _ in range(levels):
        differing = F.avg(_differing(_bits("pivot"), _bits("member"))) / (TOKENS * 0.75)
        state = unsettled.groupBy("node").agg(
            F.bool_and(_alike("pivot", "member", similarity)).alias("even"), (1 - differing).alias("mean")
        )
        mixed = state.where(~F.col("even") & (F.col("mean") * branches < 1))
        mixed = cut_lineage(unsettled.join(mixed, "node", "left_semi"))
        if mixed.isEmpty():
            break
        found, large = _candidates(cut_lineage(_branch(mixed, tokens, branches)), small, similarity)
        unsettled = unsettled.join(mixed.select("node").distinct(), "node", "left_anti").union(large)
        links = links.union(found)
    sure = cut_lineage(_confirmed(links, texts, similarity, shingle_words).union(same))
    classes = cut_lineage(components(sure))
    if not unsettled.isEmpty():
        more = _across(unsettled, classes, texts, similarity, shingle_words)
        classes = cut_lineage(components(sure.union(more)))
    out = sets.select("id", "n").join(classes.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _cell_links(cell: pa.Table, similarity: float) -> pa.Table:
    """Links between the members that ask and the others of one cell, by the exact sizes of their common sets.

    Each asking member gets one link to every component it is linked with.
    Common shingles are counted for some million pairs of occurrences at a time.
    """
    sides = []
    for side in (cell.filter(cell["asks"]), cell.filter(pc.invert(cell["asks"]))):
        own = pa.concat_arrays(side["own"].chunks) if side.num_rows else pa.array([], pa.list_(pa.int64()))
        sides.append((side["id"].to_numpy(), side["component"].to_numpy(), own.value_lengths().to_numpy(), own.flatten().to_numpy()))
    (x_id, x_part, x_n, x_all), (y_id, y_part, y_n, y_all) = sides
    found = [np.empty((2, 0), np.int64)]
    if len(x_id) and len(y_id):
        order = np.argsort(x_all, kind="stable")
        owner = np.repeat(np.arange(len(x_id)), x_n)[order]
        values, first, times = np.unique(x_all[order], return_index=True, return_counts=True)
        at = np.minimum(np.searchsorted(values, y_all), len(values) - 1)
        hits = np.where(values[at] == y_all, times[at], 0)
        ends = np.cumsum(y_n)
        total = np.concatenate([[0], np.cumsum(hits)])
        width = max(len(x_id), int((total[ends] - total[ends - y_n]).max()))
        step = max(1, (1 << 22) // width)
        for low in range(0, len(y_id), step):
            high = min(low + step, len(y_id))
            part = slice(ends[low] - y_n[low], ends[high - 1])
            many = hits[part]
            place = np.repeat(first[at[part]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            row = np.repeat(np.repeat(np.arange(high - low), y_n[low:high]), many)
            common = np.bincount(row * len(x_id) + owner[place], minlength=(high - low) * len(x_id)).reshape(high - low, -1)
            alike = common >= similarity * (x_n[None, :] + y_n[low:high, None] - common)
            y, x = np.nonzero(alike & (x_part[None, :] != y_part[low:high, None]))
            _, one = np.unique(np.stack([x, y_part[low + y]]), axis=1, return_index=True)
            found.append(np.stack([x_id[x[one]], y_id[low + y[one]]]))
    links = np.concatenate(found, axis=1)
    return pa.table({"a": links.max(axis=0), "b": links.min(axis=0)})


def _across(large: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """Links between different components within the large nodes that are left, confirmed on full sets.

    Nodes that share members form one crowd.  In each crowd the members
    outside its most frequent component ask all members whose sets have a
    similar size; those inside it are connected already.  A crowd is dealt
    into cells of a bounded number of shingles, so no task holds it whole.
    """
    crowds = components(large.select("member.id", F.col("pivot.id").alias("pivot"))).toDF("id", "crowd")
    members = crowds.join(classes.toDF("id", "component"), "id", "left")
    members = cut_lineage(members.withColumn("component", F.coalesce("component", "id")))
    counts = members.groupBy("crowd", "component").count()
    main = counts.groupBy("crowd").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    members = members.join(main.where("parts > 1"), "crowd").withColumn("asks", F.col("component") != F.col("main"))
    members = cut_lineage(members.select("id", "crowd", "component", "asks"))
    own = texts.join(members, "id", "left_semi").mapInArrow(lambda b: _sets(b, size), "id long, own array<long>")
    # sets that are similar enough lie in the same or in neighbouring bands of size
    band = F.floor(F.log(F.size("own").cast("double")) * (0.999 / -math.log(similarity))) if similarity < 1 else F.size("own")
    rows = cut_lineage(own.join(members, "id").withColumn("band", band.cast("long")))
    asking = rows.where("asks")
    asked = rows.withColumn("asks", F.lit(False)).withColumn("band", F.explode(F.array(*(F.col("band") + k for k in (-1, 0, 1)))))

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("crowd", "band").agg(F.ceil(F.sum(F.size("own")) / CELL).alias(name))

    deal = cut_lineage(blocks(asking, "columns").join(blocks(asked, "rows"), ["crowd", "band"]))

    def dealt(side: DataFrame, own_axis: str, other_axis: str) -> DataFrame:
        return side.join(deal, ["crowd", "band"]).select(
            "crowd",
            "band",
            F.pmod(F.xxhash64("id"), own_axis).alias(own_axis),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_axis) - 1)).alias(other_axis),
            "id",
            "component",
            "asks",
            "own",
        )

    cells = dealt(asking, "columns", "rows").unionByName(dealt(asked, "rows", "columns"))
    return cells.groupBy("crowd", "band", "columns", "rows").applyInArrow(lambda cell: _cell_links(cell, similarity), "a long, b long")
