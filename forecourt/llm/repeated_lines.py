"""Removing passages that earlier documents, or earlier lines, already hold.

A line ends at a line break or after a sentence; blank lines belong to the line
before them.  Each document becomes the sequence of its lines' hashes.  Runs of
lines leave fingerprints: long lines by themselves, and of the runs of three
lines, or of as many more as it takes to hold ten words, the window minima
(winnowing), so that any repeated passage of more than fifty words shares one.  A fingerprint
leads to the first document that has it; from there the match is extended line
by line both ways, and the later copy of the run is deleted.

Only DataFrame functions are used.  Texts move once, to meet the lines to
delete; everything else works on eight bytes a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.quality_rules import _bound
from forecourt.plans.store import cut_lineage

#: A line of so many words is a fingerprint of its own; a run has at least RUN lines and LEAST words.
LONG, LEAST, RUN = 15, 10, 3
#: How far a match is extended beyond a fingerprint; within a passage the next one is nearer.
REACH = 20
_NOT_BLANK = r"(?![^\S\n]*+(?:\n|\z))"
# The first look behind is quick and rules out most places.
_END = rf"(?<=[\n ])(?:(?<=\n)|(?<=[.!?] )){_NOT_BLANK}"


def _lines(text: Column) -> Column:
    """The text's lines with what ends them; joined, they are the text again."""
    return F.split(text, _END, -1)


def _hashes(lines: Column) -> Column:
    """Each line's hash, its lowest byte being the number of its words (255 for more)."""

    def bare(line: Column) -> Column:
        # Replacing one character at a time is faster than translate, which looks up every character of the line.
        for space in "\n\t\r":
            line = F.replace(line, F.lit(space), F.lit(" "))
        return F.trim(line)

    def hashed(line: Column) -> Column:
        spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
        words = F.when(line == "", 0).otherwise(spaces + 1)
        return F.xxhash64(line).bitwiseAND(F.lit(-256)).bitwiseOR(F.least(words, F.lit(255)).cast("long"))

    # Two passes, since a line is looked at several times once it is bare.
    return F.transform(F.transform(lines, bare), hashed)


def _words(line: Column) -> Column:
    return F.coalesce(line.bitwiseAND(F.lit(255)), F.lit(0))


def _run(lines: Column, i: Column) -> Column:
    """The fingerprint of the shortest run with enough lines and words that starts at ``i``; null if there is none.

    Every line but a blank first one has a word, so LEAST lines are enough.
    """
    parts = [F.get(lines, i + k) for k in range(LEAST)]
    enough = lambda n: parts[n - 1].isNotNull() & (sum(map(_words, parts[1:n]), _words(parts[0])) >= LEAST)
    return F.coalesce(*(F.when(enough(n), F.xxhash64(*parts[:n])) for n in range(RUN, LEAST + 1)))


def _marked_runs(lines: Column) -> Column:
    """For each place the fingerprint of its run, if it is the smallest of two neighbours, else null."""
    smallest = lambda r: F.transform(r, lambda h, i: F.when((h <= F.coalesce(F.get(r, i + 1), h)) | (h < F.coalesce(F.get(r, i - 1), h)), h))
    return _bound(F.transform(lines, lambda _, i: _run(lines, i)), smallest)


def _fingerprints(lines: Column, runs: Column) -> Column:
    """(place, hash, lines covered) of the long lines and of the marked runs."""
    struct = lambda i, h, n: F.struct(i.alias("at"), h.alias("mark"), F.lit(n).alias("span"))
    long = F.transform(lines, lambda x, i: struct(i, F.when(_words(x) >= LONG, x), 1))
    return F.filter(F.concat(long, F.transform(runs, lambda h, i: struct(i, h, RUN))), lambda m: m["mark"].isNotNull())


def _places(own: Column, first: Column, matches: Column) -> Column:
    """Places in ``own`` of the runs around ``matches`` that agree with ``first``.

    Matches at the same distance from their source follow one another within a
    passage, so each is extended only as far as its neighbour, which goes on
    from there.  A match whose own lines differ, as they do in another row that
    repeats the id, doesn't count.
    """
    differs = lambda i, shift: ~F.coalesce(F.get(own, i) == F.get(first, i - shift), F.lit(False))
    fields = lambda m: (m["at"] - m["start"], m["at"], m["at"] + m["span"])
    agrees = lambda shift, at, end: ~F.exists(F.sequence(at, end - 1), lambda i: differs(i, shift))

    def extended(real: Column, edge: Callable[[Column, Column], Column], by: int) -> Column:
        """Places from each match's edge on, in steps of ``by``."""
        edges = F.array_sort(F.transform(real, lambda m: F.struct(fields(m)[0].alias("shift"), edge(*fields(m)[1:]).alias("edge"))))

        def run(order: Column) -> Column:
            def places(m: Column, i: Column) -> Column:
                near = F.get(order, i + by)
                most = F.when(near["shift"] == m["shift"], F.least(F.abs(near["edge"] - m["edge"]), F.lit(REACH + 1))).otherwise(REACH + 1)
                stop = F.filter(F.sequence(F.lit(0), most), lambda k: (k == most) | differs(m["edge"] + (k + 1) * by, m["shift"]))
                return F.sequence(m["edge"], m["edge"] + F.get(stop, F.lit(0)) * by)

            return F.flatten(F.transform(order, places))

        return _bound(edges, run)

    def around(real: Column) -> Column:
        within = F.flatten(F.transform(real, lambda m: F.sequence(m["at"], m["at"] + m["span"] - 1)))
        return F.array_distinct(F.concat(within, extended(real, lambda at, end: at, -1), extended(real, lambda at, end: end - 1, 1)))

    return _bound(F.filter(matches, lambda m: agrees(*fields(m))), around)


def _version(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, version, gone``: per document with repeated passages, the places of the lines to delete.

    ``version`` is a checksum of the text, for rows that repeat an id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = rows.where("id is not null and text <> ''")
    both = lambda lines: F.struct(lines.alias("lines"), _marked_runs(lines).alias("runs"))
    hashed = cut_lineage(known.select("id", _version("text").alias("version"), _bound(_hashes(_lines(F.col("text"))), both).alias("kept")))
    marks = hashed.select("id", F.inline(_fingerprints(F.col("kept.lines"), F.col("kept.runs"))))
    hashed = hashed.select("id", "version", F.col("kept.lines").alias("lines"))
    firsts = marks.groupBy("mark").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
    firsts = cut_lineage(firsts.where("n > 1").select("mark", F.col("first.id").alias("first"), F.col("first.at").alias("start")))
    matches = (
        marks.join(firsts, "mark")
        .where("first <> id or start < at")
        .groupBy("id", "first")
        .agg(F.collect_list(F.struct("at", "start", "span")).alias("matches"))
    )
    source = hashed.select(F.col("id").alias("first"), F.col("lines").alias("source"))
    runs = matches.join(hashed, "id").join(source, "first").select(
        "id",
        "version",
        _places(F.col("lines"), F.col("source"), F.col("matches")).alias("gone"),
    )
    # Runs without places are left out after grouping; a condition on them would find all places a second time.
    return runs.groupBy("id", "version").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")).where(F.size("gone") > 0)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with later copies of repeated passages cut from the text.

    Adds ``lines_removed`` (replacing a column of that name).  The first copy,
    by id and place, always stays; a document that is one whole copy becomes
    an empty text.  Lines too short to be a passage stay, as do null and empty
    texts and rows with a null id.  Rows that repeat an id are each cut
    by their own text, and equal rows alike.
    """
    gone = repeated_lines(docs, id_col, text_col).select(F.col("id").alias("_repeats_of"), F.col("version").alias("_version"), F.col("gone").alias("_repeated"))
    lines = _lines(F.col(text_col))
    places = lambda x: F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_repeated"))
    rest = _bound(lines, lambda x: F.array_join(F.transform(places(x), lambda i: F.get(x, i)), ""))
    return (
        docs.join(gone, (F.col(id_col).cast("long") == F.col("_repeats_of")) & (_version(text_col) == F.col("_version")), "left")
        .withColumn(text_col, F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(rest))
        .withColumn("lines_removed", F.coalesce(F.size("_repeated"), F.lit(0)))
        .drop("_repeats_of", "_version", "_repeated")
    )
