"""Grouping the spelling variants of words: which frequent word is a rare one a slip of?

Two words are near when one inserted, deleted or replaced character turns one
into the other.  Near words are found with asymmetric signatures: a word gives
two disjoint chunks, each half as long as the word, and is compared with all
positional grams of that length of the other words.  One edit leaves a chunk
as it was and moves it by one place at most, so near words meet in a chunk.

Chunks that very many words share would compare those words pair by pair.
Words that meet there are matched by what is left of them without any one
character instead, which few other words have in common.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.plans.store import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Most comparisons made for one chunk before its words are matched without one character.
PAIRS = 2_000
_KEY = ["gram", "place"]


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per word of each text: ``doc_id`` and ``word``, with ``A-Z`` in lower case."""
    text = F.translate(F.col(text_col).cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def _chunks(words: DataFrame) -> DataFrame:
    """Both chunks of every word, at each place where another word may hold them."""
    half = F.expr("length(word) div 2")
    chunks = words.select("word", half.alias("_half"), F.explode(F.array(F.lit(0), half)).alias("_at"))
    shifted = chunks.select("word", F.expr("substring(word, _at + 1, _half)").alias("gram"), F.explode(F.expr("sequence(_at - 1, _at + 1)")).alias("place"))
    return shifted.where("place >= 0")


def _grams(words: DataFrame) -> DataFrame:
    """All positional grams of every word as long as the chunks of words of about its length."""
    sizes = F.expr("array_distinct(array((length(word) - 1) div 2, length(word) div 2, (length(word) + 1) div 2))")
    sized = words.select("word", "n", F.explode(sizes).alias("_size"))
    placed = sized.select("*", F.explode(F.expr("sequence(0, length(word) - _size)")).alias("place"))
    return placed.select("word", "n", "place", F.expr("substring(word, place + 1, _size)").alias("gram"))


def _without_one(words: DataFrame) -> DataFrame:
    """Every word as it is and without each one of its characters."""
    shorter = F.expr("transform(sequence(1, length(word)), i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))")
    return words.select("*", F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("rest"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words, both ways round: ``word``, ``near`` and ``near_n``, the latter's ``n``.

    ``words`` has distinct ``word`` values of two or more characters, and ``n``.
    """
    chunks, grams = _chunks(words), _grams(words)
    sizes = chunks.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_chunks")).join(grams.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_grams")), _KEY)
    sizes = cut_lineage(sizes.select(*_KEY, (F.col("_chunks") * F.col("_grams") > PAIRS).alias("_many")))
    few, many = sizes.where("not _many").select(*_KEY), sizes.where("_many").select(*_KEY)

    other = grams.withColumnRenamed("word", "near").withColumnRenamed("n", "near_n")
    met = chunks.join(few, _KEY).join(other, _KEY).select("word", "near", "near_n")

    givers = words.join(chunks.join(many, _KEY, "left_semi").select("word").distinct(), "word", "left_semi")
    takers = words.join(grams.join(many, _KEY, "left_semi").select("word").distinct(), "word", "left_semi")
    others = _without_one(takers).select(F.col("word").alias("near"), F.col("n").alias("near_n"), "rest")
    met = met.unionByName(_without_one(givers.select("word")).join(others, "rest").select("word", "near", "near_n"))
    return met.where((F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.

    Occurrences at least double with every form, so a chain is short; each
    round doubles the steps taken.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every word with the more frequent word that it is probably a variant of.

    ``words`` has one row per occurrence in a column ``word``; repeated rows
    count each time, null words not at all, and other columns are ignored.
    Words with fewer than ``min_length`` characters or ``min_count``
    occurrences are left out.  Without words there are no rows.

    ``form`` is the near word with most occurrences (of several, the first in
    character order), if it has at least ``times`` as many, else null; ``root``
    is where following forms ends, the word itself without one.  ``n`` and
    ``form_n`` count occurrences, ``n_near`` near words.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need at least four characters, and forms at least twice the occurrences")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = cut_lineage(counted.where(F.col("n") >= min_count))
    best = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = cut_lineage(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
