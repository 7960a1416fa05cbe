"""Quality rules for documents, evaluated once and applied as often as needed.

Every rule is measured in one pass and leaves one bit in a document's ledger
entry.  A policy is a version's set of rules; applying one, or finding out what
each rule contributes, only looks at the stored bits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.words import WORD

WINDOW = 5
GAP = r"[\x20\x09-\x0D]+"

#: Rule names in the order of their bits, with the condition under which a document fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "digits": "10 * n_digits > 2 * word_chars",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars > 15 * n_words",
}

#: Rule sets by version; a document is kept when it fails none of them.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(hashes: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more."""

    def words_of(order: Column) -> Column:
        same = lambda e, i, by: F.coalesce(F.get(order, i + by)["h"] == e["h"], F.lit(False))
        at = F.sort_array(F.transform(F.filter(order, lambda e, i: same(e, i, -1) | same(e, i, 1)), lambda e: e["i"]))
        step = lambda p: F.transform(p, lambda v, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - v, F.lit(WINDOW))))
        return _bound(at, lambda p: F.aggregate(step(p), F.lit(0), lambda a, b: a + b))

    order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(order, words_of))


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that the array ``words`` holds more than once."""
    window = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
    )
    return _bound(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(_bound(window(w), _covered)))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failures``, a bit per rule of ``RULES``.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty and fails ``few_words``.  Rows that repeat are measured
    like any others.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    words = F.array_remove(F.split("text", GAP, -1), "")
    counted = rows.select(
        "doc_id",
        _bound(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("w"),
        _count(F.col("text"), " \t\n\x0b\f\r").alias("gaps"),
        F.length("text").alias("chars"),
        _count(F.col("text"), "#*$%&|<>").alias("n_symbols"),
        _count(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _count(F.col("text"), "0123456789").alias("n_digits"),
        _bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
    )
    measured = counted.select(
        "doc_id",
        F.col("w.n").cast("long").alias("n_words"),
        (F.col("chars") - F.col("gaps")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        (F.col("l.n") - F.col("l.distinct")).cast("long").alias("n_dup_lines"),
        F.col("w.repeated").cast("long").alias("n_repeat_words"),
        F.col("n_capitals").cast("long"),
        F.col("n_digits").cast("long"),
        F.col("l.n").cast("long").alias("n_lines"),
    )
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(0) for k, fails in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_bits(rules: tuple[str, ...]) -> int:
    """The bits of a rule set."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger entry fails none of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(rules))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule does in each policy: ``policy, rule, failed, only_by_this_rule``.

    ``only_by_this_rule`` documents would be kept if the policy dropped the
    rule.  The ledger is first counted by its bits, so all policies and rules
    share one small aggregate.
    """
    counts = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    asked = [
        F.struct(F.lit(name).alias("policy"), F.lit(rule).alias("rule"), F.lit(policy_bits(rules)).alias("all"), F.lit(policy_bits((rule,))).alias("bit"))
        for name, rules in policies.items()
        for rule in rules
    ]
    rows = counts.select("failures", "n", F.inline(F.array(*asked)))
    failed = F.col("failures").bitwiseAND(F.col("all"))
    return rows.groupBy("policy", "rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(failed == F.col("bit"), F.col("n")).otherwise(0)).alias("only_by_this_rule"),
    )
