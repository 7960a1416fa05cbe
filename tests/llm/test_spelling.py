"""Spelling variants against brute force, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from forecourt.llm import spelling
from forecourt.llm.spelling import spelling_variants, text_words


def edits(word):
    letters = "abcdeé"
    for k in range(len(word) + 1):
        yield from (word[:k] + c + word[k:] for c in letters)
        if k < len(word):
            yield word[:k] + word[k + 1 :]
            yield from (word[:k] + c + word[k + 1 :] for c in letters)


def brute_force(words):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 5).items() if c >= 3}
    near = {w: set(edits(w)) & n.keys() - {w} for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("pairs", [spelling.PAIRS, 0, 10**9])
def test_equals_brute_force(spark, monkeypatch, pairs):
    """However many comparisons a chunk may take, the same near words are found."""
    monkeypatch.setattr(spelling, "PAIRS", pairs)
    draw = random.Random(9)
    words = ["aaaaa"] * 60 + ["aaaaab"] * 20 + ["aaaabb"] * 7 + ["aaabbb"] * 3 + [None, "", "ab", "abcd"] * 4
    for _ in range(400):
        words += ["".join(draw.choices("abcdeé", (9, 4, 2, 1, 1, 1), k=draw.randint(3, 9)))] * draw.choice([1, 2, 3, 4, 6, 9, 20])
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == brute_force(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ, Straße2x"), (None, "It"), (2, None), (3, " .1")], "doc_id long, text string")
    assert sorted(map(tuple, text_words(docs).where("doc_id is not null").collect())) == [(1, "it"), (1, "s"), (1, "straße"), (1, "x"), (1, "ÉtÉ")]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
