"""Collocations against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt.llm import phrases
from forecourt.llm.phrases import collocations


def brute_force(rows, min_count, first):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= n[q]}
        found = []
        for p in frequent.keys() - covered:
            score, k = min((10**6 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:first], 1):
            out.add((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return out


def made_up_rows():
    draw = random.Random(5)
    names = ["the", "of", "a", "New", "new", "york", "YORK", "straße", "É", "é", "x y", "city", "hall", "old"]
    rows = []
    for k in range(300):
        words = draw.choices(names, range(len(names), 0, -1), k=draw.randint(0, 40))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!?", " \r"]) for w in words)
        rows.append((draw.choice(["en", "en", "fr", None]), text))
    return rows + [("en", None), ("en", ""), (None, " \t\n"), ("de", "never twice")] + [("fr", "the same row again")] * 12


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, 1, "x") for lang, t in rows], "text string, lang string, n long, phrase string").repartition(7)
    assert {tuple(r) for r in collocations(docs, first=25).collect()} == brute_force(rows, 10, 25)


def test_long_texts_are_counted_in_blocks(monkeypatch):
    """Runs that reach over the end of a block, or of a count that was given out, are counted once."""
    monkeypatch.setattr(phrases, "_BLOCK", 10)
    monkeypatch.setattr(phrases, "_TOKENS", 7)
    draw = random.Random(2)
    text = " ".join(draw.choices(["aa", "b", "cc.", "d", "ee"], k=400)).encode()
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en", "fr"], "text": [text.decode(), text.decode()]})
    got = Counter()
    for counts in phrases._counted([batch], 3):
        words, langs = counts.vocabulary()
        for numbers, n in counts.runs():
            for run, times in zip(numbers.T.tolist(), n.tolist(), strict=True):
                got[langs[run[0]], tuple(words[k] for k in run)] += times
    expected = Counter()
    for piece in text.split(b"."):
        words = piece.split()
        for size in (1, 2, 3):
            for k in range(len(words) - size + 1):
                expected.update([("en", tuple(words[k : k + size])), ("fr", tuple(words[k : k + size]))])
    assert got == expected


@pytest.mark.parametrize("count", [0, 1])
def test_nothing_frequent(spark, count):
    docs = spark.createDataFrame([("one row only", "en")] * count, "text string, lang string")
    assert collocations(docs).collect() == []


def test_runs_too_rare_overall_are_no_candidates():
    """Places 1 to 4 occur 6+3, 6+4, 5+0 and 4+6 times in two shards."""
    import pyarrow as pa

    shards = [([1, 2, 3, 4], [6, 6, 5, 4]), ([1, 2, 4], [3, 4, 6])]
    rows = [{"range": 0, "shard": k, "places": np.array(p, "<u2").tobytes(), "n": bytes(n)} for k, (p, n) in enumerate(shards)]
    (found,) = phrases._frequent_places([pa.RecordBatch.from_pylist(rows)], 5, 10)
    bits = np.unpackbits(np.frombuffer(found["bits"][0].as_py(), np.uint8))
    assert np.flatnonzero(bits).tolist() == [2, 4]
