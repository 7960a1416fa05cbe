"""Padding-free packing: every token in one place, no gap, and the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from forecourt.llm.group_packing import fill_gaps, first_fit_decreasing, pack_in_groups
from forecourt.llm.packing import TOKENIZER, WordTokenizer


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_first_fit_decreasing_equals_search():
    draw = random.Random(3)
    lengths = [draw.randint(0, 150) for _ in range(300)]
    rests = sorted(((n % 64, d) for d, n in enumerate(lengths) if n % 64), key=lambda r: (-r[0], r[1]))
    bins: list[list[int]] = []
    for n, d in rests:
        room = next((b for b in bins if sum(lengths[x] % 64 for x in b) + n <= 64), None)
        if room is None:
            bins.append([d])
        else:
            room.append(d)
    got = first_fit_decreasing(lengths, 64)
    assert [[d for d, _, _ in s] for s in got[sum(n // 64 for n in lengths) :]] == bins


@pytest.mark.parametrize("lengths", [[], [1], [64], [65, 63], [3, 64, 200, 17, 17], [1] * 100, [40] * 9])
def test_no_padding(lengths):
    sequences = fill_gaps(first_fit_decreasing(lengths, 64), 64)
    sizes = [sum(n for _, _, n in s) for s in sequences]
    short = [s for s in sizes if s < 64]
    assert all(s & (s - 1) == 0 for s in sizes) and len(short) == len(set(short)) and sum(sizes) == sum(lengths)
    tokens = sorted((d, t) for s in sequences for d, at, n in s for t in range(at, at + n))
    assert tokens == [(d, t) for d, n in enumerate(lengths) for t in range(n)]


def test_round_trip(spark, path):
    texts = {1: "It's a TEST, 12 times. " * 300, 2: None, 3: "", 4: " \n", 5: "TİTİ. İ, <|ENDOFTEXT|> straße ÉCOLE", 6: "word " * 50, None: "no id"}
    docs = spark.createDataFrame([(t, i, 7) for i, t in texts.items()] + [("word " * 50, 6, 7)], "text string, doc_id long, length long")
    rows = pack_in_groups(docs, path, capacity=64, group_bytes=2000).collect()
    plain = WordTokenizer(path).tokenizer
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.array(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for spans in places.values():
        ends = [0, *(o + n for o, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] in (1, 2, 4, 8, 16, 32, 64)
    for doc, spans in pieces.items():
        copies = 2 if doc == 6 else 1
        tokens = sorted(t for at, n in spans for t in range(at, at + n))
        assert tokens == sorted(list(range(max(tokens) + 1)) * copies)


def test_no_documents(spark, path):
    assert pack_in_groups(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_word_by_word_ids_are_the_tokenizers(path):
    """Texts of awkward characters, drawn at random, get the ids that the plain tokenizer gives."""
    draw = random.Random(1)
    signs = "abcXYZéÉİıſßẞµªǅ'.,<|>0123 \n\t\ŕ​KΣς한漢-_sTre"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(2000)]
    texts += ["a<|endoftext|>b <|ENDOFTEXT|>.", "TİTİ. İ, it's IT'S 's 'S", None]
    words = WordTokenizer(path)
    for text, ids in zip(texts, words.ids(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids
