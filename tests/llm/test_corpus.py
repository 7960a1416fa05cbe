"""Corpus operators on small rows with nulls, blanks, ties and copies, against brute force."""

from __future__ import annotations

import base64
import itertools
import math
import os
import random
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import decontamination
from forecourt.llm import near_duplicates as near_duplicates_module
from forecourt.llm.alignment import align
from forecourt.llm.components import components
from forecourt.llm.decontamination import benchmark_matches, without_benchmark
from forecourt.llm.html_content import main_text, minimum_cut
from forecourt.llm.language_model import discounts, language_model_scores
from forecourt.llm.licenses import license_scan
from forecourt.llm.near_duplicates import TOKENS, minwise_tokens, near_duplicates
from forecourt.llm.packing import TOKENIZER, OpenSequences, pack_documents
from forecourt.llm.quality_rules import POLICIES, ablations, passes, quality_ledger
from forecourt.llm.repeated_lines import REACH, _places, repeated_lines, without_repeated_lines
from forecourt.llm.secret_scan import find_secrets, written
from forecourt.llm.toxicity import toxicity_scores, train, without_toxic

SCHEMA = "doc_id long, text string, id string, n long"


def words(seed: int, n: int) -> list[str]:
    """Made-up words; numbers draw them, so every seed gives another text."""
    return ["".join("abcdefghij"[int(d)] for d in str(x)) for x in np.random.default_rng(seed).integers(100, 99999, n)]


def sentences(seed: int, n: int = 12) -> str:
    w = words(seed, 10 * n)
    return " ".join(" ".join(w[k : k + 10]) + "." for k in range(0, len(w), 10))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, odd texts, a null id, and columns whose names operators use themselves."""
    base = sentences(1, 30)
    near = base.split()
    near[100] = "changed"
    texts = {1: base, 2: base, 3: " ".join(near), 4: sentences(2), 5: None, 6: "", 7: " \n\t", 8: "two words", 9: "two words", 10: "so " * 40, 11: sentences(3, 400)}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(None, sentences(4), None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_near_duplicates(docs):
    got = by_id(near_duplicates(docs), "component_id", "kept", "n_shingles")
    assert {i: g[0] for i, g in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, None: None}
    assert [i for i, g in got.items() if not g[1]] in ([2, 3, 9], [3, 2, 9]) or {i for i, g in got.items() if not g[1]} == {2, 3, 9}
    assert got[5][2] == got[7][2] == 0 and got[8][2] == got[10][2] == 1 and got[1][2] == 296


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("cell", [near_duplicates_module.CELL, 2000])
def test_near_duplicates_among_copies_with_many_edits(spark, monkeypatch, cell):
    """A large group of copies, many of them too changed to be linked with any other, in one cell and in many."""
    monkeypatch.setattr(near_duplicates_module, "CELL", cell)
    base, texts = words(40, 200), {}
    for k in range(120):
        own, drawn = list(base), np.random.default_rng(k)
        for at in drawn.integers(0, 200, k % 12):
            own[at] = f"edit{k}"
        texts[k] = own
    sets = {k: {tuple(w[i : i + 5]) for i in range(196)} for k, w in texts.items()}
    smallest = {k: k for k in sets}
    linked = [(a, b) for a in sets for b in sets if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = spark.createDataFrame([(k, " ".join(w), "x", 0) for k, w in texts.items()], SCHEMA)
    got = by_id(near_duplicates(rows), "component_id")
    assert {k: v[0] for k, v in got.items()} == smallest
    assert 10 < len(set(smallest.values())) < 110


def test_near_duplicates_of_short_texts(spark):
    """Pairs that share exactly three quarters of 4, 8 or 12 shingles."""
    texts = {}
    for k in range(600):
        shingles = 4 * (k % 3 + 1)
        own = words(1000 + k, shingles + 4)
        texts[2 * k], texts[2 * k + 1] = own, own[: len(own) - shingles // 4]
    rows = spark.createDataFrame([(k, " ".join(w), "x", 0) for k, w in texts.items()], SCHEMA)
    got = by_id(near_duplicates(rows), "component_id")
    assert [k for k in texts if got[k][0] != k - k % 2] == []


def test_low_bits_of_different_shingles_agree_by_chance():
    drawn = np.random.default_rng(6).integers(0, 2**63, (200, 2, 1), dtype=np.uint64)
    agreeing = [np.mean((minwise_tokens(a) ^ minwise_tokens(b)) & 3 == 0) for a, b in drawn]
    assert max(abs(share - 0.25) for share in agreeing) < 5 * (0.1875 / TOKENS) ** 0.5


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (5, 5), (None, 3)], "x long, y long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_components_join_links_of_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("forecourt.llm.components.PARTITION", 16)
    links = [(f"{k:02}", f"{(k + 10) % 60:02}") for k in range(60)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x string, y string")).collect()}
    assert found == {f"{k:02}": f"{k % 10:02}" for k in range(60)}


def test_few_links_are_connected_in_few_jobs(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)], "x long, y long")
    spark.sparkContext.setJobGroup("few links", "a chain")
    try:
        components(links).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few links")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 8


def test_packing_is_a_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = pack_documents(docs, path, capacity=64, with_ids=True).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    pieces: dict = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == 64 * r.piece and r.length == len(r.input_ids) // 4 and r.ids_crc32 == zlib.crc32(r.input_ids)
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + r.input_ids
    for r in docs.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(pieces[r.doc_id], "<u4").tolist() == ids
    filled: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64


def test_best_fit_takes_the_tightest_sequence():
    rng, tree, room = np.random.default_rng(5), OpenSequences(50), {}
    for length in sorted(rng.integers(1, 51, 400).tolist(), reverse=True):
        fits = [r for r in room.values() if r >= length]
        sequence, offset = tree.place(length)
        assert offset == 50 - (min(fits) if fits else 50)
        room[sequence] = 50 - offset - length


def test_repeated_passages_go_and_first_copies_stay(spark):
    passage, own = sentences(20, 6), [sentences(k, 5) for k in (21, 22, 23)]
    rows = [(3, f"{own[0]} {passage}"), (7, f"{passage} {own[1]}"), (8, own[2]), (9, own[2]), (10, None), (11, ""), (None, passage), (12, "Short. " * 5)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = by_id(without_repeated_lines(df), "text", "lines_removed")
    assert got[3] == (rows[0][1], 0) and got[7] == (own[1], 6)
    assert got[8] == (own[2], 0) and got[9] == ("", 5)
    assert got[10] == (None, 0) and got[11] == ("", 0) and got[None] == (passage, 0) and got[12] == ("Short. " * 5, 0)


@pytest.mark.parametrize("end", ["\n", "! ", "\n\n", " \n \n\n"])
def test_repeated_passages_of_short_lines_go(spark, end):
    passage, own = end.join(words(24, 90)) + end, [sentences(k, 3) for k in (25, 26, 27)]
    rows = [(1, f"{own[0]}\n{passage}"), (2, passage), (3, f"{own[1]}\n{passage}{own[2]}"), (4, end.join(words(24, 5)))]
    got = by_id(without_repeated_lines(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)), "text")
    assert got == {1: (rows[0][1],), 2: ("",), 3: (f"{own[1]}\n{own[2]}",), 4: (rows[3][1],)}


def test_quality_measurements(docs):
    ledger = quality_ledger(docs).cache()
    got = by_id(ledger, "n_words", "word_chars", "n_repeat_words", "n_dup_lines")
    for r in docs.collect():
        w = (r.text or "").split()
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        counts = Counter(runs)
        covered = {j for k, run in enumerate(runs) if counts[run] > 1 for j in range(k, k + 5)}
        assert got[r.doc_id] == (len(w), sum(map(len, w)), len(covered), 0)
    assert got[10][2] == 40
    kept = {r.doc_id for r in ledger.where(passes(POLICIES["v1"])).collect()}
    assert kept == {1, 2, 3, 4, 11, None}
    counts = {(r.policy, r.rule): (r.failed, r.only_by_this_rule) for r in ablations(ledger).collect()}
    assert counts["base", "few_words"] == (5, 5) and counts["base", "repeated_words"] == (1, 1)


def test_language_model_against_brute_force(docs):
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    got = by_id(language_model_scores(docs, training), "n_tokens", "n_known", "base_score", "score", "train_tokens")
    texts = {r.doc_id: [*(r.text or "").split(), None] for r in docs.collect()}
    trained = [w for i, w in texts.items() if i is not None and i % 3]
    single = Counter(t for w in trained for t in w)
    pairs = Counter(p for w in trained for p in zip(["<start>", *w[:-1]], w, strict=True))
    few = lambda counts: [sum(v == n for v in counts.values()) for n in (1, 2, 3, 4)]
    follows, total, size = Counter(w for _, w in pairs), sum(single.values()), len(single)
    high, low = discounts(few(pairs)), discounts(few(follows))
    left = sum(low[min(v, 3) - 1] for v in follows.values()) / len(pairs)

    def chance(before, word):
        lower = (follows[word] - low[min(follows[word], 3) - 1] if follows[word] else 0) / len(pairs) + left / (size + 1)
        after = {w: n for (b, w), n in pairs.items() if b == before}
        if not after:
            return lower
        gap = sum(high[min(n, 3) - 1] for n in after.values())
        n = after.get(word, 0)
        return ((n - high[min(n, 3) - 1] if n else 0) + gap * lower) / sum(after.values())

    for i in (3, 5, 8, 9, 10):
        w = texts[i]
        base = sum(math.log10((single[t] + 0.5) / (total + 0.5 * (size + 1))) for t in w)
        score = sum(math.log10(chance(b, t)) for b, t in zip(["<start>", *w[:-1]], w, strict=True))
        assert got[i][:2] == (len(w), sum(single[t] > 0 for t in w)) and got[i][4] == total
        assert got[i][2] == pytest.approx(base) and got[i][3] == pytest.approx(score)


def test_toxicity_learns_marked_words(spark):
    rows = [(k, " ".join([*words(k, 30), *(["nastyword"] if k % 4 == 0 else [])]), "x", 1) for k in range(400)] + [(900, None, "x", 1), (901, "", "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = train(df, spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)] + [(None, 1), (5000, 1)], "doc_id long, toxic int"))
    got = by_id(toxicity_scores(df, model), "score")
    assert all((got[k][0] >= 0.3) == (k % 4 == 0) for k in range(300, 400)) and 0 <= got[900][0] <= 1
    assert {r.doc_id for r in without_toxic(df, model).where("doc_id between 300 and 399").collect()} == {k for k in range(300, 400) if k % 4}


def test_benchmark_items_are_found_with_edits(spark):
    item = " ".join(words(50, 30))
    edited = item.replace("a", "", 3).upper()
    rows = [(1, f"xx {item} yy"), (2, f"{sentences(51, 2)} {edited}"), (3, sentences(52)), (4, None), (5, ""), (6, item[:60])]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    bench = spark.createDataFrame([(7, item), (8, None), (None, "text"), (9, "tiny")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits): (r.start, r.end) for r in benchmark_matches(df, bench).collect()}
    assert found.keys() == {(1, 7, 0), (2, 7, 3)} and found[1, 7, 0] == (3, 3 + len(item))
    assert sorted(r.doc_id for r in without_benchmark(df, bench).collect()) == [3, 4, 5, 6]
    assert benchmark_matches(df, bench.limit(0)).count() == 0 and without_benchmark(df, bench.limit(0)).count() == 6


def test_alignment_edits_equal_edit_distance():
    rng = np.random.default_rng(3)
    for _ in range(30):
        pattern, text = rng.integers(0, 3, 12), rng.integers(0, 3, 30)
        row = [0] * 31
        for i, p in enumerate(pattern, 1):
            last, row = row, [i]
            for j, t in enumerate(text, 1):
                row.append(min(last[j - 1] + (p != t), last[j] + 1, row[-1] + 1))
        assert align(pattern, text, -12, 43)[0] == min(row)


def test_license_notices(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    df = spark.createDataFrame([(1, f"{sentences(60, 2)}\n{notice}", "x", 1), (2, sentences(61), "x", 1), (3, None, "x", 1), (4, "", "x", 1)], SCHEMA)
    (found,) = license_scan(df).collect()
    text = df.where("doc_id = 1").first().text
    assert (found.doc_id, found.license, found.coverage) == (1, "Apache-2.0", 1.0) and text[found.start : found.end] == notice[:-1]


@pytest.mark.parametrize("wrap", [str, lambda s: quote(quote(s, safe=""), safe=""), lambda s: base64.b64encode(base64.b64encode(s.encode())).decode(),
                                  lambda s: base64.b64encode(zlib.compress(b"key " + s.encode())).decode(), lambda s: "".join(f"\\u{ord(c):04x}" for c in s)])
def test_secrets_in_layers(wrap):
    secret = "password=" + "notarealone1"  # made up for the test
    inner = wrap(secret)
    plain, spans = find_secrets(f"é {inner} end")
    assert written(spans) == f"assign:2:{2 + len(inner)}" and bool(plain) == (inner == secret)


def test_secrets_in_wrapped_lines_values_and_odd_characters():
    secret = "password=" + "notarealone1"  # made up for the test, as are the values below
    for before in (70, 52, 110):
        for data in (("x " * before)[:before].encode() + b" " + secret.encode() + b" end" * 9, zlib.compress(sentences(70, 9).encode() + secret.encode())):
            lines = base64.encodebytes(data).decode()
            ((kind, start, end),) = find_secrets(f"averyveryverylongword\n{lines}\nThe end")[1]
            assert kind == 0 and 22 <= start < end <= 22 + len(lines)
    for value in ("".join(f"\\u{ord(c):04x}" for c in "notarealone1"), "".join(f"%{ord(c):02x}" for c in "notarealone1")):
        text = f'é "password": "{value}" end'
        assert find_secrets(text)[1] == [(0, 3, text.index(value) + len(value))]
    for odd in ("\ufeff", "\xa0", "\x1b[0m"):
        assert len(find_secrets(base64.b64encode(f"{odd} {secret}".encode()).decode())[1]) == 1


def test_main_text_of_pages():
    page = (
        "<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='cookie-notice'>We use cookies to make this site a better place for everybody.</div>"
        "<article><h1>A &amp; B</h1><p>First  paragraph,\n of some length and with plain words.<br>More.<p>Short.</p><aside>Read also</aside></article>"
        "<div id='comments'><p>I liked this article very much and read it twice today.</p></div><footer>&copy; x</footer>"
    )
    assert main_text(page) == "A & B\n\nFirst paragraph, of some length and with plain words. More.\n\nShort."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_minimum_cut_is_cheapest():
    rng = np.random.default_rng(9)
    for _ in range(40):
        costs = rng.normal(size=7).tolist()
        edges = [(k, k + 1, float(rng.random())) for k in range(6)] + [(0, 4, 0.4)]
        price = lambda keep: sum(c for c, k in zip(costs, keep, strict=True) if c > 0 and not k) - sum(c for c, k in zip(costs, keep, strict=True) if c < 0 and k) + sum(w for a, b, w in edges if keep[a] != keep[b])
        best = min(price([bool(m >> k & 1) for k in range(7)]) for m in range(128))
        assert price(minimum_cut(costs, edges)) == pytest.approx(best)


def test_rows_that_repeat_an_id_keep_their_own_text(spark):
    copied, own = sentences(31, 8), sentences(32, 8)
    rows = [(1, copied), (5, copied), (5, own), (5, own)]
    df = without_repeated_lines(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA))
    assert sorted((r["doc_id"], r["text"]) for r in df.collect()) == sorted([(1, copied), (5, ""), (5, own), (5, own)])


def test_matches_are_extended_as_far_as_the_lines_agree(spark):
    """Neighbouring matches share the work; the places are those of every match extended by itself."""
    rng, rows = random.Random(33), []
    for _ in range(200):
        source = [rng.randrange(4) for _ in range(rng.randrange(5, 70))]
        shift = rng.randrange(-3, 4)
        own = [source[i - shift] if 0 <= i - shift < len(source) and rng.random() < 0.97 else 9 for i in range(len(source))]
        spans = [(rng.randrange(len(own)), rng.choice((1, 3)), rng.choice((shift, shift, shift, 1))) for _ in range(rng.randrange(1, 9))]
        rows.append((own, source, [(at, at - by, span) for at, span, by in spans]))

    def expected(own, source, matches):
        found = set()
        for at, start, span in matches:
            same = lambda k: 0 <= at + k < len(own) and 0 <= start + k < len(source) and own[at + k] == source[start + k]
            if all(same(k) for k in range(span)):
                for steps in (range(span + REACH + 1), range(-1, -REACH - 2, -1)):
                    found |= {at + k for k in itertools.takewhile(same, steps)}
        return sorted(found)

    df = spark.createDataFrame(rows, "own array<long>, source array<long>, matches array<struct<at int, start int, span int>>")
    got = df.select("own", "source", "matches", F.sort_array(_places(F.col("own"), F.col("source"), F.col("matches"))).alias("places")).collect()
    assert len(got) == 200 and all(r["places"] == expected(r["own"], r["source"], r["matches"]) for r in got)


@pytest.mark.parametrize("odd", ["<![foo[x]]>", "<![ x>", "<![CDATA[ x ]]>", "<!doctype html><!-- -- -->", "<![if IE]>"])
def test_main_text_of_odd_pages(odd):
    """Odd declarations, an unclosed head, and classes that describe the layout hide no text."""
    text = "A paragraph of some length, with plain words and a full stop."
    assert main_text(f"{odd}<p>{text}</p>") == text
    assert main_text(f"<html><head><title>T</title><body>{odd}<p>{text}</p></body></html>") == text
    assert main_text(f'<div class="content has-sidebar">{odd}<p>{text}</p></div><div class="sidebar">x</div>') == text


def test_short_benchmark_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Blue whale"), (2, "42"), (3, " "), (4, None), (5, "blue Whale")], "item_id long, text string")
    texts = ["the blue whale, 42 m", "blue whales", "a142", "", None, "42"]
    rows = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], SCHEMA)
    found = {tuple(r) for r in benchmark_matches(rows, benchmark).collect()}
    assert found == {(0, 1, 4, 14, 0), (0, 5, 4, 14, 0), (0, 2, 16, 18, 0), (5, 2, 0, 2, 0)}
    assert without_benchmark(rows, benchmark).count() == len(texts)


def test_shared_qgrams_of_repetitive_texts(monkeypatch):
    """Counts on each diagonal equal a listing of all pairs, however few are listed at a time."""
    monkeypatch.setattr(decontamination, "HITS", 50)
    items, text = ["-" * 40, "ab" * 15 + "-" * 9], "--" * 30 + "ababab" * 9
    index = decontamination.build_index(list(enumerate(items)))
    got = decontamination._diagonals(decontamination.characters(text), index, decontamination._seen(index))
    q = decontamination.Q
    pairs = Counter(
        (k, i - j) for k, item in enumerate(items) for i in range(len(text) - q + 1) for j in range(len(item) - q + 1) if text[i : i + q] == item[j : j + q]
    )
    assert {(int(k), int(d)): int(n) for k, d, n in zip(*got, strict=True)} == pairs


def test_secrets_below_many_escapes_and_in_large_compressed_data():
    secret = "password=hunter2%s5"  # made up for the test
    nested = "x " + secret % ("%" + "25" * 3000 + "41")
    assert (0, 2, len(nested)) in find_secrets(nested)[1]
    packed = base64.b64encode(zlib.compress(b"x y " * 500_000 + secret.encode())).decode()
    assert find_secrets(f"see {packed} end")[1] == [(0, 4, 4 + len(packed))]


def test_places_of_repeats_are_found_once(spark):
    """A condition on the places would make Spark work them out twice, for the condition and for the result."""
    passage = "one long line that has more than fifteen words so that it is a passage of its own here."
    docs = spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string")
    found = repeated_lines(docs)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("matches#") and sum("array_distinct(concat(" in line for line in plan.splitlines()) == 1
    assert [(r.id, r.gone) for r in found.collect()] == [(2, [0])]
