"""Replaying incremental enrichment in one pass equals running it date by date."""

from __future__ import annotations

import datetime as dt

from forecourt.plans.enrich import replay_incremental
from forecourt.schema import SNAPSHOT_DDL
from tests import fixtures as fx


def _brute_force(rows, gazetteer):
    """Date-by-date incremental runs in plain Python, from empty tables."""
    geo = {p: (c, co, r) for p, c, co, r in gazetteer}
    dimension, out = set(), []
    for day in sorted({d for _, d in rows}):
        cands = {p for p, d in rows if d == day}
        if dimension:
            cands = {p for p in cands if p is not None and p not in dimension}
        for p in cands:
            city, country, region = geo.get(p, (None, None, None)) if p is not None else (None, None, None)
            if city is not None:
                dimension.add(p)
                out.append(("resolved", p, city, country, region, day))
            else:
                out.append(("rejected", p, city, country, region, day))
    return sorted(out, key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_replay_matches_brute_force(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 7)]
    # (postcode, day): NULL before and after the first resolving day, repeated rejects,
    # a key that only differs by case, and a key with a country but no city.
    pairs = [(None, d[0]), ("ZZ9 9ZZ", d[0]), ("ZZ3 3CC", d[0]), (None, d[1]), ("ZZ1 1AA", d[1]),
             ("ZZ9 9ZZ", d[2]), (None, d[2]), ("zz1 1aa", d[3]), ("ZZ1 1AA", d[3]), ("ZZ4 4DD", d[4]),
             ("ZZ9 9ZZ", d[5]), ("ZZ2 2BB", d[5]), ("ZZ2 2BB", d[5])]
    prices = spark.createDataFrame(
        [("S", "B", "a", p, None, None, 150.0, None, None, None, day) for p, day in pairs], SNAPSHOT_DDL)
    got = sorted((tuple(r) for r in replay_incremental(prices, fx.gazetteer(spark)).collect()),
                 key=lambda r: tuple("" if v is None else str(v) for v in r))
    assert got == _brute_force(pairs, fx.GAZETTEER)
