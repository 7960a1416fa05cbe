"""Daily series, nearby stations and document reports against rows worked out by hand.

All stations, prices and documents are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from forecourt.operators.documents import missing_documents, price_revisions
from forecourt.operators.nearby import cheapest_nearby
from forecourt.operators.stations import daily_series
from forecourt.schema import SNAPSHOT_DDL
from forecourt.sources.documents import parse_documents
from tests import fixtures as fx


def snapshot(day, site="S1", feed="alpha", b7=None, e10=None, lat=None, lon=None):
    return (feed, site, None, None, None, lat, lon, b7, None, None, e10, dt.date(2024, 5, day))


def snapshots(spark, *rows):
    return spark.createDataFrame(rows, "feed string, " + SNAPSHOT_DDL)


def test_daily_series_fills_gaps_and_repairs_pounds(spark):
    rows = snapshots(
        spark, snapshot(1, b7=150.0), snapshot(1, b7=149.0), snapshot(2, b7=0.0), snapshot(3, b7=999.9),
        snapshot(4, b7=1.5), snapshot(6, b7=float("nan")), snapshot(7, b7=151.0, e10=140.0), snapshot(9), snapshot(1, site=None, b7=150.0))
    got = {(r["grade"], r["day"].day): (r["price"], r["observed"], r["days_old"]) for r in daily_series(rows).collect()}
    assert got == {
        ("B7", 1): (149.0, True, 0), ("B7", 2): (149.0, False, 1), ("B7", 3): (149.0, False, 2),
        ("B7", 4): (150.0, True, 0), ("B7", 5): (150.0, False, 1), ("B7", 6): (150.0, False, 2),
        ("B7", 7): (151.0, True, 0), ("E10", 7): (140.0, True, 0)}


def test_cheapest_nearby(spark):
    """One hundredth of a degree of latitude is 1.11 km; stations lie on both sides of cell edges."""
    here, km = (51.0, -1.0), 1 / 111.195
    rows = snapshots(
        spark, snapshot(9, "A", "alpha", 150.0, 140.0, *here),
        snapshot(9, "A2", "alpha", 100.0, None, *here),                      # same feed: no rival
        snapshot(9, "B", "beta", 149.0, None, here[0] + 4.9 * km, here[1]),
        snapshot(9, "C", "gamma", 149.0, 141.0, here[0] - 4.9 * km, here[1]),  # as cheap; later feed
        snapshot(9, "D", "beta", 120.0, None, here[0] + 5.1 * km, here[1]),  # too far
        snapshot(9, "E", "beta", 110.0, None, 0.0, 0.0),                     # no plausible position
        snapshot(2, "F", "gamma", 105.0, None, *here))                       # not reported for a week
    got = {(r["site_id"], r["grade"]): tuple(r)[3:] for r in cheapest_nearby(rows).collect()}
    assert got["A", "B7"] == (150.0, 2, 149.0, "beta", "B", 1.0)
    assert got["A", "E10"] == (140.0, 1, 141.0, "gamma", "C", -1.0)
    assert got["B", "B7"] == (149.0, 2, 100.0, "alpha", "A2", 49.0)
    assert got["D", "B7"] == (120.0, 0, None, None, None, None)
    assert {k[0] for k in got} == {"A", "A2", "B", "C", "D"}


def versions(spark, *prices):
    """Fetches of one document whose stations have these B7 prices, an hour apart."""
    rows = [(k, "alpha", "https://alpha.invalid/1", fx.DAY1, dt.datetime(2024, 3, 1, 6 + k), 200 if p else 503,
             json.dumps({"stations": [{"site_id": s, "prices": {"B7": b7}} for s, b7 in (p or {"x": 1}).items()]}))
            for k, p in enumerate(prices)]
    return parse_documents(fx.fetches(spark, rows))


def test_price_revisions(spark):
    docs = versions(spark, None, {"A": 150, "B": 150, "C": 150, "D": 1}, {"A": 160, "B": 150}, {"A": 150, "B": 151, "C": None, "E": 2})
    assert sorted((r["site_id"], r["grade"], r["old_price"], r["new_price"]) for r in price_revisions(docs).collect()) == [
        ("B", "B7", 150.0, 151.0), ("C", "B7", 150.0, None)]
    assert price_revisions(versions(spark, {"A": 150})).collect() == []


def test_missing_documents(spark):
    docs = versions(spark, None, {"A": 150}).unionByName(parse_documents(fx.fetches(spark, [
        (9, "alpha", "https://alpha.invalid/1", fx.DAY2, dt.datetime(2024, 3, 2), 404, None)])))
    endpoints = spark.createDataFrame([("https://alpha.invalid/1", "alpha"), ("https://beta.invalid/never", "beta")],
                                      "source_url string, feed string")
    assert {tuple(r)[1:] for r in missing_documents(endpoints, docs).collect()} == {
        ("alpha", fx.DAY2, 1, 404), ("beta", fx.DAY1, 0, None), ("beta", fx.DAY2, 0, None)}
