"""A two-day run over three invented feeds: ingest, consolidate, enrich, purge."""

from __future__ import annotations

from pyspark.sql import functions as F

from forecourt.operators import history
from forecourt.plans.consolidate import rebuild_prices
from forecourt.plans.enrich import enrich_full, enrich_incremental
from forecourt.plans.ingest import ingest_documents, rows_to_load
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.documents import parse_documents
from tests import fixtures as fx


def _count_by_feed(df):
    return {r["feed"]: r["count"] for r in df.groupBy("feed").count().collect()}


def _sites(df):
    return sorted(r["site_id"] for r in df.select("site_id").collect())


def test_two_day_scenario(spark):
    wh = Warehouse.fresh(spark, "scenario")
    fetches, feeds, gaz = fx.fetches(spark), fx.feeds(spark), fx.gazetteer(spark)

    day1 = ingest_documents(wh, fetches, feeds, run_date=fx.DAY1)
    assert _count_by_feed(day1) == {"alpha": 5, "beta": 1, "gamma": 2}
    assert sorted(r["site_id"] for r in day1.filter("feed = 'gamma'").collect()) == ["G1", "G4"]
    assert {r["Dateofoccurance"] for r in day1.collect()} == {fx.DAY1}
    beta = day1.filter("feed = 'beta'").first()
    assert (beta["latitude"], beta["longitude"]) == (55.95, -3.19)

    again = ingest_documents(wh, fetches, feeds, run_date=fx.DAY1)
    assert again.count() == 0
    assert wh.snapshot_rows().count() == 8

    assert rebuild_prices(wh, wh.snapshot_rows()) == 7
    assert history.distinct_postcodes(wh.read("prices")).count() == 5

    full = enrich_full(wh, gaz, fx.DAY1)
    dim = wh.read("postcode_details")
    rej = wh.read("postcode_rejects")
    assert sorted(r["Postcode"] for r in dim.collect()) == ["ZZ1 1AA", "ZZ2 2BB"]
    assert dim.filter(F.col("dateofevent").isNotNull()).count() == 0
    assert sorted((r["Postcode"] or "") for r in rej.collect()) == ["", "ZZ3 3CC", "ZZ9 9ZZ"]
    assert {r["dateofevent"] for r in rej.collect()} == {fx.DAY1}
    assert full.count() == 5
    assert _sites(wh.read("prices")) == ["A1", "A2", "A4", "B1", "G1"]

    ingest_documents(wh, fetches, feeds, run_date=fx.DAY2)
    assert rebuild_prices(wh, wh.snapshot_rows()) == 10

    new = enrich_incremental(wh, gaz, fx.DAY2)
    assert sorted(r["Postcode"] for r in new.collect()) == ["ZZ4 4DD", "ZZ9 9ZZ"]
    dim = wh.read("postcode_details")
    assert dim.count() == 3
    assert dim.filter(F.col("Postcode") == "ZZ4 4DD").first()["dateofevent"] == fx.DAY2
    rej = wh.read("postcode_rejects")
    assert rej.count() == 4
    assert rej.filter(F.col("Postcode") == "ZZ9 9ZZ").count() == 2

    prices = wh.read("prices")
    assert prices.count() == 7
    assert _sites(history.day_rows(prices, fx.DAY2)) == ["A1", "A5"]
    assert _sites(history.day_rows(prices, fx.DAY1)) == ["A1", "A2", "A4", "B1", "G1"]

    # Repeating the incremental run stores nothing more and removes nothing more.
    enrich_incremental(wh, gaz, fx.DAY2)
    assert wh.read("postcode_rejects").count() == 4
    assert wh.read("postcode_details").count() == 3
    assert wh.read("prices").count() == 7


def test_key_dedup_keeps_first_position(spark):
    docs = parse_documents(fx.fetches(spark)).filter(F.col("run_date") == fx.DAY1)
    rows = rows_to_load(docs, fx.feeds(spark), dedup=True).filter("feed = 'alpha'")
    assert _sites(rows) == ["A1", "A3", "A4"]
    a1 = rows.filter("site_id = 'A1'").first()
    assert a1["B7"] == 149.9
