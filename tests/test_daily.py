"""The daily job: first run bootstraps the postcode tables; a re-run changes nothing."""

from __future__ import annotations

from forecourt.plans.daily import run_day
from forecourt.plans.warehouse import Warehouse
from tests import fixtures as fx
from tests.compare import spark_rows

TABLES = ["snapshots", "prices", "postcode_details", "postcode_rejects", "feed_quarantine"]


def test_daily_run_twice(spark):
    wh = Warehouse.fresh(spark, "daily-test")
    args = (fx.fetches(spark), fx.feeds(spark), fx.gazetteer(spark))
    day1 = run_day(wh, fx.DAY1, *args)
    assert sorted(r["site_id"] for r in day1.collect()) == ["A1", "A2", "A4", "B1", "G1"]
    day2 = run_day(wh, fx.DAY2, *args)
    assert sorted(r["site_id"] for r in day2.collect()) == ["A1", "A5"]
    before = {t: spark_rows(wh.read(t).drop("load_id")) for t in TABLES}
    again = run_day(wh, fx.DAY2, *args)
    assert sorted(r["site_id"] for r in again.collect()) == ["A1", "A5"]
    after = {t: spark_rows(wh.read(t).drop("load_id")) for t in TABLES}
    assert before == after
