"""Fetching on executors with an invented in-process service: what is asked, what is
logged, and what a restart asks again."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt.plans.live import NO_ANSWER, fetch_feeds, lookup_postcodes_live
from forecourt.plans.warehouse import Warehouse
from tests import fixtures as fx

DAY = dt.date(2024, 3, 1)


def fake_service(url, timeout):
    """Made-up service: 'BUSY' always answers 503, 'GONE' 404, and 'DEAD' not at all."""
    if "BUSY" in url:
        return 503, None, None
    if "GONE" in url:
        return 404, '{"status": 404, "error": "Invalid postcode"}', None
    if "DEAD" in url:
        return None, None, "final gaierror: unknown host"
    return 200, '{"status": 200, "result": {"admin_district": "X"}}', None


def prices(spark, *postcodes):
    return spark.createDataFrame([(p,) for p in postcodes], "postcode string")


def test_one_request_per_postcode_and_only_undecided_ones_again(spark):
    wh = Warehouse.fresh(spark, "lookup-test")
    rows = prices(spark, "ZZ1 1AA", "ZZ1 1AA", "ZZ2 BUSY", "ZZ3 GONE", "ZZ4 4DD", "ZZ5 5EE", None)
    earlier = spark.createDataFrame([(7, "ZZ5 5EE", 404), (9, "ZZ4 4DD", 500)],
                                    "lookup_id long, postcode string, status int")
    calls = spark.sparkContext.accumulator(0)
    options = dict(earlier=earlier, base="https://lookup.invalid/", transport=fake_service,
                   attempts=3, backoff=0.0, max_parallel=2, counter=calls)
    got = lookup_postcodes_live(wh, rows, **options)
    assert {r["postcode"]: r["status"] for r in got.collect()} == {
        "ZZ1 1AA": 200, "ZZ2 BUSY": 503, "ZZ3 GONE": 404, "ZZ4 4DD": 200}
    # Three postcodes answered at once, the busy one tried three times; reading again asks nothing.
    assert got.count() == 4 and calls.value == 3 + 3
    assert min(r["lookup_id"] for r in got.collect()) > 9
    again = lookup_postcodes_live(wh, rows, **options)
    assert again.count() == 4 and calls.value == 3 + 3 + 3
    ids = [r["lookup_id"] for r in wh.read("lookup_log").collect()]
    assert len(ids) == len(set(ids)) == 5


def test_every_address_is_fetched_once_and_failures_are_logged(spark):
    wh = Warehouse.fresh(spark, "fetch-test")
    urls = ["https://alpha.invalid/1", "https://alpha.invalid/2", "https://beta.invalid/DEAD", "https://beta.invalid/GONE"]
    endpoints = spark.createDataFrame([(u[8:].split(".")[0], u) for u in urls], "feed string, source_url string")
    calls = spark.sparkContext.accumulator(0)
    options = dict(run_date=DAY, earlier=fx.fetches(spark), transport=fake_service, attempts=2, backoff=0.0,
                   max_parallel=2, counter=calls)
    got = fetch_feeds(wh, endpoints, **options)
    rows = got.collect()
    assert {r["source_url"]: r["status"] for r in rows} == dict(zip(urls, [200, 200, NO_ANSWER, 404]))
    assert got.columns == fx.fetches(spark).columns and {r["run_date"] for r in rows} == {DAY}
    assert calls.value == 4 and wh.read("fetch_log").count() == 4
    # A second run for the day asks only for what failed; a refresh asks for everything.
    assert fetch_feeds(wh, endpoints, **options).count() == 4 and calls.value == 4 + 2
    assert fetch_feeds(wh, endpoints, refresh=True, **options).count() == 4 and calls.value == 4 + 2 + 4
    ids = [r["fetch_id"] for r in wh.read("fetch_log").collect()]
    assert len(ids) == len(set(ids)) == 10


def test_a_stop_keeps_the_answers_of_finished_rounds(spark, tmp_path):
    """The service breaks the job at one postcode; the restart asks for the rest only."""
    wh = Warehouse.fresh(spark, "lookup-stop")
    rows = prices(spark, *[f"ZZ{k} 1AA" for k in range(12)])
    asked = str(tmp_path / "asked")

    def service(url, timeout, broken):
        if broken and "ZZ7" in url:
            raise SystemExit("made-up crash of a worker")
        with open(asked, "a") as f:
            f.write(url + "\n")
        return 200, None, None

    options = dict(base="https://lookup.invalid/", per_round=3, max_parallel=1)
    with pytest.raises(Exception):
        lookup_postcodes_live(wh, rows, transport=lambda u, t: service(u, t, True), **options)
    before = {r["postcode"] for r in wh.read("lookup_log").collect()}
    open(asked, "w").close()
    got = {r["postcode"] for r in lookup_postcodes_live(wh, rows, transport=lambda u, t: service(u, t, False), **options).collect()}
    assert len(got) == 12 and "ZZ7 1AA" not in before
    assert len(open(asked).read().split("\n")) - 1 == 12 - len(before)
    assert wh.read("lookup_log").count() == 12
