"""Loading documents more than once: re-runs, out-of-order days, stream restarts.

Documents and fetch times are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from forecourt.plans.ingest import ingest_documents
from forecourt.plans.store import scratch_path
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.documents import parse_documents
from forecourt.plans.ingest import rows_to_load
from forecourt.streaming.ingest import start_ingest
from forecourt.streaming.runner import run_to_end
from tests import fixtures as fx
from tests.compare import diff, same, spark_rows


def _rows_with_late_refetch():
    rows = fx.fetch_rows()
    # A later, different answer for the day-2 alpha document: it must add nothing.
    late = {"stations": [{"site_id": "A9", "brand": "Alpha", "postcode": "ZZ1 1AA", "prices": {"B7": 1.0}}]}
    rows.append((10, "alpha", "https://alpha.invalid/doc.json", fx.DAY2,
                 dt.datetime(2024, 3, 4, 9, 0), 200, json.dumps(late)))
    # A failed fetch of the beta document on day 2, then nothing else for it.
    rows.append((11, "beta", "https://beta.invalid/doc.json", fx.DAY2,
                 dt.datetime(2024, 3, 2, 5, 0), 503, None))
    return rows


def test_later_day_first_then_earlier_day_twice(spark):
    wh = Warehouse.fresh(spark, "ingest-order")
    fetches, feeds = fx.fetches(spark), fx.feeds(spark)
    assert ingest_documents(wh, fetches, feeds, run_date=fx.DAY2).count() == 3
    assert ingest_documents(wh, fetches, feeds, run_date=fx.DAY1).count() == 8
    assert ingest_documents(wh, fetches, feeds, run_date=fx.DAY1).count() == 0
    assert wh.snapshot_rows().count() == 11


def test_stream_in_fetch_order_with_restarts(spark):
    rows = sorted(_rows_with_late_refetch(), key=lambda r: (r[4], r[0]))
    folder = scratch_path(spark, "fetch-landing")
    wh = Warehouse.fresh(spark, "ingest-stream-test")
    checkpoint = wh.path("_checkpoints/ingest")
    feeds = fx.feeds(spark)
    schema = fx.fetches(spark, []).schema
    for start in range(0, len(rows), 2):
        spark.createDataFrame(rows[start:start + 2], schema).coalesce(1).write.mode("append").parquet(folder)
        source = spark.readStream.schema(schema).parquet(folder)
        run_to_end(start_ingest(wh, source, feeds, checkpoint))
    # Replaying the whole log as one batch (a batch re-run after a failure) stores nothing more.
    ingest_documents(wh, fx.fetches(spark, rows), feeds)
    want = rows_to_load(parse_documents(fx.fetches(spark, rows)), feeds).select(*wh.snapshot_rows().columns)
    got_rows, want_rows = spark_rows(wh.snapshot_rows()), spark_rows(want)
    assert same(got_rows, want_rows), diff(got_rows, want_rows)
    assert "A9" not in {r["site_id"] for r in wh.snapshot_rows().collect()}
    reasons = {r["fetch_id"]: r["reason"] for r in wh.read("feed_quarantine").collect()}
    assert reasons == {11: "status"}


def test_half_stored_load_is_not_read_and_is_repeated(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "ingest-stop")
    fetches, feeds = fx.fetches(spark), fx.feeds(spark)
    ingest_documents(wh, fetches, feeds, run_date=fx.DAY1)
    for step in ("append", "finish_load"):
        whole = getattr(Warehouse, step)

        def stop(self, *args, whole=whole, step=step):
            if step == "finish_load" or args[0] == "load_record":
                raise RuntimeError("made-up stop")
            return whole(self, *args)

        with monkeypatch.context() as m:
            m.setattr(Warehouse, step, stop)
            with pytest.raises(RuntimeError):
                ingest_documents(wh, fetches, feeds, run_date=fx.DAY2)
        assert wh.snapshot_rows().count() == 8
    assert wh.read("snapshots").count() == 8 + 3 + 3
    assert ingest_documents(wh, fetches, feeds, run_date=fx.DAY2).count() == 3
    assert wh.snapshot_rows().count() == 11 and wh.finished("load_record").count() == 4


def test_document_without_a_kept_station_counts_as_loaded(spark):
    """No station of the made-up document has an allowed brand, and its feed-day takes no other fetch of it."""
    wh = Warehouse.fresh(spark, "ingest-nothing-kept")
    at = dt.datetime(2024, 3, 1, 6)
    other, shell = ({"stations": [{"site_id": "G1", "brand": b}]} for b in ("Other", "Shell"))
    first, second = ((k, "gamma", "https://gamma.invalid/1", fx.DAY1, at + dt.timedelta(hours=k), 200, json.dumps(d))
                     for k, d in enumerate((other, shell)))
    assert ingest_documents(wh, fx.fetches(spark, [first]), fx.feeds(spark)).count() == 0
    assert ingest_documents(wh, fx.fetches(spark, [second]), fx.feeds(spark)).count() == 0
    record = wh.finished("load_record").select("fetch_id", "outcome", "n_stations", "n_stored").collect()
    assert [tuple(r) for r in record] == [(0, "loaded", 1, 0)]
