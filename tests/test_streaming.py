"""Streams end with what the batch jobs compute, whatever the arrival order and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators import history, lookups
from forecourt.plans.store import scratch_path
from forecourt.plans.warehouse import Warehouse
from forecourt.sources import tables
from forecourt.streaming import gazetteer
from forecourt.streaming.consolidate import start_consolidation
from forecourt.streaming.gazetteer import start_gazetteer, stored_gazetteer
from forecourt.streaming.runner import run_to_end
from tests.compare import diff, same, spark_rows
from tests.conftest import data_root


def _land(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order into ``folder``; return file writers."""
    rows = df.collect()
    random.Random(seed).shuffle(rows)
    chunks = [rows[i::parts] for i in range(parts)]
    writers = []
    for i, chunk in enumerate(chunks):
        def write(chunk=chunk, i=i):
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)
        writers.append(write)
    return writers


def _stream_source(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_consolidation_stream_with_copies_and_restart(spark):
    snaps = tables.price_snapshots(spark, os.path.join(data_root(), "odd")).filter(
        "Dateofoccurance >= '2024-12-01'")
    # Every row twice, spread over files that land in a random order.
    doubled = snaps.unionByName(snaps)
    folder = scratch_path(spark, "landing")
    writers = _land(doubled, folder, parts=4, seed=7)
    wh = Warehouse.fresh(spark, "stream-consolidate")
    checkpoint = wh.path("_checkpoints/consolidate")
    writers[0]()
    writers[1]()
    run_to_end(start_consolidation(wh, _stream_source(spark, folder, snaps.schema), checkpoint))
    # Restart from the checkpoint after more files landed.
    writers[2]()
    writers[3]()
    run_to_end(start_consolidation(wh, _stream_source(spark, folder, snaps.schema), checkpoint))
    run_to_end(start_consolidation(wh, _stream_source(spark, folder, snaps.schema), checkpoint))
    got = spark_rows(wh.read("prices"))
    want = spark_rows(history.consolidate(snaps))
    assert same(got, want), diff(got, want)


def test_gazetteer_stream_ignores_late_older_answers(spark):
    t = dt.datetime
    ok = '{"status": 200, "result": {"postcode": "%s", "admin_district": "%s", "region": "R", "country": "C"}}'
    # Invented responses; the 404 for B is the latest decisive answer and arrives before an older 200.
    rows = [
        (1, "A", t(2024, 1, 1), 503, None),
        (2, "A", t(2024, 1, 2), 200, ok % ("A", "Ashby")),
        (3, "B", t(2024, 1, 5), 404, '{"status": 404, "error": "Invalid postcode"}'),
        (4, "B", t(2024, 1, 1), 200, ok % ("B", "Bexley")),
        (5, "C", t(2024, 1, 1), 200, ok % ("C", "Old")),
        (6, "C", t(2024, 1, 3), 200, ok % ("C", "New")),
        (7, "C", t(2024, 1, 4), 500, None),
        (8, "D", t(2024, 1, 1), 429, None),
    ]
    schema = "lookup_id bigint, postcode string, requested_at timestamp, status int, body string"
    folder = scratch_path(spark, "lookups")
    batches = [[rows[2], rows[5]], [rows[0], rows[3]], [rows[1], rows[4], rows[6], rows[7]]]
    wh = Warehouse.fresh(spark, "stream-gazetteer")
    checkpoint = wh.path("_checkpoints/gazetteer")
    source_schema = spark.createDataFrame([], schema).schema
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        run_to_end(start_gazetteer(wh, _stream_source(spark, folder, source_schema), checkpoint))
    got = {r["Postcode"]: r["City"] for r in stored_gazetteer(wh).collect()}
    assert got == {"A": "Ashby", "C": "New"}
    want = spark_rows(lookups.gazetteer(lookups.outcomes(spark.createDataFrame(rows, schema))))
    assert same(spark_rows(stored_gazetteer(wh)), want)


def test_gazetteer_survives_a_failed_write(spark, monkeypatch, tmp_path):
    """A made-up failure after the old part is gone and before the new one is there loses no postcode."""
    schema = "lookup_id bigint, postcode string, requested_at timestamp, status int, body string"
    body = '{"status": 200, "result": {"postcode": "P", "admin_district": "Ashby"}}'
    folder = scratch_path(spark, "lookups")
    wh = Warehouse.fresh(spark, "stream-gazetteer-failure")
    monkeypatch.setattr(gazetteer, "PARTS", 1)

    def run(k):
        row = (k, f"P{k}", dt.datetime(2024, 1, k), 200, body)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)
        source = _stream_source(spark, folder, spark.createDataFrame([], schema).schema)
        run_to_end(start_gazetteer(wh, source, wh.path("_checkpoints/gazetteer")))

    run(1)

    def fail(self, name, rows):
        part = wh.path(name).removeprefix("file:") + "/part=0"
        os.rename(part, str(tmp_path / "gone"))
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "replace_partitions", fail)
        with pytest.raises(StreamingQueryException):
            run(2)
    run(3)
    assert {r["Postcode"] for r in stored_gazetteer(wh).collect()} == {"P1", "P2", "P3"}
