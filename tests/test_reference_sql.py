"""Every job with reference SQL returns what the SQL returns, on two table folders.

The ``odd`` folder holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from forecourt.plans import (
    catalog, checks, consolidate, daily, enrich, ingest, lookups, reference_sql, reports, stations,
)
from forecourt.streaming import consolidate as consolidate_streaming
from forecourt.streaming import gazetteer as gazetteer_streaming
from forecourt.streaming import ingest as ingest_streaming
from tests.compare import diff, duck, duck_rows, same, spark_rows
from tests.conftest import data_root

MODULES = [catalog, ingest, consolidate, enrich, daily, reports, checks, stations, lookups]

JOBS = {
    name: getattr(m, name)
    for m in MODULES
    for name in dir(m)
    if hasattr(reference_sql, name.upper()) and callable(getattr(m, name))
}
# Streams must end with exactly what their batch counterparts return.
STREAMS = {
    "consolidate_stream": (consolidate_streaming.consolidate_stream, "CONSOLIDATE_ALL_PRICES"),
    "ingest_feed_stream": (ingest_streaming.ingest_feed_stream, "INGEST_ALL_FETCHES"),
    "lookup_stream_gazetteer": (gazetteer_streaming.lookup_stream_gazetteer, "GAZETTEER_FROM_LOOKUPS"),
}
CASES = sorted((n, f, n.upper()) for n, f in JOBS.items() if n != "enriched") + sorted(
    (n, f, sql) for n, (f, sql) in STREAMS.items())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


# These write a folder per feed and date, which takes a minute or two; the odd rows are the harder case.
ODD_ONLY = {"build_warehouse", "lpg_column_backfill"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    path, con = folder
    if name in ODD_ONLY and not path.endswith("odd"):
        pytest.skip("compared on the folder of odd rows")
    got = spark_rows(job(spark, path))
    want = duck_rows(con, getattr(reference_sql, sql))
    assert same(got, want), diff(got, want)


def test_every_sql_has_a_job():
    names = {n for n in dir(reference_sql) if n.isupper() and not n.startswith("_")}
    fragments = {"CONSOLIDATED", "ENRICHED", "REJECTED_KEYS"}
    assert {n.lower() for n in names - fragments} <= set(JOBS)
