"""Per-station tables: merging day by day equals building from the whole history."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from forecourt.operators import stations
from forecourt.sources import tables
from tests.compare import diff, same, spark_rows
from tests.conftest import data_root

HISTORY_COLS = ["feed", "site_id", "brand", "address", "postcode", "valid_from", "valid_to", "is_current"]


def _days(snaps):
    return sorted(r[0] for r in snaps.select("Dateofoccurance").distinct().collect())


def test_merge_current_day_by_day(spark):
    snaps = tables.price_snapshots(spark, os.path.join(data_root(), "odd")).filter(
        "Dateofoccurance >= '2024-11-20'")
    days = _days(snaps)
    split = days[len(days) // 2]
    current = stations.current_prices(snaps.filter(snaps.Dateofoccurance < split))
    for d in [x for x in days if x >= split]:
        # Each day arrives in two loads.
        for half in (0, 1):
            rows = snaps.filter((snaps.Dateofoccurance == d) & (F.pmod(F.xxhash64(*snaps.columns), F.lit(2)) == half))
            current = stations.merge_current(current, rows).checkpoint()
    # An older day arriving late never replaces a newer one.
    current = stations.merge_current(current, snaps.filter(snaps.Dateofoccurance == days[0]))
    want = spark_rows(stations.current_prices(snaps))
    got = spark_rows(current)
    assert same(got, want), diff(got, want)


def test_merge_history_day_by_day(spark):
    snaps = tables.price_snapshots(spark, os.path.join(data_root(), "odd")).filter(
        "Dateofoccurance >= '2024-11-01'")
    days = _days(snaps)
    split = days[len(days) // 3]
    hist = stations.station_history(snaps.filter(snaps.Dateofoccurance < split))
    for d in [x for x in days if x >= split]:
        hist = stations.merge_history(hist, snaps.filter(snaps.Dateofoccurance == d)).checkpoint()
    want = spark_rows(stations.station_history(snaps).select(*HISTORY_COLS))
    got = spark_rows(hist.select(*HISTORY_COLS))
    assert same(got, want), diff(got, want)


def test_history_versions_and_stale_runs(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 20)]
    rows = [("f", "S", "Brand", "1 Road", "ZZ1 1AA", d[i], 150.0) for i in range(0, 3)]
    rows += [("f", "S", "Brand", "1 Road", None, d[3], 150.0)]
    rows += [("f", "S", "Brand", "1 Road", "ZZ1 1AA", d[i], 151.0 if i < 5 else 152.0) for i in range(4, 19)]
    rows += [("f", "S", "brand", "1 Road", "ZZ1 1AA", d[18], 999.0)]
    df = spark.createDataFrame(
        [(f, s, b, a, p, None, None, price, None, None, None, day) for f, s, b, a, p, day, price in rows],
        "feed string, site_id string, brand string, address string, postcode string, latitude double, "
        "longitude double, B7 double, E5 double, SDV double, E10 double, Dateofoccurance date")
    hist = sorted(((r["valid_from"].day, r["brand"], r["postcode"], r["valid_to"].day, r["is_current"])
                   for r in stations.station_history(df).collect()), key=lambda t: (t[0], t[1]))
    assert hist == [(1, "Brand", "ZZ1 1AA", 3, False), (4, "Brand", None, 4, False),
                    (5, "Brand", "ZZ1 1AA", 19, True), (19, "brand", "ZZ1 1AA", 19, True)]
    stale = stations.stale_prices(df, min_days=14).collect()
    assert [(r["last_date"].day, r["price"], r["days_unchanged"]) for r in stale] == [(19, 152.0, 14)]
    changes = sorted((r["Dateofoccurance"].day, r["prev_price"], r["price"])
                     for r in stations.price_changes(df).collect())
    assert changes == [(5, 150.0, 151.0), (6, 151.0, 152.0)]


def test_price_index_ignores_openings(spark):
    import math

    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)
    # Made-up stations: S1 rises 10 %, S2 stays, S3 opens on day 2 at a high price.
    rows = [("f", "S1", d1, 100.0), ("f", "S2", d1, 100.0), ("f", "S1", d2, 110.0),
            ("f", "S2", d2, 100.0), ("f", "S3", d2, 200.0), ("f", "S3", d3, 100.0)]
    df = spark.createDataFrame(
        [(f, s, "B", "a", "p", None, None, price, None, None, None, day) for f, s, day, price in rows],
        "feed string, site_id string, brand string, address string, postcode string, latitude double, "
        "longitude double, B7 double, E5 double, SDV double, E10 double, Dateofoccurance date")
    got = {r["Dateofoccurance"]: (r["price_index"], r["n_relatives"], r["n_stations"])
           for r in stations.price_index(df).collect()}
    assert got[d1] == (100.0, 0, 2)
    assert math.isclose(got[d2][0], 100 * math.sqrt(1.1)) and got[d2][1:] == (2, 3)
    assert math.isclose(got[d3][0], 100 * math.sqrt(1.1) * 0.5) and got[d3][1:] == (1, 1)
