"""Quality checks on invented rows with awkward values."""

from __future__ import annotations

import datetime as dt

from forecourt.operators import quality
from forecourt.schema import FEED_SNAPSHOT_COLUMNS

DDL = ("feed string, site_id string, brand string, address string, postcode string, latitude double, "
       "longitude double, B7 double, E5 double, SDV double, E10 double, Dateofoccurance date")
D = dt.date(2024, 5, 1)
NAN = float("nan")


def _rows(spark, rows):
    return spark.createDataFrame(rows, DDL).select(*FEED_SNAPSHOT_COLUMNS)


def test_price_outlier_kinds(spark):
    df = _rows(spark, [
        ("f", "S1", "B", "a", "ZZ1 1AA", 51.0, -1.0, 0.0, 1.529, 999.9, 150.0, D),
        ("f", "S2", "B", "a", "ZZ1 1AA", 51.0, -1.0, NAN, 49.9, None, 300.0, D),
        ("f", "S2", "B", "a", "ZZ1 1AA", 51.0, -1.0, NAN, 49.9, None, 300.0, D),
    ])
    got = sorted((r["site_id"], r["grade"], r["kind"]) for r in quality.price_outliers(df).collect())
    assert got == [("S1", "B7", "zero"), ("S1", "E5", "pounds"), ("S1", "SDV", "high"),
                   ("S2", "B7", "high"), ("S2", "B7", "high"), ("S2", "E5", "low"), ("S2", "E5", "low")]


def test_coordinate_issues(spark):
    df = _rows(spark, [
        ("f", "S1", "B", "a", "p", None, -1.0, 150.0, None, None, None, D),
        ("f", "S2", "B", "a", "p", NAN, -1.0, 150.0, None, None, None, D),
        ("f", "S3", "B", "a", "p", 0.0, 0.0, 150.0, None, None, None, D),
        ("f", "S4", "B", "a", "p", 40.0, -1.0, 150.0, None, None, None, D),
        ("f", "S5", "B", "a", "p", 60.9, 1.8, 150.0, None, None, None, D),
        ("f", None, "B", "a", "p", 0.0, 0.0, 150.0, None, None, None, D),
    ])
    got = {(r["issue"]): (r["n_rows"], r["n_sites"]) for r in quality.coordinate_issues(df).collect()}
    assert got == {"missing": (2, 2), "zero": (2, 1), "outside": (1, 1)}


def test_postcode_formats_and_brand_variants(spark):
    df = _rows(spark, [
        ("f", "S1", "Tarran", "a", "QA1 0AB", None, None, None, None, None, None, D),
        ("f", "S2", "TARRAN", "a", "qa10ab", None, None, None, None, None, None, D),
        ("g", "S3", "Tarran ", "a", "QA1\u00a00AB", None, None, None, None, None, None, D),
        ("g", "S4", "Solway", "a", "NOT A CODE", None, None, None, None, None, None, D),
        ("g", "S5", None, "a", None, None, None, None, None, None, None, D),
        ("g", "S6", "Solway", "a", None, None, None, None, None, None, None, D),
    ])
    fmt = {(r["feed"], r["status"]): (r["n_rows"], r["n_values"]) for r in quality.postcode_formats(df).collect()}
    assert fmt == {("f", "canonical"): (1, 1), ("f", "fixable"): (1, 1), ("g", "fixable"): (1, 1),
                   ("g", "invalid"): (1, 1), ("g", "null"): (2, 1)}
    variants = [(r["brand_key"], r["variants"], r["n_rows"], r["n_feeds"])
                for r in quality.brand_variants(df).collect()]
    assert variants == [("TARRAN", ["TARRAN", "Tarran", "Tarran "], 3, 2)]
