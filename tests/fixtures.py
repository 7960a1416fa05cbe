"""Small invented inputs: three feeds over two days and a four-postcode gazetteer.

All names, postcodes and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

DAY1 = dt.date(2024, 3, 1)
DAY2 = dt.date(2024, 3, 2)

FEEDS = [
    # feed, snapshot_table, source_url, brand_allow, coords_as_text, display_name
    ("alpha", "fuel_alpha", "https://alpha.invalid/", None, False, "Alpha"),
    ("beta", "fuel_beta", "https://beta.invalid/", None, True, "Beta"),
    ("gamma", "fuel_gamma", "https://gamma.invalid/", ["Shell", "Murco", "Texaco"], False, "Gamma"),
]
FEEDS_DDL = ("feed string, snapshot_table string, source_url string, brand_allow array<string>, "
             "coords_as_text boolean, display_name string")

A1 = {"site_id": "A1", "brand": "Alpha", "address": "1 High St", "postcode": "ZZ1 1AA",
      "location": {"latitude": 51.5, "longitude": -0.12},
      "prices": {"B7": 149.9, "E10": 139.9, "E5": 152.9, "SDV": 163.9}}

DOCS = [
    ("alpha", DAY1, {"last_updated": "29/02/2024 23:00:00", "stations": [
        A1, A1,
        {"site_id": "A2", "brand": "Alpha", "address": "1 High St", "postcode": "ZZ1 1AA",
         "prices": {"B7": 148.9}},
        {"site_id": "A3", "brand": "Alpha", "address": "3 Mill Rd", "postcode": "ZZ9 9ZZ",
         "prices": {"B7": 150.9, "LPG": 89.9}},
        {"site_id": "A4", "brand": "Alpha", "address": "4 Quay", "postcode": None}]}),
    ("beta", DAY1, {"stations": [
        {"site_id": "B1", "brand": "Beta", "address": "5 Castle St", "postcode": "ZZ2 2BB",
         "location": {"latitude": "55.95", "longitude": "-3.19"}, "prices": {"B7": 147.7, "E10": 137.7}}]}),
    ("gamma", DAY1, {"stations": [
        {"site_id": "G1", "brand": "Shell", "address": "6 Ring Rd", "postcode": "ZZ1 1AA", "prices": {"E10": 143.9}},
        {"site_id": "G2", "brand": "SHELL", "address": "7 Ring Rd", "postcode": "ZZ1 1AA", "prices": {"E10": 144.9}},
        {"site_id": "G3", "brand": None, "address": "8 Ring Rd", "postcode": "ZZ1 1AA", "prices": {"E10": 145.9}},
        {"site_id": "G4", "brand": "Texaco", "address": "9 Pier Rd", "postcode": "ZZ3 3CC", "prices": {"E10": 146.9}}]}),
    ("alpha", DAY2, {"stations": [
        {"site_id": "A1", "brand": "Alpha", "address": "1 High St", "postcode": "ZZ1 1AA", "prices": {"B7": 151.9}},
        {"site_id": "A3", "brand": "Alpha", "address": "3 Mill Rd", "postcode": "ZZ9 9ZZ", "prices": {"B7": 150.9}},
        {"site_id": "A5", "brand": "Alpha", "address": "10 New Rd", "postcode": "ZZ4 4DD", "prices": {"B7": 146.9}}]}),
]

GAZETTEER = [
    ("ZZ1 1AA", "Northby", "England", "North"),
    ("ZZ2 2BB", "Glenside", "Scotland", None),
    ("ZZ3 3CC", None, "Islands", None),
    ("ZZ4 4DD", "Southby", "England", "South"),
]
GAZETTEER_DDL = "Postcode string, City string, country string, region string"

FETCH_DDL = ("fetch_id bigint, feed string, source_url string, run_date date, "
             "fetched_at timestamp, status int, body string")


def fetch_rows(docs=DOCS, status=200):
    """Fetch-log rows, one per document, fetched at 06:00 UTC of its day."""
    rows = []
    for i, (feed, day, doc) in enumerate(docs):
        at = dt.datetime.combine(day, dt.time(6, 0))
        rows.append((i, feed, f"https://{feed}.invalid/doc.json", day, at, status, json.dumps(doc)))
    return rows


def fetches(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else fetch_rows(), FETCH_DDL)


def feeds(spark):
    return spark.createDataFrame(FEEDS, FEEDS_DDL)


def gazetteer(spark):
    return spark.createDataFrame(GAZETTEER, GAZETTEER_DDL)
