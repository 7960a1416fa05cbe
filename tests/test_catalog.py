"""Tables of the catalog: read by name, rebuilt to the same rows, and widened for good.

Documents and stations are invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.plans.catalog import (
    DETAILS, PRICES, REJECTS, CatalogTables, backfill_grade, grade_from_documents, save_feed_tables,
    save_history_tables,
)
from forecourt.plans.ingest import ingest_documents
from forecourt.plans.warehouse import Warehouse
from forecourt.sources.documents import parse_documents
from tests import fixtures as fx
from tests.compare import spark_rows


@pytest.fixture
def built(spark):
    rows = ingest_documents(Warehouse.fresh(spark, "catalog-test"), fx.fetches(spark), fx.feeds(spark))
    db = CatalogTables.fresh(spark, "catalog_test")
    return db, rows, save_feed_tables(db, rows, fx.feeds(spark))


def everything(session, db, names):
    return {n: spark_rows(session.table(db.name(n))) for n in names}


def test_tables_are_read_by_name_and_rebuilt_alike(spark, built):
    db, rows, tables = built
    assert tables == {"alpha": "fuel_alpha", "beta": "fuel_beta", "gamma": "fuel_gamma"}
    names = [*tables.values(), PRICES, DETAILS, REJECTS]
    save_history_tables(db, list(tables.values()), fx.gazetteer(spark), fx.DAY2)
    first = everything(spark.newSession(), db, names)
    assert [len(first[n]) for n in names] == [8, 1, 2, 7, 3, 3]
    assert {r[0] for r in first[DETAILS]} == {"ZZ1 1AA", "ZZ2 2BB", "ZZ4 4DD"}
    assert {(r[0], r[4]) for r in first[REJECTS]} == {("ZZ9 9ZZ", fx.DAY2), ("ZZ3 3CC", fx.DAY2), (None, fx.DAY2)}
    save_feed_tables(db, rows, fx.feeds(spark))
    save_history_tables(db, list(tables.values()), fx.gazetteer(spark), fx.DAY2)
    assert everything(spark, db, names) == first


def test_feed_without_rows_has_an_empty_table(spark):
    db = CatalogTables.fresh(spark, "catalog_empty")
    rows = ingest_documents(Warehouse.fresh(spark, "catalog-empty"), fx.fetches(spark, []), fx.feeds(spark))
    save_feed_tables(db, rows, fx.feeds(spark))
    assert db.read("fuel_beta").count() == 0 and len(db.read("fuel_beta").columns) == 11


def test_new_price_column_lasts_and_changes_no_other_value(spark, built):
    db, rows, tables = built
    before = everything(spark, db, tables.values())
    values = grade_from_documents(parse_documents(fx.fetches(spark)), "LPG")
    for _ in range(2):
        backfill_grade(db, tables, values, "LPG")
        later = spark.newSession().table(db.name("fuel_alpha"))
        assert {(r["site_id"], r["Dateofoccurance"]): r["LPG"] for r in later.filter("LPG is not null").collect()} == {
            ("A3", fx.DAY1): 89.9}
        assert {n: spark_rows(db.read(n).drop("LPG")) for n in tables.values()} == before
    # Rows saved later without the column leave it in place.
    save_feed_tables(db, rows, fx.feeds(spark))
    assert db.read("fuel_alpha").filter(F.col("LPG").isNull()).count() == 8
