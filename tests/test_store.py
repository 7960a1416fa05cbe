"""Table maintenance: create-if-absent, partition replacement, added columns, backfills."""

from __future__ import annotations

import datetime as dt

from forecourt.plans.store import TableStore, scratch_path


def _store(spark):
    store = TableStore(spark, scratch_path(spark, "store-test"))
    store.declare("t", "k string, v double, d date", ["d"])
    return store


def test_create_if_absent_keeps_existing_rows(spark):
    store = _store(spark)
    store.create_if_absent("t")
    assert store.read("t").count() == 0
    store.append("t", spark.createDataFrame([("a", 1.0, dt.date(2024, 1, 1))], "k string, v double, d date"))
    store.create_if_absent("t")
    assert store.read("t").count() == 1


def test_replace_partition_touches_one_date_and_can_empty_it(spark):
    store = _store(spark)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    store.overwrite("t", spark.createDataFrame([("a", 1.0, d1), ("b", 2.0, d2)], "k string, v double, d date"))
    store.replace_partition("t", "d", d2, spark.createDataFrame([("c", 3.0, d2)], "k string, v double, d date"))
    assert sorted(r["k"] for r in store.read("t").collect()) == ["a", "c"]
    store.replace_partition("t", "d", d2, spark.createDataFrame([], "k string, v double, d date"))
    assert sorted(r["k"] for r in store.read("t").collect()) == ["a"]


def test_added_column_reads_null_for_old_rows_and_backfill_sets_it(spark):
    store = TableStore(spark, scratch_path(spark, "store-test"))
    store.declare("dim", "Postcode string, City string")
    store.append("dim", spark.createDataFrame([("A", "X")], "Postcode string, City string"))
    assert store.ensure_column("dim", "dateofevent", "date")
    assert not store.ensure_column("dim", "dateofevent", "date")
    assert [tuple(r) for r in store.read("dim").collect()] == [("A", "X", None)]
    store.append("dim", spark.createDataFrame([("B", "Y", dt.date(2024, 1, 5))],
                                              "Postcode string, City string, dateofevent date"))
    assert sorted((r["Postcode"], r["dateofevent"]) for r in store.read("dim").collect()) == [
        ("A", None), ("B", dt.date(2024, 1, 5))]
    store.backfill("dim", "dateofevent", dt.date(2024, 2, 1))
    assert {r["dateofevent"] for r in store.read("dim").collect()} == {dt.date(2024, 2, 1)}
