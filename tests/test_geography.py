"""Postcode keys, NOT IN semantics, the purge and lookup outcomes (invented rows)."""

from __future__ import annotations

import datetime as dt


from forecourt.operators import geography as geo
from forecourt.operators import history, lookups
from forecourt.plans.enrich import purge_prices
from forecourt.plans.warehouse import Warehouse
from forecourt.schema import DIMENSION_DDL, SNAPSHOT_DDL
from tests import fixtures as fx


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "Postcode string")


def _vals(df):
    return sorted((r["Postcode"] is None, r["Postcode"] or "") for r in df.collect())


def test_not_in_semantics(spark):
    cands = _keys(spark, ["a", "b", None])
    assert _vals(geo.not_in_dimension(cands, _keys(spark, ["a"]))) == [(False, "b")]
    assert _vals(geo.not_in_dimension(cands, _keys(spark, ["a", None]))) == []
    assert _vals(geo.not_in_dimension(cands, _keys(spark, []))) == _vals(cands)


def test_case_and_spaces_make_different_keys(spark):
    rows = spark.createDataFrame(
        [("zz1 1aa",), ("ZZ1 1AA",), ("ZZ1 1AA ",), ("ZZ1\u00a01AA",), (None,), (None,)], "postcode string")
    assert history.distinct_postcodes(rows).count() == 5


def test_normalized_lookup_keeps_raw_key(spark):
    keys = _keys(spark, ["zz1 1aa", "ZZ11AA", "ZZ1\u00a01AA", "  ", None])
    directory = spark.createDataFrame([("ZZ1 1AA", "Northby", "North", "England")],
                                      "postcode string, admin_district string, region string, country string")
    got = {r["Postcode"]: r["City"] for r in geo.lookup_postcodes_normalized(keys, directory).collect()}
    assert got == {"zz1 1aa": "Northby", "ZZ11AA": "Northby", "ZZ1\u00a01AA": "Northby", "  ": None, None: None}


def _prices(spark, rows):
    full = [(s, "B", "addr", p, None, None, 150.0, None, None, None, d) for s, p, d in rows]
    return spark.createDataFrame(full, SNAPSHOT_DDL)


def test_purge_and_rejected_rows_partition_the_history(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    prices = _prices(spark, [("1", "ZZ1 1AA", d1), ("2", "ZZ9 9ZZ", d1), ("3", None, d1),
                             ("4", "ZZ3 3CC", d2), ("5", "zz1 1aa", d2)])
    gaz = fx.gazetteer(spark)
    kept = geo.purge_rejected(prices, gaz)
    gone = geo.purged_rows(prices, gaz)
    assert sorted(r["site_id"] for r in kept.collect()) == ["1", "3"]
    assert sorted(r["site_id"] for r in gone.collect()) == ["2", "4", "5"]
    assert kept.unionByName(gone).subtract(prices).count() == 0
    assert geo.enrich_prices(prices, gaz).count() == kept.count()


def test_purge_empties_a_day_whose_rows_are_all_rejected(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    wh = Warehouse.fresh(spark, "purge-test")
    wh.create_if_absent("prices")
    wh.overwrite("prices", _prices(spark, [("1", "ZZ1 1AA", d1), ("2", "ZZ9 9ZZ", d2), ("3", "ZZ9 9ZZ", d2)]))
    wh.create_if_absent("postcode_rejects")
    wh.overwrite("postcode_rejects", spark.createDataFrame(
        [("ZZ9 9ZZ", None, None, None, d1), (None, None, None, None, d1)], DIMENSION_DDL))
    assert purge_prices(wh) == [d2]
    left = wh.read("prices")
    assert [r["site_id"] for r in left.collect()] == ["1"]
    assert history.day_rows(left, d2).count() == 0
    assert purge_prices(wh) == []


def test_lookup_outcomes(spark):
    t = dt.datetime
    rows = [
        (1, "A", t(2024, 1, 1), 200, '{"status": 200, "result": {"postcode": "A", "admin_district": "X"}}'),
        (2, "A", t(2024, 1, 2), 404, '{"status": 404, "error": "not found"}'),
        (3, "B", t(2024, 1, 2), 200, '{"status": 200, "result": {"postcode": "B", "admin_district": "Y"}}'),
        (4, "B", t(2024, 1, 1), 404, '{"status": 404, "error": "not found"}'),
        (5, "B", t(2024, 1, 3), 503, None),
        (6, "C", t(2024, 1, 1), 429, '{"status": 429}'),
        (7, "D", t(2024, 1, 1), 200, '{"status": 200, "result": {"postcode": "D", "admin_district": null}}'),
        (8, "E", t(2024, 1, 1), 200, "not json"),
    ]
    df = spark.createDataFrame(rows, "lookup_id bigint, postcode string, requested_at timestamp, "
                                     "status int, body string")
    got = {r["postcode"]: (r["outcome"], r["City"], r["n_requests"]) for r in lookups.outcomes(df).collect()}
    assert got == {"A": ("rejected", None, 2), "B": ("resolved", "Y", 3), "C": ("pending", None, 1),
                   "D": ("rejected", None, 1), "E": ("rejected", None, 1)}
    gaz = lookups.gazetteer(lookups.outcomes(df)).collect()
    assert [(r["Postcode"], r["City"], r["canonical"]) for r in gaz] == [("B", "Y", "B")]


def test_lookup_url_encoding(spark):
    from forecourt.functions.text import lookup_url
    keys = _keys(spark, ["ZZ1 1AA", "zz1\u00a01aa", "A+B*~_.-"])
    got = {r[0]: r[1] for r in keys.select("Postcode", lookup_url("https://x/p/", "Postcode")).collect()}
    assert got == {"ZZ1 1AA": "https://x/p/ZZ1%201AA", "zz1\u00a01aa": "https://x/p/zz1%C2%A01aa",
                   "A+B*~_.-": "https://x/p/A%2BB%2A~_.-"}
